import pytest

from pyspark.sql import functions as F

from sievekit.jobs import layers
from sievekit.jobs.inputs import SalesInputs
from sievekit.operators.checks import CheckFailed
from sievekit.settings import new_work_dir
from sievekit.sources import catalog, layers as layer_io
from tests.rows import sale, sales_df


def test_enforced_checks_raise_on_repeated_sale_ids(spark, sf_odd):
    rows = {r.check: r for r in layers.quality_checks_enforced(spark, sf_odd).collect()}
    assert not rows["unique_sale_id"].passed
    with pytest.raises(CheckFailed) as err:
        layers.quality_checks_enforced(spark, sf_odd, raise_on_failure=True)
    assert "unique_sale_id" in str(err.value)


def test_registered_table_shows_new_content_after_overwrite(spark):
    root = new_work_dir(spark, "catalog_test")
    path = f"{root}/trusted"
    layer_io.write_layer(sales_df(spark, [sale(1, 7)]), path)
    name = catalog.register_table(spark, "catalog_test_db", "t", path, f"{root}/db")
    assert spark.table(name).count() == 1
    with pytest.raises(Exception, match="(?i)already exists"):
        layer_io.write_layer(sales_df(spark, [sale(9, 9)]), path)
    layer_io.write_layer(sales_df(spark, [sale(1, 7), sale(2, 8)]), path, replace=True)
    catalog.register_table(spark, "catalog_test_db", "t", path, f"{root}/db")
    assert spark.table(name).count() == 2
    other = f"{root}/trusted_v2"
    layer_io.write_layer(sales_df(spark, [sale(3, 9)]), other)
    catalog.register_table(spark, "catalog_test_db", "t", other, f"{root}/db")
    assert [r.sale_id for r in spark.table(name).collect()] == [3]


def test_partitioned_table_and_new_columns_are_seen_through_sql(spark):
    root = new_work_dir(spark, "catalog_partitions")
    rows = sales_df(spark, [sale(1, 7), sale(2, 8)])
    layer_io.write_layer(rows, f"{root}/a", partition_by=["sale_date"])
    name = catalog.register_table(spark, "catalog_part_db", "t", f"{root}/a", f"{root}/db")
    assert spark.sql(f"SELECT count(*) FROM {name}").first()[0] == 2
    layer_io.write_layer(rows.selectExpr("*", "1 AS added"), f"{root}/b")
    catalog.register_table(spark, "catalog_part_db", "t", f"{root}/b", f"{root}/db")
    assert [r.added for r in spark.sql(f"SELECT added FROM {name}").collect()] == [1, 1]
    assert spark.read.parquet(f"{root}/a").count() == 2


def test_partitioned_layer_has_few_files_per_day(spark, sf_small):
    path = new_work_dir(spark, "few_files")
    layer_io.write_layer(SalesInputs(spark, sf_small).valid.repartition(8), path, partition_by=["sale_date"])
    stored = spark.read.parquet(path)
    files = stored.select("sale_date", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("sale_date").count().agg(F.max("count")).first()[0] == 1
