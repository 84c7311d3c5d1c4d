"""Layers of many small files are rewritten without changing a row."""

import datetime as dt

from pyspark.sql import functions as F

from sievekit.plans.compaction import compact
from sievekit.schemas import SALES_SCHEMA
from sievekit.settings import new_work_dir
from tests.rows import sale, sales_df


def test_rows_stay_and_files_become_few(spark):
    rows = [sale(n % 90, 7 if n % 3 else None, None if n % 7 == 0 else "2.50", at=dt.datetime(2026, 1 + n % 2, 1 + n % 25)) for n in range(400)]
    root = new_work_dir(spark, "compaction_test")
    sales = sales_df(spark, rows + rows[:20])
    sales.repartition(25, F.to_date("ingested_at")).write.parquet(f"{root}/small")
    found = compact(spark, f"{root}/small", f"{root}/large", SALES_SCHEMA, rows_per_file=100)
    assert all(r.files_before > 3 >= r.files_after >= 1 for r in found.collect()) and found.count() == 2
    assert found.agg(F.sum("rows")).first()[0] == 420
    stored = spark.read.schema(SALES_SCHEMA).parquet(f"{root}/large").select(*sales.columns)
    assert stored.exceptAll(sales).count() == sales.exceptAll(stored).count() == 0
    again = compact(spark, f"{root}/large", f"{root}/again", SALES_SCHEMA, rows_per_file=100)
    assert {(r.rows, r.revenue, r.files_after) for r in again.collect()} == {(r.rows, r.revenue, r.files_after) for r in found.collect()}


def test_small_files_are_joined_whole(spark):
    root = new_work_dir(spark, "compaction_whole")
    rows = [sale(n, 7, at=dt.datetime(2026, 1, 1 + n % 20)) for n in range(400)]
    sales_df(spark, rows).withColumn("day", F.to_date("ingested_at")).repartition("day").write.partitionBy("day").parquet(f"{root}/small")
    (found,) = compact(spark, f"{root}/small", f"{root}/large", SALES_SCHEMA, rows_per_file=100).collect()
    assert found.files_before == 20 and 1 < found.files_after <= 4
    stored = spark.read.schema(SALES_SCHEMA).parquet(f"{root}/large").select("ingested_at", F.col("_metadata.file_path").alias("file"))
    assert stored.distinct().count() == 20


def test_an_empty_layer(spark):
    root = new_work_dir(spark, "compaction_none")
    sales_df(spark, []).write.parquet(f"{root}/small")
    assert compact(spark, f"{root}/small", f"{root}/large", SALES_SCHEMA).count() == 0
