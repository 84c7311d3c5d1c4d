"""The batch quality run end to end, on made-up rows shaped like a small
landing: 41 sales with 7 missing customer keys and one negative total, and 35
customer rows where three customers have a second, newer version."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sievekit.operators.history import durations
from sievekit.plans.quality_run import RunFailed, RunSpec, published_layers, run_quality
from sievekit.settings import new_work_dir
from sievekit.sources import runlog
from tests.rows import customer, customers_df, sale, sales_df

NULL_KEY_IDS = {1003, 1006, 1013, 1019, 1026, 1032, 1038}


def sample(spark):
    rows = []
    for i, sid in enumerate(range(1001, 1042)):
        cust = None if sid in NULL_KEY_IDS else 1 + i % 32
        total = "-160.00" if sid == 1041 else f"{100 + i}.00"
        rows.append(sale(sid, cust, total, status="cancelled" if sid == 1039 else "approved"))
    custs = [customer(k, f"C{k}", updated_at=dt.date(2026, 7, 20)) for k in range(1, 33)]
    custs += [customer(k, f"C{k} new", updated_at=dt.date(2026, 8, 10)) for k in (2, 7, 15)]
    return sales_df(spark, rows), customers_df(spark, custs)


def spec_for(spark, **kw):
    root = new_work_dir(spark, "test_run")
    return RunSpec(output_root=f"{root}/layers", log_dir=f"{root}/log", database="test_quality",
                   table="trusted", **kw)


def test_sample_run_reconciles_and_warns(spark):
    sales, custs = sample(spark)
    spec = spec_for(spark)
    result = run_quality(spark, sales, custs, spec)
    r = result.record
    assert (r["input_rows"], r["trusted_rows"], r["quarantine_rows"]) == (41, 33, 8)
    assert r["rejection_rate"] == 19.51 and r["status"] == "WARNING"
    assert r["rejections_by_reason"] == {"customer_id null": 7, "negative total_amount": 1}
    assert result.published
    trusted = spark.table("test_quality.trusted")
    assert trusted.count() == 33
    newer = {x.customer_id: x.customer_name for x in trusted.where(F.col("customer_id").isin(2, 7, 15)).collect()}
    assert set(newer.values()) == {"C2 new", "C7 new", "C15 new"}
    logged = runlog.read_runs(spark, spec.log_dir).collect()
    assert [x.status for x in logged] == ["WARNING"]


def test_failed_run_is_logged_and_keeps_the_good_layers(spark):
    sales, custs = sample(spark)
    spec = spec_for(spark)
    good = run_quality(spark, sales, custs, spec)
    repeated = sales.unionByName(sales.where(F.col("sale_id") == 1001))
    with pytest.raises(RunFailed) as err:
        run_quality(spark, repeated, custs, spec)
    assert err.value.record["status"] == "FAILED"
    assert "unique_sale_id" in err.value.record["failed_checks"]
    statuses = sorted(x.status for x in runlog.read_runs(spark, spec.log_dir).collect())
    assert statuses == ["FAILED", "WARNING"]
    pubs = published_layers(spark, spec.output_root).collect()
    assert [p.trusted_path for p in pubs] == [good.trusted_path]
    assert spark.table("test_quality.trusted").count() == 33


def test_critical_rate_is_logged_then_raised(spark):
    sales = sales_df(spark, [sale(i, None if i < 7 else 1) for i in range(20)])
    custs = customers_df(spark, [customer(1)])
    spec = spec_for(spark)
    with pytest.raises(RunFailed):
        run_quality(spark, sales, custs, spec)
    assert [x.status for x in runlog.read_runs(spark, spec.log_dir).collect()] == ["CRITICAL"]


def test_empty_input_writes_empty_layers(spark):
    sales = sales_df(spark, [])
    custs = customers_df(spark, [customer(1)])
    spec = spec_for(spark)
    result = run_quality(spark, sales, custs, spec)
    r = result.record
    assert (r["input_rows"], r["trusted_rows"], r["quarantine_rows"]) == (0, 0, 0)
    assert r["rejection_rate"] == 0.0 and r["rejections_by_reason"] == {} and r["status"] == "SUCCESS"
    stored = spark.read.parquet(result.trusted_path)
    assert stored.count() == 0 and "customer_state" in stored.columns


def test_two_runs_in_one_second_are_both_logged(spark):
    sales, custs = sample(spark)
    spec = spec_for(spark)
    run_quality(spark, sales, custs, spec)
    run_quality(spark, sales, custs, spec)
    assert runlog.read_runs(spark, spec.log_dir).select("run_id").distinct().count() == 2


def test_duration_limit_is_strict(spark):
    history = spark.createDataFrame(
        [("a", 20.00), ("b", 20.01), ("c", None)], "run_id string, duration_seconds double"
    )
    out = {r.run_id: r.over_limit for r in durations(history).collect()}
    assert out == {"a": False, "b": True, "c": None}


def test_header_only_csv_gives_empty_layers_and_success(spark):
    from sievekit.schemas import SALES_SCHEMA
    from sievekit.sources.csv import read_csv, write_csv

    path = new_work_dir(spark, "header_only") + "/landing"
    write_csv(sales_df(spark, []).coalesce(1), path)
    sales = read_csv(spark, path, SALES_SCHEMA)
    assert sales.count() == 0 and sales.schema == SALES_SCHEMA
    result = run_quality(spark, sales, customers_df(spark, [customer(1)]), spec_for(spark))
    r = result.record
    assert (r["input_rows"], r["rejection_rate"], r["rejections_by_reason"], r["status"]) == (
        0, 0.0, {}, "SUCCESS")


def test_partition_range_replacement_empties_days_left_without_rows(spark):
    from sievekit.schemas import SALES_SCHEMA
    from sievekit.sources import layers as layer_io

    path = new_work_dir(spark, "range_test") + "/layer"
    d0, d1, d2 = dt.date(2025, 5, 31), dt.date(2025, 6, 2), dt.date(2025, 6, 3)
    before = sales_df(spark, [sale(1, 7, day=d0), sale(2, 7, day=d1), sale(3, 7, day=d2)])
    layer_io.write_layer(before, path, partition_by=["sale_date"])
    rebuilt = sales_df(spark, [sale(20, 8, day=d1), sale(21, 8, day=d1)])
    layer_io.replace_partition_range(rebuilt, path, "sale_date", dt.date(2025, 6, 1),
                                     dt.date(2025, 6, 30), SALES_SCHEMA)
    after = layer_io.read_layer(spark, path, SALES_SCHEMA)
    assert sorted((r.sale_id, r.sale_date) for r in after.collect()) == [(1, d0), (20, d1), (21, d1)]


def test_a_run_that_breaks_is_logged_as_failed(spark):
    from pyspark.sql import functions as F

    sales, custs = sample(spark)
    broken = sales.withColumn(
        "product", F.when(F.col("sale_id") == 1020, F.raise_error(F.lit("bad row"))).otherwise(F.col("product"))
    )
    spec = spec_for(spark)
    with pytest.raises(RunFailed) as err:
        run_quality(spark, broken, custs, spec)
    assert err.value.record["status"] == "FAILED"
    logged = runlog.read_runs(spark, spec.log_dir).collect()
    assert [(r.status, r.input_rows) for r in logged] == [("FAILED", None)]
    assert published_layers(spark, spec.output_root).count() == 0


def test_date_partitioned_run_reads_back_and_reconciles(spark):
    sales, custs = sample(spark)
    spec = spec_for(spark, partition_by=("sale_date",))
    result = run_quality(spark, sales, custs, spec)
    r = result.record
    assert (r["input_rows"], r["trusted_rows"], r["quarantine_rows"], r["status"]) == (41, 33, 8, "WARNING")
    stored = spark.read.parquet(result.trusted_path)
    assert stored.count() == 33 and "sale_date" in stored.columns
    assert all(c["passed"] for c in result.checks)


def test_exact_resends_stay_in_the_input_and_fail_the_run(spark):
    sales, custs = sample(spark)
    resent = sales.unionByName(sales.where(F.col("sale_id").isin(1001, 1002)))
    result = run_quality(spark, resent, custs, spec_for(spark), raise_on_failure=False)
    r = result.record
    assert (r["input_rows"], r["trusted_rows"] + r["quarantine_rows"], r["status"]) == (43, 43, "FAILED")
