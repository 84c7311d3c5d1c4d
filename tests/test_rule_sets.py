"""Runs under configured rules, and refreshed customers. All rows are made up for the tests."""

import datetime as dt
import os

from sievekit.functions.rules import configured, repeat_flag
from sievekit.jobs.layers import RULE_SET_QUALITY_RUN_SQL, SINGLE_SALE_RULES, rule_set_quality_run
from sievekit.operators.classify import valid
from sievekit.operators.enrich import enrich
from sievekit.operators.latest import latest_per_key
from sievekit.operators.repeats import with_repeat_flags
from sievekit.plans.quality_run import RunSpec, run_quality
from sievekit.plans.refresh import VERSIONED_ATTRIBUTES, refresh_customers
from sievekit.settings import new_work_dir
from tests.oracle import assert_same_rows
from tests.rows import AT, DAY, customer, customers_df, sale, sales_df


def test_repeated_sales_leave_one_trusted_row_and_publish(spark):
    later = AT + dt.timedelta(hours=1)
    rows = [
        sale(1, 7), sale(1, 7), sale(1, 7, "12.00", at=later),
        sale(2, 7), sale(2, 7, "-3.00", at=later),  # the newest row breaks an earlier rule
        sale(3, 7), sale(3, 7), sale(None, 7), sale(None, 7), sale(4, None),
        *[sale(n, 7) for n in range(10, 40)],
    ]
    root = new_work_dir(spark, "rule_set")
    spec = RunSpec(output_root=f"{root}/layers", log_dir=f"{root}/log", rules=configured(SINGLE_SALE_RULES))
    result = run_quality(spark, sales_df(spark, rows), customers_df(spark, [customer(7)]), spec)
    trusted = spark.read.parquet(result.trusted_path)
    assert result.published and result.record["input_rows"] == len(rows)
    assert result.record["rejections_by_reason"] == {
        "repeated sale_id": 3, "negative total_amount": 1, "sale_id null": 2, "customer_id null": 1,
    }
    kept = {r.sale_id: float(r.total_amount) for r in trusted.where("sale_id < 10").collect()}
    assert kept == {1: 12.0, 2: 10.0, 3: 10.0}
    assert not [c for c in trusted.columns if c.startswith("__")]


def test_only_rows_of_repeated_keys_are_stored_to_compare(spark):
    rows = sales_df(spark, [sale(1, 7), sale(1, 7), sale(None, 7), sale(None, 7), *[sale(n, 7) for n in range(10, 40)]])
    staging = new_work_dir(spark, "repeats")
    flagged = with_repeat_flags(rows, configured(SINGLE_SALE_RULES), staging)
    assert spark.read.parquet(f"{staging}/3/rows").count() == 2
    assert flagged.count() == 34 and flagged.where(repeat_flag("sale_id")).count() == 1


def test_refresh_takes_later_versions_only_and_twice_changes_nothing(spark):
    root = new_work_dir(spark, "refresh")
    old, new = DAY, DAY + dt.timedelta(days=9)
    known = latest_per_key(customers_df(spark, [customer(1, "Ana"), customer(2, "Bia"), customer(3, "Caio", updated_at=None)]))
    sales = sales_df(spark, [sale(1, 1), sale(1, 1), sale(2, 2), sale(3, 3), sale(4, 4), sale(5, 5)])
    enrich(valid(sales), known, columns=VERSIONED_ATTRIBUTES).write.parquet(f"{root}/0")
    arrived = customers_df(spark, [
        customer(1, "Anna", city=None, updated_at=new), customer(2, "Older", updated_at=old - dt.timedelta(days=1)),
        customer(3, "Cy", updated_at=old), customer(4, "Davi", updated_at=None),
    ])
    first = refresh_customers(spark, f"{root}/0", arrived, f"{root}/1")
    second = refresh_customers(spark, f"{root}/1", arrived, f"{root}/2")
    rows = sorted((r.sale_id, r.customer_name, r.customer_city) for r in first.where("sale_id < 5").collect())
    assert rows == [(1, "Anna", None), (1, "Anna", None), (2, "Bia", "Porto"), (3, "Cy", "Porto"), (4, "Davi", "Porto")]
    assert first.where("sale_id = 5 and customer_name is null").count() == 1
    assert first.exceptAll(second).count() == second.exceptAll(first).count() == 0


def test_run_equals_its_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")  # no two rows of a sale tie on their time here
    assert_same_rows(rule_set_quality_run(spark, folder), folder, RULE_SET_QUALITY_RUN_SQL)
