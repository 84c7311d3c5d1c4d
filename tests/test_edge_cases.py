"""Edge cases of the rules, deduplication, enrichment and checks, on made-up rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sievekit.functions.rules import below_zero, sales_rules
from sievekit.operators import checks
from sievekit.operators.as_of import enrich_as_of
from sievekit.operators.classify import classify, quarantine, split, valid
from sievekit.operators.enrich import enrich
from sievekit.operators.latest import latest_per_key
from sievekit.operators.metrics import reason_map, run_metrics
from sievekit.operators.reports import average_cents, revenue_by
from tests.rows import DAY, customer, customers_df, sale, sales_df


def test_first_rule_wins(spark):
    df = sales_df(spark, [sale(1, None, "-5.00")])
    q = quarantine(df).collect()
    assert [r.quarantine_reason for r in q] == ["customer_id null"]
    assert valid(df).count() == 0


@pytest.mark.parametrize("total", ["0.00", "-0.00", None])
def test_zero_negative_zero_and_null_totals_are_valid(spark, total):
    df = sales_df(spark, [sale(1, 7, total)])
    assert valid(df).count() == 1 and quarantine(df).count() == 0


def test_one_cent_below_zero_is_quarantined(spark):
    df = sales_df(spark, [sale(1, 7, "-0.01")])
    assert [r.quarantine_reason for r in quarantine(df).collect()] == ["negative total_amount"]


def test_double_totals_nan_and_negative_zero_pass(spark):
    df = spark.createDataFrame(
        [(1, 7, 0.0), (2, 7, -0.0), (3, 7, float("nan")), (4, 7, None), (5, 7, -0.01)],
        "sale_id long, customer_id long, total_amount double",
    )
    rules = [sales_rules()[0], below_zero("total_amount", "negative total_amount")]
    ok, bad = split(df, rules)
    assert sorted(r.sale_id for r in ok.collect()) == [1, 2, 3, 4]
    assert [r.sale_id for r in bad.collect()] == [5]


def test_split_partitions_random_rows(spark):
    rng = random.Random(7)
    rows = [
        sale(i, rng.choice([None, 1, 2, 3]), rng.choice([None, "0.00", "-0.01", "5.00", "-3.00"]))
        for i in range(300)
    ]
    df = sales_df(spark, rows + rows[:20])
    ok, bad = split(df)
    assert ok.count() + bad.count() == df.count()
    both = ok.unionByName(bad.drop("quarantine_reason"))
    assert sorted(map(tuple, both.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    reasons = reason_map(bad).first().rejections_by_reason
    assert sum(reasons.values()) == bad.count()
    assert classify(df).where(F.col("quarantine_reason").isNull()).count() == ok.count()


def test_same_date_versions_pick_the_same_row_in_any_order(spark):
    rows = [customer(5, "Bia", city="A"), customer(5, "Bia", city="B"), customer(5, "Ana", city="C")]
    winners = set()
    for perm in ([0, 1, 2], [2, 1, 0], [1, 2, 0]):
        df = customers_df(spark, [rows[i] for i in perm]).repartition(3)
        winners.add(tuple(latest_per_key(df).first()))
    assert len(winners) == 1


def test_dated_version_beats_undated(spark):
    df = customers_df(spark, [customer(5, "Old", updated_at=None), customer(5, "New", updated_at=DAY)])
    assert latest_per_key(df).first().name == "New"


def test_only_undated_versions_and_null_keys_keep_one_row(spark):
    df = customers_df(spark, [
        customer(5, "A", updated_at=None), customer(5, "B", updated_at=None),
        customer(None, "C"), customer(None, "D", updated_at=dt.date(2020, 1, 1)),
    ])
    out = {r.customer_id: r for r in latest_per_key(df).collect()}
    assert set(out) == {5, None}
    assert out[5].updated_at is None and out[None].updated_at == DAY


def test_deduplication_is_idempotent(spark):
    df = customers_df(spark, [customer(1, "A"), customer(1, "B", updated_at=dt.date(2026, 9, 1)),
                              customer(2, "C")])
    once = latest_per_key(df)
    assert sorted(map(tuple, latest_per_key(once).collect())) == sorted(map(tuple, once.collect()))


def test_unknown_customer_stays_trusted_with_null_attributes(spark):
    sales = sales_df(spark, [sale(1, 7), sale(2, 99)])
    dim = customers_df(spark, [customer(7, state="RJ")])
    out = {r.sale_id: r for r in enrich(valid(sales), latest_per_key(dim)).collect()}
    assert out[2].customer_name is None and out[2].customer_state is None
    states = {r.customer_state: r.sales_count for r in
              revenue_by(enrich(valid(sales), dim), "customer_state").collect()}
    assert states == {"RJ": 1, None: 1}


def test_join_to_undeduplicated_dimension_is_caught(spark):
    sales = sales_df(spark, [sale(1, 7), sale(2, 8)])
    dim = customers_df(spark, [customer(7, "A"), customer(7, "B", updated_at=dt.date(2026, 9, 1))])
    fanned = enrich(valid(sales), dim)
    fan = checks.join_fanout(valid(sales), fanned).first()
    assert fan.severity == "warning" and not fan.passed and fan.observed == 3
    rec = checks.reconciliation(sales, fanned, quarantine(sales)).first()
    assert not rec.passed
    assert checks.unique(fanned, "sale_id").first().observed == 1


def test_unique_counts_keys_not_surplus_rows(spark):
    df = sales_df(spark, [sale(1, 7), sale(1, 7), sale(1, 7), sale(2, 7)])
    r = checks.unique(df, "sale_id").first()
    assert (r.observed, r.passed) == (1, False)


def test_one_null_sale_id_passes_two_fail(spark):
    one = sales_df(spark, [sale(None, 7), sale(2, 7)])
    two = sales_df(spark, [sale(None, 7), sale(None, 8)])
    assert checks.unique(one, "sale_id").first().passed
    assert not checks.unique(two, "sale_id").first().passed


def test_not_null_reports_the_null_rows(spark):
    r = checks.not_null(sales_df(spark, [sale(1, None), sale(2, 7)]), "customer_id").first()
    assert (r.observed, r.passed) == (1, False)


def test_enforce_names_every_failed_error_check(spark):
    df = sales_df(spark, [sale(1, None), sale(1, None)])
    results = checks.not_null(df, "customer_id").unionByName(checks.unique(df, "sale_id"))
    with pytest.raises(checks.CheckFailed) as err:
        checks.enforce(results)
    assert "not_null_customer_id" in str(err.value) and "unique_sale_id" in str(err.value)


@pytest.mark.parametrize("rejected,severity,passed", [(1, "ok", True), (2, "warning", True),
                                                      (6, "warning", True), (7, "error", False)])
def test_rate_thresholds_are_strict(spark, rejected, severity, passed):
    rows = [sale(i, None if i < rejected else 7) for i in range(20)]
    df = sales_df(spark, rows)
    r = checks.rejection_rate_check(df, quarantine(df)).first()
    assert (r.severity, r.passed) == (severity, passed)


def test_empty_input_gives_rate_zero_and_empty_map(spark):
    df = sales_df(spark, [])
    m = run_metrics(df, valid(df), quarantine(df)).first()
    assert (m.input_rows, m.quarantine_rows, m.rejection_rate, m.rejections_by_reason) == (0, 0, 0.0, {})


def test_logged_rate_rounds_half_even(spark):
    rows = [sale(i, None if i == 0 else 7) for i in range(32)]
    df = sales_df(spark, rows)
    m = run_metrics(df, valid(df), quarantine(df)).first()
    assert m.rejection_rate == pytest.approx(3.125) and m.logged_rate == 3.12


def test_cancelled_sales_count_in_revenue(spark):
    df = sales_df(spark, [sale(1, 7, "10.00", status="cancelled"), sale(2, 7, "5.00")])
    r = revenue_by(df, "category").first()
    assert (r.sales_count, str(r.revenue)) == (2, "15.00")


def test_average_is_rounded_once(spark):
    amounts = [Decimal("0.01")] * 499_999 + [Decimal("0.00")] * 500_001
    df = spark.createDataFrame([(sum(amounts), len(amounts))], "total decimal(28,2), n bigint")
    assert df.select(average_cents(F.col("total"), F.col("n"))).first()[0] == Decimal("0.00")
    halves = spark.createDataFrame([(Decimal("0.01"), 2), (Decimal("-0.01"), 2), (None, 0)], "total decimal(28,2), n bigint")
    got = [r[0] for r in halves.select(average_cents(F.col("total"), F.col("n"))).collect()]
    assert got == [Decimal("0.01"), Decimal("-0.01"), None]


def test_sales_take_the_customer_of_their_day(spark):
    day = dt.date(2026, 1, 10)

    def at(n):
        return day + dt.timedelta(days=n)

    versions = [customer(1, "old", updated_at=at(0)), customer(1, "new", updated_at=at(5)), customer(1, "undated", updated_at=None),
                customer(2, "later", updated_at=at(9)), customer(3, "alone", updated_at=None), customer(None, "nobody", updated_at=at(0))]
    asked = [(1, 1, -3, "old"), (2, 1, 0, "old"), (3, 1, 4, "old"), (4, 1, 5, "new"), (5, 1, 90, "new"),
             (6, 2, 0, "later"), (7, 3, 0, "alone"), (8, 4, 0, None), (9, None, 0, None), (9, 1, 4, "old")]
    sales = sales_df(spark, [sale(n, who, day=at(days)) for n, who, days, _ in asked])
    found = enrich_as_of(sales, customers_df(spark, versions), "sale_date").collect()
    assert sorted((r.sale_id, r.customer_name or "") for r in found) == sorted((n, name or "") for n, _, _, name in asked)
