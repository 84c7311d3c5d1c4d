"""Hotspots, suggested rules, restatements, active customers and re-sends."""

import datetime as dt

import pytest

from sievekit.jobs import insights
from sievekit.jobs.inputs import SalesInputs
from sievekit.operators.restatements import monthly_restatements
from sievekit.operators.suggestions import suggest_rules
from tests.oracle import assert_same_rows
from tests.rows import sale, sales_df

CASES = [
    (insights.rejection_hotspots, insights.REJECTION_HOTSPOTS_SQL),
    (insights.rule_suggestions, insights.RULE_SUGGESTIONS_SQL),
    (insights.monthly_restatements, insights.MONTHLY_RESTATEMENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("rows", ["sf_small", "sf_odd"])
def test_equals_sql(spark, request, job, sql, rows):
    folder = request.getfixturevalue(rows)
    assert_same_rows(job(spark, folder), folder, sql)


def test_active_customers_are_near_the_exact_number(spark, sf_odd):
    bought = {(r.sale_date, r.customer_id) for r in SalesInputs(spark, sf_odd).valid.select("sale_date", "customer_id").collect()}
    found = insights.active_customers(spark, sf_odd).collect()
    assert {r.sale_date for r in found} == {day for day, _ in bought}
    assert sum(r.sales_count for r in found) == SalesInputs(spark, sf_odd).valid.count()
    by_day = {}
    for day, customer_id in bought:
        by_day.setdefault(day, set()).add(customer_id)
    for row in found:
        for n in (7, 30, 365):
            days = [by_day.get(row.sale_date - dt.timedelta(days=back), set()) for back in range(n)]
            exact = len(set().union(*days))
            assert abs(row[f"active_{n}d"] - exact) <= max(1, 0.05 * exact)


def test_a_moved_sale_leaves_its_first_month(spark):
    may, june, july = dt.date(2026, 5, 3), dt.datetime(2026, 6, 1), dt.datetime(2026, 7, 1)
    rows = [sale(1, 7, "5.00", day=may, at=dt.datetime(2026, 5, 4)), sale(1, 7, "6.00", day=dt.date(2026, 6, 1), at=june),
            sale(1, None, "6.00", day=may, at=july), sale(None, 7, "1.00", day=may, at=july), sale(None, 7, "1.00", day=may, at=july)]
    found = monthly_restatements(sales_df(spark, rows)).collect()
    got = {(r.sale_month.month, r.landing_month.month): (r.sales_count, float(r.revenue), r.sales_change) for r in found}
    assert got == {(5, 5): (1, 5.0, 1), (5, 6): (0, 0.0, -1), (6, 6): (1, 6.0, 1), (6, 7): (0, 0.0, -1), (5, 7): (1, 1.0, 1)}


def test_no_rows_give_no_insights(spark):
    none = sales_df(spark, [])
    assert suggest_rules(none, none["quantity"] > 0).count() == 0
    assert monthly_restatements(none).count() == 0
    assert insights.hotspots.rejection_hotspots(none, insights.ORIGIN_COLUMNS).count() == 0
