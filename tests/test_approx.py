import math

from pyspark.sql import functions as F

from sievekit.jobs import approx
from sievekit.jobs.inputs import SalesInputs


def test_distinct_screen_within_two_percent(spark, sf_odd):
    row = approx.approx_distinct_sale_ids(spark, sf_odd).first()
    trusted = SalesInputs(spark, sf_odd).trusted
    exact = trusted.where(F.col("sale_id").isNotNull()).select("sale_id").distinct().count()
    assert row.rows == trusted.count()
    assert abs(row.approx_distinct - exact) <= 0.02 * exact
    assert math.isclose(row.approx_repeats, row.rows - row.approx_distinct)


def test_quantiles_within_rank_bound(spark, sf_odd):
    got = {r.category: r for r in approx.approx_ticket_quantiles(spark, sf_odd).collect()}
    trusted = SalesInputs(spark, sf_odd).trusted.where(F.col("total_amount").isNotNull())
    per = {}
    for r in trusted.select("category", "total_amount").collect():
        per.setdefault(r.category, []).append(r.total_amount)
    assert set(got) == set(per)
    for cat, values in per.items():
        values.sort()
        n = len(values)
        assert got[cat].n == n
        tol = max(1, math.ceil(0.01 * n))
        for p, q in ((0.5, got[cat].p50), (0.9, got[cat].p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(rk - target) for rk in ranks) <= tol


def test_customers_by_state_within_five_percent(spark, sf_odd):
    got = {r.customer_state: r for r in approx.approx_customers_by_state(spark, sf_odd).collect()}
    trusted = SalesInputs(spark, sf_odd).trusted
    exact = {
        r.customer_state: (r.n, r.k)
        for r in trusted.groupBy("customer_state")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("k"))
        .collect()
    }
    assert set(got) == set(exact)
    for state, (n, k) in exact.items():
        assert got[state].sales_count == n
        assert abs(got[state].approx_customers - k) <= 0.05 * k
