"""Approximate statistics for large volumes.

Both estimators are mergeable sketches (HyperLogLog++ for distinct counts, a
Greenwald-Khanna summary for quantiles): each task builds a small sketch,
Spark merges sketches instead of rows, and memory stays fixed however many
rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: a 2% error bound
# then sits four standard deviations out.
DISTINCT_RSD = 0.005

# Accuracy of the quantile summary: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def distinct_screen(df: DataFrame, key: str = "sale_id") -> DataFrame:
    """rows (exact), approx_distinct non-NULL keys, approx_repeats = the difference."""
    out = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(key, DISTINCT_RSD).cast("double").alias("approx_distinct"),
    )
    return out.withColumn("approx_repeats", F.col("rows") - F.col("approx_distinct"))


def quantiles_by(
    df: DataFrame, dimension: str, amount: str = "total_amount", probs=(0.5, 0.9)
) -> DataFrame:
    """Per group with a non-NULL amount: n and approximate quantiles p50, p90."""
    qs = F.percentile_approx(amount, list(probs), QUANTILE_ACCURACY)
    out = (
        df.where(F.col(amount).isNotNull())
        .groupBy(dimension)
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
    )
    names = [f"p{int(round(p * 100))}" for p in probs]
    return out.select(dimension, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_by(
    df: DataFrame, dimension: str, key: str = "customer_id", rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Per group: sales_count (exact) and approx_customers (distinct ``key``).

    ``df`` holds sales counted per key, the count in ``n``.
    """
    return df.groupBy(dimension).agg(
        F.sum("n").alias("sales_count"),
        F.approx_count_distinct(key, rsd).cast("double").alias("approx_customers"),
    )
