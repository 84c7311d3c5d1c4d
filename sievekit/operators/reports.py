"""Revenue and rejection reports.

All reports are single grouped aggregations: Spark sums partially in each task
and shuffles one row per group per task, so a hot group costs no more than a
cold one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievekit.functions.rates import rejection_rate
from sievekit.functions.rules import (
    NEGATIVE_TOTAL_REASON,
    NULL_CUSTOMER_REASON,
    Rule,
    reason_column,
    sales_rules,
)
from sievekit.operators.latest import latest_per_key

MONEY = "decimal(38,2)"


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def average_cents(total: Column, n: Column) -> Column:
    """``total / n`` rounded half-up to cents once; Spark's own average of
    decimals is rounded before it can be rounded to cents."""
    whole = F.call_function("div", F.abs(total) * 200 + n, 2 * n)
    return _money(F.when(total < 0, -whole).otherwise(whole).cast("decimal(38,0)") / 100)


def revenue_by(
    df: DataFrame,
    dimension: str | list[str],
    amount: str = "total_amount",
    quantity: str | None = "quantity",
    average: bool = True,
    rounded: bool = True,
    ordered: bool = True,
) -> DataFrame:
    """Per value of ``dimension``, one column or several (as stored; NULL is a group): sales_count,
    units (when ``quantity`` is given), revenue and avg_ticket (when
    ``average``). Revenue and average are rounded half-up to cents when
    ``rounded``; NULL amounts are skipped. Highest revenue first when ``ordered``."""
    total = F.sum(amount)
    aggs = [F.count(F.lit(1)).alias("sales_count")]
    if quantity is not None:
        aggs.append(F.sum(quantity).cast("bigint").alias("units"))
    aggs.append(_money(F.round(total, 2) if rounded else total).alias("revenue"))
    if average:
        aggs.append(average_cents(total, F.count(amount)).alias("avg_ticket"))
    out = df.groupBy(dimension).agg(*aggs)
    if ordered:
        out = out.orderBy(F.col("revenue").desc_nulls_last())
    return out


# Output column per reason in the sales preset of the daily rejection profile.
SALES_REASON_COLUMNS = {
    "null_key_rows": NULL_CUSTOMER_REASON,
    "negative_total_rows": NEGATIVE_TOTAL_REASON,
}


def rejections_by_day(
    df: DataFrame,
    day: str = "sale_date",
    rules: Sequence[Rule] | None = None,
    per_reason: Mapping[str, str] | None = None,
) -> DataFrame:
    """Per day: input rows, rows per reason (``per_reason`` maps an output
    column to a reason), quarantined rows and the rate."""
    rules = sales_rules() if rules is None else rules
    reason = reason_column(rules)
    per_reason = SALES_REASON_COLUMNS if per_reason is None else per_reason
    tagged = df.select(day, reason.alias("_reason"))
    out = tagged.groupBy(day).agg(
        F.count(F.lit(1)).alias("input_rows"),
        *[F.count_if(F.col("_reason") == F.lit(r)).alias(n) for n, r in per_reason.items()],
        F.count("_reason").alias("quarantine_rows"),
    )
    return out.select(
        day, "input_rows", *per_reason.keys(), "quarantine_rows",
        rejection_rate("quarantine_rows", "input_rows").alias("rejection_rate"),
    )


def rejections_by_source(
    df: DataFrame,
    source: str = "source_file",
    landed: str = "ingested_at",
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Per landing source: input rows, quarantined rows, the rate and the
    first and last landing time."""
    rules = sales_rules() if rules is None else rules
    out = df.groupBy(source).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count(reason_column(rules)).alias("quarantine_rows"),
        F.min(landed).alias(f"first_{landed}"),
        F.max(landed).alias(f"last_{landed}"),
    )
    return out.select(
        source, "input_rows", "quarantine_rows",
        rejection_rate("quarantine_rows", "input_rows").alias("rejection_rate"),
        f"first_{landed}", f"last_{landed}",
    )


def touched_since(
    df: DataFrame, since: str, partition: str = "sale_date", landed: str = "ingested_at"
) -> DataFrame:
    """Partitions that received rows landed at or after ``since``, with how
    many such rows and how many rows the partition holds in total."""
    cut = F.lit(since).cast("timestamp_ntz")
    out = df.groupBy(partition).agg(
        F.count_if(F.col(landed) >= cut).alias("rows_since"),
        F.count(F.lit(1)).alias("rows_total"),
    )
    return out.where(F.col("rows_since") > 0)


def top_customers(
    trusted: DataFrame,
    versions: DataFrame,
    n: int = 10,
    key: str = "customer_id",
    amount: str = "total_amount",
    name: str = "name",
) -> DataFrame:
    """The ``n`` customers with the highest revenue (ties to the smaller key),
    ranked 1..n, with sales_count and the name in the newest of their ``versions``.

    The ranking is a global top-n: Spark keeps n rows per task and merges them,
    and only those n rows meet the customer table.
    """
    per_customer = (
        trusted.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum(amount).alias("revenue"), F.count(F.lit(1)).alias("sales_count"))
        .where(F.col("revenue").isNotNull())
    )
    best = per_customer.orderBy(F.col("revenue").desc(), F.col(key).asc()).limit(n)
    # ``best`` holds at most n rows, so broadcasting it is bounded. Only the
    # versions of those customers are deduplicated and shuffled.
    few = latest_per_key(versions.join(F.broadcast(best.select(key)), key, "left_semi"), [key])
    names = few.select(key, F.col(name).alias("customer_name"))
    ranked = best.join(names, on=key, how="left").withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col(key).asc())).cast("int"),
    )
    return ranked.select(
        "rank", key, _money(F.col("revenue")).alias("revenue"), "sales_count", "customer_name"
    ).orderBy("rank")
