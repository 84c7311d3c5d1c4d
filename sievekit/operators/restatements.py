"""Show how the figures of closed months change as late and corrected sales land.

A sale counts from the month it lands in until the month in which a later row of
its sale_id lands. Each row thus gives one change when it arrives and one when
it is replaced, and the figures are running sums of those changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sievekit.functions.rules import passes, sales_rules

_AMOUNT = "decimal(38,2)"


def _month(column: str):
    return F.trunc(F.col(column).cast("date"), "month")


def monthly_restatements(sales: DataFrame) -> DataFrame:
    """One row per sale month and landing month at whose end the valid sales of
    the sale month, or their revenue, differ from the end of the month before.

    Exact copies count once. Of the rows of a sale_id landed by a month's end,
    those landed last stand, all of them if they landed together, and hide earlier
    ones even if they are invalid. Rows without a sale_id all stand. Rows without
    a landing time never landed.

    Output: sale_month, landing_month, sales_count, revenue (the new figures),
    sales_change, revenue_change (new minus old).
    """
    is_valid = F.coalesce(passes(sales_rules()), F.lit(False))
    landed = sales.where(F.col("ingested_at").isNotNull()).distinct().select(
        "sale_id", "ingested_at", _month("sale_date").alias("sale_month"), _month("ingested_at").alias("landing_month"),
        is_valid.cast("bigint").alias("sales"),
        F.when(is_valid, F.col("total_amount")).cast(_AMOUNT).alias("amount"),
    )
    figures = [F.sum("sales").alias("sales"), F.coalesce(F.sum("amount"), F.lit(0)).cast(_AMOUNT).alias("amount")]
    keyless = landed.where(F.col("sale_id").isNull()).groupBy("sale_month", "landing_month").agg(*figures)

    # The figures of the rows that stand at the end of each month in which a sale_id landed. A sale
    # has at most one entry per month, so its window stays small however often it was sent.
    at_once = landed.where(F.col("sale_id").isNotNull()).groupBy(
        "sale_id", "landing_month", "ingested_at", "sale_month").agg(*figures)
    standing = (
        at_once.groupBy("sale_id", "landing_month", "ingested_at")
        .agg(F.collect_list(F.struct("sale_month", "sales", "amount")).alias("figures"))
        .groupBy("sale_id", "landing_month")
        .agg(F.max_by("figures", "ingested_at").alias("figures"))
        .withColumn("replaced", F.lead("landing_month").over(Window.partitionBy("sale_id").orderBy("landing_month")))
        .select("landing_month", "replaced", F.inline("figures"))
    )
    gone = standing.where(F.col("replaced").isNotNull()).select(
        "sale_month", F.col("replaced").alias("landing_month"), (-F.col("sales")).alias("sales"),
        (-F.col("amount")).cast(_AMOUNT).alias("amount"),
    )
    arrived = standing.select("sale_month", "landing_month", "sales", "amount")
    changes = (
        keyless.unionByName(arrived).unionByName(gone).groupBy("sale_month", "landing_month").agg(*figures)
        .where((F.col("sales") != 0) | (F.col("amount") != 0))
    )
    so_far = Window.partitionBy("sale_month").orderBy("landing_month").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "sale_month", "landing_month",
        F.sum("sales").over(so_far).alias("sales_count"),
        F.sum("amount").over(so_far).cast(_AMOUNT).alias("revenue"),
        F.col("sales").alias("sales_change"), F.col("amount").alias("revenue_change"),
    )
