"""Distinct customers over any range of days, from small stored summaries.

A summary holds the number of sales of a day and a sketch of their customers.
Sketches can be merged, and merging one twice changes nothing, so any range of
days is answered from the summaries without reading the sales again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sievekit.sources.layers import replace_partitions

# 2^13 registers: a standard error of about 1.2 percent, at most 8 KB a day.
SKETCH_SIZE = 13
SUMMARY_SCHEMA = "sale_date date, sales_count bigint, customers binary, landing_month date"


def store_summaries(sales: DataFrame, path: str) -> None:
    """Summarize ``sales`` by day and store that under the months they landed in.

    Storing a landing month again replaces what it gave before. Late sales land
    in a month of their own and are added to their day when it is read. Sales
    without a date are left out.
    """
    summaries = (
        sales.where(F.col("sale_date").isNotNull())
        .groupBy("sale_date", F.trunc(F.col("ingested_at").cast("date"), "month").alias("landing_month"))
        .agg(F.count(F.lit(1)).alias("sales_count"), F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))
    )
    replace_partitions(summaries, path, ["landing_month"])


def active_customers(spark: SparkSession, path: str, days: Sequence[int] = (7, 30, 365)) -> DataFrame:
    """Per day with sales: ``sales_count``, and ``active_<n>d``, the estimated number of
    distinct customers of the ``n`` calendar days that end with it.

    Reads only the summaries stored at ``path``. There is one row per day by
    then, so one task can hold them all, whatever the number of sales.
    """
    daily = (
        spark.read.schema(SUMMARY_SCHEMA).parquet(path)
        .groupBy("sale_date")
        .agg(F.sum("sales_count").alias("sales_count"), F.hll_union_agg("customers").alias("customers"))
    )
    by_day = Window.orderBy(F.unix_date("sale_date").cast("bigint"))
    ranges = [
        F.hll_sketch_estimate(F.hll_union_agg("customers").over(by_day.rangeBetween(1 - n, 0))).alias(f"active_{n}d")
        for n in days
    ]
    return daily.select("sale_date", "sales_count", *ranges)
