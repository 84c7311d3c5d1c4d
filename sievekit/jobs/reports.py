"""Report jobs over the trusted sales and the raw sales.

All are single grouped aggregations with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.jobs.inputs import SalesInputs
from sievekit.jobs.quality import CLASSIFIED_SALES_SQL, CURRENT_CUSTOMERS_SQL, TRUSTED_SALES_SQL, VALID_SALES_SQL
from sievekit.operators.enrich import enrich
from sievekit.operators.reports import (
    rejections_by_day,
    rejections_by_source,
    revenue_by,
    top_customers,
    touched_since,
)

REVENUE_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS sales_count, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(avg(total_amount), 2) AS DECIMAL(38,2)) AS avg_ticket
FROM ({TRUSTED_SALES_SQL}) AS t GROUP BY category ORDER BY revenue DESC NULLS LAST
"""

REVENUE_BY_STATE_SQL = f"""
SELECT customer_state, count(*) AS sales_count,
       CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS revenue
FROM ({TRUSTED_SALES_SQL}) AS t GROUP BY customer_state ORDER BY revenue DESC NULLS LAST
"""

REVENUE_BY_PAYMENT_SQL = f"""
SELECT payment_method, count(*) AS sales_count,
       CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS revenue
FROM ({TRUSTED_SALES_SQL}) AS t GROUP BY payment_method ORDER BY revenue DESC NULLS LAST
"""

DAILY_REVENUE_SQL = f"""
SELECT sale_date, count(*) AS sales_count, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue
FROM ({VALID_SALES_SQL}) AS v GROUP BY sale_date
"""

QUARANTINE_BY_DAY_SQL = f"""
SELECT sale_date, count(*) AS input_rows,
       count(*) FILTER (WHERE quarantine_reason = 'customer_id null') AS null_key_rows,
       count(*) FILTER (WHERE quarantine_reason = 'negative total_amount') AS negative_total_rows,
       count(quarantine_reason) AS quarantine_rows,
       count(quarantine_reason) / count(*) * 100.0 AS rejection_rate
FROM ({CLASSIFIED_SALES_SQL}) AS c GROUP BY sale_date
"""

QUARANTINE_BY_FILE_SQL = f"""
SELECT source_file, count(*) AS input_rows, count(quarantine_reason) AS quarantine_rows,
       count(quarantine_reason) / count(*) * 100.0 AS rejection_rate,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM ({CLASSIFIED_SALES_SQL}) AS c GROUP BY source_file
"""

# Landing cut-off of the incremental-reprocessing report.
TOUCHED_SINCE = "2026-06-01 00:00:00"

SALE_DATES_TOUCHED_SINCE_SQL = f"""
SELECT sale_date,
       count(*) FILTER (WHERE ingested_at >= TIMESTAMP '{TOUCHED_SINCE}') AS rows_since,
       count(*) AS rows_total
FROM shop_sales GROUP BY sale_date
HAVING count(*) FILTER (WHERE ingested_at >= TIMESTAMP '{TOUCHED_SINCE}') > 0
"""

TRUSTED_TOTALS_SQL = f"""
SELECT count(*) AS trusted_rows, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
       count(*) FILTER (WHERE total_amount IS NULL) AS null_total_rows,
       count(*) FILTER (WHERE NOT EXISTS (
           SELECT 1 FROM customer_versions c WHERE c.customer_id = v.customer_id)) AS orphan_rows,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled_rows
FROM ({VALID_SALES_SQL}) AS v
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = f"""
WITH per AS (
  SELECT customer_id, sum(total_amount) AS revenue, count(*) AS sales_count
  FROM ({VALID_SALES_SQL}) AS v GROUP BY customer_id HAVING sum(total_amount) IS NOT NULL),
top AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, customer_id ASC) AS rnk FROM per)
SELECT CAST(rnk AS INTEGER) AS rank, top.customer_id, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       sales_count, c.name AS customer_name
FROM top LEFT JOIN ({CURRENT_CUSTOMERS_SQL}) AS c ON top.customer_id = c.customer_id
WHERE rnk <= 10 ORDER BY rnk
"""


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Trusted sales per category: count, units, revenue and average ticket."""
    return revenue_by(SalesInputs(spark, folder).trusted_facts, "category")


NORMALIZED_REVENUE_BY_CATEGORY_SQL = f"""
SELECT lower(trim(category)) AS category, count(*) AS sales_count, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(avg(total_amount), 2) AS DECIMAL(38,2)) AS avg_ticket
FROM ({VALID_SALES_SQL}) AS t GROUP BY lower(trim(category)) ORDER BY revenue DESC NULLS LAST
"""


def normalized_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by category, with labels that differ only in case or outer blanks merged."""
    facts = SalesInputs(spark, folder).trusted_facts
    return revenue_by(facts.withColumn("category", F.lower(F.trim("category"))), "category")


def revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Trusted sales per customer state: count and revenue (orphans form NULL).

    Sales are summed per customer first, so one row per customer is joined.
    """
    inputs = SalesInputs(spark, folder)
    summed = inputs.valid.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")
    )
    by_state = enrich(summed, inputs.current_customers, columns=("state",)).groupBy("customer_state").agg(
        F.sum("n").alias("sales_count"), F.round(F.sum("amount"), 2).cast("decimal(38,2)").alias("revenue")
    )
    return by_state.orderBy(F.col("revenue").desc_nulls_last())


def revenue_by_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Trusted sales per payment method as stored: count and revenue."""
    return revenue_by(
        SalesInputs(spark, folder).trusted_facts, "payment_method", quantity=None, average=False
    )


def daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sales per sale day, late landings under their sale date: count,
    units and exact revenue."""
    return revenue_by(
        SalesInputs(spark, folder).valid, "sale_date", average=False, rounded=False, ordered=False
    )


def quarantine_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per sale day: input rows, rows per reason, quarantined rows and the rate."""
    return rejections_by_day(SalesInputs(spark, folder).sales)


def quarantine_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing file: input rows, quarantined rows, the rate and landing times."""
    return rejections_by_source(SalesInputs(spark, folder).sales)


def sale_dates_touched_since(spark: SparkSession, folder: str, since: str = TOUCHED_SINCE) -> DataFrame:
    """Sale dates that received rows landed at or after ``since``."""
    return touched_since(SalesInputs(spark, folder).sales, since)


def trusted_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the trusted sales in one row."""
    inputs = SalesInputs(spark, folder)
    known = inputs.customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    summed = inputs.valid.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("amount"),
        F.count_if(F.col("total_amount").isNull()).alias("no_total"),
        F.count_if(F.col("status") == F.lit("cancelled")).alias("cancelled"),
    )
    marked = enrich(summed, known, columns=(), prefix="", extra={"_known": F.lit(True)})

    def rows(counts: Column) -> Column:
        return F.coalesce(F.sum(counts), F.lit(0))

    return marked.agg(
        rows(F.col("n")).alias("trusted_rows"),
        F.sum("amount").cast("decimal(38,2)").alias("revenue"),
        rows(F.col("no_total")).alias("null_total_rows"),
        rows(F.when(F.col("_known").isNull(), F.col("n"))).alias("orphan_rows"),
        rows(F.col("cancelled")).alias("cancelled_rows"),
    )


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the highest trusted revenue, with their current name."""
    inputs = SalesInputs(spark, folder)
    return top_customers(inputs.valid, inputs.customers, n=10)

