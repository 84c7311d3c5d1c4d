"""Jobs that look across the sales: where rows are rejected, which rules they
suggest, how closed months were restated, and how many customers are active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.jobs.inputs import SalesInputs
from sievekit.jobs.quality import CLASSIFIED_SALES_SQL
from sievekit.operators import activity, hotspots, restatements, suggestions
from sievekit.schemas import SALES_SCHEMA
from sievekit.settings import new_work_dir

# The columns that tell where a sale comes from.
ORIGIN_COLUMNS = ("product", "category", "payment_method", "status", "sale_date", "source_file")
_ORIGIN = ", ".join(ORIGIN_COLUMNS)
_FIXED = ", ".join(
    f"CASE WHEN (left_out >> {len(ORIGIN_COLUMNS) - 1 - place}) & 1 = 0 THEN '{c}' END" for place, c in enumerate(ORIGIN_COLUMNS)
)

REJECTION_HOTSPOTS_SQL = f"""
WITH combined AS (
  SELECT {_ORIGIN}, GROUPING({_ORIGIN}) AS left_out, count(*) AS input_rows,
         count(*) FILTER (quarantine_reason = 'customer_id null') AS null_keys,
         count(*) FILTER (quarantine_reason = 'negative total_amount') AS negative_totals
  FROM ({CLASSIFIED_SALES_SQL}) AS c GROUP BY CUBE ({_ORIGIN})),
counted AS (
  SELECT 'customer_id null' AS quarantine_reason, null_keys AS rejected_rows, * FROM combined
  UNION ALL SELECT 'negative total_amount', negative_totals, * FROM combined),
totals AS (
  SELECT quarantine_reason, rejected_rows AS reason_rows, input_rows AS all_rows FROM counted WHERE left_out = 63)
SELECT quarantine_reason, concat_ws(',', {_FIXED}) AS fixed_columns, {_ORIGIN}, rejected_rows, input_rows,
       rejected_rows / input_rows * 100 AS rejection_rate,
       (rejected_rows / input_rows) / (reason_rows / all_rows) AS lift
FROM counted JOIN totals USING (quarantine_reason)
WHERE left_out <> 63 AND rejected_rows > 0 AND rejected_rows / reason_rows >= CAST(0.02 AS DOUBLE)
ORDER BY lift DESC
"""


def rejection_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of products, labels, days and files with their rejection rate and lift."""
    return hotspots.rejection_hotspots(SalesInputs(spark, folder).sales, ORIGIN_COLUMNS)


# Sales landed before this moment show what is usual.
USUAL_UNTIL = "2026-01-01 00:00:00"


def _candidate_sql(column: str, rule: str, kept: str) -> str:
    return f"SELECT '{column}' AS column_name, '{rule}' AS rule, early, {kept} AS kept FROM sales"


_CANDIDATES = " UNION ALL ".join(
    sql
    for f in SALES_SCHEMA.fields
    for sql in (
        _candidate_sql(f.name, "not null", f"{f.name} IS NOT NULL"),
        _candidate_sql(f.name, "unique", f"{f.name} IS NULL OR CASE WHEN early THEN count(*) OVER (PARTITION BY {f.name}, early)"
                       f" ELSE count(*) OVER (PARTITION BY {f.name}) END = 1"),
        *([_candidate_sql(f.name, "known value", f"{f.name} IS NULL OR count(*) FILTER (early) OVER (PARTITION BY {f.name})"
                          " >= 0.01 * count(*) FILTER (early) OVER ()")]
          if f.dataType.typeName() == "string" else []),
        *([_candidate_sql(f.name, "not negative", f"coalesce({f.name} >= 0, true)")]
          if f.dataType.typeName() in ("long", "integer", "decimal") else []),
    )
)

RULE_SUGGESTIONS_SQL = f"""
WITH sales AS (SELECT *, coalesce(ingested_at < TIMESTAMP '{USUAL_UNTIL}', false) AS early FROM shop_sales)
SELECT column_name, rule, count(*) FILTER (early AND kept) / count(*) FILTER (early) AS earlier_share,
       count(*) FILTER (NOT early) AS later_rows, count(*) FILTER (NOT early AND NOT kept) AS violations
FROM ({_CANDIDATES}) AS c GROUP BY column_name, rule
HAVING count(*) FILTER (early AND kept) / count(*) FILTER (early) >= CAST(0.95 AS DOUBLE)
"""


def rule_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Rules that sales landed before 2026 nearly always keep, and how many later ones break them."""
    until = F.lit(USUAL_UNTIL).cast("timestamp_ntz")
    return suggestions.suggest_rules(SalesInputs(spark, folder).sales, F.col("ingested_at") < until)


MONTHLY_RESTATEMENTS_SQL = """
WITH s AS (
  SELECT DISTINCT *, CAST(date_trunc('month', sale_date) AS DATE) AS sale_month FROM shop_sales WHERE ingested_at IS NOT NULL),
months AS (SELECT DISTINCT CAST(date_trunc('month', ingested_at) AS DATE) AS landing_month FROM s),
landed AS (
  SELECT landing_month, s.*, max(ingested_at) OVER (PARTITION BY landing_month, sale_id) AS newest
  FROM months JOIN s ON s.ingested_at < landing_month + INTERVAL 1 MONTH),
standing AS (
  SELECT * FROM landed WHERE (sale_id IS NULL OR ingested_at = newest)
    AND customer_id IS NOT NULL AND NOT coalesce(total_amount < 0, false)),
figures AS (
  SELECT g.sale_month, g.landing_month, count(t.landing_month) AS sales_count,
         CAST(coalesce(sum(t.total_amount), 0) AS DECIMAL(38,2)) AS revenue
  FROM (SELECT * FROM months, (SELECT DISTINCT sale_month FROM s) AS m) AS g
  LEFT JOIN standing AS t ON t.landing_month = g.landing_month AND t.sale_month IS NOT DISTINCT FROM g.sale_month
  GROUP BY g.sale_month, g.landing_month),
changes AS (
  SELECT *, sales_count - lag(sales_count, 1, 0) OVER w AS sales_change,
         CAST(revenue - lag(revenue, 1, 0) OVER w AS DECIMAL(38,2)) AS revenue_change
  FROM figures WINDOW w AS (PARTITION BY sale_month ORDER BY landing_month))
SELECT * FROM changes WHERE sales_change <> 0 OR revenue_change <> 0
"""


def monthly_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """How late sales and corrected re-sends changed each month's figures after its close."""
    return restatements.monthly_restatements(SalesInputs(spark, folder).sales)


def active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct buying customers of the last 7, 30 and 365 days, from stored daily summaries."""
    path = new_work_dir(spark, "active_customers")
    activity.store_summaries(SalesInputs(spark, folder).valid, path)
    return activity.active_customers(spark, path)
