"""Profiling and run-metric jobs over the raw and classified sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sievekit.jobs.inputs import SalesInputs
from sievekit.jobs.quality import CLASSIFIED_SALES_SQL, TRUSTED_SALES_SQL
from sievekit.operators import metrics
from sievekit.operators.profile import (
    duplicate_keys,
    null_counts as null_counts_of,
    preview_as_json,
    repeated_rows_profile,
    stage_counts as stage_counts_of,
)
from sievekit.schemas import SALES_COLUMNS

STAGE_COUNTS_SQL = f"""
SELECT 'sales' AS stage, count(*) AS rows FROM shop_sales
UNION ALL SELECT 'customers', count(*) FROM customer_versions
UNION ALL SELECT 'valid', count(*) FROM ({CLASSIFIED_SALES_SQL}) AS c WHERE quarantine_reason IS NULL
UNION ALL SELECT 'quarantined', count(*) FROM ({CLASSIFIED_SALES_SQL}) AS c
          WHERE quarantine_reason IS NOT NULL
UNION ALL SELECT 'current_customers', count(*) FROM (SELECT DISTINCT customer_id FROM customer_versions) AS k
"""

NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) AS total_rows FROM shop_sales"
    for c in SALES_COLUMNS
)

DUPLICATE_CUSTOMER_KEYS_SQL = """
SELECT customer_id, count(*) AS rows FROM customer_versions GROUP BY customer_id HAVING count(*) > 1
"""

DUPLICATE_SALE_IDS_SQL = f"""
SELECT sale_id, count(*) AS rows FROM ({TRUSTED_SALES_SQL}) AS t GROUP BY sale_id HAVING count(*) > 1
"""

REPEATED_SALE_ROWS_SQL = """
SELECT sale_id, count(*) AS rows, count(DISTINCT (sale_id, customer_id, product, category, quantity,
       unit_price, total_amount, payment_method, status, sale_date, ingested_at, source_file))
       AS distinct_rows,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM shop_sales WHERE sale_id IS NOT NULL GROUP BY sale_id HAVING count(*) > 1
"""

RANKED_REASONS_SQL = f"""
SELECT quarantine_reason, count(*) AS rows FROM ({CLASSIFIED_SALES_SQL}) AS c
WHERE quarantine_reason IS NOT NULL GROUP BY quarantine_reason ORDER BY rows DESC, quarantine_reason
"""

REJECTIONS_BY_REASON_SQL = f"""
SELECT coalesce(map_from_entries(list(struct_pack(k := quarantine_reason, v := rows))),
                MAP {{}}::MAP(VARCHAR, BIGINT)) AS rejections_by_reason
FROM ({RANKED_REASONS_SQL}) AS r
"""

RUN_METRICS_SQL = f"""
WITH c AS ({CLASSIFIED_SALES_SQL}),
n AS (SELECT count(*) AS input_rows,
             count(*) FILTER (WHERE quarantine_reason IS NULL) AS trusted_rows,
             count(*) FILTER (WHERE quarantine_reason IS NOT NULL) AS quarantine_rows FROM c)
SELECT input_rows, trusted_rows, quarantine_rows,
       (SELECT rejections_by_reason FROM ({REJECTIONS_BY_REASON_SQL}) AS m) AS rejections_by_reason,
       CASE WHEN input_rows = 0 THEN 0.0 ELSE quarantine_rows / input_rows * 100.0 END
         AS rejection_rate,
       round_even(CASE WHEN input_rows = 0 THEN 0.0
                       ELSE quarantine_rows / input_rows * 100.0 END, 2) AS logged_rate
FROM n
"""


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows at each stage of the quality run."""
    inputs = SalesInputs(spark, folder)
    return stage_counts_of(inputs.classified, inputs.customers)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in every column of the raw sales, in one pass."""
    return null_counts_of(SalesInputs(spark, folder).sales)


def duplicate_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys on more than one raw customer row, with how often."""
    return duplicate_keys(SalesInputs(spark, folder).customers, ["customer_id"])


def duplicate_sale_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sale keys on more than one trusted row (NULL being one key)."""
    return duplicate_keys(SalesInputs(spark, folder).trusted, ["sale_id"])


def repeated_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated sale keys in the raw sales: exact re-sends against changed content."""
    return repeated_rows_profile(SalesInputs(spark, folder).sales)


def rejections_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """The reason map of the run record: reason -> quarantined rows."""
    return metrics.reason_map(SalesInputs(spark, folder).quarantine)


def ranked_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Reasons ranked by how many rows each rejected."""
    return metrics.ranked_reasons(SalesInputs(spark, folder).quarantine)


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Input, trusted and quarantine counts, the reason map and the rates."""
    return metrics.run_metrics_one_pass(SalesInputs(spark, folder).classified)


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A few rows of each input and of the quarantine, as JSON text."""
    inputs = SalesInputs(spark, folder)
    return preview_as_json(
        {
            "sales": (inputs.sales, 10),
            "customers": (inputs.customers, 10),
            "quarantine": (inputs.quarantine, 20),
        }
    )

