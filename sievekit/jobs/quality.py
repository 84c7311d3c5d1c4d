"""Quality jobs: classify, split, deduplicate and enrich the sales.

Each ``*_SQL`` constant states the job's result in portable SQL over the
stored tables (``shop_sales``, ``customer_versions``) for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.functions.rules import sales_rules
from sievekit.jobs.inputs import SalesInputs
from sievekit.operators.as_of import enrich_as_of
from sievekit.operators.classify import breaking
from sievekit.operators.consistency import amount_mismatches, label_variants as variants, landing_lag
from sievekit.operators.enrich import unmatched
from sievekit.operators.latest import newest_version_ties, undated_versions
from sievekit.operators.profile import preview

# The first rule that rejects a sale gives its reason; NULL means valid.
REASON_SQL = (
    "CASE WHEN customer_id IS NULL THEN 'customer_id null' "
    "WHEN total_amount < 0 THEN 'negative total_amount' END"
)

# Newest version per customer_id: latest date first, undated last, ties broken
# by the other columns from the greatest down.
CURRENT_CUSTOMERS_SQL = """
SELECT customer_id, name, email, city, state, updated_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id
    ORDER BY updated_at DESC NULLS LAST, name DESC NULLS LAST, email DESC NULLS LAST,
             city DESC NULLS LAST, state DESC NULLS LAST) AS rn
  FROM customer_versions) AS v
WHERE rn = 1
"""

CLASSIFIED_SALES_SQL = f"SELECT *, {REASON_SQL} AS quarantine_reason FROM shop_sales"

QUARANTINE_SALES_SQL = (
    f"SELECT * FROM ({CLASSIFIED_SALES_SQL}) AS c WHERE quarantine_reason IS NOT NULL"
)

VALID_SALES_SQL = (
    f"SELECT * EXCLUDE (quarantine_reason) FROM ({CLASSIFIED_SALES_SQL}) AS c "
    "WHERE quarantine_reason IS NULL"
)

REJECTED_NULL_CUSTOMER_SQL = (
    "SELECT *, 'customer_id null' AS quarantine_reason FROM shop_sales WHERE customer_id IS NULL"
)

REJECTED_NEGATIVE_TOTAL_SQL = (
    "SELECT *, 'negative total_amount' AS quarantine_reason FROM shop_sales WHERE total_amount < 0"
)

TRUSTED_SALES_SQL = f"""
SELECT s.*, c.name AS customer_name, c.email AS customer_email,
       c.city AS customer_city, c.state AS customer_state
FROM ({VALID_SALES_SQL}) AS s
LEFT JOIN ({CURRENT_CUSTOMERS_SQL}) AS c ON s.customer_id = c.customer_id
"""

ORPHAN_SALES_SQL = f"""
SELECT * FROM ({VALID_SALES_SQL}) AS s
WHERE NOT EXISTS (SELECT 1 FROM customer_versions c WHERE c.customer_id = s.customer_id)
"""

HISTORICAL_ENRICHMENT_SQL = f"""
WITH valid AS ({VALID_SALES_SQL}), ranked AS (
  SELECT d.customer_id AS of_id, d.sale_date AS on_day, v.name, v.email, v.city, v.state, v.updated_at, row_number() OVER (
    PARTITION BY d.customer_id, d.sale_date
    ORDER BY CASE WHEN v.updated_at <= d.sale_date THEN 0 WHEN v.updated_at IS NOT NULL THEN 1 ELSE 2 END,
             CASE WHEN v.updated_at <= d.sale_date THEN v.updated_at END DESC, v.updated_at,
             v.name DESC NULLS LAST, v.email DESC NULLS LAST, v.city DESC NULLS LAST, v.state DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT customer_id, sale_date FROM valid) AS d JOIN customer_versions v ON v.customer_id = d.customer_id)
SELECT s.*, r.name AS customer_name, r.email AS customer_email, r.city AS customer_city,
       r.state AS customer_state, r.updated_at AS customer_updated_at
FROM valid AS s LEFT JOIN ranked AS r ON s.customer_id = r.of_id AND s.sale_date = r.on_day AND r.rn = 1
"""

UNKNOWN_CUSTOMER_KEYS_SQL = f"""
SELECT customer_id, count(*) AS sales_count, CAST(sum(total_amount) AS DECIMAL(38,2)) AS revenue,
       min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date
FROM ({ORPHAN_SALES_SQL}) AS o
GROUP BY customer_id
"""

CUSTOMER_VERSION_TIES_SQL = """
WITH newest AS (
  SELECT customer_id, max(updated_at) AS newest FROM customer_versions
  WHERE customer_id IS NOT NULL GROUP BY customer_id),
cand AS (
  SELECT DISTINCT v.customer_id, n.newest, v.name, v.email, v.city, v.state
  FROM customer_versions v JOIN newest n ON v.customer_id = n.customer_id
  WHERE v.updated_at IS NOT DISTINCT FROM n.newest)
SELECT customer_id, newest AS newest_updated_at, count(*) AS candidates
FROM cand GROUP BY customer_id, newest HAVING count(*) >= 2
"""

UNDATED_CUSTOMER_VERSIONS_SQL = """
SELECT customer_id,
       count(*) FILTER (WHERE updated_at IS NULL) AS undated_rows,
       count(updated_at) AS dated_rows,
       count(updated_at) = 0 AS only_undated
FROM customer_versions WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING count(*) FILTER (WHERE updated_at IS NULL) > 0
"""

FIRST_CUSTOMERS_BY_KEY_SQL = (
    f"SELECT * FROM ({CURRENT_CUSTOMERS_SQL}) AS c ORDER BY customer_id ASC NULLS FIRST LIMIT 40"
)


def classified_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Every sale with the reason of the first rule it breaks, or NULL."""
    return SalesInputs(spark, folder).classified


def quarantine_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine layer: sales that break a rule, with their reason."""
    return SalesInputs(spark, folder).quarantine


def valid_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales that break no rule, without a reason column."""
    return SalesInputs(spark, folder).valid


def rejected_null_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Rule one alone: sales without a customer key."""
    return breaking(SalesInputs(spark, folder).sales, sales_rules()[0])


def rejected_negative_total(spark: SparkSession, folder: str) -> DataFrame:
    """Rule two alone: sales with a total strictly below zero."""
    return breaking(SalesInputs(spark, folder).sales, sales_rules()[1])


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of each customer record, as the enrichment dimension."""
    return SalesInputs(spark, folder).current_customers


def trusted_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sales with the current customer's name, email, city and state."""
    return SalesInputs(spark, folder).trusted


def historical_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sales with the customer as recorded on the day of the sale, so that
    reports of past months stay the same after customers move."""
    inputs = SalesInputs(spark, folder)
    return enrich_as_of(inputs.valid, inputs.customers, day="sale_date")


def orphan_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Valid sales whose customer key the customer table does not know."""
    inputs = SalesInputs(spark, folder)
    return unmatched(inputs.valid, inputs.customers)


def unknown_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys on valid sales that the customer table lacks, with their
    sales count, revenue and first and last sale date, for backfilling."""
    inputs = SalesInputs(spark, folder)
    summed = inputs.valid.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("total_amount").cast("decimal(38,2)").alias("revenue"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    )
    return unmatched(summed, inputs.customers)


def customer_version_ties(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys whose newest version is ambiguous."""
    return newest_version_ties(SalesInputs(spark, folder).customers)


def undated_customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys with undated versions, and whether a dated one exists."""
    return undated_versions(SalesInputs(spark, folder).customers)


def first_customers_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """The first 40 current customers in ascending key order (NULL first)."""
    return preview(SalesInputs(spark, folder).current_customers, 40, order_by=["customer_id"])


AMOUNT_MISMATCH_SALES_SQL = f"""
SELECT *, CAST(quantity * unit_price AS DECIMAL(38,2)) AS expected_total,
       CAST(total_amount - quantity * unit_price AS DECIMAL(38,2)) AS difference
FROM ({TRUSTED_SALES_SQL}) AS t
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL
  AND total_amount <> quantity * unit_price
"""

LATE_LANDING_SALES_SQL = f"""
SELECT date_diff('day', sale_date, CAST(ingested_at AS DATE)) AS lag_days, count(*) AS rows,
       count(*) FILTER (WHERE quarantine_reason IS NULL) AS valid_rows
FROM ({CLASSIFIED_SALES_SQL}) AS c GROUP BY 1
"""

LABEL_VARIANTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, lower(trim({c})) AS normalized, count(*) AS rows "
    f"FROM shop_sales WHERE {c} <> lower(trim({c})) GROUP BY {c}"
    for c in ("category", "payment_method", "status")
)


def amount_mismatch_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Trusted sales whose total differs from quantity x unit price."""
    return amount_mismatches(SalesInputs(spark, folder).trusted)


def late_landing_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per landing lag in days (landing day minus sale day), with how
    many of them are valid: the window an incremental run must reprocess."""
    classified = SalesInputs(spark, folder).classified.withColumn(
        "_valid", F.col("quarantine_reason").isNull()
    )
    return landing_lag(classified, valid_flag="_valid")


def label_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Category, payment and status values stored with stray case or blanks."""
    return variants(SalesInputs(spark, folder).sales, ["category", "payment_method", "status"])
