"""Table checks computed straight from the planned trusted sales and the input.

The checks that must see stored data (reconciliation and the enforced set)
live in ``jobs.layers``, which writes and reads the layers first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sievekit.jobs.quality import CLASSIFIED_SALES_SQL, TRUSTED_SALES_SQL, VALID_SALES_SQL
from sievekit.jobs.inputs import SalesInputs
from sievekit.operators import checks

CHECK_NOT_NULL_SQL = f"""
SELECT 'not_null_customer_id' AS "check", n AS observed, CAST(0 AS BIGINT) AS expected,
       'error' AS severity, n = 0 AS passed
FROM (SELECT count(*) FILTER (WHERE customer_id IS NULL) AS n FROM ({TRUSTED_SALES_SQL}) AS t) AS x
"""

CHECK_UNIQUE_SQL = f"""
SELECT 'unique_sale_id' AS "check", n AS observed, CAST(0 AS BIGINT) AS expected,
       'error' AS severity, n = 0 AS passed
FROM (SELECT count(*) AS n FROM (SELECT sale_id FROM ({TRUSTED_SALES_SQL}) AS t
      GROUP BY sale_id HAVING count(*) > 1) AS d) AS x
"""

CHECK_JOIN_FANOUT_SQL = f"""
SELECT 'join_fanout' AS "check", a AS observed, b AS expected, 'warning' AS severity, a = b AS passed
FROM (SELECT (SELECT count(*) FROM ({TRUSTED_SALES_SQL}) AS t) AS a,
             (SELECT count(*) FROM ({VALID_SALES_SQL}) AS v) AS b) AS x
"""

CHECK_REJECTION_RATE_SQL = f"""
SELECT 'rejection_rate' AS "check", rate,
       CASE WHEN rate > 30 THEN 'error' WHEN rate > 5 THEN 'warning' ELSE 'ok' END AS severity,
       rate <= 30 AS passed
FROM (SELECT CASE WHEN count(*) = 0 THEN 0.0
                  ELSE count(quarantine_reason) / count(*) * 100.0 END AS rate
      FROM ({CLASSIFIED_SALES_SQL}) AS c) AS x
"""


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """No trusted sale may lack a customer key."""
    return checks.not_null(SalesInputs(spark, folder).trusted, "customer_id", "not_null_customer_id")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """No sale key may repeat among trusted sales; reports how many keys repeat."""
    return checks.unique(SalesInputs(spark, folder).trusted, "sale_id", "unique_sale_id")


def check_join_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Whether enrichment changed the row count of the valid sales (a warning)."""
    inputs = SalesInputs(spark, folder)
    return checks.join_fanout(inputs.valid, inputs.trusted)


def check_rejection_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Gate on the unrounded rejection rate: warn above 5%, stop above 30%."""
    return checks.rejection_rate_from_classified(SalesInputs(spark, folder).classified)
