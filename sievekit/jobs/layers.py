"""Jobs that write the layers, read them back and check or serve what is stored.

Every job writes under a fresh folder beneath ``spark.checkpoint.dir``; the
DataFrames they return read those stored files, so the folder outlives them.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.functions.rules import configured
from sievekit.jobs.inputs import SalesInputs
from sievekit.jobs.quality import CLASSIFIED_SALES_SQL, CURRENT_CUSTOMERS_SQL, TRUSTED_SALES_SQL
from sievekit.operators import checks
from sievekit.operators.classify import valid
from sievekit.operators.enrich import enrich
from sievekit.operators.reports import revenue_by
from sievekit.plans.quality_run import RunSpec, run_quality
from sievekit.schemas import CUSTOMER_ATTRIBUTES, ENRICHED_COLUMNS, REASON_COLUMN, SALES_COLUMNS
from sievekit.settings import new_work_dir
from sievekit.sources import catalog, layers, runlog

TRUSTED_TABLE = "trusted_sales"
DATABASE = "sales_quality"

WRITE_LAYERS_SQL = f"""
SELECT 'trusted' AS layer, count(*) AS rows FROM ({TRUSTED_SALES_SQL}) AS t
UNION ALL
SELECT 'quarantine', count(*) FROM ({CLASSIFIED_SALES_SQL}) AS c WHERE quarantine_reason IS NOT NULL
"""

READ_BACK_LAYERS_SQL = f"""
SELECT 'trusted' AS layer, {", ".join(SALES_COLUMNS)}, CAST(NULL AS VARCHAR) AS quarantine_reason,
       {", ".join(ENRICHED_COLUMNS)}
FROM ({TRUSTED_SALES_SQL}) AS t
UNION ALL
SELECT 'quarantine', {", ".join(SALES_COLUMNS)}, quarantine_reason,
       NULL, NULL, NULL, NULL
FROM ({CLASSIFIED_SALES_SQL}) AS c WHERE quarantine_reason IS NOT NULL
"""

CHECK_RECONCILIATION_SQL = f"""
SELECT 'reconciliation' AS "check", observed, expected, 'error' AS severity,
       observed = expected AS passed
FROM (SELECT
  (SELECT count(*) FROM ({TRUSTED_SALES_SQL}) AS t)
  + (SELECT count(*) FROM ({CLASSIFIED_SALES_SQL}) AS c WHERE quarantine_reason IS NOT NULL)
    AS observed,
  (SELECT count(*) FROM shop_sales) AS expected) AS n
"""

QUALITY_CHECKS_ENFORCED_SQL = f"""
WITH c AS ({CLASSIFIED_SALES_SQL}),
t AS ({TRUSTED_SALES_SQL}),
src AS (SELECT count(*) AS s, count(*) FILTER (WHERE quarantine_reason IS NULL) AS v,
               count(quarantine_reason) AS sq FROM c),
tr AS (SELECT coalesce(sum(n), 0) AS t, coalesce(sum(nulls), 0) AS nulls,
              count(*) FILTER (WHERE n > 1) AS repeated
       FROM (SELECT sale_id, count(*) AS n, count(*) FILTER (WHERE customer_id IS NULL) AS nulls
             FROM t GROUP BY sale_id) AS k),
r AS (SELECT CASE WHEN s = 0 THEN 0.0 ELSE sq / s * 100.0 END AS rate FROM src)
SELECT 'reconciliation' AS "check", CAST(t + sq AS BIGINT) AS observed, s AS expected,
       'error' AS severity, t + sq = s AS passed FROM src, tr
UNION ALL SELECT 'not_null_customer_id', CAST(nulls AS BIGINT), 0, 'error', nulls = 0 FROM tr
UNION ALL SELECT 'unique_sale_id', repeated, 0, 'error', repeated = 0 FROM tr
UNION ALL SELECT 'join_fanout', CAST(t AS BIGINT), v, 'warning', t = v FROM src, tr
UNION ALL SELECT 'rejection_rate', CAST(round_even(rate * 100, 0) AS BIGINT), 3000,
       CASE WHEN rate > 30 THEN 'error' WHEN rate > 5 THEN 'warning' ELSE 'ok' END, rate <= 30
FROM r
"""

REGISTER_TRUSTED_TABLE_SQL = (
    "SELECT CAST(row_number() OVER () AS INTEGER) AS position, column_name, data_type FROM (VALUES "
    + ", ".join(
        f"('{c}', '{t}')"
        for c, t in [
            ("sale_id", "bigint"), ("customer_id", "bigint"), ("product", "string"),
            ("category", "string"), ("quantity", "int"), ("unit_price", "decimal(12,2)"),
            ("total_amount", "decimal(18,2)"), ("payment_method", "string"), ("status", "string"),
            ("sale_date", "date"), ("ingested_at", "timestamp_ntz"), ("source_file", "string"),
            ("customer_name", "string"), ("customer_email", "string"),
            ("customer_city", "string"), ("customer_state", "string"),
        ]
    )
    + ") AS v(column_name, data_type)"
)

_REPORT_AGGS = """count(*) AS sales_count, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(round(sum(total_amount), 2) AS DECIMAL(38,2)) AS revenue,
       CAST(round(avg(total_amount), 2) AS DECIMAL(38,2)) AS avg_ticket"""

REPORT_REFRESH_SQL = f"""
WITH t AS ({TRUSTED_SALES_SQL})
SELECT 'category' AS report, category AS group_value, {_REPORT_AGGS} FROM t GROUP BY category
UNION ALL
SELECT 'state', customer_state, {_REPORT_AGGS} FROM t GROUP BY customer_state
UNION ALL
SELECT 'payment', payment_method, {_REPORT_AGGS} FROM t GROUP BY payment_method
"""

BACKFILL_SALE_DATES_SQL = TRUSTED_SALES_SQL

# The reprocessed range of the backfill job.
BACKFILL_FROM = dt.date(2025, 6, 1)
BACKFILL_TO = dt.date(2025, 6, 30)


# Rules under which each sale is trusted once.
SINGLE_SALE_RULES = (
    {"reason": "customer_id null", "when": "customer_id IS NULL"},
    {"reason": "negative total_amount", "when": "total_amount < 0"},
    {"reason": "sale_id null", "when": "sale_id IS NULL"},
    {"reason": "repeated sale_id", "repeats": "sale_id", "keep": "ingested_at"},
)

# Which of several rows tied on ingested_at is trusted is left open.
RULE_SET_QUALITY_RUN_SQL = f"""
WITH judged AS (
  SELECT *, CASE WHEN customer_id IS NULL THEN 'customer_id null'
                 WHEN total_amount < 0 THEN 'negative total_amount'
                 WHEN sale_id IS NULL THEN 'sale_id null' END AS reason
  FROM shop_sales),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id, reason ORDER BY ingested_at DESC) AS place FROM judged),
final AS (
  SELECT *, CASE WHEN reason IS NULL AND place > 1 THEN 'repeated sale_id' ELSE reason END AS quarantine_reason
  FROM ranked)
SELECT CASE WHEN quarantine_reason IS NULL THEN 'trusted' ELSE 'quarantine' END AS layer, quarantine_reason,
       {", ".join("f." + c for c in SALES_COLUMNS)}, {", ".join(f"c.{c} AS customer_{c}" for c in CUSTOMER_ATTRIBUTES)}
FROM final AS f LEFT JOIN ({CURRENT_CUSTOMERS_SQL}) AS c ON f.customer_id = c.customer_id AND quarantine_reason IS NULL
"""


def _written(
    spark: SparkSession, folder: str, purpose: str, inputs: SalesInputs | None = None
) -> tuple[DataFrame, DataFrame]:
    """Write both layers of ``folder``'s sales under a fresh folder; return them read back."""
    inputs = inputs or SalesInputs(spark, folder)
    root = new_work_dir(spark, purpose)
    trusted, quarantined = inputs.trusted, inputs.quarantine
    tp, qp = f"{root}/trusted", f"{root}/quarantine"
    # The folders are new; replace=True states the layers' semantics (a rerun
    # into the same folders replaces them) without removing anything here.
    layers.write_layers(trusted, quarantined, tp, qp, replace=True)
    return layers.read_layers(spark, tp, qp, trusted.schema, quarantined.schema)


def write_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Write trusted and quarantine layers as Parquet and count each on read-back."""
    t, q = _written(spark, folder, "write_layers")
    return t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("trusted").alias("layer"), "rows").unionByName(
        q.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("quarantine").alias("layer"), "rows")
    )


def read_back_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Both layers as stored, one row per stored row, tagged with its layer."""
    t, q = _written(spark, folder, "read_back_layers")
    t = t.select(F.lit("trusted").alias("layer"), *SALES_COLUMNS,
                 F.lit(None).cast("string").alias(REASON_COLUMN), *ENRICHED_COLUMNS)
    q = q.select(F.lit("quarantine").alias("layer"), *SALES_COLUMNS, REASON_COLUMN,
                 *[F.lit(None).cast("string").alias(c) for c in ENRICHED_COLUMNS])
    return t.unionByName(q)


def check_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Input rows against trusted plus quarantine rows read back from the layers."""
    inputs = SalesInputs(spark, folder)
    t, q = _written(spark, folder, "check_reconciliation", inputs)
    return checks.reconciliation(inputs.sales, t, q)


def quality_checks_enforced(
    spark: SparkSession, folder: str, raise_on_failure: bool = False
) -> DataFrame:
    """All table checks of a run over the stored layers, in one frame.

    With ``raise_on_failure`` the rows are collected once and ``CheckFailed``
    is raised naming every failed error check (the form a scheduled run uses);
    otherwise the check rows are returned for inspection.
    """
    inputs = SalesInputs(spark, folder)
    t, q = _written(spark, folder, "quality_checks", inputs)
    results = checks.stored_layer_checks(inputs.classified, t, q)
    if raise_on_failure:
        checks.enforce(results)
    return results


def register_trusted_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the trusted layer, register it under a SQL name, list its columns."""
    name = _register(spark, folder, "register_trusted_table")
    return catalog.describe_columns(spark, name)


def _register(spark: SparkSession, folder: str, purpose: str) -> str:
    inputs = SalesInputs(spark, folder)
    root = new_work_dir(spark, purpose)
    layers.write_layer(inputs.trusted, f"{root}/trusted")
    return catalog.register_table(
        spark, DATABASE, TRUSTED_TABLE, f"{root}/trusted", database_location=f"{root}/catalog"
    )


def report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Register the trusted layer and run the category, state and payment
    reports over the registered table."""
    table = spark.table(_register(spark, folder, "report_refresh"))
    groups = F.array(*[
        F.struct(F.lit(report).alias("report"), F.col(dim).alias("group_value"))
        for report, dim in (("category", "category"), ("state", "customer_state"), ("payment", "payment_method"))
    ])
    # Each sale counts once in each report, so one scan serves all three.
    counted = table.select(F.explode(groups).alias("group"), "quantity", "total_amount")
    return revenue_by(counted.select("group.*", "quantity", "total_amount"), ["report", "group_value"], ordered=False)


def backfill_sale_dates(
    spark: SparkSession, folder: str, first: dt.date = BACKFILL_FROM, last: dt.date = BACKFILL_TO
) -> DataFrame:
    """Rebuild one range of sale dates in a trusted layer partitioned by
    ``sale_date`` and replace only those partitions.

    The layer is first built for all dates; the backfill then recomputes the
    range from the sales (the date filter reaches the Parquet scan), replaces
    the partitions it produces and empties any day of the range that no longer
    has trusted rows.
    """
    inputs = SalesInputs(spark, folder)
    root = new_work_dir(spark, "backfill_sale_dates")
    path = f"{root}/trusted"
    layers.write_layer(inputs.trusted, path, partition_by=["sale_date"])

    in_range = inputs.sales.where(F.col("sale_date").between(F.lit(first), F.lit(last)))
    rebuilt = enrich(valid(in_range), inputs.current_customers)
    layers.replace_partition_range(rebuilt, path, "sale_date", first, last, inputs.trusted.schema)
    return layers.read_layer(spark, path, inputs.trusted.schema).select(*inputs.trusted.columns)


def quality_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole batch quality flow once and return its logged run record.

    The run writes, reads back, checks, measures and logs; its record is read
    back from the run log. A FAILED or CRITICAL run is logged and not published;
    here it is returned rather than raised so the record can be inspected.
    """
    started = time.monotonic()
    root = new_work_dir(spark, "quality_batch_run")
    spec = RunSpec(output_root=f"{root}/layers", log_dir=f"{root}/log",
                   database=DATABASE, table=TRUSTED_TABLE)
    inputs = SalesInputs(spark, folder)
    result = run_quality(spark, inputs.sales, inputs.customers, spec, raise_on_failure=False,
                         started=started)
    return runlog.read_runs(spark, spec.log_dir).where(F.col("run_id") == result.record["run_id"])


def rule_set_quality_run(
    spark: SparkSession, folder: str, rules: Sequence[Mapping[str, str]] = SINGLE_SALE_RULES
) -> DataFrame:
    """The batch run under a list of rules given as settings; every sale as stored.

    The default rules quarantine all but the newest row of each sale, so the
    uniqueness check passes and the trusted table is published.
    """
    root = new_work_dir(spark, "rule_set_quality_run")
    spec = RunSpec(output_root=f"{root}/layers", log_dir=f"{root}/log", database=DATABASE, table=TRUSTED_TABLE,
                   rules=configured(rules))
    inputs = SalesInputs(spark, folder)
    result = run_quality(spark, inputs.sales, inputs.customers, spec, raise_on_failure=False)
    trusted = spark.read.parquet(result.trusted_path).withColumn("layer", F.lit("trusted"))
    quarantined = spark.read.parquet(result.quarantine_path).withColumn("layer", F.lit("quarantine"))
    return trusted.unionByName(quarantined, allowMissingColumns=True).select(
        "layer", REASON_COLUMN, *SALES_COLUMNS, *ENRICHED_COLUMNS
    )
