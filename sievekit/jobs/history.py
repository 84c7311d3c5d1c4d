"""Jobs over the stored run history (``job_runs``) and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sievekit.operators import history as ops
from sievekit.schemas import RUN_HISTORY_SCHEMA
from sievekit.settings import new_work_dir
from sievekit.sources import runlog, tables

# One row per run: stored copies of a run share its run_id.
_RUNS = "(SELECT DISTINCT ON (run_id) * FROM job_runs ORDER BY run_id) AS r"
_RATE = "CASE WHEN input_rows = 0 THEN 0.0 ELSE quarantine_rows / input_rows * 100.0 END"
_STATUS = f"CASE WHEN {_RATE} > 30 THEN 'CRITICAL' WHEN {_RATE} > 5 THEN 'WARNING' ELSE 'SUCCESS' END"

RUN_STATUS_SQL = f"SELECT run_id, {_RATE} AS rate, {_STATUS} AS status FROM {_RUNS}"

CHECK_DURATION_SQL = (
    f"SELECT run_id, duration_seconds, duration_seconds > 20.0 AS over_limit FROM {_RUNS}"
)

RUN_HISTORY_GRADING_SQL = f"""
SELECT run_id, run_at, {_RATE} AS rate, {_STATUS} AS expected_status, status AS logged_status,
       status IS DISTINCT FROM {_STATUS} AS status_differs,
       abs(rejection_rate - round_even({_RATE}, 2)) > 0.005 AS rate_differs,
       duration_seconds > 20 AS slow
FROM {_RUNS}
"""

RUN_LOG_RECONCILIATION_SQL = f"""
SELECT run_id, run_at, input_rows, trusted_rows, quarantine_rows, reason_total,
       input_rows - trusted_rows - quarantine_rows AS missing_rows
FROM (SELECT *, CAST(coalesce(list_sum(map_values(rejections_by_reason)), 0) AS BIGINT)
      AS reason_total FROM {_RUNS}) AS x
WHERE input_rows <> trusted_rows + quarantine_rows OR reason_total <> quarantine_rows
"""

DAILY_RUN_SUMMARY_SQL = f"""
SELECT CAST(run_at AS DATE) AS run_day, count(*) AS runs,
       CAST(sum(input_rows) AS BIGINT) AS input_rows,
       CAST(sum(quarantine_rows) AS BIGINT) AS quarantine_rows,
       CASE WHEN sum(input_rows) = 0 THEN 0.0
            ELSE sum(quarantine_rows) / sum(input_rows) * 100.0 END AS pooled_rate,
       count(*) FILTER (WHERE status = 'SUCCESS') AS success_runs,
       count(*) FILTER (WHERE status = 'WARNING') AS warning_runs,
       count(*) FILTER (WHERE status = 'CRITICAL') AS critical_runs,
       count(*) FILTER (WHERE status = 'FAILED') AS failed_runs
FROM {_RUNS} GROUP BY CAST(run_at AS DATE)
"""

LOG_NAME_COLLISIONS_SQL = f"""
SELECT log_file, count(*) AS runs, min(run_at) AS first_run_at, max(run_at) AS last_run_at
FROM {_RUNS} GROUP BY log_file HAVING count(*) >= 2
"""

RUN_REGRESSIONS_SQL = f"""
SELECT run_id, run_at, lag(run_id) OVER w AS previous_run_id,
       rejection_rate - lag(rejection_rate) OVER w AS rate_change,
       duration_seconds - lag(duration_seconds) OVER w AS duration_change,
       rejection_rate > lag(rejection_rate) OVER w AS quality_worse,
       duration_seconds > lag(duration_seconds) OVER w AS slower
FROM {_RUNS} WINDOW w AS (ORDER BY run_at, run_id)
"""

RUN_LOG_JSON_ROUNDTRIP_SQL = "SELECT * FROM job_runs"


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return tables.run_history(spark, folder)


def run_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each logged run's status recomputed from its counts."""
    return ops.statuses(_history(spark, folder))


def check_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Runs over the 20-second limit (a warning only)."""
    return ops.durations(_history(spark, folder))


def run_history_grading(spark: SparkSession, folder: str) -> DataFrame:
    """Each run regraded, with status drift, rate drift and slowness flags."""
    return ops.graded(_history(spark, folder))


def run_log_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Logged runs whose own numbers disagree."""
    return ops.inconsistent_runs(_history(spark, folder))


def daily_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Daily dashboard of the run history."""
    return ops.daily_summary(_history(spark, folder))


def run_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Each run against the one before: worse rejection rate, longer duration."""
    return ops.against_previous(_history(spark, folder))


def log_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Log names that distinct runs in the same second would share."""
    return ops.name_collisions(_history(spark, folder))


def run_log_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Store every run record as a JSON document in a fresh run log, then read
    the whole log back as a typed table with the reason map intact."""
    log_dir = new_work_dir(spark, "run_log")
    runlog.append_runs(_history(spark, folder), log_dir)
    return runlog.read_runs(spark, log_dir, RUN_HISTORY_SCHEMA)
