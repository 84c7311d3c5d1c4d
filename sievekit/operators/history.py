"""Analytics over the run history: regrade runs, find inconsistent records,
summarise by day and find log-name collisions.

Records that repeat a run_id are copies of one run and collapse to one row
(map-side first, then one row per run after the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sievekit.functions.rates import (
    CRITICAL,
    DEFAULT_THRESHOLDS,
    FAILED,
    SUCCESS,
    WARNING,
    Thresholds,
    logged_rate,
    over_duration,
    rejection_rate,
    run_status,
)


def distinct_runs(history: DataFrame, key: str = "run_id") -> DataFrame:
    """One record per run (repeated records of a run are copies)."""
    return history.dropDuplicates([key])


def graded(history: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Each run with its recomputed rate and status, drift flags and slowness."""
    runs = distinct_runs(history)
    rate = rejection_rate("quarantine_rows", "input_rows")
    expected = run_status(rate, limits)
    return runs.select(
        "run_id",
        "run_at",
        rate.alias("rate"),
        expected.alias("expected_status"),
        F.col("status").alias("logged_status"),
        (~F.col("status").eqNullSafe(expected)).alias("status_differs"),
        (F.abs(F.col("rejection_rate") - logged_rate(rate)) > F.lit(0.005)).alias("rate_differs"),
        over_duration("duration_seconds", limits).alias("slow"),
    )


def reason_total(map_col: str = "rejections_by_reason"):
    """Sum of a reason map's values, 0 for an empty map."""
    return F.aggregate(
        F.map_values(F.col(map_col)), F.lit(0).cast("bigint"), lambda acc, v: acc + F.coalesce(v, F.lit(0))
    )


def inconsistent_runs(history: DataFrame) -> DataFrame:
    """Runs whose counts do not add up or whose reason map does not sum to the
    quarantine count."""
    runs = distinct_runs(history).withColumn("reason_total", reason_total())
    missing = F.col("input_rows") - F.col("trusted_rows") - F.col("quarantine_rows")
    return runs.where(
        (missing != 0) | (F.col("reason_total") != F.col("quarantine_rows"))
    ).select(
        "run_id", "run_at", "input_rows", "trusted_rows", "quarantine_rows", "reason_total",
        missing.alias("missing_rows"),
    )


def daily_summary(history: DataFrame) -> DataFrame:
    """Per calendar day of run_at: runs, rows, pooled rate and runs per logged status."""
    runs = distinct_runs(history)
    per_day = runs.groupBy(F.to_date("run_at").alias("run_day")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("input_rows").cast("bigint").alias("input_rows"),
        F.sum("quarantine_rows").cast("bigint").alias("quarantine_rows"),
        *[
            F.count_if(F.col("status") == F.lit(s)).alias(f"{s.lower()}_runs")
            for s in (SUCCESS, WARNING, CRITICAL, FAILED)
        ],
    )
    return per_day.select(
        "run_day", "runs", "input_rows", "quarantine_rows",
        rejection_rate("quarantine_rows", "input_rows").alias("pooled_rate"),
        "success_runs", "warning_runs", "critical_runs", "failed_runs",
    )


def name_collisions(history: DataFrame, name: str = "log_file") -> DataFrame:
    """Log names carried by two or more distinct runs, with their first and
    last start time."""
    runs = distinct_runs(history)
    return (
        runs.groupBy(name)
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.min("run_at").alias("first_run_at"),
            F.max("run_at").alias("last_run_at"),
        )
        .where(F.col("runs") >= 2)
    )


def durations(history: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Each run's logged duration and whether it was over the limit."""
    return distinct_runs(history).select(
        "run_id", "duration_seconds", over_duration("duration_seconds", limits).alias("over_limit")
    )


def statuses(history: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Each run's rate and the status it should have been logged with."""
    rate = rejection_rate("quarantine_rows", "input_rows")
    return distinct_runs(history).select(
        "run_id", rate.alias("rate"), run_status(rate, limits).alias("status")
    )


def against_previous(history: DataFrame) -> DataFrame:
    """Each run beside the run just before it (by run_at, then run_id): how its
    rejection rate and duration changed, and whether either got worse. The
    first run has NULLs.

    Runs are compared within a day; the first of a day takes the last of the
    day before, so only one row per day is ever ordered as a whole.
    """
    values = F.struct("run_at", "run_id", "rejection_rate", "duration_seconds")
    runs = distinct_runs(history).select("run_id", "run_at", F.to_date("run_at").alias("day"), values.alias("own"))
    last = runs.groupBy("day").agg(F.max("own").alias("last"))
    earlier = last.select(F.col("day").alias("to_day"), F.lag("last").over(Window.orderBy("day")).alias("earlier"))
    within = Window.partitionBy("day").orderBy("run_at", "run_id")
    paired = runs.withColumn("same_day", F.lag("own").over(within)).join(earlier, F.col("day").eqNullSafe(F.col("to_day")))
    before = F.coalesce("same_day", "earlier")
    rate, duration = F.col("own.rejection_rate"), F.col("own.duration_seconds")
    return paired.select(
        "run_id", "run_at",
        before["run_id"].alias("previous_run_id"),
        (rate - before["rejection_rate"]).alias("rate_change"),
        (duration - before["duration_seconds"]).alias("duration_change"),
        (rate > before["rejection_rate"]).alias("quality_worse"),
        (duration > before["duration_seconds"]).alias("slower"),
    )
