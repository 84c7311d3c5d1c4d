"""Table checks and the gate that enforces them.

Every check returns rows of (check, observed, expected, severity, passed).
Checks are lazy DataFrames; ``enforce`` collects the (tiny) results once and
raises ``CheckFailed`` naming every failed check of severity 'error'. Warnings
never stop a run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievekit.functions.rates import DEFAULT_THRESHOLDS, Thresholds, rate_severity, rejection_rate

ERROR = "error"
WARNING_SEVERITY = "warning"


class CheckFailed(ValueError):
    """Raised when a check of severity 'error' fails."""

    def __init__(self, failed: Sequence[dict]):
        self.failed = list(failed)
        names = ", ".join(
            f"{r['check']} (observed {r['observed']}, expected {r['expected']})" for r in self.failed
        )
        super().__init__(f"failed checks: {names}")


def _check_row(name: str, observed: Column, expected: Column, severity: str, passed: Column):
    return [
        F.lit(name).alias("check"),
        observed.cast("bigint").alias("observed"),
        expected.cast("bigint").alias("expected"),
        F.lit(severity).alias("severity"),
        F.coalesce(passed, F.lit(False)).alias("passed"),
    ]


def reconciliation(source: DataFrame, trusted: DataFrame, quarantined: DataFrame) -> DataFrame:
    """observed = trusted + quarantine rows, expected = source rows. Counts only."""
    n_s = source.agg(F.count(F.lit(1)).alias("s"))
    n_t = trusted.agg(F.count(F.lit(1)).alias("t"))
    n_q = quarantined.agg(F.count(F.lit(1)).alias("q"))
    both = n_s.crossJoin(n_t).crossJoin(n_q)
    observed = F.col("t") + F.col("q")
    return both.select(
        *_check_row("reconciliation", observed, F.col("s"), ERROR, observed == F.col("s"))
    )


def not_null(df: DataFrame, column: str = "customer_id", name: str | None = None) -> DataFrame:
    """observed = rows where ``column`` is NULL, expected 0."""
    n = df.agg(F.count_if(F.col(column).isNull()).alias("n"))
    return n.select(
        *_check_row(name or f"not_null_{column}", F.col("n"), F.lit(0), ERROR, F.col("n") == 0)
    )


def unique(df: DataFrame, key: str = "sale_id", name: str | None = None) -> DataFrame:
    """observed = key values (NULL being one) on more than one row, expected 0.

    Keys are counted, not surplus rows. Counting per key is partial in each
    task, so a key repeated on a third of all rows still moves one row per task.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    n = per_key.agg(F.count_if(F.col("_n") > 1).alias("n"))
    return n.select(*_check_row(name or f"unique_{key}", F.col("n"), F.lit(0), ERROR, F.col("n") == 0))


def join_fanout(before: DataFrame, after: DataFrame) -> DataFrame:
    """observed = rows after enrichment, expected = rows before; a warning."""
    b = before.agg(F.count(F.lit(1)).alias("b"))
    a = after.agg(F.count(F.lit(1)).alias("a"))
    return b.crossJoin(a).select(
        *_check_row("join_fanout", F.col("a"), F.col("b"), WARNING_SEVERITY, F.col("a") == F.col("b"))
    )


def rejection_rate_check(
    source: DataFrame, quarantined: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """One row: check, rate (unrounded), severity ('error', 'warning', 'ok'), passed."""
    n_s = source.agg(F.count(F.lit(1)).alias("s"))
    n_q = quarantined.agg(F.count(F.lit(1)).alias("q"))
    rate = rejection_rate("q", "s")
    return n_s.crossJoin(n_q).select(
        F.lit("rejection_rate").alias("check"),
        rate.alias("rate"),
        rate_severity(rate, limits).alias("severity"),
        (rate_severity(rate, limits) != F.lit(ERROR)).alias("passed"),
    )


def rejection_rate_from_classified(
    classified: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS, reason_col: str = "quarantine_reason"
) -> DataFrame:
    """The rate check from one scan of a classified frame."""
    counts = classified.agg(
        F.count(F.lit(1)).alias("s"), F.count_if(F.col(reason_col).isNotNull()).alias("q")
    )
    rate = rejection_rate("q", "s")
    return counts.select(
        F.lit("rejection_rate").alias("check"),
        rate.alias("rate"),
        rate_severity(rate, limits).alias("severity"),
        (rate_severity(rate, limits) != F.lit(ERROR)).alias("passed"),
    )


def rate_as_check_row(rate_check: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """The rate check in the common shape: observed = rate in hundredths of a
    percent (half-even), expected = the critical limit in the same unit; the
    severity and verdict stay those of ``rejection_rate_check``."""
    return rate_check.select(
        F.col("check"),
        F.bround(F.col("rate") * F.lit(100.0), 0).cast("bigint").alias("observed"),
        F.lit(int(round(limits.critical_rate * 100))).cast("bigint").alias("expected"),
        F.col("severity"),
        F.col("passed"),
    )


def stored_layer_checks(
    source_classified: DataFrame,
    trusted: DataFrame,
    quarantined: DataFrame,
    key: str = "customer_id",
    unique_key: str = "sale_id",
    limits: Thresholds = DEFAULT_THRESHOLDS,
    reason_col: str = "quarantine_reason",
) -> DataFrame:
    """All checks of a run over stored layers, each input read once.

    * the classified source: input rows and valid rows;
    * the stored trusted layer: rows, NULL keys and repeated keys, from one
      aggregation by ``unique_key`` (partial per task, so re-sent keys do not
      pile up on one reducer);
    * the stored quarantine: its row count.

    Output rows: reconciliation, not_null_<key>, unique_<unique_key>,
    join_fanout and rejection_rate (rate in hundredths of a percent).
    """
    src = source_classified.agg(
        F.count(F.lit(1)).alias("s"),
        F.count_if(F.col(reason_col).isNull()).alias("v"),
    )
    per_key = trusted.groupBy(unique_key).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(key).isNull()).alias("_null")
    )
    tr = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("t"),
        F.coalesce(F.sum("_null"), F.lit(0)).alias("nulls"),
        F.count_if(F.col("_n") > 1).alias("repeated"),
    )
    qu = quarantined.agg(F.count(F.lit(1)).alias("q"))
    rate = rejection_rate("q", "s")
    severity = rate_severity(rate, limits)
    rows = [
        F.struct(*_check_row("reconciliation", F.col("t") + F.col("q"), F.col("s"), ERROR,
                             F.col("t") + F.col("q") == F.col("s"))),
        F.struct(*_check_row(f"not_null_{key}", F.col("nulls"), F.lit(0), ERROR, F.col("nulls") == 0)),
        F.struct(*_check_row(f"unique_{unique_key}", F.col("repeated"), F.lit(0), ERROR,
                             F.col("repeated") == 0)),
        F.struct(*_check_row("join_fanout", F.col("t"), F.col("v"), WARNING_SEVERITY,
                             F.col("t") == F.col("v"))),
        F.struct(
            F.lit("rejection_rate").alias("check"),
            F.bround(rate * F.lit(100.0), 0).cast("bigint").alias("observed"),
            F.lit(int(round(limits.critical_rate * 100))).cast("bigint").alias("expected"),
            severity.alias("severity"),
            (severity != F.lit(ERROR)).alias("passed"),
        ),
    ]
    return src.crossJoin(tr).crossJoin(qu).select(F.inline(F.array(*rows)))


def failed_errors(results: DataFrame) -> list[dict]:
    """Collect the failed error-severity rows (a handful at most)."""
    rows = results.where((F.col("severity") == ERROR) & ~F.col("passed")).collect()
    return [r.asDict() for r in rows]


def enforce(results: DataFrame) -> list[dict]:
    """Collect all check rows; raise ``CheckFailed`` if an error check failed."""
    rows = [r.asDict() for r in results.collect()]
    failed = [r for r in rows if r["severity"] == ERROR and not r["passed"]]
    if failed:
        raise CheckFailed(failed)
    return rows
