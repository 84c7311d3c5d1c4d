"""Rejection rate and run status expressions.

The rate is a percentage of the input, 0 on empty input. Statuses compare the
unrounded rate with strict thresholds: exactly 5 is a success and exactly 30 a
warning. The logged rate is rounded half-even, as the run log has always been.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SUCCESS = "SUCCESS"
WARNING = "WARNING"
CRITICAL = "CRITICAL"
FAILED = "FAILED"


@dataclass(frozen=True)
class Thresholds:
    """Rejection-rate limits in percent, and the run-duration limit in seconds."""

    warning_rate: float = 5.0
    critical_rate: float = 30.0
    duration_seconds: float = 20.0


DEFAULT_THRESHOLDS = Thresholds()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rejection_rate(quarantined: Column | str, total: Column | str) -> Column:
    """quarantined / total x 100 as a double, 0 when total is 0 or NULL."""
    q = _col(quarantined).cast("double")
    n = _col(total).cast("double")
    return F.coalesce(F.try_divide(q, n) * F.lit(100.0), F.lit(0.0))


def logged_rate(rate: Column | str) -> Column:
    """The rate as written to the run log: half-even to two decimals."""
    return F.bround(_col(rate), 2)


def run_status(rate: Column | str, limits: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """CRITICAL above the critical limit, WARNING above the warning limit,
    else SUCCESS; both comparisons strict."""
    r = _col(rate)
    return (
        F.when(r > F.lit(limits.critical_rate), F.lit(CRITICAL))
        .when(r > F.lit(limits.warning_rate), F.lit(WARNING))
        .otherwise(F.lit(SUCCESS))
    )


def rate_severity(rate: Column | str, limits: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """'error' above the critical limit, 'warning' above the warning limit, else 'ok'."""
    r = _col(rate)
    return (
        F.when(r > F.lit(limits.critical_rate), F.lit("error"))
        .when(r > F.lit(limits.warning_rate), F.lit("warning"))
        .otherwise(F.lit("ok"))
    )


def over_duration(duration: Column | str, limits: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """True above the duration limit (20.00 s is not over); NULL stays NULL."""
    return _col(duration) > F.lit(limits.duration_seconds)
