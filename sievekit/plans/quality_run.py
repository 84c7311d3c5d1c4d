"""The batch quality run.

Classify the sales, quarantine the failures, enrich the valid sales with the
current customers, write both layers, read them back, check them, measure the
run, log it and publish it.

Order and cost:

* The sales input is scanned twice, once per layer write (rules on repeated keys
  store a flagged copy of it first). The input row count is observed during the quarantine write, before its filter, instead of by a
  separate count.
* Checks and metrics are computed from the layers as stored: one grouped
  aggregation of the trusted layer by ``sale_id`` gives its row count, its NULL
  customer keys and its repeated keys together; one tiny aggregation of the
  quarantine gives the reason map.
* Each run writes to its own folder. The catalog table and the publication
  record move to that folder only when the checks pass, so a failed run never
  replaces the last good layers.
* Every run is logged, FAILED and CRITICAL ones included, before the run raises.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sievekit.functions.rates import (
    CRITICAL,
    DEFAULT_THRESHOLDS,
    FAILED,
    Thresholds,
    logged_rate,
    rejection_rate,
    run_status,
)
from sievekit.functions.rules import RepeatRule, Rule, repeat_flag, sales_rules
from sievekit.operators.classify import quarantine, valid
from sievekit.operators.enrich import enrich
from sievekit.operators.latest import latest_per_key
from sievekit.operators.repeats import with_repeat_flags
from sievekit.schemas import REASON_COLUMN, RUN_RECORD_SCHEMA
from sievekit.sources import catalog, layers, runlog

log = logging.getLogger(__name__)


class RunFailed(RuntimeError):
    """Raised after a run was logged as FAILED or CRITICAL."""

    def __init__(self, record: dict):
        self.record = record
        super().__init__(
            f"quality run {record['run_id']} ended {record['status']}: "
            f"rate {record['rejection_rate']}%, checks {record.get('failed_checks')}"
        )


@dataclass(frozen=True)
class RunSpec:
    """Where a run writes and how it judges.

    output_root: folder under which each run writes ``runs/<run_id>/trusted``
        and ``runs/<run_id>/quarantine``, and the publication record.
    log_dir: the run log (JSON documents, append-only).
    database, table: catalog name of the published trusted layer, if any.
    partition_by: partition columns of both layers, if any.
    """

    output_root: str
    log_dir: str
    database: str | None = None
    table: str | None = None
    thresholds: Thresholds = DEFAULT_THRESHOLDS
    rules: Sequence[Rule] = field(default_factory=sales_rules)
    partition_by: Sequence[str] | None = None
    key: str = "customer_id"
    unique_key: str = "sale_id"
    trusted_drop: Sequence[str] = ()


@dataclass
class RunResult:
    """What a run logged, the check rows it computed, where it wrote, and
    whether it was published."""

    record: dict
    checks: list[dict]
    trusted_path: str
    quarantine_path: str
    published: bool

    def record_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([self.record_row()], RUN_RECORD_SCHEMA)

    def record_row(self) -> tuple:
        return tuple(self.record[f.name] for f in RUN_RECORD_SCHEMA.fields)


def publications_path(output_root: str) -> str:
    return f"{output_root.rstrip('/')}/_published"


def published_layers(spark: SparkSession, output_root: str) -> DataFrame:
    """Every publication, newest last: run_id, published_at, trusted and
    quarantine paths; empty when nothing was published yet."""
    schema = "run_id string, published_at timestamp, trusted_path string, quarantine_path string"
    try:
        pubs = spark.read.schema(schema).json(publications_path(output_root))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    return pubs.orderBy("published_at")


def layer_checks(
    trusted: DataFrame, quarantined: DataFrame, unique_key: str, key: str,
    reason_col: str = REASON_COLUMN,
) -> tuple[dict, dict]:
    """Stats of the stored layers in two small jobs.

    Returns ({trusted_rows, null_keys, repeated_keys}, {reason: rows}).
    """
    per_key = trusted.groupBy(unique_key).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col(key).isNull()).alias("_null")
    )
    stats = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("trusted_rows"),
        F.coalesce(F.sum("_null"), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count_if(F.col("_n") > 1).alias("repeated_keys"),
    ).first().asDict()
    reasons = {
        r[reason_col]: r["rows"]
        for r in quarantined.groupBy(reason_col).agg(F.count(F.lit(1)).alias("rows")).collect()
    }
    return stats, reasons


def run_quality(
    spark: SparkSession,
    sales: DataFrame,
    customers: DataFrame,
    spec: RunSpec,
    raise_on_failure: bool = True,
    started: float | None = None,
) -> RunResult:
    """Run the whole flow once and return the logged record and check rows."""
    started = time.monotonic() if started is None else started
    run_id = str(uuid.uuid4())
    run_at = dt.datetime.now(dt.timezone.utc)
    run_dir = f"{spec.output_root.rstrip('/')}/runs/{run_id}"
    trusted_path, quarantine_path = f"{run_dir}/trusted", f"{run_dir}/quarantine"

    try:
        seen = Observation("input")
        observed_sales = sales.observe(seen, F.count(F.lit(1)).alias("input_rows"))
        flags = [repeat_flag(rule.key) for rule in spec.rules if isinstance(rule, RepeatRule)]
        if flags:
            observed_sales = sales = with_repeat_flags(observed_sales, spec.rules, f"{run_dir}/flagged")
        quarantined = quarantine(observed_sales, spec.rules).drop(*flags)
        trusted = enrich(
            valid(sales, spec.rules).drop(*spec.trusted_drop, *flags),
            latest_per_key(customers, [spec.key]),
            key=spec.key,
        )

        layers.write_layer(trusted, trusted_path, spec.partition_by)
        layers.write_layer(quarantined, quarantine_path, spec.partition_by)
        input_rows = int(seen.get["input_rows"])

        stored_trusted, stored_quarantine = layers.read_layers(
            spark, trusted_path, quarantine_path, trusted.schema, quarantined.schema
        )
        stats, reasons = layer_checks(stored_trusted, stored_quarantine, spec.unique_key, spec.key)
    except Exception as err:
        # The run broke before it could be checked: log it as FAILED, then raise.
        record = {
            "run_id": run_id, "run_at": run_at, "input_rows": None, "trusted_rows": None,
            "quarantine_rows": None, "rejection_rate": None, "rejections_by_reason": None,
            "status": FAILED, "duration_seconds": round(time.monotonic() - started, 2),
        }
        broken = RunResult(record, [], trusted_path, quarantine_path, published=False)
        runlog.append_runs(broken.record_frame(spark).coalesce(1), spec.log_dir)
        raise RunFailed(dict(record, failed_checks=[f"error: {type(err).__name__}"])) from err
    quarantine_rows = int(sum(reasons.values()))
    trusted_rows = int(stats["trusted_rows"])

    checks = [
        _row("reconciliation", trusted_rows + quarantine_rows, input_rows, "error"),
        _row(f"not_null_{spec.key}", stats["null_keys"], 0, "error"),
        _row(f"unique_{spec.unique_key}", stats["repeated_keys"], 0, "error"),
    ]
    failed = [c["check"] for c in checks if not c["passed"]]

    one = spark.createDataFrame([(quarantine_rows, input_rows)], "q bigint, n bigint")
    rate_row = one.select(
        rejection_rate("q", "n").alias("rate"),
        logged_rate(rejection_rate("q", "n")).alias("logged"),
        run_status(rejection_rate("q", "n"), spec.thresholds).alias("status"),
    ).first()
    status = FAILED if failed else rate_row["status"]

    duration = round(time.monotonic() - started, 2)
    if duration > spec.thresholds.duration_seconds:
        log.warning("run %s took %.2fs, above the %.2fs limit", run_id, duration,
                    spec.thresholds.duration_seconds)

    record = {
        "run_id": run_id,
        "run_at": run_at,
        "input_rows": input_rows,
        "trusted_rows": trusted_rows,
        "quarantine_rows": quarantine_rows,
        "rejection_rate": float(rate_row["logged"]),
        "rejections_by_reason": {k: int(v) for k, v in reasons.items()},
        "status": status,
        "duration_seconds": duration,
    }
    result = RunResult(record, checks, trusted_path, quarantine_path, published=False)
    runlog.append_runs(result.record_frame(spark).coalesce(1), spec.log_dir)

    if status not in (FAILED, CRITICAL):
        publish(spark, spec, run_id, trusted_path, quarantine_path)
        result.published = True
    elif raise_on_failure:
        record = dict(record, failed_checks=failed)
        raise RunFailed(record)
    return result


def publish(spark: SparkSession, spec: RunSpec, run_id: str, trusted_path: str,
            quarantine_path: str) -> None:
    """Record the run's layers as the current ones and point the catalog at them."""
    entry = spark.createDataFrame(
        [(run_id, dt.datetime.now(dt.timezone.utc), trusted_path, quarantine_path)],
        "run_id string, published_at timestamp, trusted_path string, quarantine_path string",
    )
    entry.coalesce(1).write.mode("append").json(publications_path(spec.output_root))
    if spec.database and spec.table:
        catalog.register_table(
            spark, spec.database, spec.table, trusted_path,
            database_location=f"{spec.output_root.rstrip('/')}/_catalog/{spec.database}.db",
        )


def _row(name: str, observed: int, expected: int, severity: str) -> dict:
    return {
        "check": name,
        "observed": int(observed),
        "expected": int(expected),
        "severity": severity,
        "passed": int(observed) == int(expected),
    }
