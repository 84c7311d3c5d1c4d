"""The batch quality run fed from sales files instead of a table."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.functions.rules import landed_sales_rules
from sievekit.operators import landed
from sievekit.plans.quality_run import RunResult, RunSpec, run_quality
from sievekit.sources import layers
from sievekit.sources.lines import numbered, text_lines

log = logging.getLogger(__name__)


def rejected_path(root: str) -> str:
    """Where a run under ``root`` reports the uploads whose header it rejected."""
    return f"{root}/rejected_uploads"


def run_lines(
    spark: SparkSession, lines: DataFrame, customers: DataFrame, root: str,
    database: str | None = None, table: str | None = None,
    raise_on_failure: bool = True, started: float | None = None,
) -> RunResult:
    """Run over landed lines (file_name, arrived_at, line_no, line), writing under the new folder ``root``.

    Uploads with a mismatched header are reported in ``rejected_path`` and add no
    rows. Accepted lines are parsed once and staged; malformed lines are
    quarantined whole with their raw text; the rest follows ``run_quality``.
    """
    started = time.monotonic() if started is None else started
    verdicts = landed.header_checks(lines)
    verdicts.where(~F.col("header_ok")).write.parquet(rejected_path(root))
    rejected = spark.read.parquet(rejected_path(root)).count()
    if rejected:
        log.warning("%d uploads rejected for a mismatched header; see %s", rejected, rejected_path(root))
    parsed = layers.stage(landed.parse_lines(lines, keep_line=True), f"{root}/parsed")
    spec = RunSpec(
        output_root=f"{root}/layers", log_dir=f"{root}/log", database=database, table=table,
        rules=landed_sales_rules("malformed"), trusted_drop=("line", "malformed"),
    )
    return run_quality(spark, parsed, customers, spec, raise_on_failure=raise_on_failure, started=started)


def run_csv_folder(
    spark: SparkSession, sales_path: str, customers: DataFrame, root: str,
    database: str | None = None, table: str | None = None, raise_on_failure: bool = True,
) -> RunResult:
    """The run over all CSV files under ``sales_path``; a file's path is its name.

    Each physical line is one row, so a quoted field that holds a line break
    makes its lines malformed.
    """
    started = time.monotonic()
    lines = numbered(text_lines(spark.read, sales_path), f"{root}/lines")
    return run_lines(spark, lines, customers, root, database, table, raise_on_failure, started)
