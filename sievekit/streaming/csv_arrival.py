"""Sales CSV files processed as they land, corrected files included.

A file sent again under an earlier name replaces all that the earlier one
contributed. Each micro-batch stores the rows and the header verdict of its
files under its own id, and readers take the rows of the latest upload of each
name. A file of zero bytes is an upload without a header: it adds no rows, but takes
the place of an earlier one. So the result depends neither on how files fall into batches nor on where
the stream stops, and a replayed batch only replaces itself.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sievekit.functions.rates import DEFAULT_THRESHOLDS, FAILED, Thresholds, logged_rate
from sievekit.operators import landed
from sievekit.operators.enrich import enrich
from sievekit.plans.recovery import LINE_LAYERS_SCHEMA
from sievekit.schemas import RUN_RECORD_SCHEMA
from sievekit.sources import layers, runlog
from sievekit.sources.lines import numbered, text_lines, unescaped
from sievekit.streaming.arrival import UPLOAD_SCHEMA, upload_metrics
from sievekit.streaming.sources import batch_path, files_of_batch, read_batches, write_batch

STORED_SCHEMA = T.StructType([f for f in LINE_LAYERS_SCHEMA.fields if f.name != "recovered"])


def by_base_name(lines: DataFrame) -> DataFrame:
    """Lines whose ``file_name`` is the last part of their path. Files of one name
    in different subfolders are then uploads of one file, the last changed one counting."""
    return lines.withColumn("file_name", F.substring_index("file_name", "/", -1))


@dataclass(frozen=True)
class CsvArrivalSpec:
    """landing: folder the CSV files land in, each under a new path; out_root: where
    batches write; customers: returns the customer versions, reread for every batch;
    uploads: sets ``file_name`` and ``arrived_at`` of lines that come with path and file time."""

    landing: str
    out_root: str
    checkpoint: str
    customers: Callable[[], DataFrame]
    uploads: Callable[[DataFrame], DataFrame] = by_base_name
    thresholds: Thresholds = DEFAULT_THRESHOLDS
    max_files_per_trigger: int = 1000

    def path(self, part: str) -> str:
        return f"{self.out_root.rstrip('/')}/{part}"


def process_batch(spark: SparkSession, spec: CsvArrivalSpec, batch: DataFrame, batch_id: int) -> None:
    """Store the rows, header verdicts and run records of the files of one micro-batch."""
    started = time.monotonic()
    lines = numbered(batch, f"{spec.path('lines')}/{batch_id}-{uuid.uuid4()}")
    verdicts = landed.header_checks(spec.uploads(lines))
    silent = spec.uploads(files_without_lines(spark, spec, lines, batch_id)).select(
        *landed.UPLOAD_KEYS, F.lit(None).cast("boolean").alias("header_ok"), F.lit(0).cast("bigint").alias("data_lines")
    )
    write_batch(verdicts.unionByName(silent), spec.path("uploads"), batch_id)
    lines = spec.uploads(lines)
    rows = landed.judged(landed.parse_lines(lines, keep_line=True), spec.customers())
    write_batch(rows.select(*STORED_SCHEMA.names), spec.path("layers"), batch_id, partition_by=["layer"])
    runlog.write_batch_runs(upload_records(spark, spec, batch_id, started), spec.path("log"), batch_id)


def files_without_lines(spark: SparkSession, spec: CsvArrivalSpec, lines: DataFrame, batch_id: int) -> DataFrame:
    """The batch's files of zero bytes, in the columns of ``lines``."""
    files = files_of_batch(spark, spec.checkpoint, batch_id).select(
        unescaped(F.col("path")).alias("file_name"), F.col("modified_at").alias("arrived_at"),
        F.lit(None).cast("int").alias("line_no"), F.lit(None).cast("string").alias("line"),
    )
    # The log and the text source differ in the slashes after the scheme.
    place = F.regexp_replace("file_name", "^([^:/]+):/+", "$1:/").alias("place")
    known = lines.select(place).distinct()
    return files.withColumn("place", place).join(known, "place", "left_anti").drop("place")


def upload_records(spark: SparkSession, spec: CsvArrivalSpec, batch_id: int, started: float) -> DataFrame:
    """A run record for each upload of a stored batch: FAILED if its header was
    rejected or if the layers hold another number of rows than it has data lines."""
    checked = T.StructType([*UPLOAD_SCHEMA.fields, T.StructField("data_lines", T.LongType())])
    uploads = spark.read.schema(checked).parquet(batch_path(spec.path("uploads"), batch_id))
    stored = spark.read.schema(STORED_SCHEMA).parquet(batch_path(spec.path("layers"), batch_id))
    metrics = upload_metrics(uploads, stored, spec.thresholds)
    both = metrics.join(uploads.select(*landed.UPLOAD_KEYS, "header_ok", "data_lines"), list(landed.UPLOAD_KEYS))
    sound = F.coalesce("header_ok", F.lit(True)) & (F.col("data_lines") == F.col("input_rows"))
    return both.select(
        F.sha2(landed.upload_id(), 256).alias("run_id"), F.current_timestamp().alias("run_at"),
        F.when(F.col("header_ok"), F.col("data_lines")).otherwise(0).alias("input_rows"),
        "trusted_rows", "quarantine_rows", logged_rate(F.col("rejection_rate")).alias("rejection_rate"),
        "rejections_by_reason", F.when(sound, F.col("status")).otherwise(FAILED).alias("status"),
        F.lit(round(time.monotonic() - started, 2)).alias("duration_seconds"),
    ).select(*RUN_RECORD_SCHEMA.names)


def start_csv_arrival(spark: SparkSession, spec: CsvArrivalSpec, available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what has landed and stops,
    otherwise it keeps polling every minute."""
    reader = spark.readStream.option("maxFilesPerTrigger", str(spec.max_files_per_trigger))
    writer = text_lines(reader, spec.landing).writeStream.option("checkpointLocation", spec.checkpoint)
    writer = writer.foreachBatch(lambda batch, batch_id: process_batch(spark, spec, batch, batch_id))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_lines(spark: SparkSession, spec: CsvArrivalSpec) -> DataFrame:
    """The lines of the latest upload of each file name, with their layer; a file
    whose latest header was rejected is one row of the layer ``rejected file``.

    Few uploads are corrected. Those replaced are stored in a folder of their own first, so
    that Spark knows their size and need not shuffle all lines to leave theirs out.
    """
    uploads = read_batches(spark, spec.path("uploads"), UPLOAD_SCHEMA)
    newest = F.max(F.struct("arrived_at", "header_ok")).alias("newest")
    latest = uploads.groupBy("file_name").agg(newest).select("file_name", "newest.*")
    replaced = enrich(uploads, latest, "file_name", ("arrived_at",), "_latest_")
    replaced = replaced.where(F.col("arrived_at") < F.col("_latest_arrived_at")).select(*landed.UPLOAD_KEYS).distinct()
    replaced = layers.stage(replaced, f"{spec.path('replaced')}/{uuid.uuid4()}")
    rows = read_batches(spark, spec.path("layers"), STORED_SCHEMA).select(*STORED_SCHEMA.names)
    rows = rows.join(replaced, list(landed.UPLOAD_KEYS), "left_anti").select(*STORED_SCHEMA.names)
    rejected = latest.where(~F.col("header_ok")).select("file_name", "arrived_at", F.lit("rejected file").alias("layer"))
    return rows.unionByName(rejected, allowMissingColumns=True)
