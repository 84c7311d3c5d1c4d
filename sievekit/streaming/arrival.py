"""The file-arrival flow: landed uploads processed as a stream, each file once.

Every micro-batch holds the lines of newly landed uploads. For each batch:

1. Of each file name, the earliest upload is processed and entered in a ledger
   with its header verdict; a later upload under that name is ignored. An upload
   may land in several files: later lines of a known upload are accepted, and
   lines that land before their header are held until it does.
2. Lines of accepted uploads are parsed under the declared schema and classified
   ('malformed row', then the sales rules).
3. Valid lines are enriched with the customers current at processing time
   (the dimension is reread for every batch).
4. Trusted rows, quarantined rows, held lines and new ledger entries are written
   under the batch id. A replayed batch overwrites its own folders, so nothing
   is written twice; the stream's checkpoint makes a restart resume after the
   last committed batch.
5. A run record for the batch is computed from what was stored: counts, the
   reason map, the rate, and a FAILED status when the stored counts do not
   reconcile, a trusted customer key is NULL, or a trusted sale key repeats
   within the batch. Uniqueness over the whole layer is left to the batch run.
   The run id is derived from the checkpoint and batch id, so a replay rewrites
   the same record.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sievekit.functions.csvline import header_matches, strip_cr, with_parsed_fields
from sievekit.functions.rates import (
    DEFAULT_THRESHOLDS,
    FAILED,
    Thresholds,
    logged_rate,
    rejection_rate,
    run_status,
)
from sievekit.functions.rules import Rule, landed_sales_rules
from sievekit.operators import landed
from sievekit.operators.classify import classify
from sievekit.operators.enrich import enrich
from sievekit.operators.latest import latest_per_key
from sievekit.plans.quality_run import layer_checks
from sievekit.schemas import (
    ENRICHED_COLUMNS,
    LANDED_LINE_SCHEMA,
    REASON_COLUMN,
    SALES_FILE_COLUMNS,
    SALES_FILE_SCHEMA,
)
from sievekit.sources import runlog
from sievekit.streaming.sources import batch_path, landed_stream, read_batches, write_batch

LINE_KEYS = ["file_name", "arrived_at", "line_no"]

STORED_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField(REASON_COLUMN, T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        *SALES_FILE_SCHEMA.fields,
        *[T.StructField(c, T.StringType()) for c in ENRICHED_COLUMNS],
    ]
)

# One row for each file name: the upload of it that is processed.
UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("header_ok", T.BooleanType()),
    ]
)


@dataclass(frozen=True)
class ArrivalSpec:
    """landing: folder the line files land in; out_root: where batches write;
    customers: returns the customer versions, reread for every batch."""

    landing: str
    out_root: str
    checkpoint: str
    customers: Callable[[], DataFrame]
    rules: tuple[Rule, ...] = field(default_factory=lambda: landed_sales_rules("malformed"))
    thresholds: Thresholds = DEFAULT_THRESHOLDS
    max_files_per_trigger: int | None = 1

    def path(self, part: str) -> str:
        return f"{self.out_root.rstrip('/')}/{part}"


def known_uploads(lines: DataFrame, seen: DataFrame) -> DataFrame:
    """The uploads that ``lines`` opens: for each name not in ``seen``, the
    earliest upload, once its header line has landed."""
    earliest = (
        lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at")).join(seen, "file_name", "left_anti")
    )
    headers = lines.where(F.col("line_no") == 1).groupBy("file_name", "arrived_at").agg(
        F.max(header_matches(F.col("line"), SALES_FILE_COLUMNS)).alias("header_ok")
    )
    return headers.join(earliest, ["file_name", "arrived_at"]).select("file_name", "arrived_at", "header_ok")


def process_batch(spark: SparkSession, spec: ArrivalSpec, lines: DataFrame, batch_id: int) -> None:
    """Handle one micro-batch of landed lines (steps 1-5 of the module doc)."""
    started = time.monotonic()
    held = read_batches(spark, spec.path("held"), LANDED_LINE_SCHEMA, before=batch_id)
    held = held.where(F.col("batch_id") == batch_id - 1)
    lines = lines.unionByName(held.drop("batch_id"))
    seen = read_batches(spark, spec.path("uploads"), UPLOAD_SCHEMA, before=batch_id).drop("batch_id")
    write_batch(known_uploads(lines, seen), spec.path("uploads"), batch_id)
    known = read_batches(spark, spec.path("uploads"), UPLOAD_SCHEMA, before=batch_id + 1)
    # The join of ``enrich`` spreads one very large upload over many tasks.
    marked = enrich(lines, known, key="file_name", columns=("arrived_at", "header_ok"), prefix="_first_")
    marked = marked.persist(StorageLevel.MEMORY_AND_DISK)
    classified = None
    try:
        waiting = marked.where(F.col("_first_arrived_at").isNull())
        write_batch(waiting.select(*LANDED_LINE_SCHEMA.names), spec.path("held"), batch_id)
        data = marked.where(
            (F.col("_first_arrived_at") == F.col("arrived_at")) & F.col("_first_header_ok") & landed.is_data_line()
        )
        parsed = with_parsed_fields(data, strip_cr(F.col("line")), SALES_FILE_SCHEMA, [*LINE_KEYS, "line"])
        classified = classify(parsed, spec.rules).persist(StorageLevel.MEMORY_AND_DISK)
        current = latest_per_key(spec.customers())
        trusted = enrich(classified.where(F.col(REASON_COLUMN).isNull()), current).withColumn("layer", F.lit("trusted"))
        quarantined = classified.where(F.col(REASON_COLUMN).isNotNull()).withColumn("layer", F.lit("quarantine"))
        for c in ENRICHED_COLUMNS:
            quarantined = quarantined.withColumn(c, F.lit(None).cast("string"))
        stored = [f.name for f in STORED_SCHEMA.fields]
        write_batch(trusted.select(*stored), spec.path("trusted"), batch_id)
        write_batch(quarantined.select(*stored), spec.path("quarantine"), batch_id)
        record = batch_record(spark, spec, batch_id, classified.count(), started)
        runlog.write_batch_runs(record, spec.path("runs"), batch_id)
    finally:
        if classified is not None:
            classified.unpersist()
        marked.unpersist()


def batch_record(spark: SparkSession, spec: ArrivalSpec, batch_id: int, n_in: int, started: float) -> DataFrame:
    """The run record of one stored batch of ``n_in`` data lines (one row, run-record schema)."""
    trusted = spark.read.schema(STORED_SCHEMA).parquet(batch_path(spec.path("trusted"), batch_id))
    quarantined = spark.read.schema(STORED_SCHEMA).parquet(batch_path(spec.path("quarantine"), batch_id))
    t, reasons = layer_checks(trusted, quarantined, "sale_id", "customer_id")
    n_q, n_t = int(sum(reasons.values())), int(t["trusted_rows"])
    failed = n_in != n_t + n_q or t["null_keys"] > 0 or t["repeated_keys"] > 0
    run_id = str(uuid.uuid5(uuid.NAMESPACE_URL, f"{spec.checkpoint}#{batch_id}"))
    one = spark.createDataFrame(
        [(run_id, dt.datetime.now(dt.timezone.utc), n_in, n_t, n_q, reasons,
          round(time.monotonic() - started, 2))],
        "run_id string, run_at timestamp, input_rows bigint, trusted_rows bigint, "
        "quarantine_rows bigint, rejections_by_reason map<string,bigint>, duration_seconds double",
    )
    rate = rejection_rate("quarantine_rows", "input_rows")
    status = F.lit(FAILED) if failed else run_status(rate, spec.thresholds)
    return one.select(
        "run_id", "run_at", "input_rows", "trusted_rows", "quarantine_rows",
        logged_rate(rate).alias("rejection_rate"), "rejections_by_reason",
        status.alias("status"), "duration_seconds",
    )


def batch_runs(spark: SparkSession, spec: ArrivalSpec) -> DataFrame:
    """The run record of every processed batch, from its run log."""
    return runlog.read_runs(spark, spec.path("runs"))


def upload_metrics(uploads: DataFrame, classified: DataFrame, limits: Thresholds) -> DataFrame:
    """Per processed upload: counts, reason map, rate and status; an upload
    with a rejected header or no data lines has zero input rows."""
    per_reason = classified.groupBy("file_name", "arrived_at", REASON_COLUMN).agg(
        F.count(F.lit(1)).alias("rows")
    )
    per_upload = per_reason.groupBy("file_name", "arrived_at").agg(
        F.sum("rows").cast("bigint").alias("input_rows"),
        F.sum(F.when(F.col(REASON_COLUMN).isNull(), F.col("rows"))).cast("bigint").alias("trusted_rows"),
        F.map_from_entries(
            F.collect_list(F.when(F.col(REASON_COLUMN).isNotNull(), F.struct(REASON_COLUMN, "rows")))
        ).alias("rejections_by_reason"),
    )
    out = uploads.select("file_name", "arrived_at").join(
        per_upload, on=["file_name", "arrived_at"], how="left"
    )
    n = F.coalesce(F.col("input_rows"), F.lit(0)).cast("bigint")
    t = F.coalesce(F.col("trusted_rows"), F.lit(0)).cast("bigint")
    rate = rejection_rate(n - t, n)
    return out.select(
        "file_name", "arrived_at",
        n.alias("input_rows"), t.alias("trusted_rows"), (n - t).alias("quarantine_rows"),
        F.coalesce(F.col("rejections_by_reason"), F.create_map().cast("map<string,bigint>"))
        .alias("rejections_by_reason"),
        rate.alias("rejection_rate"), run_status(rate, limits).alias("status"),
    )


def start_file_arrival(spark: SparkSession, spec: ArrivalSpec, available_now: bool = True) -> StreamingQuery:
    """Start the stream; ``available_now`` processes what has landed and stops,
    otherwise it keeps polling every minute."""
    stream = landed_stream(spark, spec.landing, LANDED_LINE_SCHEMA, spec.max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(spark, spec, df, bid))
        .option("checkpointLocation", spec.checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_file_arrival(spark: SparkSession, spec: ArrivalSpec) -> None:
    """Process every upload landed so far, then stop."""
    query = start_file_arrival(spark, spec)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stored_lines(spark: SparkSession, spec: ArrivalSpec) -> DataFrame:
    """Every line the stream stored, trusted and quarantined, without batch ids."""
    stored = [f.name for f in STORED_SCHEMA.fields]
    t = read_batches(spark, spec.path("trusted"), STORED_SCHEMA).select(*stored)
    q = read_batches(spark, spec.path("quarantine"), STORED_SCHEMA).select(*stored)
    return t.unionByName(q)


def file_metrics(spark: SparkSession, spec: ArrivalSpec) -> DataFrame:
    """Metrics of every processed upload, from all of its stored lines."""
    uploads = read_batches(spark, spec.path("uploads"), UPLOAD_SCHEMA)
    return upload_metrics(uploads, stored_lines(spark, spec), spec.thresholds)


def held_lines(spark: SparkSession, spec: ArrivalSpec) -> DataFrame:
    """Lines still waiting for the header of their upload."""
    held = read_batches(spark, spec.path("held"), LANDED_LINE_SCHEMA)
    last = spark.read.schema("run_id string, batch_id long").json(spec.path("runs")).agg(F.max("batch_id")).first()[0]
    return held.where(F.col("batch_id") == last).drop("batch_id")


def arrival_result(spark: SparkSession, spec: ArrivalSpec) -> DataFrame:
    """The stored lines in report form: layer, reason, file, line number, the
    ten sales fields and the customer attributes."""
    return stored_lines(spark, spec).select(
        "layer", REASON_COLUMN, "file_name", "line_no", *SALES_FILE_COLUMNS, *ENRICHED_COLUMNS
    )
