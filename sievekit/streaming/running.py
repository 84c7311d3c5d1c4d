"""Running reports over sales read as a stream.

The report is a streaming aggregation: its state (one row per group) lives in
the checkpoint, so a restart resumes from the last committed batch and no row
is counted twice. Every batch writes the complete current report to a folder of
its own, and readers take the newest.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sievekit.operators.classify import quarantine, valid
from sievekit.schemas import REASON_COLUMN, SALES_SCHEMA
from sievekit.streaming.sources import landed_stream, read_newest_batch, write_batch


def reason_counts(sales: DataFrame) -> DataFrame:
    """Quarantined rows per reason."""
    return quarantine(sales).groupBy(REASON_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


def category_revenue(sales: DataFrame) -> DataFrame:
    """Valid sales per category: count, units and exact revenue."""
    return valid(sales).groupBy("category").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("total_amount").cast("decimal(38,2)").alias("revenue"),
    )


def start_running_report(
    spark: SparkSession,
    landing: str,
    report: Callable[[DataFrame], DataFrame],
    result_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the report over files landing in ``landing``; its batches go to ``result_root``."""
    writer = (
        report(landed_stream(spark, landing, SALES_SCHEMA, max_files_per_trigger))
        .writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, result_root, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_report_to_end(
    spark: SparkSession,
    landing: str,
    report: Callable[[DataFrame], DataFrame],
    result_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    """Process every file landed so far, then return the current report."""
    query = start_running_report(spark, landing, report, result_root, checkpoint, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    schema = report(spark.createDataFrame([], SALES_SCHEMA)).schema
    return read_newest_batch(spark, result_root, schema)
