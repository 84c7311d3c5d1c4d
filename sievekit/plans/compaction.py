"""Rewrite a layer that many small batches have written into few files."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sievekit.settings import new_work_dir
from sievekit.sources import layers

_MONTH = "landing_month"

# Months have few files each, so several are rewritten at once to keep the cluster busy.
MONTHS_AT_ONCE = 8


class CompactionFailed(RuntimeError):
    """The rewritten layer does not hold the rows of the stored one."""


def compact(
    spark: SparkSession, stored: str, target: str, schema: T.StructType, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Rewrite the sales layer ``stored`` to the new folder ``target``, partitioned by landing
    month, with at most one file per started ``rows_per_file`` rows of a month.

    ``stored`` is only read, so it stays complete whenever the job breaks off; readers
    move to ``target`` once this returns. Raises ``CompactionFailed`` if the rows differ.

    Output, one row per landing month: rows and revenue as read back, files_before, files_after.
    """
    month = F.trunc(F.col("ingested_at").cast("date"), "month").alias(_MONTH)
    names = [f.name for f in schema.fields]
    layer = spark.read.schema(schema).parquet(stored).select(*names, month)
    before = layers.stage(_figures(layer, names), new_work_dir(spark, "compaction"))

    # Only the files of a month are read for it and joined into fewer, so no row is shuffled.
    def rewrite(of: Row) -> None:
        rows = layer.where(F.col("_metadata.file_path").isin(of.paths) & F.col(_MONTH).eqNullSafe(F.lit(of[_MONTH])))
        folder = f"{target}/{_MONTH}={'__HIVE_DEFAULT_PARTITION__' if of[_MONTH] is None else of[_MONTH]}"
        rows.select(*names).coalesce(math.ceil(of.rows / rows_per_file)).write.parquet(folder)

    months = before.select(_MONTH, "rows", "paths").collect()
    if not months:
        layer.write.partitionBy(_MONTH).parquet(target)
    with ThreadPoolExecutor(MONTHS_AT_ONCE) as pool:
        list(pool.map(rewrite, months))

    after = _figures(spark.read.schema(schema).parquet(target).select(*names, month), names)
    both = before.alias("b").join(after.alias("a"), F.col(f"b.{_MONTH}").eqNullSafe(F.col(f"a.{_MONTH}")), "full")
    compared = layers.stage(both.select(
        F.coalesce(f"a.{_MONTH}", f"b.{_MONTH}").alias(_MONTH), "a.rows", "a.revenue",
        F.col("b.files").alias("files_before"), F.col("a.files").alias("files_after"),
        (F.col("a.rows").eqNullSafe(F.col("b.rows")) & F.col("a.content").eqNullSafe(F.col("b.content"))).alias("same"),
    ), new_work_dir(spark, "compaction"))
    changed = compared.where(~F.col("same")).select(F.col(_MONTH).cast("string")).limit(5).collect()
    if changed:
        raise CompactionFailed(f"rows differ after the rewrite of {[r[0] for r in changed]}")
    return compared.drop("same")


def _figures(layer: DataFrame, names: list[str]) -> DataFrame:
    """Rows, revenue and files per month, their paths, and a sum over the rows' hashes that tells their content."""
    return layer.select("*", F.col("_metadata.file_path").alias("file")).groupBy(_MONTH, "file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_amount").alias("revenue"),
        F.sum(F.xxhash64(*names).cast("decimal(28,0)")).alias("content"),
    ).groupBy(_MONTH).agg(
        F.sum("rows").alias("rows"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.count(F.lit(1)).alias("files"),
        F.collect_list("file").alias("paths"),
        F.sum("content").alias("content"),
    )
