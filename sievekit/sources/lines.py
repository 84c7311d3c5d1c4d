"""Text files as numbered lines, in the form of landed uploads.

Spark splits large files over tasks, so no task knows how many lines precede
its part. Lines are therefore stored once with their order within the part, and
one row for each part then shifts them to their number in the file. That takes a
join of all lines, so its result is stored too: callers read the lines several times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F

from sievekit.sources import layers


def unescaped(path: Column) -> Column:
    """``path`` with its %-escapes resolved; a plus sign is itself."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def text_lines(reader: DataFrameReader, path: str) -> DataFrame:
    """Every line under ``path`` with its file's path and time, and where its part begins."""
    return reader.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path).select(
        unescaped(F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("part"),
        F.col("value").alias("line"),
    )


def numbered(lines: DataFrame, staging: str) -> DataFrame:
    """file_name, arrived_at, line_no (from 1) and line of ``text_lines``, staged in
    the new folder ``staging``."""
    stored = layers.stage(lines.withColumn("place", F.monotonically_increasing_id()), f"{staging}/read")
    parts = stored.groupBy("file_name", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select(
        "file_name", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift")
    )
    shifted = stored.join(shifts, ["file_name", "part"]).select(
        "file_name", "arrived_at", (F.col("place") + F.col("shift")).cast("int").alias("line_no"), "line"
    )
    return layers.stage(shifted, f"{staging}/numbered")
