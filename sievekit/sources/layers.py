"""Trusted and quarantine layers as Parquet.

Writes go to a new folder unless the caller asks to replace an existing layer;
reads always reopen the folder with a declared schema, so a checker sees what
is stored (not the plan that wrote it) and an empty layer still reads back as
zero rows with its columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _gathered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` with the rows of a partition together, large ones split by size,
    so that a partition gets few files."""
    return df.hint("rebalance", *partition_by)


def write_layer(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None, replace: bool = False
) -> None:
    """Write one layer as Parquet to ``path``.

    The folder must be new unless ``replace`` is set, in which case what it
    held is replaced; nothing is removed without that explicit choice.
    """
    if partition_by:
        df = _gathered(df, partition_by)
    writer = df.write.mode("overwrite" if replace else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_layers(
    trusted: DataFrame,
    quarantined: DataFrame,
    trusted_path: str,
    quarantine_path: str,
    partition_by: Sequence[str] | None = None,
    replace: bool = False,
) -> None:
    """Write the trusted layer, then the quarantine layer (replacing earlier
    content only when ``replace`` is set)."""
    write_layer(trusted, trusted_path, partition_by, replace)
    write_layer(quarantined, quarantine_path, partition_by, replace)


def read_layer(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reopen a stored layer with its declared schema."""
    return spark.read.schema(schema).parquet(path)


def read_layers(
    spark: SparkSession,
    trusted_path: str,
    quarantine_path: str,
    trusted_schema: T.StructType,
    quarantine_schema: T.StructType,
) -> tuple[DataFrame, DataFrame]:
    """(trusted, quarantine) as stored."""
    return (
        read_layer(spark, trusted_path, trusted_schema),
        read_layer(spark, quarantine_path, quarantine_schema),
    )


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` and continue from the stored copy.

    Used after expensive row-level work (such as parsing raw lines) that
    several later jobs read: each reads the stored rows instead of redoing the
    work, the lineage is cut, and later filters are not pushed back into the
    parsing expressions.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in ``df``; others stay untouched.

    Uses dynamic partition overwrite, set on this write alone. This replaces
    data by design: call it on a layer the caller owns and means to update.
    """
    (
        _gathered(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def replace_partition_range(
    df: DataFrame, path: str, column: str, first, last, schema: T.StructType
) -> None:
    """Make the ``column`` partitions of the layer at ``path`` between ``first``
    and ``last`` (inclusive) hold exactly the rows of ``df``.

    Partitions present in ``df`` are replaced by dynamic overwrite. A partition
    in the range that the layer holds but ``df`` does not (every row of that
    day is now quarantined, say) is then replaced by an empty one. Those days
    are found with a partition-pruned query and are at most the days of the
    range, so the loop over them is bounded by the range, not by the data.
    Partitions outside the range are never touched.
    """
    in_range = F.col(column).between(F.lit(first), F.lit(last))
    rebuilt = df.where(in_range)
    replace_partitions(rebuilt, path, [column])
    stored = read_layer(df.sparkSession, path, schema).where(in_range).select(column).distinct()
    stale = stored.join(rebuilt.select(column).distinct(), column, "left_anti").collect()
    empty = df.sparkSession.createDataFrame([], schema).drop(column)
    for row in stale:
        value = row[column]
        empty.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{column}={value}")
