"""Profiling: stage counts, NULL counts, repeated keys and previews.

Each profile is one aggregation job; NULL counts cover any number of columns
in a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stage_counts(
    classified: DataFrame,
    dimension: DataFrame,
    key: str = "customer_id",
    reason_col: str = "quarantine_reason",
) -> DataFrame:
    """Rows at each stage of a quality run: sales, customers, valid,
    quarantined and current_customers (distinct keys, NULL counted once).

    One pass over the classified facts and one over the dimension; the five
    figures are then laid out as (stage, rows).
    """
    facts = classified.agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(F.col(reason_col).isNull()).alias("valid"),
        F.count_if(F.col(reason_col).isNotNull()).alias("quarantined"),
    )
    per_key = dimension.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    dims = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("customers"),
        F.count(F.lit(1)).alias("current_customers"),
    )
    order = ["sales", "customers", "valid", "quarantined", "current_customers"]
    return facts.crossJoin(dims).select(
        F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).alias("rows")) for s in order]))
    )


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: (column_name, null_rows, total_rows), in one pass.

    The counts are computed as a single wide aggregate and then unpivoted, so
    the table is scanned once however many columns are profiled.
    """
    columns = list(df.columns if columns is None else columns)
    wide = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(columns)],
    )
    stack = F.inline(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_rows"))
                for i, c in enumerate(columns)
            ]
        )
    )
    return wide.select(stack, F.col("__total").alias("total_rows"))


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "rows") -> DataFrame:
    """Key values (NULL being one value) that occur on more than one row."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias(count_name))
        .where(F.col(count_name) > 1)
    )


def repeated_rows_profile(
    df: DataFrame, key: str = "sale_id", landed: str = "ingested_at"
) -> DataFrame:
    """Per non-NULL key on more than one row: rows, distinct whole rows, and
    the first and last landing time. Exact copies collapse map-side first."""
    columns = df.columns
    per_row = (
        df.where(F.col(key).isNotNull())
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        per_row.groupBy(key)
        .agg(
            F.sum("_copies").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.min(landed).alias(f"first_{landed}"),
            F.max(landed).alias(f"last_{landed}"),
        )
        .where(F.col("rows") > 1)
    )


# Every column is written, NULLs included, and times keep their microseconds.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def preview(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """Up to ``n`` rows, any rows unless ``order_by`` is given (NULLs first)."""
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)


def preview_as_json(frames: Mapping[str, tuple[DataFrame, int]]) -> DataFrame:
    """Up to the given number of rows of each frame as (source, row_text), the row as JSON text.

    The rows are taken at once, source by source: that reads only as much of each
    as the few rows need, where a limit within a union would open every file.
    """
    rows = [
        (name, row.text)
        for name, (df, n) in frames.items()
        for row in df.select(F.to_json(F.struct(*df.columns), _JSON_OPTIONS).alias("text")).take(n)
    ]
    spark = next(iter(frames.values()))[0].sparkSession
    return spark.createDataFrame(rows, "source string, row_text string")
