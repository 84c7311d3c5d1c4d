"""Find the combinations of column values in which rows are rejected more often.

Fixing a further column never matches more rows, so a value that is rare among
the rejected rows cannot be part of a common combination. Such values are left
out first. What remains takes few distinct forms and is counted before it is
spread over all combinations, so the cost of those does not grow with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sievekit.functions.rules import Rule
from sievekit.operators.classify import classify
from sievekit.schemas import REASON_COLUMN


def rejection_hotspots(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.02, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """Per reason, each combination of values of one or more ``columns`` that
    holds at least ``min_share`` of the rows with that reason.

    Output: the reason; ``fixed_columns``, the names of the fixed columns; the
    columns, NULL where not fixed (a fixed value may be NULL too); rejected_rows
    and input_rows that match; rejection_rate in percent; lift, that rate over the
    reason's rate in all rows. Highest lift first. No rejected rows, no result.
    """
    rows = classify(df, rules).select(REASON_COLUMN, *columns)
    common = _common_values(rows, columns, min_share)
    is_common = {
        c: F.when(F.col(c).isNull(), F.lit(None in common[c])).otherwise(
            F.col(c).cast("string").isin([v for v in common[c] if v is not None])
        )
        for c in columns
    }
    bits = {c: 1 << place for place, c in enumerate(columns)}
    rare = sum((F.when(is_common[c], 0).otherwise(bits[c]) for c in columns), F.lit(0))
    forms = (
        rows.select(REASON_COLUMN, rare.alias("rare"), *[F.when(is_common[c], F.col(c)).alias(c) for c in columns])
        .groupBy(REASON_COLUMN, "rare", *columns)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    choices = F.sequence(F.lit(1), F.lit((1 << len(columns)) - 1))
    usable = F.filter(choices, lambda fixed: fixed.bitwiseAND(F.col("rare")) == 0)

    def is_fixed(column: str):
        return F.col("fixed").bitwiseAND(F.lit(bits[column])) != 0

    matches = (
        forms.withColumn("fixed", F.explode(usable))
        .select(REASON_COLUMN, "n", "fixed", *[F.when(is_fixed(c), F.col(c)).alias(c) for c in columns])
        .groupBy(REASON_COLUMN, "fixed", *columns)
        .agg(F.sum("n").alias("rejected_rows"))
        .withColumn("input_rows", F.sum("rejected_rows").over(Window.partitionBy("fixed", *columns)))
    )
    rate = F.col("rejected_rows") / F.col("input_rows") * 100
    return (
        matches.join(F.broadcast(_reason_totals(rows)), REASON_COLUMN)
        .where(F.col("rejected_rows") / F.col("reason_rows") >= min_share)
        .select(
            REASON_COLUMN,
            F.concat_ws(",", *[F.when(is_fixed(c), F.lit(c)) for c in columns]).alias("fixed_columns"),
            *columns, "rejected_rows", "input_rows", rate.alias("rejection_rate"),
            (rate / (F.col("reason_rows") / F.col("all_rows") * 100)).alias("lift"),
        )
        .orderBy(F.col("lift").desc())
    )


def _reason_totals(rows: DataFrame) -> DataFrame:
    """Rows per reason and in all; one row per rule at most."""
    counts = rows.groupBy(REASON_COLUMN).agg(F.count(F.lit(1)).alias("reason_rows"))
    return counts.withColumn("all_rows", F.sum("reason_rows").over(Window.partitionBy()))


def _common_values(rows: DataFrame, columns: Sequence[str], min_share: float) -> dict[str, set[str | None]]:
    """Per column, the values (as text) held by ``min_share`` of the rows of some
    reason: at most 1 / ``min_share`` for each reason."""
    pairs = [F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns]
    counts = (
        rows.where(F.col(REASON_COLUMN).isNotNull())
        .select(REASON_COLUMN, F.explode(F.array(*pairs)).alias("pair"))
        .groupBy(REASON_COLUMN, "pair")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    found = (
        counts.join(F.broadcast(_reason_totals(rows)), REASON_COLUMN)
        .where(F.col("n") / F.col("reason_rows") >= min_share)
        .select("pair.*")
        .collect()
    )
    return {c: {r["value"] for r in found if r["column"] == c} for c in columns}
