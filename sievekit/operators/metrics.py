"""Run metrics: counts, the reason map and the rejection rate.

Metrics are DataFrames with one row per run, so the same expressions grade one
run or a whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievekit.functions.rates import logged_rate, rejection_rate
from sievekit.schemas import REASON_COLUMN


def reason_counts(quarantined: DataFrame, reason_col: str = REASON_COLUMN) -> DataFrame:
    """(reason, rows) per reason present in a classified or quarantined frame."""
    return (
        quarantined.where(F.col(reason_col).isNotNull())
        .groupBy(reason_col)
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def ranked_reasons(quarantined: DataFrame, reason_col: str = REASON_COLUMN) -> DataFrame:
    """Reasons by descending row count (ties by reason text)."""
    return reason_counts(quarantined, reason_col).orderBy(F.col("rows").desc(), F.col(reason_col))


def reason_map(quarantined: DataFrame, reason_col: str = REASON_COLUMN) -> DataFrame:
    """One row holding ``rejections_by_reason``: reason -> rows, present reasons only.

    The map has one entry per distinct reason, a small fixed set, so the final
    single-row aggregate stays tiny whatever the data volume.
    """
    counts = reason_counts(quarantined, reason_col)
    return counts.agg(
        F.coalesce(
            F.map_from_entries(F.collect_list(F.struct(F.col(reason_col), F.col("rows")))),
            F.create_map().cast("map<string,bigint>"),
        ).alias("rejections_by_reason")
    )


def run_metrics_one_pass(classified: DataFrame, reason_col: str = REASON_COLUMN) -> DataFrame:
    """The same metrics from one scan of a classified frame.

    Rows are counted per reason (NULL meaning valid) with map-side partial
    counts, so the shuffle carries a handful of rows per task; every figure is
    then derived from those few groups. Trusted rows equal valid rows because
    enrichment never multiplies rows.
    """
    per_reason = classified.groupBy(reason_col).agg(F.count(F.lit(1)).alias("rows"))
    totals = per_reason.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("input_rows"),
        F.coalesce(F.sum(F.when(F.col(reason_col).isNull(), F.col("rows"))), F.lit(0))
        .cast("bigint").alias("trusted_rows"),
        F.coalesce(F.sum(F.when(F.col(reason_col).isNotNull(), F.col("rows"))), F.lit(0))
        .cast("bigint").alias("quarantine_rows"),
        F.coalesce(
            F.map_from_entries(
                F.collect_list(F.when(F.col(reason_col).isNotNull(), F.struct(reason_col, "rows")))
            ),
            F.create_map().cast("map<string,bigint>"),
        ).alias("rejections_by_reason"),
    )
    rate = rejection_rate("quarantine_rows", "input_rows")
    return totals.select(
        "input_rows", "trusted_rows", "quarantine_rows", "rejections_by_reason",
        rate.alias("rejection_rate"), logged_rate(rate).alias("logged_rate"),
    )


def run_metrics(
    input_rows: DataFrame, trusted: DataFrame, quarantined: DataFrame,
    reason_col: str = REASON_COLUMN,
) -> DataFrame:
    """One row: input_rows, trusted_rows, quarantine_rows, rejections_by_reason,
    rejection_rate (unrounded) and logged_rate (half-even, 2 decimals)."""
    n_in = input_rows.agg(F.count(F.lit(1)).alias("input_rows"))
    n_tr = trusted.agg(F.count(F.lit(1)).alias("trusted_rows"))
    by_reason = quarantined.groupBy(reason_col).agg(F.count(F.lit(1)).alias("rows"))
    n_q = by_reason.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("quarantine_rows"),
        F.coalesce(
            F.map_from_entries(
                F.collect_list(F.when(F.col(reason_col).isNotNull(), F.struct(reason_col, "rows")))
            ),
            F.create_map().cast("map<string,bigint>"),
        ).alias("rejections_by_reason"),
    )
    out = n_in.crossJoin(n_tr).crossJoin(n_q)
    rate = rejection_rate("quarantine_rows", "input_rows")
    return out.select(
        "input_rows", "trusted_rows", "quarantine_rows", "rejections_by_reason",
        rate.alias("rejection_rate"), logged_rate(rate).alias("logged_rate"),
    )
