"""Quarantined rows that a later valid row under the same key repaired."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sievekit.functions.rules import Rule, reason_column, sales_rules
from sievekit.operators.classify import quarantine


def with_resolution(
    df: DataFrame, rules: Sequence[Rule] | None = None, key: str = "sale_id", time: str = "ingested_at"
) -> DataFrame:
    """Each quarantined row with its reason, ``resolution`` (corrected or open)
    and ``corrected_at``, the time of the earliest valid row with the same key
    that came later. Rows without a key or a time stay open.

    Rows are first reduced to one per key and time, so copies cost nothing, and
    the search then runs through each key's times without holding them.
    """
    rules = sales_rules() if rules is None else rules
    is_valid = reason_column(rules).isNull()
    times = df.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, time).agg(
        F.max(F.when(is_valid, F.col(time))).alias("valid_at"), F.max(~is_valid).alias("rejected")
    )
    later = Window.partitionBy(key).orderBy(F.col(time).desc()).rowsBetween(Window.unboundedPreceding, -1)
    found = times.withColumn("corrected_at", F.min("valid_at").over(later))
    found = found.where(F.col("rejected") & F.col("corrected_at").isNotNull()).select(key, time, "corrected_at")
    joined = quarantine(df, rules).join(found, [key, time], "left")
    resolution = F.when(F.col("corrected_at").isNull(), "open").otherwise("corrected")
    return joined.withColumn("resolution", resolution).select(*df.columns, "quarantine_reason", "resolution", "corrected_at")


def differing_copies(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct rows that ``expected`` and ``stored`` (same columns) hold a
    different number of times: the row, ``input_copies`` and ``stored_copies``."""
    one, none = F.lit(1), F.lit(0)
    both = expected.select("*", one.alias("_in"), none.alias("_out")).unionByName(
        stored.select(*expected.columns, none.alias("_in"), one.alias("_out"))
    )
    counted = both.groupBy(*expected.columns).agg(F.sum("_in").alias("input_copies"), F.sum("_out").alias("stored_copies"))
    return counted.where(F.col("input_copies") != F.col("stored_copies"))
