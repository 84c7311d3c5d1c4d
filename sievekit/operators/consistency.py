"""Consistency profiles of sales rows that the quality rules do not cover:
totals that disagree with quantity x price, late landings, and label values
that differ only in case or blanks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def amount_mismatches(
    df: DataFrame, quantity: str = "quantity", price: str = "unit_price", total: str = "total_amount"
) -> DataFrame:
    """Rows whose total differs from quantity x price (all three present),
    with the expected total and the difference."""
    expected = (F.col(quantity).cast("decimal(10,0)") * F.col(price)).cast("decimal(38,2)")
    return (
        df.where(F.col(quantity).isNotNull() & F.col(price).isNotNull() & F.col(total).isNotNull())
        .withColumn("expected_total", expected)
        .where(F.col(total) != F.col("expected_total"))
        .withColumn("difference", (F.col(total) - F.col("expected_total")).cast("decimal(38,2)"))
    )


def landing_lag(
    df: DataFrame, event_day: str = "sale_date", landed: str = "ingested_at",
    valid_flag: str | None = None,
) -> DataFrame:
    """Rows per whole-day lag between the event day and the landing day."""
    lag = F.datediff(F.to_date(F.col(landed)), F.col(event_day))
    aggs = [F.count(F.lit(1)).alias("rows")]
    if valid_flag:
        aggs.append(F.count_if(F.col(valid_flag)).alias("valid_rows"))
    return df.groupBy(lag.alias("lag_days")).agg(*aggs)


def label_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stored label values that differ from their trimmed lower-case form:
    column_name, value, normalized, rows. One pass over the table."""
    parts = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                for c in columns
            ]
        )
    )
    labels = df.select(parts.alias("_l")).select("_l.*")
    normalized = F.lower(F.trim(F.col("value")))
    return (
        labels.where(F.col("value") != normalized)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("normalized", F.lower(F.trim(F.col("value"))))
        .select("column_name", "value", "normalized", "rows")
    )
