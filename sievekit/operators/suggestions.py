"""Suggest quality rules from what earlier rows nearly always keep.

Every rule is judged from one table: how often each value of each column occurs
among the earlier and the later rows. It is one aggregation, combined before
the shuffle, so a value that most rows share costs no more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NOT_NULL, NOT_NEGATIVE, UNIQUE, KNOWN_VALUE = "not null", "not negative", "unique", "known value"


def suggest_rules(
    df: DataFrame, is_earlier: Column, min_kept: float = 0.95, min_known: float = 0.01
) -> DataFrame:
    """Rules that at least ``min_kept`` of the earlier rows keep, and how many later rows break each.

    Candidates are 'not null' and 'unique' for each column, 'not negative' for
    numbers, and 'known value' for text: at least ``min_known`` of the earlier rows
    hold it. NULL breaks only 'not null'. Later rows are those for which
    ``is_earlier`` is not true; a repeat of an earlier value breaks 'unique'.
    Without earlier rows there are no suggestions.

    Output: column_name, rule, earlier_share, later_rows, violations.
    """
    numbers = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    earlier = F.coalesce(is_earlier, F.lit(False))
    total = df.agg(F.count_if(earlier).alias("earlier"), F.count_if(~earlier).alias("later")).first()
    if not total["earlier"]:
        return df.sparkSession.createDataFrame(
            [], "column_name string, rule string, earlier_share double, later_rows bigint, violations bigint"
        )
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in df.columns]
    values = (
        df.select(earlier.alias("is_earlier"), F.explode(F.array(*cells)).alias("cell"))
        .groupBy("cell.column_name", "cell.value")
        .agg(F.count_if("is_earlier").alias("earlier"), F.count_if(~F.col("is_earlier")).alias("later"))
    )
    present = F.col("value").isNotNull()
    is_number, is_text = F.col("column_name").isin(numbers), F.col("column_name").isin(texts)
    negative = is_number & F.coalesce(F.expr("try_cast(value AS double)") < 0, F.lit(False))
    unknown = is_text & present & (F.col("earlier") / total["earlier"] < min_known)
    # Per rule: the columns it is for, and whether a value breaks it among the earlier and the later rows.
    candidates = {
        NOT_NULL: (F.lit(True), ~present, ~present),
        NOT_NEGATIVE: (is_number, negative, negative),
        UNIQUE: (F.lit(True), present & (F.col("earlier") > 1), present & (F.col("earlier") + F.col("later") > 1)),
        KNOWN_VALUE: (is_text, unknown, unknown),
    }
    judged = [
        F.when(applies, F.struct(
            F.lit(rule).alias("rule"),
            F.when(breaks_earlier, F.col("earlier")).otherwise(0).alias("earlier"),
            F.when(breaks_later, F.col("later")).otherwise(0).alias("later"),
        ))
        for rule, (applies, breaks_earlier, breaks_later) in candidates.items()
    ]
    broken = (
        values.select("column_name", F.explode(F.array_compact(F.array(*judged))).alias("judged"))
        .groupBy("column_name", "judged.rule")
        .agg(F.sum("judged.earlier").alias("earlier"), F.sum("judged.later").alias("violations"))
    )
    share = (F.lit(total["earlier"]) - F.col("earlier")) / total["earlier"]
    return broken.select(
        "column_name", "rule", share.alias("earlier_share"),
        F.lit(total["later"]).cast("bigint").alias("later_rows"), "violations",
    ).where(F.col("earlier_share") >= min_kept)
