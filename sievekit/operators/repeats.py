"""Flag rows that repeat a key, for rules that one row alone cannot decide."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievekit.functions.rules import RepeatRule, Rule, repeat_flag
from sievekit.operators.classify import valid
from sievekit.operators.enrich import enrich
from sievekit.sources import layers

_ROW = "__sievekit_row"
_REPEATED = "__sievekit_repeated"


def with_repeat_flags(df: DataFrame, rules: Sequence[Rule], staging: str) -> DataFrame:
    """``df`` with a flag for each ``RepeatRule`` of ``rules``; ``staging`` is a new folder.

    Only the rows of keys that occur more than once are stored there and compared;
    every other row passes. Equal rows differ only by a number, which is stored
    before it is compared, so that a repeated task finds the same one. The row to
    keep is an aggregate of each key, and reaches the rows by the join of
    ``enrich``: a key with very many rows is combined before the shuffle and split
    in the join. Rows tied on the newest value are ranked by content, so their
    order in the input has no say.
    """
    columns = df.columns
    for place, rule in enumerate(rules):
        if not isinstance(rule, RepeatRule):
            continue
        name = repeat_flag(rule.key)
        keys = layers.stage(df.groupBy(rule.key).count().where("count > 1"), f"{staging}/{place}/keys")
        found = enrich(df, keys, key=rule.key, columns=(), prefix="", extra={_REPEATED: F.lit(True)})
        repeated = found.where(F.col(_REPEATED)).drop(_REPEATED)
        rows = layers.stage(repeated.withColumn(_ROW, F.monotonically_increasing_id()), f"{staging}/{place}/rows")
        order = F.struct(rule.newest, F.xxhash64(*columns).alias("content"), _ROW)
        kept = valid(rows, rules[:place]).groupBy(rule.key).agg(F.max(order).alias("kept"))
        marked = enrich(rows, kept.select(rule.key, f"kept.{_ROW}"), key=rule.key, columns=(_ROW,), prefix="kept")
        flag = F.coalesce(F.col(f"kept{_ROW}") != F.col(_ROW), F.lit(False))
        single = found.where(F.col(_REPEATED).isNull()).drop(_REPEATED).withColumn(name, F.lit(False))
        df = single.unionByName(marked.withColumn(name, flag).drop(_ROW, f"kept{_ROW}"))
    return df
