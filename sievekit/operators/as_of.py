"""Enrich facts with a dimension as it was recorded on the day of each fact.

The versions of a key become ranges of days that follow each other without a
gap, so a fact meets exactly one of them and the row count is preserved. Only
the dimension is put in order. The facts are not: they join on the key and its
hash, as in ``operators.enrich``, and a key with very many facts can be split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sievekit.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_PREFIX

_HASH, _FROM, _UNTIL = "__sievekit_hash", "__sievekit_from", "__sievekit_until"


def version_ranges(versions: DataFrame, key: str, version: str, columns: Sequence[str]) -> DataFrame:
    """One row per key and dated version: the columns, the version, and the days it holds for.

    The first version also holds for all earlier days and the last one for all
    later days. Of versions on one day, the greatest by ``columns`` stands. An
    undated version counts only for keys without a dated one.
    """
    daily = versions.where(F.col(key).isNotNull()).groupBy(key, version).agg(F.max(F.struct(*columns)).alias("attributes"))
    own = Window.partitionBy(key)
    in_order = own.orderBy(F.col(version).asc_nulls_first())
    ranged = daily.withColumns({
        _FROM: F.when(F.lag(version).over(in_order).isNotNull(), F.col(version)),
        _UNTIL: F.lead(version).over(in_order),
        "dated": F.count(version).over(own),
    })
    kept = ranged.where(F.col(version).isNotNull() | (F.col("dated") == 0))
    return kept.select(key, version, _FROM, _UNTIL, "attributes.*")


def enrich_as_of(
    fact: DataFrame,
    versions: DataFrame,
    day: str,
    key: str = "customer_id",
    version: str = "updated_at",
    columns: Sequence[str] = CUSTOMER_ATTRIBUTES,
    prefix: str = CUSTOMER_PREFIX,
) -> DataFrame:
    """All fact columns, then ``columns`` and the date of the version that held on ``day``.

    That is the newest version up to that day, or else the earliest later one.
    A fact without a day takes the newest version; one without a known key has NULLs.
    """
    names = [*columns, version]
    ranges = version_ranges(versions, key, version, columns).select(
        F.col(key), F.xxhash64(key).alias(_HASH), _FROM, _UNTIL, *[F.col(c).alias(prefix + c) for c in names]
    )
    hashed = fact.withColumn(_HASH, F.xxhash64(key))
    begun = ranges[_FROM].isNull() | hashed[day].isNull() | (hashed[day] >= ranges[_FROM])
    open_still = ranges[_UNTIL].isNull() | (hashed[day] < ranges[_UNTIL])
    same_key = (hashed[key] == ranges[key]) & (hashed[_HASH] == ranges[_HASH])
    joined = hashed.join(ranges, same_key & begun & open_still, "left")
    return joined.select(*[hashed[c] for c in fact.columns], *[prefix + c for c in names])
