"""Keep the newest version of each key, and profile the versions.

Deduplication is an aggregation, not a window: the newest row of a key is the
maximum of a struct that starts with the version column, so Spark combines rows
map-side before the shuffle. A hot key, or the group of NULL keys, therefore
never reaches a reducer as more than one row per input partition. NULL versions
sort below every date and lose to any dated row; the remaining columns break
ties, which makes the winner independent of row order and batch split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PICK = "__sievekit_newest"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = ("customer_id",),
    version: str = "updated_at",
    tie_breakers: Sequence[str] | None = None,
) -> DataFrame:
    """One whole row per key (NULL keys form one group): the row with the
    greatest ``version``, NULL versions last, ties broken by ``tie_breakers``
    (by default the other columns in table order). The schema is unchanged."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != version]
    order = [version, *(tie_breakers if tie_breakers is not None else others)]
    payload = order + [c for c in others if c not in order]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*[F.col(c) for c in payload])).alias(_PICK))
        .select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in payload])
        .select(*df.columns)
    )


def newest_version_ties(
    df: DataFrame,
    key: str = "customer_id",
    version: str = "updated_at",
    attributes: Sequence[str] = ("name", "email", "city", "state"),
) -> DataFrame:
    """Keys (not NULL) whose newest version is carried by two or more distinct
    rows, so deduplication could pick either.

    Output: key, ``newest_<version>``, candidates = distinct rows at that version.

    Three aggregations and no join: distinct rows, then distinct rows per
    (key, version), then the newest version per key as the maximum of
    (version, candidates), where a NULL version loses to any date. Each step
    combines map-side, so a key with very many versions never lands on one task
    as more than a row per task.
    """
    distinct_rows = df.where(F.col(key).isNotNull()).select(key, version, *attributes).distinct()
    per_version = distinct_rows.groupBy(key, version).agg(F.count(F.lit(1)).alias("candidates"))
    newest = per_version.groupBy(key).agg(
        F.max(F.struct(F.col(version), F.col("candidates"))).alias("_newest")
    )
    return newest.select(
        key,
        F.col(f"_newest.{version}").alias(f"newest_{version}"),
        F.col("_newest.candidates").alias("candidates"),
    ).where(F.col("candidates") >= 2)


def undated_versions(
    df: DataFrame, key: str = "customer_id", version: str = "updated_at"
) -> DataFrame:
    """Keys (not NULL) with at least one undated version: how many undated and
    dated rows each has, and whether only undated rows exist."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count_if(F.col(version).isNull()).alias("undated_rows"),
            F.count(version).alias("dated_rows"),
        )
        .where(F.col("undated_rows") > 0)
        .select(key, "undated_rows", "dated_rows", (F.col("dated_rows") == 0).alias("only_undated"))
    )
