"""Enrich facts with dimension attributes by a left join that never multiplies rows.

The dimension must hold one row per key (``latest_per_key`` guarantees that),
so each fact row meets at most one match and the row count is preserved.

Skew. Sales concentrate on a few customers: one walk-in key may hold a large
share of all rows. Adaptive execution splits such a key over many tasks by its
real size, but only where both sides of the join come straight from a shuffle.
A dimension that was aggregated by the key alone already lies as the join needs
it and would not be shuffled again. The join therefore runs on the key and its
hash: the result is the same, and both sides are shuffled for it. The size from
which a key is split is lowered, see ``settings.split_hot_keys``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievekit.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_PREFIX
from sievekit.settings import split_hot_keys

_HASH = "__sievekit_hash"


def enrich(
    fact: DataFrame,
    dim: DataFrame,
    key: str = "customer_id",
    columns: Sequence[str] = CUSTOMER_ATTRIBUTES,
    prefix: str = CUSTOMER_PREFIX,
    extra: dict | None = None,
) -> DataFrame:
    """All fact columns in order, then ``prefix + c`` for each dimension column.

    Unmatched facts keep NULL attributes. ``dim`` must have one row per key.
    ``extra`` maps output names to dimension Columns to carry as well (for
    example a match marker).
    """
    split_hot_keys(fact.sparkSession)
    attrs = [F.col(c).alias(prefix + c) for c in columns]
    attrs += [expr.alias(name) for name, expr in (extra or {}).items()]
    attr_names = [prefix + c for c in columns] + list((extra or {}).keys())
    dim_side = dim.where(F.col(key).isNotNull()).select(F.col(key), F.xxhash64(key).alias(_HASH), *attrs)
    joined = fact.withColumn(_HASH, F.xxhash64(key)).join(dim_side, on=[key, _HASH], how="left")
    return joined.select(*fact.columns, *attr_names)


def unmatched(fact: DataFrame, dim: DataFrame, key: str = "customer_id") -> DataFrame:
    """Fact rows whose key matches no non-NULL key of ``dim``, columns unchanged.

    Computed as an enrichment with a match marker, so it shares the skew
    handling of ``enrich``; ``dim`` may hold several rows per key.
    """
    keys = dim.select(key).where(F.col(key).isNotNull()).distinct()
    marked = enrich(fact, keys, key=key, columns=(), prefix="", extra={"__sievekit_matched": F.lit(True)})
    return marked.where(F.col("__sievekit_matched").isNull()).select(*fact.columns)
