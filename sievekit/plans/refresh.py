"""Bring customer attributes of a stored trusted layer up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.operators.enrich import enrich
from sievekit.operators.latest import latest_per_key
from sievekit.schemas import CUSTOMER_ATTRIBUTES, CUSTOMER_PREFIX

VERSIONED_ATTRIBUTES = (*CUSTOMER_ATTRIBUTES, "updated_at")


def refresh_customers(spark: SparkSession, stored: str, arrived: DataFrame, target: str) -> DataFrame:
    """Write the trusted layer at ``stored`` to the new folder ``target``, with the
    customer versions that have ``arrived`` since; returns it as stored.

    The layer holds ``customer_updated_at``, the date of the version each sale
    carries. A sale takes all attributes of the newest arrived version if that is
    later than its own, or if its customer was unknown; all other rows stay as
    they are, so a second refresh changes nothing. Raises ``ValueError`` if the
    new layer has another number of rows; readers then stay with the old one.
    """
    layer = spark.read.parquet(stored)
    own = [CUSTOMER_PREFIX + c for c in VERSIONED_ATTRIBUTES]
    newest = latest_per_key(arrived)
    joined = enrich(layer, newest, columns=VERSIONED_ATTRIBUTES, prefix="_new_", extra={"_found": F.lit(True)})
    had, has = F.col("customer_updated_at"), F.col("_new_updated_at")
    unknown = F.forall(F.array(*[F.col(c).cast("string") for c in own]), lambda value: value.isNull())
    later = has.isNotNull() & (had.isNull() | (has > had))
    takes = F.coalesce(F.col("_found") & (unknown | later), F.lit(False))
    fresh = [F.when(takes, F.col(f"_new_{c}")).otherwise(F.col(o)).alias(o) for c, o in zip(VERSIONED_ATTRIBUTES, own, strict=True)]
    joined.select(*[c for c in layer.columns if c not in own], *fresh).select(*layer.columns).write.parquet(target)
    refreshed = spark.read.schema(layer.schema).parquet(target)
    before, after = layer.count(), refreshed.count()
    if before != after:
        raise ValueError(f"refresh wrote {after} rows for {before}; {stored} stays the current layer")
    return refreshed
