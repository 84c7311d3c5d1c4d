"""Jobs that work on sales a quality run has already judged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.operators.corrections import with_resolution
from sievekit.settings import new_work_dir
from sievekit.sources import layers, tables

QUARANTINE_REPROCESS_SQL = """
WITH judged AS (
  SELECT *, CASE WHEN customer_id IS NULL THEN 'customer_id null'
                 WHEN total_amount < 0 THEN 'negative total_amount' END AS quarantine_reason
  FROM shop_sales),
valid AS (SELECT DISTINCT sale_id, ingested_at FROM judged WHERE quarantine_reason IS NULL),
rejected AS (
  SELECT q.*, (SELECT min(v.ingested_at) FROM valid AS v
               WHERE v.sale_id = q.sale_id AND v.ingested_at > q.ingested_at) AS corrected_at
  FROM judged AS q WHERE quarantine_reason IS NOT NULL)
SELECT * EXCLUDE (corrected_at), CASE WHEN corrected_at IS NULL THEN 'open' ELSE 'corrected' END AS resolution,
       corrected_at FROM rejected
"""


def quarantine_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    """Close rejected sales that a later valid re-send repaired.

    The open quarantine layer keeps the others; repaired ones go to an archive.
    Returns both as stored.
    """
    root = new_work_dir(spark, "quarantine_reprocess")
    resolved = layers.stage(with_resolution(tables.sales(spark, folder)), f"{root}/resolved")
    is_open = F.col("resolution") == "open"
    layers.write_layer(resolved.where(is_open), f"{root}/quarantine")
    layers.write_layer(resolved.where(~is_open), f"{root}/archive")
    parts = [layers.read_layer(spark, f"{root}/{part}", resolved.schema) for part in ("quarantine", "archive")]
    return parts[0].unionByName(parts[1])
