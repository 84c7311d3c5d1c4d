"""Recover uploads that were rejected only for the order of their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sievekit.operators import landed
from sievekit.schemas import ENRICHED_COLUMNS, LANDED_LINE_SCHEMA, REASON_COLUMN, SALES_FILE_SCHEMA

# Both layers of landed lines in one folder, partitioned by ``layer``.
LINE_LAYERS_SCHEMA = T.StructType(
    [
        T.StructField(REASON_COLUMN, T.StringType()),
        *LANDED_LINE_SCHEMA.fields,
        *SALES_FILE_SCHEMA.fields,
        *[T.StructField(c, T.StringType()) for c in ENRICHED_COLUMNS],
        T.StructField("recovered", T.BooleanType()),
        T.StructField("layer", T.StringType()),
    ]
)


def append_lines(rows: DataFrame, path: str, recovered: bool = False) -> None:
    """Append ``landed.judged`` lines to the layers at ``path`` in one write."""
    rows = rows.withColumn("recovered", F.lit(recovered)).select(*LINE_LAYERS_SCHEMA.names)
    rows.write.mode("append").partitionBy("layer").parquet(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Both layers at ``path`` as stored."""
    return spark.read.schema(LINE_LAYERS_SCHEMA).parquet(path)


def recover_reordered(spark: SparkSession, lines: DataFrame, customers: DataFrame, path: str) -> None:
    """Add the sales of reordered uploads among ``lines`` to the layers at ``path``.

    Uploads that the layers hold already are left out, so a second recovery adds
    nothing. Lines that do not parse are quarantined with their text.
    """
    stored = read_lines(spark, path).select(*landed.UPLOAD_KEYS).distinct()
    uploads = landed.reordered_uploads(lines).join(stored, list(landed.UPLOAD_KEYS), "left_anti")
    append_lines(landed.judged(landed.parse_reordered(lines, uploads), customers), path, recovered=True)
