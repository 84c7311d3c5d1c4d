"""The run log: an append-only history of run records stored as JSON documents.

Each append adds new files named by Spark with a unique job id, so records are
never rewritten and two runs in the same second cannot overwrite each other,
unlike one file per run named by its start time. Reading declares the schema,
so the reason map reads as ``map<string,bigint>`` rather than a struct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sievekit.schemas import RUN_RECORD_SCHEMA


# Times keep their microseconds and doubles are written exactly.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def append_runs(records: DataFrame, log_dir: str) -> None:
    """Append run records as JSON Lines documents; earlier files are untouched."""
    records.write.mode("append").options(**JSON_OPTIONS).option("ignoreNullFields", "true").json(log_dir)


def write_batch_runs(records: DataFrame, log_dir: str, batch_id: int) -> None:
    """Log the records of one stream batch; a replay of the batch replaces its own."""
    path = f"{log_dir.rstrip('/')}/batch_id={batch_id}"
    records.write.mode("overwrite").options(**JSON_OPTIONS).option("ignoreNullFields", "true").json(path)


def read_runs(
    spark: SparkSession,
    log_dir: str,
    schema: T.StructType = RUN_RECORD_SCHEMA,
    multiline: bool = False,
) -> DataFrame:
    """Every stored record as a typed table, those of stream batches included.

    ``multiline`` reads indented documents, one per file; the default reads
    JSON Lines, many records per file.
    """
    return (
        spark.read.schema(schema)
        .options(**JSON_OPTIONS)
        .option("multiLine", "true" if multiline else "false")
        .option("mode", "FAILFAST")
        .option("recursiveFileLookup", "true")
        .json(log_dir)
    )
