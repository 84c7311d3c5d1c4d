"""Expose a stored layer to SQL under a table name.

The table is external: it points at the layer folder and its schema is
discovered from the Parquet files each time it is registered, so new columns and
partitions appear. Registering anew replaces the catalog entry alone; the files
of an external table stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_table(
    spark: SparkSession, database: str, table: str, path: str, database_location: str | None = None
) -> str:
    """Create the database if missing and (re)point ``database.table`` at ``path``.

    Returns the qualified table name.
    """
    location = f" LOCATION '{database_location}'" if database_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{location}")
    name = f"`{database}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(f"{database}.{table}", path=path, source="parquet")
    if any(column.isPartition for column in spark.catalog.listColumns(f"{database}.{table}")):
        spark.catalog.recoverPartitions(f"{database}.{table}")
    spark.catalog.refreshTable(f"{database}.{table}")
    return f"{database}.{table}"


def describe_columns(spark: SparkSession, qualified_name: str) -> DataFrame:
    """(position, column_name, data_type) of a registered table, in order."""
    fields = spark.table(qualified_name).schema.fields
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")
