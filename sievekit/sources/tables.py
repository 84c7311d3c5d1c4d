"""Read the workload's stored tables with their declared schemas.

Tables are Parquet folders or files named ``<name>.parquet`` under a folder the
caller passes in. Declaring the schema keeps types fixed and lets Spark skip
footer-based inference; Catalyst still prunes columns and pushes filters into
the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sievekit.schemas import CUSTOMER_SCHEMA, LANDED_LINE_SCHEMA, RUN_HISTORY_SCHEMA, SALES_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """The table ``name`` under ``folder``, with ``schema`` declared when given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales facts (``shop_sales``)."""
    return read_table(spark, folder, "shop_sales", SALES_SCHEMA)


def customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versioned customer records (``customer_versions``)."""
    return read_table(spark, folder, "customer_versions", CUSTOMER_SCHEMA)


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines of landed sales CSV uploads (``sale_files``)."""
    return read_table(spark, folder, "sale_files", LANDED_LINE_SCHEMA)


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored run records (``job_runs``)."""
    return read_table(spark, folder, "job_runs", RUN_HISTORY_SCHEMA)
