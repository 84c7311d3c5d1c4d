"""Jobs over landed sales uploads (``sale_files``: one row per physical line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.jobs.layers import DATABASE
from sievekit.operators import landed
from sievekit.plans import recovery
from sievekit.plans.file_run import run_lines
from sievekit.schemas import ENRICHED_COLUMNS, REASON_COLUMN, SALES_FILE_COLUMNS
from sievekit.settings import new_work_dir
from sievekit.sources import runlog, tables

REPLAYED_UPLOADS_SQL = """
SELECT file_name, count(*) AS uploads, min(arrived_at) AS first_arrived_at,
       max(arrived_at) AS last_arrived_at
FROM (SELECT DISTINCT file_name, arrived_at FROM sale_files) AS u
GROUP BY file_name HAVING count(*) >= 2
"""

FILE_HEADER_CHECK_SQL = """
SELECT file_name, arrived_at,
       coalesce(bool_or(line_no = 1 AND lower(regexp_replace(line, '\\r$', '')) =
         'sale_id,customer_id,product,category,quantity,unit_price,total_amount,payment_method,status,sale_date'),
         false) AS header_ok,
       count(*) FILTER (WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '') AS data_lines
FROM sale_files GROUP BY file_name, arrived_at
"""


def parse_sale_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sales rows of every data line of every accepted upload, with a
    ``malformed`` flag for lines that do not fit the declared schema."""
    return landed.parse_lines(tables.landed_lines(spark, folder))


def file_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every upload's header verdict and its number of data lines."""
    return landed.header_checks(tables.landed_lines(spark, folder))


def malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines that fail the declared schema, raw, for quarantine."""
    return landed.malformed_lines(tables.landed_lines(spark, folder))


def replayed_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """File names uploaded more than once."""
    return landed.replayed_uploads(tables.landed_lines(spark, folder))


def quality_run_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The batch quality run fed from every landed upload.

    Uploads with a mismatched header are reported (written beside the run and
    logged) and contribute no rows. Accepted lines are parsed once and staged
    as Parquet beside the run; malformed lines are quarantined whole with their
    raw text; the rest follows the batch run. Returns the logged record.
    """
    root = new_work_dir(spark, "quality_run_from_files")
    result = run_lines(
        spark, tables.landed_lines(spark, folder), tables.customer_versions(spark, folder), root,
        DATABASE, "trusted_sales_from_files", raise_on_failure=False,
    )
    return runlog.read_runs(spark, f"{root}/log").where(F.col("run_id") == result.record["run_id"])


def reordered_file_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Store the lines of accepted uploads, add those of uploads rejected only for
    their column order, and return the added ones as stored."""
    layers = new_work_dir(spark, "reordered_files") + "/layers"
    lines, customers = tables.landed_lines(spark, folder), tables.customer_versions(spark, folder)
    recovery.append_lines(landed.judged(landed.parse_lines(lines, keep_line=True), customers), layers)
    recovery.recover_reordered(spark, lines, customers, layers)
    return recovery.read_lines(spark, layers).where("recovered").select(
        *landed.UPLOAD_KEYS, "line_no", "layer", REASON_COLUMN, *SALES_FILE_COLUMNS, *ENRICHED_COLUMNS
    )
