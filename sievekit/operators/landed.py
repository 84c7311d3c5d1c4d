"""Landed CSV uploads, one row per physical line, turned into typed sales.

An upload is one (file_name, arrived_at): a re-upload under the same name is a
separate upload. Its first line must name the declared columns in order
(case-insensitively); an upload whose header differs is rejected as a whole,
never bound by position. Data lines are parsed strictly, and a line that does
not fit the declared schema is flagged ``malformed`` rather than dropped.

Header verdicts are one row per upload, computed by an aggregation, and reach
the data lines by the join of ``operators.enrich``: a single huge
upload is spread over many tasks instead of landing on one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sievekit.functions.csvline import header_matches, places_in_header, strip_cr, with_parsed_fields
from sievekit.functions.rules import Rule, landed_sales_rules
from sievekit.operators.classify import classify
from sievekit.operators.enrich import enrich
from sievekit.operators.latest import latest_per_key
from sievekit.schemas import ENRICHED_COLUMNS, REASON_COLUMN, SALES_FILE_COLUMNS, SALES_FILE_SCHEMA

UPLOAD_KEYS = ("file_name", "arrived_at")
_UPLOAD = "__sievekit_upload"


def upload_id() -> Column:
    """One text key per upload. The time has a fixed-width form at the end, so
    distinct (file_name, arrived_at) pairs never share a key."""
    return F.concat(
        F.col("file_name"), F.lit("|"),
        F.date_format(F.col("arrived_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS"),
    )


def is_data_line() -> Column:
    return (F.col("line_no") > 1) & (strip_cr(F.col("line")) != F.lit(""))


def header_checks(lines: DataFrame, columns=SALES_FILE_COLUMNS) -> DataFrame:
    """One row per upload: file_name, arrived_at, header_ok, data_lines (lines
    after the first that are not blank once a trailing CR is removed)."""
    return lines.groupBy(*UPLOAD_KEYS).agg(
        F.coalesce(
            F.max(F.when(F.col("line_no") == 1, header_matches(F.col("line"), columns))),
            F.lit(False),
        ).alias("header_ok"),
        F.count_if(is_data_line()).alias("data_lines"),
    )


def accepted_data_lines(
    lines: DataFrame, columns=SALES_FILE_COLUMNS
) -> DataFrame:
    """Data lines (not blank) of uploads whose header is accepted, with the
    upload verdict joined on."""
    # Only first lines decide, and that filter reaches the scan.
    first = lines.where(F.col("line_no") == 1).select(
        upload_id().alias(_UPLOAD), header_matches(F.col("line"), columns).alias("header_ok")
    )
    verdicts = first.groupBy(_UPLOAD).agg(F.max("header_ok").alias("header_ok"))
    data = lines.where(is_data_line()).withColumn(_UPLOAD, upload_id())
    joined = enrich(data, verdicts, key=_UPLOAD, columns=("header_ok",), prefix="")
    return joined.where(F.col("header_ok")).drop("header_ok", _UPLOAD)


def parse_lines(
    lines: DataFrame,
    schema: T.StructType = SALES_FILE_SCHEMA,
    keep_line: bool = False,
) -> DataFrame:
    """Typed rows of every data line of every accepted upload.

    Output: file_name, arrived_at, line_no, [line], the schema's fields and
    ``malformed``; a malformed line has all fields NULL.
    """
    accepted = accepted_data_lines(lines, tuple(f.name for f in schema.fields))
    keep = ["file_name", "arrived_at", "line_no"] + (["line"] if keep_line else [])
    return with_parsed_fields(accepted, strip_cr(F.col("line")), schema, keep)


def parse_reordered(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """``parse_lines`` with the raw line for ``uploads`` as ``reordered_uploads`` gives
    them: each field is read under the name it has in its own header."""
    verdicts = uploads.select(upload_id().alias(_UPLOAD), "places")
    data = lines.where(is_data_line()).withColumn(_UPLOAD, upload_id())
    found = enrich(data, verdicts, key=_UPLOAD, columns=("places",), prefix="").where(F.col("places").isNotNull())
    keep = [*UPLOAD_KEYS, "line_no", "line"]
    return with_parsed_fields(found, strip_cr(F.col("line")), SALES_FILE_SCHEMA, keep, F.col("places"))


def reordered_uploads(lines: DataFrame, columns=SALES_FILE_COLUMNS) -> DataFrame:
    """Uploads whose header holds the declared columns in another order:
    file_name, arrived_at and the ``places`` of the columns."""
    first = lines.where((F.col("line_no") == 1) & ~header_matches(F.col("line"), columns))
    places = first.groupBy(*UPLOAD_KEYS).agg(F.max(places_in_header(F.col("line"), columns)).alias("places"))
    return places.where(F.col("places").isNotNull())


def judged(parsed: DataFrame, customers: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Parsed lines with the ``layer`` they belong to, the reason of quarantined ones
    and the current customer of trusted ones."""
    found = enrich(classify(parsed, rules or landed_sales_rules()), latest_per_key(customers))
    trusted = F.col(REASON_COLUMN).isNull()
    return found.select(
        F.when(trusted, "trusted").otherwise("quarantine").alias("layer"), REASON_COLUMN, *parsed.columns,
        *[F.when(trusted, F.col(c)).alias(c) for c in ENRICHED_COLUMNS],
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Data lines of accepted uploads that fail the declared schema, with the
    raw line as stored and the quarantine reason."""
    parsed = parse_lines(lines, keep_line=True)
    return parsed.where(F.col("malformed")).select(
        "file_name", "arrived_at", "line_no", "line",
        F.lit("malformed row").alias("quarantine_reason"),
    )


def replayed_uploads(lines: DataFrame) -> DataFrame:
    """File names uploaded more than once: uploads, first and last arrival."""
    uploads = lines.select(*UPLOAD_KEYS).distinct()
    return (
        uploads.groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("uploads"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where(F.col("uploads") >= 2)
    )
