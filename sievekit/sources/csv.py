"""Headed CSV files read under a declared schema.

The dialect: comma-separated UTF-8 with a header line; fields holding commas or
quotes are double-quoted with quotes doubled; an empty unquoted field is NULL
while a quoted empty field ``""`` is an empty string; dates are ISO
``yyyy-MM-dd`` and timestamps ``yyyy-MM-dd HH:mm:ss.SSSSSS``; blanks are kept.

Reading never infers types. The header of every file is checked against the
declared column names, so a file whose columns come in another order fails
instead of being bound by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stands in for a quoted empty field while Spark parses a file, so that it is
# not confused with an unquoted empty field (NULL). It cannot occur in text.
_EMPTY_MARK = "\u0000"

# A file whose quoted text may hold line breaks is read by one task, so files are kept small.
ROWS_PER_FILE = 500_000

# Options shared by the writer and the reader of the dialect described above.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` in the dialect, as headed files of at most ``ROWS_PER_FILE`` rows."""
    writer = df.write.mode(mode).options(**CSV_OPTIONS).option("emptyValue", '""')
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None, multiline: bool = False) -> DataFrame:
    """Read headed CSV files under ``schema``; fail on a mismatched header or an
    unparsable value rather than guess. ``multiline`` accepts quoted text with
    line breaks; each file is then read by one task.

    With ``schema=None`` the column types are inferred from the files (an extra
    pass over them), as an exploratory reader: one malformed number then turns
    its whole column into text, which is why the quality runs declare schemas.
    """
    if schema is None:
        return (
            spark.read.options(**CSV_OPTIONS)
            .option("multiLine", multiline)
            .option("inferSchema", "true")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .csv(path)
        )
    raw = (
        spark.read.options(**CSV_OPTIONS)
        .option("multiLine", multiline)
        .option("emptyValue", _EMPTY_MARK)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
    restored = [
        (
            F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
        )
        for f in schema.fields
    ]
    return raw.select(*restored)
