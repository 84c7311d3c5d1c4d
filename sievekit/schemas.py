"""Declared schemas of the sales workload.

Reading with a declared schema instead of inference keeps a single bad value
from changing a column's type and breaking every rule downstream.
"""

from pyspark.sql import types as T

# The twelve columns of a stored sales row, in table order.
SALES_SCHEMA = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(12, 2)),
        T.StructField("total_amount", T.DecimalType(18, 2)),
        T.StructField("payment_method", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# The ten columns a landed sales CSV file carries, in the declared order.
SALES_FILE_SCHEMA = T.StructType(SALES_SCHEMA.fields[:10])
SALES_FILE_COLUMNS = tuple(f.name for f in SALES_FILE_SCHEMA.fields)

SALES_COLUMNS = tuple(f.name for f in SALES_SCHEMA.fields)

CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("updated_at", T.DateType()),
    ]
)
CUSTOMER_COLUMNS = tuple(f.name for f in CUSTOMER_SCHEMA.fields)

# Customer attributes copied onto trusted sales, and the prefix they get there.
CUSTOMER_ATTRIBUTES = ("name", "email", "city", "state")
CUSTOMER_PREFIX = "customer_"
ENRICHED_COLUMNS = tuple(CUSTOMER_PREFIX + c for c in CUSTOMER_ATTRIBUTES)

REASON_COLUMN = "quarantine_reason"

# One record of the run log, as the quality run writes it.
RUN_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("input_rows", T.LongType()),
        T.StructField("trusted_rows", T.LongType()),
        T.StructField("quarantine_rows", T.LongType()),
        T.StructField("rejection_rate", T.DoubleType()),
        T.StructField("rejections_by_reason", T.MapType(T.StringType(), T.LongType())),
        T.StructField("status", T.StringType()),
        T.StructField("duration_seconds", T.DoubleType()),
    ]
)

# The stored run history: a run record plus the name of its log document.
RUN_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("run_at", T.TimestampNTZType()),
        T.StructField("input_rows", T.LongType()),
        T.StructField("trusted_rows", T.LongType()),
        T.StructField("quarantine_rows", T.LongType()),
        T.StructField("rejection_rate", T.DoubleType()),
        T.StructField("rejections_by_reason", T.MapType(T.StringType(), T.LongType())),
        T.StructField("status", T.StringType()),
        T.StructField("duration_seconds", T.DoubleType()),
        T.StructField("log_file", T.StringType()),
    ]
)

# One row of a table check.
CHECK_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("expected", T.LongType()),
        T.StructField("severity", T.StringType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

# Raw landed lines: one row per physical line of an uploaded CSV file.
LANDED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("arrived_at", T.TimestampNTZType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)
