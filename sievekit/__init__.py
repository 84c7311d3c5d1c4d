"""sievekit: a Spark-native data-quality engine for sales data.

It classifies raw sales against ordered rules, quarantines the failures with a
reason, keeps the newest version of each customer record, enriches the valid
sales without multiplying them, writes trusted and quarantine layers as Parquet,
checks what was written, records run metrics in an append-only run log, and
serves revenue reports in batch or as files land through Structured Streaming.

Every operator is a function from DataFrames to DataFrames built from Spark's
own expressions, so Catalyst plans, prunes and pushes down the whole flow.
"""

__version__ = "0.1.0"
