"""Helpers shared by the corpus operators: column appending and stored tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from sievekit.settings import new_work_dir

# Rows handled at once inside a task: bounds what Python holds besides the batch.
SLICE_ROWS = 256
# Rows that Spark sends to Python at once. Its default of 10,000 suits short
# rows; with documents, the buffers on both sides would outgrow an executor.
SENT_ROWS = 1000


def send_few_rows(df: DataFrame) -> None:
    """Lower the session's Arrow batch size to ``SENT_ROWS`` unless it is smaller already."""
    conf, key = df.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(key)) <= SENT_ROWS:
        conf.set(key, str(SENT_ROWS))


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def append_columns(
    df: DataFrame,
    source: str,
    fields: list[T.StructField],
    compute: Callable[[], Callable[[pa.Array], list[pa.Array]]],
) -> DataFrame:
    """``df`` with columns computed from the column ``source``, batch by batch.

    ``compute`` runs once in each task and returns the function that turns a
    slice of ``source`` into one array per field. A column of ``df`` that has
    the name of a new one gives way to it; every other column is kept.
    """
    new = {field.name.lower() for field in fields}
    kept = [name for name in df.columns if name.lower() not in new]
    read = df.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = compute()
        for batch in in_slices(batches):
            old = [batch.column(name) for name in kept]
            made = work(batch.column(read))
            yield pa.RecordBatch.from_arrays(old + made, names=kept + [f.name for f in fields])

    send_few_rows(df)
    schema = T.StructType([df.schema[name] for name in kept] + fields)
    return df.mapInArrow(run, schema)


def keep_where(df: DataFrame, source: str, compute: Callable[[], Callable[[pa.Array], pa.Array]]) -> DataFrame:
    """The rows of ``df``, all columns unchanged, for which the function that
    ``compute`` returns gives true on the column ``source``."""
    read = df.columns.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = compute()
        for batch in in_slices(batches):
            yield batch.filter(work(batch.column(read)))

    send_few_rows(df)
    return df.mapInArrow(run, df.schema)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the shared work folder and read back.

    Later steps then read files every executor can reach, so nothing is
    computed twice and a lost executor costs only its running tasks.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
