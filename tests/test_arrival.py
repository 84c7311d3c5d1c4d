"""The file-arrival stream over uploads that land in several files."""

import datetime as dt

from sievekit.schemas import LANDED_LINE_SCHEMA, SALES_FILE_COLUMNS
from sievekit.settings import new_work_dir
from sievekit.streaming import arrival
from tests.rows import customer, customers_df


def test_upload_in_several_files_is_stored_whole_and_once(spark):
    root = new_work_dir(spark, "arrival_split")
    day, later = dt.datetime(2026, 1, 1, 8), dt.datetime(2026, 1, 2, 8)
    header = ",".join(SALES_FILE_COLUMNS)

    def line(n):
        return f"{n},7,Lamp,home,1,5.00,5.00,card,approved,2026-01-01"

    drops = [
        [("a.csv", day, 3, line(2)), ("b.csv", day, 1, header), ("b.csv", day, 2, line(10))],
        [("a.csv", day, 1, header), ("a.csv", day, 2, line(1)), ("b.csv", later, 2, line(99))],
        [("a.csv", day, 4, line(3)), ("b.csv", day, 3, line(11)), ("c.csv", day, 2, line(50))],
    ]
    spec = arrival.ArrivalSpec(
        landing=f"{root}/landing", out_root=f"{root}/out", checkpoint=f"{root}/checkpoint",
        customers=lambda: customers_df(spark, [customer(7)]),
    )
    for drop in drops:
        spark.createDataFrame(drop, LANDED_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(spec.landing)
        arrival.run_file_arrival(spark, spec)
    stored = sorted((r.file_name, r.line_no, r.sale_id) for r in arrival.stored_lines(spark, spec).collect())
    assert stored == [("a.csv", 2, 1), ("a.csv", 3, 2), ("a.csv", 4, 3), ("b.csv", 2, 10), ("b.csv", 3, 11)]
    assert [(r.file_name, r.line_no) for r in arrival.held_lines(spark, spec).collect()] == [("c.csv", 2)]
    metrics = {r.file_name: r.input_rows for r in arrival.file_metrics(spark, spec).collect()}
    assert metrics == {"a.csv": 3, "b.csv": 2}
