"""Corrected CSV uploads and reordered columns. All rows are made up for the tests."""

import datetime as dt
import os

import pytest

from sievekit.operators import landed
from sievekit.plans import recovery
from sievekit.schemas import LANDED_LINE_SCHEMA, SALES_FILE_COLUMNS
from sievekit.settings import new_work_dir
from tests.rows import customer, customers_df

HEADER = ",".join(SALES_FILE_COLUMNS)


def line(n, total="5.00"):
    return f"{n},7,Lamp,home,1,5.00,{total},card,approved,2026-01-01"


def test_column_order_does_not_change_the_sales_of_a_file(spark):
    at = dt.datetime(2026, 1, 1, 8)
    texts = [line(1), line("x"), '2,7,"Lamp, ""big""",home,1,,-5.00,card,,2026-01-02', "3,7"]
    order = [6, 0, 3, 9, 1, 2, 4, 5, 7, 8]

    def turned(text):
        cells = text.replace('"Lamp, ""big"""', "QUOTED").split(",")
        return ",".join(cells[i] for i in order).replace("QUOTED", '"Lamp, ""big"""') if len(cells) == 10 else text

    uploads = {
        "plain": [HEADER, *texts], "turned": [turned(HEADER).upper() + "\r", *map(turned, texts), ""],
        "twice": [HEADER.replace("product", "sale_id"), line(9)], "short": ["sale_id", line(9)],
    }
    lines = spark.createDataFrame(
        [(name, at, n, text) for name, rows in uploads.items() for n, text in enumerate(rows, 1)], LANDED_LINE_SCHEMA
    )
    path, people = new_work_dir(spark, "recovery") + "/layers", customers_df(spark, [customer(7)])
    recovery.append_lines(landed.judged(landed.parse_lines(lines, keep_line=True), people), path)
    for _ in range(2):
        recovery.recover_reordered(spark, lines, people, path)
    stored = recovery.read_lines(spark, path).drop("line", "arrived_at", "recovered")
    plain, recovered = (sorted(map(str, stored.where(f"file_name = '{n}'").drop("file_name").collect())) for n in ("plain", "turned"))
    assert len(plain) == 4 and plain == recovered
    assert stored.select("file_name").distinct().count() == 2
