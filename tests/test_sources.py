import datetime as dt
import json
import os
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sievekit.operators.classify import split
from sievekit.operators.latest import latest_per_key
from sievekit.schemas import CUSTOMER_SCHEMA, RUN_HISTORY_SCHEMA, SALES_SCHEMA
from sievekit.settings import new_work_dir
from sievekit.sources import csv, runlog
from sievekit.sources.csv import read_csv, write_csv
from tests.rows import customers_df, sale, sales_df


def test_csv_round_trip_keeps_text_nulls_and_times(spark):
    rows = [
        sale(1, 2, "-0.01", product='Lamp, "big"', category=" Home ", payment="",
             at=dt.datetime(2025, 1, 1, 1, 2, 3, 456789)),
        (None,) * 12,
        sale(3, 4, None, product="Café " + "x" * 400),
    ]
    df = sales_df(spark, rows)
    path = new_work_dir(spark, "csv_test") + "/files"
    write_csv(df.repartition(2), path)
    back = read_csv(spark, path, SALES_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    assert [r.payment_method for r in back.where("sale_id = 1").collect()] == [""]


def test_csv_files_stay_small(spark, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 3)
    df = sales_df(spark, [sale(i, 2) for i in range(10)]).coalesce(1)
    path = new_work_dir(spark, "csv_test") + "/files"
    write_csv(df, path)
    back = read_csv(spark, path, SALES_SCHEMA, multiline=True)
    assert len(back.inputFiles()) == 4
    assert sorted(r.sale_id for r in back.collect()) == list(range(10))


def test_csv_with_reordered_header_fails(spark):
    df = sales_df(spark, [sale(1, 2)])
    path = new_work_dir(spark, "csv_test") + "/files"
    df.select(*reversed(df.columns)).write.option("header", "true").csv(path)
    with pytest.raises(Exception, match="(?i)header"):
        read_csv(spark, path, SALES_SCHEMA).collect()


def test_indented_run_documents_read_with_their_map(spark):
    # Made-up run documents, one indented JSON document per file.
    root = new_work_dir(spark, "runlog_test")
    os.makedirs(root, exist_ok=True)
    docs = [
        {"run_id": "a", "run_at": "2025-05-03T03:03:17.801447", "input_rows": 41, "trusted_rows": 33,
         "quarantine_rows": 8, "rejection_rate": 19.51,
         "rejections_by_reason": {"customer_id null": 7, "negative total_amount": 1},
         "status": "WARNING", "duration_seconds": 11.22, "log_file": "execution_1.json"},
        {"run_id": "b", "run_at": "2025-05-03T03:03:17.000001", "input_rows": 0, "trusted_rows": 0,
         "quarantine_rows": 0, "rejection_rate": 0.0, "rejections_by_reason": {},
         "status": "SUCCESS", "log_file": "execution_1.json"},
    ]
    for i, d in enumerate(docs):
        with open(os.path.join(root, f"doc{i}.json"), "w", encoding="utf-8") as fh:
            json.dump(d, fh, indent=4)
    back = {r.run_id: r for r in runlog.read_runs(spark, root, RUN_HISTORY_SCHEMA, multiline=True).collect()}
    assert back["a"].rejections_by_reason == {"customer_id null": 7, "negative total_amount": 1}
    assert back["a"].run_at == dt.datetime(2025, 5, 3, 3, 3, 17, 801447)
    assert back["b"].rejections_by_reason == {} and back["b"].duration_seconds is None


keys = st.one_of(st.none(), st.integers(1, 4))
totals = st.one_of(st.none(), st.decimals(-5, 5, places=2, allow_nan=False, allow_infinity=False))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(keys, totals), min_size=0, max_size=30))
def test_split_is_a_partition(spark, pairs):
    rows = [sale(i, k, None if t is None else str(Decimal(t))) for i, (k, t) in enumerate(pairs)]
    ok, bad = split(sales_df(spark, rows))
    ok_ids = {r.sale_id for r in ok.collect()}
    bad_ids = {r.sale_id for r in bad.collect()}
    assert ok_ids | bad_ids == set(range(len(rows))) and not ok_ids & bad_ids
    for i, (k, t) in enumerate(pairs):
        assert (i in bad_ids) == (k is None or (t is not None and t < 0))


dates = st.one_of(st.none(), st.dates(dt.date(2026, 1, 1), dt.date(2026, 1, 5)))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(keys, st.sampled_from(["A", "B", "C"]), dates), min_size=1, max_size=20),
       st.randoms())
def test_latest_per_key_ignores_row_order(spark, versions, rnd):
    rows = [(k, n, f"{n}@x", "c", "s", d) for k, n, d in versions]
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    a = latest_per_key(customers_df(spark, rows)).collect()
    b = latest_per_key(customers_df(spark, shuffled).repartition(3)).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)
    for r in a:
        dated = [d for k, _, d in versions if k == r.customer_id and d is not None]
        assert r.updated_at == (max(dated) if dated else None)


def test_csv_inference_reads_numbers_and_dates(spark):
    path = new_work_dir(spark, "csv_infer") + "/files"
    write_csv(sales_df(spark, [sale(1, 2, "10.50"), sale(2, None, "-3.00")]).coalesce(1), path)
    df = read_csv(spark, path, None)
    types = dict(df.dtypes)
    assert types["sale_id"] == "int" and types["customer_id"] == "int"
    assert types["total_amount"] == "double" and types["sale_date"] == "date"
    assert sorted(r.sale_id for r in df.where("customer_id IS NULL").collect()) == [2]
