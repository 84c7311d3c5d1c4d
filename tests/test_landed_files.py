from collections import Counter

from sievekit.jobs import files
from tests import landed_bruteforce as ref
from tests.oracle import _norm, assert_same_rows


def _rows(df):
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def test_header_check_matches_sql(spark, sf_small):
    assert_same_rows(files.file_header_check(spark, sf_small), sf_small, files.FILE_HEADER_CHECK_SQL)


def test_replayed_uploads_matches_sql(spark, sf_odd):
    assert_same_rows(files.replayed_uploads(spark, sf_odd), sf_odd, files.REPLAYED_UPLOADS_SQL)


def test_parse_matches_brute_force(spark, sf_small):
    expected = Counter(tuple(_norm(v) for v in r) for r in ref.parsed_rows(ref.load(sf_small)))
    got = _rows(files.parse_sale_files(spark, sf_small))
    assert got == expected
    assert any(r[-1] for r in ref.parsed_rows(ref.load(sf_small)))


def test_parse_matches_brute_force_on_odd_rows(spark, sf_odd):
    expected = Counter(tuple(_norm(v) for v in r) for r in ref.parsed_rows(ref.load(sf_odd)))
    assert _rows(files.parse_sale_files(spark, sf_odd)) == expected


def test_malformed_lines_keep_raw_text(spark, sf_small):
    rows = ref.load(sf_small)
    raw = {(r["file_name"], r["arrived_at"], r["line_no"]): r["line"] for r in rows}
    bad = {(p[0], p[1], p[2]) for p in ref.parsed_rows(rows) if p[-1]}
    got = files.malformed_lines(spark, sf_small).collect()
    assert {(r.file_name, r.arrived_at, r.line_no) for r in got} == bad
    assert all(r.line == raw[(r.file_name, r.arrived_at, r.line_no)] for r in got)
    assert {r.quarantine_reason for r in got} == {"malformed row"}


def test_parse_made_up_lines(spark):
    # Made-up uploads for the test: a good one with odd fields, a reordered header.
    header = ",".join(ref.COLUMNS)
    lines = [
        ("a.csv", 1, header + "\r"),
        ("a.csv", 2, '1,2,"x, ""y""",home,3,1.50,4.50,card,approved,2025-01-02\r'),
        ("a.csv", 3, "\r"),
        ("a.csv", 4, "2,,p,c,two,1.00,2.00,card,approved,2025-01-02"),
        ("a.csv", 5, "3,4,p,c,1,1.00,\"1.234,50\",card,approved,2025-01-02"),
        ("a.csv", 6, " ,4,p,c,1,1.00,1.00,card,approved,2025-01-02"),
        ("a.csv", 7, "4,4,p,c,1,1.00,1.00,card,approved,31/12/2025"),
        ("a.csv", 8, "5,4,p,c,1,1.00,,card,approved,2025-01-02"),
        ("a.csv", 9, "6,4,p,c,1,1.00,1.00,card,approved"),
        ("b.csv", 1, "SALE_ID,customer_id,product,status,quantity,unit_price,total_amount,payment_method,category,sale_date"),
        ("b.csv", 2, "7,4,p,approved,1,1.00,1.00,card,c,2025-01-02"),
    ]
    import datetime as dt

    at = dt.datetime(2025, 1, 1, 0, 0, 0, 123456)
    df = spark.createDataFrame(
        [(f, at, n, text) for f, n, text in lines],
        "file_name string, arrived_at timestamp_ntz, line_no int, line string",
    )
    from sievekit.operators import landed

    got = {r.line_no: r for r in landed.parse_lines(df).collect()}
    assert sorted(got) == [2, 4, 5, 6, 7, 8, 9]
    assert got[2].product == 'x, "y"' and not got[2].malformed and str(got[2].total_amount) == "4.50"
    assert all(got[n].malformed for n in (4, 5, 6, 7, 9))
    assert got[8].total_amount is None and not got[8].malformed
    checks = {r.file_name: r for r in landed.header_checks(df).collect()}
    assert checks["a.csv"].header_ok and checks["a.csv"].data_lines == 7
    assert not checks["b.csv"].header_ok and checks["b.csv"].data_lines == 1
