"""Whole-run jobs over the stored tables, checked against independent counts."""

import json
from collections import Counter

from sievekit.jobs import files, layers, profile, quality
from tests import landed_bruteforce as ref
from tests.oracle import duckdb_rows


def _expected_status(rate, failed):
    if failed:
        return "FAILED"
    return "CRITICAL" if rate > 30 else "WARNING" if rate > 5 else "SUCCESS"


def test_batch_run_record_matches_sql_counts(spark, sf_small):
    rec = layers.quality_batch_run(spark, sf_small).first()
    _, rows = duckdb_rows(sf_small, f"""
        SELECT count(*), count(quarantine_reason),
               count(*) FILTER (WHERE quarantine_reason = 'customer_id null'),
               count(*) FILTER (WHERE quarantine_reason = 'negative total_amount')
        FROM ({quality.CLASSIFIED_SALES_SQL}) AS c""")
    n, q, nulls, neg = rows[0]
    _, dup = duckdb_rows(sf_small, f"""
        SELECT count(*) FROM (SELECT sale_id FROM ({quality.TRUSTED_SALES_SQL}) AS t
        GROUP BY sale_id HAVING count(*) > 1) AS d""")
    assert (rec.input_rows, rec.quarantine_rows, rec.trusted_rows) == (n, q, n - q)
    want_map = {k: v for k, v in {"customer_id null": nulls, "negative total_amount": neg}.items() if v}
    assert rec.rejections_by_reason == want_map
    assert rec.rejection_rate == round(q / n * 100, 2)
    assert rec.status == _expected_status(q / n * 100, dup[0][0] > 0)


def test_file_fed_run_matches_brute_force(spark, sf_small):
    rec = files.quality_run_from_files(spark, sf_small).first()
    parsed = ref.parsed_rows(ref.load(sf_small))
    reasons = Counter()
    trusted_ids = Counter()
    for p in parsed:
        values = dict(zip(ref.COLUMNS, p[3:-1]))
        if p[-1]:
            reasons["malformed row"] += 1
        elif values["customer_id"] is None:
            reasons["customer_id null"] += 1
        elif values["total_amount"] is not None and values["total_amount"] < 0:
            reasons["negative total_amount"] += 1
        else:
            trusted_ids[values["sale_id"]] += 1
    q = sum(reasons.values())
    assert rec.input_rows == len(parsed)
    assert (rec.quarantine_rows, rec.trusted_rows) == (q, len(parsed) - q)
    assert rec.rejections_by_reason == dict(reasons)
    repeated = any(c > 1 for c in trusted_ids.values())
    assert rec.status == _expected_status(q / len(parsed) * 100, repeated)


def test_preview_rows_are_rows_of_their_sources(spark, sf_small):
    rows = profile.preview_rows(spark, sf_small).collect()
    by_source = Counter(r.source for r in rows)
    assert by_source == {"sales": 10, "customers": 10, "quarantine": 20}
    _, sales = duckdb_rows(sf_small, "SELECT sale_id, source_file, CAST(ingested_at AS VARCHAR) FROM shop_sales")
    known = {(s, f) for s, f, _ in sales}
    for r in rows:
        doc = json.loads(r.row_text)
        if r.source == "sales":
            assert set(doc) == {"sale_id", "customer_id", "product", "category", "quantity", "unit_price",
                                "total_amount", "payment_method", "status", "sale_date", "ingested_at",
                                "source_file"}
            assert (doc["sale_id"], doc["source_file"]) in known
        if r.source == "quarantine":
            assert doc["quarantine_reason"] in ("customer_id null", "negative total_amount")
            assert doc["customer_id"] is None or doc["total_amount"] < 0
