"""Web archives and vector search against plain readings of the same rows."""

import gzip
import hashlib
import io

import numpy as np

from sievekit.llm import hamming_search, warc
from sievekit.settings import new_work_dir


def test_captures_survive_the_archive(spark):
    copy, tricky = "<p>é</p>" * 200, "WARC/1.1\r\n\r\n" * 100
    pages = [(1, "http://a/x y", copy), (5, None, copy), (3, "http://b", copy), (4, "u", ""), (6, "u", None), (7, "u", tricky), (8, "u", "tiny"), (9, "u", "tiny"), (None, "u", copy)]
    path = new_work_dir(spark, "archives_test")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    rows = warc.captures(warc.read_archives(spark, path)).withColumn("id", warc.field("id")).withColumn("first", warc.field("first-id")).collect()
    assert len(rows) == len(pages)
    by_id = {r.id and int(r.id): r for r in rows}
    for page, _, html in pages:
        raw, row = (html or "").encode(), by_id[page]
        revisits = page in (1, 3)
        assert (row.response.payload_bytes, row.response.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
        assert (row.response.type, row.first) == (("revisit", "5") if revisits else ("response", None))
        assert row.response.payload == (None if revisits else raw) and row.request is not None
    assert by_id[1].response.refers_to == by_id[5].response.record_id


def test_archives_of_large_pages_are_closed_by_their_bytes(spark):
    sizes = "element_at(array(100, 3000, 70000, 700000, 3000000), cast(id % 5 + 1 as int))"
    pages = spark.range(0, 200, 1, 2).selectExpr("id as page_id", "'u' as url", f"concat(id, repeat('x', {sizes})) as html")
    path = new_work_dir(spark, "large_pages_test")
    warc.write_archives(pages, path, per_file=500, most_bytes=4_000_000)
    archives = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content").toLocalIterator()
    held = [sum(r.get("payload_bytes") or 0 for r in warc.records(io.BytesIO(gzip.decompress(a.content)))) for a in archives]
    assert max(held) <= 4_000_000 and min(held) > 0
    found = warc.captures(warc.read_archives(spark, path, payloads=False)).select("response.payload_bytes")
    assert sorted(r[0] for r in found.collect()) == sorted(r[0] for r in pages.selectExpr("length(html)").collect())
    empty = new_work_dir(spark, "no_pages_test")
    warc.write_archives(pages.limit(0), empty)
    assert warc.captures(warc.read_archives(spark, empty)).count() == 0


def test_foreign_records_without_partners():
    raw = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\na\r\n\r\n\r\n"
    assert [r["type"] for r in warc.records(io.BytesIO(raw))] == ["warcinfo"]


def test_search_finds_the_true_neighbours(spark):
    rng = np.random.default_rng(2)
    data = (rng.normal(size=(3000, 24)) * rng.uniform(0.5, 2, (3000, 1))).astype(np.float32)
    data[100:140] = data[99]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    rows += [(5000, None, "x"), (5020, [0.0] * 24, "x"), (5040, [float("nan")] * 24, "x"), (None, [1.0] * 24, "x"), (5060, [None] * 24, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score string")
    found = {}
    for r in hamming_search.search(df, df.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 3000, 20))
    wide, hits = data.astype(np.float64), 0
    for query, near in found.items():
        scores = (wide * wide[query]).sum(axis=1)
        order = [i for i in np.lexsort([np.arange(3000), -scores]) if i != query][:10]
        hits += len({i for i, _ in near} & set(order))
        assert all(abs(scores[i] - s) < 1e-12 for i, s in near) and len(near) == 10
    assert hits >= 0.9 * 10 * len(found)
    # Equal vectors tie, and the smaller ids stand.
    equal = df.where("vec_id between 99 and 139")
    ties = hamming_search.search(equal, equal.where("vec_id = 120"), k=30).orderBy("rank").collect()
    assert [r.vec_id for r in ties] == [i for i in range(99, 130) if i != 120]
    few = df.where("vec_id < 3")
    again = few.union(few).union(few.limit(1).selectExpr("vec_id", "array_repeat(9f, 24)", "score"))
    assert hamming_search.search(few, again, k=10).orderBy("query_id", "rank").select("query_id", "rank").collect() == [(q, r) for q in range(3) for r in (1, 2)]
    assert hamming_search.search(few, few, k=10).count() == 6
    assert hamming_search.search(df.limit(0), df.limit(0)).count() == 0
