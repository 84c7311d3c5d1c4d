"""The ready corpus jobs and the pipeline against plain readings of the same tables."""

import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from sievekit.llm import byte_bpe, jobs
from sievekit.settings import new_work_dir
from tests.llm.test_simhash import plain_fingerprint, plain_groups

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]+"), re.compile("[0-9a-f]+")


def texts(folder: str) -> dict[int, str]:
    table = pq.read_table(os.path.join(folder, "documents.parquet"), columns=["doc_id", "text"]).to_pylist()
    return {r["doc_id"]: r["text"] or "" for r in table}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_spans_of_secrets(spark, sf_small):
    found = {r.doc_id: r for r in jobs.document_secrets(spark, sf_small).collect()}
    docs = texts(sf_small)
    assert found.keys() == docs.keys()
    for doc_id, text in docs.items():
        spans = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
        spans += [(m.start(), 1, "access", m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, "hex", m.end()) for m in HEX.finditer(text) if len(m[0]) >= 32]
        row, kinds = found[doc_id], [s[2] for s in spans]
        assert [row.n_assign, row.n_access, row.n_hex] == [kinds.count(k) for k in ("assign", "access", "hex")]
        assert row.base_sha256 == sha256(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)))


def test_digests_of_byte_level_ids(spark, sf_small):
    with open(jobs.tokenizer_file(jobs.RANKS), "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    want = []
    for doc_id, text in texts(sf_small).items():
        ids = plain.encode_ordinary(text)
        want.append((doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text)))
    assert sorted(map(tuple, jobs.byte_bpe_round_trip(spark, sf_small).collect())) == sorted(want)


def test_places_and_checksums_of_stored_tokens(spark, sf_small):
    plain, start, want = Tokenizer.from_file(jobs.tokenizer_file(jobs.WORDS)), 0, []
    for doc_id, text in sorted(texts(sf_small).items()):
        ids = [*plain.encode(text, add_special_tokens=False).ids, jobs.END_ID]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, jobs.stored_tokens(spark, sf_small).collect())) == want


def test_fingerprints_and_groups(spark, sf_small):
    values = {doc_id: plain_fingerprint(text) for doc_id, text in texts(sf_small).items()}
    groups = plain_groups(values)
    found = sorted(map(tuple, jobs.near_duplicates(spark, sf_small).collect()))
    assert found == sorted((doc_id, f"{value:016x}", groups[doc_id]) for doc_id, value in values.items())


def test_archived_pages(spark, sf_small):
    pages = pq.read_table(os.path.join(sf_small, "pages.parquet"), columns=["page_id", "html"]).to_pylist()
    payloads = {r["page_id"]: (r["html"] or "").encode() for r in pages}
    last = {}
    for page_id, payload in payloads.items():
        last[payload] = max(page_id, last.get(payload, page_id))
    want = []
    for page_id, payload in payloads.items():
        first = last[payload] if len(payload) >= 1000 and last[payload] != page_id else None
        want.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if first else "response", first))
    assert sorted(map(tuple, jobs.archived_pages(spark, sf_small).collect())) == sorted(want)


def test_nearest_vectors_hold_true_scores(spark, sf_small):
    table = pq.read_table(os.path.join(sf_small, "embeddings.parquet"), columns=["vec_id", "embedding"]).to_pylist()
    usable = {r["vec_id"]: np.array(r["embedding"], float) for r in table if r["embedding"] and None not in r["embedding"]}
    usable = {i: v for i, v in usable.items() if np.isfinite(v).all() and v.any()}
    found, hits, wanted = {}, 0, 0
    for r in jobs.nearest_vectors(spark, sf_small).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(float(usable[r.query_id] @ usable[r.vec_id]), abs=1e-12)
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == sorted(i for i in usable if i % 20 == 0)
    for query, near in found.items():
        best = sorted((i for i in usable if i != query), key=lambda i: (-float(usable[query] @ usable[i]), i))[:20]
        hits, wanted = hits + len(set(near) & set(best)), wanted + len(best)
    assert hits >= 0.9 * wanted


def test_each_stage_of_the_pipeline_takes_effect(spark, sf_small):
    """Documents made up for this test join the stored ones: the last two stay, one of them without its key."""
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf_small}/benchmark.parquet")
    taken = docs.where("length(text) > 400").orderBy("doc_id").first()["text"]
    item = max((r.text for r in benchmark.select("text").collect() if r.text), key=len)
    key = "AKIA" + "Q7" * 8  # not a real key
    rare = "Quiet harbours keep their lanterns low while seven painters argue about the colour of the evening tide"
    made = {900001: None, 900002: " 12 -- 34 ", 900003: taken, 900004: item, 900005: f"{rare} {key} and go home", 900006: f"{rare[::-1]} é"}
    rows = spark.createDataFrame(list(made.items()), "doc_id long, text string")
    root = new_work_dir(spark, "pipeline_test")
    docs.unionByName(rows.withColumn("n_chars", rows.doc_id * 0), allowMissingColumns=True).write.parquet(f"{root}/documents.parquet")
    benchmark.write.parquet(f"{root}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert sorted(i for i in found if i > 900000) == [900005, 900006]
    assert all(r.intact for r in found.values())
    assert 0.5 * docs.count() < len(found) <= docs.count() + 2
    with open(jobs.tokenizer_file(jobs.RANKS), "rb") as file:
        codec = byte_bpe.Codec(byte_bpe.read_ranks(file.read()))
    assert codec.decode(found[900006].ids) == made[900006]
    blanked = codec.decode(found[900005].ids)
    assert key not in blanked and blanked.startswith(rare)
