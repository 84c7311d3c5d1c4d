"""Fingerprints and their groups against a reading that compares every pair."""

import random
import re

import pytest
import xxhash

from sievekit.llm import simhash
from sievekit.llm.components import components
from sievekit.llm.simhash import fingerprint, links, near_duplicates, one_per_group

WORDS = [f"w{i}" for i in range(400)]


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values: dict[int, int], max_bits: int = 3) -> dict[int, int]:
    root = {key: key for key in values}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    keys = sorted(values)
    for i, a in enumerate(keys):
        for b in keys[:i]:
            if (values[a] ^ values[b]).bit_count() <= max_bits:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {key: find(key) for key in keys}


@pytest.mark.parametrize("text", ["", "  \n", "One", "one two", "É A b c", "a a a a a", "x " * 70000, "a\x0bb\x1cc d e"])
def test_fingerprint_of_odd_texts(text):
    plain = text if len(text) < 1000 else text[:10]
    assert fingerprint(text.encode()) == plain_fingerprint(plain)


def test_groups_equal_the_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    docs = []
    for i in range(120):
        words = rng.choices(WORDS, k=rng.randint(40, 300))
        docs.append(" ".join(words))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "changed"
            docs.append(" ".join(words))
    docs += [None, "", " ", "Few words", "few WORDS"]
    rows = [(i, t, "x") for i, t in enumerate(docs)]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    expected = {i: plain_fingerprint(t or "") for i, t in enumerate(docs)}
    got = {r.doc_id: r for r in near_duplicates(df).collect()}
    assert {i: r.fingerprint % (1 << 64) for i, r in got.items()} == expected
    groups = plain_groups(expected)
    assert {i: r.component_id for i, r in got.items()} == groups
    kept = one_per_group(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(groups.values()))


def test_long_lists_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LONGEST_LIST", 4)
    rng = random.Random(5)
    base = rng.getrandbits(63)
    values = {base}
    while len(values) < 150:
        values.add(rng.choice(sorted(values)) ^ (1 << rng.randrange(63)))
    values = sorted(values)
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {(r.a, r.b) for r in links(df).collect()}
    assert found == {(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3}


def test_repeated_and_missing_ids(spark):
    rows = [(7, "a b c d"), (7, "a b c d"), (None, "a b c d"), (None, "other words stand here"), (9, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((str(r.doc_id), r.component_id) for r in near_duplicates(df).collect()), key=str)
    assert found == [("7", 7), ("7", 7), ("9", 9), ("None", 7), ("None", None)]
    assert sorted(str(r.doc_id) for r in one_per_group(df).collect()) == ["7", "9", "None"]
    assert near_duplicates(df.limit(0)).count() == 0


def test_a_chain_is_one_component(spark):
    chain = spark.range(400).selectExpr("id a", "id + 1 b").unionByName(spark.range(1000, 1003).selectExpr("id a", "1003L b"))
    roots = {r.node: r.root for r in components(chain).collect()}
    assert len({roots[i] for i in range(401)}) == 1
    assert len({roots[i] for i in range(1000, 1004)}) == 1
    assert roots[0] != roots[1000]
