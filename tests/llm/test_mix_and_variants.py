"""Source mixes, spelling variants and vector codes against plain readings of the same rows."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from sievekit.llm import mixing, spelling, vector_codes

# Extra columns carry names that the operators also use.
SCHEMA = "doc_id long, source string, text string, size string, word string, n string, copies string"


def frame(spark, rows):
    return spark.createDataFrame([(*row, "s", "w", "n", "c") for row in rows], SCHEMA)


def plain_targets(sizes, weights, share, most):
    """What each source gets when the excess of full ones is dealt out again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, got = share * sum(sizes.values()), dict.fromkeys(names, 0.0)
    while left > 1e-9 * sum(sizes.values()):
        able = [s for s in names if got[s] < most * sizes[s] * (1 - 1e-12)]
        total, over = sum(weight[s] for s in able), 0.0
        for s in able:
            got[s] += left * weight[s] / total
            over += max(0.0, got[s] - most * sizes[s])
            got[s] = min(got[s], most * sizes[s])
        left = over
    return got


def test_sources_come_near_their_targets(spark):
    rng = random.Random(4)
    names = ["b", "a", "É", "z", None, "rare", "empty"]
    rows = []
    for i in range(3000):
        source = names[0] if i % 3 == 0 else rng.choice(names)
        count = 0 if source == "empty" else rng.choice([0, 1, 5, 5, 5, 40, 300])
        rows.append((i, source, rng.choice([" ", "\n\n", "\x0b"]).join(["wörd"] * count) if count else rng.choice(["", None, " \t"])))
    rows += [(7, "a", "twice the same"), (7, "a", "twice the same"), (None, "a", "no id"), (9000, "a", "w " * 200_000)]
    docs = frame(spark, rows)
    found = mixing.with_copies(docs, [3, 1, 2]).collect()
    assert len(found) == len(rows) and sorted(r.word for r in found) == ["w"] * len(rows)
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        assert 0 <= r.copies <= 2
    plain = Counter()
    for _, source, text in rows:
        plain[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert sizes == plain
    expected = plain_targets(sizes, [3, 1, 2], 1.5, 2)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source], abs=1e-6)
        longest = max(x["size"] for x in found if x.source == r.source)
        assert abs(taken[r.source] - r.target) <= longest
    again = mixing.with_copies(docs.repartition(7), [3, 1, 2]).collect()
    assert Counter((r.doc_id, r.copies) for r in again) == Counter((r.doc_id, r.copies) for r in found)
    assert mixing.with_copies(docs.limit(0), [1]).count() == 0


def test_a_mix_holds_whole_rows_as_often_as_planned(spark):
    docs = frame(spark, [(i, "ab"[i % 2], "word " * (i % 9)) for i in range(200)])
    mixed = mixing.mixed(docs, [1, 5], share=1.2)
    assert mixed.columns == docs.columns
    copies = {r.doc_id: r.copies for r in mixing.with_copies(docs, [1, 5], share=1.2).collect()}
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({i: n for i, n in copies.items() if n})
    assert {(r["size"], r.copies) for r in mixed.collect()} == {("s", "c")}


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(rows, slips):
    counts = Counter()
    for key, _, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{key}:{word}".encode())
            counts[word[: h % len(word)] + word[h % len(word) + 1 :] if h % slips == 0 else word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        forms[word] = best if best and words[best] >= 5 * words[word] else None
    result = {}
    for word, n in words.items():
        root = word
        while forms[root]:
            root = forms[root]
        result[word] = (forms[word], root, n, len(near[word]), words.get(forms[word]))
    return result


def test_variants_equal_the_comparison_of_all_words(spark):
    rng = random.Random(2)
    bases = ["".join(rng.choices("abÉÿ×", k=rng.randint(5, 9))) for _ in range(60)] + ["aaaaaa", "aaaaaaa", "aaaaaaaa", "x" * 3000]
    bases += [base[:i] + rng.choice(["", "a", "ab"]) + base[i + 1 :] for base in bases for i in (0, 3, len(base) - 1)]
    rows = [(i, "s", " ".join(w.upper() if rng.random() < 0.1 and w.isascii() else w for w in rng.choices(bases, [5.0 ** -(k % 5) for k in range(len(bases))], k=60))) for i in range(400)]
    rows += [(None, "s", "aaaaaa 日本aaaaaa語"), (7, "s", None), (7, "s", ""), (8, "s", "1 2 3")]
    found = spelling.variants(frame(spark, rows), slips=7).collect()
    expected = plain_variants(rows, 7)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in found} == expected and len(found) == len(expected)
    assert any(form and root != form for form, root, *_ in expected.values())
    assert spelling.variants(frame(spark, rows).limit(0)).count() == 0


def test_counts_are_the_same_in_several_portions(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MOST_WORDS", 3)
    rows = [(i, "s", f"common{'abc'[i % 3]} variant{i % 4}") for i in range(60)]
    assert {(r.word, r.n) for r in spelling.variants(frame(spark, rows)).collect()} == {("commona", 20), ("commonb", 20), ("commonc", 20), ("variant", 60)}


def test_no_table_of_the_vocabulary_is_sent_through_the_driver(spark, monkeypatch, capsys):
    store = spelling.stored

    def shown(df, purpose):
        df.explain()
        return store(df, purpose)

    monkeypatch.setattr(spelling, "stored", shown)
    rows = [(i, "s", "commona commona commonb variant") for i in range(20)]
    spelling.variants(frame(spark, rows)).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans
    assert "Broadcast" not in plans


def plain_codes(data: np.ndarray, parts: int, entries: int, rounds: int):
    numbers = np.floor(data.astype(np.float64) * 4096).astype(np.int64).reshape(len(data), parts, -1)
    books = numbers[:entries].copy()
    for turn in range(rounds + 1):
        apart = ((numbers[:, None] - books) ** 2).sum(axis=3)
        owner = apart.argmin(axis=1)
        for part in range(parts if turn < rounds else 0):
            for entry in np.unique(owner[:, part]):
                members = numbers[owner[:, part] == entry, part]
                books[entry, part] = members.sum(axis=0) // len(members)
    return owner, apart.min(axis=1).sum(axis=1), books.swapaxes(0, 1)


def test_codes_equal_a_plain_assignment(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "SHARD", 700)
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(2500, 12)) * rng.choice([0.01, 1, 20], (2500, 1))).astype(np.float32)
    data[1], data[40:900] = data[0], data[7]
    data[900:1000] = np.round(data[900:1000])
    rows = [(i, v.tolist(), "c", "e") for i, v in enumerate(data)]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [1.0] * 11 + [float("inf")], [1.0, 2.0]]
    rows += [(5000 + i, v, "c", "e") for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string, label string").repartition(3)
    found, books = vector_codes.compress(df, parts=4, entries=16, rounds=4)
    owner, errors, plain = plain_codes(data, 4, 16, 4)
    assert (books == plain).all() and found.columns == ["vec_id", "label", "code", "error"]
    assert {r.vec_id: (list(r.code), r.error) for r in found.collect()} == {i: (o.tolist(), e) for i, (o, e) in enumerate(zip(owner, errors, strict=True))}
    few, books = vector_codes.compress(df.where("vec_id < 3"), parts=4)
    assert few.count() == 3 and books.shape == (4, 3, 3)
    none, books = vector_codes.compress(df.where("vec_id >= 5000 and vec_id <> 5005"))
    assert none.count() == 0 and books.size == 0


def test_a_ball_tree_places_points_far_apart():
    points = np.array([[int(1.9**k), -int(1.3**k)] for k in range(30)] * 50, np.int64)
    entries = points[[29, 3, 3, 17]]
    owner, errors = vector_codes.BallTree(points).nearest(entries)
    apart = ((points[:, None] - entries) ** 2).sum(axis=2)
    assert (owner == apart.argmin(axis=1)).all() and (errors == apart.min(axis=1)).all()
