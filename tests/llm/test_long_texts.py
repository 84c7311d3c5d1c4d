"""Operators on long texts made up for the tests."""

import random

import numpy as np

from sievekit.llm import decontaminate, quality
from tests.llm.test_texts import frame, words


def test_one_telling_passage_in_a_long_text_is_learned(spark):
    rng = random.Random(11)

    def text(good):
        before = rng.randint(100, 2400)
        return f"{words(rng, before)} {'xyzzy quux ' * 3 if good else 'plugh waldo ' * 3}{words(rng, 2500 - before)}"

    rows = [(text(i % 2), i % 2) for i in range(240)]
    model = quality.train(spark.createDataFrame(rows, "text string, quality int"))
    unseen = [(text(i % 2), i % 2) for i in range(60)]
    assert np.mean([(quality.score(model, t) >= 0.5) == label for t, label in unseen]) > 0.95
    assert quality.score(model, "word " * 1_000_000) <= 1
    alone = quality.train(spark.createDataFrame(rows[1::2], "text string, quality int"))
    assert quality.score(alone, "anything") == quality.score(alone, None) == 0.5


def plain_coverage(item: list[str], doc: list[str], shortest: int) -> float:
    """Share of ``item`` that greedy tiling covers, by comparing all pairs of places."""
    item, doc, covered = list(item), list(doc), 0
    for length in range(len(item), min(shortest, len(item)) - 1, -1):
        for i in range(len(item) - length + 1):
            for j in range(len(doc) - length + 1):
                if None not in item[i : i + length] and item[i : i + length] == doc[j : j + length]:
                    item[i : i + length] = doc[j : j + length] = [None] * length
                    covered += length
    return covered / len(item)


def test_leaks_equal_a_plain_tiling_of_all_pairs(spark):
    rng = random.Random(21)
    opening = words(rng, 9).split()
    items = [opening + words(rng, rng.randint(2, 25)).split() for _ in range(30)] + [["only", "three", "words"]]
    docs = []
    for _ in range(20):
        parts = [opening]
        for item in rng.sample(items, 2):
            cut = rng.randint(1, len(item))
            parts += rng.sample([item[:cut], item[cut:], words(rng, 4).split(), item[: cut // 2]], 4)
        docs.append(sum(parts, []))
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = decontaminate.with_leaks(frame(spark, [" ".join(doc) for doc in docs]), table).collect()
    expected = [{i: share for i, item in enumerate(items) if (share := plain_coverage(item, doc, 5)) >= 0.8} for doc in docs]
    assert [{x.item_id: x.coverage for x in r.leaks} for r in found] == expected


def test_a_long_text_and_items_that_share_an_opening(spark):
    rng = random.Random(22)
    opening = words(rng, 12)
    items = [(i, f"{opening} {words(rng, 30)}") for i in range(3000)]
    text = f"{words(rng, 300_000)} {opening} {words(rng, 300_000)} {items[7][1]}"
    assert [x["item_id"] for x in decontaminate.Benchmark(items, 5).leaks(text, 0.8)] == [7]
