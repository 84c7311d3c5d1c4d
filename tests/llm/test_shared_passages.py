"""Repeated passages against plain comparisons, on texts made up for the tests."""

import random

from sievekit.llm import shared_passages
from tests.llm.test_texts import frame, words


def test_every_passage_of_fifty_words_is_found_to_its_true_ends(spark):
    rng = random.Random(31)
    docs, planted = [], {}
    for i in range(400):
        # Every other passage is too short to be reported.
        passage = words(rng, 50 if i % 2 else 20)
        for _ in range(2):
            if i % 2:
                planted[len(docs)] = passage
            docs.append(f"{words(rng, rng.randint(1, 90))} {passage} {words(rng, rng.randint(1, 90))}")
    found = {}
    for r in shared_passages.shared_passages(frame(spark, docs)).collect():
        found.setdefault(r.doc_id, []).append(docs[r.doc_id][r.start : r.end])
    # Words beside a passage can be equal by chance, so it may reach a little farther.
    assert {i for i in found if len(found[i]) == 1 and planted.get(i, "?") in found[i][0]} == set(planted) == set(found)
    assert sum(found[i] == [planted[i]] for i in planted) > 0.95 * len(planted)


def test_words_in_common():
    common = shared_passages.in_common
    assert common("one two three", "one two thread") == "one two"
    assert common("one two", "one two three") == common("one two\n", "one two") == "one two"
    assert common("one", "once") == common("", "one") == common(" ", " x") == ""


def test_no_rows_and_odd_rows(spark):
    assert shared_passages.shared_passages(frame(spark, ["a"]).limit(0)).count() == 0
    assert shared_passages.shared_passages(frame(spark, [None, "", " ", "é", "é"])).count() == 0
    text = words(random.Random(32), 70)
    rows = frame(spark, [text, f"{text} "])
    found = shared_passages.shared_passages(rows.union(rows)).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(0, 0), (1, 0)}
    assert all(text.startswith(rows.collect()[r.doc_id].text[r.start : r.end].strip()) for r in found)
