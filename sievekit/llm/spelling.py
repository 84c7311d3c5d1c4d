"""Spelling variants: words that are one edit from another, walked through a trie.

The vocabulary is stored as a trie in an edge table. States (word, position,
node, edits) are joined with it level by level, and a state that has used its
one edit where a word ends makes that word a neighbour. Only edits in the later
half of a word are looked for, where the trie branches little; a second trie of
the reversed words finds those in the earlier half. Edges reach to the next
branch, so a long word takes no more levels than a short one.

All tables here grow with the vocabulary and are small as files but not in memory.
Their joins therefore ask for a merge: Spark would judge them by their files and
send whole tables through the driver to every executor.
"""

from __future__ import annotations

import zlib
from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievekit.llm.rows import in_slices, stored

# Latin-1 letters from U+00C0 on stay, ASCII letters in lower case; the rest separates words.
LETTERS = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b >= 0xC0 else 32 for b in range(256))
# Different words a task counts before it passes them on.
MOST_WORDS = 1 << 20


def spelled(key: object, text: str, least: int, slips: int) -> Counter:
    """How often each word of at least ``least`` letters occurs in ``text``.

    ``slips`` above 0 leaves a letter out of about every ``slips``-th different
    word of a text, chosen by the checksum of ``key`` and the word.
    """
    plain = text.encode("latin-1", "replace").translate(LETTERS).decode("latin-1").encode()
    words = [word for word in plain.split() if len(word) >= least]
    found = Counter(words)
    if slips:
        start = zlib.crc32(f"{key}:".encode())
        slipped = [(word, found.pop(word)) for word in [w for w in found if zlib.crc32(w, start) % slips == 0]]
        for word, count in slipped:
            letters = word.decode()
            at = zlib.crc32(word, start) % len(letters)
            found[(letters[:at] + letters[at + 1 :]).encode()] += count
    return found


def vocabulary(docs: DataFrame, id: str, text: str, least: int, often: int, slips: int) -> DataFrame:
    """The words ``(word, n)`` with at least ``least`` letters and ``often`` occurrences in all texts."""

    def count(batches):
        total: dict[bytes, int] = {}

        def counted():
            return pa.RecordBatch.from_arrays([pa.array(list(total), pa.binary()).cast(pa.string()), pa.array(list(total.values()), pa.int64())], names=["word", "n"])

        for batch in in_slices(batches, 64):
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for word, n in spelled(key, value, least, slips).items():
                    total[word] = total.get(word, 0) + n
                if len(total) > MOST_WORDS:
                    yield counted()
                    total.clear()
        yield counted()

    texts = docs.select(F.col(id).cast("string").alias("id"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    words = texts.mapInArrow(count, "word string, n long").where(F.length("word") >= least)
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= often)


def _node(key: Column, depth: Column) -> Column:
    """The name of the trie's node at ``depth`` on the way to ``key``."""
    return F.xxhash64("reversed", key.substr(F.lit(1), depth), depth)


def trie(words: DataFrame) -> DataFrame:
    """The edges ``(node, label, next, word, n)`` below the first halves of ``words(key, reversed, n)``.

    ``word`` and ``n`` tell which word ends at the node ``next``, if one does.
    Nodes are kept where the trie branches, where a word ends, and where the
    search for a word of like length begins.
    """
    size = F.length("key")
    first = F.floor((size - 1) / 2).cast("int")
    places = words.withColumn("depth", F.explode(F.sequence(first, size))).select(
        "*", _node(F.col("key"), F.col("depth")).alias("at"), F.col("key").substr(F.col("depth") + 1, F.lit(1)).alias("letter")
    )
    entry = (F.col("depth") <= first + 1) | (F.col("depth") == size)
    kept = places.groupBy("at").agg(F.min("letter").alias("low"), F.max("letter").alias("high"), F.max(entry).alias("entry"))
    kept = kept.where("entry or low <> high").select("at")
    paths = places.join(kept.hint("merge"), "at").groupBy("key", "reversed", "n").agg(F.sort_array(F.collect_list("depth")).alias("depths"))
    steps = paths.select("*", F.posexplode("depths").alias("i", "start")).where(F.col("i") < F.size("depths") - 1)
    stop = F.element_at("depths", F.col("i") + 2)
    ends = F.when(stop == size, F.struct(F.col("key").alias("word"), "n"))
    edges = steps.select(
        _node(F.col("key"), F.col("start")).alias("node"),
        F.col("key").substr(F.col("start") + 1, stop - F.col("start")).alias("label"),
        _node(F.col("key"), stop).alias("next"),
        ends.alias("ends"),
    )
    return edges.groupBy("node", "label", "next").agg(F.max("ends").alias("ends")).select("node", "label", "next", "ends.*")


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs ``(word, near, near_n)`` of ``words(word, n)`` that differ by one
    inserted, deleted or replaced letter, in both directions."""
    both = words.select("n", F.explode(F.array(F.lit(False), F.lit(True))).alias("reversed"), "word")
    keyed = both.select(F.when(F.col("reversed"), F.reverse("word")).otherwise(F.col("word")).alias("key"), "reversed", "n")
    edges = stored(trie(keyed), "trie")
    middle = F.floor(F.length("key") / 2).cast("int")
    states = keyed.select("key", "reversed", middle.alias("position"), _node(F.col("key"), middle).alias("node"), F.lit(0).alias("edits"))
    pairs = None
    while True:
        # A label can stand for as many letters of the word, or for one more or fewer.
        size = F.length("label")
        sizes = F.when(F.col("edits") == 0, F.array(size - 1, size, size + 1)).otherwise(F.array(size))
        met = states.join(edges.hint("merge"), "node").withColumn("size", F.explode(sizes))
        met = met.where(F.col("position") + F.col("size") <= F.length("key"))
        part = F.col("key").substr(F.col("position") + 1, F.col("size"))
        more = F.when(part == F.col("label"), 0).when(F.col("edits") == 0, F.levenshtein(part, "label", 1)).otherwise(-1)
        moved = met.select("key", "reversed", (F.col("position") + F.col("size")).alias("position"), F.col("next").alias("node"), more.alias("more"), "edits", "word", "n")
        alive = "more >= 0 and (edits + more = 0 or position < length(key) or word is not null)"
        reached = stored(moved.where(alive).withColumn("edits", F.expr("edits + more")).drop("more"), "states")
        whole = reached.where((F.col("edits") == 1) & (F.col("position") == F.length("key")) & F.col("word").isNotNull())
        pairs = whole if pairs is None else pairs.unionByName(whole)
        states = reached.drop("word", "n")
        if reached.isEmpty():
            break

    def read(key: str) -> Column:
        return F.when(F.col("reversed"), F.reverse(key)).otherwise(F.col(key))

    return pairs.select(read("key").alias("word"), read("word").alias("near"), F.col("n").alias("near_n")).distinct()


def variants(
    docs: DataFrame, id: str = "doc_id", text: str = "text", least: int = 6, often: int = 5, times: int = 5, slips: int = 0
) -> DataFrame:
    """Every frequent word with the more common word that it is a variant of.

    Words are runs of Latin-1 letters, A-Z in lower case, with at least
    ``least`` letters and ``often`` occurrences in all texts (``n``). Of the
    ``n_near`` words that are one inserted, deleted or replaced letter away,
    ``form`` is the most common (of equals, the first in code-point order) if it
    occurs at least ``times`` times as often (``form_n``), else null. ``root``
    is where following the forms ends, the word itself if it has none. Null
    texts have no words; a repeated row counts each time. ``slips`` plants
    misspellings to measure with, see ``spelled``.
    """
    words = stored(vocabulary(docs, id, text, least, often, slips), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    joined = words.join(near.hint("merge"), "word", "left")
    form = F.when(-F.col("best.rank") >= times * F.col("n"), F.col("best"))
    found = stored(
        joined.select("word", form["near"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-form["rank"]).alias("form_n")),
        "forms",
    )
    # Each pass doubles the steps taken; a form is so much more common than its word that few are needed.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        roots = stored(roots, "roots")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        open_ends = roots.join(onward.hint("merge"), "root", "left_semi")
        if open_ends.isEmpty():
            break
        roots = roots.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
