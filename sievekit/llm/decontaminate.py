"""Benchmark passages in documents, found by greedy string tiling.

The benchmark is read in blocks of bounded size. Each block is sent to the
executors, where every document is compared with the items that share a seed
(a run of ``shortest`` words) with it. Tiling covers an item by the longest
common runs first, so a passage whose sentences were reordered is covered too.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sievekit.llm.rows import append_columns, keep_where

BASE = np.uint64(0x9E3779B97F4A7C15)
# Lower case for ASCII letters, blanks for ASCII marks.
PLAIN = bytes(32 if b < 128 and not chr(b).isalnum() else ord(chr(b).lower()) if b < 128 else b for b in range(256))
TILE = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("words", T.IntegerType())])


def words_of(text: str | None) -> list[bytes]:
    """Words without ASCII marks, in lower case."""
    return (text or "").lower().encode("utf-8", "replace").translate(PLAIN).split()


def _windows(codes: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``length`` codes, by doubling."""
    hashes, size, result, done = codes.astype(np.uint64) + np.uint64(1), 1, None, 0
    while True:
        if length & size:
            if result is None:
                result, done = hashes, size
            else:
                n = len(codes) - done - size + 1
                result, done = result[:n] * BASE ** np.uint64(size) + hashes[done : done + n], done + size
        if done == length:
            return result
        size *= 2
        n = len(codes) - size + 1
        hashes = hashes[:n] * BASE ** np.uint64(size // 2) + hashes[size // 2 : size // 2 + n]


def _longest(item: np.ndarray, doc: np.ndarray, item_free: np.ndarray, doc_free: np.ndarray, shortest: int):
    """Length and places (item, document) of the longest common runs of free words."""

    def matches(length: int):
        def free(mask):
            ends = np.concatenate([[0], np.cumsum(mask)])
            return np.flatnonzero(ends[length:] - ends[:-length] == length)

        at_item, at_doc = free(item_free), free(doc_free)
        if not len(at_item) or not len(at_doc):
            return []
        left, right = _windows(item, length)[at_item], _windows(doc, length)[at_doc]
        order = np.argsort(right, kind="stable")
        found = np.searchsorted(right, left, sorter=order)
        hit = found < len(right)
        hit[hit] = right[order[found[hit]]] == left[hit]
        pairs = zip(at_item[hit], at_doc[order[found[hit]]], strict=True)
        return [(i, j) for i, j in pairs if np.array_equal(item[i : i + length], doc[j : j + length])]

    low, high, best = shortest, min(len(item), len(doc)), (0, [])
    while low <= high:
        middle = (low + high) // 2
        if found := matches(middle):
            best, low = (middle, found), middle + 1
        else:
            high = middle - 1
    return best


def tiles(item: np.ndarray, doc: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of two word-code arrays: ``(item start, doc start, length)``.

    The longest runs of at least ``shortest`` words that both still have
    unmarked are marked, leftmost first, until none is left. No word of either
    side is in two tiles. Codes below 0 match nothing.
    """
    item_free, doc_free, found = item >= 0, doc >= 0, []
    while True:
        length, places = _longest(item, doc, item_free, doc_free, shortest)
        if not length:
            return found
        for i, j in places:
            if item_free[i : i + length].all() and doc_free[j : j + length].all():
                item_free[i : i + length] = doc_free[j : j + length] = False
                found.append((int(i), int(j), length))


class Benchmark:
    """One block of items with an index of their seeds."""

    def __init__(self, items: list[tuple[object, str]], shortest: int):
        self.shortest, self.codes = shortest, {}
        self.items = []
        seeds: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for key, text in items:
            words = words_of(text)
            if words:
                codes = np.array([self.codes.setdefault(w, len(self.codes)) for w in words], np.int64)
                length = min(shortest, len(codes))
                hashes = _windows(codes, length)
                seeds.setdefault(length, []).append((hashes, np.full(len(hashes), len(self.items)), np.arange(len(hashes))))
                self.items.append((key, codes))
        self.sizes = np.array([len(codes) for _, codes in self.items], np.int64)
        self.seeds = {}
        for length, parts in seeds.items():
            hashes, owners, places = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(hashes, kind="stable")
            self.seeds[length] = hashes[order], owners[order], places[order]

    def _within_reach(self, length: int, windows: np.ndarray, coverage: float) -> list[int]:
        """The items of which seeds among ``windows`` hold at least the share ``coverage``.

        Tiles consist of shared seeds, so no tiling can cover more of an item.
        """
        hashes, owners, places = self.seeds[length]
        asked = np.unique(windows)
        low, high = np.searchsorted(hashes, asked), np.searchsorted(hashes, asked, "right")
        counts = high - low
        if not counts.any():
            return []
        at = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        order = at[np.lexsort([places[at], owners[at]])]
        owner, place = owners[order], places[order]
        held = np.full(len(order), length)
        next_to = owner[1:] == owner[:-1]
        held[:-1][next_to] = np.minimum(length, np.diff(place)[next_to])
        first = np.flatnonzero(np.concatenate([[True], ~next_to]))
        return owner[first][np.add.reduceat(held, first) / self.sizes[owner[first]] >= coverage].tolist()

    def leaks(self, text: str | None, coverage: float) -> list[dict]:
        """The items of which tiles in ``text`` cover at least the share ``coverage``."""
        words = words_of(text)
        doc = np.fromiter(map(self.codes.get, words, repeat(-1)), np.int64, len(words))
        near: dict[int, np.ndarray] = {}
        known = np.concatenate([[0], np.cumsum(doc >= 0)])
        for length in self.seeds:
            at = np.flatnonzero(known[length:] - known[:-length] == length) if len(doc) >= length else []
            if not len(at):
                continue
            windows = _windows(doc, length)[at]
            for owner in self._within_reach(length, windows, coverage):
                begins = at[np.isin(windows, _windows(self.items[owner][1], length))]
                near[owner] = np.unique(begins[:, None] + np.arange(length))
        found = []
        for owner, at in sorted(near.items()):
            # Only words of shared seeds can be in a tile; others stand for themselves as breaks.
            breaks = np.flatnonzero(np.diff(at) > 1) + 1
            part, where = np.insert(doc[at], breaks, -1), np.insert(at, breaks, -1)
            key, codes = self.items[owner]
            marked = tiles(codes, part, min(self.shortest, len(codes)))
            share = sum(x[2] for x in marked) / len(codes)
            if share >= coverage:
                own = [{"start": int(where[j]), "words": n} for _, j, n in sorted(marked, key=lambda x: x[1])]
                found.append({"item_id": key, "coverage": share, "tiles": own})
        return found


def blocks(benchmark: DataFrame, item_id: str, item_text: str, shortest: int, block_words: int):
    """The benchmark as broadcasts of about ``block_words`` words, one after the other.

    Equal rows count once. There is at least one block, empty for an empty benchmark.
    """
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).distinct()
    total = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    count = max(1, -(-total // block_words))
    for block in range(count):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(Benchmark([tuple(r) for r in part], shortest))


def with_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    shortest: int = 5,
    coverage: float = 0.8,
    block_words: int = 2_000_000,
) -> DataFrame:
    """``docs`` with ``leaks``, the benchmark items that each text gives away.

    An entry holds ``item_id``, the share ``coverage`` of the item's words that
    the tiles cover, and the tiles as word positions in the document. Items
    shorter than ``shortest`` words must occur whole; items without words and
    null texts match nothing. A benchmark of more than ``block_words`` words is
    taken in several passes over ``docs``.
    """
    leak = T.StructType(
        [
            T.StructField("item_id", benchmark.schema[item_id].dataType),
            T.StructField("coverage", T.DoubleType()),
            T.StructField("tiles", T.ArrayType(TILE)),
        ]
    )
    result = docs
    for block, shared in enumerate(blocks(benchmark, item_id, item_text, shortest, block_words)):

        def compute(shared=shared):
            from pyspark.sql.pandas.types import to_arrow_type

            kind = to_arrow_type(T.ArrayType(leak))
            return lambda texts: [pa.array([shared.value.leaks(t, coverage) for t in texts.to_pylist()], kind)]

        name = "leaks"
        while block and name in result.columns:
            name += "_"
        result = append_columns(result, text, [T.StructField(name, T.ArrayType(leak))], compute)
        if block:
            result = result.withColumn("leaks", F.concat("leaks", name)).drop(name)
    return result


def without_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    shortest: int = 5,
    coverage: float = 0.8,
    block_words: int = 2_000_000,
) -> DataFrame:
    """The rows of ``docs`` that give away no benchmark item; see ``with_leaks``."""
    for shared in blocks(benchmark, item_id, item_text, shortest, block_words):

        def compute(shared=shared):
            return lambda texts: pa.array([not shared.value.leaks(t, coverage) for t in texts.to_pylist()], pa.bool_())

        docs = keep_where(docs, text, compute)
    return docs
