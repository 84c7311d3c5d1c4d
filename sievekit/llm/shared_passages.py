"""Passages that occur more than once, found by content-defined chunks.

A gear hash rolls over the last sixteen bytes. A chunk ends where the hash is
the largest among its neighbours, so the cut depends on nearby text alone: an
insertion moves the cuts around it and no others, and equal passages fall into
equal chunks wherever they stand. Cuts near the ends of a repeated passage
depend on what surrounds it, so both texts are compared from the outermost equal
chunks on, which gives the passage its true ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sievekit.llm.rows import in_slices, send_few_rows, stored

GEAR = np.random.default_rng(2024).integers(0, 1 << 32, 256, np.uint32)
# Bytes on either side among which a cut has the largest hash.
REACH = 28
# Bytes chunked at once; both parts of a longer text are cut as if it were whole.
BLOCK = 1 << 22
# A cut depends on no byte farther away than this.
MARGIN = 2 * REACH + 16
BLANK = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


def _peaks(data: np.ndarray) -> np.ndarray:
    """Places whose gear hash is the largest within ``REACH`` bytes; the first of equal ones."""
    span = 2 * REACH + 1
    if len(data) < span:
        return np.zeros(0, np.int64)
    hashes = GEAR[data]
    for step in (1, 2, 4, 8):
        hashes = np.concatenate([hashes[:step], hashes[step:] + (hashes[:-step] << np.uint32(step))])
    largest, size = hashes, 1
    while size * 2 <= span:
        largest, size = np.maximum(largest[:-size], largest[size:]), size * 2
    largest = np.maximum(largest[: len(data) - span + 1], largest[span - size :])
    places = np.flatnonzero(hashes[REACH : len(data) - REACH] == largest) + REACH
    return places[np.diff(places, prepend=-span) > REACH]


def chunk_ends(text: bytes) -> np.ndarray:
    """Where the chunks of a UTF-8 text end, never within a character."""
    parts = []
    for start in range(0, max(1, len(text)), BLOCK):
        low = max(0, start - MARGIN)
        found = _peaks(np.frombuffer(text[low : start + BLOCK + MARGIN], np.uint8)) + low
        parts.append(found[(found >= start) & (found < start + BLOCK)])
    ends, data = np.concatenate(parts) + 1, np.frombuffer(text, np.uint8)
    for _ in range(3):
        inside = ends < len(text)
        ends[inside] += (data[ends[inside]] & 0xC0) == 0x80
    return np.unique(np.append(ends, len(text)))


def chunks(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """All chunks: ``doc_id``, ``start`` and ``end`` in characters, 128-bit ``digest``.

    ``words`` counts the words that begin in the chunk, and ``again`` marks a
    chunk that stands earlier in the same text, too. Null and empty texts have
    none, nor do rows without an id.
    """

    def cut(batches):
        for batch in in_slices(batches, 64):
            keys, starts, stops, words, digests, again = [], [], [], [], [], []
            for key, value in zip(batch.column(0), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                if value:
                    ends = chunk_ends(value)
                    begins = np.concatenate([[0], ends[:-1]])
                    data = np.frombuffer(value, np.uint8)
                    count = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32)
                    blank = BLANK[data]
                    opened = np.cumsum(~blank & np.concatenate([[True], blank[:-1]]), dtype=np.int32)
                    keys.append(np.full(len(ends), key.as_py()))
                    stops.append(count[ends - 1])
                    starts.append(np.concatenate([[0], stops[-1][:-1]]).astype(np.int32))
                    words.append(np.diff(opened[ends - 1], prepend=np.int32(0)))
                    made = [xxhash.xxh3_128_digest(value[a:b]) for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
                    earliest = dict(zip(reversed(made), range(len(made) - 1, -1, -1), strict=True))
                    again += [earliest[digest] < i for i, digest in enumerate(made)]
                    digests += made
            if keys:
                flat = [pa.array(np.concatenate(x)) for x in (keys, starts, stops, words)]
                flat += [pa.array(digests, pa.binary()), pa.array(again, pa.bool_())]
                yield pa.RecordBatch.from_arrays(flat, names=["doc_id", "start", "end", "words", "digest", "again"])

    slim = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).where(F.col("id").isNotNull())
    return slim.mapInArrow(cut, "doc_id long, start int, end int, words int, digest binary, again boolean")


def shared_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", least: int = 50) -> DataFrame:
    """Passages that occur more than once, in one or several documents, one row for each occurrence.

    ``start`` and ``end`` are characters, ``first_doc_id`` is the smallest id
    that holds the passage; the earliest occurrence there is the one to keep
    (``is_first``). Adjoining shared chunks are one stretch, which grows at both
    ends by the whole words that it has in common with another occurrence. It is
    reported from ``least`` words on, as one passage for each first document in
    it. A shorter part than that at either end counts with a longer one beside
    it; where it is the occurrence to keep, it is left out.
    """
    cut = stored(chunks(docs, id, text), "chunks")
    # The length is part of the join key, but not of the grouping: Spark then
    # shuffles both sides for the join and can split a chunk that many share.
    fresh = F.when(~F.col("again"), F.col("doc_id"))
    shared = cut.groupBy("digest").agg(
        F.min("doc_id").alias("first"),
        F.min_by("start", fresh).alias("first_at"),
        F.max("doc_id").alias("last"),
        F.max_by("start", fresh).alias("last_at"),
        F.max("again").alias("repeated"),
        F.max(F.expr("end - start")).alias("size"),
    )
    shared = shared.where("first <> last or repeated").drop("repeated")
    hits = cut.withColumn("size", F.expr("end - start")).join(shared, ["digest", "size"])
    own = F.expr("first = doc_id and not again")
    # Each occurrence is compared with the first one, and the first one with the last.
    other = F.when(~own, F.col("first")).when(F.col("last") != F.col("first"), F.col("last"))
    hits = hits.select(
        "doc_id", "start", "end", "words", "first", own.alias("own"), other.alias("other"), F.when(own, F.col("last_at")).otherwise(F.col("first_at")).alias("other_at")
    )
    parts = stored(_parts(hits), "parts")
    grown = _grown(docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text")), _edges(parts))
    return _passages(_with_growth(parts, grown), least)


def _parts(hits: DataFrame) -> DataFrame:
    """Adjoining repeated chunks of one first document, numbered within their stretch.

    ``own`` marks the first occurrence. ``low`` and ``high`` are the ends of the stretch;
    ``head`` and ``tail`` name the document and place with which its ends can be compared.
    """
    by_place = Window.partitionBy("doc_id").orderBy("start", "end")
    gap = F.coalesce(F.lag("end").over(by_place) < F.col("start"), F.lit(False))
    turn = F.coalesce(F.lag(F.struct("first", "own")).over(by_place) != F.struct("first", "own"), F.lit(False))
    marked = hits.withColumns({"gap": gap.cast("int"), "turn": (gap | turn).cast("int")})
    runs = marked.withColumns({"stretch": F.sum("gap").over(by_place), "run": F.sum("turn").over(by_place)})
    parts = runs.groupBy("doc_id", "stretch", "run", "first", "own").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("words").alias("words"),
        F.min_by("other", "start").alias("head"),
        F.min_by("other_at", "start").alias("head_at"),
        F.max_by("other", "start").alias("tail"),
        F.max_by(F.expr("other_at + end - start"), "start").alias("tail_at"),
    )
    stretch = Window.partitionBy("doc_id", "stretch")
    return parts.withColumns({"low": F.min("start").over(stretch), "high": F.max("end").over(stretch)})


def _edges(parts: DataFrame) -> DataFrame:
    """The ends of all stretches, each with a place where the same chunk ends in another text."""
    left = parts.where("start = low").select("doc_id", F.col("start").alias("place"), F.lit(True).alias("left"), "head", "head_at")
    right = parts.where("end = high").select("doc_id", "end", F.lit(False), "tail", "tail_at")
    return left.union(right).toDF("doc_id", "place", "left", "other", "other_at").where("other is not null")


def in_common(a: str, b: str) -> str:
    """The whole words with which both texts begin."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    inside = any(low < len(text) and not text[low].isspace() for text in (a, b))
    same = a[:low]
    if inside and same and not same[-1].isspace():
        same = same[: len(same) - len(same.split()[-1])]
    return same.rstrip()


def _grown(texts: DataFrame, edges: DataFrame) -> DataFrame:
    """How many characters and words each edge ``(doc_id, place, left)`` can be moved outwards."""

    def surroundings(batches):
        for batch in in_slices(batches, 64):
            rows = []
            for row in batch.to_pylist():
                text = row["text"]
                data = text.encode()
                count = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
                ends = np.concatenate([[0], count[chunk_ends(data) - 1]])
                for edge in row["edges"]:
                    # Texts that agree beyond the next cut and its surroundings would have that chunk in common.
                    place, at = edge["place"], int(np.searchsorted(ends, edge["place"]))
                    if edge["left"]:
                        near = text[max(0, int(ends[max(0, at - 1)]) - MARGIN) : place + 1][::-1]
                    else:
                        near = text[place - 1 : int(ends[min(at + 1, len(ends) - 1)]) + MARGIN]
                    rows.append((row["doc_id"], place, edge["left"], near))
            if rows:
                types = (pa.int64(), pa.int32(), pa.bool_(), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types, strict=True)], names=["doc_id", "place", "left", "near"])

    def compare(batches):
        for batch in batches:
            chars, words = [], []
            for left, a, b in zip(*(batch.column(x).to_pylist() for x in ("left", "near", "other_near")), strict=True):
                # Both begin with the last character inside the stretch.
                same = in_common(a, b)
                chars.append(max(0, len(same) - 1))
                words.append(len(same[1:].split()) if left else len(same.split()) - (not a[0].isspace()) if same else 0)
            names = ["doc_id", "place", "left", "other", "other_at"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(chars, pa.int32()), pa.array(words, pa.int32())], names=[*names, "chars", "more"])

    key = ["doc_id", "place", "left"]
    both = edges.select(*key).union(edges.select("other", "other_at", "left"))
    asked = both.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("place", "left")).alias("edges"))
    send_few_rows(texts)
    found = texts.where("text <> ''").join(asked, "doc_id").mapInArrow(surroundings, "doc_id long, place int, left boolean, near string")
    near = stored(found, "surroundings")
    others = near.toDF("other", "other_at", "left", "other_near")
    pairs = edges.join(near, key).join(others, ["other", "other_at", "left"]).select(*key, "other", "other_at", "near", "other_near")
    compared = stored(pairs.mapInArrow(compare, "doc_id long, place int, left boolean, other long, other_at int, chars int, more int"), "compared")
    counts = ["chars", "more"]
    return (
        compared.select(*key, *counts)
        .union(compared.select("other", "other_at", "left", *counts))
        .groupBy(*key)
        .agg(*[F.max(x).alias(x) for x in counts])
    )


def _with_growth(parts: DataFrame, grown: DataFrame) -> DataFrame:
    """``parts`` with the outer ends of each stretch moved to where the repeated text ends."""
    left = grown.where("left").select("doc_id", F.col("place").alias("low"), F.col("chars").alias("before"), F.col("more").alias("words_before"))
    right = grown.where("not left").select("doc_id", F.col("place").alias("high"), F.col("chars").alias("after"), F.col("more").alias("words_after"))
    joined = parts.join(left, ["doc_id", "low"], "left").join(right, ["doc_id", "high"], "left").na.fill(0, ["before", "after", "words_before", "words_after"])
    return joined.select(
        "doc_id", "stretch", "run", "first", "own",
        F.expr("if(start = low, start - before, start)").alias("start"),
        F.expr("if(end = high, end + after, end)").alias("end"),
        F.expr("words + if(start = low, words_before, 0) + if(end = high, words_after, 0)").alias("words"),
    )


def _passages(parts: DataFrame, least: int) -> DataFrame:
    """The ``parts`` of stretches of at least ``least`` words, short ones at the ends joined to their neighbours."""
    stretch = Window.partitionBy("doc_id", "stretch")
    part = F.struct("run", "first", "own", "words")
    before, after = (f(part).over(stretch.orderBy("run")) for f in (F.lag, F.lead))
    parts = parts.withColumns({
        "length": F.sum("words").over(stretch),
        "part": part,
        "beside": F.when(before.isNull(), after).when(after.isNull(), before),
    }).where(F.col("length") >= least)
    edge = F.coalesce((F.col("part.words") < least) & (F.col("beside.words") > F.col("part.words")), F.lit(False))
    joins = edge & ~F.col("beside.own")
    parts = parts.where(~(edge & F.col("own"))).withColumn("part", F.when(joins, F.col("beside")).otherwise(F.col("part")))
    passages = parts.groupBy("doc_id", "part.run", "part.first", "part.own").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return passages.select("doc_id", "start", "end", F.col("first").alias("first_doc_id"), F.col("own").alias("is_first"))
