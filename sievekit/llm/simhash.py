"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, eight bytes. Fingerprints that differ in at most
three bits share at least five bytes in place, so an inverted index over byte
positions finds every such pair. Posting lists of single bytes would each hold
1/256 of all fingerprints; the index therefore posts four positions together.
Fourteen sets of four positions are enough: whichever three bytes differ, one
set avoids them all. Each pair that meets in a list is then counted (shared
bytes) and verified (differing bits).
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sievekit.llm.components import components
from sievekit.llm.rows import append_columns, stored

SEED = 42
# Most bits two linked fingerprints may differ in for the fourteen sets to find them.
MOST_BITS = 3
# Fingerprints in a posting list that are still compared pair by pair.
LONGEST_LIST = 256
# Shingles hashed at once.
BLOCK = 1 << 16
# Sets of four out of eight places; any three places are missed by at least one set.
PLACES = [p for p in combinations(range(8), 4) if p[0] ^ p[1] ^ p[2] ^ p[3] == 0]


def fingerprint(text: bytes, width: int = 3) -> int:
    """SimHash of the word shingles of ``text`` (UTF-8), as an unsigned number.

    Words are runs without ASCII white space, A-Z in lower case. Each shingle
    counts as often as it occurs; a text of fewer than ``width`` words is one
    shingle, and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    total, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        part = words[start : start + BLOCK + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width)), strict=False))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", width: int = 3) -> DataFrame:
    """``docs`` with ``fingerprint``, the 64 bits as a signed long (null text: 0)."""

    def compute():
        def work(texts: pa.Array) -> list[pa.Array]:
            raw = texts.cast(pa.binary()).to_pylist()
            prints = np.array([fingerprint(t or b"", width) for t in raw], np.uint64)
            return [pa.array(prints.view(np.int64))]

        return work

    return append_columns(docs, text, [T.StructField("fingerprint", T.LongType())], compute)


def _finer(mask: int) -> list[int]:
    """``mask`` with four eighths of its clear bits added, for each set of places."""
    clear = [bit for bit in range(64) if not mask >> bit & 1]
    part = len(clear) // 8
    return [mask | sum(1 << b for p in places for b in clear[p * part : p * part + part]) for places in PLACES]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def links(prints: DataFrame, max_bits: int = MOST_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct ``prints(fingerprint)`` within ``max_bits`` bits.

    Lists longer than ``LONGEST_LIST`` are not compared pair by pair. They are
    posted again under finer keys: the same fourteen sets over eighths of the
    bits that the key leaves open. A list's values can differ only in open
    bits, 32 at first, then 16, 8 and 4, so the last lists hold 16 at most.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be 0 to {MOST_BITS}")
    spark = prints.sparkSession
    masks = _finer(0)
    posted = prints.select("fingerprint", F.explode(F.array(*map(F.lit, map(_signed, masks)))).alias("mask"))
    found = []
    while True:
        posted = posted.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = posted.groupBy("mask", "key").agg(F.count("*").alias("size")).where("size > 1")
        shared = stored(posted.join(sizes, ["mask", "key"]), "postings")
        last = masks[0].bit_count() > 56
        short = shared if last else shared.where(F.col("size") <= LONGEST_LIST)
        differing = F.col("a").bitwiseXOR(F.col("b"))
        same_bytes = sum(
            (F.shiftrightunsigned(differing, 8 * i).bitwiseAND(F.lit(255)) == 0).cast("int") for i in range(8)
        )
        found.append(
            short.select("mask", "key", F.col("fingerprint").alias("a"))
            .join(short.select("mask", "key", F.col("fingerprint").alias("b")), ["mask", "key"])
            .where(F.col("a") < F.col("b"))
            .where(same_bytes >= 8 - max_bits)
            .where(F.bit_count(differing) <= max_bits)
            .select("a", "b")
        )
        long = shared.where(F.col("size") > LONGEST_LIST)
        if last or long.isEmpty():
            break
        steps = [(_signed(mask), _signed(finer)) for mask in masks for finer in _finer(mask)]
        masks = list(dict.fromkeys(finer for mask in masks for finer in _finer(mask)))
        finer = F.broadcast(spark.createDataFrame(steps, "mask long, finer long"))
        posted = long.join(finer, "mask").select("fingerprint", F.col("finer").alias("mask")).distinct()
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 3, max_bits: int = MOST_BITS
) -> DataFrame:
    """Rows ``(id, fingerprint, component_id)``, one for each row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id reachable over links, the own one
    included. Rows without an id take part and can join others; their group's
    smallest id is null only if no member has one. Empty and null texts share
    fingerprint 0. Copies are one node, however many there are.
    """
    slim = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    prints = stored(with_fingerprint(slim, width=width).select("id", "fingerprint"), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "nodes")
    roots = components(links(nodes.select("fingerprint"), max_bits))
    rooted = nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = stored(rooted.join(groups, "root").select("fingerprint", "component_id"), "groups")
    # Both sides come from files, so a fingerprint that many documents share is
    # split over tasks by adaptive execution.
    return prints.join(named, "fingerprint").select(F.col("id").alias(id), "fingerprint", "component_id")


def one_per_group(
    docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = 3, max_bits: int = MOST_BITS
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the smallest id.

    Rows without an id count as largest. Of several rows with one id, one stays.
    """
    row = "row_number_"
    while row in docs.columns:
        row += "_"
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    key = F.struct(F.col(id).isNull().alias("late"), F.col(id).alias("id"), F.col(row).alias("row"))
    keyed = numbered.select(F.col(text).alias("text"), key.alias("key"))
    groups = near_duplicates(keyed, "key", "text", width, max_bits)
    kept = groups.select(F.col("key.row").alias(row)).where(F.col("key.row") == F.col("component_id.row"))
    return numbered.join(kept, row, "left_semi").drop(row)
