"""Token ids on disk as directly addressable codes.

An id is cut into chunks of eight bits. Level 0 holds the lowest chunk of every
id, level 1 the next chunk of those ids that have one, and so on. A bitmap per
level says which ids go on, and a rank directory counts its set bits, so any
id, or run of ids, is found without decoding what precedes it.

A stored table has one row per segment: whole documents in ascending id order.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sievekit.llm.pieces import ChunkEncoder
from sievekit.llm.rows import in_slices, stored

# Bytes of bitmap between two entries of the rank directory.
STRIDE = 64
# A segment is closed when it holds this many ids.
SEGMENT = 1 << 20

LEVEL = pa.struct([("chunks", pa.binary()), ("goes_on", pa.binary()), ("ranks", pa.binary())])
SCHEMA = pa.schema(
    [
        ("shard", pa.int32()),
        ("segment", pa.int32()),
        ("first", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("lengths", pa.list_(pa.int64())),
        ("levels", pa.list_(LEVEL)),
    ]
)
DDL = (
    "shard int, segment int, first long, n_ids long, doc_ids array<long>, lengths array<long>, "
    "levels array<struct<chunks: binary, goes_on: binary, ranks: binary>>"
)


def pack(ids: np.ndarray) -> list[dict[str, bytes]]:
    """The levels of ``ids`` (unsigned 32-bit)."""
    levels, rest = [], ids.astype(np.uint32)
    while len(rest):
        more = rest > 255
        bitmap = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(np.bitwise_count(bitmap).astype(np.uint32), np.arange(0, len(bitmap), STRIDE))
        ranks = np.concatenate([[0], np.cumsum(counts)[:-1]]).astype("<u4")
        levels.append({"chunks": (rest & 255).astype(np.uint8).tobytes(), "goes_on": bitmap.tobytes(), "ranks": ranks.tobytes()})
        rest = rest[more] >> 8
    return levels


class Codes:
    """Random access to packed ids."""

    def __init__(self, levels: list[dict[str, bytes]]):
        self.levels = [
            (np.frombuffer(x["chunks"], np.uint8), np.frombuffer(x["goes_on"], np.uint8), np.frombuffer(x["ranks"], "<u4"))
            for x in levels
        ]

    def _rank(self, level: int, place: int) -> int:
        """Set bits before ``place`` in the bitmap of ``level``."""
        _, bitmap, ranks = self.levels[level]
        byte, entry = place >> 3, min(place >> 3, len(bitmap) - 1) // STRIDE
        count = int(ranks[entry]) + int(np.bitwise_count(bitmap[entry * STRIDE : byte]).sum())
        return count + (int(bitmap[byte]) & ((1 << (place & 7)) - 1)).bit_count() if place & 7 else count

    def run(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``."""
        result = np.zeros(stop - start, np.uint32)
        at = np.arange(stop - start)
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            if start == stop:
                break
            result[at] |= chunks[start:stop].astype(np.uint32) << np.uint32(8 * level)
            bits = np.unpackbits(bitmap[start >> 3 : (stop + 7) >> 3], bitorder="little")
            at = at[bits[start & 7 : (start & 7) + stop - start].view(bool)]
            if not len(at):
                break
            start = self._rank(level, start)
            stop = start + len(at)
        return result

    def __getitem__(self, place: int) -> int:
        return int(self.run(place, place + 1)[0])


@lru_cache(maxsize=2)
def _encoder(name: str) -> ChunkEncoder:
    return ChunkEncoder(Tokenizer.from_file(SparkFiles.get(name)), folds=True)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write its ids, then ``end_id``, to a new folder ``path``.

    The tokenizer must lower-case text and drop white space. Documents stand in
    ascending order of ``id``, those without one first; each partition is a
    shard. Null texts count as empty.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rsplit("/", 1)[-1]

    def encode(batches):
        encoder, shard = _encoder(name), TaskContext.get().partitionId()
        segment, first, keys, parts = 0, 0, [], []

        def close():
            ids = np.concatenate(parts)
            row = [shard, segment, first, len(ids), keys, [len(x) for x in parts], pack(ids)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, SCHEMA, strict=True)], schema=SCHEMA), len(ids)

        size = 0
        for batch in in_slices(batches):
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                keys.append(key)
                parts.append(np.append(encoder.encode(value or ""), np.uint32(end_id)))
                size += len(parts[-1])
                if size >= SEGMENT:
                    made, count = close()
                    yield made
                    segment, first, keys, parts, size = segment + 1, first + count, [], [], 0
        if keys:
            yield close()[0]

    slim = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    slim.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(encode, DDL).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (unsigned 32-bit, little-endian)."""
    segments = spark.read.schema(DDL).parquet(path)
    # One row per shard, so ordering them in a single task stays small.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    )
    # Read from its own file, the table of shards has a known size. Spark sends it
    # to all tasks while it is small, and the stored ids stay where they are.
    placed = segments.join(stored(shards, "shards"), "shard").select((F.col("base") + F.col("first")).alias("first"), "doc_ids", "lengths", "levels")

    def decode(batches):
        for batch in in_slices(batches, 1):
            row = batch.to_pylist()[0]
            codes, lengths = Codes(row["levels"]), np.array(row["lengths"], np.int64)
            ends = np.cumsum(lengths)
            for i in range(0, len(lengths), 256):
                spans = zip((ends - lengths)[i : i + 256].tolist(), ends[i : i + 256].tolist(), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"][i : i + 256], pa.int64()),
                        pa.array(row["first"] + (ends - lengths)[i : i + 256]),
                        pa.array(lengths[i : i + 256]),
                        pa.array([codes.run(a, b).astype("<u4").tobytes() for a, b in spans], pa.binary()),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    return placed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
