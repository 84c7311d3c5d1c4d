"""Nearest vectors by multi-index hashing of learned binary codes.

A rotation learned on a sample turns each vector into 256 bits, two halves of
128, and each half is indexed: its different values, with the vectors that have
them. Two codes within ``radius`` bits must be within half of that in one of
the halves, so the values that near to the query's lead to every code within
the radius. Those are ranked by the original vectors. More values lie that near
to a query's than there are vectors, so the values present are compared, not
all possible ones looked up.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sievekit.llm.rows import in_slices, stored

BYTES, HALVES = 32, 2
# Vectors in one index shard, queries in one block, and blocks that one built index serves.
SHARD, BLOCK, BLOCKS = 32_768, 1024, 64


@dataclass
class Coder:
    """Vectors to codes: centred, projected and rotated, then the signs.

    For inner products, each indexed vector gets one more coordinate that
    brings it to the length ``longest``; the nearest vectors are then those
    with the largest product. Queries have 0 there.
    """

    longest: float
    centre: np.ndarray
    turn: np.ndarray
    radius: int = 0

    def codes(self, vectors: np.ndarray, query: bool) -> np.ndarray:
        wide = vectors.astype(np.float64)
        rest = self.longest**2 - (wide**2).sum(axis=1, keepdims=True)
        extra = np.zeros_like(rest) if query else np.sqrt(np.maximum(rest, 0))
        bits = (np.hstack([wide, extra]) - self.centre) @ self.turn > 0
        return np.packbits(bits, axis=1)


def learn(sample: np.ndarray, longest: float, k: int = 20, recall: float = 0.98, turns: int = 15) -> Coder:
    """Learn the rotation that loses least in taking signs, and the search radius.

    ``radius`` is what the share ``recall`` of the sample's true ``k`` nearest
    vectors lie within.
    """
    wide = sample.astype(np.float64)
    rest = np.sqrt(np.maximum(longest**2 - (wide**2).sum(axis=1, keepdims=True), 0))
    full = np.hstack([wide, rest])
    centre = full.mean(axis=0)
    _, axes = np.linalg.eigh(np.cov(full - centre, rowvar=False))
    axes = axes[:, ::-1][:, : 8 * BYTES]
    rng = np.random.default_rng(0)
    turn = np.linalg.qr(rng.normal(size=(axes.shape[1], 8 * BYTES)).T)[0].T
    flat = (full - centre) @ axes
    for _ in range(turns):
        left, _, right = np.linalg.svd(flat.T @ np.sign(flat @ turn), full_matrices=False)
        turn = left @ right
    coder = Coder(longest, centre, axes @ turn)
    asked = wide[:: max(1, len(wide) // 200)]
    best = np.argsort(-(asked @ wide.T), axis=1)[:, : k + 1]
    apart = np.bitwise_count(coder.codes(asked, True)[:, None] ^ coder.codes(wide, False)[best]).sum(axis=2)
    coder.radius = int(np.quantile(apart, recall))
    return coder


class Shard:
    """Codes of up to ``SHARD`` vectors with an index of each half."""

    def __init__(self, coder: Coder, ids: np.ndarray, vectors: np.ndarray):
        self.coder, self.ids, self.vectors = coder, ids, vectors
        self.codes = coder.codes(vectors, False).view("<u8")
        self.index = []
        for half in np.split(self.codes, HALVES, axis=1):
            values, owners = np.unique(np.ascontiguousarray(half).view(f"V{half.shape[1] * 8}").ravel(), return_inverse=True)
            self.index.append((values.view("<u8").reshape(len(values), -1), owners))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Places of all codes that differ from ``code`` in at most ``radius`` bits."""
        met = np.zeros(len(self.ids), bool)
        for turn, ((values, owners), own) in enumerate(zip(self.index, np.split(code, HALVES), strict=True)):
            # If every half differed in more bits than this, the sum would exceed the radius.
            near = np.bitwise_count(values ^ own).sum(axis=1, dtype=np.int16) <= (radius - turn) // HALVES
            met |= near[owners]
        places = np.flatnonzero(met)
        apart = np.bitwise_count(self.codes[places] ^ code).sum(axis=1, dtype=np.int16)
        return places[apart <= radius]

    def nearest(self, own_id: int, query: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best within the radius, which grows
        until there are ``k`` or the shard is used up."""
        radius = self.coder.radius
        while True:
            places = self.within(code, radius)
            places = places[self.ids[places] != own_id]
            if len(places) >= k or radius >= 8 * BYTES:
                break
            radius += BYTES // 2
        rough = self.vectors[places] @ query
        if len(places) > k:
            # Rounding differs between the two products, so near ties stay in.
            limit = np.partition(rough, -k)[-k]
            places = places[rough >= limit - 1e-5 * (1 + abs(limit))]
        exact = (self.vectors[places].astype(np.float64) * query.astype(np.float64)).sum(axis=1)
        order = np.lexsort([self.ids[places], -exact])[:k]
        return self.ids[places][order], exact[order]


def _packed(rows: DataFrame, groups: int) -> DataFrame:
    """Rows ``(id, vector)`` dealt into about ``groups`` packs: ids and vectors as bytes."""

    def pack(batches):
        ids, vectors = [], []
        for batch in batches:
            ids.append(batch.column(0).to_numpy())
            vectors.append(batch.column(1).flatten().to_numpy().astype("<f4"))
        if ids:
            keys, rows = np.concatenate(ids).astype("<i8"), np.concatenate(vectors).reshape(sum(map(len, ids)), -1)
            order = np.lexsort([*rows.T[:1], keys])
            raw = [keys[order].tobytes(), rows[order].tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in raw], names=["ids", "vectors"])

    return rows.repartition(groups, "id").mapInArrow(pack, "ids binary, vectors binary")


def search(
    vectors: DataFrame, queries: DataFrame, k: int = 20, id: str = "vec_id", vector: str = "embedding", sample_rows: int = 20_000
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns ``query_id, rank, vec_id, score``: rank from 1, ties to the smaller
    id, a row never its own neighbour. Vectors that are null, zero, of another
    length than most, or hold null or non-finite components take no part, nor do
    rows without an id. Of several queries with one id, the one with the
    smallest vector is asked; a repeated row of ``vectors`` can be found each
    time. The coder is learned on about ``sample_rows`` vectors; every vector is
    indexed.
    """

    def usable(rows: DataFrame) -> DataFrame:
        own = rows.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<float>").alias("vector"))
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return own.where(F.col("id").isNotNull() & sound & F.exists("vector", lambda x: x != 0))

    nothing = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    index = usable(vectors)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    sizes = index.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows"), F.max(squares).alias("longest"))
    common = sizes.orderBy(F.desc("rows"), "n").first()
    if common is None:
        return nothing
    width = common["n"]
    index, asked = index.where(F.size("vector") == width), usable(queries).where(F.size("vector") == width)
    asked = stored(asked.groupBy("id").agg(F.min("vector").alias("vector")), "queries")
    n_asked = asked.count()
    if not n_asked:
        return nothing
    drawn = index.sample(min(1.0, sample_rows / common["rows"]), seed=3).limit(2 * sample_rows).select("vector").toArrow()
    if drawn.num_rows < 2:
        drawn = index.limit(1000).select("vector").toArrow()
    sample = drawn["vector"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    coder = vectors.sparkSession.sparkContext.broadcast(learn(sample, common["longest"] ** 0.5, k))

    # Every block of the stated queries meets every shard. The blocks go to the
    # shards: a task builds an index once and sends up to BLOCKS blocks past it.
    blocks, count = -(-n_asked // BLOCK), -(-common["rows"] // SHARD)
    groups = -(-blocks // BLOCKS)
    shards = _packed(index, count).withColumns({"shard": F.spark_partition_id(), "group": F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))})
    sent = _packed(asked, blocks).withColumns({"group": F.spark_partition_id() % groups, "shard": F.explode(F.sequence(F.lit(0), F.lit(count - 1)))})
    both = shards.withColumn("asked", F.lit(False)).unionByName(sent.withColumn("asked", F.lit(True)))
    pairs = both.repartition(2 * count * groups, "shard", "group").sortWithinPartitions("shard", "group", "asked")

    def find(batches):
        shard = None
        for batch in in_slices(batches, 1):
            row = batch.to_pylist()[0]
            ids, rows = np.frombuffer(row["ids"], "<i8"), np.frombuffer(row["vectors"], "<f4").reshape(-1, width)
            if not row["asked"]:
                shard, place = Shard(coder.value, ids, rows), row["shard"]
            elif shard and place == row["shard"]:
                codes = coder.value.codes(rows, True).view("<u8")
                found = [shard.nearest(*x, k) for x in zip(ids, rows, codes, strict=True)]
                columns = [np.repeat(ids, [len(x[0]) for x in found]), *(np.concatenate(x) for x in zip(*found, strict=True))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    near = pairs.mapInArrow(find, "query_id long, vec_id long, score double")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
