"""Vector compression: each part of a vector becomes the number of a codebook entry.

The codebooks are learned exactly, on all vectors, in whole numbers. What makes
that cheap are trees of balls over the parts, built once by the anchors
hierarchy: about the square root of the points are picked as anchors, far from
each other, each takes the points nearest to it, the anchors are merged upwards
into one tree and split further downwards in the same way. A ball knows the sum
and the number of its points. On the way down, it inherits the entries that can
still be nearest; once one is left, the whole ball belongs to it.
"""

from __future__ import annotations

import io
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sievekit.llm.rows import send_few_rows, stored

# Vectors in one set of trees, and points in a ball that is not split further.
SHARD, LEAF = 8192, 48


def _spread(points: np.ndarray, count: int) -> np.ndarray:
    """The anchor of each point, for up to ``count`` anchors.

    Each new anchor is the point farthest from its own one. It can only take
    points that are farther from theirs than half the way between the two.
    """
    owner, far = np.zeros(len(points), np.int64), np.linalg.norm(points - points[0], axis=1)
    anchors = [points[0]]
    while len(anchors) < count and far.max() > 0:
        new = points[far.argmax()]
        half = np.linalg.norm(np.array(anchors) - new, axis=1) / 2
        near = np.flatnonzero(far > half[owner] * (1 - 1e-9))
        apart = np.linalg.norm(points[near] - new, axis=1)
        closer = apart < far[near]
        owner[near[closer]], far[near[closer]] = len(anchors), apart[closer]
        anchors.append(new)
    return owner


def _merged(points: np.ndarray, groups: list[np.ndarray]) -> tuple:
    """The groups as a binary tree ``(left, right, rows)``: those that fit the smallest ball are joined first."""
    nodes: list = list(groups)
    counts = np.array([len(g) for g in groups])
    centres = np.array([points[g].mean(axis=0) for g in groups])
    radii = np.array([np.linalg.norm(points[g] - c, axis=1).max() for g, c in zip(groups, centres, strict=True)])

    def joint(i: int) -> np.ndarray:
        """Radius of the smallest ball around ball ``i`` and each other one."""
        both = (np.linalg.norm(centres - centres[i], axis=1) + radii + radii[i]) / 2
        both = np.maximum(both, np.maximum(radii, radii[i]))
        both[i] = np.inf
        return both

    costs = np.array([joint(i) for i in range(len(nodes))])
    for _ in range(len(groups) - 1):
        i, j = np.unravel_index(costs.argmin(), costs.shape)
        nodes[i] = (nodes[i], nodes[j], counts[i] + counts[j])
        centres[i] = np.average(centres[[i, j]], axis=0, weights=counts[[i, j]])
        counts[i] += counts[j]
        radii[i], radii[j] = costs[i, j], np.inf
        costs[i] = costs[:, i] = joint(i)
        costs[j] = costs[:, j] = np.inf
    return nodes[i]


class BallTree:
    """Balls over the rows of ``points``, whole numbers; each ball covers a stretch of ``order``."""

    def __init__(self, points: np.ndarray):
        wide, order, filled, balls = points.astype(np.float64), [], 0, []
        waiting = [(np.arange(len(points)), -1, 0)]
        while waiting:
            rows, above, side = waiting.pop()
            if isinstance(rows, np.ndarray) and len(rows) > LEAF:
                owner = _spread(wide[rows], int(len(rows) ** 0.5))
                if owner.any():
                    rows = _merged(wide, [rows[owner == i] for i in np.unique(owner)])
            if above >= 0:
                balls[above][side] = len(balls)
            if isinstance(rows, tuple):
                waiting += [(rows[1], len(balls), 3), (rows[0], len(balls), 2)]
                balls.append([filled, filled + rows[2], -1, -1])
            else:
                balls.append([filled, filled + len(rows), -1, -1])
                order.append(rows)
                filled += len(rows)
        self.order = np.concatenate(order).astype(np.int32)
        self.balls = np.array(balls, np.int32)
        self.points = points[self.order].astype(np.int16 if np.abs(points).max() < 1 << 15 else np.int32)
        start, stop = self.balls[:, 0], self.balls[:, 1]
        running = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(self.points, axis=0, dtype=np.int64)])
        self.sums = running[stop] - running[start]
        centres = self.sums / (stop - start)[:, None]
        self.radii = np.array([np.sqrt(((self.points[a:b] - c) ** 2).sum(axis=1).max()) for a, b, c in zip(start, stop, centres, strict=True)])

    def settle(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Balls that belong to one of ``entries`` as a whole, and which; then single places, and which.

        The nearest entry counts, of equally near ones the first.
        """
        start, stop, *below = self.balls.T
        centres = self.sums / (stop - start)[:, None]
        between = np.linalg.norm((entries[:, None] - entries).astype(np.float64), axis=2)
        able = np.zeros((1, len(entries)), bool)
        able[0, np.unique(entries, axis=0, return_index=True)[1]] = True
        at, whole, owners, leaves = np.zeros(1, np.int64), [], [], []
        while len(at):
            apart = ((centres[at][:, None] - entries) ** 2).sum(axis=2)
            best = np.where(able, apart, np.inf).argmin(axis=1)
            least = apart[np.arange(len(at)), best][:, None]
            # Within a ball, the difference of two squared distances changes by this at most.
            reach = 2 * self.radii[at][:, None] * between[best]
            able = able & (apart - least <= reach + 1e-9 * (apart + least + reach))
            alone = able.sum(axis=1) == 1
            whole.append(at[alone])
            owners.append(best[alone])
            last = below[0][at] < 0
            leaves.append(at[~alone & last])
            at, able = at[~alone & ~last], able[~alone & ~last]
            at, able = np.concatenate([side[at] for side in below]), np.concatenate([able, able])
        leaf = np.concatenate(leaves)
        places = np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b) for a, b in self.balls[leaf, :2])])
        scores = (entries**2).sum(axis=1) - 2 * (self.points[places].astype(np.int64) @ entries.T)
        return np.concatenate(whole), np.concatenate(owners), places, scores.argmin(axis=1)

    def totals(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the points that belong to each of ``entries``."""
        whole, owners, places, single = self.settle(entries)
        counts, sums = np.bincount(single, minlength=len(entries)), np.zeros_like(entries)
        np.add.at(counts, owners, self.balls[whole, 1] - self.balls[whole, 0])
        np.add.at(sums, owners, self.sums[whole])
        np.add.at(sums, single, self.points[places])
        return counts, sums

    def nearest(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entry that each point belongs to and the squared distance, in the order of the points given."""
        whole, owners, places, single = self.settle(entries)
        found = np.zeros(len(self.order), np.int64)
        for (start, stop), owner in zip(self.balls[whole, :2], owners, strict=True):
            found[start:stop] = owner
        found[places] = single
        errors = ((self.points - entries[found]) ** 2).sum(axis=1)
        back = np.argsort(self.order)
        return found[back], errors[back]


def whole_parts(vectors: np.ndarray, parts: int, scale: int) -> np.ndarray:
    """``vectors`` times ``scale``, rounded down and cut into ``(part, row, component)``."""
    numbers = np.floor(vectors.astype(np.float64) * scale)
    if 4 * numbers.shape[1] * float(np.abs(numbers).max()) ** 2 >= 2.0**63:
        raise ValueError("components are too large for exact squared distances; use a smaller scale")
    return numbers.astype(np.int64).reshape(len(vectors), parts, -1).swapaxes(0, 1)


def usable(vectors: DataFrame, vector: str, parts: int) -> DataFrame:
    """The rows whose vector has the most common length and finite components only.

    That length must be a multiple of ``parts``.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = vectors.where(finite & (F.size(vector) > 0))
    common = sound.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    if common is None:
        return sound
    if common["length"] % parts:
        raise ValueError(f"vectors of {common['length']} components can't be cut into {parts} equal parts")
    return sound.where(F.size(vector) == common["length"])


def forest(vectors: DataFrame, vector: str, parts: int, scale: int) -> DataFrame:
    """Trees over the parts of all ``vectors``, one row for up to ``SHARD`` rows.

    Each task builds the trees of the rows it reads, so nothing is shuffled.
    The other columns go along in ``rows``.
    """

    def grow(batches):
        waiting, size = [], 0

        def tree_row():
            table = pa.Table.from_batches(waiting).combine_chunks()
            numbers = table[vector].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), -1)
            trees = [BallTree(part) for part in whole_parts(numbers, parts, scale)]
            sink = io.BytesIO()
            with pa.ipc.new_stream(sink, table.drop_columns([vector]).schema) as writer:
                writer.write_table(table.drop_columns([vector]))
            made = [[sink.getvalue()], [pickle.dumps(trees, protocol=5)]]
            return pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in made], names=["rows", "trees"])

        for batch in batches:
            while batch.num_rows:
                waiting.append(batch.slice(0, SHARD - size))
                batch, size = batch.slice(SHARD - size), size + waiting[-1].num_rows
                if size == SHARD:
                    yield tree_row()
                    waiting, size = [], 0
        if waiting:
            yield tree_row()

    send_few_rows(vectors)
    return stored(vectors.mapInArrow(grow, "rows binary, trees binary"), "forest")


def learn(trees: DataFrame, codebooks: np.ndarray, rounds: int) -> np.ndarray:
    """``codebooks`` (part, entry, component) after ``rounds`` rounds over all parts.

    In each, every part goes to its nearest entry, and an entry becomes the mean
    of its parts, rounded down; one without parts stays. A task sends one row
    for each entry in use, so the driver receives a few numbers only.
    """
    for _ in range(rounds):

        def add(batches, codebooks=codebooks):
            for batch in batches:
                for packed in batch.column(0):
                    for part, (tree, entries) in enumerate(zip(pickle.loads(packed.as_buffer()), codebooks, strict=True)):
                        counts, sums = tree.totals(entries)
                        used = np.flatnonzero(counts)
                        columns = [np.full(len(used), part), used, counts[used]]
                        yield pa.RecordBatch.from_arrays(
                            [*map(pa.array, columns), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], names=["part", "entry", "n", "total"]
                        )

        made = trees.select("trees").mapInArrow(add, "part long, entry long, n long, total array<long>")
        sums = [F.sum(F.col("total")[i]).alias(f"s{i}") for i in range(codebooks.shape[2])]
        codebooks = codebooks.copy()
        for part, entry, n, *total in made.groupBy("part", "entry").agg(F.sum("n"), *sums).collect():
            codebooks[part, entry] = np.array(total) // n
    return codebooks


def compress(
    vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` with ``code`` and ``error`` in place of the vector, and the codebooks.

    Components are multiplied by ``scale`` and rounded down. ``code`` has one
    byte for each of the ``parts`` equal parts, the number of the nearest entry
    of that part's codebook (at most 256 entries, ties to the smaller number);
    ``error`` is the sum of the squared distances. The codebooks start from the
    rows with the smallest ids, null last, and are learned as ``learn`` says.

    Vectors that are null, hold null or non-finite components, or have another
    length than most are left out. Repeated rows count each time. Without any
    vector, there are no rows and no codebooks.
    """
    kept = usable(vectors, vector, parts)
    first = kept.select(F.col(vector).alias("vector")).orderBy(F.col(id).asc_nulls_last(), vector).limit(entries).collect()
    others = [f for f in vectors.schema if f.name != vector and f.name.lower() not in ("code", "error")]
    schema = T.StructType([*others, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), np.zeros((parts, 0, 0), np.int64)
    trees = forest(kept.select(*[f.name for f in others], vector), vector, parts, scale)
    codebooks = learn(trees, whole_parts(np.array([r["vector"] for r in first]), parts, scale), rounds)

    def encode(batches):
        for batch in batches:
            for rows, packed in zip(*batch.columns, strict=True):
                found = [tree.nearest(book) for tree, book in zip(pickle.loads(packed.as_buffer()), codebooks, strict=True)]
                codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
                errors = sum(error for _, error in found)
                for own in pa.ipc.open_stream(rows.as_buffer()):
                    made = [pa.array(map(bytes, codes[: own.num_rows]), pa.binary()), pa.array(errors[: own.num_rows])]
                    yield pa.RecordBatch.from_arrays([*own.columns, *made], names=schema.names)
                    codes, errors = codes[own.num_rows :], errors[own.num_rows :]

    return trees.mapInArrow(encode, schema), codebooks
