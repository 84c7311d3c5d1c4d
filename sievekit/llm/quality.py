"""Text quality by a byte-level convolutional network over whole documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sievekit.llm.convnet import ByteConvNet
from sievekit.llm.rows import append_columns

WIDTH, FILTERS = 5, 12
# Chunks are CHUNK bytes long and start every STEP bytes, so neighbours overlap by half.
CHUNK, STEP = 512, 256
# Labelled rows that training uses, with their whole texts.
MOST_ROWS = 3000
# Steps scored at once.
BLOCK = 256


def _bytes(text: str | None) -> np.ndarray:
    raw = (text or "").encode("utf-8", "replace")
    return np.frombuffer(raw.ljust(CHUNK, b"\0"), np.uint8)


def score(model: ByteConvNet, text: str | None) -> float:
    """Probability that ``text`` is of good quality, from all of its chunks."""
    data, peaks = _bytes(text), []
    places = len(data) - WIDTH + 1
    for start in range(0, places, STEP * BLOCK):
        response = model.respond(data[start : min(start + STEP * BLOCK, places) + WIDTH - 1])
        peaks.append(np.maximum.reduceat(response, np.arange(0, len(response), STEP), axis=0))
    steps = np.concatenate(peaks)
    return float(model.combine(np.maximum(steps[:-1], steps[1:])))


def peaks(model: ByteConvNet, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The largest response of each filter in each chunk of a whole text, and the bytes it answers to."""
    tops, found, places = [], [], len(data) - WIDTH + 1
    for start in range(0, places, STEP * BLOCK):
        response = model.respond(data[start : min(start + STEP * BLOCK, places) + WIDTH - 1])
        steps = np.pad(response, ((0, -len(response) % STEP), (0, 0)), constant_values=-np.inf).reshape(-1, STEP, response.shape[1])
        best = steps.argmax(axis=1)
        tops.append(np.take_along_axis(steps, best[:, None], axis=1)[:, 0])
        found.append(start + STEP * np.arange(len(best))[:, None] + best)
    top, place = np.concatenate(tops), np.concatenate(found)
    place = np.where(top[1:] > top[:-1], place[1:], place[:-1])
    return np.maximum(top[:-1], top[1:]), data[place[..., None] + np.arange(WIDTH)]


def drawn(rows: DataFrame, label: str = "quality", most_rows: int = MOST_ROWS) -> DataFrame:
    """About ``most_rows`` random rows with the label 0 or 1, at most half of them of each.

    Drawing from a table of labels before it is joined with the texts keeps the
    texts in place: the few drawn labels can be sent to every executor.
    """
    rows = rows.where(F.col(label).isin(0, 1))
    sizes = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    return rows.sampleBy(label, {k: min(1.0, most_rows / 2 / n) for k, n in sizes.items()}, seed=5)


def train(labelled: DataFrame, text: str = "text", label: str = "quality", most_rows: int = MOST_ROWS) -> ByteConvNet:
    """Learn from about ``most_rows`` rows of ``labelled`` with a text and a label 0 or 1.

    Both labels get up to half of the rows, drawn at random, and their texts are
    learned from whole. The driver holds that many texts, one byte a character or
    a little more. Without rows of both labels, every score is 0.5.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("label")).where(F.col("text").isNotNull())
    model = ByteConvNet.new(WIDTH, FILTERS)
    table = drawn(rows, "label", most_rows).toArrow().sort_by([("text", "ascending"), ("label", "ascending")])
    if len(table["label"].unique()) < 2:
        model.weights[:] = 0
        return model
    texts = [_bytes(t) for t in table["text"].to_pylist()]
    model.fit(texts, table["label"].to_numpy().astype(np.float32), epochs=10, peaks=lambda data: peaks(model, data))
    return model


def with_quality(docs: DataFrame, model: ByteConvNet, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Null texts score as empty ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute():
        def work(texts: pa.Array) -> list[pa.Array]:
            scores = np.array([score(shared.value, t) for t in texts.to_pylist()], np.float64)
            return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

        return work

    fields = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return append_columns(docs, text, fields, compute)
