"""Language identification by naive Bayes over hashed character trigrams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sievekit.llm.rows import append_columns, in_slices, keep_where

UNKNOWN = "und"
BUCKETS = 1 << 16
# Characters hashed at once.
BLOCK = 1 << 20


def grams(text: str):
    """Buckets of the character trigrams of ``text``, in arrays of bounded length.

    Letters are lower-cased; each ASCII character that is no letter counts as a
    blank, so marks and digits say nothing about the language but word ends do.
    """
    for start in range(0, len(text), BLOCK):
        part = f" {text[start : start + BLOCK + 2]} ".lower().encode("utf-32-le", "surrogatepass")
        chars = np.frombuffer(part, "<u4").copy()
        chars[(chars < 97) | (chars > 122) & (chars < 128)] = 32
        hashed = chars[:-2] * np.uint32(0x9E3779B1) ^ chars[1:-1] * np.uint32(0x85EBCA77)
        hashed = (hashed ^ chars[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
        yield hashed >> np.uint32(32 - BUCKETS.bit_length() + 1)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Log-probabilities, one row per bucket and one column per language."""

    languages: list[str]
    log_probs: np.ndarray
    log_priors: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text
        that is null or has no letter, or when no language was learned."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        total = self.log_priors.copy()
        for buckets in grams(text):
            total += self.log_probs[buckets].sum(axis=0, dtype=np.float64)
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        return self.languages[best], float(odds[best] / odds.sum())


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", per_language: int = 20_000) -> LanguageModel:
    """Learn from the rows of ``labelled`` that have a text and a language.

    About ``per_language`` rows of each language are drawn at random, or all if
    there are fewer; this bounds what training costs on any corpus. Counts are
    summed on the executors: the driver gets one row per language and bucket.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    drawn = rows.sampleBy("lang", {name: min(1.0, per_language / sizes[name]) for name in languages}, seed=17)

    def count(batches):
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        place = {name: i for i, name in enumerate(languages)}
        for batch in in_slices(batches):
            found: list[list[np.ndarray]] = [[] for _ in languages]
            for name, value in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                found[place[name]] += grams(value)
            for i, parts in enumerate(found):
                if parts:
                    counts[i] += np.bincount(np.concatenate(parts), minlength=BUCKETS)
        at = counts.nonzero()
        yield pa.RecordBatch.from_arrays(
            [pa.array(at[0].astype(np.int32)), pa.array(at[1].astype(np.int32)), pa.array(counts[at])],
            names=["language", "bucket", "n"],
        )

    summed = drawn.mapInArrow(count, "language int, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    table, counts = summed.toArrow(), np.zeros((BUCKETS, len(languages)))
    counts[table["bucket"].to_numpy(), table["language"].to_numpy()] = table["n"].to_numpy()
    smoothed = counts + 0.5
    # Languages weigh alike: how much text there is of one says little about the next document.
    return LanguageModel(languages, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32), np.zeros(len(languages)))


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from the whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute():
        def work(texts: pa.Array) -> list[pa.Array]:
            found = [shared.value.predict(t) for t in texts.to_pylist()]
            return [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]

        return work

    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return append_columns(docs, text, fields, compute)


def recognized(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is in one of the learned languages."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute():
        return lambda texts: pa.array([shared.value.predict(t)[0] != UNKNOWN for t in texts.to_pylist()], pa.bool_())

    return keep_where(docs, text, compute)
