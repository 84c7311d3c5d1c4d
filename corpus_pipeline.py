"""From raw documents to token ids, in five stages.

Each stage takes what its predecessor kept, is written as Parquet, and is read
back for the next. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.llm import byte_bpe, decontaminate, jobs, language, secrets, simhash
from sievekit.llm.rows import stored
from sievekit.sources.tables import read_table


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no recognizable language: null, or without a letter."""
    return language.recognized(docs, language.train(docs))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return simhash.one_per_group(docs, width=3, max_bits=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that give away a benchmark item."""
    return decontaminate.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts; ``n_chars`` follows the new text."""
    model = secrets.train(secrets.findings(docs))
    return secrets.redacted(docs, model).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def as_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level token ids with character offsets; ``intact`` tells that they decode to the text."""
    decoded = byte_bpe.with_ids(docs, jobs.tokenizer_file(jobs.RANKS), decode=True)
    intact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select("doc_id", "lang", "source", "ids", "starts", "ends", intact.alias("intact"))


STAGES = [
    ("language", in_a_language),
    ("near_duplicates", without_copies),
    ("decontamination", without_benchmark),
    ("secrets", without_secrets),
    ("token_ids", as_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
