"""Ready jobs over a folder of tables: ``job(spark, folder)`` returns a DataFrame.

Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievekit.llm import (
    byte_bpe,
    decontaminate,
    hamming_search,
    language,
    mixing,
    quality,
    secrets,
    shared_passages,
    simhash,
    spelling,
    token_store,
    vector_codes,
    warc,
)
from sievekit.llm.rows import stored
from sievekit.settings import new_work_dir
from sievekit.sources.tables import read_table

RANKS = "byte_bpe_multi_50k.tiktoken"
WORDS = "word_bpe_49k.json"
# Appended to each document's ids in the token store.
END_ID = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int, key: str) -> Column:
    """Which of ``parts`` folds a row belongs to."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that several documents share, with the occurrence to keep."""
    return shared_passages.shared_passages(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; the rows of fold 1 are not learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(_fold(3, "doc_id") == 1, F.lit(False))
    model = language.train(docs.where(~held_out))
    found = language.with_language(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest vectors for every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return hamming_search.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that give away a benchmark item, one row for each such pair."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.with_leaks(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by rule, a digest of the rules' spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = secrets.with_secrets(docs, secrets.train(secrets.findings(docs)))

    def of(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")

    by_rule = F.filter("secrets", lambda x: x["kind"] != "learned")
    return found.select(
        "doc_id",
        of("assign").alias("n_assign"),
        of("access").alias("n_access"),
        of("hex").alias("n_hex"),
        F.sha2(listed(by_rule), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; the rows of fold 0 are not learned from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(5, "doc_id") == 0, F.lit(False))
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "quality")
    labelled = docs.join(F.broadcast(quality.drawn(labels)), "doc_id")
    scored = quality.with_quality(docs, quality.train(labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page, written to web archives and read back from them."""
    path = new_work_dir(spark, "archives")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    found = warc.captures(warc.read_archives(spark, path, payloads=False))
    return found.select(
        warc.field("id").cast("long").alias("page_id"),
        "response.payload_bytes",
        "response.payload_digest",
        F.col("response.type").alias("record_type"),
        warc.field("first-id").cast("long").alias("refers_to"),
    )


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level token ids of every document, and the text they decode to, as digests."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return byte_bpe.with_ids(docs, tokenizer_file(RANKS), decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        byte_bpe.ids_digest().alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Word-level token ids of every document, written to files and read back."""
    path = new_work_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file(WORDS), END_ID)
    found = token_store.read_tokens(spark, path)
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    found = mixing.with_copies(docs, weights=[3, 1, 2], share=1.5, most=2)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return found.select("doc_id", "size", "source_size", "target", taken, "source", "copies")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Frequent words of all documents, some misspelled on purpose, and the words they are variants of."""
    return spelling.variants(read_table(spark, folder, "documents"), slips=199)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """A code of eight bytes for every vector, and what it loses, by vector and by label."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    found, codebooks = vector_codes.compress(vectors)
    coded = stored(found, "codes")
    # Read from its own file, the table of labels has a known size: Spark sends it to all tasks only if it is small.
    by_label = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label_errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
