"""Byte-level BPE: texts to token ids with character offsets, and back."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from sievekit.llm.pieces import ChunkEncoder, byte_characters
from sievekit.llm.rows import append_columns

# How text is split before merging, as the rank files expect.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from a rank file: base64 and number in each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


def tokenizer_from(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizer that merges the pair whose result has the lowest rank.

    A rank file names results, not pairs, so each way to cut a token into two
    tokens is a merge with the rank of the whole.
    """
    characters = byte_characters()
    vocabulary = {"".join(characters[b] for b in token): rank for token, rank in ranks.items()}
    merges = [
        (token[:i], token[i:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for i in range(1, len(token))
        if token[:i] in vocabulary and token[i:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(SPLIT), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return tokenizer


class Codec:
    """Encodes and decodes whole texts with one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoder = ChunkEncoder(tokenizer_from(ranks), folds=False, limit=300_000)
        self.tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.sizes = np.array([len(token) for token in self.tokens], np.int64)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and for each the first character it covers and the one after its last.

        A character whose bytes lie in several tokens is covered by each of them.
        """
        ids = self.encoder.encode(text)
        ends = np.cumsum(self.sizes[ids])
        if text.isascii():
            return ids, (ends - self.sizes[ids]).astype(np.int32), ends.astype(np.int32)
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80, dtype=np.int32) - 1
        return ids, character[ends - self.sizes[ids]], character[ends - 1] + 1

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; parts of a character cut off at either end become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _codec(name: str) -> Codec:
    with open(SparkFiles.get(name), "rb") as file:
        return Codec(read_ranks(file.read()))


def _shared(df: DataFrame, rank_file: str) -> str:
    """Send the rank file to all executors and return its name there."""
    df.sparkSession.sparkContext.addFile(rank_file)
    return rank_file.rstrip("/").rsplit("/", 1)[-1]


DECODED = T.StructField("decoded", T.StringType())
IDS = [T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("ids", "starts", "ends")]


def with_ids(docs: DataFrame, rank_file: str, text: str = "text", decode: bool = False) -> DataFrame:
    """``docs`` with ``ids`` and the character offsets ``starts`` and ``ends``.

    With ``decode``, also with ``decoded``, the text that the ids give again:
    one pass instead of ``with_decoded`` on the result. Null and empty texts
    have no ids and decode to an empty text.
    """
    name = _shared(docs, rank_file)

    def compute():
        codec = _codec(name)

        def work(texts: pa.Array) -> list[pa.Array]:
            encoded = [codec.encode(t or "") for t in texts.to_pylist()]
            places = pa.array(np.concatenate([[0], np.cumsum([len(x[0]) for x in encoded])]).astype(np.int32))
            flat = [np.concatenate([x[i] for x in encoded]).astype(np.int32) for i in range(3)]
            made = [pa.ListArray.from_arrays(places, pa.array(values)) for values in flat]
            return [*made, pa.array([codec.decode(x[0].tolist()) for x in encoded], pa.string())] if decode else made

        return work

    return append_columns(docs, text, [*IDS, DECODED] if decode else IDS, compute)


def with_decoded(rows: DataFrame, rank_file: str, ids: str = "ids") -> DataFrame:
    """``rows`` with ``decoded``, the text of ``ids``; null ids give an empty text."""
    name = _shared(rows, rank_file)

    def compute():
        codec = _codec(name)
        return lambda lists: [pa.array([codec.decode(x or []) for x in _lists(lists)], pa.string())]

    return append_columns(rows, ids, [DECODED], compute)


def _lists(lists: pa.ListArray) -> list[list[int]]:
    return [None if not x.is_valid else x.values.to_numpy(zero_copy_only=False).tolist() for x in lists]


def ids_digest(ids: str = "ids"):
    """SHA-256 of the decimal ids joined by commas."""
    return F.sha2(F.array_join(F.col(ids).cast("array<string>"), ","), 256)
