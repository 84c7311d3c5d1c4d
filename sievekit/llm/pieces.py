"""Tokenizing large text with the tokenizers library, each distinct word once."""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

# A word with the white space before it. Both kinds of tokenizer here always
# begin a new piece where white space follows other characters.
CHUNK = re.compile(r"\s*\S+|\s+")
BREAK = re.compile(r"(?<=\S)(?=\s)")
# White space to Python, but not to the tokenizers.
SEPARATORS = re.compile(r"[\x1c-\x1f]")
# Words of Latin letters and marks after them: two pieces at most.
SIMPLE = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*|]*)")
# Characters cut into chunks at once.
BLOCK = 1 << 20


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    characters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class ChunkEncoder(dict):
    """Token ids of chunks, as little-endian 32-bit numbers, kept once computed.

    ``folds`` says that the tokenizer lower-cases text and drops white space.
    At most ``limit`` chunks are kept; further ones are computed each time.
    """

    def __init__(self, tokenizer: Tokenizer, folds: bool, limit: int = 700_000):
        super().__init__()
        self.tokenizer, self.model, self.folds, self.limit = tokenizer, tokenizer.model, folds, limit
        self.to_characters = dict(enumerate(byte_characters()))

    def __missing__(self, chunk: str) -> bytes:
        if simple := SIMPLE.fullmatch(chunk):
            space, word, marks = simple.groups()
            pieces = [word.lower(), marks] if self.folds else [space + word, marks] if space == " " else [space, word, marks]
            ids = [
                token.id
                for piece in pieces
                if piece
                for token in self.model.tokenize(piece.encode().decode("latin-1").translate(self.to_characters))
            ]
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        found = np.array(ids, "<u4").tobytes()
        if len(self) < self.limit:
            self[chunk] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """The ids that the tokenizer gives the whole ``text``."""
        if SEPARATORS.search(text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        parts, start = [], 0
        while start < len(text):
            cut = BREAK.search(text, start + BLOCK)
            end = cut.start() if cut else len(text)
            parts += map(self.__getitem__, CHUNK.findall(text, start, end))
            start = end
        return np.frombuffer(b"".join(parts), "<u4")
