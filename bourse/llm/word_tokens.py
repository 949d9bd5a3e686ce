"""Token ids of whole columns of texts by a word-level BPE tokenizer file.

The tokenizer lower-cases, drops white space and never merges across it, so
each distinct word is encoded once per worker and spread to its places.
"""

from __future__ import annotations

import functools
import os
import re
import struct

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from bourse.llm.words import spread, words

#: A worker keeps the ids of so many words: the first it meets, which the
#: frequent ones are among.
CACHED_WORDS = 100_000

# Visible ASCII characters and Latin letters, which lower-casing maps one to one.
_LATIN = re.compile(r"[!-~À-ÖØ-öø-įı-ɏ]+")
# The tokenizer's own split pattern, for such text in lower case.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ɏ]+|[0-9]|[^a-zß-öø-ɏ0-9]+")


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary: itself where
    it is visible, else one from U+0100 on, in order."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b)]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


_BYTES = byte_characters()


def tokenizer_source(path: str | None = None) -> str:
    """The tokenizer file's content; by default ``word_bpe_49k.json`` in the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
              encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Encodes columns of texts; keeps the ids of words it has met."""

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self.model = self.tokenizer.model
        self.pieces: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            text = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTES)
            found = [t.id for t in self.model.tokenize(text)]
            ids = struct.pack(f"<{len(found)}I", *found)
            if len(self.pieces) < CACHED_WORDS:
                self.pieces[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        if _LATIN.fullmatch(word):
            return b"".join(map(self._piece, _PIECES.findall(word.lower())))
        text = self.tokenizer.normalizer.normalize_str(word)
        return b"".join(struct.pack("<I", t.id) for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
                        for t in self.model.tokenize(p))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""
        codes, rows, distinct = words(texts)
        known, ids = self.known, []
        for word in distinct.to_pylist():
            found = known.get(word)
            if found is None:
                found = self._word(word)
                if len(known) < CACHED_WORDS:
                    known[word] = found
            ids.append(found)
        data, ends = spread(pa.array(ids, pa.large_binary()), codes)
        return data.view("<u4"), ends[rows] // 4


@functools.lru_cache(maxsize=1)
def word_encoder(source: str) -> WordEncoder:
    """The encoder of this Python worker."""
    return WordEncoder(source)
