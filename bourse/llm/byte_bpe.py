"""Byte-level BPE by prefix dynamic programming.

BPE has one encoding of every byte string, and the encoding of a prefix is
the encoding of a shorter prefix plus one last token.  So it is enough to
store, for every prefix, its last token: the only one that ends there and can
stand after the last token of the prefix before it.  Appending bytes leaves
all stored prefixes as they are, and an edit only redoes what follows it.
"""

from __future__ import annotations

import base64
import functools
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.words import chunks, slices, spread

#: A worker stops keeping the ids of new words from so many on: the first it
#: meets stay, which the frequent ones are among.
CACHED_WORDS = 200_000

# The split pattern that belongs to the rank files; white space is spelled out
# because libraries differ on control characters.
_S = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
         rf"| ?[^{_S}\p{{L}}\p{{N}}]+|[{_S}]+(?![^{_S}])|[{_S}]+")


def ranks_source(path: str | None = None) -> bytes:
    """The rank file's content; by default ``byte_bpe_50k.tiktoken`` in the
    folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


class Vocabulary:
    """Tokens by rank, and which tokens may stand side by side."""

    def __init__(self, source: bytes):
        pairs = (line.split() for line in source.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        # Lengths of longer tokens by their last three bytes: the only lengths
        # worth trying there, besides the short ones.
        lengths: dict[bytes, set[int]] = {}
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
            if len(token) > 2:
                lengths.setdefault(token[-3:], {1, 2}).add(len(token))
        self.lengths = {tail: sorted(own, reverse=True) for tail, own in lengths.items()}
        self.edges: dict[int, tuple[list, list] | None] = {}
        self.pairs: dict[tuple[int, int], bool] = {}

    def _edges(self, rank: int) -> tuple[list, list] | None:
        """How the token's outer parts grow while it is merged.

        Two lists, for its right and its left end, of (part, rank of the merge
        that takes the part in).  None for a token that merging never makes.
        """
        if rank not in self.edges:
            parts = [bytes([b]) for b in self.tokens[rank]]
            right, left = [], []
            while len(parts) > 1:
                merge, i = min((self.ranks.get(a + b, 1 << 40), i)
                               for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if merge == 1 << 40:
                    break
                if i == len(parts) - 2:
                    right.append((parts[-1], merge))
                if i == 0:
                    left.append((parts[0], merge))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            whole = (self.tokens[rank], 1 << 40)
            self.edges[rank] = (right + [whole], left + [whole]) if len(parts) == 1 else None
        return self.edges[rank]

    def adjacent(self, first: int, second: int) -> bool:
        """Whether merging leaves the boundary between the two tokens alone;
        -1 stands for the start of the bytes."""
        found = self.pairs.get((first, second))
        if found is None:
            if len(self.pairs) > 500_000:
                self.pairs.clear()
            found = self.pairs[first, second] = (
                self._edges(second) is not None if first < 0 else self._adjacent(first, second))
        return found

    def _adjacent(self, first: int, second: int) -> bool:
        if self._edges(second) is None:
            return False
        ends, starts = self._edges(first)[0], self._edges(second)[1]
        i = j = 0
        while True:
            (a, a_taken), (b, b_taken) = ends[i], starts[j]
            across = self.ranks.get(a + b, 1 << 40)
            # Among equal ranks the leftmost pair merges first.
            if across < a_taken and across <= b_taken and across < 1 << 40:
                return False
            if a_taken == b_taken == 1 << 40:
                return True
            if a_taken <= b_taken:
                i += 1
            else:
                j += 1


class PrefixEncoding:
    """The encoding of one byte string, kept for every prefix of it."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; stored prefixes stay valid."""
        start, self.data = len(self.data), self.data + data
        v, last, whole = self.vocabulary, self.last, self.data
        ranks, lengths, pairs = v.ranks, v.lengths, v.pairs
        for end in range(start + 1, len(whole) + 1):
            for length in lengths.get(whole[max(0, end - 3):end], (2, 1)):
                if length <= end and (rank := ranks.get(whole[end - length:end])) is not None:
                    before = last[end - length]
                    fits = pairs.get((before, rank))
                    if fits is None:
                        fits = v.adjacent(before, rank)
                    if fits:
                        last.append(rank)
                        break
            else:
                last.append(ranks[whole[end - 1:end]])

    def replace(self, start: int, stop: int, data: bytes) -> None:
        """Put ``data`` in place of ``[start:stop]``; only what follows
        ``start`` is encoded again."""
        tail = self.data[stop:]
        self.data, self.last = self.data[:start], self.last[:start + 1]
        self.append(data + tail)

    def tokens(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class ByteEncoder:
    """Encodes and decodes columns of texts; keeps the ids of words it has met."""

    def __init__(self, source: bytes):
        self.vocabulary = Vocabulary(source)
        self.split = regex.compile(SPLIT)
        self.pieces: dict[str, bytes] = {}
        self.known: dict[str, bytes] = {}
        self.table = pa.array(self.vocabulary.tokens, pa.large_binary())

    def _learn(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of new pieces of text.

        In sorted order each piece is an edit of the one before it, and what
        the two share at the start is not encoded again.
        """
        vocabulary, found = self.vocabulary, {}
        encoding = PrefixEncoding(vocabulary)
        for piece in sorted(pieces):
            data = piece.encode()
            rank = vocabulary.ranks.get(data)
            if rank is not None:
                found[piece] = struct.pack("<I", rank)
                continue
            shared = len(os.path.commonprefix((encoding.data, data)))
            encoding.replace(shared, len(encoding.data), data[shared:])
            tokens = encoding.tokens()
            found[piece] = struct.pack(f"<{len(tokens)}I", *tokens)
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: text ``i`` has ``ids[offsets[i]:offsets[i + 1]]``."""
        codes, rows, distinct = chunks(texts)
        distinct = distinct.to_pylist()
        parts = {word: self.split.findall(word) for word in distinct if word not in self.known}
        pieces = {piece: self.pieces.get(piece) for own in parts.values() for piece in own}
        pieces |= self._learn({piece for piece, ids in pieces.items() if ids is None})
        if len(self.pieces) < CACHED_WORDS:
            self.pieces |= pieces
        words = {word: b"".join([pieces[piece] for piece in own]) for word, own in parts.items()}
        if len(self.known) < CACHED_WORDS:
            self.known |= words
        ids = [words.get(word) or self.known[word] for word in distinct]
        data, ends = spread(pa.array(ids, pa.large_binary()), codes)
        return data.view("<u4"), ends[rows] // 4

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(bytes, offsets)`` of the texts whose ids ``encode`` returned."""
        data, ends = spread(self.table, ids)
        return data, ends[offsets]


@functools.lru_cache(maxsize=1)
def byte_encoder(source: bytes) -> ByteEncoder:
    """The encoder of this Python worker."""
    return ByteEncoder(source)


def binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column over one buffer of joined values."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64)),
                                  pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.binary())


def encode_documents(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Every row's token ids and the bytes they decode to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``doc_id``, ``n_tokens``, ``ids`` (little-endian unsigned 32-bit integers)
    and ``decoded``.  A NULL text is an empty one and has no ids; repeated rows
    give a row each.
    """
    source = docs.sparkSession.sparkContext.broadcast(ranks_source(ranks_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(source.value)
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                ids, ends = encoder.encode(texts)
                decoded, stops = encoder.decode(ids, ends)
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(texts)), pa.array(np.diff(ends)),
                     binaries(ids.view(np.uint8), ends * 4), binaries(decoded, stops)],
                    names=["doc_id", "n_tokens", "ids", "decoded"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary, decoded binary")
