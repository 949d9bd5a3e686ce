"""Splitting columns of texts into dictionary-coded words with Arrow and numpy.

Natural text repeats its words, so work done once per distinct word and
spread by code costs a fraction of work done per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of ``texts`` of about ``limit`` bytes (one text at
    least), with NULL texts as empty ones."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start, done = 0, 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield texts.slice(start, stop - start)
        start, done = stop, int(ends[stop - 1])
    pa.default_memory_pool().release_unused()


def _coded(strings: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = strings.dictionary_encode()
    return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary


def words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between ASCII white space: ``(codes, offsets, distinct)``.

    Text ``i`` has the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``.
    """
    lists = pc.ascii_split_whitespace(texts)
    codes, distinct = _coded(lists.flatten())
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    empty = pc.index(distinct, pa.scalar("", distinct.type)).as_py()
    if empty >= 0:  # white space at the start or end of a text
        kept = codes != empty
        offsets = np.concatenate([[0], np.cumsum(kept)])[offsets]
        codes = codes[kept]
    return codes, offsets, distinct


def chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words together with the white space before them, as ``words`` returns.

    The chunks of a text join up to the text.  A chunk starts at ASCII white
    space that follows another character; after a character that may be
    Unicode white space none starts.
    """
    texts = texts.cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first, last = int(ends[0]), int(ends[-1])
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[first:last]
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    b3, b2, b1 = padded[:-3], padded[1:-2], padded[2:-1]
    starts = _SPACE[data] & ~_SPACE[b1]
    starts &= ~(((b2 == 0xC2) & ((b1 == 0x85) | (b1 == 0xA0)))
                | ((b3 >= 0xE1) & (b3 <= 0xE3) & (b1 >= 0x80)))
    rows = ends - first
    starts = np.concatenate([starts, [True]])
    starts[rows] = True
    starts[0] = True
    where = np.flatnonzero(starts)
    flat = pa.Array.from_buffers(pa.large_string(), len(where) - 1,
                                 [None, pa.py_buffer(where.astype(np.int64)), pa.py_buffer(data)])
    codes, distinct = _coded(flat)
    return codes, np.searchsorted(where, rows), distinct


def spread(values: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The byte strings ``values[codes]`` joined: ``(bytes, offsets)``."""
    taken = values.cast(pa.large_binary()).take(pa.array(codes))
    offsets = np.frombuffer(taken.buffers()[1], np.int64)[:len(taken) + 1]
    return np.frombuffer(taken.buffers()[2] or b"", np.uint8)[:offsets[-1]], offsets


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (rows) within each of the ranges between ``offsets``."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype),
                            np.cumsum(values, axis=0)])
    return total[offsets[1:]] - total[offsets[:-1]]


def hashes(distinct: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of every distinct string."""
    return np.fromiter((xxhash.xxh64_intdigest(x, seed) for x in
                        distinct.cast(pa.large_binary()).to_pylist()), np.uint64, len(distinct))
