"""Short codes for vectors: each part of a vector is named by the nearest entry
of a codebook for its position.

The codebooks are learned by Lloyd's algorithm in whole numbers, so that any
partitioning gives the same result.  Late in learning few entries still move.
Each vector therefore keeps the exact distance of every part to its entry.
Where that entry did not move, only moved entries can be nearer, and only
they are compared; all other parts are compared with the whole codebook.

Each round reads the vectors once and stores them with their new codes.  Only
the codebooks and one sum for each of their entries pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.staging import staged

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024

#: Vectors compared at a time.
BLOCK = 8192
#: Squared distances up to here are exact in floating point.
EXACT = 1 << 53


def _distances(vectors: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors and entries."""
    most = max(np.abs(vectors).max(initial=0), np.abs(entries).max(initial=0))
    kind = np.float64 if 4 * int(most) ** 2 * vectors.shape[1] < EXACT else np.int64
    a, b = vectors.astype(kind), entries.astype(kind)
    found = (a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)
    return found.astype(np.int64)


def assign(vectors: np.ndarray, entries: np.ndarray, moved: np.ndarray,
           codes: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each vector and its squared distance; of equally
    near entries the first.

    ``codes`` and ``errors`` state the same for the codebook before the entries
    in ``moved`` changed; a code below 0 is unknown.
    """
    codes, errors = codes.copy(), errors.copy()
    stay = (codes >= 0) & ~moved[codes]
    again = np.flatnonzero(~stay)
    if len(again):
        found = _distances(vectors[again], entries)
        codes[again] = found.argmin(1)
        errors[again] = found.min(1)
    active, kept = np.flatnonzero(moved), np.flatnonzero(stay)
    if len(active) and len(kept):
        found = _distances(vectors[kept], entries[active])
        best, least = active[found.argmin(1)], found.min(1)
        nearer = (least < errors[kept]) | ((least == errors[kept]) & (best < codes[kept]))
        codes[kept[nearer]], errors[kept[nearer]] = best[nearer], least[nearer]
    return codes, errors


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of lists, shorter ones filled up with 0, as rows."""
    column = column.cast(pa.large_list(column.type.value_type))
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _lists(matrix: np.ndarray) -> pa.Array:
    ends = np.arange(0, matrix.size + 1, max(matrix.shape[1], 1), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends[:len(matrix) + 1]), pa.array(matrix.reshape(-1)))


def _assigned(state: DataFrame, codebooks: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``state`` with codes and errors by these codebooks."""
    parts, _, width = codebooks.shape
    shared = state.sparkSession.sparkContext.broadcast((codebooks, moved))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, changed = shared.value
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK):
                batch = whole.slice(at, BLOCK)
                vectors = _matrix(batch.column("vector"), parts * width)
                codes, errors = (_matrix(batch.column(c), parts) for c in ("codes", "errors"))
                for k in range(parts):
                    codes[:, k], errors[:, k] = assign(vectors[:, k * width:(k + 1) * width], books[k],
                                                       changed[k], codes[:, k], errors[:, k])
                yield pa.record_batch([batch.column("doc"), batch.column("vector"), _lists(codes), _lists(errors)],
                                      names=["doc", "vector", "codes", "errors"])

    return state.mapInArrow(compare, state.schema)


def _means(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry at the mean of its parts, rounded down."""
    parts, entries, width = codebooks.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            vectors, codes = _matrix(batch.column(0), parts * width), _matrix(batch.column(1), parts)
            for k in range(parts):
                order = np.argsort(codes[:, k], kind="stable")
                own, first = np.unique(codes[order, k], return_index=True)
                if len(own):
                    totals[k, own, :width] += np.add.reduceat(vectors[order, k * width:(k + 1) * width], first)
                    totals[k, own, width] += np.diff(np.append(first, len(order)))
        part, entry = np.nonzero(totals[:, :, width])
        yield pa.record_batch([pa.array(part), pa.array(entry), *map(pa.array, totals[part, entry].T)],
                              names=["part", "entry", *names])

    names = [f"s{i}" for i in range(width + 1)]
    sums = state.select("vector", "codes").mapInArrow(
        add, ", ".join(f"{n} long" for n in ("part", "entry", *names)))
    out = codebooks.copy()
    # One row for each entry of the codebooks.
    for row in sums.groupBy("part", "entry").agg(*[F.sum(n).alias(n) for n in names]).collect():
        out[row.part, row.entry] = [s // row[-1] for s in row[2:-1]]
    return out


def compress_vectors(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id",
                     parts: int = PARTS, entries: int = ENTRIES,
                     rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """The rows of ``vectors`` whose vector is usable, with ``codes`` (an entry
    number per part) and ``errors`` (its squared distance), and the codebooks as
    an array over part, entry and component.

    A component ``x`` counts as ``floor(scale * x)``.  A vector that is NULL or
    holds a NULL, NaN or infinite component is left out.  The codebooks start
    from the vectors with the ``entries`` smallest keys, or all if there are
    fewer; of repeated keys, the smaller vector comes first.  An entry that no
    part is nearest to stays where it is.  Shorter vectors, and lengths that
    ``parts`` does not divide, are filled up with 0.  Other columns are kept, in
    the struct ``doc``.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    none = F.array().cast("array<long>")
    state = staged(vectors.where(usable).select(
        F.struct(*[c for c in vectors.columns if c != vector]).alias("doc"), whole.alias("vector"),
        none.alias("codes"), none.alias("errors")), "vectors")
    first = state.select(F.col(f"doc.{key}").alias("key"), "vector").orderBy("key", "vector").limit(entries).collect()
    longest = state.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-longest // parts)
    books = np.zeros((len(first), parts * width), np.int64)
    for row, own in zip(books, first):
        row[:len(own.vector)] = own.vector
    books = books.reshape(len(first), parts, width).swapaxes(0, 1)
    if not len(first):
        return state.drop("vector"), books
    moved = np.ones(books.shape[:2], bool)
    state = state.withColumn("codes", F.array_repeat(F.lit(-1).cast("long"), parts))
    for _ in range(rounds):
        state = staged(_assigned(state, books, moved), "vectors")
        new = _means(state, books)
        moved, books = (new != books).any(2), new
    return staged(_assigned(state, books, moved).drop("vector"), "vectors"), books
