"""Passages that repeat word for word, within a document or across documents.

A passage is found by its windows of 35 words.  Counting all windows exactly
would shuffle a row for every word, so a count-min sketch comes first: each
partition sketches its windows, the merged sketch can only overestimate a
window's count, and a second pass groups exactly those windows that it
estimates to be repeated.

The sketch counts a window through its anchor, the run of 16 words with the
smallest hash inside it.  Equal windows have equal anchors, and neighbouring
windows mostly share theirs, so a tenth of the entries bounds all counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm import exchange
from bourse.llm.staging import boxed, staged
from bourse.llm.words import hashes, slices, words

WINDOW = 35
ANCHOR = 16
#: Text that a task takes apart at a time: each word needs some 200 bytes then.
PART_BYTES = 1 << 20
#: Rows and width of the count-min sketch.
DEPTH, CELL_BITS = 2, 32

_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _slide(values: np.ndarray, length: int, join: Callable[[np.ndarray, np.ndarray, int], np.ndarray]) -> np.ndarray:
    """Combine every run of ``length`` values from runs of half the length."""
    if length == 1:
        return values
    half = _slide(values, length // 2, join)
    run = join(half[:len(half) - length // 2], half[length // 2:], length // 2)
    if length % 2:
        run = join(run[:len(run) - 1], values[length - 1:], 1)
    return run


def rolled(values: np.ndarray, length: int, base: int) -> np.ndarray:
    """A polynomial hash of every run of ``length`` values."""
    return _slide(values, length, lambda a, b, n: a * np.uint64(pow(base, n, 1 << 64)) + b)


class Windows:
    """The windows of a column of texts, by the place of their first word."""

    def __init__(self, texts: pa.Array, window: int = WINDOW):
        self.codes, self.rows, self.distinct = words(texts)
        self.window = window
        count = max(len(self.codes) - window + 1, 0)
        self.row = np.repeat(np.arange(len(texts)), np.diff(self.rows))[:count]
        self.whole = np.arange(count) + window <= self.rows[self.row + 1]
        self.hashed = hashes(self.distinct)[self.codes]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Each window's anchor, and which runs are the anchor of a window."""
        if not len(self.whole):
            return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        anchor = min(ANCHOR, self.window)
        span = self.window - anchor + 1
        runs = rolled(self.hashed, anchor, 0x5851F42D4C957F2D)
        runs = (runs ^ (runs >> np.uint64(29))) * _MIX[0] | np.uint64(1)
        least = _slide(runs, span, lambda a, b, _: np.minimum(a, b))
        padded = np.zeros(len(least) + 2 * (span - 1), np.uint64)
        padded[span - 1:span - 1 + len(least)] = np.where(self.whole, least, 0)
        return least, runs[_slide(padded, span, lambda a, b, _: np.maximum(a, b)) == runs]

    def exact(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent 64-bit hashes of the windows that start at ``at``."""
        other = hashes(self.distinct, 1)[self.codes]
        return (rolled(self.hashed, self.window, 0x5851F42D4C957F2D)[at],
                rolled(other, self.window, 0xD1342543DE82EF95)[at])


def _cell(anchors: np.ndarray, row: int) -> np.ndarray:
    return ((anchors * _MIX[row]) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def sketch(docs: DataFrame, window: int) -> list[np.ndarray]:
    """The merged sketch, as a bitmap per row of the cells with a count above 1."""
    owners = exchange.owner_bits(docs.sparkSession)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = [[np.zeros(0, np.int64)] for _ in range(DEPTH)]
        for batch in batches:
            for texts in slices(batch.column(0), PART_BYTES):
                _, anchors = Windows(texts, window).anchors()
                for row in range(DEPTH):
                    cells[row].append(_cell(anchors, row))
        for row in range(DEPTH):
            values, counts = np.unique(np.concatenate(cells[row]), return_counts=True)
            yield exchange.messages(row, values, counts > 1, CELL_BITS, owners)

    sent = docs.select(F.col("text").cast("string")).mapInArrow(send, exchange.MESSAGE)
    return exchange.repeated_values(sent, DEPTH, CELL_BITS, owners)


def _bits(mask: np.ndarray) -> bytes | None:
    return np.packbits(mask).tobytes() if mask.any() else None


def _window_rows(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Windows estimated to be repeated: one row per distinct window of a
    slice of texts, with its count there and one of its places."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, masks, at = batch.column(0).to_numpy(), batch.column(2).to_pylist(), 0
            for texts in slices(batch.column(1), PART_BYTES):
                found = Windows(texts, window)
                starts = np.concatenate([
                    np.flatnonzero(np.unpackbits(np.frombuffer(m, np.uint8))) + found.rows[i]
                    for i, m in enumerate(masks[at:at + len(texts)])])
                a, b = found.exact(starts)
                order = np.lexsort((b, a))
                a, b, starts = a[order], b[order], starts[order]
                first = np.flatnonzero(np.concatenate(
                    [[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])])[:len(a)])
                row = found.row[starts[first]]
                yield pa.record_batch(
                    [pa.array(a[first].view(np.int64)), pa.array(b[first].view(np.int64)),
                     pa.array(np.diff(np.append(first, len(a)))), pa.array(names[at + row]),
                     pa.array((starts[first] - found.rows[row]).astype(np.int32))],
                    names=["a", "b", "times", "row", "place"])
                at += len(texts)
    return rows


def _remover(window: int):
    """A column function: the words left after taking out repeated windows."""
    @F.arrow_udf("struct<n_words: long, n_removed: long, text: string>")
    def remove(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, masks, lone in batches:
            out, at = [], 0
            for part in slices(texts, PART_BYTES):
                codes, rows, distinct = words(part)
                covered = np.zeros(len(codes) + 1, np.int64)
                for i in range(len(part)):
                    if masks[at + i].is_valid:
                        starts = np.flatnonzero(np.unpackbits(np.frombuffer(masks[at + i].as_py(), np.uint8)))
                        if lone[at + i].is_valid:
                            starts = np.setdiff1d(starts, lone[at + i].values.to_numpy())
                        np.add.at(covered, rows[i] + starts, 1)
                        np.add.at(covered, rows[i] + starts + window, -1)
                kept = np.cumsum(covered[:-1]) == 0
                left = np.concatenate([[0], np.cumsum(kept)])[rows]
                lists = pa.LargeListArray.from_arrays(pa.array(left), distinct.take(pa.array(codes[kept])))
                total = np.diff(rows)
                out.append(pa.StructArray.from_arrays(
                    [pa.array(total), pa.array(total - np.diff(left)),
                     pc.binary_join(lists, pa.scalar(" ", distinct.type)).cast(pa.string())],
                    names=["n_words", "n_removed", "text"]))
                at += len(part)
            yield pa.concat_arrays(out) if out else pa.array([], remove.returnType)
    return remove


def _left_over(rows: DataFrame, window: int) -> DataFrame:
    """``rows`` (``doc`` and ``text``) with ``left``, what removal leaves."""
    spark = rows.sparkSession
    shared = spark.sparkContext.broadcast(sketch(rows, window))

    @F.arrow_udf("binary")
    def estimate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out: list[bytes | None] = []
            for texts in slices(batch, PART_BYTES):
                found = Windows(texts, window)
                anchors, _ = found.anchors()
                again = found.whole.copy()
                for row, bitmap in enumerate(shared.value):
                    again &= exchange.marked(bitmap, _cell(anchors, row), CELL_BITS)
                out += [_bits(again[a:b]) for a, b in zip(found.rows[:-1], found.rows[1:])]
            yield pa.array(out, pa.binary())

    known = rows.select("doc", "text", estimate("text").alias("starts"))
    several = staged(known.where("starts is not null").withColumn(
        "row", F.monotonically_increasing_id()), "passages")
    counted = several.select("row", "text", "starts").mapInArrow(
        _window_rows(window), "a long, b long, times long, row long, place int")
    # Windows that the sketch took for repeated but that occur once.
    lone = staged(counted.groupBy("a", "b").agg(F.sum("times").alias("times"), F.max("row").alias("row"),
                                                F.max("place").alias("place"))
                  .where("times = 1").groupBy("row").agg(F.collect_list("place").alias("lone")), "passages")
    remove = _remover(window)
    # A text without such windows only has its white space evened out.
    words = F.btrim(F.regexp_replace("text", r"[ \t\n\x0B\f\r]+", " "), F.lit(" "))
    count = F.when(words == "", 0).otherwise(F.size(F.split(words, " "))).cast("long")
    single = known.where("starts is null").select("doc", F.struct(
        F.coalesce(count, F.lit(0).cast("long")).alias("n_words"), F.lit(0).cast("long").alias("n_removed"),
        F.coalesce(words, F.lit("")).alias("text")).alias("left"))
    return several.join(lone, "row", "left").select(
        "doc", remove("text", "starts", "lone").alias("left")).union(single)


def remove_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text`` per row of ``docs``: the
    text without any word that a repeated window covers, its words joined by
    one space.  Every occurrence is removed, the first one too.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A NULL
    text has no words, and a repeated row repeats all its windows.
    """
    rows = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("doc"),
                       F.col("text").cast("string").alias("text"))
    return _left_over(rows, window).select("doc.doc_id", "left.*")


def clean_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text`` and ``n_chars``
    brought in line; texts without any stay as they are."""
    left = _left_over(boxed(docs), window)
    changed = F.col("left.n_removed") > 0
    doc = F.when(changed, F.col("doc").withField("text", F.col("left.text"))).otherwise(F.col("doc"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        doc = F.when(changed, F.col("doc").withField("text", F.col("left.text")).withField(
            "n_chars", F.length("left.text").cast(kind))).otherwise(F.col("doc"))
    return left.select(doc.alias("doc")).select("doc.*")
