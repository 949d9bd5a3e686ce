"""Token sequences written as binary shards in training order.

All documents are joined to one stream per input partition and cut into
sequences of equal length.  A keyed Feistel permutation of the sequence
numbers gives each sequence its slot in the training order.  Shard ``k`` holds
the slots from ``k * shard_rows`` on, in order and at a fixed stride, so a
trainer reads it front to back and resumes at any slot by one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.staging import staged
from bourse.llm.word_tokens import tokenizer_source, word_encoder
from bourse.llm.words import slices
from bourse.session import new_output_dir

SEQUENCE_TOKENS = 2048
#: Greatest id that a shard can hold.
MOST = (1 << 16) - 1
SHARD_ROWS = 1 << 13
ROUNDS = 6


def packed(ids: np.ndarray) -> bytes:
    """A sequence as it is stored and shuffled; only the shards hold plain ids."""
    return pa.Codec("zstd", compression_level=3).compress(ids.tobytes(), asbytes=True)


def unpacked(records: pa.Array, size: int) -> pa.Array:
    codec = pa.Codec("zstd")
    return pa.array([codec.decompress(r, size, asbytes=True) for r in records.to_pylist()], pa.binary())


def record_bytes(length: int = SEQUENCE_TOKENS) -> int:
    """Stride of a shard: 16-bit ids and the line end that Spark's writer adds."""
    return 2 * length + 1


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """A permutation of ``0..count-1`` chosen by ``key``, applied to ``numbers``.

    The Feistel network permutes a power of four; numbers that leave the range
    are sent through it again until they are back in it.
    """
    half = max(1, (max(count - 1, 1).bit_length() + 1) // 2)
    mask, shift = np.uint64((1 << half) - 1), np.uint64(half)
    keys = np.random.default_rng(key).integers(0, 1 << 63, ROUNDS, np.uint64)
    out = numbers.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> shift, out[todo] & mask
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask)
        out[todo] = (left << shift) | right
        todo = todo[out[todo] >= count]
    return out.astype(np.int64)


def _sequences(docs: DataFrame, source, length: int, end_id: int) -> DataFrame:
    """The sequences of each input partition: their ids and an account of what
    they hold."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = word_encoder(source.value), TaskContext.get().partitionId(), 0
        stream, owners = np.zeros(0, "<u2"), np.zeros(0, np.int64)
        names: list[int | None] = []

        def emit(last: bool) -> pa.RecordBatch:
            nonlocal stream, owners, names, place
            size = np.full(len(stream) // length, length)
            if last and len(stream) % length:
                size = np.append(size, len(stream) % length)
                padding = length - len(stream) % length
                stream = np.append(stream, np.full(padding, end_id, "<u2"))
                owners = np.append(owners, np.full(padding, owners[-1]))
            used = len(size) * length
            columns = [pa.array(np.full(len(size), part, np.int32)),
                       pa.array(np.arange(place, place + len(size))), pa.array(size.astype(np.int32)),
                       pa.array([[names[k] for k in range(owners[i], owners[i + length - 1] + 1)]
                                 for i in range(0, used, length)], pa.list_(pa.int64())),
                       pa.array([packed(stream[i:i + length]) for i in range(0, used, length)], pa.binary())]
            place += len(size)
            stream, owners = stream[used:].copy(), owners[used:].copy()
            first = int(owners[0]) if len(owners) else len(names)
            names, owners = names[first:], owners - first
            return pa.record_batch(columns, names=["part", "place", "n_tokens", "doc_ids", "ids"])

        for batch in batches:
            doc_ids, at = batch.column(0).to_pylist(), 0
            for texts in slices(batch.column(1)):
                ids, ends = encoder.encode(texts)
                if len(ids) and ids.max() > MOST:
                    raise ValueError(f"token id {ids.max()} does not fit in 16 bits")
                ids = np.insert(ids, ends[1:], end_id).astype("<u2")
                owner = np.repeat(np.arange(len(texts)), np.diff(ends) + 1) + len(names)
                names += doc_ids[at:at + len(texts)]
                stream, owners = np.concatenate([stream, ids]), np.concatenate([owners, owner])
                at += len(texts)
                yield emit(False)
        yield emit(True)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        cut, "part int, place long, n_tokens int, doc_ids array<long>, ids binary")


def write_token_shards(docs: DataFrame, path: str | None = None, key: int = 0,
                       tokenizer_file: str | None = None, length: int = SEQUENCE_TOKENS,
                       shard_rows: int = SHARD_ROWS, end_id: int = 1) -> DataFrame:
    """Write the shards under ``path`` (a new folder of the shared one by
    default) and return one row per sequence: ``slot``, ``shard``,
    ``byte_offset`` in the shard's file, ``n_tokens`` and ``doc_ids``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A NULL or
    empty text is ``end_id`` alone; an empty table writes no shard.  ``docs`` is
    read once and the sequences are stored before they are numbered: a second
    reading could split the input otherwise.  The last sequence of an input partition is padded
    with ``end_id``; ``n_tokens`` leaves the padding out.  An id above ``MOST`` is
    an error.
    """
    spark = docs.sparkSession
    source = spark.sparkContext.broadcast(tokenizer_source(tokenizer_file))
    stored = staged(_sequences(docs, source, length, end_id), "sequences")
    index = stored.drop("ids")
    # One row per input partition.
    sizes = index.groupBy("part").agg(F.count("*").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = staged(sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base")),
                   "sequences")
    count = index.count()

    @F.arrow_udf("long")
    def slot(numbers: pa.Array) -> pa.Array:
        return pa.array(permute(numbers.to_numpy(), count, key))

    @F.arrow_udf("binary")
    def plain(records: pa.Array) -> pa.Array:
        return unpacked(records, 2 * length)

    def placed(rows: DataFrame) -> DataFrame:
        return (rows.join(F.broadcast(bases), "part").withColumn("slot", slot(F.col("base") + F.col("place")))
                .withColumn("shard", F.floor(F.col("slot") / shard_rows).cast("int")))

    if count:
        (placed(stored.select("part", "place", "ids"))
         .repartitionById(-(-count // shard_rows), F.col("shard")).sortWithinPartitions("slot")
         .select(plain("ids").cast("string")).write.text(path or new_output_dir(spark, "shards")))
    return placed(index).select("slot", "shard", (F.col("slot") % shard_rows * record_bytes(length)).alias("byte_offset"),
                                "n_tokens", "doc_ids")
