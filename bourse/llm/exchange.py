"""Finding values that occur more than once among all partitions' values.

Each partition sends its distinct values, sorted and Golomb-coded, to their
owners; a value costs little more than the logarithm of the gap to the next.
An owner holds one range of values and answers with a bitmap of those that it
has met twice.  The bitmaps have a fixed total size, so they can go back to
every task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from bourse.llm.staging import small_batches

MESSAGE = "part int, owner int, sent binary, repeated binary"
#: Size of the bitmaps that are sent back: 2**27 bits are 16 MB.
FILTER_BITS = 27


def golomb_encode(values: np.ndarray) -> bytes:
    """Sorted distinct unsigned integers as gaps in Golomb-Rice code: all
    quotients in unary, then all remainders."""
    gaps = np.diff(values.astype(np.int64), prepend=-1) - 1
    low = max(int(gaps.mean()), 1).bit_length() - 1 if len(gaps) else 0
    unary = np.zeros(int((gaps >> low).sum()) + len(gaps), np.uint8)
    unary[np.cumsum((gaps >> low) + 1) - 1] = 1
    rest = (gaps[:, None] >> np.arange(low)) & 1
    head = np.array([len(gaps), low, len(unary)], "<i8").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(rest.astype(np.uint8)).tobytes()


def golomb_decode(data: bytes) -> np.ndarray:
    """The values that ``golomb_encode`` was given."""
    count, low, length = np.frombuffer(data, "<i8", 3).tolist()
    bits = np.frombuffer(data, np.uint8, offset=24)
    cut = -(-length // 8)
    ends = np.flatnonzero(np.unpackbits(bits[:cut], count=length))
    gaps = (np.diff(ends, prepend=-1) - 1) << low
    rest = np.unpackbits(bits[cut:], count=count * low).reshape(count, low).astype(np.int64)
    return np.cumsum(gaps + (rest << np.arange(low)).sum(1) + 1) - 1


def owner_bits(spark: SparkSession) -> int:
    """Enough owners to occupy all shuffle partitions."""
    return min(20, max(4, int(spark.conf.get("spark.sql.shuffle.partitions")).bit_length()))


def messages(part: int, values: np.ndarray, repeated: np.ndarray, bits: int,
             owners: int) -> pa.RecordBatch:
    """What one partition sends: its distinct sorted ``values`` below
    ``2**bits``, and which of them it holds more than once itself."""
    cuts = np.searchsorted(values, np.arange((1 << owners) + 1, dtype=np.int64) << (bits - owners))
    own = [i for i in range(1 << owners) if cuts[i] < cuts[i + 1]]
    return pa.record_batch(
        [pa.array([part] * len(own), pa.int32()), pa.array(own, pa.int32()),
         pa.array([golomb_encode(values[cuts[i]:cuts[i + 1]]) for i in own], pa.binary()),
         pa.array([np.packbits(repeated[cuts[i]:cuts[i + 1]]).tobytes() for i in own], pa.binary())],
        names=["part", "owner", "sent", "repeated"])


def repeated_values(sent: DataFrame, parts: int, bits: int, owners: int,
                    filter_bits: int = FILTER_BITS) -> list[np.ndarray]:
    """For each part, a packed bitmap over the first ``filter_bits`` bits of a
    value: set where some value was met more than once."""
    width = 1 << (filter_bits - owners)

    def merge(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        values, twice = [], []
        for data, own in zip(table["sent"].to_pylist(), table["repeated"].to_pylist()):
            values.append(golomb_decode(data))
            twice.append(values[-1][np.unpackbits(np.frombuffer(own, np.uint8),
                                                  count=len(values[-1])).astype(bool)])
        merged = np.sort(np.concatenate(values))
        twice.append(merged[1:][merged[1:] == merged[:-1]])
        found = np.zeros(width, np.uint8)
        found[(np.concatenate(twice) >> (bits - filter_bits)) - key[1].as_py() * width] = 1
        return pa.table({"part": [key[0].as_py()], "owner": [key[1].as_py()],
                         "found": [np.packbits(found).tobytes()]},
                        schema=pa.schema([("part", pa.int32()), ("owner", pa.int32()),
                                          ("found", pa.binary())]))

    out = [np.zeros(1 << (filter_bits - 3), np.uint8) for _ in range(parts)]
    merged = sent.groupBy("part", "owner").applyInArrow(merge, "part int, owner int, found binary")
    with small_batches(sent.sparkSession):
        rows = merged.collect()  # 2**filter_bits bits for each part in all
    for row in rows:
        out[row.part][row.owner * width // 8:(row.owner + 1) * width // 8] = np.frombuffer(row.found, np.uint8)
    return out


def marked(bitmap: np.ndarray, values: np.ndarray, bits: int,
           filter_bits: int = FILTER_BITS) -> np.ndarray:
    """Whether the bitmap is set for each of ``values``: certainly true for
    values met more than once, seldom for others."""
    at = values >> (bits - filter_bits)
    return (bitmap[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
