"""Near-duplicate documents by SimHash fingerprints and ball hashing.

Two 64-bit fingerprints that differ in up to three bits meet in the middle:
some value lies within one flipped bit of the one and within two of the other.
So every fingerprint emits all its variants within half the radius, and
fingerprints that share a variant are linked.  Only fingerprints with an even
number of bits need to go two steps, and only to pairs of bits in the same
half of the word: of three differing bits, two always lie in one half.

A variant is never sent alone.  Its lowest bits name a bucket; a fingerprint
goes once to each bucket that one of its variants falls into, and the variants
themselves are made there.  Close fingerprints share buckets, so a large group of
them crowds a few.  The variants of crowded buckets are sent one by one: at most
2,081 fingerprints lie within two bits of one, so such a group is dealt to all
tasks and its cost grows with its size, not with its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.components import components, forest
from bourse.llm.staging import boxed, staged

#: Fingerprints that a bucket holds on average.
BUCKET_ROWS = 1 << 12
#: A bucket with more fingerprints is crowded.
CROWDED = 1 << 18
#: Variants that a task makes at once, before it drops those of other buckets.
BLOCK = 1 << 19
#: Variants near a bucket's fingerprints that one portion covers.
PORTION = 1 << 22

_ONE = np.uint64(1)
_BITS = _ONE << np.arange(64, dtype=np.uint64)
_PAIRS = np.array([_BITS[i] | _BITS[j] for half in (0, 32)
                   for i in range(half, half + 32) for j in range(i + 1, half + 32)], np.uint64)
_NEAR = np.concatenate([np.zeros(1, np.uint64), _BITS])


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of a text's word shingles (ASCII letters in lower case): a bit
    is set if it is set in more than half of the shingles' XXH64 values.  A
    text without words has the fingerprint 0."""
    words = text.lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(b" ".join(words), 42)
    total, count = np.zeros(64, np.int64), len(words) - shingle + 1
    for start in range(0, count, 1 << 16):
        block = words[start:start + (1 << 16) + shingle - 1]
        hashes = np.array([digest(b" ".join(s), 42)
                           for s in zip(*(block[k:] for k in range(shingle)))], "<u8")
        total += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(
            0, dtype=np.int64)
    return int(np.packbits(2 * total > count, bitorder="little").view("<u8")[0])


def fingerprints(shingle: int):
    """A column function: the fingerprint of each text as a signed long."""
    @F.arrow_udf("long")
    def simhash(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            found = np.fromiter((fingerprint((t.as_py() or "").encode(), shingle) for t in batch),
                                np.uint64, len(batch))
            yield pa.array(found.view(np.int64))
    return simhash


def linked(own: np.ndarray, bucket: int, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of indexes of ``own`` that link all fingerprints sharing a variant
    in ``bucket``; linked fingerprints differ in three bits at most."""
    mask = np.uint64((1 << bucket_bits) - 1)
    even = np.flatnonzero(np.bitwise_count(own) % 2 == 0)
    a, b = [], []
    # In a crowded bucket the variants are taken in several portions.
    portions = np.uint64(-(-len(own) * len(_NEAR) // PORTION))

    def variants(rows: np.ndarray, flips: np.ndarray, portion: int) -> tuple[np.ndarray, np.ndarray]:
        made = own[rows][:, None] ^ flips[None, :]
        here = (made & mask) == np.uint64(bucket)
        if portions > 1:
            here &= ((made * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)) % portions == np.uint64(portion)
        at, _ = np.nonzero(here)
        return made[here], rows[at]

    def blocks(rows: np.ndarray, flips: np.ndarray) -> Iterator[np.ndarray]:
        step = max(1, BLOCK // len(flips))
        return (rows[i:i + step] for i in range(0, len(rows), step))

    for portion in range(int(portions)):
        near = [variants(rows, _NEAR, portion) for rows in blocks(np.arange(len(own)), _NEAR)]
        value, owner = (np.concatenate(x) for x in zip(*near))
        order = np.argsort(value, kind="stable")
        value, owner = value[order], owner[order]
        first = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])[:len(value)])
        a.append(np.repeat(owner[first], np.diff(np.append(first, len(value)))))
        b.append(owner)
        value, owner = value[first], owner[first]
        for rows in blocks(even, _PAIRS) if len(value) else ():
            far, reached = variants(rows, _PAIRS, portion)
            at = np.minimum(np.searchsorted(value, far), len(value) - 1)
            met = value[at] == far
            a.append(owner[at[met]])
            b.append(reached[met])
    a, b = np.concatenate(a), np.concatenate(b)
    return a[a != b], b[a != b]


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Edges ``(a, b)`` between different ``fingerprint`` values, enough to
    connect all that are joined by steps of three bits or fewer."""
    count = distinct.count()
    bits = min(24, max(0, (count // BUCKET_ROWS).bit_length()))
    mask = (1 << bits) - 1
    near = sorted({int(f) & mask for f in _NEAR if int(f) & ~mask == 0} | {0})
    pairs = [int(f) for f in _PAIRS if int(f) & ~mask == 0]
    even = F.bit_count("fingerprint") % 2 == 0
    flips = F.when(even, F.lit(near + pairs)).otherwise(F.lit(near))
    sent = distinct.select("fingerprint", F.explode(flips).alias("flip")).select(
        "fingerprint", F.col("fingerprint").bitwiseAND(F.lit(mask)).bitwiseXOR(F.col("flip")).alias("bucket"))

    def meet(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        own = table["fingerprint"].to_numpy().view(np.uint64)
        root = forest(len(own), *linked(own, key[0].as_py(), bits))
        moved = np.flatnonzero(root != np.arange(len(own)))
        signed = own.view(np.int64)
        return pa.table({"a": signed[moved], "b": signed[root[moved]]})

    def links(rows: DataFrame) -> DataFrame:
        return rows.groupBy("bucket").applyInArrow(meet, "a long, b long")

    if count <= CROWDED:
        return links(sent)
    crowded = staged(sent.groupBy("bucket").count().where(F.col("count") > CROWDED).select("bucket"), "crowded_buckets")
    return links(sent.join(crowded, "bucket", "left_anti")).union(
        variant_links(sent.join(crowded, "bucket", "left_semi"), bits))


def variant_links(sent: DataFrame, bucket_bits: int) -> DataFrame:
    """The links of fingerprints in their buckets (``bucket``, ``fingerprint``), found
    by sending every variant to where its equals meet."""
    mask = np.uint64((1 << bucket_bits) - 1)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, own = (batch.column(i).to_numpy().view(np.uint64) for i in (0, 1))
            even = np.bitwise_count(own) % 2 == 0
            for flips, chosen in ((_NEAR, np.arange(len(own))), (_PAIRS, np.flatnonzero(even))):
                step = max(1, BLOCK // len(flips))
                for rows in (chosen[i:i + step] for i in range(0, len(chosen), step)):
                    made = own[rows][:, None] ^ flips[None, :]
                    here = (made & mask) == buckets[rows][:, None]
                    yield pa.record_batch(
                        [pa.array(made[here].view(np.int64)), pa.array(own[rows[np.nonzero(here)[0]]].view(np.int64)),
                         pa.array(np.full(int(here.sum()), flips is _NEAR))], names=["variant", "fingerprint", "near"])

    variants = sent.select("bucket", "fingerprint").mapInArrow(emit, "variant long, fingerprint long, near boolean")
    # Two fingerprints two steps from a variant may differ in four bits, so all
    # are linked to one that is a single step away.
    met = variants.groupBy("variant").agg(
        F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("b"), F.collect_set("fingerprint").alias("all"))
    return met.where("b IS NOT NULL").select(F.explode("all").alias("a"), "b").where("a <> b").distinct()


def cluster_fingerprints(rows: DataFrame) -> DataFrame:
    """Adds ``component`` to rows with ``fingerprint``: one value for all that
    are joined by steps of three differing bits or fewer."""
    distinct = staged(rows.select("fingerprint").distinct(), "fingerprints")
    found = components(fingerprint_links(distinct)).withColumnRenamed("node", "fingerprint")
    return rows.join(found, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``
    per row of ``docs``: the smallest ``doc_id`` reachable over fingerprints
    that differ in three bits at most.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  NULL and
    empty texts share the fingerprint 0.  Rows with a NULL id take part; a group
    of such rows alone has a NULL component.
    """
    rows = staged(docs.select(F.col("doc_id").cast("long"),
                              fingerprints(shingle)(F.col("text").cast("string")).alias("fingerprint")),
                  "fingerprinted")
    clustered = cluster_fingerprints(rows)
    least = clustered.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return clustered.join(least, "component").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """One row of each group of near duplicates, with all columns of ``docs``:
    that with the smallest ``doc_id``, any one of equals."""
    rows = staged(boxed(docs).select(
        "doc", F.monotonically_increasing_id().alias("row"), F.col("doc.doc_id").alias("doc_id"),
        fingerprints(shingle)("text").alias("fingerprint")), "fingerprinted")
    clustered = cluster_fingerprints(rows.select("row", "doc_id", "fingerprint"))
    kept = clustered.groupBy("component").agg(
        F.min_by("row", F.coalesce("doc_id", F.lit((1 << 63) - 1))).alias("row"))
    # Written first, so that a short list is known to be short and is broadcast.
    dropped = staged(clustered.select("row").join(kept.select("row"), "row", "left_anti"), "dropped")
    return rows.join(dropped, "row", "left_anti").select("doc.*")
