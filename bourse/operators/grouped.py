"""Order-dependent operators per group that never hold a whole group in one task.

A window partitioned by a group key places the group in one task; one hot
group (a sector holding a third of all stocks) then bounds the job.  Here
rows are range-partitioned on (group, order) instead, so a large group
spans many partitions.  Running sums inside each partition plus per-group
partition totals (one small row per group and partition) give every row
its exact offset within its group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.session import new_output_dir
from bourse.sources.sinks import write_and_read


def offsets_within_groups(df: DataFrame, keys: list[str], order: list[Column],
                          weight: Column | None = None, name: str = "offset",
                          total: str | None = None) -> DataFrame:
    """Adds ``name``: the sum of ``weight`` (1 by default) over the rows of
    the same group that come before this row in ``order``.

    ``order`` must make rows unique within a group.  With ``total`` set,
    that column carries the group's total weight.

    The range-partitioned rows are written once and read back: rows and
    totals must agree on the partitions, and planning the partitioning
    twice could place its boundaries differently.
    """
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    ranged = (df.repartitionByRange(*[F.col(k) for k in keys], *order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_w", w))
    ranged = write_and_read(df.sparkSession, ranged, new_output_dir(df.sparkSession, "ranged"))
    local = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranged = ranged.withColumn("_local", F.sum("_w").over(local) - F.col("_w"))
    # One row per group and partition it spans.
    totals = ranged.groupBy(*keys, "_part").agg(F.sum("_w").alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offsets = totals.select(*keys, "_part",
                            (F.sum("_n").over(earlier) - F.col("_n")).alias("_offset"),
                            F.sum("_n").over(Window.partitionBy(*keys)).alias("_total"))
    # One row per group and partition.  Without group keys that is one row
    # per partition, a proven bound, so it is broadcast.
    if not keys:
        offsets = F.broadcast(offsets)
    out = (ranged.join(offsets, keys + ["_part"])
           .withColumn(name, F.col("_offset") + F.col("_local")))
    if total:
        out = out.withColumn(total, F.col("_total"))
    return out.drop("_part", "_w", "_local", "_offset", "_total")


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                    position: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` (unique within the
    group), with their 1-based position."""
    # Each task keeps its own first k rows of a group before the shuffle, so a
    # large group sends a few rows per task.
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(position, place).where(F.col(position) <= k)


def dense_value_ranks(df: DataFrame, keys: list[str], value: str, rank: str = "rank",
                      members: str = "members") -> DataFrame:
    """Per row: 1 + the number of rows of its group with a strictly greater
    ``value`` (equal values share a rank; NULL values get a NULL rank), and
    the group's row count.

    Ranks come from the distinct values of each group with their counts;
    the rows then join back on (group, value), a key that spreads even a
    hot group over many tasks.
    """
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count")))
    ranked = offsets_within_groups(counted, keys, [F.col(value).desc()],
                                   weight=F.col("_count"), name="_greater")
    ranks = ranked.select(*keys, value, (F.col("_greater") + 1).cast("int").alias(rank))
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(members))
    return (df.join(ranks, keys + [value], "left")
            .join(sizes, keys, "left"))


def exact_median(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """Per group, the middle non-NULL ``value`` (mean of the two middle ones
    for an even count), found by position rather than by collecting the
    group's values.

    Each distinct value of a group covers the sorted positions
    [before, before + count); the one or two values covering the middle
    positions are averaged.
    """
    counted = (df.where(F.col(value).isNotNull())
               .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_count")))
    placed = offsets_within_groups(counted, keys, [F.col(value)], weight=F.col("_count"),
                                   name="_before", total="_n")
    lower = F.floor((F.col("_n") - 1) / 2)
    upper = F.floor(F.col("_n") / 2)
    end = F.col("_before") + F.col("_count")
    covers_lower = (F.col("_before") <= lower) & (lower < end)
    covers_upper = (F.col("_before") <= upper) & (upper < end)
    middle = placed.where(covers_lower | covers_upper).select(
        *keys, value, covers_lower.cast("int").alias("_lo"), covers_upper.cast("int").alias("_hi"))
    picked = F.sum(F.col(value) * (F.col("_lo") + F.col("_hi"))) / F.lit(2.0)
    return middle.groupBy(*keys).agg(picked.alias(name))
