"""Groups of things that are linked to each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.session import new_output_dir
from bourse.sources.sinks import write_and_read


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, group)`` for each end of ``links(a, b)``; ``group`` is the smallest
    node that can be reached.

    Every node starts as its own group.  In each round it takes the smallest
    group among its neighbours, then that group's own group, so paths are
    halved and few rounds are needed.  Each round is written before the next one
    reads it.
    """
    spark = links.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return write_and_read(spark, df, new_output_dir(spark, "linked_groups"))

    both = stored(links.select("a", "b").union(links.select("b", "a")).toDF("node", "other").distinct())
    groups = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("group"))
    while True:
        groups = stored(groups)
        offered = (both.join(groups.toDF("other", "group"), "other").select("node", "group")
                   .union(groups).groupBy("node").agg(F.min("group").alias("via")))
        further = groups.toDF("via", "group")
        new = stored(offered.join(further, "via").select("node", "group"))
        changed = new.join(groups.toDF("node", "before"), "node").where("group <> before")
        if changed.isEmpty():
            return new
        groups = new
