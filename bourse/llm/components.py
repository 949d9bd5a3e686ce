"""Connected components of a graph held as a table of edges.

Edges are rewired in rounds towards the smallest node of their
neighbourhood until every component is a star around its smallest node.
A round only groups and joins edges, so its cost follows their number, not
the size or the diameter of a component.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.staging import staged


def forest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes ``0..size-1`` and the edges ``a``-``b``: the smallest node
    of each node's component."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        if np.array_equal(root, before):
            return root


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """One round: larger neighbours, then smaller ones, are linked to the
    smallest node around."""
    both = edges.union(edges.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    large = (both.where("b > a").join(least, "a")
             .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
    least = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(least, "a")
    return (small.where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least.select("a", F.col("low").alias("b"))).distinct())


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)`` that is not the
    smallest of its component; ``component`` is that smallest node."""
    edges = staged(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        edges = staged(_towards_smallest(edges), "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.toDF("node", "component")
        state = seen
