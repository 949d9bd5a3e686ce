"""Mixing sources to target weights, counted in words.

Every source gets a budget of words.  A source that is smaller than its budget
is taken whole as often as it fits, and what is left of the budget is drawn
from its documents without replacement: each document gets the key
``-ln(u) / quality`` for a random ``u`` of its own, and the documents with the
smallest keys are taken until the budget is spent (the sampling of Efraimidis
and Spirakis).  The last one taken gives only its first words, so a source
meets its budget exactly.

Keys come from the document itself, so a run can be repeated.  A source is
ordered over many tasks, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.staging import staged
from bourse.operators.grouped import offsets_within_groups

#: No document is taken more often.
EPOCHS = 3
#: Weights of the sources in order of their names, repeated.
WEIGHTS = (1, 2, 3)

WORD = r"[^\x20\x09-\x0D]+"


def text_quality(size: Column) -> Column:
    """Chance of a text to be drawn: 1 without symbols, less with each per word."""
    symbols = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit("[#*$%&|<>]"))
    return 1 / (1 + 10 * symbols / F.greatest(size, F.lit(1)))


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``sources`` with ``number``, their place by ``source`` (code points, NULL
    last), and ``weight``, the weights in turn."""
    placed = offsets_within_groups(sources, [], [F.col("source").asc_nulls_last()], name="number")
    turn = (F.col("number") % len(weights)).cast("int")
    return placed.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))


def targets(sources: DataFrame, epochs: int = EPOCHS) -> DataFrame:
    """``sources`` (``source_size`` and ``weight``) with ``target``.

    The sources share the sum of their sizes by weight.  No target exceeds
    ``epochs`` times its source; what lies above is shared again by weight
    among the others, until no target is above.
    """
    cap = (F.col("source_size") * epochs).cast("double")
    share = -1.0
    while True:
        full = cap <= share * F.col("weight")
        row = sources.agg(F.sum("source_size").alias("words"), F.sum(F.when(full, cap)).alias("spent"),
                          F.sum(F.when(~full, F.col("weight"))).alias("weights")).first()
        new = ((row.words or 0) - (row.spent or 0)) / row.weights if row.weights else share
        if new <= share:
            return sources.withColumn("target", F.least(cap, F.lit(max(new, share)) * F.col("weight")))
        share = new


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, epochs: int = EPOCHS,
                quality: Column | None = None, seed: int = 0) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` per row of
    ``docs``: its words, those of its source, the words that the mix wants from
    the source, and those that it takes from the document, repeats counted.

    ``docs`` needs ``doc_id``, ``source`` and ``text``; other columns are ignored
    unless ``quality``, a positive number per document, uses them.  A NULL text
    has no words, a NULL source is a source like any other, and a repeated row
    is a document of its own.  ``taken`` sums up to the rounded target.
    """
    size = F.regexp_count(F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(WORD)).cast("long")
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) + 1) / float(1 << 53)
    rows = staged(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        size.alias("size"), (-F.ln(draw) / (text_quality(size) if quality is None else quality)).alias("key")), "mix")
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    # Stored, so that Spark knows their size when it picks the join.
    sources = staged(targets(staged(cycled_weights(sources, weights), "mix"), epochs), "mix").withColumnRenamed(
        "source", "name")
    known = rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("source", "name", "weight")
    placed = offsets_within_groups(known, ["number"], [F.col("key"), F.col("doc_id")], F.col("size"), "before")
    budget = F.round("target").cast("long")
    whole = F.coalesce(F.try_divide(budget, F.col("source_size")).cast("long"), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), budget - whole * F.col("source_size") - F.col("before")))
    return placed.select("doc_id", "size", "source_size", "target",
                         (whole * F.col("size") + part).cast("long").alias("taken"))
