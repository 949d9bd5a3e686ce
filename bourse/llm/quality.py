"""Quality rules whose thresholds follow the data.

Two rules are fixed: a document needs ten words, and at most a fifth of them
may lie in repeated five-word runs.  All others compare a document with the
documents of its own language and source: the limit of a measure is set from
quantiles that a mergeable sketch keeps per language and source, and is never
above the limit of the language or of all documents.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.staging import boxed, staged

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
RUN = 5

#: Measures with adaptive limits, and for each the smallest distance between
#: median and limit: closer values are not told apart.
MEASURES = {
    "symbol_share": 0.05,
    "repeated_line_share": 0.4,
    "mean_word_chars": 4.0,
}
#: Measures that are only compared within a language: scripts without spaces
#: have very long words.
OF_LANGUAGE = {"mean_word_chars"}
#: The limit lies above the median by so many times the distance from the
#: median to the upper quantile.
UPPER, REACH = 0.75, 6.0

SPACE = r" \t\n\x0B\f\r"


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the struct ``m``: word, symbol and repetition counts of the
    column ``text``, of which NULL counts as empty."""
    own = docs.columns
    words = F.split(F.regexp_replace("_text", f"^[{SPACE}]+|[{SPACE}]+$", ""), f"[{SPACE}]+")
    df = (docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
          .withColumn("_words", F.filter(words, lambda w: w != ""))
          .withColumn("_lines", F.filter(F.split("_text", "\n"), lambda x: x.rlike(f"[^{SPACE}]"))))
    run = F.transform("_words", lambda w, i: F.xxhash64(
        w, *[F.get(F.col("_words"), i + k) for k in range(1, RUN)]))
    df = df.select(
        *own, "_words", F.size("_words").alias("_n"), F.length(F.array_join("_words", "")).alias("_chars"),
        F.regexp_count("_text", F.lit("[#*$%&|<>]")).alias("_symbols"), F.size("_lines").alias("_all_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("_dup_lines"))
    df = df.withColumn("_runs", F.slice(run, F.lit(1), F.greatest(F.col("_n") - RUN + 1, F.lit(0)))).drop("_words")
    # Only texts with a repeated run need to know where their runs start.
    placed = F.when(F.size(F.array_distinct("_runs")) < F.size("_runs"),
                    F.sort_array(F.transform("_runs", lambda r, i: F.struct(r.alias("r"), i.alias("i")))))
    df = df.withColumn("_placed", placed).drop("_runs")

    def same(k: Column) -> Column:
        return F.coalesce(F.get(F.col("_placed"), k)["r"], F.lit(None).cast("long"))

    starts = F.sort_array(F.transform(
        F.filter("_placed", lambda p, k: F.coalesce(p["r"] == F.get("_placed", k + 1)["r"], F.lit(False))
                 | ((k > 0) & F.coalesce(p["r"] == same(F.greatest(k - 1, F.lit(0))), F.lit(False)))),
        lambda p: p["i"]))
    df = df.withColumn("_starts", starts).drop("_placed")
    steps = F.transform("_starts", lambda s, k: F.least(
        F.lit(RUN), F.coalesce(F.get("_starts", k + 1) - s, F.lit(RUN))))
    covered = F.coalesce(F.aggregate(steps, F.lit(0), lambda total, s: total + s), F.lit(0))
    return df.select(*own, F.struct(
        F.col("_n").cast("long").alias("n_words"), F.col("_chars").cast("long").alias("word_chars"),
        F.col("_symbols").cast("long").alias("n_symbols"), F.col("_dup_lines").cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"), F.col("_all_lines").cast("long").alias("n_lines")).alias("m"))


def base_failed() -> Column:
    """The fixed rules over the struct ``m``."""
    return ((F.col("m.n_words") < MIN_WORDS)
            | (100 * F.col("m.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("m.n_words")))


def _measures() -> dict[str, Column]:
    return {"symbol_share": F.col("m.n_symbols") / F.greatest("m.word_chars", F.lit(1)),
            "repeated_line_share": F.col("m.n_dup_lines") / F.greatest("m.n_lines", F.lit(1)),
            "mean_word_chars": F.col("m.word_chars") / F.greatest("m.n_words", F.lit(1))}


def limits(measured: DataFrame) -> DataFrame:
    """Per ``lang`` and ``source``: the greatest value of each measure that
    passes, the lowest of the limits of the group, of its language and of all
    documents (but for measures ``OF_LANGUAGE``).  So neither a source full of junk nor a group of few documents
    sets its own limit.  Sketches are built per partition and merged, so a
    source that holds most rows costs no more than the others."""
    values = _measures()
    # One row per language and source; the wider sketches are merged from them.
    sketches = staged(measured.where(~base_failed()).groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(values[name]).alias(name) for name in MEASURES]), "quality_sketches")

    def bounds(of: DataFrame, prefix: str) -> list[Column]:
        out = []
        for name, least in MEASURES.items():
            middle, upper = (F.kll_sketch_get_quantile_double(of[name], F.lit(q)) for q in (0.5, UPPER))
            out.append((middle + F.greatest(REACH * (upper - middle), F.lit(least))).alias(prefix + name))
        return out

    merged = [F.kll_merge_agg_double(name).alias(name) for name in MEASURES]
    by_lang, overall = sketches.groupBy("lang").agg(*merged), sketches.agg(*merged)
    own = sketches.select("lang", "source", *bounds(sketches, "own_"))
    by_lang = by_lang.select(F.col("lang").alias("_lang"), *bounds(by_lang, "lang_"))
    return (own.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang")))
            .crossJoin(F.broadcast(overall.select(*bounds(overall, "all_"))))
            .select("lang", "source", *[
                F.least(f"own_{n}", f"lang_{n}", *[f"all_{n}"] * (n not in OF_LANGUAGE)).alias(n) for n in MEASURES]))


def judge(measured: DataFrame, bounds: DataFrame) -> DataFrame:
    """``measured`` (``lang``, ``source`` and ``m``) with ``base_failed`` and
    ``kept`` by the ``limits`` in ``bounds``.  A NULL language or source is a
    group like any other."""
    bounds = bounds.toDF("_lang", "_source", *[f"_{n}" for n in MEASURES])
    passes = ~base_failed()
    for name, value in _measures().items():
        passes &= value <= F.coalesce(F.col(f"_{name}"), F.lit(float("inf")))
    return (measured.join(bounds, F.col("lang").eqNullSafe(F.col("_lang"))
                          & F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(*measured.columns, base_failed().alias("base_failed"), passes.alias("kept")))


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """The counts, ``base_failed`` and ``kept`` per row of ``docs``.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns
    are ignored.  A NULL or empty text has no words and fails.
    """
    measured = staged(measure(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
        "lang", "source")).drop("text"), "quality")
    return judge(measured, limits(measured)).select("doc_id", "m.*", "base_failed", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows that pass, with all columns of ``docs``."""
    measured = staged(measure(boxed(docs)).select("doc", "doc.lang", "doc.source", "m"), "quality")
    return judge(measured, limits(measured)).where("kept").select("doc.*")
