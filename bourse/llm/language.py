"""Language of a text by multinomial logistic regression on TF-IDF weighted
character n-grams.

The model is fitted by follow-the-regularised-leader with an elastic-net
penalty, which keeps most weights at zero, and its probabilities are then
calibrated by one temperature on rows that the fit has not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bourse.llm.words import slices, sums, words

#: Documents of each language that a model is fitted on, at most.
SAMPLE_ROWS = 500
BUCKETS = 1 << 18
SCALE = 30.0

UNDETERMINED = "und"


class Model(NamedTuple):
    """``weights`` (n-gram bucket, language) already hold the n-grams' inverse
    document frequencies and the temperature."""
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray


def ngrams(distinct: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For n from 1 to 3: the bucket of each character n-gram of the words,
    edges included, and the index of its word."""
    text = f" {' '.join(distinct.to_pylist())} ".lower()
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    space = points == 32
    word = np.cumsum(space) - 1
    mixed = np.zeros(len(points), np.uint64)
    for n in (1, 2, 3):
        mixed = mixed[:len(points) - n + 1] * np.uint64(0x9E3779B97F4A7C15) + points[n - 1:] + np.uint64(n)
        inside = ~space[:len(mixed)] if n == 1 else ~space[1:len(mixed) + 1]
        if n == 2:  # a letter and the edge after it count too
            inside = inside | ~space[:len(mixed)]
        bucket = (mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(46)
        yield bucket[inside].astype(np.int64), word[:len(mixed)][inside]


def _bags(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets and relative frequencies of each text's n-grams."""
    out = []
    for text in texts:
        codes, _, distinct = words(pa.array([text.as_py() or ""], pa.large_string()))
        counts = np.bincount(codes, minlength=len(distinct))
        found = list(ngrams(distinct))
        total = np.bincount(np.concatenate([b for b, _ in found]),
                            np.concatenate([counts[w] for _, w in found]) if len(distinct) else None,
                            BUCKETS)
        own = np.flatnonzero(total)
        out.append((own, SCALE * total[own] / max(total.sum(), 1)))
    return out


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit(bags: list[tuple[np.ndarray, np.ndarray]], languages: list[str], passes: int = 2,
        alpha: float = 0.5, l1: float = 0.02, l2: float = 0.01) -> Model:
    """Fit on four fifths of the texts' n-gram ``bags``, calibrate on the others."""
    names = sorted(set(languages))
    if not names:
        return Model([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    y = np.array([names.index(x) for x in languages])
    documents = np.bincount(np.concatenate([b for b, _ in bags]), minlength=BUCKETS)
    idf = np.log((1 + len(bags)) / (1 + documents)) + 1
    rows = np.random.default_rng(0).permutation(len(bags))
    held, rows = rows[:len(rows) // 5], rows[len(rows) // 5:]
    # The last row of each table belongs to the bias.
    z, n = np.zeros((BUCKETS + 1, len(names))), np.zeros((BUCKETS + 1, len(names)))

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -pull / ((1 + np.sqrt(n[at])) / alpha + l2)

    def entry(i: int) -> tuple[np.ndarray, np.ndarray]:
        own, tf = bags[i]
        return np.append(own, BUCKETS), np.append(tf * idf[own], 1.0)

    for _ in range(passes):
        for i in rows:
            at, x = entry(i)
            w = weights(at)
            p = _softmax(x @ w)
            p[y[i]] -= 1
            g = x[:, None] * p
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    w = weights(np.arange(BUCKETS + 1))
    temperature = 1.0
    if len(held):
        logits = np.stack([x @ w[at] for at, x in map(entry, held)])
        loss = {t: -np.log(_softmax(logits / t)[np.arange(len(held)), y[held]] + 1e-12).mean()
                for t in np.geomspace(0.1, 10, 61)}
        temperature = min(loss, key=loss.get)
    return Model(names, (w[:-1] * idf[:, None] * SCALE / temperature).astype(np.float32),
                 w[-1] / temperature)


def pick_documents(known: DataFrame, rows: int) -> DataFrame:
    """``doc_id`` and ``lang`` of ``rows`` documents of each language, or all if
    there are fewer: those with the smallest hashes of their ids.

    A language may hold a third of all documents, so only ids below a bound that
    somewhat more than ``rows`` are expected to pass are put in order.
    """
    # One row for each language.
    counts = F.broadcast(known.groupBy("lang").count())
    place = F.xxhash64("doc_id") / float(1 << 64) + 0.5
    few = known.select("doc_id", "lang").join(counts, "lang").where(
        place * F.col("count") <= rows + 10 * rows ** 0.5 + 100)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    return few.withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= rows).select("doc_id", "lang").distinct()


def fit_on_documents(docs: DataFrame, learn: Column, rows: int = SAMPLE_ROWS) -> Model:
    """Fit on documents with a language for which ``learn`` (over ``doc_id``)
    holds; at most ``rows`` of each language, picked by a hash of their id.
    The texts stay with the tasks; n-gram frequencies, at most ``BUCKETS`` for a
    document, go to the driver."""
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & learn)

    @F.arrow_udf("struct<own: array<int>, share: array<double>>")
    def count(texts: pa.Array) -> pa.Array:
        own, share = zip(*_bags(texts)) if len(texts) else ((), ())
        return pa.StructArray.from_arrays([pa.array([x.astype(np.int32) for x in own], pa.list_(pa.int32())),
                                           pa.array(share, pa.list_(pa.float64()))], names=["own", "share"])

    # Rows of the sample: the limit times the number of languages.
    found = (known.select("doc_id", "lang", "text").join(F.broadcast(pick_documents(known, rows)), ["doc_id", "lang"])
             .groupBy("doc_id", "lang").agg(F.max("text").alias("text"))
             .select(count("text").alias("bag"), "lang").toArrow())
    bags = [(b["own"].values.to_numpy().astype(np.int64), b["share"].values.to_numpy())
            for chunk in found["bag"].chunks for b in chunk]
    return fit(bags, found["lang"].to_pylist())


def predict_languages(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``lang_pred`` and its probability ``score`` per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A text
    that is NULL or has no letter gets ``und`` and 0, as does every text if
    the model has learned no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, weights, bias = shared.value
        labels = pa.array([*languages, UNDETERMINED], pa.string())
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                codes, rows, distinct = words(texts)
                own = np.zeros((len(distinct), len(languages) + 1))
                for bucket, word in ngrams(distinct):
                    for k in range(len(languages)):
                        own[:, k] += np.bincount(word, weights[bucket, k], len(distinct))
                    own[:, -1] += np.bincount(word, minlength=len(distinct))
                total = sums(own[codes], rows)
                letter = pc.match_substring_regex(distinct, r"\p{L}").to_numpy(zero_copy_only=False)
                known = (sums(letter[codes].astype(np.int64), rows) > 0) & bool(languages)
                best, score = np.full(len(texts), len(languages)), np.zeros(len(texts))
                if known.any():
                    p = _softmax(total[known, :-1] / total[known, -1:] + bias)
                    best[known], score[known] = p.argmax(1), p.max(1)
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(texts)), labels.take(pa.array(best)),
                     pa.array(score)], names=["doc_id", "lang_pred", "score"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
