"""Toxic documents and the sentences that make them so.

Labels exist for documents only.  A document is taken as toxic if at least one
of its sentences is, so the sentence scores are combined by noisy-or,
``1 - prod(1 - p)``, and the sentence model is trained through that formula
from the document labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bourse.llm.words import chunks, slices, spread, sums

#: Labelled documents of each label that a model is fitted on, at most.
SAMPLE_ROWS = 2000
#: A word needs so many documents of the sample to get a weight.
MIN_DOCUMENTS = 4

_MARKS = "\"'`.,;:!?()[]{}<>*_-–—…«»“”‘’¡¿"


class Model(NamedTuple):
    """Log-odds of a sentence: ``bias`` plus the weights of its distinct words
    and of their distinct stems (see ``stem``)."""
    bias: float
    weights: dict[str, float]


def stem(word: str) -> str:
    """The first letters, which inflected and compound words share."""
    return word[:4] + "*"


def sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str], pa.Array]:
    """``(codes, starts, rows, words, distinct)``: sentence ``s`` has the chunks
    ``codes[starts[s]:starts[s + 1]]`` and text ``i`` the sentences from
    ``rows[i]`` to ``rows[i + 1]``.  ``words`` has each distinct chunk's word
    in lower case, without punctuation around it."""
    codes, offsets, distinct = chunks(texts)
    raw = distinct.to_pylist()
    ends = np.fromiter((c.rstrip("\"')]»”’")[-1:] in (".", "!", "?", "…") for c in raw), bool, len(raw))
    breaks = np.fromiter(("\n" in c for c in raw), bool, len(raw))
    first = np.zeros(len(codes) + 1, bool)
    first[1:] = ends[codes]
    first[:-1] |= breaks[codes]
    first[offsets] = True
    starts = np.flatnonzero(first)
    rows = np.searchsorted(starts, offsets)
    return codes, starts, rows, [c.strip().strip(_MARKS).lower() for c in raw], distinct


def fit(texts: list[str | None], toxic: list[int], steps: int = 80, rate: float = 0.3,
        l1: float = 1e-3) -> Model:
    """Fit the sentence model by proximal Adam on the documents' likelihood."""
    if not any(toxic):
        return Model(-30.0, {})
    codes, starts, rows, raw, _ = sentences(pa.array(texts, pa.string()).fill_null(""))
    names = {w: i for i, w in enumerate(dict.fromkeys([*raw, *map(stem, raw)]))}
    feature = np.concatenate([np.array([names[w] for w in raw])[codes],
                              np.array([names[stem(w)] for w in raw])[codes]])
    sentence = np.tile(np.repeat(np.arange(len(starts) - 1), np.diff(starts)), 2)
    document = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    seen = np.unique(document[sentence] * len(names) + feature) % len(names)
    common = np.bincount(seen, minlength=len(names)) >= MIN_DOCUMENTS
    common[[i for n, i in names.items() if n in ("", "*")]] = False
    kept = common[feature]
    pairs = np.unique(sentence[kept] * len(names) + feature[kept])
    sentence, feature = pairs // len(names), pairs % len(names)
    y = np.array(toxic) == 1
    # The penalty picks the words; their weights are then fitted without it.
    w = _descend(sentence, feature, document, y, len(names), steps, rate, l1)
    kept = w[feature] != 0
    w = _descend(sentence[kept], feature[kept], document, y, len(names), 2 * steps, rate, 0.0)
    return Model(float(w[-1]), {n: float(w[i]) for n, i in names.items() if w[i]})


def _descend(sentence: np.ndarray, feature: np.ndarray, document: np.ndarray, y: np.ndarray,
             size: int, steps: int, rate: float, l1: float) -> np.ndarray:
    """Weights of ``size`` words and the bias by proximal Adam."""
    w = np.zeros(size + 1)
    w[-1] = -8.0
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = w[-1] + np.bincount(sentence, w[feature], len(document))
        q = np.logaddexp(0, z)  # -log(1 - p)
        total = np.maximum(np.bincount(document, q, len(y)), 1e-9)
        slope = np.where(y, -1 / np.expm1(np.minimum(total, 500)), 1.0) / len(y)
        dz = slope[document] * np.exp(z - q)
        g = np.append(np.bincount(feature, dz[sentence], size), dz.sum())
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        scale = rate / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        w -= scale * mean / (1 - 0.9 ** step)
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - l1 * scale[:-1], 0)
    return w


def fit_on_labels(docs: DataFrame, labels: DataFrame, learn: Column,
                  rows: int = SAMPLE_ROWS) -> Model:
    """Fit on labelled documents for which ``learn`` (over ``doc_id``) holds.

    At most ``rows`` documents of each label are used, picked by a hash of
    their id.  An id labelled twice counts as toxic if one label says so.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & learn)
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    order = F.xxhash64("doc_id")
    sample = (known.where("toxic = 1").orderBy(order, "doc_id").limit(rows)
              .union(known.where("toxic = 0").orderBy(order, "doc_id").limit(rows)))
    # The sample's row limit bounds what is broadcast.
    found = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .groupBy("doc_id").agg(F.max("text").alias("text"), F.max("toxic").alias("toxic"))
             .select("text", "toxic").toArrow())
    return fit(found["text"].to_pylist(), found["toxic"].to_pylist())


def score_documents(docs: DataFrame, fitted: Model, located: float = 0.5) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``offending``, the sentences whose own
    score reaches ``located``, per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A NULL
    or empty text scores as one empty sentence at most.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names, weights = {n: i for i, n in enumerate(model.weights)}, np.array([*model.weights.values(), 0.0])
        for batch in batches:
            at = 0
            for texts in slices(batch.column(1)):
                codes, starts, rows, raw, distinct = sentences(texts)
                sentence = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
                pairs = []
                for form in (raw, map(stem, raw)):
                    feature = np.fromiter((names.get(w, -1) for w in form), np.int64, len(raw))[codes]
                    pairs.append((sentence * len(weights) + feature)[feature >= 0])
                # As in fitting, a repeated word counts once in a sentence.
                pairs = np.unique(np.concatenate(pairs))
                z = np.bincount(pairs // len(weights), weights[pairs % len(weights)], len(starts) - 1)
                q = np.logaddexp(0, model.bias + z)
                scores = -np.expm1(-sums(q, rows))
                bad: list[list[str]] = [[] for _ in range(len(texts))]
                for s in np.flatnonzero(-np.expm1(-q) >= located).tolist():
                    data, _ = spread(distinct, codes[starts[s]:starts[s + 1]])
                    row = int(np.searchsorted(rows, s, "right")) - 1
                    bad[row].append(data.tobytes().decode().strip())
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(texts)), pa.array(np.clip(scores, 0, 1)),
                     pa.array(bad, pa.list_(pa.string()))], names=["doc_id", "score", "offending"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        score, "doc_id long, score double, offending array<string>")
