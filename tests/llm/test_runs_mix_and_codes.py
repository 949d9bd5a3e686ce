"""Periodic runs, mixing and vector codes against plain Python."""

import math
import re
from collections import defaultdict
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from bourse.llm import mixing, periodic_runs, vector_codes
from tests.llm.conftest import TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(text):
    """Every run, found by comparing the words at each distance; a stretch
    inside one of a shorter period is that one's."""
    found = []
    for period in range(1, len(text) // 4 + 1):
        start = 0
        while start + period < len(text):
            end = start
            while end + period < len(text) and text[end] == text[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period) and not any(
                    s <= start and start + length <= s + n for s, n, _ in found):
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


@st.composite
def periodic_words(draw):
    parts = draw(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=6), st.integers(1, 7)), max_size=4))
    return [w for part, times in parts for w in part * times]


@settings(max_examples=400, deadline=None)
@given(st.lists(periodic_words(), min_size=1, max_size=3))
def test_runs_equal_a_comparison_at_each_distance(texts):
    codes = np.array([w for t in texts for w in t], np.int64)
    rows = np.cumsum([0, *map(len, texts)])
    found = [[] for _ in texts]
    for start, end in periodic_runs.stretches(codes, rows).tolist():
        row = int(np.searchsorted(rows, start, "right")) - 1
        found[row] += [(start + s - int(rows[row]), n, p) for s, n, p in periodic_runs.word_runs(codes[start:end].tolist())]
    assert [sorted(f) for f in found] == [plain_runs(t) for t in texts]
    assert [periodic_runs.word_runs(t) for t in texts] == [plain_runs(t) for t in texts]


def test_a_text_keeps_one_period_of_each_run(spark):
    docs = spark.createDataFrame([(1, "so la la la la la la so"), (2, "x " + "a b\tc  " * 5 + "a d"), (3, "a a a a a")],
                                 "doc_id long, text string")
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.text) for r in periodic_runs.find_runs(docs).collect()}
    assert got == {1: (8, [(1, 6, 1)], "so la so"), 2: (18, [(1, 16, 3)], "x a b c d"), 3: (5, [], "a a a a a")}


def test_runs_of_odd_documents(odd_docs, no_docs):
    got = periodic_runs.find_runs(odd_docs).collect()
    assert len(got) == len(TEXTS)
    texts = sorted(((i or 0, WORD.findall(t or "")) for i, t in TEXTS), key=str)
    found = sorted(((r.doc_id or 0, r) for r in got), key=lambda x: str((x[0], x[1].text.split())))
    assert sorted((i, len(w)) for i, w in texts) == sorted((i, r.n_words) for i, r in found)
    assert [tuple(x) for x in next(r for i, r in found if i == 11).runs] == [(5, 45, 5)]
    assert all(r.text == " ".join(w) for i, r in found for j, w in texts if i == j and i not in (0, 11))
    assert periodic_runs.find_runs(no_docs).count() == 0


def plain_targets(sizes, weights, epochs=3):
    target, open_ = {}, set(sizes)
    while True:
        left, total = sum(sizes.values()) - sum(target.values()), sum(weights[s] for s in open_)
        over = [s for s in open_ if Fraction(left * weights[s], total) > epochs * sizes[s]]
        if not over:
            return target | {s: Fraction(left * weights[s], total) for s in open_}
        for s in over:
            target[s] = epochs * sizes[s]
            open_.discard(s)


def check_mix(rows, docs):
    sizes = defaultdict(int)
    for _, source, text in docs:
        sizes[source] += len(WORD.findall(text or ""))
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    want = plain_targets(sizes, {s: 1 + i % 3 for i, s in enumerate(names)})
    taken = defaultdict(int)
    assert len(rows) == len(docs)
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        assert r.taken == 0 or r.size > 0
        taken[r.source_size, round(r.target, 6)] += r.taken
    groups = defaultdict(float)
    for s in names:
        groups[sizes[s], round(float(want[s]), 6)] += float(want[s])
    assert taken.keys() == groups.keys()
    assert all(abs(taken[k] - groups[k]) <= len(names) for k in groups)


def test_sources_meet_their_targets(spark):
    # Made-up sources: one with most words, some that their targets exceed.
    docs = [(i, f"s{i % 7}" if i % 3 else "big", "word " * (1 + i * 7 % 50)) for i in range(600)]
    docs += [(900 + i, "tiny", "a b c") for i in range(3)] + [(990, None, "x y"), (991, "none", ""), (992, "none", None)]
    frame = spark.createDataFrame(docs, "doc_id long, source string, text string")
    rows = mixing.mix_sources(frame).collect()
    check_mix(rows, docs)
    assert sorted(rows) == sorted(mixing.mix_sources(frame.repartition(5)).collect())
    assert sum(0 < r.taken % r.size for r in rows if r.size) <= 11


def test_better_documents_are_drawn_more_often(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "if(id < 2000, 'a', 'b') AS source", "'one two' AS text",
                                        "if(id % 2 = 0, 3.0D, 1.0D) AS worth")
    rows = mixing.mix_sources(docs, weights=(1, 3), quality=docs["worth"]).where("source_size = 4000 AND doc_id < 2000").collect()
    good, bad = (sum(r.taken for r in rows if r.doc_id % 2 == k) for k in (0, 1))
    assert good + bad == 2000 and good > 1.5 * bad


def test_mix_of_odd_documents(odd_docs, no_docs):
    docs = [(r.doc_id, r.source, r.text) for r in odd_docs.collect()]
    check_mix(mixing.mix_sources(odd_docs).collect(), docs)
    assert mixing.mix_sources(no_docs).count() == 0


def plain_codes(vectors, parts=4, entries=256, rounds=4):
    width = len(vectors[0]) // parts
    books = [[v[k * width:(k + 1) * width] for v in vectors[:entries]] for k in range(parts)]

    def nearest(v, k):
        own = v[k * width:(k + 1) * width]
        return min((sum((a - b) ** 2 for a, b in zip(own, e)), i) for i, e in enumerate(books[k]))

    for _ in range(rounds):
        groups = [defaultdict(list) for _ in range(parts)]
        for v in vectors:
            for k in range(parts):
                groups[k][nearest(v, k)[1]].append(v[k * width:(k + 1) * width])
        for k in range(parts):
            for i, own in groups[k].items():
                books[k][i] = [sum(c) // len(own) for c in zip(*own)]
    return [[nearest(v, k) for k in range(parts)] for v in vectors], books


def test_codes_equal_a_full_comparison_in_every_round(spark):
    random = np.random.default_rng(5)
    rows = [(i, [float(x) for x in random.integers(-3, 4, 8) / 4], "l", None) for i in range(300)]  # many ties
    rows += [(400, None, "l", 1), (401, [0.5] * 7 + [None], "l", 2), (402, [math.nan] * 8, None, 3), (403, [math.inf] * 8, None, 4),
             (404, [-0.1] * 8, None, 5), (404, [-0.1] * 8, None, 5)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, errors string, codes int")
    coded, books = vector_codes.compress_vectors(frame, entries=16)
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows if i < 400 or i == 404]
    want, plain = plain_codes([v for _, v in whole], entries=16)
    assert books.tolist() == plain
    got = sorted((r.doc.vec_id, list(zip(r.errors, r.codes))) for r in coded.collect())
    assert got == [(i, w) for (i, _), w in zip(whole, want)]


def test_codes_of_few_and_uneven_vectors(spark):
    kind = "vec_id long, embedding array<float>"
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([], kind))
    assert coded.count() == 0 and books.size == 0
    coded, books = vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0] * 5), (2, [2.0]), (3, [])], kind))
    assert books.shape == (4, 3, 2) and {r.doc.vec_id: r.errors for r in coded.collect()} == {i: [0] * 4 for i in (1, 2, 3)}


def test_large_components_are_exact():
    vectors = np.array([[1 << 27, 3], [-(1 << 27), 5]])
    codes, errors = vector_codes.assign(vectors, vectors[::-1] + 1, np.ones(2, bool), np.full(2, -1), np.zeros(2, np.int64))
    assert codes.tolist() == [1, 0] and errors.tolist() == [2, 2]
