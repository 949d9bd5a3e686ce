"""Runs of words that repeat with a period, such as ``a b a b a b a b``.

A suffix automaton of a text groups its word sequences by the places where
they end; the automaton's links form a tree in which a prefix has all its
endings as ancestors.  Appending word after word recolours the path from a
prefix to the root with the place just reached.  A link-cut tree keeps every
path of one colour as one segment, so the old colours met on the way tell
where the endings occurred last.  An ending that occurred ``period`` words
earlier and is at least that long is a square; its full length is the run's.

Most text cannot hold a run of four periods.  Three neighbouring words of such
a run occur three times in it at least, so the texts are first cut where they
don't, and only what is left goes through the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.words import slices, words

#: A run has at least so many periods and so many words.
PERIODS, LEAST = 4, 6

_MIX = np.uint64(0x9E3779B97F4A7C15)

RUNS = "array<struct<start: long, length: long, period: long>>"


def suffix_links(text: list[int]) -> tuple[list[int], list[int], list[int]]:
    """The automaton's links and longest lengths by state, and the state of
    each prefix.  State 0 is the empty sequence, with the link -1."""
    links, longest, steps, prefixes = [-1], [0], [{}], []
    last = 0
    for word in text:
        state = len(links)
        longest.append(longest[last] + 1)
        links.append(0)
        steps.append({})
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = links[at]
        if at >= 0:
            target = steps[at][word]
            if longest[target] == longest[at] + 1:
                links[state] = target
            else:
                copy = len(links)
                longest.append(longest[at] + 1)
                links.append(links[target])
                steps.append(steps[target].copy())
                links[target] = links[state] = copy
                while at >= 0 and steps[at].get(word) == target:
                    steps[at][word] = copy
                    at = links[at]
        prefixes.append(state)
        last = state
    return links, longest, prefixes


def word_runs(text: list[int]) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of word numbers:
    a stretch with the smallest period ``period`` that is at least four periods
    and six words long and that no neighbouring word extends."""
    parent, longest, prefixes = suffix_links(text)
    # A segment of one colour is a splay tree ordered by depth; its root holds
    # the colour, and points to the state above the segment.
    upper, lower, colour = [-1] * len(parent), [-1] * len(parent), [-1] * len(parent)
    found = []
    for end, state in enumerate(prefixes):
        below, at = -1, state
        while at >= 0:
            # Bring the state to the root of its segment.
            over = parent[at]
            while over >= 0 and (upper[over] == at or lower[over] == at):
                above = parent[over]
                inner = above >= 0 and (upper[above] == over or lower[above] == over)
                if inner:
                    turns = (over, at) if (upper[above] == over) == (upper[over] == at) else (at, at)
                else:
                    turns = (at,)
                for x in turns:
                    y = parent[x]
                    z = parent[y]
                    if upper[y] == x:
                        child = upper[y] = lower[x]
                        lower[x] = y
                    else:
                        child = lower[y] = upper[x]
                        upper[x] = y
                    if child >= 0:
                        parent[child] = y
                    parent[y], parent[x] = x, z
                    if z >= 0 and upper[z] == y:
                        upper[z] = x
                    elif z >= 0 and lower[z] == y:
                        lower[z] = x
                    else:
                        colour[x] = colour[y]
                over = parent[at]
            before = colour[at]
            if before >= 0:
                period, length = end - before, longest[at]
                if (length >= (PERIODS - 1) * period and length + period >= LEAST
                        and (end + 1 == len(text) or text[end + 1] != text[end + 1 - period])):
                    found.append((before - length + 1, length + period, period))
            if lower[at] >= 0:
                colour[lower[at]] = before
            lower[at] = below
            below, at = at, parent[at]
        colour[below] = end
    return sorted(found, key=lambda run: (run[0], run[2]))


def stretches(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Bounds ``(start, end)`` of the word ranges that may hold runs.  Every run
    lies in one of them."""
    counts = np.diff(rows)
    row = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    codes = codes.astype(np.uint64)
    at = np.arange(max(len(codes) - 2, 0))
    at = at[row[at] == row[at + 2]]
    group = row[at]
    while True:
        # Equal hashes of other words only keep more text.
        key = codes[at]
        for more in (codes[at + 1], codes[at + 2], group):
            key = (key ^ (key >> np.uint64(32))) * _MIX + more
        _, which, times = np.unique(key, return_inverse=True, return_counts=True)
        kept = at[times[which] >= PERIODS - 1]
        new = np.flatnonzero(np.diff(kept, prepend=-2) > 1)
        sizes = np.diff(np.append(new, len(kept)))
        long = sizes + 2 >= LEAST
        if sizes[long].sum() == len(at):
            return np.stack([kept[new], kept[new] + sizes + 2], axis=1)
        group = np.repeat(np.arange(len(new), dtype=np.uint64), np.where(long, sizes, 0))
        at = kept[np.repeat(long, sizes)]


def find_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``text`` per row of ``docs``.

    ``runs`` holds every run's ``start`` (number of its first word, from 0),
    ``length`` and ``period`` in words, ordered by start, then period.  ``text``
    is what is left when each run keeps only its first period: the words that no
    run contains after its first ``period`` words, joined by one space.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A NULL or
    blank text has no words and no runs; repeated rows are answered once each.
    A text is never split: a task's memory grows with its longest text, by
    about half a kilobyte for each word in a repetitive stretch.
    """
    @F.arrow_udf(f"struct<n_words: long, runs: {RUNS}, text: string>")
    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        for batch in batches:
            out = []
            for texts in slices(batch):
                codes, rows, distinct = words(texts)
                dropped = np.zeros(len(codes) + 1, np.int64)
                runs: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
                for start, end in stretches(codes, rows).tolist():
                    row = int(np.searchsorted(rows, start, "right")) - 1
                    for first, length, period in word_runs(codes[start:end].tolist()):
                        runs[row].append((start + first - int(rows[row]), length, period))
                        dropped[start + first + period] += 1
                        dropped[start + first + length] -= 1
                kept = np.cumsum(dropped[:-1]) == 0
                left = np.concatenate([[0], np.cumsum(kept)])[rows]
                lists = pa.LargeListArray.from_arrays(pa.array(left), distinct.take(pa.array(codes[kept])))
                flat = np.array([run for own in runs for run in own], np.int64).reshape(-1, 3)
                bounds = np.cumsum([0, *map(len, runs)]).astype(np.int32)
                spans = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], fields=list(kind))
                out.append(pa.StructArray.from_arrays(
                    [pa.array(np.diff(rows)), pa.ListArray.from_arrays(pa.array(bounds), spans),
                     pc.binary_join(lists, pa.scalar(" ", distinct.type)).cast(pa.string())],
                    names=["n_words", "runs", "text"]))
            yield pa.concat_arrays(out) if out else pa.array([], pa.struct(
                [("n_words", pa.int64()), ("runs", pa.list_(kind)), ("text", pa.string())]))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       collapse(F.col("text").cast("string")).alias("found")).select("doc_id", "found.*")
