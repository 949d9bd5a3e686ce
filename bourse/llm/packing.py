"""Packing documents into training sequences of several context sizes.

Documents are routed to the smallest context that holds them.  Each context
size is packed in turn, from the longest; the gap that a long document leaves
in its window is filled from the shorter sizes, and the last piece is cut so
that the window is exactly full.  Windows of one size are dealt to step groups
of equal token counts and similar attention cost.

Every task packs the documents it reads, so nothing is shuffled and a lost
task is simply run again.  At most one sequence per task is padded.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bourse.llm.word_tokens import tokenizer_source, word_encoder
from bourse.llm.words import slices

CONTEXTS = (2048, 1024, 512, 256)
STEP_TOKENS = 1 << 16

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
          " context int, step_group long, ids binary")


class Piece(NamedTuple):
    """A run of one document's ids."""
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (self._replace(ids=self.ids[:length]),
                self._replace(start=self.start + length, ids=self.ids[length:]))


class Packer:
    """Collects pieces by context size and fills windows with them."""

    def __init__(self, contexts: tuple[int, ...] = CONTEXTS):
        self.contexts = sorted(contexts, reverse=True)
        self.waiting: dict[int, list[Piece]] = {c: [] for c in self.contexts}

    def add(self, piece: Piece) -> None:
        """Route a piece; one longer than the longest context is cut first."""
        while len(piece.ids) > self.contexts[0]:
            head, piece = piece.cut(self.contexts[0])
            self.waiting[self.contexts[0]].append(head)
        fitting = min(c for c in self.contexts if c >= len(piece.ids))
        self.waiting[fitting].append(piece)

    def _next(self, gap: int) -> Piece | None:
        """The longest waiting size that surely fits, else a piece cut to fit."""
        for size in self.contexts:
            if size <= gap and self.waiting[size]:
                return self.waiting[size].pop()
        for size in reversed(self.contexts):
            if self.waiting[size]:
                piece = self.waiting[size].pop()
                if len(piece.ids) > gap:
                    piece, rest = piece.cut(gap)
                    self.add(rest)
                return piece
        return None

    def windows(self) -> Iterator[tuple[int, list[Piece]]]:
        """Exactly full windows; what fills none keeps waiting."""
        for size in self.contexts:
            while self.waiting[size]:
                window = [self.waiting[size].pop()]
                gap = size - len(window[0].ids)
                while gap and (piece := self._next(gap)):
                    window.append(piece)
                    gap -= len(piece.ids)
                if gap:
                    for piece in window:
                        self.add(piece._replace(ids=piece.ids.copy()))
                    return
                yield size, window

    def remainder(self) -> Iterator[tuple[int, list[Piece]]]:
        """Windows for what still waits: full ones of the shorter sizes, then
        one that needs padding up to the longest size."""
        rest = [p for c in self.contexts for p in self.waiting[c]]
        self.waiting = {c: [] for c in self.contexts}
        left = sum(len(p.ids) for p in rest)
        while rest:
            size = next((c for c in self.contexts if c <= left), left)
            window, gap = [], size
            while gap:
                piece = rest.pop()
                if len(piece.ids) > gap:
                    piece, more = piece.cut(gap)
                    rest.append(more)
                window.append(piece)
                gap -= len(piece.ids)
            left -= size
            yield size if size in self.contexts else self.contexts[0], window


def step_groups(windows: list[tuple[int, list[Piece]]], step_tokens: int) -> list[int]:
    """A group number per window.  Groups hold windows of one size and
    ``step_tokens`` tokens (the last group of a size may hold fewer); windows
    are dealt in order of attention cost, back and forth."""
    groups, first = [0] * len(windows), 0
    for size in sorted({s for s, _ in windows}):
        own = [i for i, (s, _) in enumerate(windows) if s == size]
        own.sort(key=lambda i: sum(len(p.ids) ** 2 for p in windows[i][1]))
        count = -(-len(own) * size // step_tokens)
        for k, i in enumerate(own):
            lap, at = divmod(k, count)
            groups[i] = first + (count - 1 - at if lap % 2 else at)
        first += count
    return groups


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None,
                   contexts: tuple[int, ...] = CONTEXTS, end_id: int = 1,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """One row per piece of a document in a training sequence.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A NULL
    or empty text is a document that holds ``end_id`` alone; repeated rows are
    packed once each.  ``start`` counts the document's ids before the piece,
    ``offset`` the sequence's; ``ids`` holds the piece's token ids as
    little-endian unsigned 32-bit integers.  ``context`` is the padded length
    of the sequence, ``step_group`` the training step it is dealt to.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_source(tokenizer_file))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(source.value), Packer(contexts)
        base = TaskContext.get().partitionId() << 33
        sequences = groups = 0

        def rows(windows: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
            nonlocal sequences, groups
            dealt = step_groups(windows, step_tokens)
            out = []
            for (size, window), group in zip(windows, dealt):
                offset = 0
                for p in window:
                    out.append((p.doc_id, p.start, len(p.ids), p.doc_tokens, base + sequences,
                                offset, size, base + groups + group, p.ids.tobytes()))
                    offset += len(p.ids)
                sequences += 1
            groups += max(dealt, default=-1) + 1
            types = [pa.int64()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
            columns = zip(*out) if out else [()] * len(types)
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)],
                                   names=[c.split()[0] for c in PIECES.split(",")])

        for batch in batches:
            doc_ids, at = batch.column(0).to_pylist(), 0
            for texts in slices(batch.column(1)):
                ids, ends = encoder.encode(texts)
                # Every document ends with end_id.
                ids = np.insert(ids, ends[1:], end_id).astype("<u4")
                ends = ends + np.arange(len(ends))
                for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
                    packer.add(Piece(doc_ids[at], 0, ids[a:b], b - a))
                    at += 1
                yield rows(list(packer.windows()))
        yield rows(list(packer.remainder()))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pack, PIECES)
