"""Harmonic packing: documents packed into training sequences without padding.

A sequence holds ``capacity`` token ids, a power of two.  What a document has left
after its whole sequences belongs to the reciprocal class ``k = capacity // length``,
and a sequence of that class takes exactly ``k`` such rests.  The gap they leave
is filled with the next documents, the last of which is cut there.  So a document
that fits into a sequence is cut at most once, and no id is padding.

Each task fills its own sequences and no row is shuffled.  What a task leaves open
at its end becomes full sequences and at most one short sequence for each power of
two below ``capacity``.

Defined cases: a null or empty text holds the end id alone; such ids fill gaps, so
a sequence holds nothing else only where a task has more of them than gaps.  A null
``doc_id`` is kept; repeated rows are packed as often as they come; an empty table
gives no piece.  Columns besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.encoding import encoded

CAPACITY = 2048

PIECES_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                 "ids binary")


class Piece(NamedTuple):
    """A run of one document's ids."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // 4

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` ids and the rest."""
        return self._replace(ids=self.ids[:4 * length]), self._replace(start=self.start + length, ids=self.ids[4 * length:])


class SequenceFiller:
    """The sequences of one task; ``done`` lists (piece, sequence, offset) of the closed ones."""

    def __init__(self, first_id: int, capacity: int) -> None:
        self.next_id, self.capacity, self.done = first_id, capacity, []
        self.classes: dict[int, list[Piece]] = {}
        self.short: list[Piece] = []  # a sequence whose class is complete, with a gap to fill
        self.gap = 0

    def add(self, piece: Piece) -> None:
        while piece.length:
            head, piece = piece.cut(min(piece.length, self.gap or self.capacity))
            if self.gap:
                self.short.append(head)
                self.gap -= head.length
            else:
                fits = self.capacity // head.length
                held = self.classes.setdefault(fits, [])
                held.append(head)
                if len(held) < fits:
                    continue
                self.short = self.classes.pop(fits)
                self.gap = self.capacity - sum(p.length for p in self.short)
                self._take_single_ids()
            if not self.gap:
                self._close(self.short)
                self.short = []

    def _take_single_ids(self) -> None:
        """Fill the gap with pieces of one id first, so that they don't gather in sequences of their own."""
        single = self.classes.get(self.capacity, [])
        taken, single[:self.gap] = single[:self.gap], []
        self.short += taken
        self.gap -= len(taken)

    def _close(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((piece, self.next_id, offset))
            offset += piece.length
        self.next_id += 1

    def finish(self) -> None:
        """Close what is open: short sequences first, cut from the longest rests, then full ones."""
        rest = sorted([*self.short, *(p for held in self.classes.values() for p in held)],
                      key=lambda p: p.length)
        total = sum(p.length for p in rest)
        sizes = [1 << b for b in range(self.capacity.bit_length() - 1) if total >> b & 1] + [self.capacity] * (total // self.capacity)
        for size in sizes:
            pieces = []
            while size:
                longest = rest.pop()
                head, tail = longest.cut(min(size, longest.length))
                pieces.append(head)
                size -= head.length
                if tail.length:
                    rest.append(tail)
            self._close(pieces)
        self.classes, self.short, self.gap = {}, [], 0


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: its document, place there, sequence, offset and ``ids``
    (little-endian unsigned 32-bit integers).  ``end_id`` ends every document."""
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    end = np.array([end_id], "<u4").tobytes()
    schema = pa.schema([(x.split()[0], pa.binary() if "binary" in x else pa.int64()) for x in PIECES_SCHEMA.split(", ")])

    def rows(filler: SequenceFiller) -> Iterator[pa.RecordBatch]:
        if filler.done:
            pieces, sequence, offset = zip(*filler.done)
            doc_id, start, total, ids = zip(*pieces)
            filler.done = []
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(
                (doc_id, start, [p.length for p in pieces], total, sequence, offset, ids), schema)], schema=schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filler = SequenceFiller(TaskContext.get().partitionId() << 33, capacity)
        for batch, texts in encoded(batches, tokenizer_file):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts):
                filler.add(Piece(doc_id, 0, len(ids) // 4 + 1, ids + end))
            yield from rows(filler)
        filler.finish()
        yield from rows(filler)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES_SCHEMA)
