"""Packing token sequences by reciprocal-capacity classes.

A sequence holds ``capacity`` tokens.  A piece belongs to class k when k pieces
of its length, but not k + 1, fit into one sequence, and a sequence of class k
always takes k pieces.  No worker needs to know about another one: each fills
its own sequences.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from babillard.llm.encoding import Tokens
from babillard.session import ship_package

END_OF_TEXT = 1
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def cuts(n: int, capacity: int, parts: int = 3) -> list[int]:
    """Lengths of the pieces of a document of ``n`` tokens: full sequences,
    then at most ``parts`` more.  A piece that would leave a gap of over a
    sixteenth in its share ``capacity // k`` of a sequence is cut: its first
    part fills the next smaller share exactly."""
    out = [capacity] * (n // capacity)
    n %= capacity
    while n:
        share = capacity // (capacity // n)
        parts -= 1
        if parts and 16 * (share - n) > share:
            share = capacity // (capacity // n + 1)
            out.append(share)
            n -= share
        else:
            out.append(n)
            n = 0
    return out


class Packer:
    """Fills the sequences of one worker.  ``add`` and ``close`` return
    finished sequences as lists of pieces; a piece is (length, what)."""

    def __init__(self, capacity: int):
        self.capacity, self.open = capacity, {}

    def add(self, length: int, what: object) -> list | None:
        k = self.capacity // length
        members = self.open.setdefault(k, [])
        members.append((length, what))
        return self.open.pop(k) if len(members) == k else None

    def close(self) -> Iterator[list]:
        """The sequences that were still open, joined where they fit
        together: the fullest first, each into the fullest one with room."""
        bins: list[tuple[int, list]] = []
        rest = sorted((sum(x[0] for x in m), k, m) for k, m in self.open.items())
        for size, _, members in reversed(rest):
            fits = [i for i, (used, _) in enumerate(bins) if used + size <= self.capacity]
            if fits:
                i = max(fits, key=lambda j: bins[j][0])
                bins[i] = (bins[i][0] + size, bins[i][1] + members)
            else:
                bins.append((size, members))
        self.open = {}
        return (members for _, members in bins)


def pack(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """One row per piece: ``doc_id``, ``start`` (tokens of its document before
    it), ``length``, ``ids_crc32``, ``doc_tokens``, ``sequence_id`` and
    ``offset`` in the sequence.

    Documents are tokenised whole and end with token 1; a null or empty text is
    that token alone.  Every token lies in exactly one piece, and the pieces of
    a sequence follow each other without a gap, so padding comes last.  Repeated
    rows are packed as often as they occur."""
    ship_package(docs.sparkSession)
    tokens = Tokens(docs, vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def finish(members: list) -> None:
            nonlocal sequence
            offset = 0
            for length, (doc, start, crc, total) in members:
                rows.append((doc, start, length, crc, total, sequence, offset))
                offset += length
            sequence += 1

        def batch_of_rows() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[]] * 7
            out = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=NAMES)
            rows.clear()
            return out

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), tokens.rows(batch.column(1)), strict=True):
                ids = np.append(ids, np.uint32(END_OF_TEXT)).astype("<u4")
                start = 0
                for length in cuts(len(ids), capacity):
                    crc = zlib.crc32(ids[start : start + length])
                    if members := packer.add(length, (doc, start, crc, len(ids))):
                        finish(members)
                    start += length
            yield batch_of_rows()
        for members in packer.close():
            finish(members)
        yield batch_of_rows()

    return docs.select("doc_id", "text").mapInArrow(run, PIECES)


NAMES = [field.split()[0] for field in PIECES.split(", ")]
