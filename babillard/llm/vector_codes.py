"""Vectors compressed to one byte for each of their parts, in whole numbers.

Vectors are cut into equal parts, and each part is replaced by the nearest
entry of a small codebook, which a few rounds of k-means fit.  Distances are
taken between Walsh-Hadamard transforms: those hold the same squared distance,
times the length of the transform, and most of it in few coefficients.  So most
entries are out after some of the coefficients.  As everything is integer, each
run gives the same codes, however the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from babillard.operators.skew import join_groups
from babillard.session import materialize, ship_package

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Vectors that one step compares with all entries.
BLOCK = 4096


def padded(width: int) -> int:
    """The power of two that holds ``width``."""
    return 1 << (int(width) - 1).bit_length()


def largest(width: int) -> int:
    """Up to this size of their components, distances between transforms of
    ``width`` numbers fit into 64 bits."""
    return int((2**61 // padded(width) ** 3) ** 0.5)


def integers(column: pa.Array, parts: int, width: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(positions, scaled vectors) of the usable vectors of each length, or of
    length ``width`` only."""
    sizes = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes) if width is None else [width]:
        if size and size % parts == 0:
            at = np.flatnonzero(sizes == size)
            scaled = np.floor(SCALE * values[starts[at][:, None] + np.arange(size)])
            fits = (np.abs(scaled) <= largest(size // parts)).all(1)  # false for nan and infinity
            yield at[fits], scaled[fits].astype(np.int64)


def transform(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, filled up with zeros, its
    coefficients by their number of sign changes."""
    n, size = len(rows), padded(rows.shape[1])
    out = np.zeros((n, size), np.int64)
    out[:, : rows.shape[1]] = rows
    step = 1
    while step < size:
        pairs = out.reshape(n, -1, 2, step)
        out = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), 2).reshape(n, size)
        step *= 2
    # Coefficient i changes its sign as often as the Gray code, read backwards, says.
    gray = np.arange(size) ^ np.arange(size) >> 1
    order = sum((gray >> bit & 1) << (size.bit_length() - 2 - bit) for bit in range(size.bit_length() - 1))
    return out[:, order] if size > 1 else out


def nearest(vectors: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of the entry nearest to each vector, the first
    of equally near ones.  Both are transforms."""
    n, size = vectors.shape
    vector, entry = (x.ravel() for x in np.indices((n, len(entries))))
    far, bound = np.zeros(len(vector), np.int64), None
    first, last = 0, max(1, size // 4)
    while first < size:
        far += ((vectors[vector, first:last] - entries[entry, first:last]) ** 2).sum(1)
        if bound is None:
            # The whole distance to the entry that looks best so far.
            best = far.reshape(n, -1).argmin(1)
            bound = ((vectors - entries[best]) ** 2).sum(1)
        near = far <= bound[vector]
        vector, entry, far = vector[near], entry[near], far[near]
        first, last = last, min(2 * last, size)
    begins = np.flatnonzero(np.diff(vector, prepend=-1))
    least = np.minimum.reduceat(far, begins) if n else far
    hits = np.flatnonzero(far == np.repeat(least, np.diff(begins, append=len(far))))
    hits = hits[np.flatnonzero(np.diff(vector[hits], prepend=-1))]
    return entry[hits], least // size


@dataclass
class Codebooks:
    """``entries[part, index]`` in scaled whole numbers."""

    entries: np.ndarray

    def assign(self, vectors: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(part, index, squared distance) of every part of ``vectors``."""
        parts, _, width = self.entries.shape
        for part in range(parts):
            entries = transform(self.entries[part])
            own = vectors[:, part * width : (part + 1) * width]
            found = [nearest(transform(own[i : i + BLOCK]), entries) for i in range(0, len(own), BLOCK)]
            if found:
                yield part, *(np.concatenate(x) for x in zip(*found, strict=True))

    def digest(self) -> str:
        """SHA-256 of all numbers in decimal, joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _sums(books: Codebooks) -> Callable:
    """Per task, the sum of the parts nearest to each entry, one row for each
    component, and as component -1 their number."""
    parts, entries, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for _, vectors in integers(batch.column(0), parts, parts * width):
                for part, index, _ in books.assign(vectors):
                    own = vectors[:, part * width : (part + 1) * width]
                    np.add.at(total[part], index, np.append(own, np.ones((len(own), 1), np.int64), 1))
        used = np.flatnonzero(total.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total.ravel()[used])], names=["cell", "n"])

    return run


def fit(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks | None:
    """Codebooks for the usable vectors of ``vectors`` (``vec_id``,
    ``embedding``), by ``rounds`` rounds of k-means over all of them from the
    vectors with the smallest ``vec_id``.  With fewer vectors than ``entries``
    there are as many entries as vectors, and without any no codebooks."""
    ship_package(vectors.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, own in integers(batch.column(1), parts):
                rows = pa.array(list(own), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), rows], names=["vec_id", "vector"])

    seeds = vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(read, "vec_id long, vector array<long>")
    seeds = seeds.orderBy(F.col("vec_id").asc_nulls_last(), "vector")
    first = seeds.first()
    if first is None:
        return None
    width = len(first["vector"]) // parts
    start = np.array([r["vector"] for r in seeds.where(F.size("vector") == parts * width).limit(entries).collect()])
    books = Codebooks(start.reshape(len(start), parts, width).transpose(1, 0, 2).copy())
    for _ in range(rounds):
        # As many rows as the codebooks have numbers.
        sums = vectors.select("embedding").mapInArrow(_sums(books), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
        total = np.zeros((*books.entries.shape[:2], width + 1), np.int64)
        for row in sums.collect():
            total.flat[row["cell"]] = row["n"]
        used = total[:, :, -1] > 0
        books.entries[used] = total[used][:, :-1] // total[used][:, -1:]
    return books


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (two hex digits for each part) and
    ``error`` (squared distance to what the code stands for, in scaled numbers)
    of every usable vector."""
    parts, _, width = books.entries.shape
    hexes = np.array([f"{i:02x}" for i in range(256)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, own in integers(batch.column(2), parts, parts * width):
                code, error = np.full(len(at), "", "U1"), np.zeros(len(at), np.int64)
                for _, index, far in books.assign(own):
                    code, error = np.char.add(code, hexes[index]), error + far
                ids, labels = (batch.column(i).take(pa.array(at)) for i in (0, 1))
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(code, pa.string()), pa.array(error)], names=["vec_id", "label", "code", "error"])

    ship_package(vectors.sparkSession)
    source = vectors.select("vec_id", "label", "embedding")
    kinds = {f.name: f.dataType.simpleString() for f in source.schema.fields}
    return source.mapInArrow(run, f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long")


def compress(vectors: DataFrame) -> DataFrame:
    """One row for each usable vector of ``vectors`` (``vec_id``, ``embedding``,
    ``label``; other columns are left out): ``vec_id``, ``label``, ``code``,
    ``error``, ``label_error`` (the errors of all vectors with this label, null
    being one) and ``codebooks``, a digest of the codebooks.

    Left out are null vectors, those that hold a null or a number that is not
    finite or too large (beyond 16,384 for 64 components), and those whose length
    is not that of the first vector or not a multiple of the number of parts.
    Repeated rows are coded each."""
    books = fit(vectors)
    if books is None:
        kinds = vectors.select("vec_id", "label").where("false")
        return kinds.selectExpr(
            "vec_id", "label", "'' as code", "0L as error", "0L as label_error", "'' as codebooks"
        )
    coded = materialize(encode(vectors, books))
    totals = materialize(coded.groupBy("label").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n")))
    return join_groups(coded, totals, ["label"], "n").drop("n").withColumn("codebooks", F.lit(books.digest()))
