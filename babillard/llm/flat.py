"""Many texts of an Arrow batch as one flat byte array, for numpy.

Tasks receive Arrow batches; the functions here view the texts of a batch as
one ``uint8`` array with row offsets, find words and hash any stretch of bytes
in constant time, so that no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from babillard.session import ship_package

SLICE_BYTES = 2 << 20
#: Enough where each text is measured by itself: numpy's intermediate arrays take
#: a hundred times the room of a slice, and longer slices are no faster.
SHORT_BYTES = 1 << 18
SPACES = b" \t\n\v\f\r"


def byte_table(members: bytes, value: bool = True) -> np.ndarray:
    """Boolean table over the 256 byte values: ``value`` for ``members``."""
    table = np.full(256, not value)
    table[list(members)] = value
    return table


IN_WORD = byte_table(SPACES, False)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) of runs of rows of at most ``size`` bytes;
    a longer text comes alone and whole.  Null texts are empty."""
    column = column.fill_null("")
    if pa.types.is_string_view(column.type):
        column = column.cast(pa.large_string())
    wide = pa.types.is_large_string(column.type)
    _, bounds, data = column.buffers()
    n = len(column)
    if n == 0:
        return
    offsets = np.frombuffer(bounds, np.int64 if wide else np.int32)[column.offset : column.offset + n + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), n)
        yield first, raw[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = IN_WORD):
    """(starts, ends, word offsets per row) of the maximal runs of bytes that
    ``table`` marks; no word crosses a row."""
    inside = table[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(offsets))
    begins[offsets[full]] = inside[offsets[full]]
    finishes[offsets[full + 1] - 1] = inside[offsets[full + 1] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits (in place)."""
    h ^= h >> np.uint64(31)
    h *= np.uint64(0x9E3779B97F4A7C15)
    h ^= h >> np.uint64(29)
    return h


class Hasher:
    """64-bit hashes of stretches of a byte array from prefix sums of a
    polynomial with an invertible base."""

    BASE = 0x5851F42D4C957F2D
    _powers = np.ones(1, np.uint64)
    _inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(Hasher._powers) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("_powers", self.BASE), ("_inverses", pow(self.BASE, -1, 1 << 64))):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(Hasher, name, np.multiply.accumulate(steps))
        symbols = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(symbols[data] * Hasher._powers[: n - 1], out=self.sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each stretch ``data[start:end]``."""
        return mix((self.sums[ends] - self.sums[starts]) * Hasher._inverses[starts])

    def grams(self, size: int) -> np.ndarray:
        """The hash of ``data[i:i + size]`` for every possible ``i``."""
        n = len(self.sums) - size
        if n <= 0:
            return np.empty(0, np.uint64)
        return mix((self.sums[size:] - self.sums[:n]) * Hasher._inverses[:n])


def per_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` in each row; empty rows give 0."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


class Shared:
    """A small value of fixed size that every task reads, broadcast together
    with the code of its class, which executors need not have installed."""

    def __init__(self, spark: SparkSession, value: object):
        ship_package(spark)
        self._packed, self._value = spark.sparkContext.broadcast(cloudpickle.dumps(value)), None

    @property
    def value(self):
        if self._value is None:
            self._value = cloudpickle.loads(self._packed.value)
        return self._value


def add_columns(
    docs: DataFrame, fields: str, compute: Callable[[pa.Array], list], text: str = "text"
) -> DataFrame:
    """``docs`` with the columns ``fields`` (DDL) that ``compute`` derives from
    the texts of a batch.  A column of ``docs`` that has the name of a new one
    is replaced.  Rows stay where they are: nothing is shuffled."""
    ship_package(docs.sparkSession)
    new = StructType.fromDDL(fields)
    docs = docs.drop(*new.names)
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                made = [pa.array(x) if isinstance(x, np.ndarray) else x for x in compute(batch.column(at))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=[*batch.schema.names, *new.names])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, *new.fields]))
