"""Tables of sorted 64-bit hashes that tasks search in mapped files.

A table is cut by hash range into as many shards as its size asks for, and each
file holds many neighbouring shards.  Tasks write the files into the shared
folder and map them when they look something up, so no task holds a table,
nothing is broadcast, and few files are open at a time.
"""

from __future__ import annotations

import os
import uuid
from collections import OrderedDict
from collections.abc import Callable, Iterator
from functools import cached_property
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from babillard.session import ship_package

#: A file holds up to so many shards, once there are as many files.
SHARDS_PER_FILE = 64
#: Files of one table that a task keeps open; each takes two handles.
OPEN_FILES = 100


def mounted(path: str) -> str:
    """The path under which tasks open files of the shared folder."""
    url = urlparse(path)
    if url.scheme not in ("", "file"):
        raise ValueError(f"tables that are mapped into memory need a shared folder that is mounted, not {path}")
    return url.path


def halves(numbers: np.ndarray) -> np.ndarray:
    """64-bit numbers as pairs of values of a table."""
    return np.ascontiguousarray(numbers, np.int64).view(np.uint32).reshape(-1, 2)


def whole(pairs: np.ndarray) -> np.ndarray:
    """What ``halves`` took apart."""
    return np.ascontiguousarray(pairs, np.uint32).view(np.int64)[:, 0]


def file_count(shards: int) -> int:
    """The number of files for ``shards`` shards; both are powers of two."""
    return max(min(shards, SHARDS_PER_FILE), shards // SHARDS_PER_FILE)


def ranges(keys: np.ndarray, shards: int) -> Iterator[tuple[int, int, int]]:
    """(shard, first, last) of the sorted ``keys`` in each hash range."""
    edges = np.arange(1, shards, dtype=np.uint64) * np.uint64(2**64 // shards) if shards > 1 else keys[:0]
    cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    for shard, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        if b > a:
            yield shard, a, b


class _File:
    """One file in the making.  It appears as a whole when it is complete, so
    that a repeated task replaces it unseen."""

    def __init__(self, path: str):
        self.path, part = path, f"{os.path.dirname(path)}/.{uuid.uuid4().hex}"
        self.parts = {end: open(f"{part}.{end}", "wb") for end in ("values", "keys")}

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.parts["keys"].write(np.ascontiguousarray(keys, np.uint64))
        self.parts["values"].write(np.ascontiguousarray(values, np.uint32))

    def close(self) -> None:
        for end, part in self.parts.items():
            part.close()
            os.replace(part.name, f"{self.path}.{end}")


def _shard_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one shard after the other, from batches sorted by shard."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        shard = batch.column("shard").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(shard)) + 1).tolist(), len(shard)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if held and b > a and held[0]["shard"][0].as_py() != shard[a]:
                yield pa.Table.from_batches(held)
                held = []
            if b > a:
                held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def store(
    rows: DataFrame, folder: str, name: str, shards: int,
    combine: Callable[[pa.Table], tuple[np.ndarray, np.ndarray, pa.RecordBatch | None]], schema: str,
) -> DataFrame:
    """Write the table ``name`` when the result is computed.  ``combine`` turns
    the ``rows`` of one ``shard`` into sorted keys with their values, and into
    rows (``schema``) to pass on."""
    each = shards // file_count(shards)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.makedirs(folder, exist_ok=True)
        number, file = None, None
        for table in _shard_tables(batches):
            own = table["shard"][0].as_py() // each
            if own != number:
                if file:
                    file.close()
                number, file = own, _File(f"{folder}/{name}-{own}")
            keys, values, more = combine(table)
            file.add(keys, values)
            if more is not None:
                yield more
        if file:
            file.close()

    ship_package(rows.sparkSession)
    by_file = rows.withColumn("_file", F.expr(f"shard div {each}")).repartition("_file").sortWithinPartitions("_file", "shard")
    return by_file.drop("_file").mapInArrow(run, schema)


class HashTable:
    """One table, with ``width`` unsigned 32-bit values for each key."""

    def __init__(self, folder: str, name: str, shards: int, width: int):
        self.path, self.shards, self.width, self.opened = f"{folder}/{name}", shards, width, OrderedDict()
        self.files = file_count(shards)

    def _open(self, number: int):
        if number in self.opened:
            self.opened.move_to_end(number)
            return self.opened[number]
        path = f"{self.path}-{number}"
        found = os.path.exists(f"{path}.keys") and os.path.getsize(f"{path}.keys") > 0
        self.opened[number] = found and (
            np.memmap(f"{path}.keys", np.uint64, "r"),
            np.memmap(f"{path}.values", np.uint32, "r").reshape(-1, self.width),
        )
        if len(self.opened) > OPEN_FILES:
            self.opened.popitem(last=False)
        return self.opened[number]

    def first(self, keys: np.ndarray) -> np.ndarray:
        """The values of sorted ``keys``; zeros for those that are not there."""
        out = np.zeros((len(keys), self.width), np.int64)
        for number, a, b in ranges(keys, self.files):
            if table := self._open(number):
                at = np.minimum(np.searchsorted(table[0], keys[a:b]), len(table[0]) - 1)
                hit = table[0][at] == keys[a:b]
                out[a:b][hit] = table[1][at[hit]]
        return out

    @cached_property
    def _begins(self) -> np.ndarray:
        """The place of the first key of each file, and the number of all keys."""
        paths = (f"{self.path}-{i}.keys" for i in range(self.files))
        return np.cumsum([0, *(os.path.getsize(p) // 8 if os.path.exists(p) else 0 for p in paths)])

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Where the sorted ``keys`` lie in the whole table; -1 for those that do not."""
        out = np.full(len(keys), -1)
        for number, a, b in ranges(keys, self.files):
            if table := self._open(number):
                at = np.minimum(np.searchsorted(table[0], keys[a:b]), len(table[0]) - 1)
                out[a:b] = np.where(table[0][at] == keys[a:b], self._begins[number] + at, -1)
        return out

    def keys_at(self, places: np.ndarray) -> np.ndarray:
        """The keys at the sorted ``places``."""
        cuts = np.searchsorted(places, self._begins)
        parts = [self._open(i)[0][places[a:b] - self._begins[i]] for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
        return np.concatenate([np.empty(0, np.uint64), *parts])

    def all(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in the sorted ``keys``, values) of every row with such a key."""
        positions, values = [np.empty(0, np.int64)], [np.empty((0, self.width), np.uint32)]
        for number, a, b in ranges(keys, self.files):
            if table := self._open(number):
                low, high = (np.searchsorted(table[0], keys[a:b], side) for side in ("left", "right"))
                found = np.repeat(np.arange(a, b), high - low)
                positions.append(found)
                values.append(table[1][np.repeat(high - np.cumsum(high - low), high - low) + np.arange(len(found))])
        return np.concatenate(positions), np.concatenate(values).astype(np.int64)
