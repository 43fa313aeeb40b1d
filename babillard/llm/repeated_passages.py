"""Removing passages that occur anywhere else in a corpus, by suffix arrays.

Any passage of ``LENGTH`` bytes is known by an anchor, the stretch of ``GRAM``
bytes in it with the smallest hash, so equal passages have equal anchors.  The
corpus is cut into blocks, each made of the passages around one anchor.  Blocks
whose anchor occurs once hold nothing repeated; the others go, by anchor, to
shards.  Each shard sorts the suffixes of its blocks, and passages that begin
several of them are repeated.  Blocks of an anchor too frequent for one shard
are spread over many, whose sorted passages are merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from babillard.llm import flat
from babillard.llm.hash_files import HashTable, mounted, ranges, store
from babillard.session import materialize, new_work_dir, ship_package

LENGTH, GRAM = 200, 32
SHARD_BYTES = 4 << 20
#: An anchor with more blocks than this is spread over several shards.
CROWD = 20_000
ROWS = "kind int, shard int, keys binary, sizes binary, counts binary, crowded binary, data binary"
INTERVALS, PASSAGES = 0, 1


def blocks(data: np.ndarray, offsets: np.ndarray) -> tuple[flat.Hasher, np.ndarray, np.ndarray, np.ndarray]:
    """(hasher, first passage, end of the last passage, anchor hash) of every
    block.  Blocks overlap by less than a passage; each passage that lies
    within a row is in exactly one."""
    hasher = flat.Hasher(data)
    grams = hasher.grams(GRAM)
    none = np.empty(0, np.int64)
    if len(data) < LENGTH:
        return hasher, none, none, grams[:0]
    # Smallest hash in reach of each passage, the leftmost of equal ones.
    least = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    reach, width = LENGTH - GRAM + 1, 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < reach:
        least = np.minimum(least[: len(least) - (reach - width)], least[reach - width :])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # No passage begins in the last bytes of a row.
    room = np.repeat(offsets[1:], np.diff(offsets))[: len(anchor)] - np.arange(len(anchor)) >= LENGTH
    anchor[~room] = -1
    first = np.flatnonzero(np.diff(anchor, prepend=-2))
    last = np.append(first[1:], len(anchor)) - 1
    inside = anchor[first] >= 0
    first, last = first[inside], last[inside]
    return hasher, first, last + LENGTH, grams[anchor[first]]


def suffix_array(text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(suffixes in order, their ranks, first eight bytes of each) of ``text``,
    by doubling: in each round the groups of suffixes that still agree are
    sorted by the rank of what follows, which doubles the length they are
    sorted by."""
    n = len(text)
    padded = np.concatenate((text, np.zeros(8, np.uint8))).astype(np.uint64)
    heads = np.zeros(n, np.uint64)
    for k in range(8):
        heads = heads << np.uint64(8) | padded[k : n + k]
    order = np.argsort(heads)
    rank = np.empty(n + 1, np.int64)
    rank[n] = 0  # what follows the end comes first
    ranked = heads[order]
    begins = np.concatenate(([True], ranked[1:] != ranked[:-1]))
    group = np.maximum.accumulate(np.where(begins, np.arange(1, n + 1), 0))
    rank[order] = group
    size = 8
    open_ = np.flatnonzero(~(begins & np.append(begins[1:], True)))
    while len(open_):
        at = order[open_]
        key = rank[at] << 32 | rank[np.minimum(at + size, n)]
        by = np.argsort(key)
        at, key = at[by], key[by]
        order[open_] = at
        begins = np.concatenate(([True], key[1:] != key[:-1]))
        rank[at] = np.maximum.accumulate(np.where(begins, open_ + 1, 0))
        open_ = open_[~(begins & np.append(begins[1:], True))]
        size *= 2
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    return order, place, heads


def common_prefixes(order: np.ndarray, place: np.ndarray, heads: np.ndarray, starts: np.ndarray, sizes: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Common prefix of each suffix with the one before it in order, up to
    ``depth`` bytes, by Kasai's rule: the next suffix of a text shares at most
    one byte less with its neighbour.  All blocks take their steps together."""
    n = len(order)
    common = np.zeros(n, np.int64)
    by_size = np.argsort(-sizes)
    starts, sizes = starts[by_size], sizes[by_size]
    have = np.zeros(len(starts), np.int64)
    for step in range(int(sizes[0]) if len(sizes) else 0):
        active = int(np.searchsorted(-sizes, -step))  # blocks longer than the step
        i = starts[:active] + step
        have = np.maximum(have[:active] - 1, 0)
        at = place[i]
        j = order[np.maximum(at - 1, 0)]
        going = np.flatnonzero(at > 0)
        have[at == 0] = 0
        while len(going):
            a, b = i[going] + have[going], j[going] + have[going]
            going, a, b = (x[(a < n) & (b < n)] for x in (going, a, b))
            differ = heads[a] ^ heads[b]
            equal = np.full(len(going), 8)
            odd = np.flatnonzero(differ)
            # Leading zero bytes, from the bit length of the highest bit.
            highest = differ[odd] & ~(differ[odd] >> np.uint64(1))
            equal[odd] = (64 - np.frexp(highest.astype(np.float64))[1]) // 8
            have[going] += equal
            going = going[(equal == 8) & (have[going] < depth)]
        common[at] = np.minimum(have, depth)
    return common


def _row(kind: int, shard: int, *arrays: np.ndarray) -> tuple:
    return kind, shard, *(a.tobytes() for a in arrays), *([b""] * (5 - len(arrays)))


def _table(rows: list[tuple]) -> pa.RecordBatch:
    names = [f.split()[0] for f in ROWS.split(", ")]
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 7
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i < 2 else pa.binary()) for i, c in enumerate(columns)], names=names)


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _anchors(shards: int):
    """How often each anchor occurs, per batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(data, offsets)[3] for _, data, offsets in flat.text_slices(batch.column(0))]
            if found:
                keys, counts = np.unique(np.concatenate(found), return_counts=True)
                counts = counts.astype(np.uint32)
                yield _table([_row(0, s, keys[a:b], counts[a:b]) for s, a, b in ranges(keys, shards)])

    return run


def _frequent(table: pa.Table) -> tuple[np.ndarray, np.ndarray, None]:
    """The anchors of one shard that occur more than once."""
    keys, which = np.unique(_joined(table, "keys", np.uint64), return_inverse=True)
    counts = np.bincount(which, _joined(table, "sizes", np.uint32)).astype(np.int64)
    often = counts > 1
    return keys[often], np.minimum(counts[often], 2**32 - 1), None


def _candidates(anchors: HashTable):
    """The blocks whose anchor occurs more than once, equal ones of a batch
    once with their number, by shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in flat.text_slices(batch.column(0)):
                hasher, first, end, anchor = blocks(data, offsets)
                names, which = np.unique(anchor, return_inverse=True)
                times = anchors.first(names)[:, 0][which]
                first, end, anchor, times = (x[times > 1] for x in (first, end, anchor, times))
                keys, sample, counts = np.unique(hasher.between(first, end), return_index=True, return_counts=True)
                first, end, anchor, times = (x[sample] for x in (first, end, anchor, times))
                # Crowded anchors are spread by the content of their blocks.
                parts = (1 + times // CROWD).astype(np.uint64)
                shard = (flat.mix(anchor + keys % parts) % np.uint64(anchors.shards)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                rows = []
                for own in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1):
                    if len(own):
                        sizes = end[own] - first[own]
                        at = np.repeat(first[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                        rows.append(
                            _row(0, int(shard[own[0]]), keys[own], sizes, counts[own], parts[own] > 1, data[at])
                        )
                if rows:
                    yield _table(rows)

    return run


def _intervals(keys: np.ndarray, offsets: np.ndarray, shards: int) -> list[tuple]:
    """Repeated passages, given by block and offset, as runs of offsets."""
    order = np.lexsort((offsets, keys))
    keys, offsets = keys[order], offsets[order]
    begins = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]) | (offsets[1:] != offsets[:-1] + 1)))) if len(keys) else order
    ends = np.append(begins[1:], len(keys))
    runs = np.stack((offsets[begins], offsets[begins] + ends - begins), 1).astype(np.uint32)
    keys = keys[begins]
    return [_row(INTERVALS, s, keys[a:b], runs[a:b]) for s, a, b in ranges(keys, shards)]


def _search(shards: int):
    """The repeated passages among the blocks of one shard."""

    def run(table: pa.Table) -> pa.Table:
        keys, sizes = _joined(table, "keys", np.uint64), _joined(table, "sizes", np.int64)
        text = _joined(table, "data", np.uint8)
        starts = np.cumsum(sizes) - sizes
        # Equal blocks of several batches are sorted once.
        keys, sample, which = np.unique(keys, return_index=True, return_inverse=True)
        counts = np.bincount(which, _joined(table, "counts", np.int64)).astype(np.int64)
        crowded = _joined(table, "crowded", np.bool_)[sample]
        starts, sizes = starts[sample], sizes[sample]
        ends = np.cumsum(sizes)
        text = text[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])]
        starts = ends - sizes
        order, place, heads = suffix_array(text)
        common = common_prefixes(order, place, heads, starts, sizes)
        block = np.repeat(np.arange(len(keys)), sizes)
        offset = np.arange(len(text)) - starts[block]
        # Suffixes that hold a whole passage of their block.
        whole = order[(offset + LENGTH <= sizes[block])[order]]
        group = np.cumsum(common < LENGTH)[place[whole]]
        _, group = np.unique(group, return_inverse=True)
        times = np.bincount(group, counts[block[whole]])[group]
        repeated = whole[times > 1]
        rows = _intervals(keys[block[repeated]], offset[repeated], shards)
        open_ = whole[crowded[block[whole]]]
        if len(open_):
            names = flat.Hasher(text).between(open_, open_ + LENGTH)
            by = np.argsort(names)
            names, open_ = names[by], open_[by]
            at = offset[open_].astype(np.int64)
            rows += [_row(PASSAGES, s, names[a:b], keys[block[open_[a:b]]], at[a:b]) for s, a, b in ranges(names, shards)]
        return pa.Table.from_batches([_table(rows)])

    return run


def _merge(shards: int):
    """Passages of crowded anchors that several shards hold."""

    def run(table: pa.Table) -> pa.Table:
        names = _joined(table, "keys", np.uint64)
        ordered = np.sort(names)
        often = np.searchsorted(ordered, names, "right") - np.searchsorted(ordered, names, "left") > 1
        found = _joined(table, "sizes", np.uint64)[often], _joined(table, "counts", np.int64)[often]
        return pa.Table.from_batches([_table(_intervals(*found, shards))])

    return run


def _ordered(table: pa.Table) -> tuple[np.ndarray, np.ndarray, None]:
    """The runs of one shard by the name of their block."""
    keys, runs = _joined(table, "keys", np.uint64), _joined(table, "sizes", np.uint32).reshape(-1, 2)
    order = np.argsort(keys)
    return keys[order], runs[order], None


def _remove(repeats: HashTable):
    """Per text: bytes, removed bytes, removed runs and what is left."""

    def compute(column: pa.Array) -> list:
        sizes, removed, spans, kept = [], [], [], []
        for _, data, offsets in flat.text_slices(column):
            hasher, first, end, _ = blocks(data, offsets)
            names, which = np.unique(hasher.between(first, end), return_inverse=True)
            # Every block with a name takes the runs stored under it.
            order = np.argsort(which, kind="stable")
            count = np.bincount(which, minlength=len(names))
            at, runs = repeats.all(names)
            last = np.cumsum(count)[at]
            times = count[at]
            block = order[np.repeat(last - np.cumsum(times), times) + np.arange(times.sum())]
            runs = np.repeat(runs, times, axis=0)
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, first[block] + runs[:, 0], 1)
            np.add.at(change, first[block] + runs[:, 1] - 1 + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            full = offsets[:-1][np.diff(offsets) > 0]
            begins[full] = gone[full]
            sizes.append(np.diff(offsets))
            removed.append(flat.per_row(gone, offsets))
            spans.append(flat.per_row(begins, offsets))
            for a, b, n in zip(offsets[:-1].tolist(), offsets[1:].tolist(), removed[-1].tolist(), strict=True):
                kept.append(data[a:b][~gone[a:b]].tobytes() if n else data[a:b].tobytes())
        return [*(np.concatenate(x) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())]

    return compute


def repeats(docs: DataFrame, folder: str | None = None) -> HashTable:
    """Find all repeated passages and store them in ``folder``, by default a
    new one in the shared folder."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = mounted(folder or new_work_dir(spark, "repeated-passages"))
    texts = docs.select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1
    while shards * SHARD_BYTES < size:
        shards *= 2
    store(texts.mapInArrow(_anchors(shards), ROWS), folder, "anchors", shards, _frequent, ROWS).count()
    anchors = HashTable(folder, "anchors", shards, 1)
    found = materialize(texts.mapInArrow(_candidates(anchors), ROWS).groupBy("shard").applyInArrow(_search(shards), ROWS))
    merged = found.where(F.col("kind") == PASSAGES).groupBy("shard").applyInArrow(_merge(shards), ROWS)
    runs = found.where(F.col("kind") == INTERVALS).unionByName(merged)
    store(runs, folder, "repeats", shards, _ordered, ROWS).count()
    return HashTable(folder, "repeats", shards, 2)


def remove(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``: the
    UTF-8 bytes of each text without those covered by a passage of 200 bytes
    that also begins anywhere else in ``docs``, in the same text included.

    Passages never cross texts and may overlap; all are judged on the input.
    ``n_spans`` counts the maximal removed runs.  Null texts are empty.  Cuts may
    fall inside a character, so ``kept`` is binary."""
    fields = "n_bytes long, n_removed long, n_spans long, kept binary"
    return flat.add_columns(docs, fields, _remove(repeats(docs)))
