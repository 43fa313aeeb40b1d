"""Removing passages that an earlier document holds as well, by FM-indexes.

A passage is ``LENGTH`` words in a row.  Its anchor is the run of ``GRAM`` words
in it with the smallest hash, so equal passages have equal anchors, and the
passages around one anchor form a block.  Blocks whose anchor only one document
holds have nothing to remove; the others go, by anchor, to shards.

Each shard keeps its blocks as an FM-index: the words before all suffixes, in
the order of the suffixes, in a wavelet tree.  Texts are read backwards through
it.  Every step narrows the suffixes that begin like the text from there on,
and once those agree in a whole passage, the earliest document among them is
known.  Where that one is earlier than the text's own, the passage is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from babillard.llm import flat
from babillard.llm.hash_files import HashTable, halves, mounted, ranges, store, whole
from babillard.session import materialize, new_work_dir, ship_package

LENGTH, GRAM = 50, 5
#: Bytes of text for each shard.
SHARD_BYTES = 4 << 20
#: Blocks of an anchor that has more of them are spread over several shards.
CROWD = 20_000
LAST = np.iinfo(np.int64).max
BLOCKS = "shard int, keys binary, docs binary, sizes binary, crowded binary, words binary"
ANCHORS = "shard int, keys binary, counts binary, low binary, high binary"
FOUND = "kind int, shard int, keys binary, facts binary"
#: Kinds of rows that a search reports: runs of repeated passages in a block, and
#: the earliest document of each passage of crowded anchors.
RUNS, PASSAGES = 0, 1


def blocks(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, end, anchor) of every block of the texts whose word hashes
    are ``words``.  Each passage within a text is in exactly one block."""
    n = len(words) - LENGTH + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = words[: len(words) - GRAM + 1].copy()
    for k in range(1, GRAM):
        grams = flat.mix(grams * np.uint64(3) + words[k : k + len(grams)])
    # The smallest hash in each passage, the leftmost of equal ones.
    place = np.arange(len(grams), dtype=np.uint64)
    least, width, reach = grams >> np.uint64(32) << np.uint64(32) | place, 1, LENGTH - GRAM + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    anchor[np.repeat(bounds[1:], np.diff(bounds))[:n] - np.arange(n) < LENGTH] = -1
    first = np.flatnonzero(np.diff(anchor, prepend=-2))
    end = np.append(first[1:], n) - 1 + LENGTH
    inside = anchor[first] >= 0
    return first[inside], end[inside], grams[anchor[first[inside]]]


def names(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each stretch of ``words``."""
    powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(words), flat.Hasher.BASE, np.uint64)))
    inverse = np.uint64(pow(flat.Hasher.BASE, -1, 1 << 64))
    inverses = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(words), inverse, np.uint64)))
    sums = np.append(np.uint64(0), np.cumsum(words * powers[:-1]))
    return flat.mix((sums[ends] - sums[starts]) * inverses[starts])


def stretches(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of all stretches, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def sort_suffixes(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(suffixes in the order of their first ``depth`` numbers, the places where
    suffixes begin that differ in those).  Each round sorts the suffixes that
    still agree by what follows, which up to doubles the length compared."""
    n = len(text)
    order = np.argsort(text, kind="stable")
    rank, size = np.zeros(n + depth, np.int64), 1
    begins = np.append(True, np.diff(text[order]) != 0)
    rank[order] = np.maximum.accumulate(np.where(begins, np.arange(1, n + 1), 0))
    while size < depth:
        step = min(size, depth - size)
        tied = np.flatnonzero(~(begins & np.append(begins[1:], True)))
        at = order[tied]
        key = rank[at] << 32 | rank[at + step]
        by = np.argsort(key)
        at, key = at[by], key[by]
        order[tied] = at
        begins[tied] = np.append(True, np.diff(key) != 0)[: len(tied)]
        rank[at] = np.maximum.accumulate(np.where(begins[tied], tied + 1, 0))
        size += step
    return order, np.flatnonzero(begins)


class WaveletTree:
    """Whole numbers below ``2 ** levels``, one bit of each on every level, with
    counts that tell how often a number occurs before any place."""

    def __init__(self, values: np.ndarray):
        self.levels = max(1, int(values.max(initial=1)).bit_length())
        self.bits, self.before, self.zeros = [], [], []
        for level in range(self.levels - 1, -1, -1):
            ones = (values >> level & 1).astype(bool)
            packed = np.packbits(np.append(ones, np.zeros(64 + -len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.before.append(np.append(0, np.cumsum(np.bitwise_count(packed[:-1]), dtype=np.int32)))
            self.zeros.append(len(ones) - int(ones.sum()))
            values = np.concatenate((values[~ones], values[ones]))

    def follow(self, values: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where the number at each place would lie on the last level.  The
        difference of two places is how often the value occurs between them."""
        for i in range(self.levels):
            word = places >> 6
            low = self.bits[i][word] & (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
            ones = self.before[i][word] + np.bitwise_count(low)
            places = np.where(values >> self.levels - 1 - i & 1, self.zeros[i] + ones, places - ones)
        return places


class PassageIndex:
    """An FM-index over blocks of word numbers from 1 on, with the earliest
    document of each passage.  ``docs`` has the document of each block."""

    def __init__(self, words: np.ndarray, sizes: np.ndarray, docs: np.ndarray):
        # A zero closes each block.
        text = np.insert(words, np.cumsum(sizes), 0)
        order, begins = sort_suffixes(text, LENGTH)
        self.size = len(text)
        self.tree = WaveletTree(text[order - 1])
        counts = np.bincount(text)
        self.smaller = np.cumsum(counts) - counts
        self.origin = self.tree.follow(np.arange(len(counts)), np.zeros(len(counts), np.int64))
        self.begins, self.ends = begins, np.append(begins[1:], len(order))
        self.earliest = np.minimum.reduceat(np.repeat(docs, sizes + 1)[order], begins)

    def search(self, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """For each word of the texts, the earliest document that holds the
        passage beginning there; ``LAST`` where no passage begins or none is
        found."""
        out = np.full(len(words), LAST)
        by_size = np.argsort(-sizes, kind="stable")
        ends, shorter = np.cumsum(sizes)[by_size], -sizes[by_size]
        low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), self.size)
        for step in range(int(-shorter[0]) if len(sizes) else 0):
            n = int(np.searchsorted(shorter, -step))
            at = ends[:n] - 1 - step
            word = words[at]
            both = self.tree.follow(np.tile(word, 2), np.concatenate((low[:n], high[:n]))) - np.tile(self.origin[word], 2)
            low, high = self.smaller[word] + both[:n], self.smaller[word] + both[n:]
            if step + 1 >= LENGTH:
                # Widened to all suffixes that agree in one passage, however they go on.
                group = np.searchsorted(self.begins, low, "right") - 1
                found = low < high
                out[at[found]] = self.earliest[group[found]]
                low, high = np.where(found, self.begins[group], 0), np.where(found, self.ends[group], 0)
        return out


def _batch(fields: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = [field.split() for field in fields.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
    arrays = [pa.array(c, pa.int32() if kind == "int" else pa.binary()) for c, (_, kind) in zip(columns, kinds, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in kinds])


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _texts(batch: pa.RecordBatch) -> Iterator[tuple]:
    """(document numbers, word hashes, their offsets, and the blocks: first
    word, end, anchor, text) of runs of rows of a batch (doc, text)."""
    docs = batch.column(0).fill_null(int(LAST)).to_numpy()
    for first, data, offsets in flat.text_slices(batch.column(1)):
        starts, ends, bounds = flat.words(data, offsets)
        words = flat.Hasher(data).between(starts, ends)
        begin, end, anchor = blocks(words, bounds)
        yield docs[first : first + len(offsets) - 1], words, bounds, begin, end, anchor, np.searchsorted(bounds, begin, "right") - 1


def _summary(keys: np.ndarray, counts: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """Per anchor its number of blocks, first and last document."""
    if not len(keys):
        return keys, counts, low, high
    order = np.argsort(keys)
    keys, first = np.unique(keys[order], return_index=True)
    return keys, np.add.reduceat(counts[order], first), np.minimum.reduceat(low[order], first), np.maximum.reduceat(high[order], first)


def _anchors(shards: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(anchor, docs[text]) for docs, _, _, _, _, anchor, text in _texts(batch)]
            if found:
                anchor, doc = (np.concatenate(x) for x in zip(*found, strict=True))
                facts = _summary(anchor, np.ones(len(doc), np.int64), doc, doc)
                yield _batch(ANCHORS, [(s, *(x[a:b].tobytes() for x in facts)) for s, a, b in ranges(facts[0], shards)])

    return run


def _shared_anchors(table: pa.Table) -> tuple[np.ndarray, np.ndarray, None]:
    """The anchors of one shard that several documents hold."""
    facts = (_joined(table, name, kind) for name, kind in (("keys", np.uint64), ("counts", np.int64), ("low", np.int64), ("high", np.int64)))
    keys, counts, low, high = _summary(*facts)
    shared = low < high
    return keys[shared], np.minimum(counts[shared], 2**32 - 1), None


def _candidates(anchors: HashTable):
    """The blocks around shared anchors by shard, equal ones of a batch once,
    with their first document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for docs, words, _, begin, end, anchor, text in _texts(batch):
                keys, which = np.unique(anchor, return_inverse=True)
                times = anchors.first(keys)[:, 0][which]
                near = times > 0
                begin, end, anchor, times, doc = begin[near], end[near], anchor[near], times[near], docs[text[near]]
                key = names(words, begin, end)
                order = np.lexsort((doc, key))
                order = order[np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))]
                parts = (1 + times[order] // CROWD).astype(np.uint64)
                key, begin, sizes, doc = key[order], begin[order], (end - begin)[order], doc[order]
                shard = (flat.mix(anchor[order] + key % parts) % np.uint64(anchors.shards)).astype(np.int64)
                by = np.argsort(shard, kind="stable")
                rows = []
                for own in np.split(by, np.flatnonzero(np.diff(shard[by])) + 1):
                    if len(own):
                        columns = key[own], doc[own], sizes[own], parts[own] > 1, words[stretches(begin[own], sizes[own])]
                        rows.append((int(shard[own[0]]), *(x.tobytes() for x in columns)))
                if rows:
                    yield _batch(BLOCKS, rows)

    return run


def _search(shards: int):
    """What one shard says about its blocks: the first document of each, and
    runs of passages that other blocks show to be in an earlier one."""

    def run(table: pa.Table) -> pa.Table:
        keys, docs, sizes = (_joined(table, name, kind) for name, kind in (("keys", np.uint64), ("docs", np.int64), ("sizes", np.int64)))
        words, crowded = _joined(table, "words", np.uint64), _joined(table, "crowded", np.bool_)
        starts = np.cumsum(sizes) - sizes
        order = np.lexsort((docs, keys))
        order = order[np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))]
        keys, docs, sizes, crowded, words = keys[order], docs[order], sizes[order], crowded[order], words[stretches(starts[order], sizes[order])]
        numbers = np.unique(words, return_inverse=True)[1] + 1
        earliest = PassageIndex(numbers, sizes, docs).search(numbers, sizes)
        block = np.repeat(np.arange(len(keys)), sizes)
        offset = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        # Runs of passages; one without length tells the first document of the block.
        repeated = np.flatnonzero(earliest < docs[block])
        cut = np.flatnonzero((np.diff(repeated, prepend=-2) != 1) | (np.diff(block[repeated], prepend=-1) != 0))
        length = np.diff(cut, append=len(repeated))
        runs = np.stack((offset[repeated[cut]], offset[repeated[cut]] + length), 1)
        owner = np.concatenate((np.arange(len(keys)), block[repeated[cut]]))
        runs = np.concatenate((np.stack((np.zeros_like(docs), crowded), 1) * [1, -1], runs))
        by = np.argsort(keys[owner], kind="stable")
        owner, runs = owner[by], runs[by]
        facts = np.concatenate((halves(docs[owner]), runs.astype(np.int32).view(np.uint32)), 1)
        rows = [(RUNS, s, keys[owner[a:b]].tobytes(), facts[a:b].tobytes()) for s, a, b in ranges(keys[owner], shards)]
        at = np.flatnonzero((earliest < LAST) & crowded[block])
        if len(at):
            passage, first = np.unique(names(words, at, at + LENGTH), return_index=True)
            doc = earliest[at[first]]
            rows += [(PASSAGES, s, passage[a:b].tobytes(), doc[a:b].tobytes()) for s, a, b in ranges(passage, shards)]
        return pa.Table.from_batches([_batch(FOUND, rows)])

    return run


def _by_block(table: pa.Table) -> tuple[np.ndarray, np.ndarray, None]:
    keys, facts = _joined(table, "keys", np.uint64), _joined(table, "facts", np.uint32).reshape(-1, 4)
    order = np.argsort(keys, kind="stable")
    return keys[order], facts[order], None


def _by_passage(table: pa.Table) -> tuple[np.ndarray, np.ndarray, None]:
    """The passages that several shards hold, with their earliest document."""
    keys, docs = _joined(table, "keys", np.uint64), _joined(table, "facts", np.int64)
    order = np.argsort(keys)
    keys, first, times = np.unique(keys[order], return_index=True, return_counts=True)
    docs = np.minimum.reduceat(docs[order], first)
    return keys[times > 1], halves(docs[times > 1]), None


def _remove(found: HashTable, passages: HashTable):
    """Words, removed words and what is left, per row of (doc, text)."""

    def repeated(docs, words, begin, end, text) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(first words, ends) of repeated stretches."""
        keys, which = np.unique(names(words, begin, end), return_inverse=True)
        by_key, count = np.argsort(which, kind="stable"), np.bincount(which, minlength=len(keys))
        at, facts = found.all(keys)
        facts = np.repeat(facts, count[at], axis=0)
        block = by_key[stretches((np.cumsum(count) - count)[at], count[at])]
        first, runs = whole(facts[:, :2]), facts[:, 2:].astype(np.uint32).view(np.int32).astype(np.int64)
        later = first < docs[text[block]]
        yield begin[block[later]], end[block[later]]
        inside = ~later & (runs[:, 1] > 0)
        yield begin[block[inside]] + runs[inside, 0], begin[block[inside]] + runs[inside, 1] - 1 + LENGTH
        crowded = np.unique(block[~later & (runs[:, 1] < 0)])
        if len(crowded):
            sizes = end[crowded] - begin[crowded] - LENGTH + 1
            at, owner = stretches(begin[crowded], sizes), np.repeat(text[crowded], sizes)
            keys, which = np.unique(names(words, at, at + LENGTH), return_inverse=True)
            row, values = passages.all(keys)
            earliest = np.full(len(keys), LAST)
            earliest[row] = whole(values)
            at = at[earliest[which] < docs[owner]]
            yield at, at + LENGTH

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, kept = [], [], []
            texts = flat.text_slices(batch.column(1))
            for (docs, words, bounds, begin, end, _, text), (_, data, offsets) in zip(_texts(batch), texts, strict=True):
                change = np.zeros(len(words) + 1, np.int64)
                for first, last in repeated(docs, words, begin, end, text):
                    np.add.at(change, first, 1)
                    np.add.at(change, last, -1)
                stays = np.cumsum(change[:-1]) == 0
                sizes.append(np.diff(bounds))
                removed.append(flat.per_row(~stays, bounds))
                # Each kept word with the byte after it, which becomes the space between words.
                starts, ends, _ = flat.words(data, offsets)
                length = (ends - starts + 1)[stays]
                joined = np.append(data, np.uint8(32))[stretches(starts[stays], length)]
                joined[np.cumsum(length) - 1] = 32
                cuts = np.append(0, np.cumsum(length))[np.append(0, np.cumsum(stays))[bounds]]
                joined = joined.tobytes()
                kept += [joined[a : max(a, b - 1)] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
            if sizes:
                columns = [pa.array(np.concatenate(sizes)), pa.array(np.concatenate(removed)), pa.array(kept, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_words", "n_removed", "kept"])

    return run


def remove(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept`` of every document: its
    words without those covered by a passage of 50 words that also begins in a
    document with a smaller ``doc_id``, joined by one space.

    Words are separated by white space and compared as they are.  Passages may
    overlap, and all are judged on the input.  Null texts have no words.  A null
    ``doc_id`` counts as the largest; rows with the same ``doc_id`` are one
    document, in which nothing repeats.  Other columns of ``docs`` are left out."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = mounted(new_work_dir(spark, "shared-passages"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1
    while shards * SHARD_BYTES < size:
        shards *= 2
    store(texts.mapInArrow(_anchors(shards), ANCHORS), folder, "anchors", shards, _shared_anchors, ANCHORS).count()
    anchors = HashTable(folder, "anchors", shards, 1)
    found = materialize(texts.mapInArrow(_candidates(anchors), BLOCKS).groupBy("shard").applyInArrow(_search(shards), FOUND))
    store(found.where(F.col("kind") == RUNS), folder, "blocks", shards, _by_block, FOUND).count()
    store(found.where(F.col("kind") == PASSAGES), folder, "passages", shards, _by_passage, FOUND).count()
    result = "doc_id long, n_words long, n_removed long, kept string"
    return texts.mapInArrow(_remove(HashTable(folder, "blocks", shards, 4), HashTable(folder, "passages", shards, 2)), result)
