"""A modified Kneser-Ney word model that scores texts.

Spark counts words and pairs of neighbouring words.  The model is a set of
files of sorted hashes with their counts in the shared folder; tasks map them
into memory and look up by binary search, so that only the pages they touch are
read and no task holds the model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from babillard.llm import flat
from babillard.llm.hash_files import HashTable, halves, mounted, ranges, store, whole
from babillard.session import new_work_dir, ship_package

START, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
SHARD_BYTES = 12 << 20
CHUNK_TOKENS = 4 << 20
BLOCK = "shard int, keys binary, counts binary"
HALF = np.uint64(32)
#: What is counted for each word while pairs are stored: occurrences before
#: another word; words seen after it once, twice, three, four and more times;
#: words seen before it.
FACTS = 7


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(word hashes, offsets per row): the words of every text, A-Z in lower
    case, each text followed by ``END``."""
    starts, ends, bounds = flat.words(data, offsets)
    hashes = flat.Hasher(flat.LOWER[data]).between(starts, ends)
    return np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


def spread(keys: np.ndarray) -> np.ndarray:
    """Pair keys in an order that no frequent word can crowd; ``gather`` undoes it."""
    keys = keys * np.uint64(0x9E3779B97F4A7C15)
    return keys ^ keys >> HALF


def gather(keys: np.ndarray) -> np.ndarray:
    return (keys ^ keys >> HALF) * np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def numbers(names: np.ndarray, table: HashTable) -> np.ndarray:
    """The 32-bit numbers of words in pairs, given their sorted hashes: 0 for
    unknown words, 1 for ``START``, and from 2 on their place in ``table``.  From
    four billion different words on, some share a number."""
    place = table.places(names)
    number = np.where(place < 0, 0, 2 + place % (2**32 - 2))
    return np.where(names == START, 1, number).astype(np.uint64)


def pairs(words: np.ndarray, bounds: np.ndarray, table: HashTable) -> np.ndarray:
    """One key for each word and the one before it, ``START`` for the first."""
    names, which = np.unique(np.append(words, START), return_inverse=True)
    number = numbers(names, table)[which]
    before = np.empty_like(words)
    before[1:] = number[:-2]
    before[bounds[:-1]] = number[-1]
    return spread(before << HALF | number[:-1])


def _rows(keys: np.ndarray, counts: np.ndarray, shards: int) -> pa.RecordBatch:
    """Sorted ``keys`` with their rows of ``counts``, one row for each hash range."""
    rows = [(s, keys[a:b].tobytes(), counts[a:b].T.tobytes()) for s, a, b in ranges(keys, shards)]
    columns = zip(*rows, strict=True) if rows else [[]] * 3
    kinds = (pa.int32(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["shard", "keys", "counts"])


def _summed(table: pa.Table, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sorted keys of one hash range with the sums of their counts."""
    keys = np.frombuffer(b"".join(table.column("keys").to_pylist()), np.uint64)
    counts = np.concatenate([np.frombuffer(c.as_py(), np.int64).reshape(width, -1) for c in table.column("counts")], 1)
    order = np.argsort(keys)
    keys, first = np.unique(keys[order], return_index=True)
    return keys, np.add.reduceat(counts[:, order], first, 1).T


def _discounts(n: list[int]) -> tuple[float, ...]:
    """What is taken off counts of one, two and more, from how many keys have
    the counts one to four; one half each where these are too few to tell."""
    if not all(n):
        return 0.5, 0.5, 0.5
    y = n[0] / (n[0] + 2 * n[1])
    return tuple(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))


@dataclass
class LanguageModel:
    """Where the files lie, and the totals of the training texts."""

    folder: str
    shards: int
    tokens: int
    words: int
    pair_types: int = 0
    pair_discounts: tuple[float, ...] = ()
    word_discounts: tuple[float, ...] = ()
    rest: float = 1.0  # probability that the lowest order leaves to all words alike

    def table(self, name: str, width: int) -> HashTable:
        """One of the tables ``words`` (occurrences), ``pairs`` (occurrences) and
        ``facts`` (occurrences before another word; words seen after it once,
        twice and more often; words seen before it)."""
        return self.__dict__.setdefault(f"_{name}", HashTable(self.folder, name, self.shards, width))

    @staticmethod
    def _less(counts: np.ndarray, discounts: tuple[float, ...]) -> np.ndarray:
        return counts - np.array([0.0, *discounts])[np.minimum(counts, 3).astype(np.int64)]

    def score(self, column: pa.Array) -> list[np.ndarray]:
        """Per text: tokens, known tokens, log10 probability under smoothed
        word counts and under the model."""
        out = []
        for _, data, offsets in flat.text_slices(column):
            words, bounds = tokens(data, offsets)
            names, which = np.unique(np.append(words, START), return_inverse=True)
            count, facts = whole(self.table("words", 2).first(names)), self.table("facts", 6).first(names)
            context, (once, twice, more, before) = whole(facts[:, :2]), facts[:, 2:].T
            plain = np.log10((count + 0.5) / (self.tokens + 0.5 * (self.words + 1)))
            lower = self._less(before, self.word_discounts) / max(1, self.pair_types) + self.rest / (self.words + 1)
            d1, d2, d3 = self.pair_discounts
            left = np.where(context > 0, (d1 * once + d2 * twice + d3 * more) / np.maximum(context, 1), 1.0)
            now, last = which[:-1], np.empty(len(words), np.int64)
            last[1:] = now[:-1]
            last[bounds[:-1]] = which[-1]
            keys, pair = np.unique(pairs(words, bounds, self.table("words", 2)), return_inverse=True)
            seen = self.table("pairs", 1).first(keys)[:, 0].astype(np.uint32).view(np.float32).astype(np.float64)[pair]
            p = self._less(seen, self.pair_discounts) / np.maximum(context[last], 1) + left[last] * lower[now]
            out.append(
                [
                    np.diff(bounds), flat.per_row(count[now] > 0, bounds), flat.per_row(plain[now], bounds),
                    flat.per_row(np.log10(np.maximum(p, 1e-300)), bounds),
                ]
            )
        return [np.concatenate(x) for x in zip(*out, strict=True)]


def _count(shards: int, keys_of: Callable[[np.ndarray, np.ndarray], np.ndarray]):
    """How often each key occurs, one set of rows per few million tokens."""

    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        return _rows(keys, counts[:, None], shards)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            for _, data, offsets in flat.text_slices(batch.column(0)):
                parts.append(keys_of(*tokens(data, offsets)))
                held += len(parts[-1])
                if held >= CHUNK_TOKENS:
                    yield counted(parts)
                    parts, held = [], 0
        if held:
            yield counted(parts)

    return run


def _numbers(**values: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: pa.array([int(v)]) for k, v in values.items()})


def _words(table: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
    keys, counts = _summed(table)
    return keys, halves(counts[:, 0]), _numbers(tokens=counts.sum(), words=len(keys))


def _pairs(words: HashTable, shards: int):
    """The pairs of one hash range, and what they say about words."""

    def combine(table: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
        keys, counts = _summed(table)
        counts, both = counts[:, 0], gather(keys)
        sides = [np.unique(side, return_inverse=True) for side in (both >> HALF, both & np.uint64(0xFFFFFFFF))]
        left, right = np.zeros((len(sides[0][0]), FACTS), np.int64), np.zeros((len(sides[1][0]), FACTS), np.int64)
        np.add.at(left[:, 0], sides[0][1], counts)
        np.add.at(left, (sides[0][1], np.minimum(counts, 5)), 1)
        right[:, -1] = np.bincount(sides[1][1])
        names = [
            np.concatenate((np.repeat(START, np.count_nonzero(side == 1)), words.keys_at(side[side > 1].astype(np.int64) - 2)))
            for side, _ in sides
        ]
        names, facts = np.concatenate(names), np.concatenate((left, right))
        order = np.argsort(names)
        # Above 16 million, counts are right to seven digits, which is enough for a quotient.
        return keys, counts.astype(np.float32).view(np.uint32), _rows(names[order], facts[order], shards)

    return combine


def _facts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.RecordBatch]:
    keys, facts = _summed(table, FACTS)
    after, before = facts[:, 1:6], facts[:, 6]
    stored = np.concatenate((halves(facts[:, 0]), after[:, :2], after[:, 2:].sum(1, keepdims=True), before[:, None]), 1)
    sizes = {f"pairs{i + 1}": after[:, i].sum() for i in range(4)} | {f"words{i}": (before == i).sum() for i in range(1, 5)}
    return keys, stored, _numbers(**sizes, types=before.sum(), frequent=(before > 2).sum())


SIZES = ", ".join(f"{name} long" for name in [*(f"pairs{i}" for i in range(1, 5)), *(f"words{i}" for i in range(1, 5)), "types", "frequent"])


def _totals(rows: DataFrame) -> dict[str, int]:
    """Sums over the few numbers that every hash range reports."""
    sums = rows.agg(*(F.sum(c).alias(c) for c in rows.columns)).first()
    return {k: v or 0 for k, v in sums.asDict().items()}


def train(docs: DataFrame, folder: str | None = None) -> LanguageModel:
    """Count the whole texts of ``docs`` and store the model in ``folder``, by
    default a new one in the shared folder.  The number of hash ranges follows
    the size of the texts.  Null and empty texts are a lone end."""
    spark = docs.sparkSession
    ship_package(spark)
    folder = mounted(folder or new_work_dir(spark, "language-model"))
    texts = docs.select("text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1
    while shards * SHARD_BYTES < size:
        shards *= 2
    counted = texts.mapInArrow(_count(shards, lambda words, _: words), BLOCK)
    model = LanguageModel(folder, shards, **_totals(store(counted, folder, "words", shards, _words, "tokens long, words long")))
    table = HashTable(folder, "words", shards, 2)
    counted = texts.mapInArrow(_count(shards, lambda words, bounds: pairs(words, bounds, table)), BLOCK)
    told = store(counted, folder, "pairs", shards, _pairs(table, shards), BLOCK)
    n = _totals(store(told, folder, "facts", shards, _facts, SIZES))
    model.pair_types = n["types"]
    model.pair_discounts, model.word_discounts = (_discounts([n[f"{kind}{i}"] for i in range(1, 5)]) for kind in ("pairs", "words"))
    if n["types"]:
        d1, d2, d3 = model.word_discounts
        model.rest = (d1 * n["words1"] + d2 * n["words2"] + d3 * n["frequent"]) / n["types"]
    return model


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``n_tokens`` (words and the end), ``n_known`` (those of the
    training texts), ``base_score`` (log10 probability under word counts with
    one half added) and ``score`` (under the model)."""
    shared = flat.Shared(docs.sparkSession, model)
    fields = "n_tokens long, n_known long, base_score double, score double"
    return flat.add_columns(docs, fields, lambda texts: shared.value.score(texts))
