"""A toxicity classifier that does not lean on names of groups of people.

Logistic regression on the distinct words of a text and their beginnings.  For every labelled text
that names a group, a copy that names another group instead should score the
same: the squared difference of the two scores is part of the loss.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from babillard.llm import flat, labelled

BUCKETS = 1 << 20
BEGINNINGS = (5, 6, 7)  # bytes
#: Letters and digits of ASCII, and everything beyond it.
IN_TERM = flat.byte_table(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))
#: Names of groups that may stand for each other in a sentence.
GROUPS = (
    "women men girls boys muslims christians jews hindus buddhists atheists black white asian latino "
    "african european gay straight lesbian transgender immigrants refugees disabled elderly"
).split()


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every word and of the beginnings of longer words, which
    inflected and compound forms share; letter case of A-Z ignored."""
    starts, ends, bounds = flat.words(data, offsets, IN_TERM)
    hasher = flat.Hasher(flat.LOWER[data])
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    rows, names = [row], [hasher.between(starts, ends)]
    for size in BEGINNINGS:
        longer = ends - starts > size
        rows.append(row[longer])
        names.append(hasher.between(starts[longer], starts[longer] + size) + np.uint64(size))
    return np.concatenate(rows), (np.concatenate(names) & np.uint64(BUCKETS - 1)).astype(np.int64)


def _term_sets(column: pa.Array, groups: list[str] = GROUPS) -> list[pa.Array]:
    """The sorted buckets of each text, those of names as often as they occur."""
    sets, names = [], np.concatenate([*name_buckets(groups), np.empty(0, np.int64)])
    for _, data, offsets in flat.text_slices(column):
        row, bucket = terms(data, offsets)
        once, counts = np.unique(row * BUCKETS + bucket, return_counts=True)
        once = np.repeat(once, np.where(np.isin(once % BUCKETS, names), counts, 1))
        sets += np.split(once % BUCKETS, np.searchsorted(once, np.arange(1, len(offsets) - 1) * BUCKETS))
    return [pa.array(sets, pa.list_(pa.int64()))]


def name_buckets(groups: list[str]) -> list[np.ndarray]:
    """The buckets of each name: first the whole word, then its beginnings."""
    return [terms(np.frombuffer(name.encode(), np.uint8), np.array([0, len(name.encode())]))[1] for name in groups]


def swaps(row: np.ndarray, bucket: np.ndarray, groups: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(buckets of all names, matrix Q): for weights w of these buckets, w Q w is
    the sum of the squared differences between the scores of each text that holds
    a name and of its copies with each other name.  What the other words of
    a text have in common with a name stays in the copy."""
    names = name_buckets(groups)
    known = np.unique(np.concatenate([*names, np.empty(0, np.int64)]))
    has = np.array([np.isin(known, name) for name in names]).reshape(len(names), len(known))
    inside = np.isin(bucket, known)
    texts, at = np.unique(row[inside], return_inverse=True)
    counts = np.zeros((len(texts), len(known)), np.int64)
    np.add.at(counts, (at, np.searchsorted(known, bucket[inside])), 1)
    total = np.zeros((len(known), len(known)))
    for name, own in zip(names, has, strict=True):
        times = counts[:, np.searchsorted(known, name[0])]
        others = counts[times > 0] - times[times > 0, None] * own > 0
        for rest, n in zip(*np.unique(others, axis=0, return_counts=True), strict=True):
            change = (own & ~rest).astype(float) - (has & ~rest)
            total += n * change.T @ change
    return known, total


@dataclass
class ToxicityModel:
    """Weights of the buckets that matter, and the log-odds without any."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        table = np.zeros(BUCKETS, np.float32)
        table[self.buckets] = self.weights
        out = []
        for _, data, offsets in flat.text_slices(column):
            row, bucket = terms(data, offsets)
            found = np.flatnonzero(table[bucket])
            once = np.unique(row[found] * BUCKETS + bucket[found])
            odds = self.bias + np.bincount(once // BUCKETS, table[once % BUCKETS], len(offsets) - 1)
            out.append(1 / (1 + np.exp(-np.clip(odds, -50, 50))))
        return np.concatenate(out)


def learn(
    sets: list[np.ndarray], label: np.ndarray, groups: list[str] = GROUPS, swap: float = 1.0,
    sparsity: float = 3e-4, least: int = 3, steps: int = 300, rate: float = 0.5, weight: float = 3.0,
) -> ToxicityModel:
    """Fit by proximal gradient steps.  ``swap`` weighs the difference between
    a text and its copies with another group; ``sparsity`` leaves only words
    that carry evidence; words of fewer than ``least`` texts are passed over; a
    toxic text counts ``weight`` times, since they are few."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bucket = np.concatenate([*sets, np.empty(0, np.int64)])
    names, pull = swaps(row, bucket, groups)
    once = np.append(True, (np.diff(row) != 0) | (np.diff(bucket) != 0))[: len(row)]
    row, bucket = row[once], bucket[once]
    used, column, counts = np.unique(bucket, return_inverse=True, return_counts=True)
    keep = (counts >= least) | np.isin(used, names)
    stay = keep[column]
    row, column = row[stay], (np.cumsum(keep) - 1)[column[stay]]
    # A name that no text has still takes part as what another one is swapped for.
    used = np.concatenate((used[keep], np.setdiff1d(names, used)))
    at = np.array([np.flatnonzero(used == b)[0] for b in names], np.int64)
    bias = float(np.log((label.sum() + 0.5) / (len(label) - label.sum() + 0.5)))
    importance = np.where(label == 1, weight, 1.0)
    weights, squares, bias_square = np.zeros(len(used)), np.full(len(used), 1e-8), 1e-8
    for _ in range(steps):
        odds = bias + np.bincount(row, weights[column], len(sets))
        error = (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - label) * importance / max(1, len(sets))
        slope = np.bincount(column, error[row], len(used))
        if len(at) and len(sets):
            slope[at] += 2 * swap / len(groups) / len(sets) * (pull @ weights[at])
        squares += slope**2
        step = rate / np.sqrt(squares)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * sparsity, 0)
        bias_square += error.sum() ** 2
        bias -= 0.1 * error.sum() / np.sqrt(bias_square)
    found = np.flatnonzero(weights)
    return ToxicityModel(used[found], weights[found], bias)


def fit(docs: DataFrame, labels: DataFrame, sample: int = 8000, held_out: int = 0, **options) -> ToxicityModel:
    """Learn from at most ``sample`` labelled documents (``labels.toxic``);
    ``options`` go to ``learn``.  Without any, every text scores one half."""
    groups = options.get("groups", GROUPS)
    rows = labelled.sample(docs, labels, "toxic", sample, held_out)
    rows = flat.add_columns(rows, "terms array<long>", lambda texts: _term_sets(texts, groups))
    table = rows.select("label", "terms").toArrow()
    sets = [t.values.to_numpy() for t in table.column("terms")]
    return learn(sets, table.column("label").to_numpy(), **options)


def score(docs: DataFrame, model: ToxicityModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability that the whole text is toxic; null and
    empty texts get that of a text without any telling word."""
    shared = flat.Shared(docs.sparkSession, model)
    return flat.add_columns(docs, f"{column} double", lambda texts: [shared.value.score(texts)])
