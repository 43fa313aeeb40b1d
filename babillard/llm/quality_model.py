"""A quality classifier on averaged subword embeddings.

A document is the mean of the learned vectors of its words and character
n-grams, hashed into a fixed number of buckets, and a softmax layer decides
between good and poor.  The layer is linear, so a fitted model scores a text
with one number per bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from babillard.llm import flat, labelled

BUCKETS = 1 << 18
GRAMS = (3, 4)  # bytes


def features(data: np.ndarray, offsets: np.ndarray):
    """For words, pairs of neighbouring words and each n-gram size: (buckets,
    first and last position of every row).

    Of a pair only matters whether the second word repeats the first one,
    letter case of A-Z aside."""
    hasher = flat.Hasher(data)
    starts, ends, bounds = flat.words(data, offsets)
    yield hasher.between(starts, ends) & np.uint64(BUCKETS - 1), bounds[:-1], bounds[1:]
    names = flat.Hasher(flat.LOWER[data]).between(starts, ends)
    yield (names[1:] == names[:-1]).astype(np.uint64), np.minimum(bounds[:-1], len(names[1:])), np.maximum(
        np.minimum(bounds[:-1], len(names[1:])), bounds[1:] - 1
    )
    for size in GRAMS:
        buckets = hasher.grams(size) + np.uint64(size) & np.uint64(BUCKETS - 1)
        last = np.maximum(offsets[:-1], offsets[1:] - size + 1)
        yield buckets, np.minimum(offsets[:-1], len(buckets)), np.minimum(last, len(buckets))


@dataclass
class QualityModel:
    """``weights``: what each bucket adds to the log-odds of a good text;
    ``prior``: the log-odds of a text without features."""

    weights: np.ndarray
    prior: float

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is good."""
        out = []
        for _, data, offsets in flat.text_slices(column, flat.SHORT_BYTES):
            total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
            for buckets, low, high in features(data, offsets):
                sums = np.concatenate(([0.0], np.cumsum(self.weights[buckets], dtype=np.float64)))
                total += sums[high] - sums[low]
                count += high - low
            odds = np.where(count > 0, total / np.maximum(count, 1), self.prior)
            out.append(1 / (1 + np.exp(-np.clip(odds, -50, 50))))
        return np.concatenate(out)


def _bags(column: pa.Array) -> list[pa.Array]:
    """Distinct buckets of each text and their shares."""
    buckets, shares = [], []
    for _, data, offsets in flat.text_slices(column, flat.SHORT_BYTES):
        kinds = list(features(data, offsets))
        for row in range(len(offsets) - 1):
            found, counts = np.unique(np.concatenate([b[lo[row] : hi[row]] for b, lo, hi in kinds]), return_counts=True)
            buckets.append(found.astype(np.int32))
            shares.append((counts / max(1, counts.sum())).astype(np.float32))
    return [pa.array(buckets, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))]


def _learn(table: pa.Table, size: int, epochs: int, rate: float, seed: int) -> QualityModel:
    """Stochastic gradient descent over ``label``, ``buckets`` and ``shares``."""
    label = table.column("label").to_numpy()
    bags = [
        (b.values.to_numpy(), s.values.to_numpy())
        for b, s in zip(table.column("buckets"), table.column("shares"), strict=True)
    ]
    order = np.lexsort((label, [b[:8].sum() for b, _ in bags], [len(b) for b, _ in bags]))
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    layer = np.zeros((2, size), np.float32)
    step, steps = 0, epochs * len(bags)
    for _ in range(epochs):
        for i in rng.permutation(order):
            at, share = bags[i]
            mean = share @ vectors[at]
            logits = layer @ mean
            p = np.exp(logits - logits.max())
            error = -p / p.sum()
            error[label[i]] += 1
            error *= rate * (1 - step / steps)
            back = error @ layer
            layer += np.outer(error, mean)
            vectors[at] += np.outer(share, back)
            step += 1
    rate_good = (label.sum() + 0.5) / (len(label) + 1)
    return QualityModel(vectors @ (layer[1] - layer[0]), float(np.log(rate_good / (1 - rate_good))))


def fit(
    docs: DataFrame, labels: DataFrame, sample: int = 3000, held_out: int = 0, size: int = 8,
    epochs: int = 3, rate: float = 4.0, seed: int = 7,
) -> QualityModel:
    """Learn from at most ``sample`` labelled documents (``labels.quality``) by
    stochastic gradient descent, with a rate that falls to zero.  Without any
    labelled document every text scores one half.

    The steps follow one another, so one task takes them all; only the finished
    model, which has a fixed size, reaches the driver."""
    rows = flat.add_columns(
        labelled.sample(docs, labels, "quality", sample, held_out), "buckets array<int>, shares array<float>", _bags
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            model = _learn(pa.Table.from_batches(held), size, epochs, rate, seed)
            weights = model.weights.astype(np.float32).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([weights], pa.binary()), pa.array([model.prior])], names=["weights", "prior"])

    found = rows.select("label", "buckets", "shares").repartition(1).mapInArrow(run, "weights binary, prior double").collect()
    if not found:
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    return QualityModel(np.frombuffer(bytes(found[0]["weights"]), np.float32), found[0]["prior"])


def score(docs: DataFrame, model: QualityModel, column: str = "score") -> DataFrame:
    """``docs`` with the probability that the whole text is good; null and
    empty texts get the share of good documents in the sample."""
    shared = flat.Shared(docs.sparkSession, model)
    return flat.add_columns(docs, f"{column} double", lambda texts: [shared.value.score(texts)])


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` without those that score below ``threshold``."""
    name = "quality"
    while name in docs.columns:
        name += "_"
    return score(docs, model, name).where(F.col(name) >= threshold).drop(name)
