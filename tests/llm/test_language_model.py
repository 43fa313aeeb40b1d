"""The word model against plain Python."""

from __future__ import annotations

import collections
import math
import random

import numpy as np
import pyarrow as pa

from babillard.llm import hash_files, language_model


def plain_model(texts):
    """Interpolated modified Kneser-Ney over pairs of words: a function that gives
    the probability of a word after another one."""
    sequences = [["<s>", *(t or "").lower().split(), "</s>"] for t in texts]
    pairs = collections.Counter(p for s in sequences for p in zip(s[:-1], s[1:], strict=True))
    words = {w for s in sequences for w in s[1:]}
    before = collections.Counter(w for _, w in pairs)

    def discounts(values):
        n = [sum(v == k for v in values) for k in range(1, 5)]
        if not all(n):
            return [0, 0.5, 0.5, 0.5]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.05), k - 0.05) for k in (1, 2, 3))]

    d, low = discounts(pairs.values()), discounts(before.values())
    rest = sum(low[min(n, 3)] for n in before.values()) / len(pairs)

    def probability(last, word):
        lower = (before[word] - low[min(before[word], 3)]) / len(pairs) + rest / (len(words) + 1)
        follow = {w: n for (v, w), n in pairs.items() if v == last}
        if not follow:
            return lower
        total, n = sum(follow.values()), follow.get(word, 0)
        return (n - d[min(n, 3)]) / total + sum(d[min(n, 3)] for n in follow.values()) / total * lower

    return probability, words


def test_scores_equal_plain_kneser_ney(spark):
    rng = random.Random(5)
    texts = [" ".join(f"w{int(rng.paretovariate(0.7)) % 40}" for _ in range(rng.randint(0, 30))) for _ in range(80)] + [None]
    probability, words = plain_model(texts)
    # All words, the end and one unknown word share what there is.
    for last in ("<s>", "w1", "w2", "unknown"):
        assert math.isclose(sum(probability(last, w) for w in [*words, "other"]), 1)
    train = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    model = language_model.train(train)
    probe = [*texts[:20], "W1 w2 nowhere w3", "", None]
    rows = language_model.score(spark.createDataFrame([(t,) for t in probe], "text string"), model).collect()
    for row in rows:
        sequence = ["<s>", *(row.text or "").lower().split(), "</s>"]
        want = sum(math.log10(probability(a, b)) for a, b in zip(sequence[:-1], sequence[1:], strict=True))
        assert math.isclose(row.score, want, rel_tol=1e-9)


def test_counts_beyond_32_bits():
    rows = pa.table({
        "shard": pa.array([0, 0], pa.int32()),
        "keys": [np.array([7], np.uint64).tobytes()] * 2,
        "counts": [np.array([3 * 2**32], np.int64).tobytes(), np.array([5], np.int64).tobytes()],
    })
    keys, values, _ = language_model._words(rows)
    assert keys.tolist() == [7] and hash_files.whole(values).tolist() == [3 * 2**32 + 5]


def test_few_files_are_open(spark, tmp_path, monkeypatch):
    """Thousands of hash ranges lie in far fewer files, of which few are open."""
    shards, keys = 1 << 13, np.arange(1 << 13, dtype=np.uint64) << np.uint64(51)
    rows = [(i, keys[i : i + 1].tobytes()) for i in range(shards)]
    rows = spark.createDataFrame(rows, "shard int, keys binary")

    def combine(table):
        own = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
        return own, (own >> np.uint64(51))[:, None], None

    hash_files.store(rows, str(tmp_path), "numbers", shards, combine, "shard int").count()
    monkeypatch.setattr(hash_files, "OPEN_FILES", 10)
    table = hash_files.HashTable(str(tmp_path), "numbers", shards, 1)
    assert table.first(keys)[:, 0].tolist() == list(range(shards))
    assert len(table.opened) <= 10 and table.files == 128
    assert table.places(keys).tolist() == list(range(shards))
    assert table.keys_at(np.array([0, 5, 8000])).tolist() == keys[[0, 5, 8000]].tolist()
    assert table.places(keys + np.uint64(1)).max() == -1
