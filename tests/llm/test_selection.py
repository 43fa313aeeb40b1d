"""Resampling, vector codes and shared passages against plain Python."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from babillard.llm import shared_passages, target_resampling, vector_codes

# Made up for the tests: nulls, empty and odd texts, ties and repeats.
ODD = [None, "", " \n\t ", "a", "A b", "a b a b a b a b a b", "é 中文 🙂 x", "x" * 5000, "Same text", "same text", "Same text"]
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(n, seed=1):
    rng = random.Random(seed)
    return [" ".join(f"W{int(rng.paretovariate(0.6)) % 300}é" for _ in range(rng.randint(0, 60))) for _ in range(n)]


def documents(spark, texts):
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    return docs.repartition(4)


def plain_sample(texts, target, longest, percent, least):
    def buckets(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]

    docs = [buckets(t) for t in texts]
    s, t = (np.bincount(np.array(sum(x, []), int), minlength=10_000) for x in ([b for _, b in docs], [buckets(x)[1] for x in target]))
    size, wanted = s.sum() + 10_000, t.sum() + 10_000
    gain = [math.floor(1000 * math.log((b + 1.0) * size / ((a + 1.0) * wanted))) for a, b in zip(s, t, strict=True)]
    rows = []
    for i, (n, own) in enumerate(docs):
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        rows.append((i, n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: k + 1 for k, r in enumerate(able[: percent * len(able) // 100])}
    return [(*r, rank.get(r[0])) for r in rows]


@pytest.mark.parametrize("longest", [1, 3])
def test_sample_equals_a_full_sort(spark, monkeypatch, longest):
    monkeypatch.setattr(target_resampling, "FEW", 3)
    monkeypatch.setattr(target_resampling, "CHUNK", 50)
    texts, target = ODD + prose(400), prose(20, 2)[:10] + ["w3é w4é", None]
    rows = target_resampling.draw(documents(spark, texts), documents(spark, target), 25, 5, longest)
    assert sorted(tuple(r) for r in rows.collect()) == sorted(plain_sample(texts, target, longest, 25, 5), key=lambda r: r[0])


def test_sample_of_little(spark):
    none = documents(spark, [])
    assert target_resampling.draw(none, none).count() == 0
    rows = target_resampling.draw(documents(spark, ODD), none).collect()
    assert len(rows) == len(ODD) and {r["rank"] for r in rows} == {None}


def test_every_place_is_found(spark, monkeypatch):
    monkeypatch.setattr(target_resampling, "FEW", 2)
    rng = random.Random(3)
    keys = [(rng.randint(0, 3), rng.randint(0, 5), i) for i in range(60)]
    table = spark.createDataFrame(keys, "low long, id long, row long").repartition(5).cache()
    for k in (1, 17, 30, 60):
        assert target_resampling.kth_smallest(table, k) == sorted(keys)[k - 1]


def test_transform_keeps_distances():
    rng = np.random.default_rng(1)
    for width in (1, 3, 8, 20):
        a, b = rng.integers(-5000, 5000, (2, 40, width))
        x, y = vector_codes.transform(a), vector_codes.transform(b)
        assert (((x - y) ** 2).sum(1) == vector_codes.padded(width) * ((a - b) ** 2).sum(1)).all()
        changes = (np.diff(np.sign(vector_codes.transform(np.eye(x.shape[1], dtype=int))), axis=0) != 0).sum(0)
        assert changes.tolist() == list(range(x.shape[1]))


def test_nearest_takes_the_first_of_ties():
    rng = np.random.default_rng(2)
    vectors, entries = rng.integers(-2, 3, (500, 6)), rng.integers(-2, 3, (16, 6))
    far = ((vectors[:, None] - entries) ** 2).sum(2)
    index, least = vector_codes.nearest(vector_codes.transform(vectors), vector_codes.transform(entries))
    assert index.tolist() == far.argmin(1).tolist() and least.tolist() == far.min(1).tolist()


def plain_codes(rows, parts=8, entries=16, rounds=6):
    rows = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    vectors = np.array([v for _, v, _ in rows]).reshape(len(rows), parts, -1)
    books = [vectors[:entries, p].copy() for p in range(parts)]
    for k in range(rounds + 1):
        far = [((vectors[:, p][:, None] - books[p]) ** 2).sum(2) for p in range(parts)]
        for p in range(parts) if k < rounds else ():
            for e in set(far[p].argmin(1)):
                books[p][e] = vectors[far[p].argmin(1) == e, p].sum(0) // np.count_nonzero(far[p].argmin(1) == e)
    codes = ["".join(f"{f[i].argmin():02x}" for f in far) for i in range(len(rows))]
    return [(i, label, c, int(sum(f[k].min() for f in far))) for k, ((i, _, label), c) in enumerate(zip(rows, codes, strict=True))]


def test_codes_equal_plain_k_means(spark):
    rng = random.Random(6)
    rows = [(i, [rng.gauss(i % 3, 0.3) for _ in range(24)], i % 4 or None) for i in range(300)]
    # Made up for the test: vectors that hold no usable numbers, or too few.
    rows += [(300, None, 1), (301, [None] * 24, 1), (302, [math.nan] * 24, 1), (303, [math.inf] + [0.0] * 23, 1), (304, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    got = vector_codes.compress(vectors).collect()
    assert sorted(((r.vec_id, r.label, r.code, r.error) for r in got), key=lambda r: r[0]) == plain_codes(rows)
    for row in got:
        assert row.label_error == sum(r.error for r in got if r.label == row.label)
    few = vector_codes.compress(vectors.where("vec_id in (5, 6, 300)")).collect()
    assert {r.code for r in few} == {"00" * 8, "01" * 8} and {r.error for r in few} == {0}
    assert vector_codes.compress(vectors.where("vec_id >= 300")).count() == 0


def plain_removal(texts):
    words = [re.findall("[^\x20\x09-\x0d]+", t or "") for t in texts]
    first, out = {}, []
    for i, own in enumerate(words):
        gone = set()
        for k in range(len(own) - 49):
            if first.setdefault(tuple(own[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        out.append((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return out


@pytest.mark.parametrize("crowd", [20_000, 2])
def test_passages_of_earlier_documents(spark, monkeypatch, crowd):
    monkeypatch.setattr(shared_passages, "CROWD", crowd)
    monkeypatch.setattr(shared_passages, "SHARD_BYTES", 2000)
    rng = random.Random(7)
    word = lambda: f"w{rng.randint(0, 10**6)}"
    common = [word() for _ in range(120)]
    texts = list(ODD) + ["tick " * 200, "tick\n" * 70, "a b " * 60, "b a " * 40]
    for _ in range(60):
        a, n = rng.randint(0, 70), rng.randint(45, 90)
        texts.append(" ".join([*(word() for _ in range(rng.randint(0, 80))), *common[a : a + n], *(word() for _ in range(rng.randint(0, 80)))]))
    texts += [texts[20], texts[30] + " more", texts[20].replace(" ", "\t\t")]
    rows = shared_passages.remove(documents(spark, texts)).collect()
    assert sorted(tuple(r) for r in rows) == plain_removal(texts)


def test_no_passages(spark):
    assert shared_passages.remove(documents(spark, [])).count() == 0


def test_index_finds_what_is_there(monkeypatch):
    monkeypatch.setattr(shared_passages, "LENGTH", 4)
    rng = np.random.default_rng(3)
    sizes, docs = rng.integers(1, 30, 50), rng.integers(0, 1000, 50)
    words = rng.integers(1, 4, sizes.sum())
    blocks = np.split(words, np.cumsum(sizes)[:-1])
    found = shared_passages.PassageIndex(words, sizes, docs).search(words, sizes)
    at = 0
    for block in blocks:
        for k in range(len(block)):
            passage = block[k : k + 4].tolist()
            holders = [d for b, d in zip(blocks, docs, strict=True) if any(b[i : i + 4].tolist() == passage for i in range(len(b) - 3))]
            assert found[at] == (min(holders) if len(passage) == 4 else shared_passages.LAST)
            at += 1
