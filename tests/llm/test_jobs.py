"""The corpus jobs over the tables of a folder: every column they return against
plain Python, and what the whole pipeline keeps."""

from __future__ import annotations

import collections
import hashlib
import math
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from test_corpus import ODD, brute_passages, brute_spans
from test_selection import LOWER, plain_codes, plain_removal, plain_sample
from tokenizers import Tokenizer

import corpus_pipeline
from babillard.llm import jobs, personal_data
from babillard.llm.tokenizer import default_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
sha256 = lambda data: hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tiny, tmp_path_factory):
    """The tables of the smallest dataset; documents get a copy in capitals, odd
    texts, and one with made-up personal data."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = [r.text for r in spark.read.parquet(f"{tiny}/documents.parquet").orderBy("doc_id").collect()]
    private = texts[1] + "\nMade up: write to jane.roe@host.example or call +49 171 2345678."
    texts += [texts[0].upper(), private, *ODD]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.withColumn("source", F.lit("made up")).repartition(5).write.parquet(f"{path}/documents.parquet")
    for name in ("labels", "benchmark", "embeddings"):
        spark.read.parquet(f"{tiny}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    return [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").orderBy("doc_id").collect()]


@pytest.fixture(scope="module")
def ids(texts):
    library = Tokenizer.from_file(default_vocabulary())
    library.no_padding()
    library.no_truncation()
    return library, [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def by_document(rows):
    return sorted((tuple(r) for r in rows.collect()), key=lambda r: r[0])


def test_passages_removed(spark, folder, texts):
    expected = [(i, len((t or "").encode()), *row) for i, (t, row) in enumerate(zip(texts, brute_passages(texts), strict=True))]
    assert by_document(jobs.passages_removed(spark, folder)) == expected


def plain_measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = collections.Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_quality_ledger(spark, folder, texts):
    rows = by_document(jobs.quality_ledger(spark, folder))
    assert [r[:7] for r in rows] == [(i, *plain_measures(t)) for i, t in enumerate(texts)]
    assert not any(r[6] and r[7] for r in rows) and any(r[7] for r in rows)


def test_token_round_trip(spark, folder, ids):
    library, ids = ids
    expected = [
        (i, len(own), sha256(np.array(own, "<u4").tobytes()), sha256(library.decode(own, skip_special_tokens=False).encode()))
        for i, own in enumerate(ids)
    ]
    assert [r[:4] for r in by_document(jobs.token_round_trip(spark, folder))] == expected


def test_language_scores(spark, folder, texts):
    tokens = [[*WORD.findall((t or "").translate(LOWER)), None] for t in texts]
    held_out = [zlib.crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))]
    counts = collections.Counter(w for own, out in zip(tokens, held_out, strict=True) if not out for w in own)
    n = sum(counts.values())
    rows = by_document(jobs.language_scores(spark, folder))
    for i, row in enumerate(rows):
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (len(counts) + 1))) for w in tokens[i])
        assert row[:5] == (i, held_out[i], len(tokens[i]), sum(w in counts for w in tokens[i]), n)
        assert row[5] == pytest.approx(base) and row[6] < 0
    # Knowing the word before helps, also in texts that were not learned.
    assert sum(r[6] for r in rows if r[1]) > sum(r[5] for r in rows if r[1])


def test_exact_copies(spark, folder, texts):
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[(t or "").translate(LOWER)].append(i)
    expected = [(i, max(own), len(own), i == max(own), sha256(t.encode())) for t, own in groups.items() for i in own]
    assert by_document(jobs.exact_copies(spark, folder)) == sorted(expected)


def test_personal_data_spans(spark, folder, texts):
    for row in jobs.personal_data_spans(spark, folder).collect():
        certain = brute_spans(texts[row.doc_id])
        assert row.base_sha256 == sha256(certain.encode())
        assert [row[f"n_{kind}"] for kind in personal_data.KINDS] == [certain.count(f"{kind}:") for kind in personal_data.KINDS]
        assert set(filter(None, certain.split(","))) <= set(row.spans.split(","))


def test_packed_sequences(spark, folder, ids):
    ids = [[*own, 1] for own in ids[1]]
    rows = jobs.packed_sequences(spark, folder).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        own = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert r.ids_crc32 == zlib.crc32(own.tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    gapless = lambda parts: [a for a, _ in sorted(parts)] == [0, *np.cumsum([n for _, n in sorted(parts)])[:-1]]
    assert len(pieces) == len(ids) and all(gapless(p) and sum(n for _, n in p) == len(ids[i]) for i, p in pieces.items())
    filled = [sum(n for _, n in parts) for parts in sequences.values()]
    assert all(map(gapless, sequences.values())) and max(filled) <= 2048
    # Little is wasted, but for the last sequences, which the documents don't fill.
    padding = sum(2048 - n for n in filled if n & (n - 1))
    assert padding < 0.01 * sum(filled) + 2 * 2048


@pytest.mark.parametrize("job, label, least", [(jobs.quality_scores, "quality", 0.95), (jobs.toxicity_scores, "toxic", 0.95)])
def test_classifiers_on_held_out_documents(spark, small, job, label, least):
    labels = {r.doc_id: r[label] for r in spark.read.parquet(f"{small}/labels.parquet").collect()}
    rows = job(spark, small).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    judged = [r.predicted == labels[r.doc_id] for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert len(judged) > 50 and sum(judged) >= least * len(judged)


def test_target_sample(spark, folder, texts):
    target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    expected = [(i, features, weight, score, rank) for i, _, features, weight, score, rank in plain_sample(texts, target, 1, 10, 20)]
    assert by_document(jobs.target_sample(spark, folder)) == expected


def test_compressed_vectors(spark, folder):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    expected = plain_codes(rows)
    by_label = collections.Counter()
    for _, label, _, error in expected:
        by_label[label] += error
    got = by_document(jobs.compressed_vectors(spark, folder))
    assert [r[:4] for r in got] == [(i, code, error, by_label[label]) for i, label, code, error in expected]


def test_later_copies_removed(spark, folder, texts):
    expected = [(i, n, gone, sha256(kept.encode())) for i, n, gone, kept in plain_removal(texts)]
    assert by_document(jobs.later_copies_removed(spark, folder)) == expected


def test_pipeline_keeps_one_document_of_each_group(spark, folder, texts, ids):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = {r.doc_id for r in corpus_pipeline.good_quality(spark, docs, folder).select("doc_id").collect()}
    groups = collections.defaultdict(set)
    for r in jobs.near_copies(spark, folder).collect():
        groups[r.class_id].add(r.doc_id)
    kept = {r.doc_id: r.doc_tokens for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(kept) <= good
    assert all(len(own & set(kept)) == bool(own & good) for own in groups.values())
    # What is certain personal data is gone from what was packed.
    library = ids[0]
    for i, tokens in kept.items():
        spans = [s.split(":") for s in brute_spans(texts[i]).split(",") if s]
        if not spans:
            assert tokens == len(ids[1][i]) + 1
        elif len(spans) == 1:
            kind, start, end = spans[0]
            text = f"{texts[i][: int(start)]}<{kind}>{texts[i][int(end) :]}"
            assert tokens == len(library.encode(text, add_special_tokens=False).ids) + 1
