"""The corpus operators against plain Python over small made-up texts."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from babillard.llm import (
    encoding,
    exact_duplicates,
    language_model,
    near_duplicates,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    repeated_passages,
    tokenizer,
    toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Made up for the tests: nulls, empty and odd texts, ties and repeats.
ODD = [None, "", " \n\t ", "a", "A b", "a b a b a b a b a b", "é 中文 🙂 x", "x" * 5000, "Same text", "same text", "Same text"]


def table(spark, tmp_path, texts, name="docs", **extra):
    """A table stored as files, with columns whose names the operators use too."""
    schema = StructType([StructField("doc_id", LongType()), StructField("text", StringType())])
    rows = [(i if i != 3 else None, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, schema)
    for column in ("score", "place", "spans", "node", "failures"):
        docs = docs.withColumn(column, F.lit("own"))
    docs.repartition(3).write.parquet(f"{tmp_path}/{name}")
    return spark.read.parquet(f"{tmp_path}/{name}")


@pytest.fixture
def odd(spark, tmp_path):
    return table(spark, tmp_path, ODD)


@pytest.fixture
def empty(spark, tmp_path):
    return table(spark, tmp_path, [], "empty")


def test_measurements(odd):
    got = {r.text: r for r in quality_rules.ledger(odd).collect()}
    for text in ODD:
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        twice = {w for w, n in collections.Counter(windows).items() if n > 1}
        inside = {i + k for i, w in enumerate(windows) if w in twice for k in range(3)}
        row = got[text]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))


def test_ablation_counts_rules_that_reject_alone(odd):
    rows = {r.rule: r for r in quality_rules.ablation(quality_rules.ledger(odd), "v1").collect()}
    assert rows["few_words"].only_this == len(ODD) - 1
    assert rows["few_words"].kept_without == len(ODD) - 1


def test_tokens_equal_the_tokenizer_library():
    from tokenizers import Tokenizer

    path = tokenizer.default_vocabulary()
    library, own = Tokenizer.from_file(path), tokenizer.Encoder(tokenizer.Vocabulary(path))
    rng = random.Random(3)
    texts = [t or "" for t in ODD] + ["<|endoftext|>", "a <|endoftext|>b", "it's 're'll 'x", "aaaaaaa  \n b"]
    texts += ["".join(rng.choice("'srevmdltaA1 \n\t .é中½") for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    assert own.encode_texts(texts) == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


def test_round_trip(odd):
    for row in encoding.encode(odd, tokenizer.default_vocabulary()).collect():
        assert row.decoded == (row.text or "")


def test_packing_holds_every_token_once(odd, empty):
    rows = packing.pack(odd, tokenizer.default_vocabulary(), 64).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append((r.start, r.length, r.doc_tokens))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert len(by_doc) == len(ODD)
    for pieces in [*by_doc.values(), *by_sequence.values()]:
        end = 0
        for start, length, *total in sorted(pieces):
            assert start == end
            end += length
        assert end == total[0] if total else end <= 64
    assert packing.pack(empty, tokenizer.default_vocabulary()).count() == 0


@pytest.mark.parametrize("weak", [False, True])
def test_exact_groups(odd, weak):
    rows = exact_duplicates.groups(odd, **({"digest": lambda c: F.length(c) % 3} if weak else {})).collect()
    assert len(rows) == len(ODD)
    by_id = {r.doc_id: r for r in rows}
    assert [by_id[i].keep_id for i in (8, 9, 10)] == [10, 10, 10]
    assert by_id[0].keep_id == 1 and by_id[0].group_size == 2
    assert sum(r.kept for r in rows) == len({(t or "").lower() for t in ODD})


def test_exact_state_lasts(spark, tmp_path, empty):
    state = f"{tmp_path}/state"
    exact_duplicates.groups(table(spark, tmp_path, ["one", "two"], "first"), state).collect()
    again = exact_duplicates.groups(table(spark, tmp_path, ["ONE"], "second"), state).collect()
    assert again[0].group_size == 2
    assert exact_duplicates.groups(empty).count() == 0


def test_dropping_keeps_columns(odd):
    kept = exact_duplicates.drop_duplicates(odd)
    assert kept.columns == odd.columns and kept.select("place").distinct().collect() == [("own",)]


def test_near_groups_hold_all_similar_pairs(spark, tmp_path, empty):
    rng = random.Random(1)
    texts = list(ODD)
    for _ in range(12):
        words = [str(rng.randint(0, 10**6)) for _ in range(150)]
        texts += [" ".join(words), " ".join(words[:70] + ["new"] + words[71:]), " ".join(words[:149])]
    rows = {r.doc_id: r for r in near_duplicates.groups(table(spark, tmp_path, texts)).collect()}
    for i in range(len(ODD), len(texts), 3):
        assert {rows[k].class_id for k in range(i, i + 3)} == {i}
        assert sum(rows[k].kept for k in range(i, i + 3)) == 1
    assert near_duplicates.groups(empty).count() == 0


def test_near_groups_of_many_texts(spark, tmp_path):
    rng = random.Random(4)
    # Far more variants of one text than are compared with each other, and as many texts that share half of it.
    base = [str(rng.randint(0, 10**6)) for _ in range(120)]
    texts = []
    for i in range(400):
        at = rng.randrange(120)
        texts.append(" ".join(base[:at] + [f"v{i}"] + base[at + 1 :]))
        texts.append(" ".join(base[:60] + [f"{i}-{k}" for k in range(60)]))
    rows = near_duplicates.groups(table(spark, tmp_path, texts)).collect()
    sizes = collections.Counter(r.class_size for r in rows)
    assert sizes == {400: 400, 1: 400}


def test_near_pairs_among_texts_of_one_template(spark, tmp_path):
    rng = random.Random(6)
    # 500 pairs of similar texts; texts of different pairs share only the template, which crowds the bands.
    template = [str(rng.randint(0, 10**6)) for _ in range(140)]
    texts = []
    for i in range(500):
        both = template + [f"{i}-{k}" for k in range(44)]
        texts += [" ".join(both + [f"{side}{i}-{k}" for k in range(16)]) for side in "ab"]
    rng.shuffle(texts)
    rows = near_duplicates.groups(table(spark, tmp_path, texts)).collect()
    assert collections.Counter(r.class_size for r in rows) == {2: 1000}


def brute_spans(text):
    text, found = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, m.end()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()][::-1]
        if 14 <= len(digits) <= 19 and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10 == 0:
            found.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_certain_spans(spark):
    rng = random.Random(2)
    # Made up for the test: none of these belongs to anyone.
    parts = ["1", "2.", "3", "+", "@", "a", "-", " ", "(", ")", ".", "é🙂", "25", "4111111111111111", "x@y.co"]
    texts = [None, ""] + ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    # Long enough to be searched in several blocks.
    texts += ["".join(rng.choice([*parts, "word ", " (at) ", "x y"]) for _ in range(5000)) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data.find(docs).select("text", personal_data.as_text("certain").alias("found")).collect():
        assert row.found == brute_spans(row.text)


def test_redaction(spark):
    # Made up for the test.
    docs = spark.createDataFrame([("mail a@b.example or 1.2.3.4 é",), (None,)], "text string")
    assert [r.text for r in personal_data.redact(docs).collect()] == ["mail <email> or <ip> é", None]


def test_loose_notations_are_found(spark):
    # Made up for the test: none of these belongs to anyone.
    rng = random.Random(8)
    number = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    texts = []
    for i in range(400):
        texts.append(f"Please write to person{i}@host{i % 7}.example or call +49 {number(3)} {number(7)} today")
        texts.append(f"Order {number(12)} of 2024-05-{10 + i % 20} 12:30:{10 + i % 50} has {number(8)} parts, see user@{number(3)}")
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    loose = ["Please write to jane (at) host.example today", "or call 49 171 2345678 today", "Order 584930275816 has parts"]
    loose = spark.createDataFrame([(t,) for t in loose], "text string")
    got = [r.text for r in personal_data.redact(loose, personal_data.fit(docs)).collect()]
    assert got == ["Please write to <email> today", "or call <phone> today", "Order 584930275816 has parts"]


def test_personal_data_is_learned_from_all_proposals(spark, monkeypatch):
    learned = []

    class Watched(personal_data.GBTClassifier):
        def fit(self, rows):
            learned.append(rows.selectExpr("sum(n)").first()[0] if "n" in rows.columns else rows.count())
            return super().fit(rows)

    monkeypatch.setattr(personal_data, "GBTClassifier", Watched)
    # Made up for the test: none of these belongs to anyone.
    text = "concat('write to a', id, '@b.example today, order 2024-05-10 12:30:', 10 + id % 50, ' of ', id)"
    model = personal_data.fit(spark.range(30_000).selectExpr(f"{text} as text"))
    # Three of four of at least 30,000 rewritten addresses, and as many wrong proposals.
    assert model.score and learned[0] > 40_000


def brute_passages(texts, length=200):
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(b[i : i + length] for b in raw for i in range(len(b) - length + 1))
    out = []
    for b in raw:
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append((int(gone.sum()), int((np.diff(np.concatenate(([False], gone)).astype(int)) == 1).sum()),
                    hashlib.sha256(np.frombuffer(b, np.uint8)[~gone].tobytes()).hexdigest()))
    return out


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_passages(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", 20_000)
    rng = random.Random(5)
    base = ["".join(rng.choice("ab cdé") for _ in range(rng.randint(150, 700))) for _ in range(20)]
    texts = [None, "", "a" * 1000, "ab" * 300, "x" * 199, "x" * 200, "x" * 200]
    for _ in range(120):
        a, b = rng.choice(base), rng.choice(base)
        texts.append(a[rng.randint(0, len(a)) :] + rng.choice(["", "q"]) + b[: rng.randint(0, 400)])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = repeated_passages.remove(docs).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256)).collect()
    assert [tuple(r[1:]) for r in sorted(rows)] == brute_passages(texts)


def test_language_model_is_a_distribution(spark):
    texts = ["a b a c", "b a", "c a b a", "a"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = language_model.train(docs)
    assert (model.tokens, model.words) == (15, 4)
    # The first word of a text: any known word, the end, or an unknown one.
    probe = spark.createDataFrame([(t,) for t in ["", "a", "b", "c", "zz"]], "text string")
    rows = {r.text: r for r in language_model.score(probe, model).collect()}
    assert rows[""].n_tokens == rows[""].n_known == 1
    assert rows["zz"].n_known == 1
    assert math.isclose(rows[""].base_score, math.log10(4.5 / (15 + 2.5)))
    assert all(r.score < 0 for r in rows.values()) and rows["zz"].score < rows["a"].score


def test_language_model_without_texts(spark, odd, empty):
    assert language_model.score(odd, language_model.train(empty)).count() == len(ODD)


def test_quality_model_on_held_out_texts(spark, odd, empty):
    rng = random.Random(4)
    good = [" ".join(rng.choice(["the", "river", "runs", "past", "a", "mill"]) for _ in range(60)) for _ in range(120)]
    docs = [(i, t if i % 2 else t.replace(" ", "### ")) for i, t in enumerate(good)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    rows = quality_model.score(docs, quality_model.fit(docs, labels)).collect()
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in rows)
    none = quality_model.fit(empty, labels)
    assert {r.score for r in quality_model.score(odd, none).collect()} == {0.5}


def test_quality_model_reaches_the_driver_without_its_sample(spark, tmp_path, monkeypatch):
    docs = table(spark, tmp_path, [f"{'good' if i % 2 else 'poor'} text {i}" for i in range(40)])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    collected = []
    collect = type(docs).collect
    monkeypatch.setattr(type(docs), "collect", lambda self: collected.append(self.columns) or collect(self))
    monkeypatch.delattr(type(docs), "toArrow")
    model = quality_model.fit(docs, labels)
    assert collected == [["weights", "prior"]]
    assert len(model.weights) == quality_model.BUCKETS and model.weights.any()


def test_measuring_texts_takes_little_memory():
    texts = pa.array([f"text {i} " + "some words of a text " * 50 for i in range(4000)])
    model = quality_model.QualityModel(np.ones(quality_model.BUCKETS, np.float32), 0.0)
    sampler = near_duplicates.Sampler(np.ones(near_duplicates.FREQUENCIES, np.float32))
    for measure in (model.score, sampler):
        tracemalloc.start()
        measure(texts)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 30e6


def test_group_names_do_not_make_a_text_toxic():
    # Made up for the test: insults that happen to name one group.
    data = ["you idiot women go away"] * 30 + ["nice day in the park"] * 60 + ["men read books"] * 30
    sets = toxicity._term_sets(pa.array(data))[0]
    sets = [s.values.to_numpy() for s in sets]
    label = np.array([1] * 30 + [0] * 90)
    neutral = pa.array(["women read books", "you idiot"])
    plain = toxicity.learn(sets, label, swap=0.0).score(neutral)
    fair = toxicity.learn(sets, label, swap=10.0).score(neutral)
    assert fair[0] < plain[0] and fair[0] < 0.5 < fair[1]


def test_long_group_names_can_be_swapped():
    # Made up for the test: insults that happen to name one group.
    data = ["you idiot immigrants go away"] * 30 + ["nice day in the park"] * 60 + ["christians read books"] * 30
    sets = [s.values.to_numpy() for s in toxicity._term_sets(pa.array(data))[0]]
    label = np.array([1] * 30 + [0] * 90)
    scores = toxicity.learn(sets, label, swap=10.0).score(pa.array(["immigrants read books", "christians read books", "you idiot"]))
    assert abs(scores[0] - scores[1]) < 0.02 and scores[0] < 0.5 < scores[2]


def test_vocabulary_comes_from_the_environment():
    assert tokenizer.default_vocabulary().startswith(os.environ["TOKENIZER_DIR"])
