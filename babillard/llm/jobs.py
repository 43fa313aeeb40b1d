"""The corpus jobs over the tables of one folder, each with its production
parameters: functions of (session, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babillard.llm import (
    encoding,
    exact_duplicates,
    labelled,
    language_model,
    near_duplicates,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    repeated_passages,
    shared_passages,
    target_resampling,
    toxicity,
    vector_codes,
)
from babillard.llm.tokenizer import default_vocabulary
from babillard.sources.tables import table_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages found elsewhere."""
    rows = repeated_passages.remove(table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the heuristic quality rules keep, with the measurements
    and failure bits behind the verdict."""
    rows = quality_rules.ledger(table(spark, folder, "documents").select("doc_id", "text"))
    base = quality_rules.passes("v1")
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~base).alias("base_failed"), quality_rules.passes("v2").alias("kept"), "failures",
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return encoding.digests(docs, default_vocabulary()).drop("text")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable each document is under a word model of the corpus, learned
    without one fifth of the documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(labelled.fold(F.col("doc_id")) == 1, F.lit(False))
    model = language_model.train(docs.where(~held_out))
    return language_model.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents have equal texts, and which one of each group stays."""
    rows = exact_duplicates.groups(table(spark, folder, "documents"))
    return rows.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of similar texts to which each document belongs."""
    return near_duplicates.groups(table(spark, folder, "documents")).drop("place")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data: counts and a digest of the
    certain spans, and all spans."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    rows = personal_data.find(docs, personal_data.fit(docs))
    counts = [
        F.size(F.filter("certain", lambda s: s["kind"] == i)).cast("long").alias(f"n_{kind}")
        for i, kind in enumerate(personal_data.KINDS)
    ]
    digest = F.sha2(personal_data.as_text("certain"), 256).alias("base_sha256")
    return rows.select("doc_id", *counts, digest, personal_data.as_text("spans").alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of 2048 tokens."""
    return packing.pack(table(spark, folder, "documents"), default_vocabulary())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, table(spark, folder, "labels"))
    return _scored(toxicity.score(docs, model), 0.5)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model.fit(docs, table(spark, folder, "labels"))
    return _scored(quality_model.score(docs, model), 0.3)


def target_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents drawn for their resemblance to the benchmark
    texts, and the scores of all."""
    rows = target_resampling.draw(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return rows.select("doc_id", "n_features", "weight", "score", "rank")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as eight small codes, and how far they are off."""
    rows = vector_codes.compress(table(spark, folder, "embeddings"))
    return rows.select("vec_id", "code", "error", "label_error", F.col("codebooks").alias("codebooks_sha256"))


def later_copies_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of an earlier one."""
    rows = shared_passages.remove(table(spark, folder, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def _scored(rows: DataFrame, threshold: float) -> DataFrame:
    return rows.select(
        "doc_id",
        (labelled.fold(F.col("doc_id")) == 0).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
