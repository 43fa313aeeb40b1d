"""Bounded samples of labelled documents, for models that a driver can fit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: Column, folds: int = 5) -> Column:
    """The fold of a row, fixed by its identifier."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def sample(docs: DataFrame, labels: DataFrame, label: str, size: int, held_out: int) -> DataFrame:
    """(text, label) of at most ``size`` documents outside the fold
    ``held_out`` whose ``label`` is 0 or 1, drawn by a hash of ``doc_id``.

    Rows without an identifier or a label are passed over.  Of labels that
    contradict each other the larger one counts, and a document that occurs
    several times is used once, with its largest text."""
    known = (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .where(fold(F.col("doc_id")) != held_out)
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    # At most ``size`` rows of two numbers.
    texts = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    return texts.groupBy("doc_id", "label").agg(F.max("text").alias("text")).select("text", "label")
