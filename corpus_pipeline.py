"""From raw documents to packed training sequences.

Poor texts go first, then exact and near copies; personal data is replaced and
what remains is packed.  Every stage is written before the next one reads it, so
a stage that fails can be run again from its input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from babillard.llm import exact_duplicates, near_duplicates, packing, personal_data, quality_model
from babillard.llm.tokenizer import default_vocabulary
from babillard.session import new_work_dir
from babillard.sources.tables import table_path


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject; it learns from the
    labels in ``folder``."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    return quality_model.keep_good(docs, quality_model.fit(docs, labels))


def exact_copies_dropped(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_duplicates.drop_duplicates(docs)


def near_copies_dropped(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar texts."""
    return near_duplicates.drop_duplicates(docs)


def personal_data_replaced(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the kind of personal data in its place."""
    return personal_data.redact(docs, personal_data.fit(docs))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packing.pack(docs, default_vocabulary())


STAGES = [
    ("quality classifier", good_quality),
    ("exact duplicates", exact_copies_dropped),
    ("near duplicates", near_copies_dropped),
    ("personal data", personal_data_replaced),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    work = new_work_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
