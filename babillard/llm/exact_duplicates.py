"""Exact deduplication against keyed state that survives between runs.

Arriving documents are read as a stream of digests.  The state store, kept on
disk by RocksDB and never expired, holds for each digest the document to keep,
where its content lies and how many documents have it.  Digests only propose
duplicates: the full texts behind each digest are compared before a document is
dropped.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from babillard.session import materialize, new_work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PLACE = "struct<file:string,row:bigint>"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and all else as it is; null is empty."""
    text = F.coalesce(text, F.lit(""))
    # Of plain ASCII, lower() changes the same letters and is much faster.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def sha256(content: Column) -> Column:
    """The digest used unless another one is given."""
    return F.sha2(content, 256)


def _place(docs: DataFrame) -> Column:
    at = docs.metadataColumn("_metadata")
    return F.struct(at["file_path"].alias("file"), at["row_index"].alias("row"))


def placed(docs: DataFrame) -> DataFrame:
    """``docs`` with ``place``: the file and row that hold each document."""
    return docs.select("*", _place(docs).alias("place"))


def without(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``docs`` without the rows at ``places``, its columns as they are."""
    rows = docs.select(F.struct("*").alias("doc"), _place(docs).alias("place"))
    return rows.join(places, "place", "left_anti").select("doc.*")


@contextlib.contextmanager
def _on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams that start in here keep their state in RocksDB, and close each
    store once its batch is saved: no further batch waits for it."""
    settings = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def groups(docs: DataFrame, state: str | None = None, digest=sha256) -> DataFrame:
    """One row per document: ``doc_id``, ``place``, ``keep_id``, ``group_size``,
    ``kept`` and ``digest``.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty.  Of equal texts the row with the largest ``doc_id`` stays, of
    repeated ``doc_id``s the one stored last; a null ``doc_id`` is the
    smallest.  ``docs`` must be read from files.  With the ``state`` folder of
    an earlier call, its documents count as well, and documents that it kept may
    be superseded; pass each document once.  ``digest`` may be weak: texts of this
    call that share a digest but differ are told apart by their full content."""
    spark = docs.sparkSession
    state = state or new_work_dir(spark, "exact-duplicates")
    rows = placed(docs.select("doc_id", "text")).withColumn("content", normalised(F.col("text")))
    rows = rows.select("doc_id", "place", "content", digest(F.col("content")).cast("string").alias("digest"))
    batch = f"{state}/arrivals/{uuid.uuid4().hex}"
    rows.select("doc_id", "place", "digest").write.parquet(batch)

    schema = f"doc_id bigint, place {PLACE}, digest string"
    arrivals = spark.readStream.schema(schema).parquet(f"{state}/arrivals/*")
    held = arrivals.groupBy("digest").agg(F.max(F.struct("doc_id", "place")), F.count(F.lit(1)))
    with _on_disk(spark):
        # The state is the result; nothing else is emitted.
        held.writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{state}/state").trigger(
            availableNow=True
        ).start().awaitTermination()
    known = (
        spark.read.format("statestore").load(f"{state}/state").select("key.*", "value.*").toDF("digest", "keep", "group_size")
    )

    # Full texts of each digest: equal if the smallest and the largest agree.
    clashing = materialize(
        rows.groupBy("digest")
        .agg(F.min("content").alias("low"), F.max("content").alias("high"))
        .where("low <> high")
        .select("digest")
    )
    same = spark.read.schema(schema).parquet(batch).join(known, "digest")
    if not clashing.isEmpty():
        apart = rows.join(clashing, "digest")
        by_text = apart.groupBy("content").agg(
            F.max(F.struct("doc_id", "place")).alias("keep"), F.count(F.lit(1)).alias("group_size")
        )
        same = same.join(clashing, "digest", "left_anti").unionByName(apart.join(by_text, "content").drop("content"))
    return same.select(
        "doc_id", "place", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("place") == F.col("keep.place")).alias("kept"), "digest",
    )


def drop_duplicates(docs: DataFrame, state: str | None = None) -> DataFrame:
    """``docs`` without the rows that ``groups`` does not keep."""
    return without(docs, groups(docs, state).where("not kept").select("place"))
