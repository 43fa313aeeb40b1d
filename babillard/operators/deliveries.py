"""Repeated deliveries of the same post id.

An id of 0 means the wire record had no id; such rows name no post and are
never merged.  Every aggregate here is partial on the map side, so an id
delivered a huge number of times never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from babillard.functions.text import batch_id


def repeated_deliveries(posts: DataFrame) -> DataFrame:
    """(id, deliveries, first_received_at, last_received_at, same_batch) for
    every non-zero id occurring in two or more rows."""
    b = batch_id("received_at")
    return (
        posts.where(F.col("id") != 0)
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            (F.min(b) == F.max(b)).alias("same_batch"),
        )
        .where(F.col("deliveries") >= 2)
    )


def first_deliveries(posts: DataFrame, order: str = "received_at") -> DataFrame:
    """Each non-zero id once, the row with the smallest ``order`` (ties: any
    one of them); rows with id 0 are all kept."""
    cols = posts.columns
    firsts = (
        posts.where(F.col("id") != 0)
        .groupBy("id")
        .agg(F.min_by(F.struct(*cols), F.col(order)).alias("_first"))
        .select("_first.*")
    )
    return firsts.unionByName(posts.where(F.col("id") == 0))
