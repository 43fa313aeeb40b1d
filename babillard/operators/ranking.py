"""Counting and ranking: the leaderboards and their history.

Every count is a hash aggregate with a map-side partial step, so a hot key
(one title holding a tenth of all posts) is combined on each executor before
the shuffle.  Rankings order by count descending, then by key ascending in
code-point order with null last, so the cut at N is repeatable.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from babillard.operators.skew import join_groups
from babillard.session import materialize, ship_package


def ranking_order(key: str, n: str = "n") -> list[Column]:
    return [F.col(n).desc(), F.col(key).asc_nulls_last()]


def count_by(rows: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Occurrences per key combination (null keys form their own group)."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_n(counts: DataFrame, key: str, n: int, rank_type: str = "int") -> DataFrame:
    """The ``n`` first keys of ``counts`` (columns ``key``, ``n``) with their
    rank from 1.  Planned as a distributed top-k (TakeOrderedAndProject), so
    only ``n`` rows per partition ever reach the final step."""
    order = ranking_order(key)
    top = counts.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast(rank_type))
    return ranked.select("rank", key, F.col("n").cast("long").alias("n"))


def top_k_per_group(
    counts: DataFrame, group: str, key: str, k: int, rank_type: str = "int"
) -> DataFrame:
    """The ``k`` first keys of every ``group``.  The rank filter is planned as
    a window group limit on both sides of the shuffle, so a group with a huge
    number of keys sends only ``k`` rows per partition."""
    w = Window.partitionBy(group).orderBy(*ranking_order(key))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(group, F.col("rank").cast(rank_type).alias("rank"), key, F.col("n").cast("long").alias("n"))
    )


def rank_within(counts: DataFrame, group: str, key: str, rank_type: str = "int") -> DataFrame:
    """Every key of every ``group`` with its rank inside the group.  All rows are put
    in order by group and numbered; a rank is the distance to the first row of its
    group.  So a large group is spread over many tasks."""
    order = [F.col(group), *ranking_order(key)]
    rows = materialize(number_rows(counts.repartitionByRange(*order).sortWithinPartitions(*order), "_at"))
    groups = materialize(rows.groupBy(group).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_size")))
    return join_groups(rows, groups, [group], "_size").select(
        group, key, F.col("n").cast("long").alias("n"), F.expr("_at - _first + 1").cast(rank_type).alias("rank")
    )


def rank_all(counts: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Rank every key (1, 2, 3, ... without ties) without moving all rows to one
    task: range-partition by the ranking order, number rows inside each
    partition, and add the sizes of the partitions before it."""
    order = ranking_order(key)
    if partitions is None:
        partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = counts.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    return number_rows(rows, "rank", 1).select("rank", key, F.col("n").cast("long").alias("n"))


def number_rows(rows: DataFrame, name: str, first: int = 0) -> DataFrame:
    """``rows`` with a column ``name`` that counts them from ``first``, in the order
    of their partitions.  Only the sizes of the partitions meet in one task."""
    placed = materialize(
        rows.withColumn("_part", F.spark_partition_id()).withColumn("_seq", F.monotonically_increasing_id())
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    local = F.col("_seq") - F.shiftleft(F.col("_part").cast("long"), 33)
    return placed.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.lit(first) + F.col("_offset") + local).cast("long")
    ).drop("_part", "_seq", "_offset")


def running_totals(
    keyed: DataFrame, key: str, batch: str = "batch_id"
) -> DataFrame:
    """(key, batch, n): the key's total over all batches up to and including
    ``batch``, for every batch in which the key occurs.  The window holds one
    row per (key, active batch), so even a hot key's partition is bounded by
    the number of batches, not by its rows."""
    per_batch = count_by(keyed, key, batch, name="d")
    w = Window.partitionBy(key).orderBy(batch).rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(key, batch, F.sum("d").over(w).cast("long").alias("n"))


def _fold_schema(key_type: T.DataType) -> T.StructType:
    return T.StructType(
        [
            T.StructField("batch_id", T.LongType()),
            T.StructField("rank", T.IntegerType()),
            T.StructField("key", key_type),
            T.StructField("n", T.LongType()),
        ]
    )


def _make_fold(n: int):
    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        # kind 0: board carried in from earlier segments, 1: a key's new total
        # in this batch (already among the batch's n best), 2: a batch to emit.
        board: dict = {}
        out_b, out_r, out_k, out_n = [], [], [], []
        carry = pdf[pdf["kind"] == 0]
        for k, v in zip(carry["key"], carry["n"]):
            board[k] = int(v)
        rest = pdf[pdf["kind"] != 0].sort_values(["batch_id", "kind"], kind="stable")
        for b, kind, k, v in zip(rest["batch_id"], rest["kind"], rest["key"], rest["n"]):
            if kind == 1:
                if board.get(k, -1) < v:
                    board[k] = int(v)
                continue
            ranked = sorted(board.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:n]
            board = dict(ranked)
            for r, (kk, vv) in enumerate(ranked, start=1):
                out_b.append(int(b))
                out_r.append(r)
                out_k.append(kk)
                out_n.append(vv)
        return pd.DataFrame(
            {
                "batch_id": pd.Series(out_b, dtype="int64"),
                "rank": pd.Series(out_r, dtype="int32"),
                "key": pd.Series(out_k, dtype="object"),
                "n": pd.Series(out_n, dtype="int64"),
            }
        )

    return fold


def leaderboard_history(
    keyed: DataFrame,
    key: str,
    n: int,
    batches: DataFrame,
    batch: str = "batch_id",
    segment_batches: int | None = None,
) -> DataFrame:
    """The top ``n`` of the running totals as it stood after every batch of
    ``batches`` (idle keys included), from ``keyed`` rows (``batch``, ``key``).

    Totals never fall, so a key can only be on the board after batch b if it
    was among the ``n`` best of the keys updated at its last update.  Those
    candidates are few (at most ``n`` per batch).  Batches are cut into
    segments of about sqrt(#batches); each segment's best ``n`` is an
    aggregate, the board carried into a segment is the best ``n`` over the
    earlier segments' boards, and one grouped pass per segment replays its
    batches from that carried board.  No step holds more than one segment."""
    spark = keyed.sparkSession
    ship_package(spark)
    key_type = keyed.schema[key].dataType
    totals = running_totals(keyed, key, batch)
    # At most n candidates per batch; written once since three steps read them.
    cand = materialize(
        top_k_per_group(totals, batch, key, n).select(F.col(batch).alias("batch_id"), F.col(key).alias("key"), "n")
    )
    marks = batches.select(F.col(batch).alias("batch_id")).distinct()

    lo_hi = marks.agg(F.min("batch_id"), F.max("batch_id")).first()
    if lo_hi[0] is None:
        return spark.createDataFrame([], _fold_schema(key_type)).withColumnRenamed("key", key)
    if segment_batches is None:
        span = int(lo_hi[1]) - int(lo_hi[0]) + 1
        segment_batches = max(64, int(math.isqrt(span)) + 1)
    seg = F.floor(F.col("batch_id") / F.lit(segment_batches)).cast("long")
    cand = cand.withColumn("seg", seg)
    marks = marks.withColumn("seg", seg)
    last_seg = int(lo_hi[1]) // segment_batches

    # Best n of each segment: a key's segment value is its largest total there.
    seg_best = top_k_per_group(max_per(cand, ["seg", "key"]), "seg", "key", n)
    # Carry a segment's board into every later segment, then keep the best n.
    spread = seg_best.where(F.col("seg") < F.lit(last_seg)).select(
        F.explode(F.sequence(F.col("seg") + 1, F.lit(last_seg).cast("long"))).alias("seg"),
        "key",
        "n",
    )
    carried = top_k_per_group(max_per(spread, ["seg", "key"]), "seg", "key", n)

    fold_input = (
        carried.select("seg", F.lit(None).cast("long").alias("batch_id"), F.lit(0).alias("kind"), "key", "n")
        .unionByName(cand.select("seg", "batch_id", F.lit(1).alias("kind"), "key", "n"))
        .unionByName(
            marks.select(
                "seg", "batch_id", F.lit(2).alias("kind"), F.lit(None).cast(key_type).alias("key"),
                F.lit(None).cast("long").alias("n"),
            )
        )
    )
    boards = fold_input.groupBy("seg").applyInPandas(_make_fold(n), _fold_schema(key_type))
    return boards.select("batch_id", "rank", F.col("key").alias(key), "n")


def max_per(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Largest ``n`` per key combination."""
    return rows.groupBy(*keys).agg(F.max("n").alias("n"))
