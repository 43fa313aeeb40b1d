"""Iterative graph jobs on the author-topic graph, as DataFrame joins.

Each iteration is a join of edges with the current labels or scores and an
aggregation per node (partial aggregation first, so a topic with a huge
audience is combined on every executor before its shuffle).  The state
after every iteration is checkpointed to the shared folder, which bounds the
lineage and lets a job survive the loss of executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from babillard.session import materialize, ship_package

#: Edges that one task looks at together.
EDGES = 1 << 19


def smallest_in_reach(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` nodes the smallest one connected to it by edges between
    ``a`` and ``b``."""
    low = np.arange(n)
    while True:
        best = np.minimum(low[a], low[b])
        new = low.copy()
        for side in (a, b, low[a], low[b]):
            np.minimum.at(new, side, best)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges replaced, as far as one task sees them, by one from each node to the
    smallest in reach."""

    def stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        edges = pa.Table.from_batches(held)
        kind = edges.schema.field("a").type
        ends = np.array([*edges["a"].to_pylist(), *edges["b"].to_pylist()], object)
        names, which = np.unique(ends, return_inverse=True)
        low = smallest_in_reach(*np.split(which, 2), len(names))
        apart = np.flatnonzero(low != np.arange(len(low)))
        return pa.RecordBatch.from_arrays([pa.array(names[x].tolist(), kind) for x in (apart, low[apart])], names=["a", "b"])

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= EDGES:
            yield stars(held)
            held, n = [], 0
    if n:
        yield stars(held)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the undirected ``edges`` (a, b):
    component is the smallest node that can be reached.  Nodes may be numbers,
    strings or binary.

    Each task first connects what its own edges connect, which leaves little for
    the steps over all of them.  Every step hangs each node's neighbours on the smallest one in reach, in
    turn those above the node and those below it, until the edges form stars
    around the components' smallest nodes.  That takes a number of steps in
    the order of the logarithm of the longest path, and no step holds more
    edges than the graph has.  Links of a popular node are only ever joined
    with one row for that node."""
    loops = edges.select("a").union(edges.select("b")).distinct().toDF("node")
    nodes = materialize(loops)
    ship_package(edges.sparkSession)
    stars = materialize(edges.select("a", "b").mapInArrow(_stars, edges.select("a", "b").schema).distinct())
    before = None
    while True:
        both = stars.union(stars.select("b", "a")).toDF("u", "v")
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        above = both.where("v > u").join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        low = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(low, "a")
        stars = materialize(
            below.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(low.select("a", F.col("m").alias("b")))
            .where("a <> b")
            .distinct()
        )
        # The edges as a set, in three numbers.
        name = F.xxhash64("a", "b")
        now = stars.agg(F.count(F.lit(1)), F.bit_xor(name), F.sum(F.shiftright(name, 20))).first()
        if now == before:
            break
        before = now
    return nodes.join(stars.toDF("node", "component"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )


def weighted_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 300,
    nodes: DataFrame | None = None,
    checkpoint_every: int = 10,
) -> DataFrame:
    """(node, score): stationary distribution of a walk that, with probability
    ``damping``, follows an out-edge chosen in proportion to its weight and
    otherwise jumps to a node chosen uniformly.  ``edges`` is (src, dst, w)
    and must hold both directions of an undirected edge.  Nodes without
    edges (``nodes`` may list them) spread their mass uniformly.  Scores sum
    to 1.

    Each step reads the previous scores once (a join with the transition
    weights and a sum per node), so steps chain lazily; every
    ``checkpoint_every`` steps the scores are written to the shared folder,
    which cuts the lineage, and the iteration stops once the scores moved
    less than ``tol`` (L1) since the previous checkpoint."""
    if nodes is None:
        nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
    nodes = materialize(nodes.distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("score"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    trans = materialize(
        edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    )
    has_out = trans.select(F.col("src").alias("node"), F.lit(False).alias("dangles")).distinct()
    flags = materialize(
        nodes.join(has_out, "node", "left").select("node", F.coalesce("dangles", F.lit(True)).alias("dangles"))
    )
    dangling_nodes = flags.where("dangles").count()
    zero = flags.select("node", F.lit(0.0).alias("inflow"))
    scores = materialize(flags.select("node", F.lit(1.0 / n).alias("score")))
    checkpointed = scores
    dangling = 1.0 * dangling_nodes / n
    for step in range(1, max_iter + 1):
        base = (1.0 - damping) / n + damping * dangling / n
        flow = (
            trans.join(scores.withColumnRenamed("node", "src"), "src")
            .select(F.col("dst").alias("node"), (F.col("p") * F.col("score")).alias("inflow"))
        )
        scores = (
            zero.unionByName(flow)
            .groupBy("node")
            .agg((F.lit(base) + F.lit(damping) * F.sum("inflow")).alias("score"))
        )
        if dangling_nodes:
            # Dangling mass moves every step: keep it exact by cutting here.
            scores = materialize(scores)
            dangling = scores.join(flags.where("dangles"), "node").agg(F.sum("score")).first()[0] or 0.0
        if step % checkpoint_every == 0 or step == max_iter:
            scores = materialize(scores)
            delta = (
                scores.join(checkpointed.withColumnRenamed("score", "old"), "node")
                .agg(F.sum(F.abs(F.col("score") - F.col("old"))))
                .first()[0]
            )
            checkpointed = scores
            if delta < tol:
                break
    return scores
