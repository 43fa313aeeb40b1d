"""Graph views of who posts where: communities and influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babillard.operators import graph
from babillard.sources.tables import read_table


def author_topic_components(spark: SparkSession, folder: str) -> DataFrame:
    """Communities of authors: the connected groups of the graph linking each
    author to the titles posted in.  component = the smallest author name of
    the group; size = its number of authors."""
    posts = read_table(spark, folder, "forum_posts").where(F.col("auteur").isNotNull())
    author = F.concat(F.lit("0"), "auteur")
    title = F.concat(F.lit("1"), F.coalesce("topic", F.lit("")))
    # Authors sort before titles, so a group is named after its smallest author.
    labels = (
        graph.connected_components(posts.select(author.alias("a"), title.alias("b")).distinct())
        .where(F.col("node").startswith("0"))
        .select(F.expr("substring(node, 2)").alias("auteur"), F.expr("substring(component, 2)").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("auteur", "component", "size")


def author_topic_rank(spark: SparkSession, folder: str, damping: float = 0.85) -> DataFrame:
    """Influence of authors and topics: PageRank on the author-topic graph,
    edges weighted by post counts and walked both ways."""
    posts = read_table(spark, folder, "forum_posts")
    author = F.struct(F.lit("author").alias("kind"), F.col("auteur").alias("name"))
    topic = F.struct(F.lit("topic").alias("kind"), F.col("topic").alias("name"))
    w = (
        posts.where(F.col("auteur").isNotNull())
        .groupBy(author.alias("a"), topic.alias("t"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    edges = w.select(F.col("a").alias("src"), F.col("t").alias("dst"), "w").unionByName(
        w.select(F.col("t").alias("src"), F.col("a").alias("dst"), "w")
    )
    nodes = (
        posts.where(F.col("auteur").isNotNull())
        .select(author.alias("node"))
        .union(posts.select(topic.alias("node")))
    )
    scores = graph.weighted_pagerank(edges, damping, nodes=nodes)
    return scores.select(F.col("node.kind").alias("kind"), F.col("node.name").alias("node"), "score")
