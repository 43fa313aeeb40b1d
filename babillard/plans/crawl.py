"""How well the crawler follows the forum, and who answers whom on its pages.

A topic page shows only the latest posts of its topic.  Successive pages of a
URL should therefore overlap; where they don't, posts may have been missed.
Topics are told apart by URL here, not by title.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from babillard.operators import extract
from babillard.operators.bookmarks import running_max_before
from babillard.plans.pages import topic_observations
from babillard.session import materialize, new_work_dir
from babillard.sources.tables import read_table


def page_overlaps(posts: DataFrame) -> DataFrame:
    """For every page of ``posts`` (``url``, ``page_id``, ``id``) that has an earlier
    one of its URL: the distinct ids ``shown``, those ``known`` from any earlier page,
    the largest id before it, and whether there is a ``gap`` between both.

    An id is new on the first page that shows it and known on all others, so the
    known ones are counted without comparing pages.  Both aggregates start before
    the shuffle, and the largest id is carried over segments of pages: a URL may
    hold most pages, and a post may stand on all pages of its URL."""
    pages = materialize(
        posts.groupBy("url", "page_id").agg(
            F.countDistinct("id").alias("shown"), F.min("id").alias("lowest"), F.max("id").alias("highest")
        )
    )
    first_shown = posts.groupBy("url", "id").agg(F.min("page_id").alias("page_id"))
    new = first_shown.groupBy("url", "page_id").agg(F.count(F.lit(1)).alias("new"))
    before = running_max_before(pages, "url", "page_id", "highest").where(F.col("before").isNotNull())
    return (
        pages.join(before, ["url", "page_id"])
        .join(new, ["url", "page_id"], "left")
        .select(
            "page_id",
            "url",
            "shown",
            (F.col("shown") - F.coalesce("new", F.lit(0))).alias("known"),
            F.col("before").alias("last_seen_id"),
            (F.col("lowest") > F.col("before")).alias("gap"),
        )
    )


def crawl_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Whether topics are fetched often enough: how far each topic page overlaps
    the posts seen before, and where posts may have been missed."""
    observed = topic_observations(spark, folder, new_work_dir(spark, "crawl_completeness"))
    return page_overlaps(extract.valid_blocks(observed).select("url", "page_id", "id"))


def topic_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic URL the first and last post id, posts per fetch and the mean time
    between fetches, to tune how often a topic is visited.  Topics without any
    post have null ids."""
    at = F.unix_micros("fetched_at")
    fetches = read_table(spark, folder, "topic_pages").groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"), (F.max(at) - F.min(at)).alias("span")
    )
    posts = extract.valid_blocks(topic_observations(spark, folder)).groupBy("url").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id"), F.countDistinct("id").alias("posts")
    )
    n = F.coalesce("posts", F.lit(0).cast("long"))
    # The times between neighbouring fetches add up to the time from first to last.
    interval = F.when(F.col("fetches") > 1, F.col("span") / (F.col("fetches") - 1) / 1e6)
    return fetches.join(posts, "url", "left").select(
        "url", "fetches", "first_id", "last_id", n.alias("posts"),
        (n / F.col("fetches")).alias("posts_per_fetch"), interval.alias("mean_interval_s"),
    )


def reply_network(spark: SparkSession, folder: str) -> DataFrame:
    """The forum's social network: how often, and in how many topics, each author
    posts directly after another one.  Pages overlap, so the same two posts count
    once per URL; a block that can't be read answers nothing and isn't answered."""
    previous = F.lag(F.struct("id", "auteur", "error")).over(Window.partitionBy("page_id").orderBy("pos"))
    blocks = topic_observations(spark, folder).select("page_id", "url", "pos", "id", "auteur", "error")
    answers = (
        blocks.withColumn("previous", previous)
        .where("error IS NULL AND previous IS NOT NULL AND previous.error IS NULL AND auteur <> previous.auteur")
        .select("url", "id", "auteur", F.col("previous.id").alias("answered_id"), F.col("previous.auteur").alias("answered"))
        .distinct()
    )
    per_topic = answers.groupBy("auteur", "answered", "url").agg(F.count(F.lit(1)).alias("n"))
    return per_topic.groupBy("auteur", "answered").agg(
        F.sum("n").alias("answers"), F.count(F.lit(1)).alias("topics")
    )
