"""Jobs on fetched forum pages: extraction, discovery and ingestion.

Topic pages are parsed once per job and the observations (one row per post
block per visit) are written to the job's work folder before any step that
reads them twice.  Ingestion turns overlapping snapshots into a feed of new
posts with a per-title high-water bookmark (see ``operators.bookmarks``),
publishes the new posts as JSON lines and saves the bookmarks atomically.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babillard.functions.text import STICKER_PREFIX
from babillard.operators import bookmarks as bm
from babillard.operators import extract, keys, ranking
from babillard.operators.sequence import previous_value
from babillard.schema import BOOKMARKS
from babillard.session import new_work_dir
from babillard.sources import feed, html
from babillard.sources.tables import latest_version, path_exists, read_latest, read_table, touch, write_version, write_whole

POST_COLUMNS = ["page_id", "pos", "id", "hour", "topic", "auteur", "message", "stickers"]

# White space trimmed by title comparisons (Unicode white space, as str.strip).
_TRIM = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def parsed_topic_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Topic pages parsed once, with url, fetch time and a SHA-256 digest of
    the html carried along."""
    pages = read_table(spark, folder, "topic_pages").select(
        "page_id", "url", "fetched_at", F.sha2("html", 256).alias("html_sha256"), "html"
    )
    return html.parse_topic_pages(pages)


def topic_observations(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Observations of every topic page (see ``operators.extract``), with the
    page's url.  With ``work`` they are written there once and read back, so
    later steps never parse a page again."""
    obs = extract.observations(parsed_topic_pages(spark, folder), keep=["url"])
    if work is None:
        return obs
    obs.write.parquet(f"{work}/observations")
    return spark.read.parquet(f"{work}/observations")


def extract_post_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """One observation per post block of every topic page, with its position
    and an error code for blocks that fail extraction."""
    return topic_observations(spark, folder).select(*extract.OBSERVATION_COLUMNS)


def extraction_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, pages and distinct integer data-ids per extraction error code
    (null: valid blocks)."""
    return (
        topic_observations(spark, folder)
        .groupBy("error")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.countDistinct("page_id").alias("pages"),
            F.countDistinct("block_id").alias("distinct_ids"),
        )
    )


def topic_links(spark: SparkSession, folder: str) -> DataFrame:
    """Topic links of every index page (first, pinned link dropped)."""
    index = read_table(spark, folder, "index_pages").select("page_id", "fetched_at", "html")
    return extract.topic_links(html.parse_index_pages(index).select("page_id", "hrefs"))


def discover_topic_links(spark: SparkSession, folder: str) -> DataFrame:
    """Absolute topic URLs listed on the index pages, written as the crawl
    queue table and returned."""
    out = f"{new_work_dir(spark, 'discover_topic_links')}/topic_links"
    topic_links(spark, folder).write.parquet(out)
    return spark.read.parquet(out)


def _saved_bookmarks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bookmarks")


def attach_bookmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid block with its title's saved bookmark (0 without one)."""
    valid = extract.valid_blocks(topic_observations(spark, folder))
    return bm.attach_bookmarks(valid, _saved_bookmarks(spark, folder)).select(
        "page_id", "pos", "id", "topic", "last_id"
    )


def newer_than_bookmark(spark: SparkSession, folder: str) -> DataFrame:
    """Valid blocks strictly newer than their title's saved bookmark; the
    bookmark does not move between pages."""
    valid = extract.valid_blocks(topic_observations(spark, folder))
    attached = bm.attach_bookmarks(valid, _saved_bookmarks(spark, folder))
    return attached.where(F.col("id") > F.col("last_id")).select(*POST_COLUMNS)


def advance_bookmarks(spark: SparkSession, folder: str) -> DataFrame:
    """The saved bookmarks merged (upsert by title) with the high-water marks
    of all topic pages, written atomically as the new bookmarks table."""
    valid = extract.valid_blocks(topic_observations(spark, folder))
    merged = bm.advanced_bookmarks(valid, _saved_bookmarks(spark, folder))
    table = f"{new_work_dir(spark, 'advance_bookmarks')}/bookmarks"
    return spark.read.parquet(write_version(merged, table))


def _publish_run(spark: SparkSession, state: str, run: str) -> None:
    """Add run ``run``'s new posts to the feed as JSON lines, all at once and only
    once, then record that they are published."""
    emitted = spark.read.parquet(f"{state}/runs/{run}/emitted")
    write_whole(feed.encode_posts(emitted), f"{state}/feed/run=r{run}", "text")
    touch(spark, f"{state}/runs/{run}/_PUBLISHED")


def _finish_interrupted_run(spark: SparkSession, state: str) -> None:
    """If the last run saved its bookmarks but stopped before publishing its
    posts, publish them now: the bookmarks already count them as sent."""
    version = latest_version(spark, f"{state}/bookmarks")
    if version is None:
        return
    run = version.rsplit("-", 1)[-1]
    if path_exists(spark, f"{state}/runs/{run}/emitted/_SUCCESS") and not path_exists(
        spark, f"{state}/runs/{run}/_PUBLISHED"
    ):
        _publish_run(spark, state, run)


def ingest(
    spark: SparkSession,
    pages: DataFrame | None,
    state: str,
    start: DataFrame | None = None,
    advance: str = "max",
    observations: DataFrame | None = None,
) -> DataFrame:
    """Ingest topic page snapshots into new posts.

    ``state`` is the job's folder: it holds the feed (``state/feed``, JSON
    lines appended per run), the bookmarks table (``state/bookmarks``,
    replaced atomically per run) and each run's new posts
    (``state/runs/<run>``).  The bookmarks start from ``start`` when given,
    else from the folder's latest saved bookmarks, else at 0; a rerun over
    the same pages therefore emits nothing.  A run commits in order: new
    posts, bookmarks, feed lines, a published marker; a run stopped between
    its bookmarks and its marker is published by the next one, so each post
    reaches the feed once.  Returns the emitted posts of this run."""
    _finish_interrupted_run(spark, state)
    run = f"{time.time_ns():020d}{uuid.uuid4().hex[:8]}"
    if observations is None:
        obs = extract.observations(html.parse_topic_pages(pages), keep=["url"])
        obs.write.parquet(f"{state}/runs/{run}/observations")
        observations = spark.read.parquet(f"{state}/runs/{run}/observations")
    if start is None:
        start = read_latest(spark, f"{state}/bookmarks", BOOKMARKS)
    valid = extract.valid_blocks(observations)
    bm.new_posts(valid, advance, start).select(*POST_COLUMNS).write.parquet(f"{state}/runs/{run}/emitted")
    write_version(bm.advanced_bookmarks(valid, start, advance), f"{state}/bookmarks", tag=run)
    _publish_run(spark, state, run)
    return spark.read.parquet(f"{state}/runs/{run}/emitted")


def ingest_topic_pages(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """New posts from repeated snapshots of topic pages, bookmarks from 0 (or
    from ``state``'s saved bookmarks on a rerun); publishes the posts as JSON
    lines and saves the bookmarks."""
    state = state or new_work_dir(spark, "ingest_topic_pages")
    pages = read_table(spark, folder, "topic_pages").select("page_id", "url", "html")
    return ingest(spark, pages, state)


def resume_ingest(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Ingestion restarted from the saved ``bookmarks`` table: only posts newer
    than each title's saved bookmark are emitted, and the advanced bookmarks
    are merged back (saved titles without pages keep their value)."""
    state = state or new_work_dir(spark, "resume_ingest")
    saved = read_latest(spark, f"{state}/bookmarks", BOOKMARKS)
    if saved is None:
        saved = _saved_bookmarks(spark, folder)
    pages = read_table(spark, folder, "topic_pages").select("page_id", "url", "html")
    return ingest(spark, pages, state, start=saved)


def new_posts_last_block(spark: SparkSession, folder: str) -> DataFrame:
    """Emissions under the original bookmark rule: the bookmark moves only
    when a page's last block is valid and new, so pages can re-emit posts."""
    work = new_work_dir(spark, "new_posts_last_block")
    valid = extract.valid_blocks(topic_observations(spark, folder, work))
    return bm.new_posts(valid, "last_block").select("page_id", "pos", "id", "topic")


def last_block_repeat_emissions(spark: SparkSession, folder: str) -> DataFrame:
    """(topic, id) pairs the original bookmark rule emits more than once."""
    work = new_work_dir(spark, "last_block_repeat_emissions")
    valid = extract.valid_blocks(topic_observations(spark, folder, work))
    return (
        bm.new_posts(valid, "last_block")
        .groupBy("topic", "id")
        .agg(
            F.count(F.lit(1)).alias("times"),
            F.min("page_id").alias("first_page_id"),
            F.max("page_id").alias("last_page_id"),
        )
        .where(F.col("times") >= 2)
    )


def page_titles(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """(page_id, url, fetched_at, html_sha256, has_title, title) of every
    topic page.  With ``work`` they are written there once and read back."""
    titles = parsed_topic_pages(spark, folder).drop("blocks")
    if work is None:
        return titles
    titles.write.parquet(f"{work}/titles")
    return spark.read.parquet(f"{work}/titles")


def stale_bookmarks(spark: SparkSession, folder: str) -> DataFrame:
    """Saved bookmarks whose title no page carries, and whether the title
    matches a page title once white space is trimmed on both sides."""
    pages = page_titles(spark, folder, new_work_dir(spark, "stale_bookmarks"))
    titles = pages.where("has_title").select(F.col("title").alias("topic")).distinct()
    trimmed = titles.select(F.regexp_replace("topic", _TRIM, "").alias("_trimmed")).distinct()
    stale = _saved_bookmarks(spark, folder).join(titles, "topic", "left_anti")
    return (
        stale.withColumn("_trimmed", F.regexp_replace("topic", _TRIM, ""))
        .join(trimmed.withColumn("_hit", F.lit(True)), "_trimmed", "left")
        .select("topic", "last_id", F.coalesce("_hit", F.lit(False)).alias("trimmed_match"))
    )


def shared_title_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Titles carried by pages of two or more distinct topic URLs."""
    return (
        page_titles(spark, folder)
        .where("has_title")
        .groupBy(F.col("title").alias("topic"))
        .agg(F.countDistinct("url").alias("urls"), F.count(F.lit(1)).alias("pages"))
        .where(F.col("urls") >= 2)
    )


def title_hidden_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks emitted when bookmarks are kept per URL but not when kept per
    title: posts hidden by topics that share a title."""
    work = new_work_dir(spark, "title_hidden_posts")
    valid = extract.valid_blocks(topic_observations(spark, folder, work))
    by_url = bm.new_posts(valid, "max", group="url")
    by_title = bm.new_posts(valid, "max", group="topic").select("page_id", "pos")
    return by_url.join(by_title, ["page_id", "pos"], "left_anti").select("page_id", "pos", "id", "topic", "url")


def _emitted(spark: SparkSession, folder: str, work: str) -> tuple[DataFrame, DataFrame]:
    valid = extract.valid_blocks(topic_observations(spark, folder, work))
    return valid, bm.new_posts(valid, "max")


def lower_id_dropped_posts(spark: SparkSession, folder: str) -> DataFrame:
    """(topic, id) pairs seen as valid blocks that ingestion never emits."""
    valid, emitted = _emitted(spark, folder, new_work_dir(spark, "lower_id_dropped_posts"))
    seen = valid.groupBy("topic", "id").agg(
        F.min("page_id").alias("first_page_id"), F.countDistinct("page_id").alias("snapshots")
    )
    return seen.join(emitted.select("topic", "id").distinct(), ["topic", "id"], "left_anti")


def replayed_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Titled pages with valid blocks of which ingestion emits nothing."""
    valid, emitted = _emitted(spark, folder, new_work_dir(spark, "replayed_visits"))
    pages = valid.groupBy("page_id", "url", "topic").agg(F.count(F.lit(1)).alias("valid_blocks"))
    return pages.join(emitted.select("page_id").distinct(), "page_id", "left_anti")


def unvisited_topic_links(spark: SparkSession, folder: str) -> DataFrame:
    """Topic URLs listed on index pages but never fetched as topic pages."""
    fetched = read_table(spark, folder, "topic_pages").select("url").distinct()
    return (
        topic_links(spark, folder)
        .join(fetched, "url", "left_anti")
        .groupBy("url")
        .agg(F.count(F.lit(1)).alias("times_listed"), F.min("page_id").alias("first_page_id"))
    )


def index_listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often, on how many index pages and over which fetch times each
    topic URL is listed."""
    index = read_table(spark, folder, "index_pages").select("page_id", "fetched_at", "html")
    parsed = html.parse_index_pages(index)
    links = parsed.select("page_id", "fetched_at", F.posexplode("hrefs").alias("pos", "href")).where(
        F.col("pos") >= 1
    )
    return links.groupBy(F.concat(F.lit(extract.FORUM_BASE_URL), "href").alias("url")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("page_id").alias("pages"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def topic_fetch_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic URL: fetches, distinct titles, untitled fetches, fetches
    identical to the URL's previous fetch, and the fetch time range."""
    titles = page_titles(spark, folder, new_work_dir(spark, "topic_fetch_stats"))
    prev = previous_value(titles.select("url", "page_id", "html_sha256"), "url", "page_id", "html_sha256")
    return (
        titles.join(prev, ["url", "page_id"])
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.countDistinct("title").alias("titles"),
            F.count(F.when(~F.col("has_title"), 1)).alias("untitled"),
            F.count(F.when(F.col("previous") == F.col("html_sha256"), 1)).alias("identical_repeats"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )


def pages_to_top_stickers(
    spark: SparkSession, folder: str, n: int = 15, prefix: str = STICKER_PREFIX
) -> DataFrame:
    """End to end: ingest new posts from topic snapshots (publishing them and
    saving bookmarks), then the ``n`` most posted hosted stickers among them,
    written as the leaderboard table."""
    state = new_work_dir(spark, "pages_to_top_stickers")
    pages = read_table(spark, folder, "topic_pages").select("page_id", "url", "html")
    posts = ingest(spark, pages, state)
    board = ranking.top_n(ranking.count_by(keys.sticker_occurrences(posts, prefix), "sticker"), "sticker", n)
    board.write.parquet(f"{state}/leaderboard")
    return spark.read.parquet(f"{state}/leaderboard")
