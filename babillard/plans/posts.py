"""Per-post views and profiles of the stored feed (``forum_posts``).

Rendering, flattening into keys, deliveries (duplicates), activity profiles
and data-quality checks.  ``*_SQL`` constants state the same results in
plain SQL over the table views, as executable specifications for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from babillard.functions.text import (
    STICKER_PREFIX,
    batch_id,
    render_post,
    stickers_as_string,
    url_host,
    window_start,
)
from babillard.operators import deliveries, keys, quality
from babillard.session import new_work_dir
from babillard.sources.tables import read_table

# The author followed by the author feed jobs unless another is given.
DEFAULT_AUTHOR = "Zorbalune"

_SQL_BATCH = "CAST(floor(epoch_us(received_at) / 3000000) AS BIGINT)"
_SQL_RENDER = (
    "array_to_string(list_transform([hour, topic, auteur, message] || coalesce(stickers, []), "
    "lambda x: coalesce(x, 'null')), chr(10))"
)


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forum_posts")


def render_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored post with its multi-line display text."""
    return _posts(spark, folder).select("id", "received_at", render_post().alias("text"))


RENDER_POSTS_SQL = f"SELECT id, received_at, {_SQL_RENDER} AS text FROM forum_posts"


def stickers_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored post's stickers as one space-terminated string."""
    return _posts(spark, folder).select("id", "received_at", stickers_as_string().alias("stickers_text"))


STICKERS_TEXT_SQL = """
SELECT id, received_at,
       coalesce(array_to_string(list_transform(stickers, lambda s: coalesce(s, 'null') || ' '), ''), '') AS stickers_text
FROM forum_posts
"""


def author_feed(spark: SparkSession, folder: str, author: str = DEFAULT_AUTHOR) -> DataFrame:
    """Every stored post of ``author`` (exact match) with its display text;
    repeated deliveries stay repeated."""
    posts = _posts(spark, folder).where(F.col("auteur") == F.lit(author))
    return posts.select("id", "received_at", render_post().alias("text"))


AUTHOR_FEED_SQL = f"SELECT id, received_at, {_SQL_RENDER} AS text FROM forum_posts WHERE auteur = 'Zorbalune'"


def author_feed_preview(
    spark: SparkSession, folder: str, author: str = DEFAULT_AUTHOR, limit: int = 10
) -> DataFrame:
    """Console view of an author's posts: per arrival batch at most ``limit``
    posts, lowest ids first."""
    posts = _posts(spark, folder).where(F.col("auteur") == F.lit(author))
    w = Window.partitionBy("batch_id").orderBy("id")
    return (
        posts.withColumn("batch_id", batch_id("received_at"))
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= limit)
        .select("batch_id", "id", render_post().alias("text"))
    )


def sticker_occurrences(spark: SparkSession, folder: str, prefix: str = STICKER_PREFIX) -> DataFrame:
    """One row per hosted sticker occurrence with its position in the post."""
    occ = keys.sticker_occurrences(_posts(spark, folder), prefix, keep=["id", "received_at"])
    return occ.select("id", "received_at", F.col("pos").cast("int").alias("pos"), "sticker")


STICKER_OCCURRENCES_SQL = """
SELECT id, received_at, CAST(pos - 1 AS INTEGER) AS pos, sticker FROM (
  SELECT id, received_at, unnest(stickers) AS sticker, unnest(range(1, len(stickers) + 1)) AS pos
  FROM forum_posts WHERE stickers IS NOT NULL)
WHERE starts_with(sticker, 'https://img.stickers.example')
"""


def long_word_tokens(spark: SparkSession, folder: str, min_len: int = 5) -> DataFrame:
    """One row per message word of at least ``min_len`` UTF-16 units, with its
    index in the space split."""
    words = keys.word_tokens(_posts(spark, folder), min_len, keep=["id", "received_at"])
    return words.select("id", "received_at", F.col("pos").cast("int").alias("pos"), "word")


LONG_WORD_TOKENS_SQL = """
SELECT id, received_at, CAST(pos - 1 AS INTEGER) AS pos, word FROM (
  SELECT id, received_at, unnest(string_split(message, ' ')) AS word,
         unnest(range(1, len(string_split(message, ' ')) + 1)) AS pos
  FROM forum_posts WHERE message IS NOT NULL)
WHERE word <> ''
  AND length(word) + length(regexp_replace(word, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) >= 5
"""


def author_topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and distinct post ids per (author, topic title)."""
    return (
        _posts(spark, folder)
        .groupBy("auteur", "topic")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("id").alias("distinct_ids"))
    )


AUTHOR_TOPIC_COUNTS_SQL = """
SELECT auteur, topic, count(*) AS n, count(DISTINCT id) AS distinct_ids FROM forum_posts GROUP BY ALL
"""


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Post ids delivered more than once, with first and last arrival and
    whether all deliveries fell in one batch."""
    return deliveries.repeated_deliveries(_posts(spark, folder))


REPEATED_DELIVERIES_SQL = f"""
SELECT id, count(*) AS deliveries, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT {_SQL_BATCH}) = 1 AS same_batch
FROM forum_posts WHERE id <> 0 GROUP BY id HAVING count(*) >= 2
"""


def first_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated posts: each id once, at its first arrival (id 0 rows all
    kept); written as a Parquet table and returned."""
    out = new_work_dir(spark, "first_deliveries")
    deliveries.first_deliveries(_posts(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)


def author_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per author: posts, distinct posts, topics, first and last arrival."""
    return (
        _posts(spark, folder)
        .groupBy("auteur")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.countDistinct("id").alias("distinct_ids"),
            F.countDistinct("topic").alias("topics"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )


AUTHOR_ACTIVITY_SPAN_SQL = """
SELECT auteur, count(*) AS n, count(DISTINCT id) AS distinct_ids, count(DISTINCT topic) AS topics,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM forum_posts GROUP BY auteur
"""


def hourly_topic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per topic title in each UTC hour of arrival."""
    return (
        _posts(spark, folder)
        .groupBy(window_start("received_at").alias("window_start"), "topic")
        .agg(F.count(F.lit(1)).alias("n"))
    )


HOURLY_TOPIC_COUNTS_SQL = """
SELECT make_timestamptz(CAST(floor(epoch_us(received_at) / 3600000000) AS BIGINT) * 3600000000) AS window_start,
       topic, count(*) AS n
FROM forum_posts GROUP BY ALL
"""


def sticker_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Each sticker string's first arrival (time and batch), occurrences and
    distinct posts using it."""
    occ = keys.sticker_occurrences(_posts(spark, folder), prefix=None, keep=["id", "received_at"])
    return (
        occ.groupBy("sticker")
        .agg(
            F.min("received_at").alias("first_received_at"),
            F.count(F.lit(1)).alias("n"),
            F.countDistinct("id").alias("posts"),
        )
        .select("sticker", "first_received_at", batch_id("first_received_at").alias("first_batch_id"), "n", "posts")
    )


STICKER_FIRST_SEEN_SQL = """
SELECT sticker, min(received_at) AS first_received_at,
       CAST(floor(epoch_us(min(received_at)) / 3000000) AS BIGINT) AS first_batch_id,
       count(*) AS n, count(DISTINCT id) AS posts
FROM (SELECT id, received_at, unnest(stickers) AS sticker FROM forum_posts)
WHERE sticker IS NOT NULL GROUP BY sticker
"""


def sticker_host_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sticker use per image host (null for relative paths and other schemes)."""
    occ = keys.sticker_occurrences(_posts(spark, folder), prefix=None)
    return occ.groupBy(url_host("sticker").alias("host")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("sticker").alias("distinct_stickers")
    )


STICKER_HOST_COUNTS_SQL = """
SELECT CASE WHEN regexp_matches(sticker, '^(?i)https?://')
            THEN lower(regexp_extract(sticker, '^(?i)https?://([^/?#]*)', 1)) END AS host,
       count(*) AS n, count(DISTINCT sticker) AS distinct_stickers
FROM (SELECT unnest(stickers) AS sticker FROM forum_posts) WHERE sticker IS NOT NULL GROUP BY 1
"""


def author_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Author names that differ only by letter case."""
    return quality.case_variants(_posts(spark, folder), "auteur")


def title_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Topic titles equal after trimming, NFC normalisation and lower-casing."""
    return quality.title_variants(_posts(spark, folder), "topic")


def message_length_by_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic title: posts, empty messages, mean and longest message length
    in code points."""
    length = F.length("message")
    return _posts(spark, folder).groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("message") == "", 1)).alias("empty"),
        F.avg(length).alias("mean_len"),
        F.max(length).cast("long").alias("max_len"),
    )


MESSAGE_LENGTH_BY_TOPIC_SQL = """
SELECT topic, count(*) AS n_rows, count(*) FILTER (WHERE message = '') AS empty,
       avg(length(message)) AS mean_len, CAST(max(length(message)) AS BIGINT) AS max_len
FROM forum_posts GROUP BY topic
"""


# Time zone in which the forum displays posting times.
DISPLAY_TIME_ZONE = "Europe/Paris"
_DAY_MICROS = 86_400_000_000


def posted_at(hour: F.Column, received_at: F.Column, tz: str = DISPLAY_TIME_ZONE) -> F.Column:
    """Posting instant of a post from its displayed time: ``DD/MM/YYYY à
    HH:MM:SS`` or ``HH:MM:SS`` in local time ``tz``; a time without a date is
    taken on the latest local day that does not put it after the arrival.
    Null when the text has neither form."""
    full = hour.rlike(r"^\d{2}/\d{2}/\d{4} à \d{2}:\d{2}:\d{2}$")
    short = hour.rlike(r"^\d{2}:\d{2}:\d{2}$")
    clock = F.regexp_extract(hour, r"(\d{2}):(\d{2}):(\d{2})$", 0)
    seconds = (
        F.substring(clock, 1, 2).try_cast("long") * 3600
        + F.substring(clock, 4, 2).try_cast("long") * 60
        + F.substring(clock, 7, 2).try_cast("long")
    )
    local_received = F.unix_micros(F.from_utc_timestamp(received_at, tz))
    received_day = F.floor(local_received / F.lit(_DAY_MICROS))
    same_day = received_day * _DAY_MICROS + seconds * 1_000_000
    short_local = F.when(same_day > local_received, same_day - _DAY_MICROS).otherwise(same_day)
    date_text = F.regexp_extract(hour, r"^(\d{2}/\d{2}/\d{4})", 1)
    parsed_day = F.to_date(F.try_to_timestamp(date_text, F.lit("dd/MM/yyyy")))
    full_day = F.datediff(parsed_day, F.lit("1970-01-01").cast("date")).cast("long")
    full_local = full_day * _DAY_MICROS + seconds * 1_000_000
    local = F.when(full, full_local).when(short, short_local)
    return F.to_utc_timestamp(F.timestamp_micros(local), tz)


def late_posts(
    spark: SparkSession, folder: str, threshold_seconds: int = 3600, tz: str = DISPLAY_TIME_ZONE
) -> DataFrame:
    """Deliveries that arrived at least ``threshold_seconds`` after the post's
    displayed posting time, with the delay: the feed's lag, per post."""
    posts = _posts(spark, folder).withColumn("posted_at", posted_at(F.col("hour"), F.col("received_at"), tz))
    delay = ((F.unix_micros("received_at") - F.unix_micros("posted_at")) / 1_000_000).cast("long")
    return (
        posts.withColumn("delay_seconds", delay)
        .where(F.col("delay_seconds") >= threshold_seconds)
        .select("id", "topic", "auteur", "hour", "posted_at", "received_at", "delay_seconds")
    )
