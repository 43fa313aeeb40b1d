"""Leaderboards over the stored post feed (``forum_posts``).

Table forms of the live leaderboards: sticker, author, word and topic counts
over every stored delivery, their top N, per-topic top k, the full ranking,
running totals per 3-second arrival batch and the leaderboard as it stood
after every batch.  Each ``*_SQL`` constant states the same result in plain
SQL over the table views, as an executable specification for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babillard.functions.text import HOUR_MICROS, STICKER_PREFIX, batch_id, window_start
from babillard.operators import keys, ranking
from babillard.sources.tables import read_table

# DuckDB expressions shared by the SQL specifications below.
_SQL_BATCH = "CAST(floor(epoch_us(received_at) / 3000000) AS BIGINT)"
_SQL_WORDS = """
  SELECT topic, received_at, w AS word FROM (
    SELECT topic, received_at, unnest(string_split(message, ' ')) AS w
    FROM forum_posts WHERE message IS NOT NULL)
  WHERE w <> ''
    AND length(w) + length(regexp_replace(w, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) >= 5
"""
_SQL_STICKERS = """
  SELECT topic, received_at, s AS sticker FROM (
    SELECT topic, received_at, unnest(stickers) AS s FROM forum_posts)
  WHERE starts_with(s, 'https://img.stickers.example')
"""


def _posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forum_posts")


def top_stickers(
    spark: SparkSession, folder: str, n: int = 15, prefix: str = STICKER_PREFIX
) -> DataFrame:
    """The ``n`` most posted stickers whose URL starts with ``prefix``."""
    occ = keys.sticker_occurrences(_posts(spark, folder), prefix)
    return ranking.top_n(ranking.count_by(occ, "sticker"), "sticker", n)


TOP_STICKERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, sticker ASC NULLS LAST) AS INTEGER) AS rank, sticker, n
FROM (SELECT sticker, count(*) AS n FROM ({_SQL_STICKERS}) GROUP BY sticker)
QUALIFY rank <= 15
"""


def top_authors(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` authors with most stored posts (null is one author)."""
    return ranking.top_n(ranking.count_by(_posts(spark, folder), "auteur"), "auteur", n)


TOP_AUTHORS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, auteur ASC NULLS LAST) AS INTEGER) AS rank, auteur, n
FROM (SELECT auteur, count(*) AS n FROM forum_posts GROUP BY auteur)
QUALIFY rank <= 10
"""


def top_words(spark: SparkSession, folder: str, n: int = 15, min_len: int = 5) -> DataFrame:
    """The ``n`` most frequent message words of at least ``min_len`` UTF-16 units."""
    words = keys.word_tokens(_posts(spark, folder), min_len)
    return ranking.top_n(ranking.count_by(words, "word"), "word", n)


TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC NULLS LAST) AS INTEGER) AS rank, word, n
FROM (SELECT word, count(*) AS n FROM ({_SQL_WORDS}) GROUP BY word)
QUALIFY rank <= 15
"""


def top_topics(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` busiest topic titles."""
    return ranking.top_n(ranking.count_by(_posts(spark, folder), "topic"), "topic", n)


TOP_TOPICS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, topic ASC NULLS LAST) AS INTEGER) AS rank, topic, n
FROM (SELECT topic, count(*) AS n FROM forum_posts GROUP BY topic)
QUALIFY rank <= 10
"""


def top_stickers_per_topic(
    spark: SparkSession, folder: str, k: int = 5, prefix: str = STICKER_PREFIX
) -> DataFrame:
    """Each topic title's ``k`` most frequent hosted stickers."""
    occ = keys.sticker_occurrences(_posts(spark, folder), prefix, keep=["topic"])
    return ranking.top_k_per_group(ranking.count_by(occ, "topic", "sticker"), "topic", "sticker", k)


TOP_STICKERS_PER_TOPIC_SQL = f"""
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY n DESC, sticker ASC NULLS LAST) AS INTEGER) AS rank,
       sticker, n
FROM (SELECT topic, sticker, count(*) AS n FROM ({_SQL_STICKERS}) GROUP BY topic, sticker)
QUALIFY rank <= 5
"""


def top_words_per_topic(spark: SparkSession, folder: str, k: int = 5, min_len: int = 5) -> DataFrame:
    """Each topic title's ``k`` most frequent long words."""
    words = keys.word_tokens(_posts(spark, folder), min_len, keep=["topic"])
    return ranking.top_k_per_group(ranking.count_by(words, "topic", "word"), "topic", "word", k)


TOP_WORDS_PER_TOPIC_SQL = f"""
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY n DESC, word ASC NULLS LAST) AS INTEGER) AS rank,
       word, n
FROM (SELECT topic, word, count(*) AS n FROM ({_SQL_WORDS}) GROUP BY topic, word)
QUALIFY rank <= 5
"""


def top_authors_per_topic(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each topic title's ``k`` most active authors."""
    counts = ranking.count_by(_posts(spark, folder), "topic", "auteur")
    return ranking.top_k_per_group(counts, "topic", "auteur", k)


TOP_AUTHORS_PER_TOPIC_SQL = """
SELECT topic, CAST(row_number() OVER (PARTITION BY topic ORDER BY n DESC, auteur ASC NULLS LAST) AS INTEGER) AS rank,
       auteur, n
FROM (SELECT topic, auteur, count(*) AS n FROM forum_posts GROUP BY topic, auteur)
QUALIFY rank <= 5
"""


def sticker_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every sticker string, with no prefix filter or cut."""
    occ = keys.sticker_occurrences(_posts(spark, folder), prefix=None)
    return ranking.count_by(occ, "sticker")


STICKER_TOTALS_SQL = """
SELECT s AS sticker, count(*) AS n
FROM (SELECT unnest(stickers) AS s FROM forum_posts) WHERE s IS NOT NULL GROUP BY s
"""


def word_totals(spark: SparkSession, folder: str, min_len: int = 5) -> DataFrame:
    """Occurrences of every word of at least ``min_len`` UTF-16 units."""
    return ranking.count_by(keys.word_tokens(_posts(spark, folder), min_len), "word")


WORD_TOTALS_SQL = f"SELECT word, count(*) AS n FROM ({_SQL_WORDS}) GROUP BY word"


def author_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every author ranked by stored posts, ranks 1, 2, 3 without ties."""
    return ranking.rank_all(ranking.count_by(_posts(spark, folder), "auteur"), "auteur")


AUTHOR_RANKING_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, auteur ASC NULLS LAST) AS rank, auteur, n
FROM (SELECT auteur, count(*) AS n FROM forum_posts GROUP BY auteur)
"""


def _batched(spark: SparkSession, folder: str) -> DataFrame:
    return _posts(spark, folder).withColumn("batch_id", batch_id("received_at"))


def topic_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts per (arrival batch, topic title): what each micro-batch adds."""
    return ranking.count_by(_batched(spark, folder), "batch_id", "topic")


TOPIC_BATCH_COUNTS_SQL = f"""
SELECT {_SQL_BATCH} AS batch_id, topic, count(*) AS n FROM forum_posts GROUP BY ALL
"""


def author_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each author's running post total after every batch it posted in."""
    totals = ranking.running_totals(_batched(spark, folder).select("auteur", "batch_id"), "auteur")
    return totals.select("auteur", "batch_id", "n")


AUTHOR_RUNNING_TOTALS_SQL = f"""
SELECT auteur, batch_id,
       CAST(sum(d) OVER (PARTITION BY auteur ORDER BY batch_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS n
FROM (SELECT auteur, {_SQL_BATCH} AS batch_id, count(*) AS d FROM forum_posts GROUP BY ALL)
"""


def posts_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct post ids and rows with stickers per arrival batch."""
    return (
        _batched(spark, folder)
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("id").alias("distinct_ids"),
            F.count(F.when(F.size("stickers") > 0, 1)).alias("with_stickers"),
        )
    )


POSTS_PER_BATCH_SQL = f"""
SELECT {_SQL_BATCH} AS batch_id, count(*) AS n_rows, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (WHERE len(stickers) > 0) AS with_stickers
FROM forum_posts GROUP BY 1
"""


def _history(spark: SparkSession, folder: str, key_rows, key: str, n: int) -> DataFrame:
    posts = _batched(spark, folder)
    return ranking.leaderboard_history(key_rows(posts), key, n, posts.select("batch_id"))


def sticker_leaderboard_history(
    spark: SparkSession, folder: str, n: int = 15, prefix: str = STICKER_PREFIX
) -> DataFrame:
    """The live sticker top ``n`` replayed after every arrival batch."""
    return _history(
        spark, folder, lambda p: keys.sticker_occurrences(p, prefix, keep=["batch_id"]), "sticker", n
    )


def word_leaderboard_history(spark: SparkSession, folder: str, n: int = 15, min_len: int = 5) -> DataFrame:
    """The live word top ``n`` replayed after every arrival batch."""
    return _history(spark, folder, lambda p: keys.word_tokens(p, min_len, keep=["batch_id"]), "word", n)


def topic_leaderboard_history(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The live topic top ``n`` replayed after every arrival batch."""
    return _history(spark, folder, lambda p: p.select("batch_id", "topic"), "topic", n)


def author_leaderboard_history(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The live author top ``n`` replayed after every arrival batch."""
    return _history(spark, folder, lambda p: p.select("batch_id", "auteur"), "auteur", n)


def _history_sql(key_rows_sql: str, key: str, n: int) -> str:
    # Brute force: every key's total at every batch holding a row, then rank.
    return f"""
WITH keyed AS ({key_rows_sql}),
batches AS (SELECT DISTINCT {_SQL_BATCH} AS batch_id FROM forum_posts),
per AS (SELECT {key} AS k, {_SQL_BATCH} AS batch_id, count(*) AS d FROM keyed GROUP BY ALL),
totals AS (
  SELECT b.batch_id, p.k, sum(p.d) AS n
  FROM batches b JOIN per p ON p.batch_id <= b.batch_id GROUP BY b.batch_id, p.k)
SELECT batch_id, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY n DESC, k ASC NULLS LAST) AS INTEGER) AS rank,
       k AS {key}, CAST(n AS BIGINT) AS n
FROM totals QUALIFY rank <= {n}
"""


STICKER_LEADERBOARD_HISTORY_SQL = _history_sql(_SQL_STICKERS, "sticker", 15)
WORD_LEADERBOARD_HISTORY_SQL = _history_sql(_SQL_WORDS, "word", 15)
TOPIC_LEADERBOARD_HISTORY_SQL = _history_sql("SELECT topic, received_at FROM forum_posts", "topic", 10)
AUTHOR_LEADERBOARD_HISTORY_SQL = _history_sql("SELECT auteur, received_at FROM forum_posts", "auteur", 10)


def sticker_trend(spark: SparkSession, folder: str, prefix: str = STICKER_PREFIX) -> DataFrame:
    """Hosted sticker use per UTC hour of arrival, each sticker's rank within
    its hour and its rank change since the previous hour (positive: rising;
    null when the sticker was not used in the previous hour)."""
    occ = keys.sticker_occurrences(_posts(spark, folder), prefix, keep=["received_at"])
    hourly = ranking.count_by(occ.select(window_start("received_at").alias("window_start"), "sticker"), "window_start", "sticker")
    ranked = ranking.rank_within(hourly, "window_start", "sticker")
    previous = ranked.select(
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(HOUR_MICROS)).alias("window_start"),
        "sticker",
        F.col("rank").alias("prev_rank"),
    )
    return ranked.join(previous, ["window_start", "sticker"], "left").select(
        "window_start",
        "sticker",
        "n",
        "rank",
        "prev_rank",
        (F.col("prev_rank") - F.col("rank")).alias("rank_change"),
    )


STICKER_TREND_SQL = f"""
WITH hourly AS (
  SELECT make_timestamptz(CAST(floor(epoch_us(received_at) / 3600000000) AS BIGINT) * 3600000000) AS window_start,
         sticker, count(*) AS n
  FROM ({_SQL_STICKERS}) GROUP BY ALL),
ranked AS (
  SELECT window_start, sticker, n,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY n DESC, sticker ASC NULLS LAST) AS INTEGER) AS rank
  FROM hourly)
SELECT r.window_start, r.sticker, r.n, r.rank, p.rank AS prev_rank, p.rank - r.rank AS rank_change
FROM ranked r LEFT JOIN ranked p
  ON p.sticker = r.sticker AND p.window_start + INTERVAL 1 HOUR = r.window_start
"""
