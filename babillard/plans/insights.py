"""What users may want to see next: alike stickers, and the words of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from babillard.functions.text import STICKER_PREFIX, utc_day
from babillard.operators import keys, ranking
from babillard.session import materialize
from babillard.sources.tables import read_table

#: A user with more stickers than this is spread over several tasks.
STICKERS_PER_PART = 256


def similar_sets(uses: DataFrame, item: str, user: str, n: int) -> DataFrame:
    """For every ``item`` the ``n`` others whose users overlap most with its own:
    ``item``, ``rank``, ``similar``, ``common`` (users of both) and ``similarity``
    (``common`` among the users of either).  ``uses`` may repeat; rows with a null
    are passed over.

    Items are numbered in the order of their names, so that pairs are short and ties
    are broken by number.  Pairs are counted per user and summed before they are
    shuffled; the pairs of a user with many items are dealt over many tasks."""
    uses = materialize(uses.select(item, user).dropna().distinct())
    sizes = uses.groupBy(item).agg(F.count(F.lit(1)).alias("size"))
    items = materialize(ranking.number_rows(sizes.repartitionByRange(item).sortWithinPartitions(item), "at"))
    parts = uses.groupBy(user).agg((1 + F.floor(F.count(F.lit(1)) / STICKERS_PER_PART)).alias("parts"))
    numbered = materialize(uses.join(items, item).join(parts, user).select(user, "at", "parts"))
    left = numbered.select(user, F.col("at").alias("a"), F.pmod("at", "parts").alias("part"))
    right = numbered.select(user, F.col("at").alias("b"), F.explode(F.expr("sequence(0, parts - 1)")).alias("part"))
    pairs = left.join(right, [user, "part"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))
    size = items.select("at", "size")
    pairs = pairs.join(size.toDF("a", "size_a"), "a").join(size.toDF("b", "size_b"), "b")
    pairs = materialize(pairs.select("a", "b", "common", (F.col("common") / (F.expr("size_a + size_b") - F.col("common"))).alias("similarity")))
    both = pairs.union(pairs.select("b", "a", "common", "similarity"))
    best = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    top = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    named = top.join(items.select(F.col("at").alias("a"), item), "a").join(items.select(F.col("at").alias("b"), F.col(item).alias("similar")), "b")
    return named.select(item, "rank", "similar", "common", "similarity")


def similar_stickers(spark: SparkSession, folder: str, n: int = 5, prefix: str = STICKER_PREFIX) -> DataFrame:
    """Suggestions: for every hosted sticker the ``n`` others that the same authors use."""
    posts = read_table(spark, folder, "forum_posts").select("auteur", "stickers")
    return similar_sets(keys.sticker_occurrences(posts, prefix, ["auteur"]), "sticker", "auteur", n)


def trending_words(spark: SparkSession, folder: str, n: int = 15, min_len: int = 5) -> DataFrame:
    """What the forum talks about each UTC day of arrival: the ``n`` words whose
    share rose most against all earlier days, by log-likelihood ratio."""
    posts = read_table(spark, folder, "forum_posts")
    words = keys.word_tokens(posts, min_len, ["received_at"]).select(utc_day("received_at").alias("day"), "word")
    counts = materialize(words.groupBy("day", "word").agg(F.count(F.lit(1)).alias("n")))
    earlier = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row per day, and per word one row for each of its days.
    days = counts.groupBy("day").agg(F.sum("n").alias("n")).withColumn("all_before", earlier(Window.orderBy("day")))
    rows = counts.withColumn("n_before", earlier(Window.partitionBy("word").orderBy("day")))
    rows = rows.join(F.broadcast(days.withColumnRenamed("n", "all")), "day").where("all_before > 0")
    wide = "decimal(38, 0)"
    rose = F.expr(f"cast(n as {wide}) * all_before > cast(n_before as {wide}) * all")
    share = "(n + n_before) / (all + all_before)"
    score = F.expr(f"2 * (n * ln(n / (all * ({share}))) + if(n_before = 0, 0D, n_before * ln(n_before / (all_before * ({share})))))")
    best = Window.partitionBy("day").orderBy(F.desc("score"), "word")
    ranked = rows.where(rose).withColumn("score", score).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= n).select("day", "rank", "word", "n", "n_before", "score")


SIMILAR_STICKERS_SQL = """
WITH uses AS (
  SELECT DISTINCT sticker, auteur FROM (SELECT unnest(stickers) AS sticker, auteur FROM forum_posts)
  WHERE starts_with(sticker, 'https://img.stickers.example') AND auteur IS NOT NULL),
sizes AS (SELECT sticker, count(*) AS n FROM uses GROUP BY sticker),
pairs AS (
  SELECT a.sticker, b.sticker AS "similar", count(*) AS common
  FROM uses a JOIN uses b ON a.auteur = b.auteur AND a.sticker <> b.sticker GROUP BY ALL)
SELECT p.sticker, CAST(row_number() OVER (PARTITION BY p.sticker ORDER BY common / (a.n + b.n - common) DESC, "similar") AS INTEGER) AS rank,
       "similar", common, common / (a.n + b.n - common) AS similarity
FROM pairs p JOIN sizes a ON p.sticker = a.sticker JOIN sizes b ON "similar" = b.sticker
QUALIFY rank <= 5
"""

TRENDING_WORDS_SQL = """
WITH words AS (
  SELECT CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, unnest(string_split(message, ' ')) AS word FROM forum_posts
  WHERE message IS NOT NULL),
counts AS (
  SELECT day, word, count(*) AS n FROM words
  WHERE word <> '' AND length(word) + length(regexp_replace(word, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')) >= 5
  GROUP BY ALL),
totals AS (
  SELECT c.day, c.word, c.n AS a,
         coalesce((SELECT sum(e.n) FROM counts e WHERE e.word = c.word AND e.day < c.day), 0) AS b,
         (SELECT sum(e.n) FROM counts e WHERE e.day = c.day) AS t,
         (SELECT sum(e.n) FROM counts e WHERE e.day < c.day) AS s
  FROM counts c),
scored AS (
  SELECT *, 2 * (a * ln(a / (t * (a + b) / (s + t))) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (s * (a + b) / (s + t))) END) AS score
  FROM totals WHERE s > 0 AND a * s > b * t)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, a AS n, CAST(b AS BIGINT) AS n_before, score
FROM scored QUALIFY rank <= 15
"""
