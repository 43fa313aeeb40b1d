"""Habits of the forum's authors: when they post, and whether newcomers stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from babillard.functions.text import HOUR_MICROS, utc_day
from babillard.sources.tables import read_table


def author_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rhythm: 24 rows for every author (null is one), with the number and the
    share of the posts that arrived in that hour of the day (UTC)."""
    hour = F.pmod(F.floor(F.unix_micros("received_at") / F.lit(HOUR_MICROS)), F.lit(24))
    posts = read_table(spark, folder, "forum_posts").select("auteur", hour.alias("hour"))
    counts = posts.groupBy("auteur").agg(
        F.array(*[F.count_if(F.col("hour") == h) for h in range(24)]).alias("counts"), F.count(F.lit(1)).alias("posts")
    )
    return counts.select("auteur", "posts", F.posexplode("counts").alias("hour_of_day", "n")).select(
        "auteur", "hour_of_day", "n", (F.col("n") / F.col("posts")).alias("share")
    )


def author_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Whether newcomers come back: of the authors first seen on a UTC day, how many
    post again on each later day."""
    posts = read_table(spark, folder, "forum_posts").where(F.col("auteur").isNotNull())
    visits = posts.select("auteur", utc_day("received_at").alias("day")).distinct()
    # An author has at most one row per day here.
    first = visits.withColumn("first_day", F.min("day").over(Window.partitionBy("auteur")))
    active = first.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after")).agg(F.count(F.lit(1)).alias("active"))
    everyone = F.max(F.when(F.col("days_after") == 0, F.col("active"))).over(Window.partitionBy("first_day"))
    return active.withColumn("authors", everyone).select(
        "first_day", "days_after", "authors", "active", (F.col("active") / F.col("authors")).alias("share")
    )


AUTHOR_HOUR_PROFILE_SQL = """
WITH posts AS (SELECT auteur, CAST(hour(received_at AT TIME ZONE 'UTC') AS INTEGER) AS h FROM forum_posts),
authors AS (SELECT auteur, count(*) AS posts FROM posts GROUP BY auteur),
hours AS (SELECT CAST(unnest(range(24)) AS INTEGER) AS hour_of_day),
counts AS (SELECT auteur, h, count(*) AS n FROM posts GROUP BY ALL)
SELECT a.auteur, hour_of_day, coalesce(n, 0) AS n, coalesce(n, 0) / posts AS share
FROM authors a CROSS JOIN hours LEFT JOIN counts c ON c.auteur IS NOT DISTINCT FROM a.auteur AND h = hour_of_day
"""

AUTHOR_RETENTION_SQL = """
WITH visits AS (
  SELECT DISTINCT auteur, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day FROM forum_posts WHERE auteur IS NOT NULL),
firsts AS (SELECT auteur, min(day) AS first_day FROM visits GROUP BY auteur),
sizes AS (SELECT first_day, count(*) AS authors FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_after, authors, count(*) AS active, count(*) / authors AS share
FROM visits JOIN firsts USING (auteur) JOIN sizes USING (first_day) GROUP BY first_day, day, authors
"""
