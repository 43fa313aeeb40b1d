"""Full-text search over the stored posts.

The index is three tables: ``documents`` (the distinct posts, numbered in the
order in which ties are listed), ``postings`` (how often each term occurs in
which document, sorted by term, so a search reads only the parts that hold its
terms) and ``totals``.  Terms are runs of letters, marks and digits in lower case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from babillard.operators.ranking import number_rows
from babillard.session import new_work_dir
from babillard.sources.tables import read_table

SEARCHES = ("ptdr", "osef wtf", "Trop bon")

#: How soon further occurrences of a term in a post stop to matter, and how much
#: its length counts against it (Okapi BM25).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def terms(text: Column | str) -> Column:
    """The terms of a text in order, repeats kept."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def term_counts(documents: DataFrame) -> DataFrame:
    """(``term``, ``document``, ``length``, ``n``): how often each of its ``terms`` occurs in
    a document.  They are counted inside the row, where equal terms follow each other once
    sorted, so no task holds a table of the terms of all its documents."""
    ordered = documents.withColumn("terms", F.sort_array("terms"))
    last = F.transform("terms", lambda term, i: F.when(~term.eqNullSafe(F.get("terms", i + 1)), i))
    runs = ordered.withColumn("ends", F.filter(last, lambda i: i.isNotNull()))
    # The outer form keeps Spark from deriving a filter that would sort the terms again for each of them.
    runs = runs.select("*", F.posexplode_outer("ends").alias("run", "end")).where(F.col("end").isNotNull())
    before = F.coalesce(F.get("ends", F.col("run") - 1), F.lit(-1))
    return runs.select(F.get("terms", "end").alias("term"), "document", "length", (F.col("end") - before).cast("long").alias("n"))


def write_index(posts: DataFrame, index: str) -> None:
    """Index the distinct (``id``, ``message``) of ``posts`` in the new folder ``index``.
    Posts without a message are left out; empty ones count as documents."""
    spark = posts.sparkSession
    distinct = posts.where(F.col("message").isNotNull()).select("id", "message").distinct()
    ordered = distinct.repartitionByRange("id", "message").sortWithinPartitions("id", "message")
    number_rows(ordered.withColumn("length", F.size(terms("message"))), "document").write.parquet(f"{index}/documents")
    documents = spark.read.parquet(f"{index}/documents")
    documents.agg(F.count(F.lit(1)).alias("documents"), F.avg("length").alias("mean_length")).write.parquet(f"{index}/totals")
    postings = term_counts(documents.select("document", "length", terms("message").alias("terms")))
    # Ranges of term and document: a frequent term is spread over many files.
    postings.repartitionByRange("term", "document").sortWithinPartitions("term", "document").write.parquet(f"{index}/postings")


def search(spark: SparkSession, index: str, searches: list[str], n: int = 20) -> DataFrame:
    """The ``n`` best documents of each of ``searches``: ``search``, ``rank``, ``id``,
    ``message`` and ``score``.  A document matches when it holds any term of the search;
    rare terms weigh more, and a term given twice counts twice.  Ties are listed by id,
    then message."""
    given = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = given.select("search", F.explode(terms("search")).alias("term")).groupBy("search", "term").agg(F.count(F.lit(1)).alias("times"))
    # As many rows as the searches have words; known here, they reach the scan as a filter.
    asked = [tuple(r) for r in asked.collect()]
    postings = spark.read.parquet(f"{index}/postings").where(F.col("term").isin(sorted({term for _, term, _ in asked})))
    holding = postings.groupBy("term").agg(F.count(F.lit(1)).alias("holding"))
    weights = F.broadcast(
        spark.createDataFrame(asked, "search string, term string, times long")
        .join(holding, "term")
        .crossJoin(spark.read.parquet(f"{index}/totals"))  # one row
        .select("search", "term", "mean_length", F.expr("times * ln(1 + (documents - holding + 0.5D) / (holding + 0.5D))").alias("weight"))
    )
    damping = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length"))
    part = F.col("weight") * (SATURATION + 1) * F.col("n") / (F.col("n") + damping)
    # Few documents meet twice in one part of the index, so they are dealt out before they are summed up.
    parts = postings.join(weights, "term").select("search", "document", part.alias("part")).repartition("search", "document")
    scores = parts.groupBy("search", "document").agg(F.round(F.sum("part"), 6).alias("score"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "document")
    top = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
    documents = spark.read.parquet(f"{index}/documents").select("document", "id", "message")
    return documents.join(F.broadcast(top), "document").select("search", "rank", "id", "message", "score")


def search_posts(spark: SparkSession, folder: str, searches: tuple[str, ...] = SEARCHES, n: int = 20) -> DataFrame:
    """Index all stored posts, then list the ``n`` best matches of each search."""
    index = f"{new_work_dir(spark, 'search_posts')}/index"
    write_index(read_table(spark, folder, "forum_posts"), index)
    return search(spark, index, list(searches), n)


SEARCH_POSTS_SQL = r"""
WITH documents AS (
  SELECT id, message, regexp_extract_all(lower(message), '[\p{L}\p{M}\p{N}]+') AS terms
  FROM (SELECT DISTINCT id, message FROM forum_posts WHERE message IS NOT NULL)),
totals AS (SELECT count(*) AS n, avg(len(terms)) AS mean FROM documents),
found AS (
  SELECT id, message, len(terms) AS length, term, count(*) AS f
  FROM (SELECT *, unnest(terms) AS term FROM documents) GROUP BY ALL),
holding AS (SELECT term, count(*) AS d FROM found GROUP BY term),
asked AS (
  SELECT search, unnest(regexp_extract_all(lower(search), '[\p{L}\p{M}\p{N}]+')) AS term
  FROM (SELECT unnest(['ptdr', 'osef wtf', 'Trop bon']) AS search)),
scores AS (
  SELECT search, id, message, round(sum(ln(1 + (n - d + 0.5) / (d + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)), 6) AS score
  FROM asked JOIN holding USING (term) JOIN found USING (term), totals GROUP BY ALL)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, id, message) AS INTEGER) AS rank, id, message, score
FROM scores QUALIFY rank <= 20
"""
