"""Habits of authors and full-text search against plain SQL."""

from __future__ import annotations

from collections import Counter

import pytest
from conftest import duck, normalise
from pyspark.sql import functions as F

from babillard.plans import audience, insights, search


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (audience.author_hour_profile, audience.AUTHOR_HOUR_PROFILE_SQL),
        (audience.author_retention, audience.AUTHOR_RETENTION_SQL),
        (search.search_posts, search.SEARCH_POSTS_SQL),
    ],
)
def test_equals_sql(spark, request, folder, job, sql):
    folder = request.getfixturevalue(folder)
    got = job(spark, folder).collect()
    assert got and normalise(got) == normalise(duck(folder).execute(sql).fetchall())


@pytest.mark.parametrize("job", [audience.author_hour_profile, audience.author_retention, insights.trending_words])
def test_days_do_not_follow_the_session_time_zone(spark, tiny, job):
    expected = normalise(job(spark, tiny).collect())
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert normalise(job(spark, tiny).collect()) == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_search_terms(spark, tmp_path):
    """Posts made up for the test: repeats, other cases, marks, nothing at all."""
    posts = [(3, "Été été"), (1, "ÉTÉ, puis rien"), (2, ""), (2, None), (4, "hiver_42"), (1, "ÉTÉ, puis rien"), (0, "hiver-42")]
    search.write_index(spark.createDataFrame(posts, "id long, message string"), str(tmp_path / "index"))
    got = search.search(spark, str(tmp_path / "index"), ["été", "42", "?!", "absent", "été"]).collect()
    assert sorted((r.search, r["rank"], r.id) for r in got) == [("42", 1, 0), ("42", 2, 4), ("été", 1, 3), ("été", 2, 1)]


def test_search_without_posts(spark, tmp_path):
    search.write_index(spark.createDataFrame([], "id long, message string"), str(tmp_path / "index"))
    assert search.search(spark, str(tmp_path / "index"), ["mot"]).count() == 0


def test_terms_are_counted_inside_their_row(spark):
    """A table of all terms of a task would grow with the posts in it."""
    texts = {1: "b a b", 2: "", 3: "a", 4: "É b c b é b"}
    documents = spark.createDataFrame(list(texts.items()), "document long, message string")
    found = search.term_counts(documents.select("document", F.lit(0).alias("length"), search.terms("message").alias("terms")))
    expected = {(term, i, n) for i, text in texts.items() for term, n in Counter(text.lower().split()).items()}
    rows = found.collect()
    assert len(rows) == len(expected) and {(r.term, r.document, r.n) for r in rows} == expected
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and plan.count("sort_array") == 1
