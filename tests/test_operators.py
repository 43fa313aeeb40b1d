"""Distributed building blocks against plain-Python answers, and plan checks."""

from __future__ import annotations

import random

from babillard.operators import marks, ranking
from babillard.plans import leaderboards, posts


def test_rank_all_over_many_partitions(spark):
    rng = random.Random(3)
    keys = [f"k{i:05d}" for i in range(5000)] + [None]
    rows = [(k, rng.randint(1, 40)) for k in keys]
    counts = spark.createDataFrame(rows, "key string, n long")
    got = [(r.rank, r.key, r.n) for r in ranking.rank_all(counts, "key", partitions=7).collect()]
    ordered = sorted(rows, key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    assert sorted(got) == [(i + 1, k, n) for i, (k, n) in enumerate(ordered)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark, small):
    feed_plan = _plan(posts.author_feed(spark, small))
    assert "EqualTo(auteur,Zorbalune)" in feed_plan
    sticker_plan = _plan(leaderboards.top_stickers(spark, small))
    assert "ReadSchema: struct<stickers:array<string>>" in sticker_plan


def test_top_k_per_topic_limits_before_the_shuffle(spark, small):
    plan = leaderboards.top_words_per_topic(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_first_deliveries_and_late_posts(spark, tiny):
    from babillard.plans import posts as jobs
    from babillard.sources.tables import read_table

    rows = read_table(spark, tiny, "forum_posts").collect()
    first: dict = {}
    for r in rows:
        if r.id:
            first[r.id] = min(first.get(r.id, r.received_at), r.received_at)
    got = jobs.first_deliveries(spark, tiny).collect()
    assert {r.id: r.received_at for r in got if r.id} == first
    assert len(got) == len(first) + sum(r.id == 0 for r in rows)
    late = jobs.late_posts(spark, tiny, threshold_seconds=7200).collect()
    assert late and all(
        r.delay_seconds >= 7200 and int((r.received_at - r.posted_at).total_seconds()) == r.delay_seconds for r in late
    )


def test_name_and_title_variants(spark):
    from babillard.operators import quality

    # Made-up names: one pair differs by case, one title pair by white space and composition.
    rows = spark.createDataFrame(
        [("Ana", "Caf\u00e9"), ("ANA", "cafe\u0301 "), ("Bob", "Th\u00e9"), ("Bob", "Th\u00e9"), (None, "x")], "auteur string, topic string"
    )
    assert [tuple(r) for r in quality.case_variants(rows, "auteur").collect()] == [("ana", 2, 2)]
    assert [tuple(r) for r in quality.title_variants(rows, "topic").collect()] == [("caf\u00e9", 2, 2)]


def test_likely_keys_are_marked_without_a_shuffle_of_the_rows(spark):
    rows = spark.range(20_000).selectExpr("struct(concat('file', id % 3) as file, id as row) as key", "id", "repeat('x', 100) as text")
    wanted = rows.where("id % 100 = 7").select("key")
    kept = marks.likely_in(rows, wanted.union(wanted), "key")
    assert kept.columns == rows.columns
    found = [r.id for r in kept.select("id").collect()]
    assert len(found) == len(set(found)) < 300
    assert set(range(7, 20_000, 100)) <= set(found)
    assert marks.likely_in(rows, wanted.limit(0), "key").count() == 0
    assert "SortMergeJoin" not in _plan(kept)
