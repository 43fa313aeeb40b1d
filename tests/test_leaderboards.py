"""Leaderboards, totals, per-post views and profiles against their plain-SQL
statements, on the regular and the odd (nulls, repeats) tables."""

from __future__ import annotations

import pytest
from conftest import duck, normalise

from babillard.plans import leaderboards as L
from babillard.plans import posts as P

CASES = [
    (L.top_stickers, L.TOP_STICKERS_SQL),
    (L.top_authors, L.TOP_AUTHORS_SQL),
    (L.top_words, L.TOP_WORDS_SQL),
    (L.top_topics, L.TOP_TOPICS_SQL),
    (L.top_stickers_per_topic, L.TOP_STICKERS_PER_TOPIC_SQL),
    (L.top_words_per_topic, L.TOP_WORDS_PER_TOPIC_SQL),
    (L.top_authors_per_topic, L.TOP_AUTHORS_PER_TOPIC_SQL),
    (L.sticker_totals, L.STICKER_TOTALS_SQL),
    (L.word_totals, L.WORD_TOTALS_SQL),
    (L.author_ranking, L.AUTHOR_RANKING_SQL),
    (L.topic_batch_counts, L.TOPIC_BATCH_COUNTS_SQL),
    (L.author_running_totals, L.AUTHOR_RUNNING_TOTALS_SQL),
    (L.posts_per_batch, L.POSTS_PER_BATCH_SQL),
    (L.sticker_trend, L.STICKER_TREND_SQL),
    (P.render_posts, P.RENDER_POSTS_SQL),
    (P.stickers_text, P.STICKERS_TEXT_SQL),
    (P.author_feed, P.AUTHOR_FEED_SQL),
    (P.sticker_occurrences, P.STICKER_OCCURRENCES_SQL),
    (P.long_word_tokens, P.LONG_WORD_TOKENS_SQL),
    (P.author_topic_counts, P.AUTHOR_TOPIC_COUNTS_SQL),
    (P.repeated_deliveries, P.REPEATED_DELIVERIES_SQL),
    (P.author_activity_span, P.AUTHOR_ACTIVITY_SPAN_SQL),
    (P.hourly_topic_counts, P.HOURLY_TOPIC_COUNTS_SQL),
    (P.sticker_first_seen, P.STICKER_FIRST_SEEN_SQL),
    (P.sticker_host_counts, P.STICKER_HOST_COUNTS_SQL),
    (P.message_length_by_topic, P.MESSAGE_LENGTH_BY_TOPIC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_job_equals_sql(spark, request, dataset, job, sql):
    folder = request.getfixturevalue(dataset)
    got = normalise(job(spark, folder).collect())
    expected = normalise(duck(folder).execute(sql).fetchall())
    assert got == expected


HISTORY = [
    (L.topic_leaderboard_history, L.TOPIC_LEADERBOARD_HISTORY_SQL),
    (L.author_leaderboard_history, L.AUTHOR_LEADERBOARD_HISTORY_SQL),
    (L.sticker_leaderboard_history, L.STICKER_LEADERBOARD_HISTORY_SQL),
    (L.word_leaderboard_history, L.WORD_LEADERBOARD_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", HISTORY, ids=[c[0].__name__ for c in HISTORY])
def test_history_equals_brute_force(spark, tiny, job, sql):
    got = normalise(job(spark, tiny).collect())
    assert got == normalise(duck(tiny).execute(sql).fetchall())


@pytest.mark.parametrize("job,sql", HISTORY[:2], ids=[c[0].__name__ for c in HISTORY[:2]])
def test_history_equals_brute_force_odd(spark, odd, job, sql):
    got = normalise(job(spark, odd).collect())
    assert got == normalise(duck(odd).execute(sql).fetchall())


def test_history_last_batch_is_the_table_leaderboard(spark, small):
    hist = L.topic_leaderboard_history(spark, small)
    last = hist.agg({"batch_id": "max"}).first()[0]
    final = [(r["rank"], r["topic"], r["n"]) for r in hist.where(hist.batch_id == last).orderBy("rank").collect()]
    table = [(r["rank"], r["topic"], r["n"]) for r in L.top_topics(spark, small).orderBy("rank").collect()]
    assert final == table


def test_history_small_segments(spark):
    """Segments of three batches exercise the board carried across segments;
    the answer is replayed batch by batch in plain Python."""
    from babillard.operators.ranking import leaderboard_history

    keys = ["a", "b", "c", "d", None]
    rows = [
        (b, k)
        for b in range(40)
        for k in keys[: (b % 5) + 1]
        for _ in range((b * 7 + len(k or "")) % 3 + 1)
    ]
    df = spark.createDataFrame(rows, "batch_id long, key string")
    got = leaderboard_history(df, "key", 2, df.select("batch_id"), segment_batches=3).collect()
    totals: dict = {}
    expected = []
    for b in range(40):
        for bb, k in rows:
            if bb == b:
                totals[k] = totals.get(k, 0) + 1
        ranked = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:2]
        expected += [(b, r + 1, k, v) for r, (k, v) in enumerate(ranked)]
    assert normalise(got) == normalise(expected)


def test_plans_are_free_of_python_steps(spark, small):
    """The leaderboards run entirely in the JVM: no Python evaluation node."""
    for job in (L.top_stickers, L.top_authors, L.top_words, L.top_topics):
        plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "TakeOrderedAndProject" in plan
