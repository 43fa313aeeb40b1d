"""Live jobs equal their table forms over the same input, and resume after a
restart without losing or repeating output."""

from __future__ import annotations

import os
import shutil
import time as clock

import pytest
from conftest import normalise
from pyspark.sql import functions as F

from babillard.operators import keys, ranking
from babillard.plans import feed as feed_jobs
from babillard.plans import pages as page_jobs
from babillard.sources import feed
from babillard.sources.tables import read_table
from babillard.streaming import live


def _decoded(spark, folder):
    return feed.decode_posts(read_table(spark, folder, "feed_lines"))


@pytest.mark.parametrize(
    "job,to_keys,key,n",
    [
        (live.top_stickers_live, lambda p: keys.sticker_occurrences(p), "sticker", 15),
        (live.top_authors_live, keys.authors, "auteur", 10),
        (live.top_words_live, lambda p: keys.word_tokens(p), "word", 15),
        (live.top_topics_live, keys.topics, "topic", 10),
    ],
    ids=["stickers", "authors", "words", "topics"],
)
def test_live_leaderboard_equals_table(spark, small, job, to_keys, key, n):
    expected = ranking.top_n(ranking.count_by(to_keys(_decoded(spark, small)), key), key, n)
    assert normalise(job(spark, small).collect()) == normalise(expected.collect())


def test_decode_feed_live_equals_table(spark, small):
    got = live.decode_feed_live(spark, small)
    assert normalise(got.collect()) == normalise(feed_jobs.decode_feed(spark, small).collect())


def test_author_feed_live(spark, odd):
    from babillard.functions.text import render_post

    expected = _decoded(spark, odd).where(F.col("auteur") == "Zorbalune").select("line_id", "id", render_post().alias("text"))
    assert normalise(live.author_feed_live(spark, odd).collect()) == normalise(expected.collect())


def test_dedup_feed_live_keeps_first_line_of_each_id(spark, small):
    decoded = [r for r in _decoded(spark, small).collect()]
    first: dict = {}
    zeros = []
    for r in sorted(decoded, key=lambda r: r.line_id):
        if r.id == 0:
            zeros.append(r.line_id)
        elif r.id not in first:
            first[r.id] = r.line_id
    got = [r.line_id for r in live.dedup_feed_live(spark, small).collect()]
    assert sorted(got) == sorted(list(first.values()) + zeros)


def test_hourly_topic_counts_live_equals_table(spark, small):
    from babillard.functions.text import window_start

    expected = _decoded(spark, small).groupBy(window_start("received_at").alias("window_start"), "topic").count()
    got = live.hourly_topic_counts_live(spark, small)
    assert normalise(got.collect()) == normalise(expected.collect())


def test_post_rate_live(spark, small):
    c = feed.classify_lines(read_table(spark, small, "feed_lines"))
    expected = c.groupBy("batch_id").agg(
        F.count(F.when(F.col("decodes"), 1)).alias("posts"),
        F.count(F.when(~F.col("decodes"), 1)).alias("rejects"),
        F.countDistinct(F.when(F.col("decodes"), F.col("id"))).alias("distinct_ids"),
    )
    assert normalise(live.post_rate_live(spark, small).collect()) == normalise(expected.collect())


def test_discover_topic_links_live_equals_table(spark, small):
    assert normalise(live.discover_topic_links_live(spark, small).collect()) == normalise(
        page_jobs.topic_links(spark, small).collect()
    )


def test_ingest_pages_live_equals_table(spark, small):
    got = live.ingest_pages_live(spark, small)
    expected = page_jobs.ingest_topic_pages(spark, small)
    assert normalise(got.collect()) == normalise(expected.collect())


def test_pages_to_top_topics_live(spark, small):
    posts = page_jobs.ingest_topic_pages(spark, small)
    expected = ranking.top_n(ranking.count_by(posts, "topic"), "topic", 10)
    assert normalise(live.pages_to_top_topics_live(spark, small).collect()) == normalise(expected.collect())


def test_leaderboard_restart_resumes_totals(spark, tiny, tmp_path):
    """Feed split in two files: a first run reads one, a restart on the same
    checkpoint reads the other; totals carry on."""
    src = tmp_path / "src"
    src.mkdir()
    lines = read_table(spark, tiny, "feed_lines").orderBy("line_id")
    rows = lines.collect()
    half = len(rows) // 2
    spark.createDataFrame(rows[:half], lines.schema).coalesce(1).write.parquet(str(tmp_path / "a"))
    spark.createDataFrame(rows[half:], lines.schema).coalesce(1).write.parquet(str(tmp_path / "b"))
    out, ckpt = str(tmp_path / "board"), str(tmp_path / "ckpt")
    for part in ("a", "b"):
        f = next((tmp_path / part).glob("*.parquet"))
        shutil.copy(f, src / f"feed_lines-{part}.parquet")
        stream = live.lines_stream(spark, str(src))
        q = live.start_leaderboard(keys.topics(feed.decode_posts(stream)), "topic", 10, out, ckpt, None)
        q.awaitTermination()
    got = live._latest_epoch(spark, out)
    expected = ranking.top_n(ranking.count_by(_decoded(spark, tiny), "topic"), "topic", 10)
    assert normalise(got.collect()) == normalise(expected.collect())


def test_approx_top_stickers_live_within_bounds(spark, small):
    occ = keys.sticker_occurrences(_decoded(spark, small))
    exact = {r.sticker: r.n for r in ranking.count_by(occ, "sticker").collect()}
    total = sum(exact.values())
    c15 = sorted(exact.values(), reverse=True)[14]
    got = {r.sticker: r.n_est for r in live.approx_top_stickers_live(spark, small).collect()}
    assert len(got) == 15
    for s, est in got.items():
        assert abs(est - exact[s]) <= 0.005 * total
        assert exact[s] >= c15 - 0.01 * total
    for s, n in exact.items():
        if n > c15 + 0.01 * total:
            assert s in got


def test_approx_hourly_authors_live_within_bounds(spark, small):
    from babillard.functions.text import window_start

    exact = {
        r.w: r.n
        for r in _decoded(spark, small)
        .groupBy(window_start("received_at").alias("w"))
        .agg(F.countDistinct("auteur").alias("n"))
        .collect()
    }
    got = {r.window_start: r.authors_est for r in live.approx_hourly_authors_live(spark, small).collect()}
    assert set(got) == set(exact)
    for w, n in exact.items():
        assert abs(got[w] - n) <= max(0.05 * n, 0.5)


def _split_table(spark, folder, name, order, tmp_path):
    rows = read_table(spark, folder, name).orderBy(order).collect()
    schema = read_table(spark, folder, name).schema
    half = len(rows) // 2
    parts = []
    for label, chunk in (("a", rows[:half]), ("b", rows[half:])):
        spark.createDataFrame(chunk, schema).coalesce(1).write.parquet(str(tmp_path / label))
        parts.append((label, next((tmp_path / label).glob("*.parquet"))))
    return parts


def test_page_ingestion_resumes_with_its_bookmarks(spark, small, tmp_path):
    """Pages arrive in two files; the second run restarts from the checkpoint
    and its per-title bookmarks, and the union equals the table job."""
    src = tmp_path / "src"
    src.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for label, f in _split_table(spark, small, "topic_pages", "page_id", tmp_path):
        shutil.copy(f, src / f"topic_pages-{label}.parquet")
        live.start_ingest(live._valid_page_blocks(spark, str(src)), out, ckpt, None).awaitTermination()
    got = spark.read.parquet(f"{out}/posts").drop("epoch")
    expected = page_jobs.ingest_topic_pages(spark, small)
    assert normalise(got.collect()) == normalise(expected.collect())
    assert spark.read.text(f"{out}/feed").count() == expected.count()


def test_dedup_resumes_without_repeats(spark, small, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for label, f in _split_table(spark, small, "feed_lines", "line_id", tmp_path):
        shutil.copy(f, src / f"feed_lines-{label}.parquet")
        posts = feed.decode_posts(live.lines_stream(spark, str(src)))
        q = live._writer(live.first_deliveries_stream(posts), ckpt, None).format("parquet").start(out)
        q.awaitTermination()
    got = spark.read.parquet(out)
    assert normalise(got.collect()) == normalise(live.dedup_feed_live(spark, small).collect())


def test_board_after_each_micro_batch_equals_table_over_prefix(spark, tiny, tmp_path):
    """Three feed files, one per micro-batch: after each batch the live board
    equals the table leaderboard over the lines received so far."""
    lines = read_table(spark, tiny, "feed_lines")
    rows = lines.orderBy("line_id").collect()
    src = tmp_path / "src"
    src.mkdir()
    cuts = [0, len(rows) // 3, 2 * len(rows) // 3, len(rows)]
    for i in range(3):
        part = tmp_path / f"p{i}"
        spark.createDataFrame(rows[cuts[i]: cuts[i + 1]], lines.schema).coalesce(1).write.parquet(str(part))
        target = src / f"feed_lines-{i}.parquet"
        shutil.copy(next(part.glob("*.parquet")), target)
        stamp = clock.time() + i
        os.utime(target, (stamp, stamp))
    out, ckpt = str(tmp_path / "board"), str(tmp_path / "ckpt")
    stream = live.lines_stream(spark, str(src), files_per_trigger=1)
    live.start_leaderboard(keys.authors(feed.decode_posts(stream)), "auteur", 10, out, ckpt, None).awaitTermination()
    epochs = sorted(p.name for p in (tmp_path / "board").iterdir() if p.name.startswith("epoch="))
    assert len(epochs) == 3
    for i, name in enumerate(epochs):
        prefix = spark.createDataFrame(rows[: cuts[i + 1]], lines.schema)
        expected = ranking.top_n(ranking.count_by(keys.authors(feed.decode_posts(prefix)), "auteur"), "auteur", 10)
        got = spark.read.parquet(f"{out}/{name}")
        assert normalise(got.collect()) == normalise(expected.collect())


def _same_in_two_runs(spark, job, folder, table, order, tmp_path):
    """``job`` over the first half of ``table``, then again over both halves with
    the same state, equals ``job`` over the whole table."""
    src = tmp_path / "src"
    src.mkdir()
    for label, f in _split_table(spark, folder, table, order, tmp_path):
        shutil.copy(f, src / f"{table}-{label}.parquet")
        got = job(spark, str(src), state=str(tmp_path / "state"))
    assert normalise(got.collect()) == normalise(job(spark, folder).collect())


@pytest.mark.parametrize(
    "job",
    [
        live.top_stickers_live, live.author_feed_live, live.decode_feed_live, live.dedup_feed_live,
        live.hourly_topic_counts_live, live.post_rate_live, live.approx_hourly_authors_live, live.approx_top_stickers_live,
    ],
    ids=lambda job: job.__name__,
)
def test_feed_jobs_go_on_from_their_state(spark, tiny, tmp_path, job):
    _same_in_two_runs(spark, job, tiny, "feed_lines", "line_id", tmp_path)


def test_page_jobs_go_on_from_their_state(spark, tiny, tmp_path):
    _same_in_two_runs(spark, live.pages_to_top_topics_live, tiny, "topic_pages", "page_id", tmp_path)


def test_index_job_goes_on_from_its_state(spark, tiny, tmp_path):
    _same_in_two_runs(spark, live.discover_topic_links_live, tiny, "index_pages", "page_id", tmp_path)


def test_sticker_estimates_of_a_feed_without_stickers(spark, tiny, tmp_path):
    lines = read_table(spark, tiny, "feed_lines").where("value NOT LIKE '%stickers%'")
    lines.write.parquet(str(tmp_path / "feed_lines.parquet"))
    assert live.approx_top_stickers_live(spark, str(tmp_path)).count() == 0


def test_streams_keep_a_configured_number_of_state_partitions(spark, tiny, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "19")
    try:
        live.top_topics_live(spark, tiny, state=str(tmp_path))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    stores = (tmp_path / "checkpoints" / "leaderboard" / "state" / "0").iterdir()
    assert sum(p.name.isdigit() for p in stores) == 19


def test_page_batch_that_runs_again_adds_nothing(spark, tiny, tmp_path):
    """A batch stopped before its commit record runs again on restart."""
    live.ingest_pages_live(spark, tiny, state=str(tmp_path))
    files = sorted(tmp_path.glob("feed/*/*.txt"))
    for record in [*(tmp_path / "checkpoint" / "commits").glob("*0"), *(tmp_path / "checkpoint" / "commits").glob(".*0.crc")]:
        record.unlink()
    live.ingest_pages_live(spark, tiny, state=str(tmp_path))
    assert files and sorted(tmp_path.glob("feed/*/*.txt")) == files


def test_text_feed_as_a_live_source(spark, tiny, tmp_path):
    """Line ids stay unique over micro-batches, so no post is lost."""
    posts = read_table(spark, tiny, "forum_posts").where("id <> 0").dropDuplicates(["id"])
    feed.encode_posts(posts).repartition(3).write.text(str(tmp_path / "feed"))
    for _ in range(2):
        lines = feed.read_post_lines(spark, str(tmp_path / "feed"), stream=True)
        live.start_first_deliveries(lines, str(tmp_path / "out"), str(tmp_path / "ckpt"), None).awaitTermination()
        feed.encode_posts(posts.selectExpr("* except (id)", "id + 1000000000 as id")).write.mode("append").text(str(tmp_path / "feed"))
    out = spark.read.parquet(str(tmp_path / "out"))
    assert out.count() == out.select("line_id").distinct().count() == 2 * posts.count()


def _halves(spark, folder, src, order="line_id"):
    """The feed lines of ``folder`` as two files, which arrive below ``src`` one at a
    time, the later half first."""
    lines = read_table(spark, folder, "feed_lines")
    rows = lines.orderBy(order).collect()
    for name, part in (("late", rows[len(rows) // 2 :]), ("early", rows[: len(rows) // 2])):
        target = src.parent / name
        spark.createDataFrame(part, lines.schema).coalesce(1).write.parquet(str(target))
        src.mkdir(exist_ok=True)
        shutil.copy(next(target.glob("*.parquet")), src / f"feed_lines-{name}.parquet")
        yield


@pytest.mark.parametrize("job", [live.hourly_topic_counts_live, live.post_rate_live, live.approx_hourly_authors_live, live.author_sessions_live])
def test_lines_count_however_late(spark, tiny, tmp_path, monkeypatch, job):
    from babillard.streaming import windows

    monkeypatch.setattr(windows, "MERGE_EVERY", 2)
    for _ in _halves(spark, tiny, tmp_path / "src"):
        got = job(spark, str(tmp_path / "src"), state=str(tmp_path / "state"))
    assert normalise(got.collect()) == normalise(job(spark, tiny).collect())
    # A further start without new lines changes nothing.
    again = job(spark, str(tmp_path / "src"), state=str(tmp_path / "state"))
    assert normalise(again.collect()) == normalise(got.collect())


def test_closed_windows_are_given_out(spark, tiny):
    job = live.start_hourly_topic_counts
    out = live.new_work_dir(spark, "test")
    job(live.lines_stream(spark, tiny), f"{out}/w", f"{out}/c", None).awaitTermination()
    hours = live._topic_hours(f"{out}/w", "0 seconds")
    latest = read_table(spark, tiny, "feed_lines").agg(F.date_trunc("hour", F.max("received_at"))).first()[0]
    closed = {r.window_start for r in hours.read(spark, open_too=False).collect()}
    assert closed == {r.window_start for r in hours.read(spark).collect()} - {latest}


def test_author_sessions_equal_a_replay(spark, small):
    import datetime

    sessions = []
    posts = _decoded(spark, small).where("auteur is not null").select("auteur", "received_at").collect()
    for author, at in sorted(posts):
        last = sessions[-1] if sessions else None
        if last and last[0] == author and at - last[2] <= datetime.timedelta(minutes=30):
            last[2:] = [at, last[3] + 1]
        else:
            sessions.append([author, at, at, 1])
    assert normalise(live.author_sessions_live(spark, small).collect()) == normalise(sessions)


def _plain_boards(posts):
    rows = []
    for name, to_keys, key, n in live.BOARDS:
        top = ranking.top_n(ranking.count_by(to_keys(posts), key), key, n)
        rows += [(name, r["rank"], r[key], r["n"]) for r in top.collect()]
    return normalise(rows)


def test_recorded_lines_are_numbered_once(spark, tiny, tmp_path):
    for _ in _halves(spark, tiny, tmp_path / "src"):
        got = live.record_feed_live(spark, str(tmp_path / "src"), state=str(tmp_path / "state"))
    rows = sorted(got.collect())
    assert [r.line_id for r in rows] == list(range(len(rows)))
    assert [r.received_at for r in rows] == sorted(r.received_at for r in rows)
    assert sorted(r.value for r in rows) == sorted(r.value for r in read_table(spark, tiny, "feed_lines").collect())
