"""The JSON-line feed: decoding against a plain-Python decoder, the golden
feed, the encoding format and round trip, and restart-safe publishing."""

from __future__ import annotations

import datetime
import json
import re

import pytest
from conftest import normalise

from babillard.operators import keys, ranking
from babillard.plans import feed as feed_jobs
from babillard.sources import feed
from babillard.sources.tables import read_table

# Made-up feed lines for the test, one batch of three posts and one of four
# posts with three lines that must be rejected (non-numeric id, blank, cut).
GOLDEN_BATCH_0 = [
    '{"id": "101", "hour": "10:00:01", "topic": "Salut", "auteur": "alice", "message": "salut salut Salut chat", '
    '"stickers": ["https://img.stickers.example/a.png", "https://img.stickers.example/a.png", "https://img.example.com/x.gif"]}',
    '{"id": "102", "hour": "10:00:02", "topic": "Salut", "auteur": "bob", "message": "salut,  école\\nmidi", "stickers": []}',
    '{"id": "103", "hour": "10:00:02", "topic": "Météo", "auteur": "alice", "message": "", '
    '"stickers": ["http://img.stickers.example/b.png", "https://img.stickers.example.net/c.png"]}',
]
GOLDEN_BATCH_1 = [
    '{"id": "104", "hour": "10:00:04", "topic": "Météo", "auteur": "Alice", "message": "\U0001F600\U0001F600a \U0001F600\U0001F600 école", '
    '"stickers": ["https://img.stickers.example/a.png"]}',
    '{"id": 105, "hour": "10:00:05", "topic": "Météo", "auteur": null, "message": "salut", "stickers": []}',
    '{"id": "106", "hour": "10:00:05", "topic": "Météo", "auteur": "bob", "message": "école", "stickers": [], "extra": 1}',
    '{"id": "abc", "hour": "10:00:05", "topic": "Météo", "auteur": "bob", "message": "perdu", "stickers": []}',
    "",
    "{bad",
]


def golden_lines(spark):
    t0 = datetime.datetime(2026, 11, 2, 0, 0, 0, tzinfo=datetime.timezone.utc)
    rows = [(i, t0, v) for i, v in enumerate(GOLDEN_BATCH_0)]
    rows += [(10 + i, t0 + datetime.timedelta(seconds=3), v) for i, v in enumerate(GOLDEN_BATCH_1)]
    return spark.createDataFrame(rows, "line_id long, received_at timestamp, value string")


def plain_decode(value):
    """Plain-Python statement of the decoding rule (None: rejected)."""
    try:
        o = json.loads(value)
    except ValueError:
        return None
    if not isinstance(o, dict):
        return None
    i = o.get("id")
    if i is None:
        i = 0
    elif isinstance(i, bool) or not isinstance(i, (int, str)):
        return None
    elif isinstance(i, str):
        if not re.fullmatch(r"-?[0-9]+", i):
            return None
        i = int(i)
    if not -(2**63) <= i < 2**63:
        return None
    for f in ("hour", "topic", "auteur", "message"):
        if o.get(f) is not None and not isinstance(o[f], str):
            return None
    s = o.get("stickers")
    if s is not None and (not isinstance(s, list) or any(x is not None and not isinstance(x, str) for x in s)):
        return None
    return (i, o.get("hour"), o.get("topic"), o.get("auteur"), o.get("message"), s)


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_decode_equals_plain_decoder(spark, request, dataset):
    lines = read_table(spark, request.getfixturevalue(dataset), "feed_lines")
    rows = feed.classify_lines(lines).collect()
    for r in rows:
        expected = plain_decode(r.value)
        got = (r.id, r.hour, r.topic, r.auteur, r.message, r.stickers) if r.decodes else None
        assert got == expected, r.value


def test_decoded_and_rejected_partition_the_lines(spark, small):
    lines = read_table(spark, small, "feed_lines")
    decoded = feed.decode_posts(lines).select("line_id")
    rejected = feed.rejected_lines(lines).select("line_id")
    assert decoded.count() + rejected.count() == lines.count()
    assert decoded.join(rejected, "line_id").count() == 0


def test_golden_feed(spark):
    lines = golden_lines(spark)
    posts = feed.decode_posts(lines)
    assert sorted(r.id for r in posts.collect()) == [101, 102, 103, 104, 105, 106]
    assert sorted(r.line_id for r in feed.rejected_lines(lines).collect()) == [13, 14, 15]

    stickers = ranking.top_n(ranking.count_by(keys.sticker_occurrences(posts), "sticker"), "sticker", 15)
    assert [(r.sticker, r.n) for r in stickers.orderBy("rank").collect()] == [
        ("https://img.stickers.example/a.png", 3),
        ("https://img.stickers.example.net/c.png", 1),
    ]
    authors = ranking.top_n(ranking.count_by(posts, "auteur"), "auteur", 10)
    assert [(r.auteur, r.n) for r in authors.orderBy("rank").collect()] == [
        ("alice", 2), ("bob", 2), ("Alice", 1), (None, 1)
    ]
    words = ranking.top_n(ranking.count_by(keys.word_tokens(posts), "word"), "word", 15)
    assert [(r.word, r.n) for r in words.orderBy("rank").collect()] == [
        ("salut", 3), ("école", 2), ("Salut", 1), ("salut,", 1), ("école\nmidi", 1), ("\U0001F600\U0001F600a", 1)
    ]
    topics = ranking.top_n(ranking.count_by(posts, "topic"), "topic", 10)
    assert [(r.topic, r.n) for r in topics.orderBy("rank").collect()] == [("Météo", 4), ("Salut", 2)]


def test_render_and_stickers_text(spark):
    from babillard.functions.text import render_post, stickers_as_string

    posts = feed.decode_posts(golden_lines(spark))
    out = {r.id: (r.text, r.st) for r in posts.select("id", render_post().alias("text"), stickers_as_string().alias("st")).collect()}
    assert out[102][0] == "10:00:02\nSalut\nbob\nsalut,  école\nmidi"
    assert out[105][0] == "10:00:05\nMétéo\nnull\nsalut"
    assert out[104][1] == "https://img.stickers.example/a.png "
    assert out[102][1] == ""


def test_encode_format_matches_python_json(spark, odd):
    posts = read_table(spark, odd, "forum_posts")
    for r in posts.select("*", feed.encode_post().alias("value")).collect():
        d = {"id": str(r.id), "hour": r.hour, "topic": r.topic, "auteur": r.auteur, "message": r.message, "stickers": r.stickers}
        assert r.value == json.dumps(d, ensure_ascii=False)


def test_encode_then_decode_round_trip(spark, odd):
    from pyspark.sql import functions as F

    posts = read_table(spark, odd, "forum_posts")
    lines = feed.encode_posts(posts.select("*")).select(
        F.monotonically_increasing_id().alias("line_id"), F.current_timestamp().alias("received_at"), "value"
    )
    back = feed.decode_posts(lines).select("id", "hour", "topic", "auteur", "message", "stickers")
    assert normalise(back.collect()) == normalise(posts.drop("received_at").collect())


def test_control_characters_are_escaped(spark):
    # A made-up post holding every control character.
    text = "".join(chr(c) for c in range(0x20)) + '"\\é\U0001F600'
    df = spark.createDataFrame([(1, text, None, None, None, [text, None])], "id long, hour string, topic string, auteur string, message string, stickers array<string>")
    value = df.select(feed.encode_post().alias("v")).first().v
    expected = json.dumps({"id": "1", "hour": text, "topic": None, "auteur": None, "message": None, "stickers": [text, None]}, ensure_ascii=False)
    assert value == expected


def test_decode_feed_writes_posts_and_quarantine(spark, small):
    out = feed_jobs.decode_feed(spark, small)
    lines = read_table(spark, small, "feed_lines")
    assert out.count() == feed.decode_posts(lines).count()
    assert out.columns == feed.DECODED_COLUMNS


def test_publish_restart_writes_nothing_twice(spark, tiny, tmp_path):
    from babillard.sources.tables import stream_table

    out, ckpt = str(tmp_path / "feed"), str(tmp_path / "ckpt")
    for _ in range(2):
        q = (
            feed.encode_posts(stream_table(spark, tiny, "forum_posts"))
            .writeStream.format("text")
            .option("checkpointLocation", ckpt)
            .trigger(availableNow=True)
            .start(out)
        )
        q.awaitTermination()
    published = spark.read.text(out)
    expected = feed.encode_posts(read_table(spark, tiny, "forum_posts"))
    assert normalise(published.collect()) == normalise(expected.collect())


@pytest.mark.parametrize("dataset", ["small", "odd"])
def test_decode_equals_sql_statement(spark, request, dataset):
    from conftest import duck

    folder = request.getfixturevalue(dataset)
    con = duck(folder)
    assert normalise(feed_jobs.decode_feed(spark, folder).collect()) == normalise(
        con.execute(feed_jobs.DECODE_FEED_SQL).fetchall()
    )
    assert normalise(feed_jobs.rejected_lines(spark, folder).collect()) == normalise(
        con.execute(feed_jobs.REJECTED_LINES_SQL).fetchall()
    )


def test_published_feed_reads_back_as_posts(spark, tiny):
    """Publish, read the folder as feed lines (table and stream), decode: the
    stored posts come back."""
    from babillard.sources.feed import read_post_lines

    folder_posts = read_table(spark, tiny, "forum_posts").drop("received_at")
    published = feed_jobs.publish_feed(spark, tiny)
    path = published.inputFiles()[0].rsplit("/", 1)[0]
    back = feed.decode_posts(read_post_lines(spark, path)).select(*folder_posts.columns)
    assert normalise(back.collect()) == normalise(folder_posts.collect())
    stream = feed.decode_posts(read_post_lines(spark, path, stream=True))
    assert stream.isStreaming


def test_wrongly_typed_fields_are_rejected_without_error(spark):
    # Made-up lines with fields of the wrong JSON type.
    values = [
        '{"id": "1", "stickers": 5}',
        '{"id": "2", "hour": {"h": 1}}',
        '{"id": "3", "stickers": [1, "a"]}',
        '{"id": [4]}',
        '{"id": true}',
        '{"id": "5", "message": ["x"]}',
        '{"id": "6", "stickers": ["ok", null]}',
    ]
    lines = spark.createDataFrame(
        [(i, None, v) for i, v in enumerate(values)], "line_id long, received_at timestamp, value string"
    )
    rows = {r.line_id: r for r in feed.classify_lines(lines).collect()}
    assert [rows[i].decodes for i in range(len(values))] == [False] * 6 + [True]
    assert rows[6].stickers == ["ok", None]
    assert all(plain_decode(v) is None for v in values[:6])


def test_lines_with_more_or_less_than_one_object(spark):
    """Made-up lines: white space may surround the object, nothing else."""
    import datetime

    from babillard.sources.feed import classify_lines

    lines = {
        '{"id": "1"}\t': True,
        ' {"id": "1"}\r': True,
        '{"id": "1", "x": 1, "x": 2}': True,
        '{"id": 1}{"id": 2}': False,
        '{"id": 1} x }': False,
        '{"id": "12\\n"}': False,
        "": False,
    }
    now = datetime.datetime(2026, 11, 2)
    table = spark.createDataFrame([(i, now, v) for i, v in enumerate(lines)], "line_id long, received_at timestamp, value string")
    got = {r.line_id: r.decodes for r in classify_lines(table).collect()}
    assert got == dict(enumerate(lines.values()))


def test_streams_read_tables_of_many_files(spark, tiny, tmp_path):
    from babillard.sources.tables import read_table, stream_table

    table = read_table(spark, tiny, "feed_lines")
    table.repartition(3).write.parquet(f"{tmp_path}/feed_lines.parquet")
    query = (
        stream_table(spark, str(tmp_path), "feed_lines").writeStream.trigger(availableNow=True)
        .option("checkpointLocation", f"{tmp_path}/state").start(f"{tmp_path}/out")
    )
    query.awaitTermination()
    assert spark.read.parquet(f"{tmp_path}/out").count() == table.count()


def test_publishing_again_adds_only_new_posts(spark, tiny, tmp_path):
    posts = read_table(spark, tiny, "forum_posts")
    out = str(tmp_path / "out" / "feed")
    for part in ("a", "b", None):
        if part:
            posts.write.parquet(str(tmp_path / f"forum_posts-{part}.parquet"))
        published = feed_jobs.publish_feed(spark, str(tmp_path), out).count()
        assert published == posts.count() * (1 if part == "a" else 2)


def test_each_line_is_parsed_once(spark, tiny):
    """However many fields and filters follow: one parse, and two that refuse more than one value."""
    posts = feed.decode_posts(read_table(spark, tiny, "feed_lines")).where("id <> 0 and topic <> ''")
    plan = posts._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("parse_?json", plan, re.IGNORECASE)) == 3
