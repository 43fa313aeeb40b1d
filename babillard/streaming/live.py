"""Live jobs: the feed and the pages read as streams.

Every job is a Structured Streaming query with its own checkpoint, so a
restart resumes from the last committed micro-batch without losing or
repeating output:

* leaderboards keep exact running counts in the state store and write the top
  N after each micro-batch;
* jobs with one output append to file sinks, which commit each batch once;
* jobs with several outputs write one folder per micro-batch id;
* totals per window of arrival time are given out when the window closes, and
  lines that arrive later are added to them.

Each ``start_*`` function starts a query on any stream of lines or pages and
returns it (``trigger`` is ``"3 seconds"`` by default, the feed's batch
interval).  Each ``*_live`` job processes what its folder holds, stops and
returns the result table; given a ``state`` folder it keeps output and
checkpoints there, and the next call with that folder goes on from them.
"""

from __future__ import annotations

from functools import reduce
from typing import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from babillard.functions.text import STICKER_PREFIX, batch_id, render_post
from babillard.operators import bookmarks, extract, keys, sketches
from babillard.operators.ranking import number_rows, top_n
from babillard.plans.feed import DECODED_LINES_SQL
from babillard.schema import BOOKMARKS
from babillard.session import new_work_dir, ship_package
from babillard.sources import feed, html
from babillard.sources.keyed import KeyedTable
from babillard.sources.tables import latest_epoch, stream_table, write_whole
from babillard.streaming.windows import SessionTotals, WindowTotals

BATCH_INTERVAL = "3 seconds"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PARTITIONS = "spark.sql.shuffle.partitions"


def _settings(spark: SparkSession) -> dict[str, str]:
    """Settings that a new query starts with.  Keyed state (a whole vocabulary)
    lies off-heap in RocksDB.  A stream keeps its number of state partitions for
    life: the one the user has set, else Spark's own, but on a single machine two
    per core."""
    own = {"spark.sql.streaming.stateStore.providerClass": _ROCKSDB}
    if spark.conf.get(_PARTITIONS, None) is None and spark.sparkContext.master.startswith("local"):
        own[_PARTITIONS] = str(2 * spark.sparkContext.defaultParallelism)
    return own


class _Writer:
    """A stream writer whose query starts with ``_settings``; the session's own
    are restored once the query has taken its copy."""

    def __init__(self, writer, spark: SparkSession):
        self._w = writer
        self._spark = spark

    def format(self, source: str) -> _Writer:
        self._w = self._w.format(source)
        return self

    def option(self, key: str, value) -> _Writer:
        self._w = self._w.option(key, value)
        return self

    def foreachBatch(self, func) -> _Writer:
        self._w = self._w.foreachBatch(func)
        return self

    def start(self, path: str | None = None) -> StreamingQuery:
        conf, own = self._spark.conf, _settings(self._spark)
        before = {key: conf.get(key, None) for key in own}
        for key, value in own.items():
            conf.set(key, value)
        try:
            return self._w.start(path) if path else self._w.start()
        finally:
            for key, value in before.items():
                if value is None:
                    conf.unset(key)
                else:
                    conf.set(key, value)


def _writer(df: DataFrame, checkpoint: str, trigger: str | None, mode: str = "append") -> _Writer:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger is None else w.trigger(processingTime=trigger)
    return _Writer(w, df.sparkSession)


def lines_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """``feed_lines`` of ``folder`` as a stream, schema declared."""
    return stream_table(spark, folder, "feed_lines", files_per_trigger)


def _latest_epoch(spark: SparkSession, path: str) -> DataFrame:
    """The output of the last micro-batch written below ``path``."""
    last = latest_epoch(spark, path)
    if last is None:
        raise ValueError(f"no micro-batch output below {path}")
    return spark.read.parquet(last)


# ---------------------------------------------------------------------------
# Leaderboards


def start_leaderboard(
    keyed: DataFrame,
    key: str,
    n: int,
    out: str,
    checkpoint: str,
    trigger: str | None = BATCH_INTERVAL,
    show: bool = False,
) -> StreamingQuery:
    """Running count per ``key`` in the state store; after each micro-batch
    the top ``n`` (rank, key, n) is written to ``out/epoch=<batch id>``.

    The aggregation runs in update mode, so a micro-batch only emits the keys
    it changed.  Totals never fall, so the new board is the best ``n`` of the
    previous board and the changed keys: the work per batch follows the
    batch, not the size of the vocabulary held in state.  A re-run batch
    rebuilds the same board from the same previous board.  With ``show``
    the board is also printed after each micro-batch, console style."""
    spark = keyed.sparkSession
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("n"))

    def write(changed: DataFrame, epoch: int) -> None:
        cands = changed.select(key, "n")
        if epoch:  # micro-batches are numbered without gaps
            cands = cands.unionByName(spark.read.parquet(f"{out}/epoch={epoch - 1:020d}").select(key, "n"))
        best = cands.groupBy(key).agg(F.max("n").alias("n"))
        top_n(best, key, n).write.mode("overwrite").parquet(f"{out}/epoch={epoch:020d}")
        if show:
            spark.read.parquet(f"{out}/epoch={epoch:020d}").orderBy("rank").show(n, truncate=False)

    return _writer(counts, checkpoint, trigger, "update").foreachBatch(write).start()


def start_quarantine(lines: DataFrame, out: str, checkpoint: str, trigger: str | None = BATCH_INTERVAL) -> StreamingQuery:
    """Rejected feed lines appended to a Parquet table."""
    return _writer(feed.rejected_lines(lines), checkpoint, trigger).format("parquet").start(out)


def _live_board(
    spark: SparkSession, folder: str, name: str, to_keys: Callable[[DataFrame], DataFrame], key: str, n: int,
    state: str | None,
) -> DataFrame:
    base = state or new_work_dir(spark, name)
    lines = lines_stream(spark, folder)
    quarantine = start_quarantine(lines, f"{base}/rejected", f"{base}/checkpoints/rejected", None)
    board = start_leaderboard(
        to_keys(feed.decode_posts(lines)), key, n, f"{base}/leaderboard", f"{base}/checkpoints/leaderboard", None
    )
    board.awaitTermination()
    quarantine.awaitTermination()
    return _latest_epoch(spark, f"{base}/leaderboard")


def top_stickers_live(
    spark: SparkSession, folder: str, n: int = 15, prefix: str = STICKER_PREFIX, state: str | None = None
) -> DataFrame:
    """Live leaderboard of the ``n`` most posted hosted stickers."""
    return _live_board(spark, folder, "top_stickers_live", lambda p: keys.sticker_occurrences(p, prefix), "sticker", n, state)


def top_authors_live(
    spark: SparkSession, folder: str, n: int = 10, state: str | None = None
) -> DataFrame:
    """Live leaderboard of the ``n`` most active authors."""
    return _live_board(spark, folder, "top_authors_live", keys.authors, "auteur", n, state)


def top_words_live(
    spark: SparkSession, folder: str, n: int = 15, min_len: int = 5, state: str | None = None
) -> DataFrame:
    """Live leaderboard of the ``n`` most frequent long words."""
    return _live_board(spark, folder, "top_words_live", lambda p: keys.word_tokens(p, min_len), "word", n, state)


def top_topics_live(
    spark: SparkSession, folder: str, n: int = 10, state: str | None = None
) -> DataFrame:
    """Live leaderboard of the ``n`` busiest topic titles."""
    return _live_board(spark, folder, "top_topics_live", keys.topics, "topic", n, state)


# ---------------------------------------------------------------------------
# Stateless follow and decode


def start_author_feed(
    lines: DataFrame, author: str, out: str, checkpoint: str, trigger: str | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Every decoded post of ``author`` with its display text, appended to ``out``."""
    return _writer(_posts_by(lines, author), checkpoint, trigger).format("parquet").start(out)


def start_author_console(
    lines: DataFrame, author: str, rows: int, checkpoint: str, trigger: str | None = BATCH_INTERVAL
) -> StreamingQuery:
    """At most ``rows`` posts of ``author`` per micro-batch, printed."""
    writer = _writer(_posts_by(lines, author), checkpoint, trigger).format("console")
    return writer.option("numRows", rows).option("truncate", "false").start()


def _posts_by(lines: DataFrame, author: str) -> DataFrame:
    posts = feed.decode_posts(lines).where(F.col("auteur") == F.lit(author))
    return posts.select("line_id", "id", render_post().alias("text"))


def author_feed_live(
    spark: SparkSession, folder: str, author: str = "Zorbalune", console_rows: int | None = 10, state: str | None = None
) -> DataFrame:
    """Every decoded post of ``author`` with its display text, appended as it
    arrives.  A console view also shows at most ``console_rows`` posts per
    micro-batch (none when ``console_rows`` is None)."""
    base = state or new_work_dir(spark, "author_feed_live")
    lines = lines_stream(spark, folder)
    query = start_author_feed(lines, author, f"{base}/posts", f"{base}/checkpoints/posts", None)
    if console_rows:
        start_author_console(lines, author, console_rows, f"{base}/checkpoints/console", None).awaitTermination()
    query.awaitTermination()
    return spark.read.parquet(f"{base}/posts")


def start_decode(lines: DataFrame, out: str, checkpoint: str, trigger: str | None = BATCH_INTERVAL) -> StreamingQuery:
    """Decode each micro-batch once and write its posts to ``out/posts`` and
    its rejected lines to ``out/rejected``, one folder per batch id."""

    def write(batch: DataFrame, epoch: int) -> None:
        classified = feed.classify_lines(batch).persist()
        classified.where("decodes").select(*feed.DECODED_COLUMNS).write.mode("overwrite").parquet(
            f"{out}/posts/epoch={epoch:020d}"
        )
        classified.where(~F.col("decodes")).select("line_id", "received_at", "value").write.mode(
            "overwrite"
        ).parquet(f"{out}/rejected/epoch={epoch:020d}")
        classified.unpersist()

    return _writer(lines, checkpoint, trigger).foreachBatch(write).start()


def decode_feed_live(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The feed decoded continuously into a posts table and a quarantine."""
    base = state or new_work_dir(spark, "decode_feed_live")
    start_decode(lines_stream(spark, folder), base, f"{base}/checkpoint", None).awaitTermination()
    return spark.read.parquet(f"{base}/posts").select(*feed.DECODED_COLUMNS)


# ---------------------------------------------------------------------------
# First deliveries across batches and restarts


def _first_of_each_id(batches):
    """The row with the smallest ``line_id`` of each ``id`` in one partition."""
    held, firsts = [], None

    def merged():
        rows = pa.Table.from_batches(held).sort_by([("id", "ascending"), ("line_id", "ascending")]).combine_chunks()
        ids = rows["id"].to_numpy()
        return rows.filter(pa.array([True, *(ids[1:] != ids[:-1])]))

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
        # Merging only when the rows have doubled keeps the work in proportion to them.
        if sum(b.num_rows for b in held) > 2 * max(50_000, firsts.num_rows if firsts else 0):
            firsts = merged()
            held = firsts.to_batches()
    if held:
        yield from merged().to_batches(10_000)


def first_deliveries_stream(posts: DataFrame) -> DataFrame:
    """Each non-zero id once, at its first decoded line (smallest line_id,
    within and across micro-batches); id 0 lines all pass.

    Each micro-batch is reduced to one line per id before Spark drops the ids of
    earlier ones, as that step keeps any one line of those it gets together."""
    ship_package(posts.sparkSession)
    posts = posts.select("line_id", "id", "topic", "auteur", "received_at")
    firsts = posts.where(F.col("id") != 0).repartition("id").mapInArrow(_first_of_each_id, posts.schema)
    return firsts.dropDuplicates(["id"]).unionByName(posts.where(F.col("id") == 0))


def start_first_deliveries(
    lines: DataFrame, out: str, checkpoint: str, trigger: str | None = BATCH_INTERVAL
) -> StreamingQuery:
    """First deliveries of the decoded ``lines`` appended to ``out``."""
    return _writer(first_deliveries_stream(feed.decode_posts(lines)), checkpoint, trigger).format("parquet").start(out)


def dedup_feed_live(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The feed with later deliveries of an id already seen dropped."""
    base = state or new_work_dir(spark, "dedup_feed_live")
    start_first_deliveries(lines_stream(spark, folder), f"{base}/firsts", f"{base}/checkpoint", None).awaitTermination()
    return spark.read.parquet(f"{base}/firsts")


# ---------------------------------------------------------------------------
# Event-time windows


def _topic_hours(out: str, delay: str) -> WindowTotals:
    return WindowTotals(out, "1 hour", delay, ("topic",), {"n": F.count(F.lit(1))}, {"n": F.sum("n")})


def start_hourly_topic_counts(
    lines: DataFrame, out: str, checkpoint: str, trigger: str | None = BATCH_INTERVAL, delay: str = "0 seconds"
) -> StreamingQuery:
    """Posts per topic title and UTC hour of arrival, given out below ``out`` when
    the latest arrival lies ``delay`` after the hour."""
    return _writer(feed.decode_posts(lines), checkpoint, trigger).foreachBatch(_topic_hours(out, delay).writer()).start()


def hourly_topic_counts_live(
    spark: SparkSession, folder: str, delay: str = "0 seconds", state: str | None = None
) -> DataFrame:
    """Decoded posts per topic title in tumbling UTC hours of arrival time.  Lines
    that arrive after their hour was given out still count."""
    base = state or new_work_dir(spark, "hourly_topic_counts_live")
    lines = lines_stream(spark, folder)
    start_hourly_topic_counts(lines, f"{base}/windows", f"{base}/checkpoint", None, delay).awaitTermination()
    return _topic_hours(f"{base}/windows", delay).read(spark)


def start_author_sessions(
    lines: DataFrame, out: str, checkpoint: str, trigger: str | None = BATCH_INTERVAL, gap: str = "30 minutes"
) -> StreamingQuery:
    """Each author's visits, given out below ``out`` once they are over."""
    posts = feed.decode_posts(lines).where(F.col("auteur").isNotNull())
    return _writer(posts, checkpoint, trigger).foreachBatch(SessionTotals(out, "auteur", gap).writer()).start()


def author_sessions_live(
    spark: SparkSession, folder: str, gap: str = "30 minutes", state: str | None = None
) -> DataFrame:
    """Visits to the forum: each author's posts that arrived at most ``gap`` apart,
    those still going on included.  A line that arrives late can join two visits."""
    base = state or new_work_dir(spark, "author_sessions_live")
    start_author_sessions(lines_stream(spark, folder), f"{base}/sessions", f"{base}/checkpoint", None, gap).awaitTermination()
    return SessionTotals(f"{base}/sessions", "auteur", gap).read(spark).select(
        "auteur", "session_start", F.col("last_at").alias("last_post_at"), F.col("n").alias("posts")
    )


# ---------------------------------------------------------------------------
# Pages


def start_topic_links(
    pages: DataFrame, out: str, checkpoint: str, trigger: str | None = BATCH_INTERVAL
) -> StreamingQuery:
    """Topic links of index ``pages`` (``page_id``, ``html``) appended to ``out``."""
    links = extract.topic_links(html.parse_index_pages(pages.select("page_id", "html")))
    return _writer(links, checkpoint, trigger).format("parquet").start(out)


def discover_topic_links_live(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Topic links appended to the crawl queue table as index pages arrive."""
    base = state or new_work_dir(spark, "discover_topic_links_live")
    pages = stream_table(spark, folder, "index_pages")
    start_topic_links(pages, f"{base}/topic_links", f"{base}/checkpoint", None).awaitTermination()
    return spark.read.parquet(f"{base}/topic_links")


_EMITTED = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("hour", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("auteur", T.StringType()),
        T.StructField("message", T.StringType()),
        T.StructField("stickers", T.ArrayType(T.StringType())),
    ]
)


def _valid_page_blocks(spark: SparkSession, folder: str) -> DataFrame:
    pages = stream_table(spark, folder, "topic_pages").select("page_id", "html")
    return extract.valid_blocks(extract.observations(html.parse_topic_pages(pages)))


def start_ingest(valid: DataFrame, out: str, checkpoint: str, trigger: str | None = BATCH_INTERVAL) -> StreamingQuery:
    """New posts of each micro-batch written to ``out/posts`` (Parquet) and
    published as JSON lines to ``out/feed``, one folder per batch id.

    ``out/bookmarks`` holds the bookmarks.  A batch reads those of its own titles
    and adds the ones it moved, so its work does not grow with the number of
    titles.  A batch that runs again leaves the folders it has finished as they
    are."""
    columns = [f.name for f in _EMITTED.fields]
    marks = KeyedTable(f"{out}/bookmarks", BOOKMARKS)

    def write(batch: DataFrame, epoch: int) -> None:
        spark, name = batch.sparkSession, f"epoch={epoch:020d}"
        batch.persist()
        saved = marks.read(spark, epoch, batch.select("topic"))
        write_whole(bookmarks.new_posts(batch, "max", saved).select(*columns), f"{out}/posts/{name}")
        posts = spark.read.schema(_EMITTED).parquet(f"{out}/posts/{name}")
        write_whole(feed.encode_posts(posts), f"{out}/feed/{name}", "text")
        marks.write(bookmarks.advanced_bookmarks(batch), epoch)
        batch.unpersist()

    return _writer(valid.select(*columns), checkpoint, trigger).foreachBatch(write).start()


def ingested_posts(spark: SparkSession, out: str) -> DataFrame:
    """The posts that ``start_ingest`` writes below ``out``, as a stream."""
    return spark.readStream.schema(_EMITTED).parquet(f"{out}/posts/epoch=*")


def ingest_pages_live(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """A stream of topic-page snapshots turned into a feed of new posts with
    one bookmark per title kept across batches and restarts."""
    base = state or new_work_dir(spark, "ingest_pages_live")
    start_ingest(_valid_page_blocks(spark, folder), base, f"{base}/checkpoint", None).awaitTermination()
    return spark.read.parquet(f"{base}/posts").select(*[f.name for f in _EMITTED.fields])


def pages_to_top_topics_live(spark: SparkSession, folder: str, n: int = 10, state: str | None = None) -> DataFrame:
    """From topic pages to the live topic top ``n``: one query ingests the new
    posts, a second one counts them."""
    base = state or new_work_dir(spark, "pages_to_top_topics_live")
    start_ingest(_valid_page_blocks(spark, folder), base, f"{base}/checkpoints/posts", None).awaitTermination()
    topics = ingested_posts(spark, base).select("topic")
    start_leaderboard(topics, "topic", n, f"{base}/leaderboard", f"{base}/checkpoints/leaderboard", None).awaitTermination()
    return _latest_epoch(spark, f"{base}/leaderboard")


# ---------------------------------------------------------------------------
# The whole application


#: The leaderboards of the application: name, keys of the posts, their column, size.
BOARDS = (
    ("stickers", keys.sticker_occurrences, "sticker", 15),
    ("authors", keys.authors, "auteur", 10),
    ("words", keys.word_tokens, "word", 15),
    ("topics", keys.topics, "topic", 10),
)


def start_forum_consumers(
    spark: SparkSession, published: str, out: str, trigger: str | None = BATCH_INTERVAL, author: str = "Zorbalune"
) -> dict[str, StreamingQuery]:
    """Everything that follows the feed published below ``published``, by name:
    the four leaderboards, the posts of ``author``, and the lines that do not
    decode.  All see only the published lines, and each keeps its own place."""
    lines = lambda: feed.read_post_lines(spark, f"{published}/epoch=*", stream=True)
    place = lambda name: (f"{out}/{name}", f"{out}/checkpoints/{name}", trigger)
    started = {
        name: start_leaderboard(to_keys(feed.decode_posts(lines())), key, n, *place(name)) for name, to_keys, key, n in BOARDS
    }
    started["author"] = start_author_feed(lines(), author, *place("author"))
    started["rejected"] = start_quarantine(lines(), *place("rejected"))
    return started


def forum_boards(spark: SparkSession, out: str) -> DataFrame:
    """The leaderboards below ``out`` as they stand, one row per ``board`` and ``rank``."""
    parts = [
        _latest_epoch(spark, f"{out}/{name}").select(F.lit(name).alias("board"), "rank", F.col(key).alias("key"), "n")
        for name, _, key, _ in BOARDS
    ]
    return reduce(DataFrame.unionByName, parts)


def forum_live(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The whole application: topic pages become the published feed, and the four
    leaderboards, the followed author and the quarantine live from that feed.

    Any part may stop between batches; with the same ``state`` folder all of them
    go on from where they were.  Leave the ``start_*`` queries running side by side
    for a service; this job takes what there is, feed first, and ends."""
    base = state or new_work_dir(spark, "forum_live")
    start_ingest(_valid_page_blocks(spark, folder), base, f"{base}/checkpoints/ingest", None).awaitTermination()
    for query in start_forum_consumers(spark, f"{base}/feed", f"{base}/consumers", None).values():
        query.awaitTermination()
    return forum_boards(spark, f"{base}/consumers")


def start_recording(lines: DataFrame, out: str, checkpoint: str, trigger: str | None = BATCH_INTERVAL) -> StreamingQuery:
    """Any stream with a text column ``value`` recorded below ``out`` as numbered
    and timed lines, which all jobs here can read.

    Numbers go on from batch to batch.  A batch that runs again keeps the numbers
    it gave, and later numbers never have an earlier time."""

    def write(batch: DataFrame, epoch: int) -> None:
        spark, now, first = batch.sparkSession, F.current_timestamp(), 0
        if epoch:
            last = spark.read.parquet(f"{out}/last/epoch={epoch - 1:020d}").first()
            first, now = last["lines"], F.greatest(now, F.lit(last["at"]))
        numbered = number_rows(batch.select("value"), "line_id", first)
        write_whole(numbered.select("line_id", now.alias("received_at"), "value"), f"{out}/lines/epoch={epoch:020d}")
        done = spark.read.parquet(f"{out}/lines/epoch={epoch:020d}").agg(
            (F.lit(first) + F.count(F.lit(1))).alias("lines"), F.coalesce(F.max("received_at"), now).alias("at")
        )
        write_whole(done, f"{out}/last/epoch={epoch:020d}")

    return _writer(lines.select("value"), checkpoint, trigger).foreachBatch(write).start()


def record_feed_live(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The bare text of the feed recorded as a table of numbered and timed lines."""
    base = state or new_work_dir(spark, "record_feed_live")
    start_recording(lines_stream(spark, folder).select("value"), base, f"{base}/checkpoint", None).awaitTermination()
    return spark.read.parquet(f"{base}/lines").select("line_id", "received_at", "value")


# ---------------------------------------------------------------------------
# Throughput and estimates


def _rates(out: str, delay: str) -> WindowTotals:
    return WindowTotals(out, BATCH_INTERVAL, delay, ("decodes", "id"), {"n": F.count(F.lit(1))}, {"n": F.sum("n")})


def start_post_rate(
    lines: DataFrame, out: str, checkpoint: str, trigger: str | None = BATCH_INTERVAL, delay: str = "1 minute"
) -> StreamingQuery:
    """Lines per 3-second arrival batch, outcome of decoding and id, below ``out``."""
    return _writer(feed.classify_lines(lines), checkpoint, trigger).foreachBatch(_rates(out, delay).writer()).start()


def post_rate_live(spark: SparkSession, folder: str, delay: str = "1 minute", state: str | None = None) -> DataFrame:
    """Decoded posts, rejected lines and distinct decoded ids per 3-second
    arrival batch, from one count per (batch, decoded?, id)."""
    base = state or new_work_dir(spark, "post_rate_live")
    start_post_rate(lines_stream(spark, folder), f"{base}/counts", f"{base}/checkpoint", None, delay).awaitTermination()
    counts = _rates(f"{base}/counts", delay).read(spark)
    return counts.groupBy(batch_id("window_start").alias("batch_id")).agg(
        F.sum(F.when(F.col("decodes"), F.col("n")).otherwise(0)).cast("long").alias("posts"),
        F.sum(F.when(~F.col("decodes"), F.col("n")).otherwise(0)).cast("long").alias("rejects"),
        F.count(F.when(F.col("decodes"), 1)).alias("distinct_ids"),
    )


def _author_hours(out: str, delay: str, lg_k: int) -> WindowTotals:
    first = {"sketch": F.hll_sketch_agg("auteur", lg_k)}
    return WindowTotals(out, "1 hour", delay, (), first, {"sketch": F.hll_union_agg("sketch")})


def start_hourly_authors(
    lines: DataFrame, out: str, checkpoint: str, trigger: str | None = BATCH_INTERVAL,
    delay: str = "10 minutes", lg_k: int = 14,
) -> StreamingQuery:
    """A sketch of the distinct authors of each UTC hour of arrival, below ``out``."""
    posts = feed.decode_posts(lines)
    return _writer(posts, checkpoint, trigger).foreachBatch(_author_hours(out, delay, lg_k).writer()).start()


def approx_hourly_authors_live(
    spark: SparkSession, folder: str, delay: str = "10 minutes", lg_k: int = 14, state: str | None = None
) -> DataFrame:
    """Estimated distinct authors per UTC hour of arrival: one HyperLogLog
    sketch per hour, whatever the audience."""
    base = state or new_work_dir(spark, "approx_hourly_authors_live")
    lines = lines_stream(spark, folder)
    start_hourly_authors(lines, f"{base}/sketches", f"{base}/checkpoint", None, delay, lg_k).awaitTermination()
    hours = _author_hours(f"{base}/sketches", delay, lg_k).read(spark)
    return hours.select("window_start", F.hll_sketch_estimate("sketch").cast("double").alias("authors_est"))


def start_approx_stickers(
    lines: DataFrame, n: int, out: str, checkpoint: str, trigger: str | None = BATCH_INTERVAL,
    prefix: str = STICKER_PREFIX, k: int = 1000,
) -> StreamingQuery:
    """The estimated top ``n`` hosted stickers after each micro-batch, written to
    ``out/epoch=<batch id>``; the state is one summary of bounded size."""
    stickers = keys.sticker_occurrences(feed.decode_posts(lines), prefix)
    summary = stickers.agg(sketches.heavy_hitter_summary("sticker", k).alias("summary"))

    def write(rows: DataFrame, epoch: int) -> None:
        board = sketches.heaviest(rows, "summary", "sticker", n)
        board.write.mode("overwrite").parquet(f"{out}/epoch={epoch:020d}")

    return _writer(summary, checkpoint, trigger, "complete").foreachBatch(write).start()


def approx_top_stickers_live(
    spark: SparkSession, folder: str, n: int = 15, prefix: str = STICKER_PREFIX, k: int = 1000, state: str | None = None
) -> DataFrame:
    """Approximate live sticker leaderboard with bounded state: counts are off by
    at most all occurrences / ``k``.  A feed without stickers has an empty board."""
    base = state or new_work_dir(spark, "approx_top_stickers_live")
    lines = lines_stream(spark, folder)
    start_approx_stickers(lines, n, f"{base}/leaderboard", f"{base}/checkpoint", None, prefix, k).awaitTermination()
    return _latest_epoch(spark, f"{base}/leaderboard")


# ---------------------------------------------------------------------------
# The live jobs' final results in plain SQL over the table views.

_SQL_DECODED = f"SELECT * FROM ({DECODED_LINES_SQL}) WHERE decodes"


def _board_sql(keys_sql: str, key: str, n: int) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, {key} ASC NULLS LAST) AS INTEGER) AS rank, {key}, n
FROM (SELECT {key}, count(*) AS n FROM ({keys_sql}) GROUP BY {key})
QUALIFY rank <= {n}
"""


TOP_STICKERS_LIVE_SQL = _board_sql(
    f"""SELECT s AS sticker FROM (SELECT unnest(stickers) AS s FROM ({_SQL_DECODED}))
        WHERE starts_with(s, 'https://img.stickers.example')""",
    "sticker",
    15,
)
TOP_AUTHORS_LIVE_SQL = _board_sql(f"SELECT auteur FROM ({_SQL_DECODED})", "auteur", 10)
TOP_TOPICS_LIVE_SQL = _board_sql(f"SELECT topic FROM ({_SQL_DECODED})", "topic", 10)
TOP_WORDS_LIVE_SQL = _board_sql(
    f"""SELECT w AS word FROM (SELECT unnest(string_split(message, ' ')) AS w FROM ({_SQL_DECODED})
        WHERE message IS NOT NULL)
        WHERE w <> '' AND length(w) + length(regexp_replace(w, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')) >= 5""",
    "word",
    15,
)
DECODE_FEED_LIVE_SQL = f"""
SELECT line_id, received_at, batch_id, id, hour, topic, auteur, message, stickers FROM ({_SQL_DECODED})
"""
AUTHOR_FEED_LIVE_SQL = f"""
SELECT line_id, id,
       array_to_string(list_transform([hour, topic, auteur, message] || coalesce(stickers, []),
                                      lambda x: coalesce(x, 'null')), chr(10)) AS text
FROM ({_SQL_DECODED}) WHERE auteur = 'Zorbalune'
"""
DEDUP_FEED_LIVE_SQL = f"""
SELECT line_id, id, topic, auteur, received_at FROM ({_SQL_DECODED})
WHERE id = 0 OR line_id IN (SELECT min(line_id) FROM ({_SQL_DECODED}) WHERE id <> 0 GROUP BY id)
"""
HOURLY_TOPIC_COUNTS_LIVE_SQL = f"""
SELECT make_timestamptz(CAST(floor(epoch_us(received_at) / 3600000000) AS BIGINT) * 3600000000) AS window_start,
       topic, count(*) AS n
FROM ({_SQL_DECODED}) GROUP BY ALL
"""
POST_RATE_LIVE_SQL = f"""
SELECT batch_id, count(*) FILTER (WHERE decodes) AS posts, count(*) FILTER (WHERE NOT decodes) AS rejects,
       count(DISTINCT id) FILTER (WHERE decodes) AS distinct_ids
FROM ({DECODED_LINES_SQL}) GROUP BY batch_id
"""
