"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import datetime
import re
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from babillard.functions import text
from babillard.operators.quality import simple_lower, title_canonical
from babillard.plans import posts as P
from babillard.sources.tables import read_table

# Made-up strings: emoji above U+FFFF, accents, tabs and newlines.
WORDS = ["", "abcd", "abcde", "\U0001F600\U0001F600a", "\U0001F600\U0001F600", "école", "étés", "a\tb\nc", "\U0001F600abc"]


def test_utf16_units(spark):
    df = spark.createDataFrame([(w,) for w in WORDS], "w string")
    got = {r.w: (r.units, r.five) for r in df.select("w", text.utf16_units("w").alias("units"), text.at_least_units("w", 5).alias("five")).collect()}
    for w in WORDS:
        units = len(w.encode("utf-16-le")) // 2
        assert got[w] == (units, units >= 5)


def test_url_host(spark):
    # Made-up sticker addresses of every kind the feed carries.
    urls = ["https://img.stickers.example/a.png", "HTTPS://IMG.Stickers.Example/b", "http://x.org?q=1", "https://h#f",
            "/img/smileys/1.gif", "ftp://x/y", "https://img.stickers.example.net/c.png", "https://"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = {r.u: r.h for r in df.select("u", text.url_host("u").alias("h")).collect()}
    for u in urls:
        m = re.match(r"(?i)^https?://([^/?#]*)", u)
        assert got[u] == (m.group(1).lower() if m else None)


def test_batch_and_window_start_ignore_session_time_zone(spark):
    ts = datetime.datetime(2026, 11, 2, 0, 59, 59, 999999, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        r = df.select(text.batch_id("t").alias("b"), F.unix_micros(text.window_start("t")).alias("w")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    micros = int(ts.timestamp()) * 1_000_000 + ts.microsecond
    assert r.b == micros // 3_000_000
    assert r.w == micros - micros % 3_600_000_000


def test_simple_case_mapping_and_titles():
    assert simple_lower("İSTANBUL") == "istanbul"
    assert simple_lower("ΟΔΟΣ") == "οδοσ"
    assert title_canonical("  Céline  \n") == "céline"


def test_posted_at_equals_zoneinfo(spark, small):
    rows = read_table(spark, small, "forum_posts").select(
        "hour", "received_at", P.posted_at(F.col("hour"), F.col("received_at")).alias("p")
    ).collect()
    paris = ZoneInfo("Europe/Paris")
    for r in rows:
        received = r.received_at.replace(tzinfo=datetime.timezone.utc)
        local_received = received.astimezone(paris)
        full = re.fullmatch(r"(\d{2})/(\d{2})/(\d{4}) à (\d{2}):(\d{2}):(\d{2})", r.hour or "")
        short = re.fullmatch(r"(\d{2}):(\d{2}):(\d{2})", r.hour or "")
        if full:
            d, mo, y, h, mi, s = map(int, full.groups())
            local = datetime.datetime(y, mo, d, h, mi, s, tzinfo=paris)
        elif short:
            h, mi, s = map(int, short.groups())
            local = local_received.replace(hour=h, minute=mi, second=s, microsecond=0)
            if local > local_received:
                local = (local_received - datetime.timedelta(days=1)).replace(hour=h, minute=mi, second=s, microsecond=0)
        else:
            assert r.p is None
            continue
        expected = local.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        assert r.p == expected, (r.hour, r.received_at)


def test_posted_at_tolerates_odd_text(spark):
    # Made-up displayed times, some not in either form.
    rows = [("31/02/2026 à 10:00:00",), ("25:99:00",), ("hier",), ("",), (None,), ("02/11/2026 à 10:00:00",)]
    df = spark.createDataFrame(rows, "hour string").withColumn(
        "received_at", F.lit("2026-11-02 12:00:00").cast("timestamp")
    )
    got = [r.p for r in df.select(P.posted_at(F.col("hour"), F.col("received_at")).alias("p")).collect()]
    assert got[2] is None and got[3] is None and got[4] is None
    assert got[5] == datetime.datetime(2026, 11, 2, 9, 0, 0)
