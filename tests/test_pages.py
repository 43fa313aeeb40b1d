"""Page extraction and bookmark ingestion: golden pages and visits, and the
Spark jobs against a sequential plain-Python replay of the crawler."""

from __future__ import annotations

import datetime
import re
from collections import Counter
from html import escape

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T
from babillard.operators import extract
from babillard.plans import pages as jobs
from babillard.schema import BOOKMARKS
from babillard.sources import html
from babillard.sources.tables import read_latest, read_table

# Made-up index page: the first link is a pinned dummy; the class must equal
# topic-date exactly and the link must be a direct child.
INDEX_PAGE = """
<span class="topic-date"><a href="/forums/first.htm">09:00</a></span>
<span class="topic-date"><a href="/forums/t1.htm">10:00</a></span>
<span class="topic-date other"><a href="/forums/no1.htm">10:01</a></span>
<span class="topic-date"><b><a href="/forums/no2.htm">10:02</a></b></span>
<span class="topic-date"><a href="/forums/t1.htm">10:03</a></span>
"""

# Made-up topic page with a quote, entities, a block without avatar alt, a
# block with classes in another order and one with a body image lacking alt.
TOPIC_PAGE = """
<!-- <span id="bloc-title-forum">leurre</span> -->
<span id="bloc-title-forum">Météo</span>
<script>if (a < b) { x("<div class='bloc-message-forum mx-2 mx-lg-0'>"); }</script>
<div class="bloc-message-forum mx-2 mx-lg-0" data-id="201">
  <img alt="alice" src="/av.png">
  <div class="bloc-date-msg"><span>10:00:01</span></div>
  <div class="txt-msg text-enrichi-forum">
    <blockquote><p>cité <img alt="https://img.stickers.example/q.png" src="/q"></p></blockquote>
    <p>un <b>gros</b><br>orage &amp; vent</p>
    <p>demain<img alt=":)" src="https://img.example.com/1.gif"></p>
  </div>
</div>
<div class="bloc-message-forum mx-2 mx-lg-0" data-id="202">
  <img src="/av.png">
  <div class="bloc-date-msg"><span>10:00:02</span></div>
  <div class="txt-msg text-enrichi-forum">texte nu</div>
</div>
<div class="mx-2 bloc-message-forum mx-lg-0" data-id="203"></div>
<div class="bloc-message-forum mx-2 mx-lg-0" data-id="204">
  <img alt="bob" src="/av.png">
  <div class="bloc-date-msg"><span>10:00:04</span></div>
  <div class="txt-msg text-enrichi-forum"><p>oups<img src="/no-alt.png"></p></div>
</div>
"""


def _pages(spark, htmls):
    rows = [(i + 1, f"https://forum.example.com/t/{i}", None, h) for i, h in enumerate(htmls)]
    return spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, html string")


def test_golden_index_page(spark):
    parsed = html.parse_index_pages(_pages(spark, [INDEX_PAGE]).select("page_id", "html"))
    links = extract.topic_links(parsed, "https://forum.example.com").orderBy("pos").collect()
    assert [(r.pos, r.url) for r in links] == [
        (1, "https://forum.example.com/forums/t1.htm"),
        (2, "https://forum.example.com/forums/t1.htm"),
    ]


def test_golden_topic_page(spark):
    without_title = TOPIC_PAGE.replace('<span id="bloc-title-forum">Météo</span>', "")
    parsed = html.parse_topic_pages(_pages(spark, [TOPIC_PAGE, without_title]).select("page_id", "html"))
    rows = {(r.page_id, r.pos): r for r in extract.observations(parsed).collect()}
    assert set(rows) == {(1, 0), (1, 1), (1, 2), (2, None)}
    a, b, c = rows[(1, 0)], rows[(1, 1)], rows[(1, 2)]
    assert (a.id, a.topic, a.auteur, a.hour, a.message, a.error) == (
        201, "Météo", "alice", "10:00:01", "un grosorage & ventdemain", None
    )
    assert a.stickers == ["https://img.stickers.example/q.png", "https://img.example.com/1.gif"]
    assert (b.id, b.auteur, b.hour, b.message, b.stickers, b.error) == (202, None, "10:00:02", "", [], None)
    assert (c.error, c.is_last, c.id, c.message) == ("sticker_attr", True, None, None)
    assert rows[(2, None)].error == "no_title"


def _golden_visits(spark):
    # One topic; "!" blocks fail extraction.
    visits = {1: ["10", "11"], 2: ["10", "11", "12", "13!"], 3: ["10", "11", "12", "13!"], 4: ["12", "13!", "14"], 5: ["8", "9"]}
    rows = []
    for page, blocks in visits.items():
        for pos, b in enumerate(blocks):
            bad = b.endswith("!")
            rows.append(("T", page, pos, pos == len(blocks) - 1, None if bad else int(b), "bad_id" if bad else None))
    return spark.createDataFrame(rows, "topic string, page_id long, pos int, is_last boolean, id long, error string")


# ---------------------------------------------------------------------------
# Plain-Python replay of the crawler over the same pages.


def python_blocks(page_html):
    """(title, [(pos, is_last, id or None if invalid, block)]) by the
    extraction rules, written directly in Python."""
    title, blocks = html.topic_page_pieces(page_html)
    out = []
    for pos, b in enumerate(blocks):
        m = re.fullmatch(r"[ \t\n\r\f\v]*([+-]?[0-9]+)[ \t\n\r\f\v]*", b["data_id"] or "")
        valid = (
            b["data_id"] is not None
            and m is not None
            and b["has_body"]
            and b["has_image"]
            and b["has_date"]
            and all(i["alt"] is not None and (i["alt"].startswith("http") or i["src"] is not None) for i in b["body_images"])
        )
        out.append((pos, pos == len(blocks) - 1, int(m.group(1)) if valid else None))
    return title, out


def python_ingest(pages, advance="max", start=None, key="title"):
    """Sequential replay: pages in page_id order, one bookmark per key."""
    marks = dict(start or {})
    emitted = []
    for page_id, url, page_html in sorted(pages):
        title, blocks = python_blocks(page_html)
        if title is None:
            continue
        k = title if key == "title" else url
        before = marks.get(k, 0)
        valid = [(pos, last, i) for pos, last, i in blocks if i is not None]
        emitted += [(page_id, pos, i) for pos, _, i in valid if i > before]
        if advance == "max":
            if valid:
                marks[k] = max(before, max(i for _, _, i in valid))
        else:
            if blocks and blocks[-1][2] is not None and blocks[-1][2] > before:
                marks[k] = blocks[-1][2]
    return sorted(emitted), marks


@pytest.fixture(scope="module")
def raw_pages(spark, small):
    return [(r.page_id, r.url, r.html) for r in read_table(spark, small, "topic_pages").collect()]


def test_ingest_equals_sequential_replay(spark, small, raw_pages):
    expected, marks = python_ingest(raw_pages, "max")
    got = jobs.ingest_topic_pages(spark, small)
    assert sorted((r.page_id, r.pos, r.id) for r in got.collect()) == expected


def test_last_block_rule_equals_sequential_replay(spark, small, raw_pages):
    expected, _ = python_ingest(raw_pages, "last_block")
    got = jobs.new_posts_last_block(spark, small)
    assert sorted((r.page_id, r.pos, r.id) for r in got.collect()) == expected


def test_resume_equals_sequential_replay(spark, small, raw_pages, tmp_path):
    saved = {r.topic: r.last_id for r in read_table(spark, small, "bookmarks").collect()}
    expected, marks = python_ingest(raw_pages, "max", saved)
    got = jobs.resume_ingest(spark, small, state=str(tmp_path))
    assert sorted((r.page_id, r.pos, r.id) for r in got.collect()) == expected
    assert {r.topic: r.last_id for r in read_latest(spark, f"{tmp_path}/bookmarks", BOOKMARKS).collect()} == marks


def test_rerun_emits_nothing_and_feed_holds_each_post_once(spark, small, tmp_path):
    state = str(tmp_path / "state")
    first = jobs.ingest_topic_pages(spark, small, state=state).count()
    second = jobs.ingest_topic_pages(spark, small, state=state).count()
    assert first > 0 and second == 0
    assert spark.read.text(f"{state}/feed").count() == first


def test_title_hidden_posts_equals_replay(spark, small, raw_pages):
    by_title, _ = python_ingest(raw_pages, "max")
    by_url, _ = python_ingest(raw_pages, "max", key="url")
    expected = sorted(set(by_url) - set(by_title))
    got = jobs.title_hidden_posts(spark, small)
    assert sorted((r.page_id, r.pos, r.id) for r in got.collect()) == expected


def test_advance_bookmarks_never_fall(spark, small):
    saved = {r.topic: r.last_id for r in read_table(spark, small, "bookmarks").collect()}
    new = {r.topic: r.last_id for r in jobs.advance_bookmarks(spark, small).collect()}
    assert all(new[t] >= v for t, v in saved.items())


def test_extraction_on_odd_pages(spark, odd):
    obs = jobs.extract_post_blocks(spark, odd)
    rows = obs.collect()
    assert all((r.error is None) == (r.id is not None) for r in rows if r.error != "no_title")
    assert set(r.error for r in rows) <= {None, *extract.ERROR_CODES}
    keys = [(r.page_id, r.pos) for r in rows]
    assert len(keys) == len(set(keys))


def test_topic_fetch_stats_repeats(spark, small):
    pages = read_table(spark, small, "topic_pages").collect()
    by_url: dict = {}
    for p in sorted(pages, key=lambda p: p.page_id):
        by_url.setdefault(p.url, []).append(p.html)
    expected = {u: sum(1 for a, b in zip(h, h[1:]) if a == b) for u, h in by_url.items()}
    got = {r.url: r.identical_repeats for r in jobs.topic_fetch_stats(spark, small).collect()}
    assert got == expected


def test_crawl_health_views_equal_replay(spark, small, raw_pages):
    emitted, _ = python_ingest(raw_pages, "max")
    emitted_pairs = set()
    per_page_valid: dict = {}
    seen: dict = {}
    titles: dict = {}
    for page_id, url, page_html in sorted(raw_pages):
        title, blocks = python_blocks(page_html)
        titles[page_id] = (url, title)
        if title is None:
            continue
        for pos, _, i in blocks:
            if i is None:
                continue
            per_page_valid[page_id] = per_page_valid.get(page_id, 0) + 1
            first, pages = seen.get((title, i), (page_id, set()))
            seen[(title, i)] = (min(first, page_id), pages | {page_id})
    by_page = {(p, pos): i for p, pos, i in emitted}
    for (p, pos), i in by_page.items():
        emitted_pairs.add((titles[p][1], i))
    emitting_pages = {p for p, _ in by_page}

    lower = {(r.topic, r.id): (r.first_page_id, r.snapshots) for r in jobs.lower_id_dropped_posts(spark, small).collect()}
    assert lower == {k: (v[0], len(v[1])) for k, v in seen.items() if k not in emitted_pairs}

    replayed = {r.page_id: r.valid_blocks for r in jobs.replayed_visits(spark, small).collect()}
    assert replayed == {p: n for p, n in per_page_valid.items() if p not in emitting_pages}

    urls_per_title: dict = {}
    for url, title in titles.values():
        if title is not None:
            urls_per_title.setdefault(title, []).append(url)
    shared = {r.topic: (r.urls, r.pages) for r in jobs.shared_title_topics(spark, small).collect()}
    assert shared == {t: (len(set(u)), len(u)) for t, u in urls_per_title.items() if len(set(u)) >= 2}

    saved = {r.topic: r.last_id for r in read_table(spark, small, "bookmarks").collect()}
    page_titles = {t for _, t in titles.values() if t is not None}
    trimmed = {t.strip() for t in page_titles}
    stale = {r.topic: (r.last_id, r.trimmed_match) for r in jobs.stale_bookmarks(spark, small).collect()}
    assert stale == {t: (v, t.strip() in trimmed) for t, v in saved.items() if t not in page_titles}


def test_index_views_equal_replay(spark, small):
    pages = read_table(spark, small, "index_pages").collect()
    fetched = {r.url for r in read_table(spark, small, "topic_pages").select("url").collect()}
    links = []
    for p in pages:
        for pos, href in enumerate(html.index_page_hrefs(p.html)):
            if pos >= 1:
                links.append((p.page_id, p.fetched_at, "https://forum.example.com" + href))
    listing: dict = {}
    for page_id, at, url in links:
        n, ps, lo, hi = listing.get(url, (0, set(), at, at))
        listing[url] = (n + 1, ps | {page_id}, min(lo, at), max(hi, at))
    got = {r.url: (r.listings, r.pages, r.first_fetched_at, r.last_fetched_at) for r in jobs.index_listing_counts(spark, small).collect()}
    assert got == {u: (n, len(ps), lo, hi) for u, (n, ps, lo, hi) in listing.items()}
    unvisited = {r.url: (r.times_listed, r.first_page_id) for r in jobs.unvisited_topic_links(spark, small).collect()}
    expected: dict = {}
    for page_id, _, url in links:
        if url not in fetched:
            n, first = expected.get(url, (0, page_id))
            expected[url] = (n + 1, min(first, page_id))
    assert unvisited == expected


def test_author_feed_preview(spark, small):
    from babillard.plans import posts as P

    rows = [r for r in read_table(spark, small, "forum_posts").collect() if r.auteur == "Zorbalune"]
    per_batch: dict = {}
    for r in rows:
        micros = (r.received_at - datetime.datetime(1970, 1, 1)) // datetime.timedelta(microseconds=1)
        per_batch.setdefault(micros // 3_000_000, []).append(r.id)
    expected = sorted((b, i) for b, ids in per_batch.items() for i in sorted(ids)[:10])
    got = sorted((r.batch_id, r.id) for r in P.author_feed_preview(spark, small).collect())
    assert got == expected


# ---------------------------------------------------------------------------
# Extraction undoes rendering.

_TEXT = st.text(
    alphabet=st.characters(
        whitelist_categories=("Lu", "Ll", "Nd", "Po", "Pd", "Zs", "So"),
        whitelist_characters="&<>\"'éèàçœ\U0001F600",
    ),
    min_size=1,
    max_size=30,
).filter(lambda s: s.strip() != "")


def render_page(title, posts):
    """A topic page in the forum's markup (made up for the test)."""
    blocks = []
    for p in posts:
        paragraphs = "".join(f"<p>{escape(x)}</p>" for x in p["paragraphs"])
        images = "".join(
            f'<img alt="{escape(s)}" src="/s.png">' if s.startswith("http") else f'<img alt=":)" src="{escape(s)}">'
            for s in p["stickers"]
        )
        blocks.append(
            f'<div class="bloc-message-forum mx-2 mx-lg-0" data-id="{p["id"]}">'
            f'<img alt="{escape(p["auteur"])}" src="/av.png">'
            f'<div class="bloc-date-msg"><span>{escape(p["hour"])}</span></div>'
            f'<div class="txt-msg text-enrichi-forum">{paragraphs}<p>{images}</p></div></div>\n'
        )
    return f'<html><body><span id="bloc-title-forum">{escape(title)}</span>\n{"".join(blocks)}</body></html>'


_POST = st.fixed_dictionaries(
    {
        "id": st.integers(min_value=1, max_value=2**62),
        "auteur": _TEXT,
        "hour": _TEXT,
        "paragraphs": st.lists(_TEXT, max_size=3),
        "stickers": st.lists(
            st.one_of(st.from_regex(r"https://img\.stickers\.example/[a-z0-9]{1,8}\.png", fullmatch=True),
                      st.from_regex(r"/img/smileys/[0-9]{1,3}\.gif", fullmatch=True)),
            max_size=3,
        ),
    }
)


@settings(max_examples=60, deadline=None)
@given(title=_TEXT, posts=st.lists(_POST, min_size=1, max_size=4))
def test_parse_undoes_render(title, posts):
    got_title, blocks = html.topic_page_pieces(render_page(title, posts))
    assert got_title == title
    assert len(blocks) == len(posts)
    for b, p in zip(blocks, posts):
        assert b["data_id"] == str(p["id"])
        assert b["image_alt"] == p["auteur"]
        assert b["hour"] == p["hour"]
        assert "".join(b["paragraphs"]) == "".join(p["paragraphs"])
        stickers = [i["alt"] if i["alt"].startswith("http") else i["src"] for i in b["body_images"]]
        assert stickers == p["stickers"]


def test_spark_extraction_undoes_render(spark):
    import random

    rng = random.Random(11)
    words = ["salut", "école", "a&b", "<b>", '"x"', "\U0001F600", "ça", "va"]
    pages, expected = [], []
    for page in range(20):
        title = " ".join(rng.choice(words) for _ in range(3))
        posts = []
        for k in range(rng.randint(1, 5)):
            posts.append(
                {
                    "id": page * 100 + k + 1,
                    "auteur": rng.choice(words) + str(k),
                    "hour": f"{rng.randint(0, 23):02d}:{rng.randint(0, 59):02d}:00",
                    "paragraphs": [" ".join(rng.choice(words) for _ in range(4)) for _ in range(rng.randint(0, 3))],
                    "stickers": [f"https://img.stickers.example/{rng.randint(0, 9)}.png" for _ in range(rng.randint(0, 2))],
                }
            )
        pages.append(render_page(title, posts))
        expected += [
            (page + 1, i, p["id"], p["hour"], title, p["auteur"], "".join(p["paragraphs"]), tuple(p["stickers"]))
            for i, p in enumerate(posts)
        ]
    parsed = html.parse_topic_pages(_pages(spark, pages).select("page_id", "html"))
    got = [
        (r.page_id, r.pos, r.id, r.hour, r.topic, r.auteur, r.message, tuple(r.stickers))
        for r in extract.valid_blocks(extract.observations(parsed)).collect()
    ]
    assert sorted(got) == sorted(expected)


def test_run_stopped_before_publishing_is_published_once(spark, small, tmp_path, monkeypatch):
    """A run that saved its bookmarks but stopped before writing its feed
    lines is published by the next run, and nothing is sent twice."""
    state = str(tmp_path / "state")
    real_publish = jobs._publish_run
    calls = {"n": 0}

    def stop_once(spark_, state_, run_):
        calls["n"] += 1
        if calls["n"] == 1:
            raise RuntimeError("stopped before publishing")
        real_publish(spark_, state_, run_)

    monkeypatch.setattr(jobs, "_publish_run", stop_once)
    with pytest.raises(RuntimeError):
        jobs.ingest_topic_pages(spark, small, state=state)
    expected, _ = python_ingest([(r.page_id, r.url, r.html) for r in read_table(spark, small, "topic_pages").collect()])
    second = jobs.ingest_topic_pages(spark, small, state=state)
    assert second.count() == 0
    published = spark.read.text(f"{state}/feed").count()
    assert published == len(expected)


def test_blocks_against_saved_bookmarks(spark, small):
    saved = {r.topic: r.last_id for r in read_table(spark, small, "bookmarks").collect()}
    valid = [r for r in jobs.extract_post_blocks(spark, small).collect() if r.error is None]
    expected = sorted((r.page_id, r.pos, r.id, r.topic, saved.get(r.topic, 0)) for r in valid)
    assert sorted(tuple(r) for r in jobs.attach_bookmarks(spark, small).collect()) == expected
    newer = sorted((r.page_id, r.pos) for r in jobs.newer_than_bookmark(spark, small).collect())
    assert newer == [(page, pos) for page, pos, i, _, last in expected if i > last]


def test_last_block_repeats_equal_replay(spark, small):
    sent = Counter((r.topic, r.id) for r in jobs.new_posts_last_block(spark, small).collect())
    got = {(r.topic, r.id): r.times for r in jobs.last_block_repeat_emissions(spark, small).collect()}
    assert got and got == {key: n for key, n in sent.items() if n > 1}


def test_error_counts(spark, small):
    blocks = jobs.extract_post_blocks(spark, small).collect()
    rows, pages = Counter(r.error for r in blocks), Counter(e for e, _ in {(r.error, r.page_id) for r in blocks})
    got = {r.error: (r.n, r.pages) for r in jobs.extraction_error_counts(spark, small).collect()}
    assert got == {error: (n, pages[error]) for error, n in rows.items()}


def test_discovered_links(spark, small):
    """Links directly inside a span of exactly that class count, but for the first of a page."""
    span = re.compile(r'<span class="topic-date">(.*?)</span>', re.S)
    expected = set()
    for r in read_table(spark, small, "index_pages").collect():
        inside = re.sub("<b>.*?</b>", "", " ".join(span.findall(r.html)), flags=re.S)
        expected |= {"https://forum.example.com" + href for href in re.findall('href="([^"]+)"', inside)[1:]}
    assert {r.url for r in jobs.discover_topic_links(spark, small).collect()} == expected


def test_pages_to_top_stickers(spark, small):
    used = Counter(s for r in jobs.ingest_topic_pages(spark, small).collect() for s in r.stickers or [])
    hosted = [(-n, s) for s, n in used.items() if s.startswith("https://img.stickers.example")]
    got = sorted(jobs.pages_to_top_stickers(spark, small).collect(), key=lambda r: r["rank"])
    assert [(-r.n, r.sticker) for r in got] == sorted(hosted)[:15]


def test_class_lists_must_match_as_written():
    element = html.Element("div", {"class": "one two "}, None)
    assert element.has_class("one") and element.has_class("one two ")
    assert not element.has_class("one two") and not element.has_class("two one")


def test_parsed_pages_are_handed_on_before_the_batch_ends():
    parsed = []
    mapper = html._make_mapper(lambda page: (parsed.append(page) or len(page),), [T.StructField("size", T.LongType())])
    pages = pa.RecordBatch.from_pydict({"page_id": list(range(1000)), "html": ["x" * i for i in range(1000)]})
    rows = mapper(iter([pages]))
    first = next(rows)
    assert len(parsed) == first.num_rows <= html.PAGES_AT_ONCE
    assert [r["size"] for part in (first, *rows) for r in part.to_pylist()] == list(range(1000))


def test_topic_pages_reach_python_a_few_at_a_time(spark, monkeypatch):
    """Memory must not follow the number of pages in a task, and filters must not parse twice."""
    taken = spark.sparkContext.accumulator(0)

    def parse(page):
        taken.add(1)
        return True, page, []

    monkeypatch.setattr(html, "_topic_page_row", parse)
    pages = spark.range(300).selectExpr("id AS page_id", "string(id) AS html")
    parsed = html.parse_topic_pages(pages).where("has_title AND title != '7'")
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "Arrow" not in plan
    assert {(r.page_id, r.title) for r in parsed.collect()} == {(i, str(i)) for i in range(300) if i != 7}
    assert taken.value == 300
