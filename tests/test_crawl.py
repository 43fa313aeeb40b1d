"""Views of the crawl against a plain replay of the same pages."""

from __future__ import annotations

import datetime
from collections import defaultdict

import pytest

from babillard.plans import crawl
from babillard.plans.pages import topic_observations
from babillard.sources.tables import read_table


def plain_overlaps(posts):
    """(page_id, url, shown, known, last_seen_id, gap) page after page."""
    pages, seen, rows = defaultdict(set), defaultdict(set), []
    for url, page, i in posts:
        pages[page, url].add(i)
    for (page, url), ids in sorted(pages.items()):
        if seen[url]:
            rows.append((page, url, len(ids), len(ids & seen[url]), max(seen[url]), min(ids) > max(seen[url])))
        seen[url] |= ids
    return rows


@pytest.fixture(scope="module")
def blocks(spark, small):
    return sorted(topic_observations(spark, small).collect(), key=lambda r: (r.page_id, -1 if r.pos is None else r.pos))


def test_overlap_of_pages(spark, small, blocks):
    got = [tuple(r) for r in crawl.crawl_completeness(spark, small).collect()]
    assert got and sorted(got) == plain_overlaps([(r.url, r.page_id, r.id) for r in blocks if r.error is None])


def test_overlap_with_gaps_and_repeats(spark):
    """Pages that repeat, that follow a gap, and that go back to older posts."""
    shown = {1: [5, 6, 6], 2: [5, 6], 3: [9, 10], 4: [7, 8, 10], 5: [1], 6: [11, 12], 9: [11, 12]}
    posts = [("hot", page, i) for page, ids in shown.items() for i in ids] + [("once", 7, 3), ("other", 8, 5)]
    got = crawl.page_overlaps(spark.createDataFrame(posts, "url string, page_id long, id long")).collect()
    assert sorted(tuple(r) for r in got) == plain_overlaps(posts)
    assert {r.page_id for r in got if r.gap} == {3, 6}
    assert crawl.page_overlaps(spark.createDataFrame([], "url string, page_id long, id long")).count() == 0


def test_lives_of_topics(spark, small, blocks):
    fetched, posts = defaultdict(list), defaultdict(set)
    for r in read_table(spark, small, "topic_pages").select("url", "fetched_at").collect():
        fetched[r.url].append(r.fetched_at)
    for r in blocks:
        if r.error is None:
            posts[r.url].add(r.id)
    got = {r.url: tuple(r) for r in crawl.topic_lifecycle(spark, small).collect()}
    assert set(got) == set(fetched)
    for url, times in fetched.items():
        ids, times = posts[url], sorted(times)
        waits = [(b - a) / datetime.timedelta(seconds=1) for a, b in zip(times, times[1:])]
        assert got[url][:6] == (url, len(times), min(ids, default=None), max(ids, default=None), len(ids), len(ids) / len(times))
        assert got[url][6] == (pytest.approx(sum(waits) / len(waits)) if waits else None)


def test_who_answers_whom(spark, small, blocks):
    answers = set()
    for a, b in zip(blocks, blocks[1:]):
        if a.page_id == b.page_id and a.error is None and b.error is None and None not in (a.auteur, b.auteur) and a.auteur != b.auteur:
            answers.add((b.url, a.id, b.id, b.auteur, a.auteur))
    expected = defaultdict(list)
    for url, _, _, auteur, answered in answers:
        expected[auteur, answered].append(url)
    got = {(r.auteur, r.answered): (r.answers, r.topics) for r in crawl.reply_network(spark, small).collect()}
    assert got and got == {pair: (len(urls), len(set(urls))) for pair, urls in expected.items()}
