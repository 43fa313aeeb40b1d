"""Estimates within their stated bounds, graph jobs against plain-Python
computations, and the learned views' shape."""

from __future__ import annotations

import collections
import math
import random

import pytest

from babillard.operators import keys
from babillard.plans import graphs
from babillard.sources.tables import read_table


def _posts(spark, folder):
    return read_table(spark, folder, "forum_posts")


def test_components_equal_union_find(spark, odd):
    rows = _posts(spark, odd).where("auteur IS NOT NULL").select("auteur", "topic").distinct().collect()
    parent: dict = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        a, b = find(("a", r.auteur)), find(("t", r.topic))
        if a != b:
            parent[a] = b
    groups = collections.defaultdict(list)
    for r in rows:
        groups[find(("a", r.auteur))].append(r.auteur)
    expected = {}
    for members in groups.values():
        authors = sorted(set(members))
        for a in authors:
            expected[a] = (authors[0], len(authors))
    got = {r.auteur: (r.component, r.size) for r in graphs.author_topic_components(spark, odd).collect()}
    assert got == expected


def test_rank_equals_power_iteration(spark, tiny):
    posts = _posts(spark, tiny).collect()
    w = collections.Counter((p.auteur, p.topic) for p in posts if p.auteur is not None)
    nodes = sorted({("author", p.auteur) for p in posts if p.auteur is not None} | {("topic", p.topic) for p in posts})
    index = {v: i for i, v in enumerate(nodes)}
    out = collections.defaultdict(list)
    for (a, t), c in w.items():
        out[index[("author", a)]].append((index[("topic", t)], c))
        out[index[("topic", t)]].append((index[("author", a)], c))
    n = len(nodes)
    score = [1.0 / n] * n
    for _ in range(300):
        dangling = sum(score[i] for i in range(n) if i not in out)
        nxt = [(0.15 + 0.85 * dangling) / n] * n
        for i, edges in out.items():
            total = sum(c for _, c in edges)
            for j, c in edges:
                nxt[j] += 0.85 * score[i] * c / total
        score = nxt
    got = {(r.kind, r.node): r.score for r in graphs.author_topic_rank(spark, tiny).collect()}
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-6)
    for v, i in index.items():
        assert math.isclose(got[v], score[i], rel_tol=1e-4, abs_tol=1e-9)
