"""Alike stickers and words of the day against plain SQL."""

from __future__ import annotations

import pytest
from conftest import duck, normalise

from babillard.plans import insights


@pytest.mark.parametrize("part", [256, 2])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_similar_stickers(spark, request, monkeypatch, folder, part):
    monkeypatch.setattr(insights, "STICKERS_PER_PART", part)
    folder = request.getfixturevalue(folder)
    got = insights.similar_stickers(spark, folder).collect()
    assert normalise(got) == normalise(duck(folder).execute(insights.SIMILAR_STICKERS_SQL).fetchall())


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_trending_words(spark, request, folder):
    folder = request.getfixturevalue(folder)
    got = insights.trending_words(spark, folder).collect()
    assert normalise(got) == normalise(duck(folder).execute(insights.TRENDING_WORDS_SQL).fetchall())
