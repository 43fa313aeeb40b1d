"""Key extraction from posts: the rows every count starts from.

Each function keeps the posts' other columns the caller selects, so counts
can be taken per batch, per topic or overall from the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from babillard.functions.text import STICKER_PREFIX, at_least_units, has_prefix, space_tokens


def sticker_occurrences(
    posts: DataFrame, prefix: str | None = STICKER_PREFIX, keep: list[str] | None = None
) -> DataFrame:
    """One row per sticker occurrence (repeats within a post kept), with its
    0-based position ``pos``.  With ``prefix`` only stickers starting with it
    are kept; null arrays and null elements give nothing."""
    keep = list(keep or [])
    rows = posts.select(*keep, F.posexplode("stickers").alias("pos", "sticker"))
    cond = F.col("sticker").isNotNull()
    if prefix is not None:
        cond = has_prefix("sticker", prefix)
    return rows.where(cond)


def word_tokens(
    posts: DataFrame, min_len: int = 5, keep: list[str] | None = None
) -> DataFrame:
    """One row per word of ``message``: split on U+0020 only, empty tokens
    dropped, tokens of at least ``min_len`` UTF-16 units kept.  ``pos`` is the
    token's index in the split, empty tokens included."""
    keep = list(keep or [])
    rows = posts.where(F.col("message").isNotNull()).select(
        *keep, F.posexplode(space_tokens("message")).alias("pos", "word")
    )
    return rows.where((F.col("word") != "") & at_least_units("word", min_len))


def authors(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The author key of every post, unchanged (null is a key of its own)."""
    return posts.select(*(keep or []), "auteur")


def topics(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The topic title of every post, unchanged."""
    return posts.select(*(keep or []), "topic")
