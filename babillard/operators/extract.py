"""Rules that turn parsed pages into post observations and topic links.

The parse (``sources.html``) returns raw pieces; the decisions below are
column expressions, so they run in the JVM and are visible to the optimizer.
A block is valid when, in this order: its ``data-id`` is an integer, it has a
body, an image (the avatar), a date span, and every body image has an ``alt``
(and a ``src`` where the ``alt`` is not a URL).  The first failing rule names
the block's error; a page without a title gives one ``no_title`` row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from babillard.functions.text import FORUM_BASE_URL

ERROR_CODES = ["no_title", "bad_id", "no_body", "no_image", "no_date", "sticker_attr"]

OBSERVATION_COLUMNS = ["page_id", "pos", "is_last", "id", "hour", "topic", "auteur", "message", "stickers", "error"]


def _block_id(data_id: Column) -> Column:
    t = F.regexp_replace(data_id, r"^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), F.regexp_replace(t, r"^\+", "").try_cast("long"))


def observations(parsed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per post block of every titled page (``pos`` from 0 in page
    order, ``is_last`` on the final one) and one ``no_title`` row per page
    without a title.  The post fields (id, hour, topic, auteur, message,
    stickers) are null when ``error`` is set.  The extra
    column ``block_id`` is the block's integer ``data-id`` whatever its error.
    ``keep`` lists page-level columns of ``parsed`` to carry along.  One pass
    over ``parsed``: untitled pages explode to a single empty block."""
    keep = list(keep or [])
    titled = F.col("has_title")
    rows = parsed.select(
        "page_id",
        *keep,
        titled.alias("_titled"),
        F.col("title").alias("topic"),
        F.size("blocks").alias("_n"),
        F.posexplode_outer(F.when(titled, F.col("blocks"))).alias("pos", "b"),
    ).where(~F.col("_titled") | F.col("pos").isNotNull())
    b = F.col("b")
    block_id = _block_id(b["data_id"])
    bad_sticker = F.exists(
        b["body_images"],
        lambda i: i["alt"].isNull() | (~i["alt"].startswith("http") & i["src"].isNull()),
    )
    error = (
        F.when(~F.col("_titled"), F.lit("no_title"))
        .when(block_id.isNull(), F.lit("bad_id"))
        .when(~b["has_body"], F.lit("no_body"))
        .when(~b["has_image"], F.lit("no_image"))
        .when(~b["has_date"], F.lit("no_date"))
        .when(bad_sticker, F.lit("sticker_attr"))
    )
    ok = error.isNull()
    return rows.select(
        "page_id",
        *keep,
        F.col("pos").cast("int").alias("pos"),
        F.when(F.col("_titled"), F.col("pos") == F.col("_n") - 1).alias("is_last"),
        F.when(ok, block_id).alias("id"),
        F.when(ok, b["hour"]).alias("hour"),
        F.when(ok, F.col("topic")).alias("topic"),
        F.when(ok, b["image_alt"]).alias("auteur"),
        F.when(ok, F.array_join(b["paragraphs"], "")).alias("message"),
        F.when(
            ok,
            F.transform(b["body_images"], lambda i: F.when(i["alt"].startswith("http"), i["alt"]).otherwise(i["src"])),
        ).alias("stickers"),
        error.alias("error"),
        F.when(F.col("_titled"), block_id).alias("block_id"),
    )


def valid_blocks(obs: DataFrame) -> DataFrame:
    """Observations that are posts (titled page, no error)."""
    return obs.where(F.col("error").isNull())


def topic_links(parsed_index: DataFrame, base_url: str = FORUM_BASE_URL, skip: int = 1) -> DataFrame:
    """(page_id, pos, url) for every topic link of every index page; the
    first ``skip`` links of a page (a pinned dummy) are dropped; ``url`` is
    ``base_url`` followed by the link, by plain concatenation."""
    links = parsed_index.select("page_id", F.posexplode("hrefs").alias("pos", "href"))
    return links.where(F.col("pos") >= skip).select(
        "page_id", F.col("pos").cast("int").alias("pos"), F.concat(F.lit(base_url), F.col("href")).alias("url")
    )
