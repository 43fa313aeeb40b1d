"""Column expressions over posts: all JVM-side, so they stay inside whole-stage
code generation.

The rules follow the consumers of the feed: words are cut on the space
character only, lengths are counted in UTF-16 code units (a character above
U+FFFF counts twice), and the display text of a post is its fields one per
line with ``null`` for missing values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Image host whose stickers the sticker leaderboards count (plain string
# prefix, no closing slash, so a lookalike host with the same prefix counts).
STICKER_PREFIX = "https://img.stickers.example"

# Base address that site-relative topic links are appended to.
FORUM_BASE_URL = "https://forum.example.com"

# Length of the arrival micro-batch, in microseconds (3 seconds).
BATCH_MICROS = 3_000_000
HOUR_MICROS = 3_600_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def batch_id(ts: Column | str = "received_at", micros: int = BATCH_MICROS) -> Column:
    """Arrival batch: floor(microseconds since the epoch / batch length),
    independent of the session time zone."""
    m = F.unix_micros(_col(ts))
    return F.floor((m - F.pmod(m, F.lit(micros))) / F.lit(micros)).cast("long")


def window_start(ts: Column | str = "received_at", micros: int = HOUR_MICROS) -> Column:
    """Start of the UTC window of length ``micros`` holding ``ts``."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(micros)))


def utc_day(ts: Column | str = "received_at") -> Column:
    """UTC date of ``ts``, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(24 * HOUR_MICROS)).cast("int"))


def utf16_units(s: Column | str) -> Column:
    """Length of a string in UTF-16 code units."""
    return (F.octet_length(F.encode(_col(s), "UTF-16BE")) / 2).cast("int")


def at_least_units(s: Column | str, n: int) -> Column:
    """True when ``s`` holds at least ``n`` UTF-16 code units.

    Code points never exceed UTF-16 units and UTF-16 units never exceed UTF-8
    bytes, so the exact count is only needed between the two bounds."""
    c = _col(s)
    return (F.length(c) >= n) | ((F.octet_length(c) >= n) & (utf16_units(c) >= n))


def space_tokens(message: Column | str = "message") -> Column:
    """Tokens of ``message`` split on U+0020 only, empty tokens kept (so their
    positions match the split)."""
    return F.split(_col(message), " ", -1)


def has_prefix(s: Column | str, prefix: str = STICKER_PREFIX) -> Column:
    """Plain case-sensitive prefix test."""
    return _col(s).startswith(prefix)


def render_post() -> Column:
    """Display text of a post: hour, topic, auteur, message, then each sticker,
    one per line, no final newline and no id; nulls print as ``null``."""
    fields = F.array(F.col("hour"), F.col("topic"), F.col("auteur"), F.col("message"))
    stickers = F.coalesce(F.col("stickers"), F.array().cast("array<string>"))
    return F.array_join(F.concat(fields, stickers), "\n", "null")


def stickers_as_string() -> Column:
    """Each sticker followed by one space, the last one too."""
    stickers = F.coalesce(F.col("stickers"), F.array().cast("array<string>"))
    return F.array_join(
        F.transform(stickers, lambda s: F.concat(F.coalesce(s, F.lit("null")), F.lit(" "))),
        "",
    )


def url_host(u: Column | str) -> Column:
    """Lower-cased host of an ``http://`` or ``https://`` address (scheme
    matched case-insensitively), else null: the text after ``://`` up to the
    first ``/``, ``?`` or ``#``."""
    c = _col(u)
    return F.when(
        c.rlike("^(?i)https?://"),
        F.lower(F.regexp_extract(c, "^(?i)https?://([^/?#]*)", 1)),
    )
