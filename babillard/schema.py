"""Schemas of the forum tables, declared once and never inferred."""

from pyspark.sql import types as T

# A decoded post, as consumers see it.
POST_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("hour", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("auteur", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("stickers", T.ArrayType(T.StringType())),
]
POST = T.StructType(POST_FIELDS)

# Stored feed: a post plus its arrival time.
FORUM_POSTS = T.StructType(POST_FIELDS + [T.StructField("received_at", T.TimestampType())])

# Raw feed: one received line per row.
FEED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# Fetched pages (topic pages and index pages share it).
PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("html", T.StringType()),
    ]
)

# Saved high-water marks, one per topic title.
BOOKMARKS = T.StructType(
    [T.StructField("topic", T.StringType()), T.StructField("last_id", T.LongType())]
)

TABLES = {
    "forum_posts": FORUM_POSTS,
    "feed_lines": FEED_LINES,
    "topic_pages": PAGES,
    "index_pages": PAGES,
    "bookmarks": BOOKMARKS,
}
