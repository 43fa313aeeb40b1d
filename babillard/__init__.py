"""babillard: forum activity analytics on Apache Spark.

Posts of a discussion forum arrive as a JSON-line feed or are extracted from
fetched topic pages.  This package turns them into typed tables, keeps a
per-title high-water bookmark so repeated page snapshots become a feed of new
posts, and computes leaderboards (stickers, authors, words, topics), their
history per 3-second batch, data-quality checks and graph or clustering views,
both over stored tables and over Structured Streaming sources.

Layout:
  sources/    reading tables, the JSON feed codec, HTML page parsing
  functions/  column expressions (tokenising, rendering, batch ids, hosts)
  operators/  DataFrame -> DataFrame building blocks
  plans/      named end-to-end jobs taking (spark, folder)
  streaming/  the same jobs over streams, with checkpoints
"""

__version__ = "0.1.0"
