"""Jobs on the wire feed: decode with quarantine, encode, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from babillard.session import new_work_dir
from babillard.sources import feed
from babillard.sources.tables import read_table, stream_table


def write_decoded(lines: DataFrame, path: str) -> tuple[str, str]:
    """Decode ``lines`` in one pass and write the posts and the quarantined
    lines as two Parquet tables below ``path``.  Returns their paths."""
    classified = feed.classify_lines(lines)
    status = F.when(F.col("decodes"), F.lit("decoded")).otherwise(F.lit("rejected"))
    (
        classified.select(
            *feed.DECODED_COLUMNS,
            F.when(~F.col("decodes"), F.col("value")).alias("value"),
            status.alias("status"),
        )
        .write.mode("errorifexists")
        .partitionBy("status")
        .parquet(path)
    )
    return f"{path}/status=decoded", f"{path}/status=rejected"


def decode_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Decode ``feed_lines`` into typed posts with their arrival batch, write
    them and the quarantined lines as Parquet tables, and return the posts."""
    lines, path = read_table(spark, folder, "feed_lines"), new_work_dir(spark, "decode_feed")
    write_decoded(lines, path)
    # With its schema, the table can be read when no line decodes.
    schema = feed.classify_lines(lines).select(*feed.DECODED_COLUMNS, F.lit("").alias("status")).schema
    return spark.read.schema(schema).parquet(path).where("status = 'decoded'").select(*feed.DECODED_COLUMNS)


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines that do not decode into a post, unchanged."""
    return feed.rejected_lines(read_table(spark, folder, "feed_lines"))


def encode_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored post as its wire line."""
    return feed.encode_posts(read_table(spark, folder, "forum_posts"))


def publish_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish stored posts as JSON lines into a folder that consumers read as
    a stream, and return the published lines.

    The writer is a checkpointed stream with a file sink.  Its checkpoint lies
    beside ``out``, so the next call with the same ``out`` publishes what the
    table has gained since, and no line twice."""
    out = (out or f"{new_work_dir(spark, 'publish_feed')}/feed").rstrip("/")
    query = (
        feed.encode_posts(stream_table(spark, folder, "forum_posts"))
        .writeStream.format("text")
        .option("checkpointLocation", f"{out}-checkpoint")
        .trigger(availableNow=True)
        .start(out)
    )
    query.awaitTermination()
    return spark.read.text(out)


# The decoding rule in plain SQL over the ``feed_lines`` view: one row per
# line with ``decodes`` and the typed fields (null when the line is rejected).
DECODED_LINES_SQL = """
WITH parsed AS (
  SELECT line_id, received_at, value, CASE WHEN json_valid(value) THEN value END AS j
  FROM feed_lines),
typed AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', FALSE) AS is_object FROM parsed),
objects AS (
  SELECT *, CASE WHEN is_object THEN j END AS o FROM typed),
kinds AS (
  SELECT *,
         json_type(o, '$.id') AS id_t,
         json_extract_string(o, '$.id') AS id_s,
         json_type(o, '$.stickers') AS st_t,
         [json_type(o, '$.hour'), json_type(o, '$.topic'), json_type(o, '$.auteur'), json_type(o, '$.message')] AS str_t
  FROM objects),
ids AS (
  SELECT *,
         CASE WHEN id_t IS NULL OR id_t = 'NULL' THEN 0
              WHEN id_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(id_s AS BIGINT)
              WHEN id_t = 'VARCHAR' AND regexp_full_match(id_s, '-?[0-9]+') THEN TRY_CAST(id_s AS BIGINT)
         END AS id_v
  FROM kinds),
checked AS (
  SELECT *,
         is_object AND id_v IS NOT NULL
         AND list_bool_and(list_transform(str_t, lambda t: t IS NULL OR t IN ('NULL', 'VARCHAR')))
         AND (st_t IS NULL OR st_t = 'NULL'
              OR (st_t = 'ARRAY' AND coalesce(list_bool_and(list_transform(
                    json_extract(o, '$.stickers[*]'), lambda x: json_type(x) IN ('NULL', 'VARCHAR'))), TRUE)))
         AS decodes
  FROM ids)
SELECT line_id, received_at, value, decodes,
       CAST(floor(epoch_us(received_at) / 3000000) AS BIGINT) AS batch_id,
       CASE WHEN decodes THEN id_v END AS id,
       CASE WHEN decodes THEN json_extract_string(o, '$.hour') END AS hour,
       CASE WHEN decodes THEN json_extract_string(o, '$.topic') END AS topic,
       CASE WHEN decodes THEN json_extract_string(o, '$.auteur') END AS auteur,
       CASE WHEN decodes THEN json_extract_string(o, '$.message') END AS message,
       CASE WHEN decodes AND st_t = 'ARRAY' THEN json_extract_string(o, '$.stickers[*]') END AS stickers
FROM checked
"""

DECODE_FEED_SQL = f"""
SELECT line_id, received_at, batch_id, id, hour, topic, auteur, message, stickers
FROM ({DECODED_LINES_SQL}) WHERE decodes
"""

REJECTED_LINES_SQL = f"SELECT line_id, received_at, value FROM ({DECODED_LINES_SQL}) WHERE NOT decodes"
