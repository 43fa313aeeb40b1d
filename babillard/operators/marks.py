"""Rows thinned out before a join, so that the join need not move them all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of the bitmap, four megabytes.  Its size does not grow with the tables.
MARKS = 1 << 25


def likely_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` does not occur in ``wanted``.

    Every key of ``wanted`` marks one bit by its hash, and rows whose bit is not
    marked go.  No row with a wanted key is lost; others stay by chance, more of
    them the more keys there are, so an exact join must follow."""
    bit = F.pmod(F.xxhash64(key), F.lit(MARKS))
    marks = wanted.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("_marks")
    )
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_marks", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("_bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(marks), "_bucket")
    return marked.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(*rows.columns)
