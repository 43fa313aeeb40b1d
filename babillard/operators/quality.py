"""Data-quality checks on keys that the leaderboards compare exactly.

Keys are first counted per exact value (a partial aggregate), then each
distinct value is canonicalised once, so the Python step sees distinct keys,
never rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from babillard.session import ship_package


def simple_lower(s: str) -> str:
    """Lower-case with the Unicode simple (one-to-one, context-free) mapping."""
    return "".join(ch.lower()[:1] if ch.lower() else ch for ch in s)


def title_canonical(s: str) -> str:
    """White space trimmed at both ends, NFC normalised, then lower-cased."""
    return simple_lower(unicodedata.normalize("NFC", s.strip()))


@pandas_udf(T.StringType())
def simple_lower_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else simple_lower(v))


@pandas_udf(T.StringType())
def title_canonical_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else title_canonical(v))


def _variants(rows: DataFrame, key: str, canon, out: str) -> DataFrame:
    per_value = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_value.withColumn(out, canon(F.col(key)))
        .groupBy(out)
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("_n").cast("long").alias("n_rows"))
        .where(F.col("variants") >= 2)
    )


def case_variants(rows: DataFrame, key: str = "auteur") -> DataFrame:
    """(folded, variants, n_rows): groups of two or more distinct values of
    ``key`` equal after simple lower-casing."""
    ship_package(rows.sparkSession)
    return _variants(rows, key, simple_lower_udf, "folded")


def title_variants(rows: DataFrame, key: str = "topic") -> DataFrame:
    """(canonical, variants, n_rows): groups of two or more distinct titles
    equal after trimming, NFC normalisation and lower-casing."""
    ship_package(rows.sparkSession)
    return _variants(rows, key, title_canonical_udf, "canonical")
