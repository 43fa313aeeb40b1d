"""Joining rows with what is known about their group when few groups hold most rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this share of all rows is large.  There are fewer than
#: ``1 / LARGE`` of them whatever the data, so they can be broadcast.
LARGE = 0.001


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` with the other columns of ``groups``, which has one row for each
    combination of ``keys`` (null is a value of its own) and its number of rows
    in ``size``.

    Rows of large groups stay where they are; the others are shuffled by key, so
    no task gets more than a small share of them.  Both inputs are read twice and
    should have been written before."""
    total = groups.agg(F.sum(size)).first()[0] or 0
    known = groups.withColumnsRenamed({k: f"_{k}" for k in keys})
    match = reduce(lambda a, b: a & b, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    large = F.broadcast(known.where(F.col(size) > LARGE * total))
    small = known.where(F.col(size) <= LARGE * total)
    gone = [f"_{k}" for k in keys]
    return (
        rows.join(large, match).drop(*gone)
        .unionByName(rows.join(large, match, "left_anti").join(small, match).drop(*gone))
    )
