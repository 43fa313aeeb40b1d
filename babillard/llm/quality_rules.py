"""Heuristic quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores one bit per
failed rule beside the measurements, so a filtering policy is a bit mask: a new
policy, or the effect of leaving a rule out, needs the ledger only and never
the texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from babillard.llm import flat

SYMBOLS = flat.byte_table(b"#*$%&|<>")
UPPER = flat.byte_table(bytes(range(65, 91)))
LETTER = flat.byte_table(bytes(range(65, 91)) + bytes(range(97, 123)))

MEASUREMENTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_letters long, n_upper long"
)

#: A document fails a rule when its condition holds.  The order fixes the bits;
#: new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "upper_case": "2 * n_upper > n_letters",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}

#: Versioned policies: the rules that reject a document.
POLICIES = {
    "v1": ["few_words", "repeated_phrases"],
    "v2": list(RULES),
}


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Marks every element whose value occurs at least twice."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found


def measure(column: pa.Array) -> list[np.ndarray]:
    """The measurements of each text; see ``ledger``."""
    parts = []
    for _, data, offsets in flat.text_slices(column):
        starts, ends, bounds = flat.words(data, offsets)
        n_words = np.diff(bounds)
        inside = np.zeros(len(data) + 1, np.int8)
        inside[starts] += 1
        inside[ends] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
        hasher = flat.Hasher(data)
        row = np.repeat(np.arange(len(n_words)), n_words)
        salt = flat.mix(row.astype(np.uint64) + np.uint64(1))
        # Three-word windows that lie in one text.
        h = hasher.between(starts, ends)
        repeated = np.zeros(len(h) + 2, bool)
        if len(h) > 2:
            window = flat.mix(flat.mix(h[:-2] * np.uint64(3) + h[1:-1]) * np.uint64(5) + h[2:]) ^ salt[:-2]
            at = np.flatnonzero(row[:-2] == row[2:])
            hit = at[_repeats(window[at])]
            for k in range(3):
                repeated[hit + k] = True
        # Lines that hold a word.
        line_starts, line_ends, line_bounds = flat.words(data, offsets, flat.byte_table(b"\n", False))
        filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_row = np.repeat(np.arange(len(n_words)), np.diff(line_bounds))[filled]
        line = hasher.between(line_starts[filled], line_ends[filled])
        line ^= flat.mix(line_row.astype(np.uint64) + np.uint64(1))
        n_lines = np.bincount(line_row, minlength=len(n_words))
        _, firsts = np.unique(line, return_index=True)
        n_distinct = np.bincount(line_row[firsts], minlength=len(n_words))
        parts.append(
            [
                n_words,
                flat.per_row(inside & ((data & 0xC0) != 0x80), offsets),
                flat.per_row(SYMBOLS[data], offsets),
                n_lines - n_distinct,
                flat.per_row(repeated[: len(h)], bounds),
                n_lines,
                flat.per_row(LETTER[data], offsets),
                flat.per_row(UPPER[data], offsets),
            ]
        )
    return [np.concatenate(x).astype(np.int64) for x in zip(*parts, strict=True)]


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with measurements of the whole text and ``failures``, the bits
    of the rules it fails (bit i: the i-th of ``RULES``).

    Words are runs of non-space characters.  ``n_words``; ``word_chars``: code
    points in words; ``n_symbols``: characters of ``#*$%&|<>``; ``n_lines``:
    lines that hold a word; ``n_dup_lines``: those equal to an earlier line;
    ``n_repeat_words``: words in three-word windows that occur at least twice
    in the text.  A null or empty text has zeros everywhere."""
    bits: Column = F.lit(0).cast("long")
    for i, condition in enumerate(RULES.values()):
        bits = bits + F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
    return flat.add_columns(docs, MEASUREMENTS, measure).withColumn("failures", bits)


def policy_mask(policy: str) -> int:
    """The bits of the rules that ``policy`` applies."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a row of the ledger is kept by ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """(rule, kept, kept_without, only_this): for each rule of ``policy`` the
    documents kept, those kept if the rule were left out, and those that it
    alone rejects.  One pass over the failure bits; the groups are the bit
    patterns, whose number the rules bound."""
    mask = policy_mask(policy)
    patterns = rows.groupBy((F.col("failures").bitwiseAND(F.lit(mask))).alias("bits")).count()
    rules = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << i).alias("bit")) for i, r in enumerate(RULES) if mask >> i & 1])
    )
    alone = F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)
    kept = F.when(F.col("bits") == 0, F.col("count")).otherwise(0)
    return (
        patterns.select("bits", "count", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(F.sum(kept).alias("kept"), F.sum(kept + alone).alias("kept_without"), F.sum(alone).alias("only_this"))
    )
