"""Drawing the documents of a corpus that resemble a target text collection.

Every run of words falls into one of a fixed number of buckets.  A bucket that
holds a larger share of the target than of the corpus adds to the score of a
document, one with a smaller share takes from it, and Gumbel noise that depends
on ``doc_id`` alone turns taking the highest scores into sampling in proportion
to the importance weights.

The lowest score still drawn is found without sorting the corpus.  Each task
reports the median of the keys it holds; the median of those, weighted by how
many keys each stands for, has at least a quarter of all keys on either side,
and the side without the cut is discarded.  Only what is drawn gets sorted.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from babillard.llm import flat
from babillard.operators.ranking import rank_all
from babillard.session import materialize, ship_package

BUCKETS = 10_000
#: Digits, letters and everything beyond ASCII.
IN_WORD = flat.byte_table(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))
LONG_WORD = 64
#: So few keys are sorted at once instead of being halved further.
FEW = 4096
#: Keys of which one median is taken at a time.
CHUNK = 1 << 20
KEY = ("low", "id", "row")
SIDES = "below array<long>, n_below long, above array<long>, n_above long, equal long"


def _crc_steps() -> np.ndarray:
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    return step


CRC_STEPS = _crc_steps()


def extend_crc(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of what gave ``crc`` followed by ``data[start:end]``, for many
    stretches at a time."""
    crc, sizes = crc.copy(), ends - starts
    for i in np.flatnonzero(sizes > LONG_WORD):
        crc[i] = zlib.crc32(data[starts[i] : ends[i]], int(crc[i]))
    short = np.flatnonzero(sizes <= LONG_WORD)
    short = short[np.argsort(-sizes[short])]
    begins, shorter, state = starts[short], -sizes[short], ~crc[short]
    for k in range(LONG_WORD):
        n = int(np.searchsorted(shorter, -k))  # those longer than k
        if not n:
            break
        state[:n] = CRC_STEPS[(state[:n] ^ data[begins[:n] + k]) & np.uint32(255)] ^ state[:n] >> np.uint32(8)
    crc[short] = ~state
    return crc


def features(data: np.ndarray, offsets: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(buckets, offsets per text) of the runs of one word, of two words, and so
    on up to ``longest``; words in lower case (A-Z only), joined by one space."""
    starts, ends, bounds = flat.words(data, offsets, IN_WORD)
    data = np.append(flat.LOWER[data], np.uint8(32))
    row_end = np.repeat(bounds[1:], np.diff(bounds))
    at, crc = np.arange(len(starts)), np.zeros(len(starts), np.uint32)
    for more in range(longest):
        inside = at + more < row_end[at]
        at, crc = at[inside], crc[inside]
        if more:
            space = np.full(len(at), len(data) - 1)
            crc = extend_crc(crc, data, space, space + 1)
        crc = extend_crc(crc, data, starts[at + more], ends[at + more])
        yield (crc % np.uint32(BUCKETS)).astype(np.int64), np.searchsorted(at, bounds)


def bucket_counts(texts: DataFrame, longest: int) -> np.ndarray:
    """How many features of the column ``text`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, data, offsets in flat.text_slices(batch.column(0)):
                for buckets, _ in features(data, offsets, longest):
                    total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    ship_package(texts.sparkSession)
    counts = np.zeros(BUCKETS, np.int64)
    # At most one row per bucket.
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What one feature of each bucket adds to the weight of a text: a thousand
    times the logarithm of how much more frequent the bucket is in the target,
    rounded down."""
    s, t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    shares = zip(corpus.tolist(), target.tolist(), strict=True)
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in shares], np.int64)


def weigh(docs: DataFrame, bucket_gains: np.ndarray, longest: int) -> DataFrame:
    """``docs`` with ``n_words``, ``n_features`` and ``weight``, the sum of the
    gains of its features."""

    def compute(column: pa.Array) -> list[np.ndarray]:
        out = []
        for _, data, offsets in flat.text_slices(column):
            runs = [(np.diff(bounds), flat.per_row(bucket_gains[b], bounds)) for b, bounds in features(data, offsets, longest)]
            counts, weights = zip(*runs, strict=True)
            out.append((counts[0], sum(counts), sum(weights)))
        return [np.concatenate(x) for x in zip(*out, strict=True)]

    return flat.add_columns(docs, "n_words long, n_features long, weight long", compute)


def _median(keys: np.ndarray) -> tuple[list[int] | None, int]:
    """The lower median of ``keys``, rows in the order of ``KEY``, and how many they are."""
    if not len(keys):
        return None, 0
    return keys[np.lexsort(keys.T[::-1])[(len(keys) - 1) // 2]].tolist(), len(keys)


def _split(pivot: tuple[int, ...] | None):
    """The medians on both sides of ``pivot`` for each chunk of keys; without a
    pivot all keys are above it."""

    def split(keys: np.ndarray) -> tuple:
        below, same = np.zeros(len(keys), bool), np.full(len(keys), pivot is not None)
        for column, bound in zip(keys.T, pivot or (), strict=False):
            below |= same & (column < bound)
            same &= column == bound
        return *_median(keys[below]), *_median(keys[~below & ~same]), int(same.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        rows = []
        for batch in batches:
            held.append(np.stack([column.to_numpy() for column in batch.columns], 1))
            n += len(held[-1])
            if n >= CHUNK:
                rows.append(split(np.concatenate(held)))
                held, n = [], 0
        if n:
            rows.append(split(np.concatenate(held)))
        if rows:
            types = (pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int64())
            names = [field.split()[0] for field in SIDES.split(", ")]
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return run


def _weighted_median(medians: list[tuple[tuple[int, ...], int]]) -> tuple[int, ...]:
    medians = sorted(medians)
    half, seen = sum(n for _, n in medians) / 2, 0
    for key, n in medians:
        seen += n
        if seen >= half:
            return key
    raise ValueError("no keys")


def kth_smallest(keys: DataFrame, k: int) -> tuple[int, ...]:
    """The key at place ``k``, from 1, of the distinct rows of ``keys`` (three
    integers, compared in turn).  What remains is written anew each time it has
    shrunk to a sixteenth or so, so all rounds together read a few times the keys."""
    pivot, left, rounds = None, keys.count(), 0
    if not 1 <= k <= left:
        raise ValueError(f"place {k} of {left} keys")
    while left > FEW:
        sides = keys.mapInArrow(_split(pivot), SIDES).collect()
        n_below, equal = sum(r["n_below"] for r in sides), sum(r["equal"] for r in sides)
        if pivot and n_below < k <= n_below + equal:
            return pivot
        side = "below" if k <= n_below else "above"
        if pivot:
            bound = F.struct(*(F.lit(x).cast("long").alias(c) for c, x in zip(KEY, pivot, strict=True)))
            keys = keys.where(F.struct(*KEY) < bound if side == "below" else F.struct(*KEY) > bound)
        k -= 0 if side == "below" else n_below + equal
        left = sum(r[f"n_{side}"] for r in sides)
        pivot = _weighted_median([(tuple(r[side]), r[f"n_{side}"]) for r in sides if r[f"n_{side}"]])
        rounds += 1
        if rounds % 4 == 0:
            keys = materialize(keys)
    return tuple(sorted(tuple(r) for r in keys.collect())[k - 1])


def draw(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, seed: str = "2024"
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_features``, ``weight``,
    ``score`` and ``rank``, which counts the drawn documents from the highest
    score and is null for the others.

    Of the documents with at least ``least_words`` words, ``percent`` of a
    hundred are drawn, rounded down; of equal scores the smaller ``doc_id``
    comes first, a null one last.  Features are the runs of one to ``longest`` words.  Null
    texts have none, and with an empty ``target`` all documents still get a
    score.  Other columns of ``docs`` are left out."""
    weights = gains(bucket_counts(docs, longest), bucket_counts(target, longest))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = weigh(docs.select("doc_id", "text"), weights, longest).drop("text")
    scored = scored.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    keys = scored.where(F.col("n_words") >= least_words).select(
        (-F.col("score")).alias("low"), F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), "row"
    )
    columns = ["doc_id", "n_words", "n_features", "weight", "score"]
    wanted = percent * keys.count() // 100
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))
    last = F.struct(*(F.lit(x).cast("long") for x in kth_smallest(keys, wanted)))
    key = F.struct((-F.col("score")), F.coalesce("doc_id", F.lit(2**63 - 1)), F.col("row"))
    drawn = (F.col("n_words") >= least_words) & (key <= last)
    winners = scored.where(drawn).select(
        F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), "row", *columns).alias("key"), F.col("score").alias("n")
    )
    ranked = rank_all(winners, "key", 1 + wanted // 250_000)
    return ranked.select("key.*", "rank").select(*columns, "rank").unionByName(
        scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank"))
    )
