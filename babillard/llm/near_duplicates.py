"""Near duplicates by consistent weighted sampling.

A document is the set of its five-word shingles, weighted by how often they
occur in it and how rare they are in the corpus.  Samples that two documents
share with the probability of their weighted Jaccard similarity are grouped
into bands; documents that agree in a band are compared, and groups of similar
documents are the connected components of the pairs that pass.  Where a band
holds too many documents to compare each with each, those that could still be
linked are found by the rarest shingles that they share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from babillard.llm import flat
from babillard.llm.exact_duplicates import placed, without
from babillard.operators.graph import connected_components
from babillard.operators.marks import likely_in
from babillard.operators.skew import join_groups
from babillard.session import materialize, ship_package

WORDS = 5
BANDS, ROWS = 10, 3
#: At a similarity of 0.8 a pair misses all bands about once in a thousand times.
THRESHOLD = 0.8
#: Document frequencies are counted in so many buckets, whatever the corpus.
FREQUENCIES = 1 << 20
SECTIONS = 64
#: How much less the most frequent shingle weighs than a unique one.  More would
#: make copies that thousands of documents share look unlike each other.
DISCOUNT = 0.1
#: How much the logarithm of its count in a text adds to the weight of a shingle.
REPEATS = 0.1
#: A text is compared with so many others of each band at once; what larger
#: groups leave open is found by ``distant_links``.
WINDOW = 128
#: Rows that one task compares at a time.
BLOCK = 512
#: Sums of weights in another order may differ by so much of the whole.
ROUNDING = 1e-6


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word hashes, word offsets, row and hash of every shingle), A-Z in lower
    case.  A text of fewer than five words has one shingle, one without words
    none."""
    starts, ends, bounds = flat.words(data, offsets)
    words = flat.Hasher(flat.LOWER[data]).between(starts, ends)
    sizes = np.diff(bounds)
    missing = np.where((sizes > 0) & (sizes < WORDS), WORDS - sizes, 0)
    padded = np.insert(words, np.repeat(bounds[1:], missing), np.uint64(0))
    row = np.repeat(np.arange(len(sizes)), sizes + missing)
    if len(padded) < WORDS:
        return words, bounds, np.empty((2, 0), np.uint64)
    n = len(padded) - WORDS + 1
    h = padded[:n].copy()
    for k in range(1, WORDS):
        h = flat.mix(h * np.uint64(2 * k + 1) + padded[k : n + k])
    whole = row[:n] == row[WORDS - 1 :]
    return words, bounds, np.stack((row[:n][whole].astype(np.uint64), h[whole]))


def weighted(found: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hash, weight) of the distinct shingles of each row, by row."""
    row, h = found
    _, first, counts = np.unique(h ^ flat.mix(row + np.uint64(1)), return_index=True, return_counts=True)
    order = np.argsort(first)
    first, counts = first[order], counts[order]
    h = h[first]
    return row[first].astype(np.int64), h, (1 + REPEATS * np.log(counts)) * rarity[h & np.uint64(FREQUENCIES - 1)]


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = np.zeros(FREQUENCIES, np.int64), 0
    for batch in batches:
        n += batch.num_rows
        for _, data, offsets in flat.text_slices(batch.column(0), flat.SHORT_BYTES):
            row, h = shingles(data, offsets)[2]
            once = h[np.unique(h ^ flat.mix(row + np.uint64(1)), return_index=True)[1]]
            total += np.bincount((once & np.uint64(FREQUENCIES - 1)).astype(np.int64), minlength=FREQUENCIES)
    parts = [(i, part.tobytes(), n) for i, part in enumerate(np.split(total, SECTIONS))] if n else []
    yield pa.RecordBatch.from_arrays(
        [pa.array([p[0] for p in parts], pa.int32()), pa.array([p[1] for p in parts], pa.binary()), pa.array([p[2] for p in parts], pa.int64())],
        names=["section", "counts", "n"],
    )


def _add_up(table: pa.Table) -> pa.Table:
    total = np.zeros(FREQUENCIES // SECTIONS, np.int64)
    for part in table.column("counts"):
        total += np.frombuffer(part.as_py(), np.int64)
    return pa.table(
        {"section": table.column("section")[:1], "counts": pa.array([total.tobytes()], pa.binary()), "n": pa.array([sum(table.column("n").to_pylist())], pa.int64())}
    )


def rarity(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of each bucket of shingles, from 1 for
    rare ones down to ``1 - DISCOUNT``.  What other shingles add to a bucket is
    taken off as the mean over all buckets."""
    fields = "section int, counts binary, n long"
    rows = docs.select("text").mapInArrow(_frequencies, fields).groupBy("section").applyInArrow(_add_up, fields).collect()
    if not rows:
        return np.ones(FREQUENCIES, np.float32)
    counts = np.concatenate([np.frombuffer(bytes(r["counts"]), np.int64) for r in sorted(rows, key=lambda r: r["section"])])
    own = np.clip(counts - counts.mean(), 1, max(2, rows[0]["n"]))
    return (1 - DISCOUNT * np.log(own) / np.log(max(2, rows[0]["n"]))).astype(np.float32)


class Sampler:
    """Consistent weighted samples.  For each sample a shingle draws r and c
    from Gamma(2, 1) and b from [0, 1) by its hash alone; the shingle with the
    smallest c / exp(r * (floor(log(weight) / r + b) - b + 1)) is taken."""

    def __init__(self, rarity: np.ndarray, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.rarity = rarity
        self.r = rng.gamma(2, 1, 1 << 16).astype(np.float32)
        self.log_c = np.log(rng.gamma(2, 1, 1 << 16)).astype(np.float32)
        self.seeds = rng.integers(1, 1 << 63, BANDS * ROWS, np.uint64)

    def bands(self, found: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """(rows that have shingles, one key for each of their bands)."""
        row, h, weight = weighted(found, self.rarity)
        starts = np.flatnonzero(np.diff(row, prepend=-1))
        if not len(starts):
            return row[:0], np.empty((0, BANDS), np.int64)
        weight = np.log(weight).astype(np.float32)
        keys = np.zeros((len(starts), BANDS), np.uint64)
        for i, seed in enumerate(self.seeds):
            x = flat.mix(h ^ seed)
            r = self.r[x & np.uint64(0xFFFF)]
            b = (x >> np.uint64(40)).astype(np.float32) * np.float32(2**-24)
            a = self.log_c[x >> np.uint64(16) & np.uint64(0xFFFF)] - r * (np.floor(weight / r + b) - b + 1)
            # Equal values stand for the same shingle and the same step of its weight.
            least = np.minimum.reduceat(a, starts).view(np.uint32).astype(np.uint64)
            keys[:, i % BANDS] = flat.mix(keys[:, i % BANDS] * np.uint64(3) + least + np.uint64(i % BANDS + 1))
        return row[starts], keys.view(np.int64)

    def __call__(self, column: pa.Array) -> list[pa.Array]:
        nodes: list[bytes] = []
        bands: list[np.ndarray | None] = []
        for _, data, offsets in flat.text_slices(column, flat.SHORT_BYTES):
            words, bounds, found = shingles(data, offsets)
            nodes += [hashlib.blake2b(words[a:b], digest_size=16).digest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            own: list[np.ndarray | None] = [None] * (len(offsets) - 1)
            for row, keys in zip(*self.bands(found, len(own)), strict=True):
                own[row] = keys
            bands += own
        return [pa.array(nodes, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]


class Neighbours:
    """Finds links between similar texts in rows sorted by ``block`` and
    ``bucket``: each text is compared with those before it in its bucket, up to
    ``WINDOW`` of them.  Texts that are linked already get no further link, so
    there are never more links than texts."""

    def __init__(self, rarity: np.ndarray):
        self.rarity = rarity

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, seen = None, 0
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy() for name in ("block", "bucket")], 1)
            names = np.array([*batch.column("node").to_pylist(), None], object)[:-1]
            for first, data, offsets in flat.text_slices(batch.column("text")):
                n = len(offsets) - 1
                row, h, weight = weighted(shingles(data, offsets)[2], self.rarity)
                rows = (keys[first : first + n], names[first : first + n], np.arange(seen, seen + n), np.bincount(row, minlength=n))
                seen += n
                old = 0
                if held is not None:
                    old = len(held[1])
                    *rows, h, weight = (np.concatenate(both) for both in zip(held, (*rows, h, weight), strict=True))
                found, held = self._link(old, *rows, h, weight)
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.binary()) for side in found], names=["a", "b"])

    @staticmethod
    def _link(old: int, keys, names, label, sizes, h, weight):
        """Links of the rows from ``old`` on, and the rows that later ones need."""
        n, ends = len(names), np.cumsum(sizes)
        starts = ends - sizes
        total = np.add.reduceat(weight, starts)
        new_bucket = np.append(True, (keys[1:] != keys[:-1]).any(1))
        since = np.maximum(np.maximum.accumulate(np.where(new_bucket, np.arange(n), 0)), np.arange(n) - WINDOW)
        ids = np.unique(h, return_inverse=True)[1]
        own = np.zeros(len(h))
        left, right = [], []
        for i in range(old, n):
            j, mine = since[i], slice(starts[i], ends[i])
            if j == i:
                continue
            own[ids[mine]] = weight[mine]
            others = slice(starts[j], starts[i])
            shared = np.add.reduceat(np.minimum(own[ids[others]], weight[others]), starts[j:i] - starts[j])
            own[ids[mine]] = 0
            similar = j + np.flatnonzero(shared >= THRESHOLD * (total[j:i] + total[i] - shared))
            linked, first = np.unique(label[similar], return_index=True)
            left += [names[i]] * len(linked)
            right += list(names[similar[first]])
            label[j:i][np.isin(label[j:i], linked)] = label[i]
        keep = max(since[-1], n - WINDOW)
        rows = [x[keep:] for x in (keys, names, label, sizes)]
        return (left, right), (*rows, h[starts[keep] :], weight[starts[keep] :])


def links(nodes: DataFrame, docs: DataFrame, sampler: flat.Shared) -> tuple[DataFrame, DataFrame]:
    """Pairs (a, b) of similar texts that connect similar texts, and the texts
    (node, place) of buckets too large to compare each text with each.

    The texts that agree in a band are one bucket.  Buckets are laid end to end,
    each sorted by the other bands so that the most similar texts are close, and
    cut into blocks of equal size, which overlap by the reach of a comparison.
    So a bucket of any size is spread over many tasks, and the work follows the
    number of texts."""
    order = ("bucket", "others", "node")
    banded = nodes.select("node", "place", "bands", F.posexplode("bands").alias("band", "key")).select(
        "node", "place", F.xxhash64("band", "key").alias("bucket"),
        F.expr("concat(slice(bands, band + 2, size(bands)), slice(bands, 1, band))").alias("others"),
    )
    name = F.xxhash64("node")
    shared = banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(name).alias("x"), F.sum(F.shiftright(name, 24)).alias("y"))
    # Similar texts mostly meet in several bands: buckets of the same texts are compared once.
    own = F.when(F.col("n") > WINDOW, F.col("bucket"))
    shared = materialize(shared.where("n > 1").groupBy("n", "x", "y", own).agg(F.min("bucket").alias("bucket")).select("bucket", "n"))
    line = materialize(
        likely_in(banded, shared, "bucket").join(shared, "bucket").repartitionByRange(*order).sortWithinPartitions(*order).select(
            "node", "place", "bucket", (F.col("n") > WINDOW).alias("crowded"),
            F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"),
        )
    )
    # One row for each partition: how many rows lie before it.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = line.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    sizes = sizes.select("part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    blocks = line.join(F.broadcast(sizes), "part").withColumn("at", F.col("at") + F.col("shift")).select(
        "node", "place", "bucket", "at",
        F.explode(F.expr(f"sequence(at div {BLOCK}, (at + {WINDOW}) div {BLOCK})")).alias("block"),
    )
    rows = likely_in(placed(docs.select("text")), line, "place").join(blocks, "place").select("block", "at", "bucket", "node", "text")
    rows = rows.repartition("block").sortWithinPartitions("block", "at")
    found = rows.mapInArrow(lambda batches: Neighbours(sampler.value.rarity)(batches), "a binary, b binary")
    return materialize(found.distinct()), line.where("crowded").select("node", "place").distinct()


def rarest(column: pa.Array, rarity: np.ndarray) -> list[pa.Array]:
    """For each text the total weight of its shingles, and of those that any
    similar text must share one of: hash and weight from there on, in an order
    from rare to frequent that is the same for all texts."""
    totals, hashes, rests = [], [], []
    for _, data, offsets in flat.text_slices(column, flat.SHORT_BYTES):
        n = len(offsets) - 1
        row, h, weight = weighted(shingles(data, offsets)[2], rarity)
        order = np.lexsort((h, -rarity[h & np.uint64(FREQUENCIES - 1)], row))
        row, h, weight = row[order], h[order], weight[order]
        total = np.bincount(row, weight, n)
        before = np.cumsum(weight) - weight
        rest = total[row] - before + before[np.searchsorted(row, row)]
        first = rest >= (THRESHOLD - ROUNDING) * total[row]
        cuts = np.searchsorted(row[first], np.arange(1, n))
        totals.append(total)
        hashes += np.split(h[first].view(np.int64), cuts)
        rests += np.split(rest[first], cuts)
    return [pa.array(np.concatenate(totals)), pa.array(hashes, pa.list_(pa.int64())), pa.array(rests, pa.list_(pa.float64()))]


def alike(left: pa.Array, right: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """Whether the texts of each pair are similar."""
    out = np.zeros(len(left), bool)
    for i, pair in enumerate(zip(left, right, strict=True)):
        a, b = (text.as_py().encode() for text in pair)
        found = shingles(np.frombuffer(a + b, np.uint8), np.array([0, len(a), len(a) + len(b)]))[2]
        row, h, weight = weighted(found, rarity)
        mine = np.searchsorted(row, 1)
        _, a, b = np.intersect1d(h[:mine], h[mine:], assume_unique=True, return_indices=True)
        shared = np.minimum(weight[:mine][a], weight[mine:][b]).sum()
        out[i] = shared >= THRESHOLD * (weight.sum() - shared)
    return out


def distant_links(crowded: DataFrame, docs: DataFrame, sampler: flat.Shared) -> DataFrame:
    """Pairs (a, b) of classes that hold similar texts, among the texts of
    ``crowded`` (node, place, class).

    Of two similar texts, the rarest shingle that they share comes early in
    both, and what follows it weighs enough in both for the whole to be similar.
    Texts that meet at such a shingle are compared in full.  Those of one class
    need no further link: at each shingle, the texts outside its largest class
    meet the others."""
    sizes = crowded.groupBy("class").agg(F.count(F.lit(1)).alias("size"))
    texts = likely_in(placed(docs.select("text")), crowded, "place").join(crowded, "place")
    texts = materialize(texts.select("node", "class", "text"))
    entries = flat.add_columns(
        texts, "total double, hashes array<long>, rests array<double>", lambda column: rarest(column, sampler.value.rarity)
    )
    entries = materialize(
        entries.join(sizes, "class").select("node", "class", "size", "total", F.explode(F.arrays_zip("hashes", "rests")).alias("at"))
        .select("node", "class", "size", "total", F.col("at.hashes").alias("shingle"), F.col("at.rests").alias("rest"))
    )
    several = entries.groupBy("shingle").agg(
        F.max(F.struct("size", "class"))["class"].alias("largest"), F.min("class").alias("low"), F.max("class").alias("high")
    )
    several = several.where("low <> high").select("shingle", "largest")
    entries = materialize(entries.drop("size").join(several, "shingle"))
    enough = THRESHOLD / (1 + THRESHOLD) - ROUNDING
    pairs = entries.where("class <> largest").alias("x").join(entries.alias("y"), "shingle").where(
        f"""x.class <> y.class and (y.class = y.largest or x.class < y.class)
        and least(x.rest, y.rest) >= {enough} * (x.total + y.total)"""
    )
    pairs = materialize(pairs.select(F.col("x.node").alias("x"), F.col("y.node").alias("y")).distinct())
    both = pairs.join(texts.toDF("x", "a", "left"), "x").join(texts.toDF("y", "b", "right"), "y").select("a", "b", "left", "right")

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(["a", "b"]).filter(pa.array(alike(batch["left"], batch["right"], sampler.value.rarity)))

    return materialize(both.mapInArrow(similar, "a binary, b binary").distinct())


def groups(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``place``, ``class_id`` (the smallest
    ``doc_id`` of its group), ``class_size`` and ``kept``, true for the one
    document of each group with the largest ``doc_id``.

    Texts are similar when their shingles of five words, A-Z in lower case,
    have a weighted Jaccard similarity of 0.8 or more.  Texts with the same
    words are one group, texts without any word too (null ones included).
    ``docs`` must be read from files; repeated rows are documents of their own."""
    spark = docs.sparkSession
    ship_package(spark)
    sampler = flat.Shared(spark, Sampler(rarity(docs)))
    rows = flat.add_columns(
        placed(docs.select("doc_id", "text")), "node binary, bands array<long>", lambda texts: sampler.value(texts)
    )
    rows = materialize(rows.drop("text"))
    # Texts with the same words are compared once.
    nodes = materialize(rows.groupBy("node").agg(F.min("place").alias("place"), F.min("bands").alias("bands")))
    found, crowded = links(nodes, docs, sampler)
    classes = connected_components(found)
    named = rows.drop("bands").join(classes, "node", "left").withColumn("class", F.coalesce("component", "node"))
    if not crowded.isEmpty():
        crowded = materialize(crowded.join(classes, "node", "left").select("node", "place", F.coalesce("component", "node").alias("class")))
        merged = connected_components(distant_links(crowded, docs, sampler)).toDF("class", "whole")
        named = named.join(merged, "class", "left").withColumn("class", F.coalesce("whole", "class"))
    named = materialize(named.select("doc_id", "place", "class"))
    heads = named.groupBy("class").agg(
        F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"), F.max(F.struct("doc_id", "place")).alias("keep")
    )
    return join_groups(named, materialize(heads), ["class"], "class_size").select(
        "doc_id", "place", "class_id", "class_size", (F.col("place") == F.col("keep.place")).alias("kept")
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group."""
    return without(docs, groups(docs).where("not kept").select("place"))
