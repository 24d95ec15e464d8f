"""Near-duplicate documents by min-hash signatures made of darts.

Every shingle owns a region as wide as its weight. Hashed darts fall on the region in a fixed order of time, each
aimed at one coordinate of the signature, which keeps its earliest dart. Two documents agree in a coordinate with a
probability equal to their weighted similarity. A document throws about as many darts as a full signature needs,
however many shingles it has. Documents use weight 1 for each different shingle, so signatures and the exact comparison
measure the same similarity. Equal bands of coordinates make candidates, and candidates are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.llm.common import stored, with_package
from fundspark.llm.graph import components
from fundspark.llm.hashing import STEP, mixed, window_hashes, word_hashes

WORDS = 5
# Members that a bucket may hold for all of them to be compared with each other.
CROWD = 16
# Ratio between the largest and the smallest size of one class of sizes.
SIZE_CLASS = 1.01


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Hashes of all runs of ``words`` words; a shorter text is one run."""
    hashes = word_hashes(text)
    return window_hashes(hashes, min(words, max(len(hashes), 1)))


def dart_signature(elements: np.ndarray, weights: np.ndarray, coordinates: int) -> np.ndarray:
    """The earliest dart of each coordinate for a non-empty weighted set of 64-bit ``elements``."""
    layers = np.ceil(weights).astype(np.int64)
    which = np.repeat(np.arange(len(elements)), layers)
    layer = np.arange(len(which)) - np.repeat(np.cumsum(layers) - layers, layers)
    width = np.minimum(weights[which] - layer, 1.0)
    with np.errstate(over="ignore"):
        seeds = mixed(elements[which] + layer.astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
        until = coordinates * (np.log(coordinates) + 2) / weights.sum()
        while True:
            best, signature = np.full(coordinates, np.inf), np.zeros(coordinates, dtype=np.uint64)
            active, time, first = np.arange(len(seeds)), np.zeros(len(seeds)), 1
            while len(active):
                count = int(until + 3 * np.sqrt(until) + 2)
                turn = np.arange(first, first + count, dtype=np.uint64) * STEP
                dart = mixed(seeds[active, None] + turn)
                wait = -np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
                when = time[active, None] + np.cumsum(wait, axis=1)
                aim = mixed(dart + STEP)
                place = (aim >> np.uint64(32)).astype(np.float64) * 2.0**-32
                hit = (when < until) & (place < width[active, None])
                when_hit, aim_hit, dart_hit = when[hit], (aim[hit] & np.uint64(0xFFFFFFFF)) % coordinates, dart[hit]
                aim_hit = aim_hit.astype(np.int64)
                np.minimum.at(best, aim_hit, when_hit)
                earliest = when_hit == best[aim_hit]
                signature[aim_hit[earliest]] = dart_hit[earliest]
                time[active] = when[:, -1]
                active = active[when[:, -1] < until]
                first += count
            if np.isfinite(best).all():
                return signature
            until *= 2


def band_keys(elements: np.ndarray, bands: int, rows: int) -> np.ndarray | None:
    """One hash per band of the signature of a set of shingles; None for an empty set."""
    if not len(elements):
        return None
    signature = dart_signature(elements, np.ones(len(elements)), bands * rows).reshape(bands, rows)
    with np.errstate(over="ignore"):
        powers = np.multiply.accumulate(np.full(rows, STEP, dtype=np.uint64))
        return mixed((signature * powers).sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)).view(
            np.int64)


def _signatures(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                texts = part.column(1).to_pylist()
                sizes, keys = [], []
                for text in texts:
                    elements = np.unique(shingles(text))
                    sizes.append(len(elements))
                    keys.append(band_keys(elements, bands, rows))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([xxhash.xxh3_128_digest((t or "").encode()) for t in texts]),
                     pa.array(sizes, pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "text_key", "size", "bands"])

    return with_package(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(
        sign, "doc_id long, text_key binary, size long, bands array<long>")


def similar(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (a, b) whose texts share at least ``threshold`` of all their different shingles."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, np.zeros(0, dtype=np.uint64)
        for batch in batches:
            a, b, left, right = (batch.column(i) for i in range(4))
            keep = []
            for i in range(batch.num_rows):
                if b[i].as_py() != last:
                    last, known = b[i].as_py(), np.unique(shingles(right[i].as_py()))
                other = np.unique(shingles(left[i].as_py()))
                both = len(np.intersect1d(known, other, assume_unique=True))
                keep.append(both >= threshold * (len(known) + len(other) - both))
            yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = (pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"))
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _divided(members: DataFrame) -> DataFrame:
    """The ``members`` of all buckets that hold more than one group."""
    several = (members.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"))
               .where("low < high").select("key"))
    return stored(members.join(several, "key"), "buckets")


def _pair(a: str, b: str, threshold: float) -> Column:
    """Whether members ``a`` and ``b`` are in different groups and near enough in size to reach ``threshold``."""
    small, large = F.least(f"{a}.size", f"{b}.size"), F.greatest(f"{a}.size", f"{b}.size")
    return (F.col(f"{a}.group") != F.col(f"{b}.group")) & (small >= threshold * large)


def _with_one(members: DataFrame, buckets: DataFrame, turn: int, threshold: float) -> DataFrame:
    """Each member with one other: of the members that stand for its buckets, the one it shares most of them with.

    In the first turn the member with the most company in all its buckets stands for a bucket. Among copies that were each
    edited on their own, that is the original or the copy nearest to it. Later turns draw one.
    """
    first = F.xxhash64("id", F.lit(turn))
    if not turn:
        company = members.join(buckets.select("key", "n"), "key").groupBy("id").agg(F.sum("n").alias("company"))
        members, first = members.join(company, "id"), F.struct(-F.col("company"), first)
    heads = members.groupBy("key").agg(F.min(F.struct(first.alias("first"), "id", "size", "group")).alias("head"))
    shared = (members.alias("m").join(heads, "key").where(_pair("m", "head", threshold))
              .groupBy(F.col("m.id").alias("a"), F.col("head.id").alias("b")).agg(F.count(F.lit(1)).alias("buckets")))
    return (shared.groupBy("a").agg(F.max_by("b", F.struct("buckets", "b")).alias("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _by_rare_shingles(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Other buckets for ``members`` (``id``, ``group``), at least one of them shared by any two that are similar.

    All members order their shingles alike, those that the fewest members have first. Two texts that share enough
    shingles share one of their first ones, so each of these is a bucket. How many are needed follows from both sizes: sizes
    are cut into classes, and each pair of classes has its own buckets, with the smaller class on ``side`` 1 and the larger
    on -1. Texts that have in common only what a whole crowd has begin with shingles of their own and do not meet.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [np.unique(shingles(text)).view(np.int64) for text in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([len(f) for f in found], pa.int64()),
                     pa.array(found, pa.list_(pa.int64()))], names=["id", "group", "size", "shingles"])

    each = stored(members.join(texts, "id").select("id", "group", "text").mapInArrow(
        split, "id long, group long, size long, shingles array<long>"), "shingles").select(
        "id", "group", "size", F.floor(F.log("size") / math.log(SIZE_CLASS)).alias("class"),
        F.explode("shingles").alias("shingle"))
    common = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.collect_set("class").alias("classes")).where("n > 1")
    own = Window.partitionBy("id")
    # Shingles that no other member has come first and make no bucket.
    place = F.col("size") - F.count(F.lit(1)).over(own) + F.row_number().over(own.orderBy("n", "shingle"))
    size, other = F.col("size"), F.col("other")
    reach = math.ceil(-math.log(threshold) / math.log(SIZE_CLASS)) + 1
    smallest = F.greatest(F.pow(F.lit(SIZE_CLASS), other), size * threshold)
    shared = F.ceil((size + smallest) * (threshold / (1 + threshold)) - 1e-6)
    return (each.join(common, "shingle").withColumn("place", place)
            .where(F.col("place") <= size - F.ceil(size * threshold - 1e-6) + 1)
            .withColumn("other", F.explode(F.filter("classes", lambda c: F.abs(c - F.col("class")) <= reach)))
            .where(F.col("place") <= size - shared + 1)
            .select(F.xxhash64("shingle", F.least("class", "other"), F.greatest("class", "other")).alias("key"),
                    "id", "size", "group", F.signum(F.col("other") - F.col("class")).cast("int").alias("side")))


def _with_all(members: DataFrame, largest: DataFrame, threshold: float) -> DataFrame:
    """All pairs of members that share a bucket and not a group.

    One side leaves out the largest group of each bucket, so members of that group never meet each other. In a bucket of
    two ``side`` values, 1 and -1, members meet only those of the other side.
    """
    others = members.join(largest, "key").where(F.col("group") != F.col("largest"))
    once = (F.col("m.group") == F.col("o.largest")) | (F.col("m.id") < F.col("o.id"))
    return (others.alias("o").join(members.alias("m"), (F.col("o.key") == F.col("m.key")) & once
                                   & (-F.col("o.side") == F.col("m.side")) & _pair("o", "m", threshold))
            .select(F.greatest("o.id", "m.id").alias("a"), F.least("o.id", "m.id").alias("b")).distinct())


def _buckets(members: DataFrame) -> DataFrame:
    """Per bucket its largest group, its number of members and how many pairs of them are in different groups."""
    sizes = members.groupBy("key", "group").agg(F.count(F.lit(1)).alias("n"))
    return stored(sizes.groupBy("key").agg(
        F.max_by("group", F.struct("n", "group")).alias("largest"), F.sum("n").alias("n"),
        ((F.sum("n").cast("double") * F.sum("n") - F.sum(F.col("n").cast("double") * F.col("n"))) / 2)
        .alias("pairs")), "sizes")


def _rest(members: DataFrame, buckets: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """All pairs left to compare: those of each small bucket, and those that share a rare shingle of the crowded ones."""
    crowded = members.join(buckets.where(F.col("n") > CROWD).select("key"), "key").select("id", "group").distinct()
    small = members.join(buckets.where(F.col("n") <= CROWD).select("key"), "key").withColumn("side", F.lit(0))
    if not crowded.isEmpty():
        small = _divided(small.unionByName(_by_rare_shingles(crowded, texts, threshold)))
        buckets = _buckets(small)
    return _with_all(small, buckets.select("key", "largest"), threshold)


def _grouped(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame | None:
    """The groups (``node``, ``component``) that the similar pairs among all members of a bucket make.

    Comparing with one member of each bucket joins true copies in linear work. Such turns go on while each at least halves
    the pairs between groups; then, or once few are left, every remaining pair that can be similar is compared.
    """
    groups, links, tried, before = None, None, None, float("inf")
    for turn in count():
        buckets = _buckets(members)
        rows, left = buckets.agg(F.sum("n"), F.sum("pairs")).first()
        if not rows:
            return groups
        last = turn > 0 and (left <= 4 * rows or left > before / 2)
        pairs = (_rest(members, buckets, texts, threshold) if last
                 else _with_one(members, buckets, turn, threshold))
        pairs = stored(pairs.join(tried, ["a", "b"], "left_anti") if tried else pairs, "pairs")
        found = stored(similar(pairs, texts, threshold), "links")
        if not found.isEmpty():
            links = links.union(found) if links else found
            groups = stored(components(links), "groups")
        if last:
            return groups
        tried, before = tried.union(pairs) if tried else pairs, left
        if groups:
            members = _divided(members.drop("group").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
                "key", "id", "size", F.coalesce("component", "id").alias("group")))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, bands: int = 40, rows: int = 8) -> DataFrame:
    """Group documents whose five-word shingles are similar, directly or through other documents.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``class_id`` (the smallest
    ``doc_id`` of its group) and ``kept``, true for that one document. Equal texts always share a group. Null, empty
    and blank texts have nothing to compare and stay alone; rows without a ``doc_id`` are left out.

    Similarity is the shared part of both sets of shingles (Jaccard). A pair at the threshold of 0.8 meets in a band
    with probability 0.999, a more similar one almost surely, and every pair that meets is compared unless other
    documents join it already. Copies of a text are one text from the start, and a group of n near copies costs about n
    comparisons, not n²; documents that share a band without being similar are compared pair by pair only where they are
    few or have rare shingles in common.
    """
    signed = stored(_signatures(docs.where(F.col("doc_id").isNotNull()), bands, rows), "signatures")
    texts = signed.where(F.col("bands").isNotNull()).groupBy("text_key").agg(
        F.min("doc_id").alias("id"), F.first("size").alias("size"), F.first("bands").alias("bands"))
    members = _divided(texts.select("id", "size", F.explode("bands").alias("key"), F.col("id").alias("group")))
    compared = stored(docs.select("doc_id", "text").join(
        members.select(F.col("id").alias("doc_id")).distinct().hint("merge"), "doc_id", "left_semi")
        .groupBy(F.col("doc_id").alias("id")).agg(F.max("text").alias("text")), "compared")
    groups = _grouped(members, compared, threshold)
    named = texts.select("text_key", "id", F.col("id").alias("class_id"))
    if groups:
        named = texts.select("text_key", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
            "text_key", F.coalesce("component", "id").alias("class_id"))
    alone = signed.where(F.col("bands").isNull()).select("doc_id", F.col("doc_id").alias("class_id"))
    grouped = signed.where(F.col("bands").isNotNull()).join(named.select("text_key", "class_id"), "text_key").select(
        "doc_id", "class_id")
    return grouped.union(alone).withColumn("kept", F.col("doc_id") == F.col("class_id"))
