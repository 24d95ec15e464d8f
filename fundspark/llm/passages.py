"""Remove passages that an earlier document already holds, word by word.

A passage repeats when a window of consecutive words occurs in several documents. Counting every window exactly would
shuffle the whole corpus many times over. So a first pass counts them in count-min sketches: one per task, merged by
adding, never too low. A second pass sends only windows with an estimate of two or more, and groups those exactly.
A merged sketch that fits into every task is broadcast. That of a larger corpus stays a table of counters, which grows
with the text, and each document looks up its own.

Neighbouring windows are told apart by the same few words most of the time. The sketches therefore count one short run
of words for each window, its gist, which neighbours share. Windows to be grouped travel in stretches that begin where
the text itself says so: copies of a passage make equal stretches, and only different stretches are compared by window.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.llm.common import stored, with_package
from fundspark.llm.hashing import BASE, mixed, span_hashes, window_hashes, word_hashes

SLICE = 1 << 17
PART = pa.schema([("row", pa.int32()), ("at", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])
SECOND_BASE = 0x9FB21C651E98DF25


GIST = 8


def gists(hashes: np.ndarray, words: int) -> np.ndarray:
    """For each window of ``words`` words, the smallest hash of the runs of GIST words in it."""
    runs = window_hashes(hashes, min(GIST, words))
    span = words - min(GIST, words) + 1
    least = runs[:max(0, len(hashes) - words + 1)].copy()
    for shift in range(1, span):
        np.minimum(least, runs[shift:shift + len(least)], out=least)
    return least


class Sketch:
    """Counters that stop at two, as two bits: ``once`` and ``twice``. Each row of counters uses other bits of a hash."""

    def __init__(self, bits: int, rows: int) -> None:
        self.bits, self.rows = bits, rows
        self.once = np.zeros((rows, (1 << bits) // 8), dtype=np.uint8)
        self.twice = np.zeros_like(self.once)

    def add(self, different: np.ndarray) -> None:
        """Count the ``different`` gists of one document.

        Gists of a document that share a counter add one together. A gist of two documents still adds two.
        """
        for row in range(self.rows):
            byte, bit = counter(different, row, self.bits)
            seen = (self.once[row][byte] & bit) > 0
            np.bitwise_or.at(self.twice[row], byte[seen], bit[seen])
            np.bitwise_or.at(self.once[row], byte[~seen], bit[~seen])


def counter(hashes: np.ndarray, row: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Byte and bit of each hash's counter in ``row``."""
    at = (hashes >> np.uint64(row * (64 - bits) // 2)) & np.uint64((1 << bits) - 1)
    return (at >> np.uint64(3)).astype(np.int64), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8)


def pack_bits(bits: np.ndarray) -> bytes:
    """A sparse bit map as distances between set bits, byte plane by byte plane, compressed."""
    distances = np.diff(np.flatnonzero(np.unpackbits(bits)), prepend=0).astype("<u4")
    return zlib.compress(distances.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)


def unpack_bits(data: bytes, size: int) -> np.ndarray:
    """The bit map of ``size`` bytes that :func:`pack_bits` was given."""
    planes = np.frombuffer(zlib.decompress(data), dtype=np.uint8).reshape(4, -1)
    bits = np.zeros(8 * size, dtype=np.uint8)
    bits[np.cumsum(planes.T.copy().view("<u4").ravel())] = 1
    return np.packbits(bits)


def repeated_counters(docs: DataFrame, words: int, bits: int, rows: int) -> list[np.ndarray]:
    """For each row of the merged sketch the bit map of counters that reached two."""
    size = min(SLICE, (1 << bits) // 8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = Sketch(bits, rows)
        for batch in batches:
            for text in batch.column(0):
                sketch.add(np.unique(gists(word_hashes(text.as_py()), words)))
        for row in range(rows):
            for at in range(0, sketch.once.shape[1], SLICE):
                once, twice = sketch.once[row, at:at + SLICE], sketch.twice[row, at:at + SLICE]
                if once.any():
                    yield pa.RecordBatch.from_pylist([{"row": row, "at": at, "once": pack_bits(once),
                                                       "twice": pack_bits(twice)}], PART)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[tuple[int, int], list[np.ndarray]] = {}
        for batch in batches:
            for part in batch.to_pylist():
                once, twice = (unpack_bits(part[k], size) for k in ("once", "twice"))
                have = merged.setdefault((part["row"], part["at"]), [np.zeros_like(once), np.zeros_like(once)])
                have[1] |= twice | (have[0] & once)
                have[0] |= once
        for (row, at), (_, twice) in merged.items():
            if twice.any():
                yield pa.RecordBatch.from_pylist([{"row": row, "at": at, "twice": pack_bits(twice)}], PART.remove(2))

    slices = -(-(1 << bits) // 8 // SLICE)
    parts = (with_package(docs.select("text")).mapInArrow(count, "row int, at int, once binary, twice binary")
             .repartition(min(slices * rows, 64), "row", "at").mapInArrow(merge, "row int, at int, twice binary"))
    found = [np.zeros((1 << bits) // 8, dtype=np.uint8) for _ in range(rows)]
    for part in parts.toLocalIterator():
        found[part["row"]][part["at"]:part["at"] + size] = unpack_bits(part["twice"], size)
    return found


def wide_counter(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Each hash's counter in a single row of 2^``bits`` counters."""
    return (mixed(hashes) >> np.uint64(64 - bits)).view(np.int64)


def with_repeated_counters(docs: DataFrame, words: int, bits: int) -> DataFrame:
    """``doc_id``, ``text`` and ``known``, the document's counters that reached two in a sketch kept as a table.

    Only counters above zero take space, so one row of them can be wide enough to keep different gists apart. Spark
    adds the counters of each task before it merges them by key.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch.column(0), batch.column(1)):
                own = np.unique(wide_counter(gists(word_hashes(text.as_py()), words), bits))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), doc.as_py(), dtype=np.int64)),
                                                  pa.array(own)], names=["doc_id", "counter"])

    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    counted = stored(with_package(texts).mapInArrow(count, "doc_id long, counter long"), "counters")
    repeated = counted.groupBy("counter").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("counter")
    known = counted.join(repeated, "counter", "left_semi").groupBy("doc_id").agg(
        F.collect_set("counter").alias("known"))
    return texts.join(known, "doc_id", "left").select("doc_id", "text", "known")


def _stretches(docs: DataFrame, words: int, repeats: Callable[[np.ndarray, pa.Scalar], np.ndarray]) -> DataFrame:
    """Stretches of windows with an estimated count of two or more: 96 bits of hash, document, first window, number of
    windows and the hashes of all their windows (``high`` and ``low``).

    ``docs`` has ``doc_id``, ``text`` and ``known``; ``repeats`` tells from gists and ``known`` which reached two.
    """
    def find(hashes: np.ndarray, known: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        gist = gists(hashes, words)
        often = np.zeros(len(gist) + 2, dtype=bool)
        often[1:-1] = repeats(gist, known)
        cut = ~often[:-1]
        cut[1:-1] |= (gist[1:] != gist[:-1]) & (gist[1:] % np.uint64(8) == 0)
        edge = np.flatnonzero(cut | ~often[1:])
        starts = edge[:-1][often[1:][edge[:-1]]]
        return starts, edge[np.searchsorted(edge, starts) + 1] if len(starts) else starts

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids, found, high, low = [], [], [], []
                for doc, text, known in zip(part.column(0).to_pylist(), part.column(1), part.column(2)):
                    hashes = word_hashes(text.as_py())
                    starts, ends = find(hashes, known)
                    if not len(starts):
                        continue
                    ids.append(np.full(len(starts), doc, dtype=np.int64))
                    keys = [span_hashes(hashes, starts, ends + words - 1, b) for b in (BASE, SECOND_BASE)]
                    found.append((keys[0].view(np.int64), half(keys[1]), starts.astype(np.int32),
                                  (ends - starts).astype(np.int32)))
                    inside = np.repeat(ends - np.cumsum(ends - starts), ends - starts) + np.arange(
                        int((ends - starts).sum()))
                    high.append(span_hashes(hashes, inside, inside + words).view(np.int64))
                    low.append(half(span_hashes(hashes, inside, inside + words, SECOND_BASE)))
                if not ids:
                    continue
                key, more, start, count = (np.concatenate(x) for x in zip(*found))
                columns = [pa.array(x) for x in (key, more, np.concatenate(ids), start, count)]
                offsets = pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32))
                columns += [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x))) for x in (high, low)]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "more", "doc_id", "start", "count", "high", "low"])

    schema = "key long, more int, doc_id long, start int, count int, high array<long>, low array<int>"
    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text", "known").mapInArrow(
        rows, schema)


def repeated_stretches(docs: DataFrame, words: int, most_bits: int, rows: int) -> DataFrame:
    """The stretches of ``docs`` whose windows a sketch of the whole corpus estimates to occur in two documents."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(16, size.bit_length() - 2)
    if bits > most_bits:
        width = min(63, bits + 6)
        return _stretches(with_repeated_counters(docs, words, width), words, lambda gist, known: np.isin(
            wide_counter(gist, width), known.values.to_numpy() if known.is_valid else []))
    merged = docs.sparkSession.sparkContext.broadcast(repeated_counters(docs, words, bits, rows))

    def repeats(gist: np.ndarray, known: pa.Scalar) -> np.ndarray:
        often = np.ones(len(gist), dtype=bool)
        for row, counters in enumerate(merged.value):
            byte, bit = counter(gist, row, bits)
            often &= (counters[byte] & bit) > 0
        return often

    return _stretches(docs.select("doc_id", "text", F.lit(None).cast("array<long>").alias("known")), words, repeats)


def half(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)


def remove_repeated_passages(docs: DataFrame, words: int = 13, most_bits: int = 28, rows: int = 2) -> DataFrame:
    """Drop every word covered by a window of ``words`` words that also starts in a document with a smaller id.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Words are separated by ASCII white space and
    compared unchanged. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the other words joined by one
    space. All windows are judged on the input. Null, empty and short texts lose nothing, nor do rows without a
    ``doc_id``; rows with the same ``doc_id`` must have the same text and are treated alike.

    The sketch has about a counter for every four bytes of text in each of its ``rows``. Up to 2^``most_bits`` counters,
    32 MB a row and task at the default, it is broadcast; a larger one is a table that Spark joins.
    """
    places = stored(repeated_stretches(docs, words, most_bits, rows), "places")
    different = stored(places.groupBy("key", "more").agg(
        F.min(F.struct("doc_id", "start")).alias("owner"), F.first(F.struct("high", "low")).alias("windows"))
        .select("key", "more", F.col("owner.doc_id").alias("first"), F.col("owner.start").alias("begin"), "windows"),
        "stretches")
    windows = different.select("first", "begin", F.posexplode(F.arrays_zip("windows.high", "windows.low")).alias(
        "at", "window")).select("first", "begin", "at", "window.high", "window.low")
    earliest = (windows.groupBy("high", "low").agg(F.min("first").alias("before"), F.max("first").alias("last"))
                .where("before < last").drop("last"))
    inside = (windows.join(earliest, ["high", "low"]).where("before < first").groupBy("first", "begin")
              .agg(F.collect_list("at").alias("inside")))
    owners = different.select("key", "more", "first", "begin").join(inside, ["first", "begin"], "left").drop("begin")
    gone = F.when(F.col("first") < F.col("doc_id"), F.sequence(F.lit(0), F.col("count") - 1)).otherwise(F.col("inside"))
    covered = stored(places.join(owners, ["key", "more"])
                     .select("doc_id", F.transform(gone, lambda i: i + F.col("start")).alias("starts"))
                     .where("starts is not null").groupBy("doc_id")
                     .agg(F.flatten(F.collect_list("starts")).alias("starts")), "covered")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, starts in zip(batch.column(1), batch.column(2)):
                found = (text.as_py() or "").encode().split()
                gone = np.zeros(len(found) + 1, dtype=np.int64)
                if starts.is_valid:
                    at = starts.values.to_numpy()
                    np.add.at(gone, at, 1)
                    np.subtract.at(gone, at + words, 1)
                inside = np.cumsum(gone[:-1]) > 0
                total.append(len(found))
                removed.append(int(inside.sum()))
                kept.append(b" ".join([w for w, g in zip(found, inside.tolist()) if not g]).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total, pa.int64()),
                                              pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             names=["doc_id", "n_words", "n_removed", "kept_text"])

    return (docs.select(F.col("doc_id").cast("long"), "text").join(covered, "doc_id", "left")
            .select("doc_id", "text", "starts")
            .mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string"))
