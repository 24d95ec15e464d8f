"""Remove long byte strings that occur more than once, found with suffix arrays.

Every stretch of text starts a window of bytes. The window's anchor, the short string in it with the smallest hash,
depends on nothing else, so equal windows have equal anchors. Anchors that occur once settle most of the corpus. The
stretches of text around the others are dealt out by anchor, and each task sorts the suffixes of its share: directly
only those smaller than their successor, the rest induced by scanning the buckets. Neighbours with a common prefix of
a whole window are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.llm.common import stored, with_package
from fundspark.llm.hashing import mixed, window_hashes

GRAM = 24
BLOCK_BYTES = 1 << 20


def anchored_runs(text: bytes, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same anchor: its hash, the first window and the number of windows."""
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) < width:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int32)
    hashes = window_hashes(mixed(np.arange(1, 257, dtype=np.uint64))[data], GRAM)
    places = np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64)
    ranked = (hashes & np.uint64(0xFFFFFFFF00000000)) | places  # equal hashes: the last one is the anchor
    span = width - GRAM + 1
    padded = np.full(-(-len(ranked) // span) * span, np.iinfo(np.uint64).max)
    padded[:len(ranked)] = ranked
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(ranked) - span + 1
    least = np.minimum(behind[:windows], ahead[span - 1:span - 1 + windows])
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    anchor = (np.uint64(0xFFFFFFFF) - (least[first] & np.uint64(0xFFFFFFFF))).astype(np.int64)
    return (hashes[anchor].view(np.int64), first.astype(np.int32),
            np.diff(np.append(first, windows)).astype(np.int32))


def suffix_order(text: np.ndarray, wanted: np.ndarray, ends: np.ndarray, depth: int) -> np.ndarray:
    """The ``wanted`` suffixes of ``text`` in order of their first ``depth`` bytes, by two-stage sorting.

    ``ends`` marks the last byte of each string that ``text`` is made of. A suffix counts as small when it is smaller
    than the one that starts a byte later, or when its string ends. Small suffixes are sorted directly. A large one
    sorts by its first byte and then by its successor's place, so one pass over the buckets places them all.
    """
    n = len(text)
    step = np.zeros(n, dtype=np.int8)
    step[:-1] = np.sign(text[1:].astype(np.int16) - text[:-1])
    step[ends] = 1
    decided = np.where(step != 0, np.arange(n), n)
    small = step[np.minimum.accumulate(decided[::-1])[::-1]] > 0
    stops = np.flatnonzero(small)
    needed = np.zeros(n + 1, dtype=np.int64)  # a wanted suffix needs its successors up to the next small one
    np.add.at(needed, wanted, 1)
    np.subtract.at(needed, stops[np.searchsorted(stops, wanted)] + 1, 1)
    needed = np.cumsum(needed[:-1]) > 0
    last = np.flatnonzero(ends)
    direct = np.flatnonzero(needed & small)
    raw = text.tobytes()
    until = np.minimum(direct + depth, last[np.searchsorted(last, direct)] + 1)
    keys = [raw[a:b] for a, b in zip(direct.tolist(), until.tolist())]
    direct = direct[sorted(range(len(keys)), key=keys.__getitem__)]
    heads = np.searchsorted(text[direct], np.arange(257))
    large = needed & ~small
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        bucket = []
        wave = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, dtype=np.int64)
        while len(wave):
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[large[before] & (text[before] == byte)]
        bucket.append(direct[heads[byte]:heads[byte + 1]])
        whole = np.concatenate(bucket)
        order.append(whole)
        before = whole[whole > 0] - 1
        before = before[large[before] & (text[before] > byte)]
        letters = text[before]
        by_letter = np.argsort(letters, kind="stable")
        for letter, part in zip(*_runs(letters[by_letter], before[by_letter])):
            induced[letter].append(part)
    placed = np.concatenate(order)
    chosen = np.zeros(n, dtype=bool)
    chosen[wanted] = True
    return placed[chosen[placed]]


def _runs(keys: np.ndarray, values: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """Split ``values`` where the sorted ``keys`` change."""
    if not len(keys):
        return [], []
    cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    return keys[np.concatenate([[0], cuts])].tolist(), np.split(values, cuts)


def repeated_starts(strings: list[bytes], windows: np.ndarray, copies: np.ndarray, width: int) -> list[np.ndarray]:
    """For each string, which of its first ``windows`` windows occur again; string i stands for ``copies[i]`` copies."""
    lengths = np.fromiter(map(len, strings), dtype=np.int64, count=len(strings))
    text = np.frombuffer(b"".join(strings) + bytes(8), dtype=np.uint8)
    begins = np.cumsum(lengths) - lengths
    ends = np.zeros(int(lengths.sum()), dtype=bool)
    ends[begins + lengths - 1] = True
    owner = np.repeat(np.arange(len(strings)), windows)
    wanted = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows) + begins[owner]
    order = suffix_order(text[:-8], wanted, ends, width)
    octets = np.ndarray(len(text) - 7, dtype="<u8", buffer=text, strides=(1,))
    same = np.arange(len(order) - 1)  # neighbours whose common prefix is still unbroken
    for at in [*range(0, width - 7, 8), width - 8]:
        same = same[octets[order[same] + at] == octets[order[same + 1] + at]]
    fresh = np.ones(len(order), dtype=bool)
    fresh[same + 1] = False
    group = np.cumsum(fresh) - 1
    string = np.searchsorted(begins, order, side="right") - 1
    again = np.bincount(group, weights=copies[string])[group] > 1
    repeated = np.zeros(len(text), dtype=bool)
    repeated[order[again]] = True
    return [repeated[b:b + w] for b, w in zip(begins.tolist(), windows.tolist())]


def _stretches(docs: DataFrame, width: int) -> DataFrame:
    """The text around every anchor that occurs more than once: anchor, document, first window and the bytes."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                runs = anchored_runs((text.as_py() or "").encode(), width)
                ids.append(np.full(len(runs[0]), doc, dtype=np.int64))
                found.append(runs)
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ids)), *(pa.array(np.concatenate(x)) for x in zip(*found))],
                    names=["doc_id", "anchor", "first", "windows"])

    def slice_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, text, runs in zip(*(batch.column(i) for i in range(3))):
                raw = text.as_py().encode()
                for run in runs.as_py():
                    piece = raw[run["first"]:run["first"] + run["windows"] + width - 1]
                    rows.append((run["anchor"], xxhash.xxh3_64_intdigest(piece) - (1 << 63), doc.as_py(), run["first"],
                                 run["windows"], piece))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.int32(),
                                                                 pa.int32(), pa.binary()))],
                    names=["anchor", "piece", "doc_id", "first", "windows", "bytes"])

    texts = docs.select("doc_id", "text")
    runs = stored(with_package(texts).mapInArrow(find, "doc_id long, anchor long, first int, windows int"), "anchors")
    often = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    wanted = (runs.join(often, "anchor").groupBy("doc_id")
              .agg(F.collect_list(F.struct("anchor", "first", "windows")).alias("runs")))
    return stored(texts.join(wanted, "doc_id").select("doc_id", "text", "runs").mapInArrow(
        slice_text, "anchor long, piece long, doc_id long, first int, windows int, bytes binary"), "stretches")


def _sorted_repeats(pieces: DataFrame, width: int) -> DataFrame:
    """Ranges of repeated windows in different pieces of text, where all pieces of an anchor meet in one block."""
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in range(5))):
                if size >= BLOCK_BYTES and row[0] != block[-1][0]:
                    yield answer(block)
                    block, size = [], 0
                block.append(row)
                size += len(row[4])
        if block:
            yield answer(block)

    def answer(block: list[tuple]) -> pa.RecordBatch:
        anchors, keys, windows, copies, strings = zip(*block)
        found = repeated_starts(list(strings), np.array(windows), np.array(copies), width)
        out: list[tuple] = []
        for anchor, key, flags in zip(anchors, keys, found):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
            out += [(anchor, key, a, b) for a, b in edges.reshape(-1, 2).tolist()]
        columns = zip(*out) if out else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(),
                                                                                    pa.int32()))],
                                          names=["anchor", "piece", "from", "to"])

    return (pieces.repartition("anchor").sortWithinPartitions("anchor")
            .select("anchor", "piece", "windows", "copies", "bytes")
            .mapInArrow(solve, "anchor long, piece long, `from` int, `to` int"))


def _counted_repeats(pieces: DataFrame, width: int) -> DataFrame:
    """The same for anchors with very many different pieces: one row per window, counted by its hash."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, piece, count, copies, text in zip(*(batch.column(i).to_pylist() for i in range(5))):
                keys = [xxhash.xxh3_128_digest(text[i:i + width]) for i in range(count)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchor] * count), pa.array([piece] * count), pa.array(range(count), pa.int32()),
                     pa.array([copies] * count, pa.int64()), pa.array(keys)],
                    names=["anchor", "piece", "at", "copies", "window"])

    rows = pieces.select("anchor", "piece", "windows", "copies", "bytes").mapInArrow(
        windows, "anchor long, piece long, at int, copies long, window binary")
    often = rows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    return rows.join(often, "window").select("anchor", "piece", F.col("at").alias("from"),
                                             (F.col("at") + 1).alias("to"))


def remove_repeated_substrings(docs: DataFrame, width: int = 200, most_pieces: int = 20_000) -> DataFrame:
    """Drop every byte that lies in a string of ``width`` bytes which also starts anywhere else in the corpus.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Texts are UTF-8 bytes; a string may overlap its
    other occurrence but not the end of a document. Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of
    removed bytes) and ``kept``, the remaining bytes, which may end inside a character. All strings are judged on the
    input. Null, empty and short texts stay as they are. ``doc_id`` must be unique and not null.

    Equal pieces of text around an anchor are one piece with a count before they are dealt out. An anchor that still
    has over ``most_pieces`` different ones, such as a very common sentence, is not sorted in one task: its windows
    are counted by hash over all tasks, with the same result.
    """
    stretches = _stretches(docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text"), width)
    pieces = stretches.groupBy("anchor", "piece").agg(
        F.first("windows").alias("windows"), F.count(F.lit(1)).alias("copies"), F.first("bytes").alias("bytes"))
    crowded = stored(stretches.select("anchor", "piece").distinct().groupBy("anchor").count()
                     .where(F.col("count") > most_pieces).select("anchor"), "crowded")
    if crowded.isEmpty():
        found = _sorted_repeats(pieces, width)
    else:
        found = _sorted_repeats(pieces.join(crowded, "anchor", "left_anti"), width).union(
            _counted_repeats(pieces.join(crowded, "anchor", "left_semi"), width))
    spans = (stretches.select("anchor", "piece", "doc_id", "first").join(found, ["anchor", "piece"]).groupBy("doc_id")
             .agg(F.collect_list(F.struct((F.col("first") + F.col("from")).alias("a"),
                                          (F.col("first") + F.col("to") + width - 1).alias("b"))).alias("spans")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for doc, text, spans_ in zip(*(batch.column(i) for i in range(3))):
                raw = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
                change = np.zeros(len(raw) + 1, dtype=np.int64)
                if spans_.is_valid:
                    np.add.at(change, spans_.values.field(0).to_numpy(), 1)
                    np.subtract.at(change, spans_.values.field(1).to_numpy(), 1)
                gone = np.cumsum(change[:-1]) > 0
                runs = int(np.count_nonzero(np.diff(gone.view(np.int8), prepend=0) == 1))
                out.append((doc.as_py(), len(raw), int(gone.sum()), runs, raw[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(),) * 4 +
                                                                             (pa.binary(),))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (docs.select(F.col("doc_id").cast("long"), "text").join(spans, "doc_id", "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
