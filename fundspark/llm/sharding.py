"""Shards of near equal size that never split copies of a text.

Equal texts hash to the same cell, so a cell is an atomic group. In hash order the cells form a line that is cut into
contiguous shards: the smallest feasible capacity is found by binary search, each candidate checked greedily.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.llm.common import numbered, stored

CELLS = 1 << 16


def fits(prefix: np.ndarray, capacity: int, shards: int) -> bool:
    """Whether filling shard after shard up to ``capacity`` places all groups; ``prefix`` are running sizes from 0."""
    at = 0
    for _ in range(shards):
        at = int(np.searchsorted(prefix, prefix[at] + capacity, side="right")) - 1
        if at == len(prefix) - 1:
            return True
    return False


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The smallest capacity under which ``sizes``, kept in order, fit into ``shards`` contiguous shards."""
    prefix = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    low = max(int(sizes.max(initial=0)), -(-int(prefix[-1]) // shards))
    high = max(low, int(prefix[-1]))
    while low < high:
        middle = (low + high) // 2
        if fits(prefix, middle, shards):
            high = middle
        else:
            low = middle + 1
    return low


def fair_share(sizes: np.ndarray, shards: int) -> float:
    """What each of ``shards`` gets on average once groups larger than that have one of their own."""
    while True:
        share = sizes.sum() / shards
        large = sizes > share
        if large.all() or not large.any():
            return share
        sizes, shards = sizes[~large], shards - int(large.sum())


def cut_points(sizes: np.ndarray, shards: int) -> list[int]:
    """Positions where shards 1, 2, … begin, so that no shard exceeds the smallest feasible capacity.

    Greedy filling would leave all slack to the last shard. Each cut is instead the one nearest to a fair share of what is
    left, among those from which the remaining groups still fit; the stretch before a group larger than that is divided evenly.
    No shard stays empty while there are groups for all.
    """
    capacity = smallest_capacity(sizes, shards)
    places = np.flatnonzero(sizes)
    groups, n = sizes[places], len(places)
    prefix = np.concatenate([[0], np.cumsum(groups, dtype=np.int64)])
    reach = np.searchsorted(prefix, prefix + capacity, side="right") - 1
    needed = np.zeros(n + 1, dtype=np.int64)
    for i in range(n - 1, -1, -1):
        needed[i] = 1 + needed[reach[i]]
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        if at < n:
            ends = np.arange(at + 1, max(at + 1, min(reach[at], n - left)) + 1)
            ends = ends[needed[ends] <= left]
            share = fair_share(groups[at:], left + 1)
            larger = np.flatnonzero(groups[at:] > share)
            stretch = prefix[at + max(1, larger[0]) if len(larger) else n] - prefix[at]
            share = stretch / max(1, round(stretch / share))
            at = int(ends[np.argmin(np.abs(prefix[ends] - prefix[at] - share))])
        cuts.append(int(places[at]) if at < n else len(sizes))
    return cuts


def shard_documents(docs: DataFrame, shards: int = 16, cells: int = CELLS) -> DataFrame:
    """Assign every document to one of ``shards`` shards of near equal bytes; equal texts share a shard.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document's size is its UTF-8 bytes plus one, so
    empty and null texts, which count as equal, weigh 1. Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` and
    ``slot``, the row's gapless position in its shard. Repeated rows are kept, each with its own slot. An empty table
    gives an empty result. The Spark driver sees ``cells`` sizes, however many documents there are.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(cells)).cast("int").alias("cell")), "shards")
    sizes = np.zeros(cells, dtype=np.int64)
    for cell, size in rows.groupBy("cell").agg(F.sum("size")).collect():
        sizes[cell] = size
    shard = F.lit(0)
    for cut in cut_points(sizes, shards):
        shard = shard + (F.col("cell") >= cut).cast("int")
    placed = rows.select("doc_id", "size", "text_crc32", shard.alias("shard"))
    return numbered(placed, ["shard"], ["doc_id"], "slot")
