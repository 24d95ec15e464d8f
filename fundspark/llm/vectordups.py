"""Near-duplicate vectors through hierarchical navigable small-world graphs.

The vectors of a label are dealt out to shards, and each shard builds one graph. Every vector then searches every shard
of its label. The search follows links towards more similar vectors with a beam of the best ones seen; the beam widens
where it holds nothing but duplicates, and for the whole block until a sample agrees with an exhaustive comparison.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.llm.common import stored, with_package
from fundspark.llm.graph import components
from fundspark.llm.hashing import mixed
from fundspark.llm.vectors import blocked, unpacked, usable

LINKS = 16
ROWS_AT_ONCE = 512


class Layer:
    """Links among the ``members`` of one layer: up to LINKS that a vector chose, and as many that chose it."""

    def __init__(self, units: np.ndarray) -> None:
        self.units = units
        self.chosen = np.full((len(units), LINKS), -1, dtype=np.int32)
        self.back = np.full((len(units), LINKS), -1, dtype=np.int32)
        self.back_similarity = np.full((len(units), LINKS), -np.inf, dtype=np.float32)

    def search(self, queries: np.ndarray, entries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The most similar vectors met from ``entries`` on, best first: positions (-1: none) and similarities."""
        n, rows = len(queries), np.arange(len(queries))[:, None]
        seen = np.zeros((n, len(self.units) + 1), dtype=bool)
        seen[:, -1] = True
        found = np.full((n, beam), -1, dtype=np.int32)
        near = np.full((n, beam), -np.inf, dtype=np.float32)
        waiting = np.zeros((n, beam), dtype=bool)
        new, at_once = entries, max(4, beam // 16)
        active = rows[:, 0]
        while len(active):
            own = active[:, None]
            new = np.sort(new, axis=1)
            fresh = ~seen[own, new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            seen[own, new] = True
            similarity = np.where(fresh, np.einsum("qd,qkd->qk", queries[active], self.units[new]), -np.inf)
            all_near = np.concatenate([near[active], similarity], axis=1)
            best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            near[active] = np.take_along_axis(all_near, best, axis=1)
            found[active] = np.take_along_axis(np.concatenate([found[active], np.where(fresh, new, -1)], axis=1), best,
                                               axis=1)
            waiting[active] = np.take_along_axis(np.concatenate([waiting[active], fresh], axis=1), best, axis=1)
            active = active[waiting[active].any(axis=1)]
            if not len(active):
                break
            turn = np.where(waiting[active], near[active], -np.inf)
            width = min(at_once, beam)
            following = np.argpartition(-turn, width - 1, axis=1)[:, :width]
            real = np.take_along_axis(waiting[active], following, axis=1)
            nodes = np.where(real, np.take_along_axis(found[active], following, axis=1), -1)
            waiting[active[:, None], following] = False
            new = np.concatenate([self.chosen[nodes], self.back[nodes]], axis=2)
            new[~real] = -1
            new = new.reshape(len(active), -1)
        order = np.argsort(-near, axis=1, kind="stable")
        return np.take_along_axis(found, order, axis=1), np.take_along_axis(near, order, axis=1)

    def insert(self, fresh: np.ndarray, found: np.ndarray, near: np.ndarray) -> None:
        """Link ``fresh`` vectors to some of those ``found`` for each: first any that is nearer to the new vector than
        to those linked before it, then the nearest others."""
        among = np.einsum("qid,qjd->qij", self.units[found], self.units[found])
        taken = np.zeros(found.shape, dtype=bool)
        for i in range(found.shape[1]):
            hidden = (taken & (among[:, i] > near[:, i, None])).any(axis=1)
            taken[:, i] = ~hidden & (taken.sum(axis=1) < LINKS) & np.isfinite(near[:, i])
        order = np.argsort(~taken, axis=1, kind="stable")[:, :LINKS]
        links, similarity = (np.take_along_axis(x, order, axis=1) for x in (found, near))
        links = np.where(np.isfinite(similarity), links, -1)
        self.chosen[fresh, :links.shape[1]] = links
        source = np.repeat(fresh, links.shape[1])[links.ravel() >= 0]
        target, similarity = links.ravel()[links.ravel() >= 0], similarity.ravel()[links.ravel() >= 0]
        touched = np.unique(target)
        target = np.concatenate([target, np.repeat(touched, LINKS)])
        source = np.concatenate([source, self.back[touched].ravel()])
        similarity = np.concatenate([similarity, self.back_similarity[touched].ravel()])
        order = np.lexsort((-similarity, target))
        target, source, similarity = target[order], source[order], similarity[order]
        place = np.arange(len(target)) - np.searchsorted(target, target)
        kept = place < LINKS
        self.back[target[kept], place[kept]] = source[kept]
        self.back_similarity[target[kept], place[kept]] = similarity[kept]


class SmallWorld:
    """A graph over unit vectors. Each layer has about one in LINKS vectors of the layer below."""

    def __init__(self, units: np.ndarray, beam: int = 48) -> None:
        self.units = units.astype(np.float32)
        draws = (mixed(np.arange(1, len(units) + 1, dtype=np.uint64)) >> np.uint64(11)).astype(np.float64) * 2.0**-53
        height = np.floor(-np.log(draws + 2.0**-54) / np.log(LINKS)).astype(int)
        self.order = np.argsort(-height, kind="stable")
        self.layers: list[Layer] = []
        ranked = self.units[self.order]
        for level in range(int(height.max(initial=0)), -1, -1):
            self._grow(ranked[:int((height >= level).sum())], beam)

    def _grow(self, units: np.ndarray, beam: int) -> None:
        """Add a layer below the others. Its vectors come in growing batches, those of the layers above first."""
        above, layer, done = list(self.layers), Layer(units), 0
        while done < len(units):
            fresh = np.arange(done, min(len(units), max(64, 2 * done), done + ROWS_AT_ONCE))
            found = np.zeros((len(fresh), 0), dtype=np.int32)
            near = np.zeros((len(fresh), 0), dtype=np.float32)
            if done:
                entries = self._entries(units[fresh], above)
                entries[entries >= done] = 0
                found, near = layer.search(units[fresh], entries, beam)
            inside = units[fresh] @ units[fresh].T
            np.fill_diagonal(inside, -np.inf)
            found = np.concatenate([found, np.broadcast_to(fresh.astype(np.int32), inside.shape)], axis=1)
            near = np.concatenate([near, inside], axis=1)
            best = np.argsort(-near, axis=1, kind="stable")[:, :beam]
            layer.insert(fresh, np.take_along_axis(found, best, axis=1), np.take_along_axis(near, best, axis=1))
            done = int(fresh[-1]) + 1
        self.layers.append(layer)

    def _entries(self, queries: np.ndarray, layers: list[Layer], beam: int = 8) -> np.ndarray:
        entries = np.zeros((len(queries), 1), dtype=np.int32)
        for layer in layers:
            entries = np.maximum(layer.search(queries, entries, beam)[0], 0)
        return entries

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (-1: none) and similarities of the most similar vectors that a beam of this width finds."""
        beam = min(beam, len(self.units))
        queries = queries.astype(np.float32)
        found, near = self.layers[-1].search(queries, self._entries(queries, self.layers[:-1]), beam)
        return np.where(found >= 0, self.order[found], -1), near


def links_found(graph: SmallWorld, units: np.ndarray, queries: np.ndarray, threshold: float,
                recall: float = 0.99) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, row of ``units``) with a cosine of at least ``threshold``, in batches.

    The beam doubles until up to 256 sampled queries find the share ``recall`` of their links. Queries whose beam ends
    inside a group of duplicates go on with a wider one, up to the whole shard.
    """
    def pairs(which: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, near = graph.search(queries[which], width)
        row, column = np.nonzero((found >= 0) & (near > threshold - 1e-4))
        left, right = which[row], found[row, column]
        exact = np.einsum("ij,ij->i", queries[left], units[right]) >= threshold
        return left[exact], right[exact], near[:, -1] > threshold - 1e-4

    beam = 64
    sample = np.arange(0, len(queries), max(1, len(queries) // 256))
    there = queries[sample] @ units.T >= threshold
    places = np.full(len(queries), -1)
    places[sample] = np.arange(len(sample))
    while beam < len(units):
        left, right, full = pairs(sample, beam)
        settled = np.flatnonzero(~full)
        wanted = there[settled].sum()
        got = np.isin(places[left], settled).sum()
        if got >= recall * wanted:
            break
        beam *= 2
    left = np.arange(len(queries))
    while len(left):
        rest = []
        step = max(16, min(ROWS_AT_ONCE, (1 << 20) // beam))
        for at in range(0, len(left), step):
            which = left[at:at + step]
            a, b, full = pairs(which, beam)
            again = which[full] if beam < len(units) else which[:0]
            rest.append(again)
            kept = ~np.isin(a, again)
            yield a[kept], b[kept]
        left, beam = np.concatenate(rest), beam * 4


def merged(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions the same, smallest label; ``labels`` point from each position to one of its group."""
    while len(a):
        a, b = labels[a], labels[b]
        a, b = np.minimum(a, b), np.maximum(a, b)
        keys = np.unique(a[a != b] * len(labels) + b[a != b])
        a, b = np.divmod(keys, len(labels))
        np.minimum.at(labels, b, a)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, shard_rows: int = 8192) -> DataFrame:
    """Count each vector's near duplicates of the same label, and group vectors that such links connect.

    ``vectors`` has ``vec_id`` (unique), ``embedding`` and ``label``; other columns are ignored. A link is a cosine of
    at least ``threshold`` in double precision. Returns one row per vector: ``vec_id``, ``n_links``, ``component_id``
    (the smallest ``vec_id`` reachable by links, itself included) and ``kept``, true for that one. Vectors without a
    label, null or zero ones and those with null or non-finite components have no links, nor have vectors of different
    length. Equal vectors are searched once, with a count. Links that are returned are exact; a few may be missed, see
    :func:`links_found`.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.transform("embedding", lambda x: x.cast("double") + 0.0)
                          .alias("vector"))
    live = F.col("label").isNotNull() & usable("vector") & F.exists("vector", lambda x: x != 0)
    live = stored(rows.where(live).withColumn("length", F.size("vector")), "vectors")
    keys = ["label", "length"]
    single = stored(live.groupBy(*keys, "vector").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")),
                    "different")
    blocks = stored(blocked(single, keys, shard_rows), "shards")
    asked = blocks.select(*keys, F.col("block").alias("turn"), F.col("rows").alias("asked"))
    meeting = blocks.withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    parts = max(1, int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    pairs = meeting.join(asked, [*keys, "turn"]).repartition(parts, *keys, "block", "turn")

    def unit(matrix: np.ndarray) -> np.ndarray:
        matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
        return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, queries in zip(batch.column(0), batch.column(1)):
                ids, copies, matrix = unpacked(shard)
                own, _, wanted = unpacked(queries)
                units, wanted = unit(matrix), unit(wanted)
                nodes, place = np.unique(np.concatenate([own, ids]), return_inverse=True)
                labels, count = np.arange(len(nodes)), np.zeros(len(own), dtype=np.int64)
                for a, b in links_found(SmallWorld(units), units, wanted, threshold):
                    a, b = a[own[a] != ids[b]], b[own[a] != ids[b]]
                    count += np.bincount(a, weights=copies[b], minlength=len(own)).astype(np.int64)
                    merged(labels, place[a], place[len(own) + b])
                tally = np.zeros(len(nodes), dtype=np.int64)
                tally[place[:len(own)]] = count
                told = (tally > 0) | (labels != np.arange(len(nodes)))
                yield pa.RecordBatch.from_arrays([pa.array(nodes[told]), pa.array(nodes[labels[told]]),
                                                  pa.array(tally[told])], names=["a", "b", "links"])

    found = stored(with_package(pairs.select("rows", "asked")).mapInArrow(search, "a long, b long, links long"), "links")
    groups = components(found.select("a", "b")).withColumnRenamed("node", "id")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    told = (single.join(links, "id", "left").join(groups, "id", "left")
            .select(*keys, "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id")))
    told = live.join(told, [*keys, "vector"]).select(F.col("vec_id").alias("id"), "n_links", "component_id")
    return (rows.select("vec_id").join(told, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
