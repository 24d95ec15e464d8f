"""Exact top-k search by inner product with the threshold algorithm.

Each block of vectors keeps one sorted list per dimension. A query reads all lists from their best end and scores what
it meets. The entries just read bound the score of everything unread, so the query stops as soon as that bound is below
its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.llm.common import stored, with_package
from fundspark.llm.vectors import blocked, unpacked, usable


class SortedLists:
    """A block of integer vectors with the order of its rows in every dimension."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray) -> None:
        self.ids, self.matrix = ids, matrix
        self.order = np.argsort(matrix, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(matrix, self.order.T, axis=0).T.copy()

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than ``own``; equal scores go to smaller ids."""
        n = len(self.ids)
        rising, falling = np.flatnonzero(query < 0), np.flatnonzero(query > 0)
        weights = np.concatenate([query[rising], query[falling]])
        met = np.zeros(n, dtype=bool)
        rows, scores = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        read, depth = 0, min(n, 4 * k)
        while True:
            new = np.zeros(n, dtype=bool)
            new[self.order[rising, read:depth]] = True
            new[self.order[falling, n - depth:n - read]] = True
            if depth == n:
                new[:] = True
            fresh = np.flatnonzero(new & ~met & (self.ids != own))
            met |= new
            rows = np.concatenate([rows, fresh])
            scores = np.concatenate([scores, self.matrix[fresh] @ query])
            best = np.lexsort((self.ids[rows], -scores))[:k]
            rows, scores = rows[best], scores[best]
            if depth == n:
                break
            last = np.concatenate([self.sorted[rising, depth - 1], self.sorted[falling, n - depth]])
            if len(rows) == k and int(weights @ last) < scores[-1]:
                break
            read, depth = depth, min(n, 2 * depth)
        return self.ids[rows], scores


def top_inner_products(candidates: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 4096) -> DataFrame:
    """The ``k`` candidates with the highest inner product for every query, exactly.

    Both tables have ``id`` (unique) and ``vector``, an array of whole numbers as long; other columns are ignored. A
    query never meets the candidate with its own id, and vectors of different length never meet. Returns ``query_id``,
    ``rank`` from 1, ``id`` and ``score``; ties go to the smaller id, and there are fewer rows if there are fewer
    candidates. Null and empty vectors and null ids take no part. Sums must fit 64 bits.

    Queries and candidates meet block by block, and a block returns ``k`` rows per query.
    """
    def packed(rows: DataFrame) -> DataFrame:
        rows = rows.where(F.col("id").isNotNull() & usable("vector"))
        return blocked(rows.select(F.size("vector").alias("length"), "id", F.lit(1).alias("copies"), "vector"),
                       ["length"], block_rows)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, asked in zip(batch.column(0), batch.column(1)):
                ids, _, matrix = unpacked(rows)
                lists = SortedLists(ids, matrix)
                own, _, vectors = unpacked(asked)
                for query, vector in zip(own.tolist(), vectors):
                    found, scores = lists.search(query, vector, k)
                    yield pa.RecordBatch.from_arrays([pa.array([query] * len(found), pa.int64()), pa.array(found),
                                                      pa.array(scores)], names=["query_id", "id", "score"])

    asked = stored(packed(queries), "queries").select("length", F.col("block").alias("turn"),
                                                      F.col("blocks").alias("turns"), F.col("rows").alias("asked"))
    turns = asked.select("length", "turns").distinct()
    meeting = (packed(candidates).join(turns, "length")
               .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))).drop("turns"))
    parts = max(1, int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    pairs = meeting.join(asked, ["length", "turn"]).repartition(parts, "length", "turn", "block")
    hits = with_package(pairs.select("rows", "asked")).mapInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
