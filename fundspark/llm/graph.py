"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """The component of every node with an edge: ``node`` and ``component``, the smallest node of the component.

    ``edges`` has long columns ``a`` and ``b``. Each round, every node joins the smallest node among itself and its
    neighbours, and edges inside a merged node vanish. Odd rounds order nodes by a fresh hash instead of by value,
    which keeps the number of rounds logarithmic for long chains; even ones finish stars at once. No round gathers a
    node's neighbours: minima are combined before the shuffle.
    """
    left = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                  .distinct(), "edges")
    joined: list[DataFrame] = []
    while not left.isEmpty():
        turn = len(joined)
        rank = (lambda c: F.xxhash64(c, F.lit(turn))) if turn % 2 else (lambda c: F.lit(0).cast("long"))
        both = left.union(left.select("b", "a"))
        best = both.groupBy("a").agg(F.min(F.struct(rank("b").alias("rank"), F.col("b").alias("node"))).alias("best"))
        own = F.struct(rank("a").alias("rank"), F.col("a").alias("node"))
        parents = stored(best.select(F.col("a").alias("node"), F.least(own, "best")["node"].alias("parent")),
                         "parents")
        joined.append(parents)
        ends = left
        for side in ("a", "b"):
            ends = (ends.join(parents.withColumnRenamed("node", side), side).drop(side)
                    .withColumnRenamed("parent", f"new_{side}"))
        left = stored(ends.where("new_a <> new_b").select(F.least("new_a", "new_b").alias("a"),
                                                          F.greatest("new_a", "new_b").alias("b")).distinct(), "edges")
    if not joined:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = joined.pop()
    while joined:
        lower = joined.pop()
        upper = roots.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        roots = lower.join(upper, "parent", "left").select("node", F.coalesce("root", "parent").alias("parent"))
    smallest = roots.groupBy("parent").agg(F.min(F.least("node", "parent")).alias("component"))
    return roots.join(smallest, "parent").select("node", "component")
