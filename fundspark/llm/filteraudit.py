"""What each quality filter removes, for every order in which the filters may run.

A document goes at the first filter of the order that it fails: the least position among its failed filters. Documents
that fail the same filters share that step in every order, so each part of the corpus is counted once by failed filters,
and a min-plus product of those masks with the filters' positions gives the removal steps of all orders together.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.llm.common import stored, with_package

AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def removal_steps(masks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Step (from 0) at which each order removes each mask; the number of filters if it removes none.

    ``masks`` (masks × filters) says which filters fail; ``positions`` (orders × filters) is each filter's place.
    """
    never = positions.shape[1]
    return np.where(masks[None, :, :], positions[:, None, :], never).min(axis=2, initial=never)


def audit_orders(counts: pd.DataFrame, filters: str) -> pd.DataFrame:
    """All orders' steps for one part. ``counts`` has ``mask`` (bit i: filter i fails), ``n``, ``good`` and ``toxic``."""
    size = len(filters)
    orders = np.array(list(permutations(range(size))))
    rows = np.arange(len(orders))[:, None]
    failed = (counts["mask"].to_numpy()[:, None] >> np.arange(size) & 1).astype(bool)
    steps = removal_steps(failed, np.argsort(orders, axis=1))
    weights = counts[["n", "good", "toxic"]].to_numpy()
    removed = np.zeros((len(orders), size + 1, 3), dtype=np.int64)
    np.add.at(removed, (rows, steps), weights[None, :, :])
    gone = removed[:, :size, 0]
    fails = weights[:, 0] @ failed
    own = np.zeros(size, dtype=np.int64)
    np.add.at(own, orders, gone)
    alone = weights[:, 0] @ (failed & (failed.sum(axis=1) == 1)[:, None])
    return pd.DataFrame({
        "filter_order": np.repeat(["".join(filters[i] for i in o) for o in orders], size),
        "step": np.tile(np.arange(1, size + 1), len(orders)),
        "kept": (weights[:, 0].sum() - gone.cumsum(axis=1)).ravel(), "removed": gone.ravel(),
        "redundant": (fails[orders] - gone).ravel(), "unique_fails": alone[orders].ravel(),
        "good_lost": removed[:, :size, 1].ravel(), "toxic_lost": removed[:, :size, 2].ravel(),
        "shapley": own[orders].ravel()})


def judged_documents(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], part: str) -> DataFrame:
    """One small row per document: ``doc_id``, ``part``, the ``mask`` of failed ``filters``, its labels and a ``copy_key``.

    The filters' columns read ``text`` (null counts as empty) and its ``words``.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split("text", "[ \\t-\\r]+"), "")
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    judged = (docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text"))
              .withColumn("words", words)
              .select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("copy_key")))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("long")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    return judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Column], copies: str,
                  part: str = "lang") -> DataFrame:
    """One row per part, order of the filters and step, with what that step removes.

    ``filters`` maps one-letter names to conditions under which a document fails, over ``text`` and ``words``; the filter
    named ``copies`` comes last and fails documents whose text a smaller ``doc_id`` has too, in any part. ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``; documents without labels are neither good nor toxic. A null part is the empty
    string, a null ``doc_id`` the smallest. Rows that repeat a ``doc_id`` and its text count each, but not as copies of
    one another. An empty table gives no rows.

    Columns: ``kept`` after the step, ``removed`` by it, ``redundant`` (fails the step's filter but went earlier),
    ``unique_fails`` (fails that filter only), ``good_lost`` and ``toxic_lost`` among the removed, and ``shapley``, what
    the filter removes summed over all orders.
    """
    names, copied = "".join(filters) + copies, 1 << len(filters)
    rows = stored(judged_documents(docs, labels, filters, part), "judged")
    kinds = ["part", "mask", "good", "toxic"]
    once = (rows.groupBy("copy_key", "doc_id", *kinds).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("copy_key", "doc_id").agg(F.sort_array(F.collect_list(F.struct(*kinds, "n"))).alias("rows"))
            .groupBy("copy_key").agg(F.min(F.struct("doc_id", "rows")).alias("first"))
            .select(F.explode("first.rows").alias("r")).select("r.*"))
    firsts = once.groupBy(*kinds).agg(F.sum("n").alias("n"))
    later = rows.groupBy(*kinds).agg(F.count(F.lit(1)).alias("n")).unionByName(firsts.withColumn("n", -F.col("n")))
    counts = (later.withColumn("mask", F.col("mask") + copied).unionByName(firsts)
              .groupBy("part", "mask").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                           F.sum(F.col("n") * F.col("toxic")).alias("toxic")))

    def audit(key: tuple, own: pd.DataFrame) -> pd.DataFrame:
        found = audit_orders(own, names)
        found.insert(0, "part", key[0])
        return found

    return with_package(counts).groupBy("part").applyInPandas(audit, AUDIT)
