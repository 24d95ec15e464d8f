"""Vectors packed into blocks, the unit that search tasks work on."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    return F.coalesce(F.forall(vector, finite), F.lit(False)) & (F.size(vector) > 0)


def block_number(groups: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``groups`` with ``blocks``, the number of blocks of about ``rows`` rows for each value of ``keys``."""
    return groups.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / rows).cast("int").alias("blocks"))


def blocked(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Deal the rows of each key out to blocks of about ``size`` rows, by a hash of ``id``.

    ``rows`` has ``keys``, ``id``, ``copies`` and ``vector``. Returns ``keys``, ``block``, ``blocks`` and ``rows``, the
    block's rows as one array.
    """
    dealt = rows.join(block_number(rows, keys, size), keys).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    return dealt.groupBy(*keys, "block", "blocks").agg(F.collect_list(F.struct("id", "copies", "vector")).alias("rows"))


def unpacked(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, copies and the matrix of vectors of one block, ordered by id."""
    values = rows.values
    ids = values.field("id").to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    matrix = values.field("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
    return ids[order], values.field("copies").to_numpy(zero_copy_only=False)[order], matrix[order]
