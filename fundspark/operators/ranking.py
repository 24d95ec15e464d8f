"""Global ranks, percentile scores, dense ids and per-group top-k.

A rank over all rows is a running count in one global order. A window without ``partitionBy`` would put every row
in one task, so these operators never use one on row-level data. Instead they

1. reduce the column to its distinct values with multiplicities (a partial-aggregated shuffle),
2. range-partition those values (Spark samples the bounds, so partitions are balanced even when values cluster),
3. count each partition and turn the counts into offsets (one small row per partition), and
4. add a running count inside each partition.

Ties collapse in step 1, so a value held by a third of all rows costs one row, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundspark.llm.common import stored


def _order_columns(order: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def _stable(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder, as a compressed table, so that its partition ids are fixed."""
    return stored(df, "ranked")


def _fixed_values(df: DataFrame, value: str) -> DataFrame:
    """``df`` itself when ``value`` is exact; materialised when it is floating point.

    A floating aggregate can differ in its last bits between two evaluations (partial sums combine in arrival
    order), and ranks are joined back on the value, so both sides must see one evaluation.
    """
    if df.schema[value].dataType.typeName() in ("double", "float"):
        return _stable(df)
    return df


def with_row_ids(df: DataFrame, order: list[str | Column], id_col: str, partitions: int | None = None) -> DataFrame:
    """Number the rows 1..n in ``order`` (ascending, NULLs first for names) without a single-partition step.

    Rows are range-partitioned on the full order, sorted inside each partition and numbered there by
    ``monotonically_increasing_id`` (its low bits count rows in partition order); a tiny table of per-partition
    counts gives each partition its offset. Rows still tied in ``order`` receive consecutive ids in arbitrary order.
    """
    cols = _order_columns(order)
    n = partitions or max(df.sparkSession.sparkContext.defaultParallelism,
                          int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_local", F.monotonically_increasing_id()))
    ordered = _stable(ordered)
    ordered = ordered.withColumn("_local", F.col("_local") - F.shiftleft(F.col("_pid").cast("bigint"), 33))
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_pid", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).alias("_offset"))
    return (ordered.join(F.broadcast(offsets), "_pid")
            .withColumn(id_col, F.col("_offset") + F.col("_local") + 1)
            .drop("_pid", "_local", "_offset"))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str], prefix: str):
    """Join condition ``left.c <=> right.<prefix>c`` for each column (the right side carries renamed copies)."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[prefix + c])
        cond = term if cond is None else cond & term
    return cond


def _prefixed(df: DataFrame, cols: list[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) if c in cols else F.col(c) for c in df.columns])


def cumulative(df: DataFrame, value: str, ascending: bool = True, group: tuple[str, ...] = (),
               weight: str | None = None) -> DataFrame:
    """Distinct non-NULL ``(group…, value)`` with running counts in ``value`` order within each group.

    Columns: ``_ties`` (rows holding the value), ``_before`` (rows strictly before it), ``_n`` (non-NULL rows of
    the group) and, with ``weight``, ``_wsum`` (weight at the value) and ``_wbefore`` (weight strictly before).
    Groups compare NULL-safely, so a NULL group is one group. Range partitioning splits a hot group over several
    tasks; per-partition subtotals become offsets.
    """
    group = list(group)
    v = F.col(value)
    aggs = [F.count(F.lit(1)).alias("_ties")]
    if weight:
        aggs.append(F.sum(weight).alias("_wsum"))
    vals = df.where(v.isNotNull()).groupBy(*group, value).agg(*aggs)
    key = v.asc() if ascending else v.desc()
    n = max(df.sparkSession.sparkContext.defaultParallelism,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ordered = (vals.repartitionByRange(n, *[F.col(g).asc_nulls_first() for g in group], key)
               .withColumn("_pid", F.spark_partition_id()))
    ordered = _stable(ordered)
    sums = [F.sum("_ties").alias("_rows")] + ([F.sum("_wsum").alias("_wrows")] if weight else [])
    per_part = ordered.groupBy("_pid", *group).agg(*sums)
    earlier = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offset_cols = [F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
                   F.sum("_rows").over(whole).alias("_n")]
    if weight:
        offset_cols.append(F.coalesce(F.sum("_wrows").over(earlier), F.lit(0)).alias("_woffset"))
    offsets = _prefixed(per_part.select("_pid", *group, *offset_cols), ["_pid", *group], "_o")
    within = Window.partitionBy("_pid", *group).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    local = ordered.withColumn("_prior", F.coalesce(F.sum("_ties").over(within), F.lit(0)))
    if weight:
        local = local.withColumn("_wprior", F.coalesce(F.sum("_wsum").over(within), F.lit(0)))
    right = F.broadcast(offsets) if not group else offsets
    joined = local.join(right, _null_safe_on(local, offsets, ["_pid", *group], "_o"))
    out = [local[c] for c in group] + [local[value], (F.col("_offset") + F.col("_prior")).alias("_before"),
                                       local["_ties"], F.col("_n")]
    if weight:
        out += [local["_wsum"], (F.col("_woffset") + F.col("_wprior")).alias("_wbefore")]
    return joined.select(*out)


def value_ranks(df: DataFrame, value: str, ascending: bool = True) -> DataFrame:
    """Distinct non-NULL values with ``_before``, ``_ties`` and ``_n`` over the whole table (see
    :func:`cumulative`)."""
    return cumulative(df, value, ascending)


def with_group_rank(df: DataFrame, group: list[str], value: str, rank_col: str, ascending: bool = False) -> DataFrame:
    """Add a min-tie rank within each group: 1 + rows of the same group with a better value. NULL value → NULL."""
    df = _fixed_values(df, value)
    ranks = _prefixed(cumulative(df, value, ascending, tuple(group)), [*group, value], "_r")
    joined = df.join(ranks, _null_safe_on(df, ranks, [*group, value], "_r"), "left")
    return joined.select(*[df[c] for c in df.columns], (ranks["_before"] + 1).cast("int").alias(rank_col))


def with_rank(df: DataFrame, value: str, rank_col: str, ascending: bool = False) -> DataFrame:
    """Add a min-tie rank: 1 + number of rows with a better value (larger when descending). NULL stays NULL."""
    df = _fixed_values(df, value)
    ranks = value_ranks(df, value, ascending)
    return (df.join(ranks, value, "left")
            .withColumn(rank_col, (F.col("_before") + 1).cast("int"))
            .drop("_before", "_ties", "_n"))


def with_percentile_score(df: DataFrame, value: str, score_col: str, ascending: bool = True) -> DataFrame:
    """Add ``100 × average rank ÷ non-NULL count``, rank 1 being the worst in the chosen direction.

    Ascending: the smallest value has rank 1 and the largest scores 100. Tied values share the mean of their ranks;
    NULL values score NULL.
    """
    df = _fixed_values(df, value)
    ranks = value_ranks(df, value, ascending)
    avg_rank = F.col("_before") + (F.col("_ties") + 1) / 2.0
    return (df.join(ranks, value, "left")
            .withColumn(score_col, (100.0 * avg_rank / F.col("_n")).cast("double"))
            .drop("_before", "_ties", "_n"))


def with_percentile_scores(df: DataFrame, key: list[str], scores: dict[str, tuple[str, bool]],
                           group: tuple[str, ...] = ()) -> DataFrame:
    """Several :func:`with_percentile_score` columns in one pass: ``scores[value] = (score column, ascending)``.

    The values are stacked under their names and ranked together within name and ``group``, whose columns belong to the
    ``key`` that identifies a row. Floating-point values must be stored, so that both reads see the same ones.
    """
    stacked = F.explode(F.array(*[
        F.struct(F.lit(value).alias("_name"), (F.col(value) if up else -F.col(value)).cast("double").alias("_value"))
        for value, (_, up) in scores.items()]))
    long = df.select(*key, stacked.alias("_s")).select(*key, "_s.*").where(F.col("_value").isNotNull())
    within = ["_name", *group]
    ranks = _prefixed(cumulative(long, "_value", True, tuple(within)), [*within, "_value"], "_r")
    score = 100.0 * (F.col("_before") + (F.col("_ties") + 1) / 2.0) / F.col("_n")
    wide = (long.join(ranks, _null_safe_on(long, ranks, [*within, "_value"], "_r")).groupBy(*key)
            .agg(*[F.max(F.when(F.col("_name") == value, score)).alias(name) for value, (name, _) in scores.items()]))
    return df.join(wide, key, "left")


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, position_col: str) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k.

    Spark plans this as a ``WindowGroupLimit`` below the shuffle, so each task forwards at most ``k`` rows per group
    and a hot group cannot flood one task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(w)).where(F.col(position_col) <= k)
