"""Helpers shared by the corpus operators."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundspark.session import work_dir

PACKAGE = Path(__file__).resolve().parents[1]
_remembering: dict[str, Callable[[], None]] = {}
CLEAN_SHUFFLE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def with_package(df: DataFrame) -> DataFrame:
    """``df`` itself, once Spark has sent this package to the Python workers that will run functions of it."""
    sc = df.sparkSession.sparkContext
    if not any(f.endswith(f"/{PACKAGE.name}.zip") for f in sc.listFiles):
        archive = f"{tempfile.mkdtemp(prefix=PACKAGE.name)}/{PACKAGE.name}"
        sc.addPyFile(shutil.make_archive(archive, "zip", PACKAGE.parent, PACKAGE.name))
    return df


def remember_alone(owner: str, forget: Callable[[], None]) -> None:
    """Let only ``owner`` remember words in this Python worker, which serves one operator after another.

    ``forget`` frees its memory as soon as another operator calls this.
    """
    if owner not in _remembering:
        for free in _remembering.values():
            free()
        _remembering.clear()
        _remembering[owner] = forget


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs only the tasks that read the files, and every later step sees the
    same rows. The files stay with the checkpoint folder, which the cluster clears when the application is done.
    Shuffle files of the write are removed as soon as it ends, so a long job needs disk for its largest step only.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark, name)}/rows"
    before = spark.conf.get(CLEAN_SHUFFLE)
    spark.conf.set(CLEAN_SHUFFLE, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLE, before)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: list[str], order: list[str], name: str, cells: int = 1024) -> DataFrame:
    """Number the rows of each group 0, 1, 2, … without gaps in column ``name``.

    Rows of a group are spread over ``cells`` by a hash of ``order``; each cell numbers its own rows and starts where
    the cells before it end. So a group that holds most rows is still many small sorts. Rows equal in ``order`` get
    different numbers in any order. ``df`` is read twice and must give the same rows both times.
    """
    rows = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)))
    earlier = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(*group, "_cell").agg(F.count(F.lit(1)).alias("_n"))
              .select(*group, "_cell", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(*group, "_cell").orderBy(*order)
    return (rows.withColumn("_local", F.row_number().over(inside) - 1)
            .join(starts, [*group, "_cell"])
            .withColumn(name, F.col("_start") + F.col("_local"))
            .drop("_cell", "_local", "_start"))
