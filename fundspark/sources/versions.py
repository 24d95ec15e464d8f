"""Stored tables that grow delivery by delivery: several tables change together or not at all.

A delivery writes new files beside the old ones and then a list of the files that now make up every table. Readers follow
the newest complete list, so a job that stops half-way leaves the tables as they were, and running it again repeats it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

FILES = "table_name string, period string, path string, loaded long, held long"


class StoredTables:
    """The tables under ``folder`` as the newest complete list has them; one job at a time may change them.

    Each row belongs to a period, the unit in which stored rows are read and replaced. Rows with a ``rule`` are held back.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/versions/*/_SUCCESS")
        found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
        versions = sorted(f.getPath().getParent().getName() for f in found)
        self.version = int(versions[-1].split("-")[0]) if versions else 0
        self.files = spark.read.schema(FILES).parquet(f"{self.folder}/versions/{versions[-1]}").collect() if versions else []
        self.written = False
        self.own = f"{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"

    def read(self, name: str, schema: StructType, periods: set[str] | None = None) -> DataFrame:
        """The rows of table ``name``, or of some periods only; none before the first delivery."""
        paths = [f.path for f in self.files if f.table_name == name and (periods is None or f.period in periods)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def rows(self, name: str) -> tuple[int, int]:
        """How many rows the table holds: loaded and held back."""
        own = [f for f in self.files if f.table_name == name]
        return sum(f.loaded for f in own), sum(f.held for f in own)

    def write(self, name: str, rows: DataFrame, replaced: set[str]) -> None:
        """Add ``rows``, which have ``period`` and ``rule``, to the table; ``replaced`` periods keep nothing else.

        Nothing is visible to other readers before :meth:`commit`.
        """
        path, self.written = f"{self.folder}/files/{self.own}/{name}", True
        rows.hint("rebalance", "period").write.partitionBy("period").parquet(path)
        self.files = [f for f in self.files if f.table_name != name or f.period not in replaced]
        if not rows.isEmpty():
            stored = self.spark.read.schema(rows.schema).parquet(path)
            counts = stored.groupBy("period").agg(F.count_if(F.col("rule").isNull()).alias("loaded"),
                                                  F.count_if(F.col("rule").isNotNull()).alias("held"))
            self.files += counts.select(F.lit(name).alias("table_name"), "period", F.concat(
                F.lit(f"{path}/period="), "period").alias("path"), "loaded", "held").collect()

    def commit(self) -> None:
        """Make the written rows the tables' content; without any, the tables stay at their version."""
        if self.written:
            (self.spark.createDataFrame([tuple(f) for f in self.files], FILES).coalesce(1)
             .write.parquet(f"{self.folder}/versions/{self.own}"))
