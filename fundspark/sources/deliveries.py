"""Loading a folder of delivered CSV files into the typed tables that every other job reads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.schemas import INPUT_TABLES
from fundspark.session import work_dir
from fundspark.sources.tables import table_key, table_path

REPORT = "delivery string, table_name string, n_rows long, columns array<string>, error string"


def top_level_deliveries(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``.csv`` files and folders directly in ``folder``, on any file system; none if it is missing."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return []
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return [f"{folder.rstrip('/')}/{name}" for name in sorted(names) if name.lower().endswith(".csv")]


def read_delivery(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One delivery as table ``name``: text unchanged, empty fields NULL, columns matched by their header.

    Fields may hold doubled quotes, commas, backslashes and line breaks, so a file is read by one task; large deliveries
    come as folders of part files. A table without a declared schema stays text. A value that does not fit its declared
    type is an error.
    """
    text = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("mode", "FAILFAST").csv(path))
    if name not in INPUT_TABLES:
        return text
    return text.select(*[F.col(f.name).cast(f.dataType) for f in INPUT_TABLES[name].fields])


def load_deliveries(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """Write the deliveries of ``folder`` as Parquet tables under ``out_dir`` and report on each delivery.

    A delivery is a ``.csv`` file or a folder of part files; its table is its name without extension, numeric prefix and
    trailing `` (1)``. Deliveries of one table add up. A table is replaced only after all deliveries have been read. The
    report has the rows and columns of each delivery, or the ``error`` for which it was skipped. A missing folder gives
    an empty report.
    """
    report, tables = [], {}
    for path in top_level_deliveries(spark, folder):
        name, stage = table_key(path), f"{work_dir(spark, 'delivery')}/rows"
        try:
            read_delivery(spark, path, name).write.parquet(stage)
            rows = spark.read.parquet(stage)
            report.append((path, name, rows.count(), rows.columns, None))
        except Exception as exc:
            report.append((path, name, None, None, str(exc).splitlines()[0]))
            continue
        tables.setdefault(name, []).append(rows)
    for name, parts in tables.items():
        whole = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
        whole.write.mode("overwrite").parquet(table_path(out_dir, name))
    return spark.createDataFrame(report, REPORT)
