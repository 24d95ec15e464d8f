"""Reading the input tables with their declared schemas."""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.schemas import INPUT_TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table, read as Parquet with its declared schema so no file footer decides the types."""
    schema = INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the input tables of one folder: ``Tables(spark, folder).nav_history``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A comma-separated file with a header; an empty field is missing. Without a schema every column is text."""
    reader = spark.read.option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", False).csv(path)


_PREFIX = re.compile(r"^\d+_")
_COPY_SUFFIX = re.compile(r" \(\d+\)$")


def table_key(file_name: str) -> str:
    """Table name of a delivered file: no extension, no numeric ``01_`` prefix, no trailing `` (1)``."""
    stem = file_name.rsplit("/", 1)[-1]
    stem = stem.rsplit(".", 1)[0] if "." in stem else stem
    return _COPY_SUFFIX.sub("", _PREFIX.sub("", stem))


def list_files(spark: SparkSession, folder: str, glob: str) -> list[str]:
    """Paths of the files directly in ``folder`` matching ``glob``, listed by Spark (works on any file system)."""
    try:
        listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
                   .option("recursiveFileLookup", False).load(folder).select("path"))
        return sorted(r.path for r in listing.collect())
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return []  # a missing folder lists nothing


def load_folder(spark: SparkSession, folder: str, glob: str = "*.csv", schemas: dict | None = None) -> dict:
    """One DataFrame per table delivered as CSV files in a folder (not recursive), keyed by its name.

    Files that reduce to the same table name add up; a column that only some of them have is NULL for the others.

    A file that cannot be read is reported in the returned ``errors`` entry and skipped; a missing folder gives an
    empty result.
    """
    tables, errors = {}, {}
    for path in list_files(spark, folder, glob):
        key = table_key(path)
        try:
            df = read_csv(spark, path, (schemas or {}).get(key))
            df.schema  # resolve now so an unreadable file is caught here
            tables[key] = tables[key].unionByName(df, allowMissingColumns=True) if key in tables else df
        except Exception as exc:
            errors[path] = str(exc).splitlines()[0]
    if errors:
        tables["errors"] = errors
    return tables
