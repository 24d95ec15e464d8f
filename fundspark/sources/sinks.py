"""Report sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def rounded(df: DataFrame, scale: int = 4) -> DataFrame:
    """Double columns rounded half to even to ``scale`` places; other columns unchanged."""
    return df.select(*[F.bround(F.col(f.name), scale).alias(f.name) if isinstance(f.dataType, (DoubleType, FloatType))
                       else F.col(f.name) for f in df.schema.fields])


def write_report(df: DataFrame, path: str, scale: int | None = 4, order: list[str] | None = None) -> str:
    """A CSV report with a header and empty missing values, replacing an earlier copy; doubles rounded.

    Part files follow the sort order, so concatenating them in name order gives the ordered report.
    """
    out = rounded(df, scale) if scale is not None else df
    if order:
        out = out.orderBy(*order)
    out.write.mode("overwrite").option("header", True).option("emptyValue", "").csv(path)
    return path
