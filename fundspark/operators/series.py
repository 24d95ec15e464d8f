"""Daily price series kept in long form: ``(key, date, value)``, windowed per key.

Every series operator partitions by the series key once. The de-duplicating aggregate, the ``lag`` and running
windows and the per-series aggregates then reuse that hash partitioning, so a whole chain costs one shuffle. A key's
rows are bounded by the trading calendar, so no key can grow into a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions import valid_positive


def valid_series(df: DataFrame, key: str, date: str, value: str) -> DataFrame:
    """Rows with a non-NULL value above zero; exact repeats count once and a key-date with several values keeps the
    largest. Output ``(key, date, value)``, hash-partitioned by ``key``."""
    return (df.where(valid_positive(value)).select(key, date, value)
            .repartition(key)
            .groupBy(key, date).agg(F.max(value).alias(value)))


def valid_nav(nav_history: DataFrame) -> DataFrame:
    """Valid NAV rows ``(amfi_code, date, nav)``."""
    return valid_series(nav_history, "amfi_code", "date", "nav")


def valid_index(index_levels: DataFrame) -> DataFrame:
    """Valid index closes ``(index_name, date, close_value)``."""
    return valid_series(index_levels, "index_name", "date", "close_value")


def series_window(key: str, date: str = "date") -> Window:
    return Window.partitionBy(key).orderBy(date)


def with_returns(valid: DataFrame, key: str, value: str, date: str = "date", out: str = "daily_return") -> DataFrame:
    """Add the simple return against the key's previous observation (NULL on its first date)."""
    prev = F.lag(value).over(series_window(key, date))
    return valid.withColumn(out, F.try_divide(F.col(value), prev) - F.lit(1.0))


def daily_returns(valid: DataFrame, key: str, value: str, date: str = "date", out: str = "daily_return") -> DataFrame:
    """One row per key and date but the key's first: ``(key, date, out)``."""
    return (with_returns(valid, key, value, date, out).where(F.col(out).isNotNull())
            .select(key, date, out))


def fund_returns(nav_history: DataFrame) -> DataFrame:
    return daily_returns(valid_nav(nav_history), "amfi_code", "nav")


def index_returns(index_levels: DataFrame) -> DataFrame:
    return daily_returns(valid_index(index_levels), "index_name", "close_value")


def with_drawdown(valid: DataFrame, key: str, value: str, date: str = "date") -> DataFrame:
    """Add ``drawdown`` (value ÷ running maximum − 1) and ``peak_date`` (earliest date holding that maximum)."""
    w = series_window(key, date)
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prev_high = F.max(value).over(before)
    new_high = prev_high.isNull() | (F.col(value) > prev_high)
    return (valid.withColumn("_high", F.max(value).over(so_far))
            .withColumn("_new_high_date", F.when(new_high, F.col(date)))
            .withColumn("peak_date", F.max("_new_high_date").over(so_far))
            .withColumn("drawdown", F.col(value) / F.col("_high") - F.lit(1.0))
            .drop("_high", "_new_high_date"))


def panel_dates(valid: DataFrame, date: str = "date") -> DataFrame:
    return valid.select(date).distinct()


def trailing_window(valid: DataFrame, years: tuple[int, ...] = (1, 3, 5), date: str = "date") -> DataFrame:
    """One row per horizon: ``years, end_date, target_start, start_date``.

    ``end_date`` is the panel's latest date; ``target_start`` is that minus N calendar years (29 February becomes
    28 February); ``start_date`` is the first panel date on or after it, NULL when the target precedes the panel.
    """
    dates = panel_dates(valid, date)
    end = F.max(date)
    first = F.min(date)
    bounds = dates.agg(end.alias("end_date"), first.alias("first_date"))
    rows = []
    for y in years:
        target = F.add_months(F.col("end_date"), -12 * y)
        rows.append(F.struct(F.lit(y).alias("years"), F.col("end_date"), target.alias("target_start"),
                             F.col("first_date")))
    horizons = bounds.select(F.explode(F.array(*rows)).alias("h")).select("h.*")
    candidates = (dates.join(F.broadcast(horizons), F.col(date) >= F.col("target_start"))
                  .groupBy("years").agg(F.min(date).alias("_start")))
    return (horizons.join(candidates, "years", "left")
            .select("years", "end_date", "target_start",
                    F.when(F.col("target_start") >= F.col("first_date"), F.col("_start")).alias("start_date")))


def window_bounds(window: DataFrame, years: int) -> DataFrame:
    """The single row of ``trailing_window`` for one horizon: ``start_date, end_date``."""
    return window.where(F.col("years") == years).select("start_date", "end_date")


def in_window(df: DataFrame, bounds: DataFrame, date: str = "date") -> DataFrame:
    """Rows of ``df`` dated within the one-row ``bounds`` (inclusive); the one-row side is broadcast."""
    return (df.join(F.broadcast(bounds), F.col(date).between(F.col("start_date"), F.col("end_date")))
            .drop("start_date", "end_date"))
