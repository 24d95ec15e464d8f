"""Merging fetched NAV records into the stored NAV history, and auditing revisions between fetches."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.operators.series import valid_nav
from fundspark.session import ensure_checkpoint_dir
from fundspark.sources.payloads import usable_records

FILES_PER_MONTH = 8


def latest_records(payloads: DataFrame) -> DataFrame:
    """One record per fund and date: the latest fetch wins; on equal fetch time the larger NAV.

    ``amfi_code, date, nav, fetched_at``.
    """
    recs = usable_records(payloads)
    best = recs.groupBy(F.col("scheme_code").alias("amfi_code"), F.col("nav_date").alias("date")).agg(
        F.max(F.struct("fetched_at", "nav")).alias("_w"))
    return best.select("amfi_code", "date", F.col("_w.nav").alias("nav"), F.col("_w.fetched_at").alias("fetched_at"))


def nav_history_upsert(nav_history: DataFrame, payloads: DataFrame) -> DataFrame:
    """The NAV history with fetched records merged in: ``amfi_code, date, nav, source, fetched_at``.

    A fetched record replaces the history's value for its fund and date; ``source`` tells which side won.
    """
    history = valid_nav(nav_history).select("amfi_code", "date", F.col("nav").alias("_hnav"))
    fetched = latest_records(payloads).select("amfi_code", "date", F.col("nav").alias("_pnav"), "fetched_at")
    merged = history.join(fetched, ["amfi_code", "date"], "full_outer")
    from_payload = F.col("_pnav").isNotNull()
    return merged.select("amfi_code", "date", F.coalesce("_pnav", "_hnav").alias("nav"),
                         F.when(from_payload, F.lit("payload")).otherwise(F.lit("history")).alias("source"),
                         F.when(from_payload, F.col("fetched_at")).alias("fetched_at"))


def write_nav_table(merged: DataFrame, table_path: str) -> str:
    """Store the merged NAV table partitioned by month, overwriting only the months present in ``merged``.

    Dynamic partition overwrite stages every file and swaps each month in at commit, so re-running after a stop
    leaves neither partial nor doubled rows. A month's funds are spread over several tasks.
    """
    (merged.withColumn("year_month", F.date_format("date", "yyyy-MM"))
     .repartition("year_month", F.pmod(F.xxhash64("amfi_code"), F.lit(FILES_PER_MONTH)))
     .sortWithinPartitions("year_month", "amfi_code", "date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("year_month")
     .parquet(table_path))
    return table_path


def stored_nav_table(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The stored NAV table, or None before the first load."""
    try:
        return spark.read.parquet(table_path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def upsert_nav_table(spark: SparkSession, nav_history: DataFrame, payloads: DataFrame, table_path: str,
                     full: bool = False) -> DataFrame:
    """Upsert fetched records into the stored NAV table and return it.

    The first run stores the whole merged history. Later runs rewrite only months that the payloads touch (``full``:
    all months). What is stored stays: of the stored and the new record of a fund and date, the one fetched last wins,
    on equal fetch time the larger price. So days fetched by earlier runs are kept, and a rerun changes nothing.
    """
    merged = nav_history_upsert(nav_history, payloads)
    stored = stored_nav_table(spark, table_path)
    if stored is not None:
        columns = merged.columns
        if not full:
            months = latest_records(payloads).select(F.date_format("date", "yyyy-MM").alias("year_month")).distinct()
            stored = stored.join(months, "year_month", "left_semi")
            merged = merged.withColumn("year_month", F.date_format("date", "yyyy-MM")).join(months, "year_month",
                                                                                           "left_semi")
        best = F.max(F.struct("fetched_at", "nav", "source")).alias("_w")
        merged = (merged.select(*columns).unionByName(stored.select(*columns)).groupBy("amfi_code", "date").agg(best)
                  .select("amfi_code", "date", "_w.nav", "_w.source", "_w.fetched_at"))
        ensure_checkpoint_dir(spark)
        merged = merged.checkpoint()  # the months it reads are about to be replaced
    write_nav_table(merged, table_path)
    return spark.read.parquet(table_path).drop("year_month")


def nav_revision_audit(payloads: DataFrame, nav_history: DataFrame) -> DataFrame:
    """Fund-dates whose fetched records disagree: distinct values, their range, first and last fetch time, and the
    vendor history's valid NAV for that date."""
    recs = usable_records(payloads)
    per_key = recs.groupBy(F.col("scheme_code").alias("amfi_code"), F.col("nav_date").alias("date")).agg(
        F.count_distinct("nav").alias("n_values"), F.min("nav").alias("min_nav"), F.max("nav").alias("max_nav"),
        F.min("fetched_at").alias("first_fetched_at"), F.max("fetched_at").alias("last_fetched_at"))
    revised = per_key.where(F.col("n_values") >= 2)
    history = valid_nav(nav_history).select("amfi_code", "date", F.col("nav").alias("history_nav"))
    return revised.join(history, ["amfi_code", "date"], "left")


# Reference SQL (DuckDB) over views ``nav_payloads`` and ``nav_history`` of the raw tables.
NAV_PAYLOAD_FLATTEN_SQL = r"""
WITH p AS (SELECT * FROM nav_payloads WHERE payload IS NOT NULL AND json_valid(payload)),
r AS (SELECT scheme_name, scheme_code, fetched_at,
             unnest(from_json(json_extract(payload, '$.data'), '[{"date": "VARCHAR", "nav": "VARCHAR"}]')) AS r
      FROM p)
SELECT scheme_name, scheme_code, fetched_at, CAST(try_strptime(trim(r.date), '%d-%m-%Y') AS DATE) AS nav_date,
  CASE WHEN regexp_full_match(trim(r.nav), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(r.nav) AS DOUBLE) END AS nav
FROM r
"""
_USABLE_RECORDS_SQL = f"SELECT * FROM ({NAV_PAYLOAD_FLATTEN_SQL}) WHERE nav_date IS NOT NULL AND nav > 0"
NAV_HISTORY_UPSERT_SQL = f"""
WITH h AS (SELECT amfi_code, date, max(nav) AS nav FROM nav_history WHERE nav > 0 AND NOT isnan(nav) GROUP BY 1, 2),
p AS (SELECT scheme_code AS amfi_code, nav_date AS date, arg_max(nav, (fetched_at, nav)) AS nav,
             max(fetched_at) AS fetched_at FROM ({_USABLE_RECORDS_SQL}) GROUP BY 1, 2)
SELECT coalesce(p.amfi_code, h.amfi_code) AS amfi_code, coalesce(p.date, h.date) AS date,
  coalesce(p.nav, h.nav) AS nav, CASE WHEN p.nav IS NOT NULL THEN 'payload' ELSE 'history' END AS source,
  p.fetched_at
FROM h FULL OUTER JOIN p ON h.amfi_code = p.amfi_code AND h.date = p.date
"""
NAV_REVISION_AUDIT_SQL = f"""
WITH r AS (SELECT scheme_code AS amfi_code, nav_date AS date, count(DISTINCT nav) AS n_values, min(nav) AS min_nav,
                  max(nav) AS max_nav, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
           FROM ({_USABLE_RECORDS_SQL}) GROUP BY 1, 2 HAVING count(DISTINCT nav) >= 2),
h AS (SELECT amfi_code, date, max(nav) AS history_nav FROM nav_history WHERE nav > 0 AND NOT isnan(nav) GROUP BY 1, 2)
SELECT r.*, h.history_nav FROM r LEFT JOIN h USING (amfi_code, date)
"""
