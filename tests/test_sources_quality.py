"""Table profile, approximate distinct counts, payload statuses and the rerunnable NAV upsert."""

from __future__ import annotations

import tempfile

import duckdb
from pyspark.sql import functions as F

from fundspark.plans import cleaning, navfeed, quality, queries, reports
from fundspark.sources.payloads import payload_status
from fundspark.sources.tables import Tables
from tests.conftest import TABLES, data_dir


def test_raw_profile_matches_duckdb_counts(spark):
    folder = data_dir("odd")
    got = {(r.table_name, r.column_name): (r.row_count, r.null_count, r.ordinal)
           for r in queries.raw_table_profile(spark, folder).collect()}
    con = duckdb.connect()
    for t in TABLES:
        cols = [c[0] for c in con.execute(f"DESCRIBE SELECT * FROM '{folder}/{t}.parquet'").fetchall()]
        n = con.execute(f"SELECT count(*) FROM '{folder}/{t}.parquet'").fetchone()[0]
        for i, c in enumerate(cols):
            nulls = con.execute(f'SELECT count(*) - count("{c}") FROM \'{folder}/{t}.parquet\'').fetchone()[0]
            assert got[(t, c)] == (n, nulls, i + 1)


def test_unreadable_table_is_skipped(spark):
    folder = tempfile.mkdtemp(prefix="fundspark-missing-")
    from fundspark.plans import quality

    t = Tables(spark, data_dir("sf0.001"))
    t.market_holidays.write.parquet(f"{folder}/market_holidays.parquet")
    got = quality.raw_table_profile(spark, folder)
    assert {r.table_name for r in got.collect()} == {"market_holidays"}
    assert "fund_master" in got.skipped


def test_approx_distinct_within_bounds(spark):
    txn = cleaning.clean_transactions(Tables(spark, data_dir("sf0.01")).investor_transactions)
    approx = {r.city: r.approx_investors for r in reports.approx_distinct_investors_by_city(txn).collect()}
    exact = {r.city: r.unique_investors for r in reports.distinct_investors_by_city(txn).collect()}
    assert approx.keys() == exact.keys()
    for city, n in exact.items():
        if n < 100:
            assert approx[city] == n
        else:
            assert abs(approx[city] - n) <= 0.05 * n


def test_payload_statuses(spark):
    statuses = {r.status for r in payload_status(Tables(spark, data_dir("odd")).nav_payloads).collect()}
    assert statuses == {"ok", "empty", "malformed", "NULL"}


def test_nav_upsert_is_rerunnable(spark):
    t = Tables(spark, data_dir("sf0.01"))
    table = tempfile.mkdtemp(prefix="fundspark-nav-") + "/nav"
    first = navfeed.upsert_nav_table(spark, t.nav_history, t.nav_payloads, table, full=True)
    n1 = first.count()
    again = navfeed.upsert_nav_table(spark, t.nav_history, t.nav_payloads, table)
    assert again.count() == n1
    assert again.groupBy("amfi_code", "date").count().where("count > 1").count() == 0
    expected = navfeed.nav_history_upsert(t.nav_history, t.nav_payloads)
    assert again.select(expected.columns).exceptAll(expected).count() == 0
    assert again.where(F.col("source") == "payload").count() > 0


def test_missing_cells_count_nan_and_add_up(spark):
    prices = spark.createDataFrame([(1, 10.0), (None, float("nan")), (3, None)], "amfi_code long, nav double")
    names = spark.createDataFrame([], "name string")
    got = {(r.table_name, r.column_name): r.missing
           for r in quality.missing_cells({"prices": prices, "names": names}).collect()}
    assert got == {("prices", "amfi_code"): 1, ("prices", "nav"): 2, ("prices", "_total"): 3,
                   ("names", "name"): 0, ("names", "_total"): 0}
