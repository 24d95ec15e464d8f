"""Jobs that keep what earlier runs stored, tables stored as folders, and new fund and SIP reports."""

from __future__ import annotations

import datetime as dt
import json
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from fundspark.plans import navfeed, performance, queries, reports, warehouse
from fundspark.schemas import NAV_HISTORY, NAV_PAYLOADS
from fundspark.plans.refresh import write_scorecard_reports
from fundspark.sources.payloads import nav_payload_flatten, payload_status
from fundspark.sources.tables import Tables, load_folder
from tests.conftest import data_dir


def fetch(spark, day: str, nav: str, hour: int = 20):
    """One invented payload of a single price."""
    at = dt.datetime.strptime(day, "%d-%m-%Y") + dt.timedelta(hours=hour)
    return spark.createDataFrame([("Fund", 1, at, json.dumps({"data": [{"date": day, "nav": nav}]}))], NAV_PAYLOADS)


def test_upsert_keeps_earlier_fetches(spark):
    history = spark.createDataFrame([(1, dt.date(2026, 6, 30), 10.0)], NAV_HISTORY)
    path = tempfile.mkdtemp(prefix="fundspark-upsert-") + "/nav"
    for payload in (fetch(spark, "01-07-2026", "11"), fetch(spark, "02-07-2026", "12"), fetch(spark, "02-07-2026", "12"),
                    fetch(spark, "01-07-2026", "99", hour=1)):
        table = navfeed.upsert_nav_table(spark, history, payload, path)
    assert sorted((r.date.day, r.nav) for r in table.collect()) == [(1, 11.0), (2, 12.0), (30, 10.0)]


def test_deliveries_of_one_table_add_up(spark):
    folder = tempfile.mkdtemp(prefix="fundspark-delivery-")
    for name, value in (("01_aum.csv", "1"), ("02_aum (1).csv", "2")):
        with open(f"{folder}/{name}", "w") as f:
            f.write(f"a\n{value}\n")
    assert sorted(r.a for r in load_folder(spark, folder)["aum"].collect()) == ["1", "2"]


def test_monthly_average_uses_all_digits(spark):
    navs = spark.createDataFrame([(1, dt.date(2026, 1, 5), 1.0000499)], NAV_HISTORY)
    assert warehouse.monthly_avg_nav(navs).first().avg_nav == 1.0


def test_distinct_investors_of_large_cities(spark):
    rows = spark.range(60_000).select(F.when(F.col("id") < 3000, "small").otherwise("large").alias("city"),
                                      F.concat(F.lit("INV"), "id").alias("investor_id"))
    found = {r.city: r.approx_investors for r in reports.approx_distinct_investors_by_city(rows).collect()}
    assert found["small"] == 3000 and abs(found["large"] - 57_000) < 0.05 * 57_000


def test_profile_skips_only_the_corrupt_table(spark):
    folder = tempfile.mkdtemp(prefix="fundspark-corrupt-")
    shutil.copy(f"{data_dir('sf0.001')}/benchmark_map.parquet", folder)
    with open(f"{folder}/market_holidays.parquet", "wb") as f:
        f.write(b"deliberately not a Parquet file")
    assert {r.table_name for r in queries.raw_table_profile(spark, folder).collect()} == {"benchmark_map"}


@pytest.mark.parametrize("payload, status, n", [
    (None, "NULL", 0), (" ", "malformed", 0), ("[1]", "malformed", 0), ('{"data": 5}', "malformed", 0),
    ('{"data": [{"date"', "malformed", 0), ("{}", "empty", 0), ('{"data": null}', "empty", 0), ('{"data": []}', "empty", 0),
    (' {"data": [{"nav": "N.A."}, 3]} ', "ok", 2), ('{"DATA": [1]}', "empty", 0), ('{"data": [1]} x', "malformed", 0),
    ('{"data": [1]}] x', "malformed", 0), ('{"data": [1]}, {"data": [1]}', "malformed", 0)])
def test_payload_status(spark, payload, status, n):
    row = payload_status(spark.createDataFrame([("Fund", 1, dt.datetime(2026, 7, 1), payload)], NAV_PAYLOADS)).first()
    assert (row.status, row.n_records) == (status, n)


def test_odd_elements_cost_only_their_own_values(spark):
    payloads = ['{"data": [{"date": "01-01-2024", "nav": "10"}, "N.A.", null, [1], {"date": 5, "nav": {"a": 1}}, {"nav": 2.5}]}',
                '{"data": [{"date": "02-01-2024", "nav": " 11.5 "}]}', '{"data": [{"date": "03-01-2024", "nav": "12"}]} x']
    df = spark.createDataFrame([("Fund", 1, dt.datetime(2026, 7, 1), p) for p in payloads], NAV_PAYLOADS)
    flat = nav_payload_flatten(df).collect()
    assert len(flat) == sum(r.n_records for r in payload_status(df).collect()) == 7
    assert {(r.nav_date, r.nav) for r in flat} == {(dt.date(2024, 1, 1), 10.0), (dt.date(2024, 1, 2), 11.5), (None, 2.5), (None, None)}


def test_funds_of_one_index_share_its_growth(spark):
    rows = queries.benchmark_relative_cagr(spark, data_dir("sf0.001")).collect()
    growth = {(r.index_name, r.Index_CAGR_1Y) for r in rows}
    assert rows and len(growth) == len({name for name, _ in growth})


def test_stored_payload_records_equal_the_flattened_ones(spark):
    stored = queries.nav_payload_flatten(spark, data_dir("odd"))
    plain = nav_payload_flatten(Tables(spark, data_dir("odd")).nav_payloads)
    assert stored.schema == plain.schema and not plain.isEmpty()
    assert stored.exceptAll(plain).isEmpty() and plain.exceptAll(stored).isEmpty()


def test_scorecard_writes_its_reports(spark):
    out = tempfile.mkdtemp(prefix="fundspark-reports-")
    t = Tables(spark, data_dir("sf0.001"))
    metrics = performance.fund_metrics(t.nav_history, t.index_levels, t.fund_master, t.benchmark_map)
    card = write_scorecard_reports(metrics, out, top_k=3)
    assert card.count() == t.fund_master.count()
    rows = {name: spark.read.option("header", True).csv(f"{out}/{name}").count()
            for name in ("fund_scorecard", "alpha_beta", "tracking_error_top3")}
    assert rows["fund_scorecard"] == card.count() and rows["alpha_beta"] > 0 and rows["tracking_error_top3"] <= 3
