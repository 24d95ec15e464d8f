"""Loading CSV deliveries: text survives unchanged, types are as declared, bad deliveries cost only themselves."""

from __future__ import annotations

import csv
import tempfile

from fundspark.schemas import NAV_HISTORY, RAW_TRANSACTION_COLUMNS
from fundspark.sources.deliveries import load_deliveries


def write(path: str, header, rows) -> None:
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator="\n").writerows([header, *rows])


def test_deliveries_become_typed_tables(spark):
    """The odd texts are made up for the test."""
    folder, out = tempfile.mkdtemp(prefix="fundspark-in-"), tempfile.mkdtemp(prefix="fundspark-out-")
    odd = [" padded ", "tab\t", 'say "hi"', "a,b", "back\\slash", "two\nlines", "n/a", "NaN", "", "é", "x", "y", "z"]
    write(f"{folder}/08_investor_transactions.csv", RAW_TRANSACTION_COLUMNS, [odd, odd])
    write(f"{folder}/09_investor_transactions (1).csv", RAW_TRANSACTION_COLUMNS, [odd[::-1]])
    write(f"{folder}/02_nav_history.csv", ["nav", "date", "amfi_code"], [["1.5", "2026-01-05", "7"]])
    write(f"{folder}/03_index_levels.csv", ["index_name", "date", "close_value"], [["A", "no date", "1"]])
    for _ in range(2):
        report = {r.delivery.rsplit("/", 1)[1]: r for r in load_deliveries(spark, folder, out).collect()}
    assert {k: r.n_rows for k, r in report.items()} == {
        "02_nav_history.csv": 1, "03_index_levels.csv": None, "08_investor_transactions.csv": 2,
        "09_investor_transactions (1).csv": 1}
    assert report["03_index_levels.csv"].error
    loaded = [list(r) for r in spark.read.parquet(f"{out}/investor_transactions.parquet").collect()]
    kept = [v or None for v in odd]
    assert sorted(loaded, key=str) == sorted([kept, kept, kept[::-1]], key=str)
    navs = spark.read.parquet(f"{out}/nav_history.parquet")
    assert navs.schema == NAV_HISTORY and navs.first().nav == 1.5


def test_missing_folder_gives_no_tables(spark):
    assert load_deliveries(spark, "/nowhere/deliveries", tempfile.mkdtemp(prefix="fundspark-out-")).count() == 0
