"""Deliveries appended to the stored warehouse, with late, corrected, repeated and orphaned rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fundspark.plans import cleaning
from fundspark.plans import warehouse_append as wa
from fundspark.plans.warehouse_load import load_warehouse
from fundspark.schemas import AUM_SNAPSHOTS, MARKET_HOLIDAYS, NAV_HISTORY, SCHEME_PERFORMANCE
from fundspark.sources.versions import StoredTables
from tests.helpers import master_table, raw_txn


def date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def sheet(fund: int, day: str, one_year: str) -> tuple:
    return (fund, date(day), "Fund", "Large Cap", "Direct", one_year, None, "n.a.", "1.0", 1.0, 1.0, 9.0, -5.0, 10, 3, "Low")


def delivery(spark, txn, navs, sheets, aums, funds=(1, 2)) -> dict:
    return {"transactions": raw_txn(spark, txn), "fund_master": master_table(spark, [(f, "Index", 1.0) for f in funds]),
            "nav_history": spark.createDataFrame([(f, date(d), v) for f, d, v in navs], NAV_HISTORY),
            "holidays": spark.createDataFrame([(date("2024-01-26"), "Day")], MARKET_HOLIDAYS),
            "scheme_performance": spark.createDataFrame([sheet(*s) for s in sheets], SCHEME_PERFORMANCE),
            "aum_snapshots": spark.createDataFrame([(f, date(d), Decimal(v)) for f, d, v in aums], AUM_SNAPSHOTS)}


@pytest.fixture(scope="module")
def both(spark) -> list[dict]:
    """The second brings a price and a snapshot late, knows fund 9, and repeats some rows."""
    one = [{"amfi_code": "1", "city": f"City {i}"} for i in range(4)] + [{"amfi_code": "2", "transaction_type": "Switch"}]
    two = one[2:] + [{"amfi_code": "2", "transaction_date": "2023-05-01"}, {"amfi_code": "1", "city": " City 0"}]
    return [delivery(spark, one, [(1, "2024-01-29", 10.0), (1, "2024-02-03", 12.0), (2, "2024-01-30", 5.0)],
                     [(1, "2024-03-31", "5.5"), (9, "2024-03-31", "7")], [(1, "2024-01-10", 100), (1, "2024-02-10", 90), (9, "2024-01-05", 7)]),
            delivery(spark, two, [(1, "2024-01-31", 11.0), (2, "2024-01-30", 5.0), (2, "2024-02-01", -1.0)],
                     [(1, "2024-03-31", "5.5"), (1, "2024-06-30", "6")], [(1, "2024-01-20", 110), (1, "2024-02-05", 80)], (1, 2, 9))]


def content(spark, folder: str) -> dict:
    tables = StoredTables(spark, folder)
    return {k.name: sorted(map(tuple, wa.stored_rows(tables, k).collect()), key=str) for k in wa.TABLES}


def without_ids(tables: dict) -> dict:
    return {name: sorted((r[1:] if name.startswith("fact") else r for r in rows), key=str) for name, rows in tables.items()}


def test_deliveries_add_correct_and_repeat(spark, both):
    out = tempfile.mkdtemp(prefix="fundspark-append-")
    wa.append_delivery(**both[0], folder=out)
    before = content(spark, out)
    report = {r.table_name: tuple(r)[1:] for r in wa.append_delivery(**both[1], folder=out).collect()}
    after = content(spark, out)
    assert report == {"dim_fund": (1, 0, 3, 0), "dim_date": (2, 0, 10, 0), "fact_transactions": (2, 0, 6, 1),
                      "fact_nav": (0, 3, 7, 0), "fact_performance": (2, 0, 3, 0), "fact_aum": (1, 1, 3, 0)}
    keys = {"fact_nav": 3, "fact_performance": 3, "fact_aum": 3, "fact_transactions": 15}
    for name, n in keys.items():
        assert {r[:n] for r in before[name]} <= {r[:n] for r in after[name]}
        assert sorted(r[0] for r in after[name]) == list(range(1, len(after[name]) + 1))
    assert all(not r["added_rows"] and not r["changed_rows"] for d in both for r in wa.append_delivery(**d, folder=out).collect())
    assert content(spark, out) == after


def test_order_of_deliveries_and_one_load_agree(spark, both):
    folders = [tempfile.mkdtemp(prefix="fundspark-append-") for _ in range(3)]
    for folder, order in zip(folders, ((0, 1), (1, 0))):
        for n in order:
            wa.append_delivery(**both[n], folder=folder)
    whole = {k: both[0][k].union(both[1][k]).distinct() for k in both[0]}
    txn = cleaning.clean_transactions(whole["transactions"]).checkpoint()
    load_warehouse(txn, whole["fund_master"], whole["nav_history"], whole["holidays"], whole["scheme_performance"],
                   whole["aum_snapshots"], folders[2])
    loaded = {k.name: sorted(map(tuple, spark.read.parquet(f"{folders[2]}/{k.name}").collect()), key=str) for k in wa.TABLES}
    assert without_ids(content(spark, folders[0])) == without_ids(content(spark, folders[1])) == without_ids(loaded)


def test_nothing_shows_before_all_tables_are_written(spark, both, monkeypatch):
    out = tempfile.mkdtemp(prefix="fundspark-append-")
    wa.append_delivery(**both[0], folder=out)
    before = content(spark, out)
    write = StoredTables.write

    def stops(self, name, rows, replaced):
        if name == "fact_aum":
            raise RuntimeError("stopped for the test")
        write(self, name, rows, replaced)

    with monkeypatch.context() as patch:
        patch.setattr(StoredTables, "write", stops)
        with pytest.raises(RuntimeError, match="stopped"):
            wa.append_delivery(**both[1], folder=out)
    assert content(spark, out) == before
    wa.append_delivery(**both[1], folder=out)
    assert len(content(spark, out)["fact_aum"]) == 3


def test_changes_of_a_delivery_are_kept_as_a_compressed_table(spark, tmp_path):
    offered = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in wa.AUM.schema])
    changes = wa.differing(StoredTables(spark, str(tmp_path)), wa.AUM, offered)
    assert [r.was for r in changes.collect()] == [None]
    assert changes.inputFiles() and all(f.endswith(".zstd.parquet") for f in changes.inputFiles())
