"""The load of all dimensions and facts, with one factsheet row of an unknown fund."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from fundspark.plans import queries, warehouse
from fundspark.plans.warehouse_load import load_warehouse, with_fund_rule
from fundspark.sources.tables import Tables
from tests.conftest import data_dir


def test_load_reconciles_and_reruns_alike(spark):
    t = Tables(spark, data_dir("sf0.001"))
    txn = queries.cleaned_once(spark, data_dir("sf0.001"))
    unknown = t.scheme_performance.limit(1).withColumn("amfi_code", F.lit(-1).cast("long"))
    performance = t.scheme_performance.union(unknown)
    out = tempfile.mkdtemp(prefix="fundspark-warehouse-")
    runs = [sorted(map(tuple, load_warehouse(txn, t.fund_master, t.nav_history, t.market_holidays, performance,
                                             t.aum_snapshots, out).collect())) for _ in range(2)]
    assert runs[0] == runs[1] and len(runs[0]) == 6
    rows = {r[0]: r for r in runs[0]}
    assert all(source == loaded + held for _, source, loaded, held, _, _ in runs[0])
    assert rows["fact_transactions"][1] == txn.count()
    assert rows["fact_performance"][3] >= 1 and rows["dim_fund"][4] is None and rows["fact_aum"][5] is None
    assert spark.read.parquet(f"{out}/quarantine_fact_performance").where("amfi_code = -1").first().rule == (
        "amfi_code IN dim_fund")
    stored = spark.read.parquet(f"{out}/fact_nav")
    assert stored.exceptAll(warehouse.fact_nav_forward_fill(t.nav_history)).isEmpty()
    dates = spark.read.parquet(f"{out}/dim_date")
    assert stored.join(dates, "date_key", "left_anti").isEmpty()


def test_rows_are_not_shuffled_to_find_unknown_funds(spark, capsys):
    rows = spark.createDataFrame([(1, None), (2, None), (2, "nav > 0")], "amfi_code long, rule string")
    # Nothing is known of the size of rows that come from an RDD, so Spark expects the largest.
    checked = with_fund_rule(spark.createDataFrame(rows.rdd, rows.schema), spark.createDataFrame([(1,)], "amfi_code long"))
    found = sorted(((r.amfi_code, r.rule or "") for r in checked.collect()))
    assert found == [(1, ""), (2, "amfi_code IN dim_fund"), (2, "nav > 0")]
    checked.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
