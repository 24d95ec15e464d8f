"""Jobs that write: the cleaned table and log, the star-schema load, the daily refresh; and approximate
quantile bounds."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fundspark.plans import cleaning, performance, warehouse
from fundspark.plans.refresh import fund_analytics_refresh
from fundspark.sources.tables import Tables
from tests.conftest import data_dir


def test_write_cleaned_replaces_output(spark):
    raw = Tables(spark, data_dir("sf0.001")).investor_transactions
    out = tempfile.mkdtemp(prefix="fundspark-clean-")
    paths = cleaning.write_cleaned(raw, out)
    paths = cleaning.write_cleaned(raw, out)
    back = spark.read.parquet(paths["cleaned"])
    assert back.count() == cleaning.clean_transactions(raw).count()
    log = spark.read.option("header", True).csv(paths["log"])
    assert log.where(F.col("metric") == "final_rows").first().value == str(back.count())


def test_star_schema_load_reconciles_and_reruns(spark):
    txn = cleaning.clean_transactions(Tables(spark, data_dir("sf0.001")).investor_transactions)
    holidays = Tables(spark, data_dir("sf0.001")).market_holidays
    out = tempfile.mkdtemp(prefix="fundspark-star-")
    for _ in range(2):
        recon = warehouse.write_star_schema(txn, out, holidays).first()
    assert recon.matched and recon.source_rows == recon.loaded_rows + recon.quarantined_rows
    fact = spark.read.parquet(f"{out}/fact_transactions")
    assert fact.count() == recon.loaded_rows
    assert fact.agg(F.min("transaction_id"), F.max("transaction_id")).first() == (1, recon.loaded_rows)
    assert spark.read.parquet(f"{out}/dim_date").count() == recon.dim_date_rows


def test_refresh_writes_every_report(spark):
    out = tempfile.mkdtemp(prefix="fundspark-refresh-")
    card = fund_analytics_refresh(spark, data_dir("sf0.001"), out)
    assert card.count() == Tables(spark, data_dir("sf0.001")).fund_master.count()
    for report in ("fund_scorecard", "alpha_beta", "cagr_comparison", "sharpe_sortino_ranking", "max_drawdown",
                   "tracking_error_top5"):
        assert any(f.endswith(".csv") for f in os.listdir(f"{out}/reports/{report}")), report
    assert os.path.isdir(f"{out}/fact_nav") and os.path.isdir(f"{out}/nav_table")


def test_approx_quantiles_within_rank_error(spark):
    nav = Tables(spark, data_dir("sf0.01")).nav_history
    approx = {r.amfi_code: r for r in performance.approx_return_quantiles(nav).collect()}
    returns = performance.fund_daily_returns(nav)
    for code, row in approx.items():
        values = sorted(r.daily_return for r in returns.where(F.col("amfi_code") == code).collect())
        n = len(values)
        assert row.n == n
        for q, v in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            below = sum(1 for x in values if x < v)
            at_or_below = sum(1 for x in values if x <= v)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n
