"""The daily refresh: merge fetched NAVs, rebuild the NAV fact, recompute metrics and the scorecard, write reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.operators.series import valid_nav
from fundspark.plans import navfeed, performance, quality, warehouse
from fundspark.sources.sinks import write_report
from fundspark.sources.tables import Tables


def write_scorecard_reports(metrics: DataFrame, out_dir: str, top_k: int = 5) -> DataFrame:
    """Write the scorecard, the alpha-beta report and the tracking error of the ``top_k`` best funds under ``out_dir``.

    ``metrics`` is the stored table of :func:`performance.fund_metrics`. Returns the scorecard, computed once.
    """
    card = performance.scored(metrics).checkpoint(eager=True)
    write_report(card, f"{out_dir}/fund_scorecard", order=["Overall_Rank", "amfi_code"])
    write_report(performance.ranked_fits(metrics), f"{out_dir}/alpha_beta", order=["Alpha_Rank", "amfi_code"])
    errors = metrics.join(performance.top_scored_funds(card, top_k).select("amfi_code"), "amfi_code", "left_semi")
    write_report(errors.select("amfi_code", "scheme_name", "benchmark", "Tracking_Error_3Y"),
                 f"{out_dir}/tracking_error_top{top_k}", order=["amfi_code"])
    return card


def fund_analytics_refresh(spark: SparkSession, folder: str, out_dir: str, top_k: int = 5) -> DataFrame:
    """Run the daily refresh over the input tables of ``folder``, writing under ``out_dir``; returns the scorecard.

    1. upsert fetched NAV records into the stored NAV table (all its months are rebuilt);
    2. stop when the master's and the price history's fund sets differ;
    3. rebuild the forward-filled NAV fact;
    4. recompute CAGR, Sharpe/Sortino, alpha/beta, drawdowns and the scorecard on the merged prices;
    5. write the scorecard, alpha-beta, CAGR, Sharpe, drawdown and top-fund tracking-error reports.
    """
    t = Tables(spark, folder)
    base = out_dir.rstrip("/")
    merged = navfeed.upsert_nav_table(spark, t.nav_history, t.nav_payloads, f"{base}/nav_table", full=True)
    # Valid merged prices, materialised once: every metric below reads them.
    prices = valid_nav(merged.select("amfi_code", "date", "nav")).checkpoint(eager=True)
    quality.require_equal_keys(t.fund_master, prices)
    warehouse.write_fact_nav(prices, base)
    metrics = performance.fund_metrics(prices, t.index_levels, t.fund_master, t.benchmark_map)
    card = write_scorecard_reports(metrics, f"{base}/reports", top_k)
    priced = metrics.where("Max_Drawdown is not null")
    write_report(priced.select("amfi_code", "scheme_name", "category", "CAGR_1Y", "CAGR_3Y", "CAGR_5Y"),
                 f"{base}/reports/cagr_comparison", order=[F.col("CAGR_3Y").desc_nulls_last(), "amfi_code"])
    write_report(performance.ranked_ratios(metrics.where("n_returns > 0")), f"{base}/reports/sharpe_sortino_ranking",
                 order=["Sharpe_Rank", "amfi_code"])
    write_report(performance.ranked_drawdowns(priced), f"{base}/reports/max_drawdown", order=["MaxDD_Rank", "amfi_code"])
    return card
