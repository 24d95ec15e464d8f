"""Fund return and risk analytics over daily NAV and index series, and the composite scorecard.

All metrics are per-fund aggregates over series partitioned by fund. The index series table has a fixed size (a
handful of indices over the trading calendar) and is the only side broadcast by name; fund-sized tables are joined
by key and left to adaptive execution.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions import valid_positive
from fundspark.functions.stats import slope_p_value
from fundspark.operators.ranking import (
    top_k_per_group, value_ranks, with_percentile_score, with_percentile_scores, with_rank,
)
from fundspark.operators.series import (
    daily_returns, in_window, trailing_window, valid_index, valid_nav, window_bounds, with_drawdown, with_returns,
)
from fundspark.session import ensure_checkpoint_dir

PERIODS_PER_YEAR = 252
RISK_FREE_RATE = 0.065
HORIZONS = (1, 3, 5)
# The metric behind each percentile score and whether more is better.
SCORED = {"CAGR_3Y": ("Score_3Y_Return", True), "Sharpe_Ratio": ("Score_Sharpe", True),
          "Alpha_annualized": ("Score_Alpha", True), "expense_ratio_pct": ("Score_ExpenseInv", False),
          "Max_Drawdown": ("Score_MaxDDInv", True)}
# Weights of the five percentile scores in the composite scorecard.
SCORE_WEIGHTS = {
    "Score_3Y_Return": 0.30,
    "Score_Sharpe": 0.25,
    "Score_Alpha": 0.20,
    "Score_ExpenseInv": 0.15,
    "Score_MaxDDInv": 0.10,
}
REBASE_INDICES = ("LC100", "LC50")


# --- benchmarks -------------------------------------------------------------------------------------------------

def map_benchmarks(fund_master: DataFrame, benchmark_map: DataFrame) -> DataFrame:
    """One row per distinct fund benchmark (NULL included) with its index series, proxy flag and fund count."""
    per_name = fund_master.groupBy("benchmark").agg(F.count(F.lit(1)).alias("n_funds"))
    return (per_name.join(F.broadcast(benchmark_map.select("benchmark", "index_name", "is_proxy")),
                          "benchmark", "left")
            .select("benchmark", "index_name", "is_proxy", "n_funds"))


def fund_index(fund_master: DataFrame, benchmark_map: DataFrame) -> DataFrame:
    """``amfi_code, scheme_name, category, benchmark, index_name`` per fund; ``index_name`` NULL when unmapped."""
    bm = benchmark_map.groupBy("benchmark").agg(F.min("index_name").alias("index_name"))
    return (fund_master.select("amfi_code", "scheme_name", "category", "benchmark")
            .join(F.broadcast(bm), "benchmark", "left"))


# --- returns and their distribution -----------------------------------------------------------------------------

def fund_daily_returns(nav_history: DataFrame) -> DataFrame:
    """``amfi_code, date, daily_return`` between consecutive valid NAVs of each fund."""
    return daily_returns(valid_nav(nav_history), "amfi_code", "nav")


def index_daily_returns(index_levels: DataFrame) -> DataFrame:
    """``index_name, date, daily_return`` between consecutive valid closes of each index."""
    return daily_returns(valid_index(index_levels), "index_name", "close_value")


def exact_quantiles(df: DataFrame, value: str, fractions: dict[str, float]) -> DataFrame:
    """One row of exact percentiles with linear interpolation (position (n − 1)·q from 0).

    Works on the distinct values and their running counts, so no task holds all values.
    """
    vr = value_ranks(df, value, ascending=True)
    cols = []
    v, before, ties, n = F.col(value), F.col("_before"), F.col("_ties"), F.col("_n")
    for name, q in fractions.items():
        h = (n - 1) * F.lit(q)
        lo, hi = F.floor(h), F.ceil(h)
        cols += [F.max(F.when((before <= lo) & (lo < before + ties), v)).alias(f"_{name}_lo"),
                 F.max(F.when((before <= hi) & (hi < before + ties), v)).alias(f"_{name}_hi"),
                 F.max(h - lo).alias(f"_{name}_w")]
    picked = vr.agg(*cols)
    return picked.select(*[
        (F.col(f"_{name}_lo") + F.col(f"_{name}_w") * (F.col(f"_{name}_hi") - F.col(f"_{name}_lo"))).alias(name)
        for name in fractions
    ])


def return_distribution(nav_history: DataFrame) -> DataFrame:
    """Pooled distribution of all funds' daily returns: count, mean, sample std, extremes, exact percentiles."""
    r = fund_daily_returns(nav_history)
    moments = r.agg(F.count(F.lit(1)).alias("n"), F.avg("daily_return").alias("mean"),
                    F.stddev_samp("daily_return").alias("std"), F.min("daily_return").alias("min"),
                    F.max("daily_return").alias("max"))
    q = exact_quantiles(r, "daily_return", {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99})
    return moments.join(q, how="cross").select("n", "mean", "std", "min", *q.columns, "max")  # one row each


def extreme_returns(nav_history: DataFrame, limit: float = 0.15) -> DataFrame:
    """Count of all daily returns and of those whose size is strictly above ``limit``."""
    r = fund_daily_returns(nav_history)
    return r.agg(F.count(F.lit(1)).alias("n_returns"),
                 F.count_if(F.abs("daily_return") > limit).alias("n_extreme"))


def approx_return_quantiles(nav_history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per fund: exact return count and approximate 5th, 50th, 95th percentiles (rank error ≤ 1/accuracy)."""
    r = fund_daily_returns(nav_history)
    q = F.percentile_approx("daily_return", [0.05, 0.5, 0.95], accuracy)
    return (r.groupBy("amfi_code").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("amfi_code", "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p95")))


# --- windows and growth -----------------------------------------------------------------------------------------

def priced_dates(nav_history: DataFrame) -> DataFrame:
    """The dates of all valid prices, repeats included; finding the panel's dates needs no price to be shuffled."""
    return nav_history.where(valid_positive("nav")).select("date")


def nav_trailing_window(nav_history: DataFrame, years: tuple[int, ...] = HORIZONS) -> DataFrame:
    """``years, end_date, target_start, start_date`` of the trailing windows over the whole valid NAV panel."""
    return trailing_window(priced_dates(nav_history), years)


def cagr_values(valid: DataFrame, years: tuple[int, ...] = HORIZONS, key: str = "amfi_code", value: str = "nav",
                panel: DataFrame | None = None) -> DataFrame:
    """Per series: ``CAGR_<N>Y`` over each trailing window of ``panel`` (by default of the series themselves)."""
    window = trailing_window(valid if panel is None else panel, years)
    end = window.select(F.max("end_date")).scalar()
    aggs = [F.max(F.when(F.col("date") == end, F.col(value))).alias("_end_nav")]
    starts = {}
    for y in years:
        starts[y] = window.where(F.col("years") == y).select(F.max("start_date")).scalar()
        aggs.append(F.max(F.when(F.col("date") == starts[y], F.col(value))).alias(f"_start_{y}"))
    per_fund = valid.groupBy(key).agg(*aggs)
    out = [F.col(key)]
    for y in years:
        days = F.datediff(end, starts[y])
        growth = F.try_divide(F.col("_end_nav"), F.col(f"_start_{y}"))
        out.append(F.when(days > 0, F.pow(growth, F.lit(365.25) / days) - 1).alias(f"CAGR_{y}Y"))
    return per_fund.select(*out)


def cagr_table(nav_history: DataFrame, fund_master: DataFrame, years: tuple[int, ...] = HORIZONS) -> DataFrame:
    """``amfi_code, scheme_name, category, CAGR_1Y, CAGR_3Y, CAGR_5Y`` for master funds with a valid NAV."""
    values = cagr_values(valid_nav(nav_history), years, panel=priced_dates(nav_history))
    master = fund_master.select("amfi_code", "scheme_name", "category")
    return master.join(values, "amfi_code").select("amfi_code", "scheme_name", "category",
                                                   *[f"CAGR_{y}Y" for y in years])


def benchmark_relative_cagr(nav_history: DataFrame, index_levels: DataFrame, fund_master: DataFrame,
                            benchmark_map: DataFrame, years: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Each fund's CAGR minus that of its own benchmark index over the same windows; NULL where either is missing."""
    navs = valid_nav(nav_history)
    indices = cagr_values(valid_index(index_levels), years, "index_name", "close_value", navs).select(
        "index_name", *[F.col(f"CAGR_{y}Y").alias(f"Index_CAGR_{y}Y") for y in years])
    funds = fund_master.select("amfi_code", "scheme_name", "benchmark").join(cagr_values(navs, years), "amfi_code")
    mapped = funds.join(benchmark_map.select("benchmark", "index_name").distinct(), "benchmark", "left")
    return mapped.join(indices, "index_name", "left").select(
        "amfi_code", "scheme_name", "benchmark", "index_name", *[f"Index_CAGR_{y}Y" for y in years],
        *[(F.col(f"CAGR_{y}Y") - F.col(f"Index_CAGR_{y}Y")).alias(f"Excess_CAGR_{y}Y") for y in years])


def category_leaders(nav_history: DataFrame, fund_master: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` funds with the highest 3-year CAGR in each category (ties by smaller code)."""
    table = cagr_table(nav_history, fund_master).where(F.col("CAGR_3Y").isNotNull())
    ranked = top_k_per_group(table, ["category"], [F.col("CAGR_3Y").desc(), F.col("amfi_code").asc()], k,
                             "position")
    return ranked.select("category", "position", "amfi_code", "scheme_name", "CAGR_3Y")


def rolling_one_year_returns(nav_history: DataFrame) -> DataFrame:
    """Per fund and valid date: the return since the latest valid date on or before one calendar year earlier.

    Dates are numbered with 32 days to a month, so a calendar year is the same distance everywhere and the day before a
    missing 29 February is the 28th. Each row then looks back over its fund's dates in one window.
    """
    day = (F.year("date") * 12 + F.month("date")) * 32 + F.day("date")
    year_back = Window.partitionBy("amfi_code").orderBy(day).rangeBetween(Window.unboundedPreceding, -12 * 32)
    base = F.last(F.struct("date", "nav")).over(year_back)
    return (valid_nav(nav_history).withColumn("_base", base).where(F.col("_base").isNotNull())
            .select("amfi_code", "date", F.col("_base.date").alias("base_date"),
                    (F.col("nav") / F.col("_base.nav") - 1).alias("return_1y")))


def rolling_volatility(nav_history: DataFrame, window: int = 63) -> DataFrame:
    """Annualised sample volatility of each fund's last ``window`` daily returns, where that many exist."""
    r = fund_daily_returns(nav_history)
    w = Window.partitionBy("amfi_code").orderBy("date").rowsBetween(-(window - 1), Window.currentRow)
    return (r.withColumn("_n", F.count(F.lit(1)).over(w))
            .withColumn("_sd", F.stddev_samp("daily_return").over(w))
            .where(F.col("_n") == window)
            .select("amfi_code", "date", (F.col("_sd") * math.sqrt(PERIODS_PER_YEAR)).alias("vol_ann")))


# --- risk-adjusted returns --------------------------------------------------------------------------------------

def sharpe_sortino(returns: DataFrame, rf: float = RISK_FREE_RATE, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Per fund: ``Sharpe_Ratio`` and ``Sortino_Ratio`` over the full return history.

    The Sortino denominator is the sample std of the negative returns about their own mean.
    """
    r = F.col("daily_return")
    agg = returns.groupBy("amfi_code").agg(
        F.avg(r - F.lit(rf / periods)).alias("_excess"),
        F.stddev_samp(r).alias("_sd"),
        F.stddev_samp(F.when(r < 0, r)).alias("_down"),
        F.count_if(r < 0).alias("_n_down"), F.count(r).alias("n_returns"),
    )
    root = math.sqrt(periods)
    return agg.select(
        "amfi_code", "n_returns",
        F.when(F.col("_sd") > 0, F.col("_excess") / F.col("_sd") * root).alias("Sharpe_Ratio"),
        F.when((F.col("_n_down") >= 2) & (F.col("_down") > 0), F.col("_excess") / F.col("_down") * root)
        .alias("Sortino_Ratio"),
    )


def sharpe_ranking(nav_history: DataFrame, fund_master: DataFrame, rf: float = RISK_FREE_RATE,
                   periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Sharpe and Sortino per master fund with returns, with ``Sharpe_Rank`` (1 = highest, ties share)."""
    ratios = sharpe_sortino(fund_daily_returns(nav_history), rf, periods)
    return ranked_ratios(fund_master.select("amfi_code", "scheme_name", "category").join(ratios, "amfi_code"))


def ranked_ratios(ratios: DataFrame) -> DataFrame:
    """The Sharpe and Sortino report of funds with their ratios, the highest Sharpe ratio first."""
    return with_rank(ratios, "Sharpe_Ratio", "Sharpe_Rank").select(
        "amfi_code", "scheme_name", "category", "Sharpe_Ratio", "Sortino_Ratio", "Sharpe_Rank")


def paired_returns(fund_returns: DataFrame, index_rets: DataFrame, funds: DataFrame) -> DataFrame:
    """``amfi_code, index_name, date, fund_return, index_return`` on dates both series have a return.

    ``funds`` maps ``amfi_code`` to ``index_name``. The index side has a fixed size and is broadcast.
    """
    f = fund_returns.withColumnRenamed("daily_return", "fund_return")
    i = index_rets.withColumnRenamed("daily_return", "index_return")
    mapped = funds.where(F.col("index_name").isNotNull()).select("amfi_code", "index_name")
    return (f.join(mapped, "amfi_code").join(F.broadcast(i), ["index_name", "date"])
            .select("amfi_code", "index_name", "date", "fund_return", "index_return"))


def regression_fits(pairs: DataFrame, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Per fund: least squares of fund return on index return (raw returns)."""
    y, x = F.col("fund_return"), F.col("index_return")
    fits = pairs.groupBy("amfi_code").agg(
        F.regr_slope(y, x).alias("_slope"), F.regr_intercept(y, x).alias("_icpt"), F.regr_r2(y, x).alias("_r2"),
        F.count(F.lit(1)).alias("n_obs"), F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"),
    )
    fit_ok = (F.col("_vx") > 0) & (F.col("_vy") > 0) & (F.col("n_obs") >= 3)
    r2 = F.when(fit_ok, F.col("_r2"))
    return fits.select(
        "amfi_code",
        F.when(F.col("_vx") > 0, F.col("_icpt") * periods).alias("Alpha_annualized"),
        F.when(F.col("_vx") > 0, F.col("_slope")).alias("Beta"),
        r2.alias("R_squared"),
        F.when(fit_ok, slope_p_value(F.col("_r2"), F.col("n_obs"))).alias("p_value"),
        "n_obs",
    )


def alpha_beta(nav_history: DataFrame, index_levels: DataFrame, fund_master: DataFrame,
               benchmark_map: DataFrame, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Per master fund: annualised alpha, beta, R², slope p-value and pairs against its own index, ranked by
    alpha."""
    funds = fund_index(fund_master, benchmark_map)
    pairs = paired_returns(fund_daily_returns(nav_history), index_daily_returns(index_levels), funds)
    fits = regression_fits(pairs, periods)
    return ranked_fits(funds.join(fits, "amfi_code", "left")
                       .withColumn("n_obs", F.coalesce(F.col("n_obs"), F.lit(0)).cast("bigint")))


def ranked_fits(fits: DataFrame) -> DataFrame:
    """The alpha-beta report of funds with their index and regression: ranked by alpha."""
    named = fits.withColumnRenamed("index_name", "benchmark_series_used")
    return with_rank(named, "Alpha_annualized", "Alpha_Rank").select(
        "amfi_code", "scheme_name", "benchmark", "benchmark_series_used", "Alpha_annualized", "Beta", "R_squared",
        "p_value", "n_obs", "Alpha_Rank")


# --- drawdowns --------------------------------------------------------------------------------------------------

def drawdown_series(nav_history: DataFrame) -> DataFrame:
    """``amfi_code, date, drawdown``: each valid NAV against the fund's highest valid NAV so far."""
    return with_drawdown(valid_nav(nav_history), "amfi_code", "nav").select("amfi_code", "date", "drawdown")


def drawdown_extremes(valid: DataFrame) -> DataFrame:
    """Per fund: ``Max_Drawdown, Peak_Date, Trough_Date, Drawdown_Days``."""
    dd = with_drawdown(valid, "amfi_code", "nav")
    worst = dd.groupBy("amfi_code").agg(F.min(F.struct("drawdown", "date", "peak_date")).alias("_w"))
    return worst.select("amfi_code", F.col("_w.drawdown").alias("Max_Drawdown"),
                        F.col("_w.peak_date").alias("Peak_Date"), F.col("_w.date").alias("Trough_Date"),
                        F.datediff("_w.date", "_w.peak_date").alias("Drawdown_Days"))


def max_drawdown(nav_history: DataFrame, fund_master: DataFrame) -> DataFrame:
    """Largest peak-to-trough fall per master fund, ranked with the mildest first."""
    ext = drawdown_extremes(valid_nav(nav_history))
    return ranked_drawdowns(fund_master.select("amfi_code", "scheme_name").join(ext, "amfi_code"))


def ranked_drawdowns(extremes: DataFrame) -> DataFrame:
    """The drawdown report of funds with their largest fall, the mildest first."""
    return with_rank(extremes, "Max_Drawdown", "MaxDD_Rank").select(
        "amfi_code", "scheme_name", "Max_Drawdown", "Peak_Date", "Trough_Date", "Drawdown_Days", "MaxDD_Rank")


# --- scorecard --------------------------------------------------------------------------------------------------

def percentile_scores(fund_master: DataFrame, metric: str = "expense_ratio_pct", ascending: bool = False) -> DataFrame:
    """``amfi_code, value, score``: a 0–100 percentile score of a per-fund metric (average ranks for ties)."""
    base = fund_master.select("amfi_code", F.col(metric).cast("double").alias("value"))
    return with_percentile_score(base, "value", "score", ascending).select("amfi_code", "value", "score")


def daily_panel(nav_history: DataFrame, index_levels: DataFrame, funds: DataFrame) -> DataFrame:
    """Every valid price with its ``daily_return``, drawdown and the ``index_return`` of its fund's own index, stored.

    ``funds`` maps ``amfi_code`` to ``index_name``. All series work is done here in one shuffle by fund; metrics are plain
    aggregates of the stored rows.
    """
    ensure_checkpoint_dir(nav_history.sparkSession)
    series = with_returns(with_drawdown(valid_nav(nav_history), "amfi_code", "nav"), "amfi_code", "nav")
    indices = index_daily_returns(index_levels).withColumnRenamed("daily_return", "index_return")
    return (series.join(funds.select("amfi_code", "index_name"), "amfi_code", "left")
            .join(F.broadcast(indices), ["index_name", "date"], "left").checkpoint())


def fund_metrics(nav_history: DataFrame, index_levels: DataFrame, fund_master: DataFrame, benchmark_map: DataFrame,
                 years: int = 3) -> DataFrame:
    """One stored row per master fund with every metric that the scorecard and the performance reports need.

    Growth over 1, 3 and 5 years, Sharpe and Sortino ratio, the regression on the fund's own index, the largest drawdown and
    the tracking error over the trailing ``years``; a metric is NULL where the fund has none.
    """
    funds = fund_index(fund_master, benchmark_map)
    panel = daily_panel(nav_history, index_levels, funds)
    pairs = panel.where("index_return is not null and daily_return is not null").withColumnRenamed("daily_return", "fund_return")
    worst = panel.groupBy("amfi_code").agg(F.min(F.struct("drawdown", "date", "peak_date")).alias("_w")).select(
        "amfi_code", F.col("_w.drawdown").alias("Max_Drawdown"), F.col("_w.peak_date").alias("Peak_Date"),
        F.col("_w.date").alias("Trough_Date"), F.datediff("_w.date", "_w.peak_date").alias("Drawdown_Days"))
    bounds = window_bounds(trailing_window(panel, (years,)), years)
    out = funds.join(fund_master.select("amfi_code", "expense_ratio_pct"), "amfi_code")
    for part in (cagr_values(panel), sharpe_sortino(panel.where("daily_return is not null")), regression_fits(pairs), worst,
                 tracking_errors(in_window(pairs, bounds), years)):
        out = out.join(part, "amfi_code", "left")
    return out.withColumn("n_obs", F.coalesce("n_obs", F.lit(0)).cast("bigint")).checkpoint()


def scored(metrics: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """The scorecard of :func:`fund_metrics`: five percentile scores, their weighted blend and ``Overall_Rank`` (1 = best)."""
    weights = weights or SCORE_WEIGHTS
    df = with_percentile_scores(metrics, ["amfi_code"], SCORED)
    blend = sum(F.col(name) * F.lit(w) for name, w in weights.items())
    df = with_rank(df.withColumn("Fund_Scorecard", F.round(blend, 10)), "Fund_Scorecard", "Overall_Rank")
    return df.select("amfi_code", "scheme_name", "category", "CAGR_3Y", "Sharpe_Ratio", "Alpha_annualized",
                     "expense_ratio_pct", "Max_Drawdown", *weights.keys(), "Fund_Scorecard", "Overall_Rank")


def fund_scorecard(nav_history: DataFrame, index_levels: DataFrame, fund_master: DataFrame,
                   benchmark_map: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Weighted blend of five percentile scores per master fund, with ``Overall_Rank`` (1 = best)."""
    return scored(fund_metrics(nav_history, index_levels, fund_master, benchmark_map), weights)


def top_scored_funds(scorecard: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` scorecard rows by ``Overall_Rank`` (NULL last), ties by smaller code."""
    return (scorecard.orderBy(F.col("Overall_Rank").asc_nulls_last(), F.col("amfi_code").asc()).limit(k)
            .select("amfi_code", "scheme_name", "Fund_Scorecard", "Overall_Rank"))


def rebased_growth(nav_history: DataFrame, top_funds: DataFrame, index_levels: DataFrame,
                   indices: tuple[str, ...] = REBASE_INDICES, years: int = 3) -> DataFrame:
    """Growth of 100 for the chosen funds and indices over the trailing window: ``series_type, series_id, date,
    rebased``."""
    valid = valid_nav(nav_history)
    bounds = window_bounds(trailing_window(valid, (years,)), years)
    chosen = top_funds.select("amfi_code").distinct()
    funds = in_window(valid.join(F.broadcast(chosen), "amfi_code", "left_semi"), bounds)
    fund_rows = funds.select(F.lit("fund").alias("series_type"), F.col("amfi_code").cast("string").alias("series_id"),
                             "date", F.col("nav").alias("value"))
    idx = valid_index(index_levels).where(F.col("index_name").isin(*indices))
    idx_rows = in_window(idx, bounds).select(F.lit("index").alias("series_type"),
                                             F.col("index_name").alias("series_id"), "date",
                                             F.col("close_value").alias("value"))
    w = Window.partitionBy("series_type", "series_id").orderBy("date")
    both = fund_rows.unionByName(idx_rows)
    return both.select("series_type", "series_id", "date",
                       (100.0 * F.col("value") / F.first("value").over(w)).alias("rebased"))


def tracking_error(nav_history: DataFrame, index_levels: DataFrame, fund_master: DataFrame,
                   benchmark_map: DataFrame, top_funds: DataFrame, years: int = 3,
                   periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Annualised std of (fund − own index) daily returns over the trailing window, for the chosen funds."""
    valid = valid_nav(nav_history)
    bounds = window_bounds(trailing_window(valid, (years,)), years)
    chosen = top_funds.select("amfi_code").distinct()
    funds = fund_index(fund_master, benchmark_map).join(F.broadcast(chosen), "amfi_code", "left_semi")
    returns = daily_returns(valid, "amfi_code", "nav").join(F.broadcast(chosen), "amfi_code", "left_semi")
    pairs = in_window(paired_returns(returns, index_daily_returns(index_levels), funds), bounds)
    return (funds.join(tracking_errors(pairs, years, periods), "amfi_code", "left")
            .select("amfi_code", "scheme_name", "benchmark", F.col(f"Tracking_Error_{years}Y").alias("Tracking_Error_3Y")))


def tracking_errors(pairs: DataFrame, years: int, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Per fund: the annualised sample std of fund return − index return over all its ``pairs``; two or more are needed."""
    te = pairs.groupBy("amfi_code").agg(F.stddev_samp(F.col("fund_return") - F.col("index_return")).alias("_sd"),
                                        F.count(F.lit(1)).alias("_n"))
    return te.select("amfi_code", F.when(F.col("_n") >= 2, F.col("_sd") * math.sqrt(periods)).alias(f"Tracking_Error_{years}Y"))


def latest_factsheet(scheme_performance: DataFrame) -> DataFrame:
    """Each fund's factsheet row with the latest ``as_of_date``."""
    latest = scheme_performance.groupBy("amfi_code").agg(
        F.max_by(F.struct("as_of_date", "sharpe_ratio", "beta"), "as_of_date").alias("_r"))
    return latest.select("amfi_code", "_r.*")


def reported_vs_computed_metrics(scheme_performance: DataFrame, nav_history: DataFrame, index_levels: DataFrame,
                                 fund_master: DataFrame, benchmark_map: DataFrame) -> DataFrame:
    """Vendor-reported Sharpe and beta of the latest factsheet against the values computed from prices."""
    valid = valid_nav(nav_history)
    returns = daily_returns(valid, "amfi_code", "nav")
    funds = fund_index(fund_master, benchmark_map)
    sharpe = sharpe_sortino(returns).select("amfi_code", F.col("Sharpe_Ratio").alias("computed_sharpe"))
    fits = regression_fits(paired_returns(returns, index_daily_returns(index_levels), funds))
    beta = fits.select("amfi_code", F.col("Beta").alias("computed_beta"))
    reported = latest_factsheet(scheme_performance).join(fund_master.select("amfi_code"), "amfi_code", "left_semi")
    joined = reported.join(sharpe, "amfi_code", "left").join(beta, "amfi_code", "left")
    return joined.select(
        "amfi_code", "as_of_date", F.col("sharpe_ratio").alias("reported_sharpe"), "computed_sharpe",
        (F.col("sharpe_ratio") - F.col("computed_sharpe")).alias("sharpe_diff"),
        F.col("beta").alias("reported_beta"), "computed_beta",
        (F.col("beta") - F.col("computed_beta")).alias("beta_diff"))


def nav_pivot_export(nav_history: DataFrame, funds: list[int]) -> DataFrame:
    """Date × fund matrix of valid NAVs for the chosen funds (one column per fund, named by its code)."""
    valid = valid_nav(nav_history).where(F.col("amfi_code").isin(*funds))
    return (valid.groupBy("date").pivot("amfi_code", list(funds)).agg(F.first("nav")).orderBy("date"))


# Reference SQL (DuckDB) over the raw input tables, one constant per query; shared pieces are composed below.
_VALID_NAV = "SELECT amfi_code, date, max(nav) AS nav FROM nav_history WHERE nav > 0 AND NOT isnan(nav) GROUP BY 1, 2"
_VALID_INDEX = ("SELECT index_name, date, max(close_value) AS close_value FROM index_levels "
                "WHERE close_value > 0 AND NOT isnan(close_value) GROUP BY 1, 2")
_FUND_RETURNS = f"""SELECT amfi_code, date, daily_return FROM (
  SELECT amfi_code, date, nav / lag(nav) OVER (PARTITION BY amfi_code ORDER BY date) - 1 AS daily_return
  FROM ({_VALID_NAV})) WHERE daily_return IS NOT NULL"""
_INDEX_RETURNS = f"""SELECT index_name, date, daily_return FROM (
  SELECT index_name, date, close_value / lag(close_value) OVER (PARTITION BY index_name ORDER BY date) - 1
    AS daily_return FROM ({_VALID_INDEX})) WHERE daily_return IS NOT NULL"""
_WINDOW = f"""SELECT h.years, b.e AS end_date, CAST(b.e - to_years(h.years) AS DATE) AS target_start,
  CASE WHEN CAST(b.e - to_years(h.years) AS DATE) >= b.f THEN
    (SELECT min(date) FROM ({_VALID_NAV}) WHERE date >= CAST(b.e - to_years(h.years) AS DATE)) END AS start_date
FROM (SELECT max(date) AS e, min(date) AS f FROM ({_VALID_NAV})) b, (VALUES (1), (3), (5)) h(years)"""
_CAGR = f"""WITH v AS ({_VALID_NAV}), w AS ({_WINDOW}),
e AS (SELECT v.amfi_code,
  max(nav) FILTER (WHERE date = (SELECT max(end_date) FROM w)) AS en,
  max(nav) FILTER (WHERE date = (SELECT start_date FROM w WHERE years = 1)) AS s1,
  max(nav) FILTER (WHERE date = (SELECT start_date FROM w WHERE years = 3)) AS s3,
  max(nav) FILTER (WHERE date = (SELECT start_date FROM w WHERE years = 5)) AS s5 FROM v GROUP BY 1),
dd AS (SELECT years, date_diff('day', start_date, end_date) AS days FROM w)
SELECT e.amfi_code,
  CASE WHEN (SELECT days FROM dd WHERE years = 1) > 0 THEN pow(en / s1, 365.25 / (SELECT days FROM dd WHERE years = 1)) - 1 END AS CAGR_1Y,
  CASE WHEN (SELECT days FROM dd WHERE years = 3) > 0 THEN pow(en / s3, 365.25 / (SELECT days FROM dd WHERE years = 3)) - 1 END AS CAGR_3Y,
  CASE WHEN (SELECT days FROM dd WHERE years = 5) > 0 THEN pow(en / s5, 365.25 / (SELECT days FROM dd WHERE years = 5)) - 1 END AS CAGR_5Y
FROM e"""
_SHARPE = f"""SELECT amfi_code,
  CASE WHEN stddev_samp(daily_return) > 0 THEN avg(daily_return - 0.065 / 252) / stddev_samp(daily_return) * sqrt(252) END
    AS Sharpe_Ratio,
  CASE WHEN count(*) FILTER (WHERE daily_return < 0) >= 2
        AND stddev_samp(daily_return) FILTER (WHERE daily_return < 0) > 0
       THEN avg(daily_return - 0.065 / 252) / stddev_samp(daily_return) FILTER (WHERE daily_return < 0) * sqrt(252)
  END AS Sortino_Ratio
FROM ({_FUND_RETURNS}) GROUP BY 1"""
_FUND_INDEX = """SELECT f.amfi_code, f.scheme_name, f.category, f.benchmark, b.index_name
FROM fund_master f LEFT JOIN (SELECT benchmark, min(index_name) AS index_name FROM benchmark_map GROUP BY 1) b
  ON f.benchmark = b.benchmark"""
_FITS = f"""WITH fi AS ({_FUND_INDEX}),
p AS (SELECT fi.amfi_code, fr.daily_return AS y, ir.daily_return AS x FROM fi JOIN ({_FUND_RETURNS}) fr USING (amfi_code)
      JOIN ({_INDEX_RETURNS}) ir ON ir.index_name = fi.index_name AND ir.date = fr.date),
g AS (SELECT amfi_code, regr_slope(y, x) AS b, regr_intercept(y, x) AS a, regr_r2(y, x) AS r2, count(*) AS n,
             var_pop(x) AS vx, var_pop(y) AS vy FROM p GROUP BY 1)
SELECT amfi_code, CASE WHEN vx > 0 THEN a * 252 END AS Alpha_annualized, CASE WHEN vx > 0 THEN b END AS Beta,
  CASE WHEN vx > 0 AND vy > 0 AND n >= 3 THEN r2 END AS R_squared, n AS n_obs FROM g"""
# Two-sided slope p-value from R² and n through the Student-t series, with the products written as Gamma ratios.
_P_VALUE = """CASE WHEN R_squared IS NULL THEN NULL ELSE greatest(0.0, least(1.0, 1 - (
  CASE WHEN (n_obs - 2) % 2 = 0 THEN sqrt(R_squared) * (1 + coalesce(list_sum(list_transform(
         range(1, CAST((n_obs - 2 - 2) / 2 AS BIGINT) + 1),
         lambda k: exp(lgamma(k + 0.5) - lgamma(k + 1) - lgamma(0.5)) * pow(1 - R_squared, k))), 0))
       WHEN n_obs - 2 = 1 THEN 2 * asin(sqrt(R_squared)) / pi()
       ELSE 2 / pi() * (asin(sqrt(R_squared)) + sqrt(R_squared) * sqrt(1 - R_squared) * (1 + coalesce(list_sum(
         list_transform(range(1, CAST((n_obs - 2 - 3) / 2 AS BIGINT) + 1),
         lambda k: exp(lgamma(k + 1) + lgamma(1.5) - lgamma(k + 1.5)) * pow(1 - R_squared, k))), 0)))
  END))) END"""
_DRAWDOWN = f"""SELECT amfi_code, date, nav,
  nav / max(nav) OVER (PARTITION BY amfi_code ORDER BY date ROWS UNBOUNDED PRECEDING) - 1 AS drawdown
FROM ({_VALID_NAV})"""
_MAX_DD = f"""WITH d AS ({_DRAWDOWN}),
m AS (SELECT amfi_code, min(drawdown) AS mdd FROM d GROUP BY 1),
tr AS (SELECT d.amfi_code, m.mdd, min(d.date) AS trough FROM d JOIN m ON d.amfi_code = m.amfi_code
       AND d.drawdown = m.mdd GROUP BY 1, 2),
hv AS (SELECT d.amfi_code, max(d.nav) AS hv FROM d JOIN tr USING (amfi_code) WHERE d.date <= tr.trough GROUP BY 1),
pk AS (SELECT d.amfi_code, min(d.date) AS peak FROM d JOIN tr USING (amfi_code) JOIN hv USING (amfi_code)
       WHERE d.date <= tr.trough AND d.nav = hv.hv GROUP BY 1)
SELECT tr.amfi_code, tr.mdd AS Max_Drawdown, pk.peak AS Peak_Date, tr.trough AS Trough_Date,
  CAST(date_diff('day', pk.peak, tr.trough) AS INTEGER) AS Drawdown_Days FROM tr JOIN pk USING (amfi_code)"""


def _score(col: str, desc: bool = False) -> str:
    order = "DESC" if desc else "ASC"
    return (f"CASE WHEN {col} IS NOT NULL THEN 100.0 * (rank() OVER (ORDER BY {col} {order} NULLS LAST) + "
            f"(count(*) OVER (PARTITION BY {col}) - 1) / 2.0) / count({col}) OVER () END")


def _min_rank(col: str, desc: bool = True) -> str:
    order = "DESC" if desc else "ASC"
    return f"CAST(CASE WHEN {col} IS NOT NULL THEN rank() OVER (ORDER BY {col} {order} NULLS LAST) END AS INTEGER)"


_SCORECARD = f"""WITH base AS (
  SELECT f.amfi_code, f.scheme_name, f.category, c.CAGR_3Y, s.Sharpe_Ratio, a.Alpha_annualized, f.expense_ratio_pct,
         d.Max_Drawdown
  FROM fund_master f LEFT JOIN ({_CAGR}) c USING (amfi_code) LEFT JOIN ({_SHARPE}) s USING (amfi_code)
  LEFT JOIN ({_FITS}) a USING (amfi_code) LEFT JOIN ({_MAX_DD}) d USING (amfi_code)),
sc AS (SELECT *, {_score('CAGR_3Y')} AS Score_3Y_Return, {_score('Sharpe_Ratio')} AS Score_Sharpe,
  {_score('Alpha_annualized')} AS Score_Alpha, {_score('expense_ratio_pct', True)} AS Score_ExpenseInv,
  {_score('Max_Drawdown')} AS Score_MaxDDInv FROM base),
bl AS (SELECT *, round(0.30 * Score_3Y_Return + 0.25 * Score_Sharpe + 0.20 * Score_Alpha + 0.15 * Score_ExpenseInv
                       + 0.10 * Score_MaxDDInv, 10) AS Fund_Scorecard FROM sc)
SELECT *, {_min_rank('Fund_Scorecard')} AS Overall_Rank FROM bl"""
_TOP5 = f"""SELECT amfi_code, scheme_name, Fund_Scorecard, Overall_Rank FROM ({_SCORECARD})
ORDER BY Overall_Rank NULLS LAST, amfi_code LIMIT 5"""

FUND_DAILY_RETURNS_SQL = _FUND_RETURNS
INDEX_DAILY_RETURNS_SQL = _INDEX_RETURNS
RETURN_DISTRIBUTION_SQL = f"""
SELECT count(*) AS n, avg(daily_return) AS mean, stddev_samp(daily_return) AS std, min(daily_return) AS min,
  quantile_cont(daily_return, 0.01) AS p01, quantile_cont(daily_return, 0.05) AS p05,
  quantile_cont(daily_return, 0.5) AS p50, quantile_cont(daily_return, 0.95) AS p95,
  quantile_cont(daily_return, 0.99) AS p99, max(daily_return) AS max
FROM ({_FUND_RETURNS})
"""
EXTREME_RETURNS_SQL = f"""
SELECT count(*) AS n_returns, count(*) FILTER (WHERE abs(daily_return) > 0.15) AS n_extreme FROM ({_FUND_RETURNS})
"""
TRAILING_WINDOW_SQL = _WINDOW
CAGR_TABLE_SQL = f"""
SELECT f.amfi_code, f.scheme_name, f.category, c.CAGR_1Y, c.CAGR_3Y, c.CAGR_5Y
FROM fund_master f JOIN ({_CAGR}) c USING (amfi_code)
"""
CATEGORY_LEADERS_SQL = f"""
SELECT category, CAST(position AS INTEGER) AS position, amfi_code, scheme_name, CAGR_3Y FROM (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY CAGR_3Y DESC, amfi_code) AS position
  FROM ({CAGR_TABLE_SQL}) WHERE CAGR_3Y IS NOT NULL) WHERE position <= 3
"""
ROLLING_ONE_YEAR_RETURNS_SQL = f"""
WITH v AS ({_VALID_NAV}), p AS (SELECT amfi_code, date, nav, CAST(date - INTERVAL 1 YEAR AS DATE) AS target FROM v)
SELECT p.amfi_code, p.date, b.date AS base_date, p.nav / b.nav - 1 AS return_1y
FROM p ASOF JOIN v b ON p.amfi_code = b.amfi_code AND p.target >= b.date
"""
ROLLING_VOLATILITY_SQL = f"""
SELECT amfi_code, date, sd * sqrt(252) AS vol_ann FROM (
  SELECT amfi_code, date,
    stddev_samp(daily_return) OVER (PARTITION BY amfi_code ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW) AS sd,
    count(*) OVER (PARTITION BY amfi_code ORDER BY date ROWS BETWEEN 62 PRECEDING AND CURRENT ROW) AS n
  FROM ({_FUND_RETURNS})) WHERE n = 63
"""
SHARPE_RANKING_SQL = f"""
SELECT *, {_min_rank('Sharpe_Ratio')} AS Sharpe_Rank FROM (
  SELECT f.amfi_code, f.scheme_name, f.category, s.Sharpe_Ratio, s.Sortino_Ratio
  FROM fund_master f JOIN ({_SHARPE}) s USING (amfi_code))
"""
ALPHA_BETA_SQL = f"""
WITH j AS (SELECT fi.amfi_code, fi.scheme_name, fi.benchmark, fi.index_name AS benchmark_series_used,
                  g.Alpha_annualized, g.Beta, g.R_squared, coalesce(g.n_obs, 0) AS n_obs
           FROM ({_FUND_INDEX}) fi LEFT JOIN ({_FITS}) g USING (amfi_code))
SELECT amfi_code, scheme_name, benchmark, benchmark_series_used, Alpha_annualized, Beta, R_squared,
  {_P_VALUE} AS p_value, n_obs, {_min_rank('Alpha_annualized')} AS Alpha_Rank
FROM j
"""
DRAWDOWN_SERIES_SQL = f"SELECT amfi_code, date, drawdown FROM ({_DRAWDOWN})"
MAX_DRAWDOWN_SQL = f"""
SELECT m.amfi_code, f.scheme_name, m.Max_Drawdown, m.Peak_Date, m.Trough_Date, m.Drawdown_Days,
  {_min_rank('m.Max_Drawdown')} AS MaxDD_Rank
FROM ({_MAX_DD}) m JOIN fund_master f USING (amfi_code)
"""
PERCENTILE_SCORES_SQL = f"""
SELECT amfi_code, value, {_score('value', True)} AS score
FROM (SELECT amfi_code, expense_ratio_pct AS value FROM fund_master)
"""
FUND_SCORECARD_SQL = f"""
SELECT amfi_code, scheme_name, category, CAGR_3Y, Sharpe_Ratio, Alpha_annualized, expense_ratio_pct, Max_Drawdown,
  Score_3Y_Return, Score_Sharpe, Score_Alpha, Score_ExpenseInv, Score_MaxDDInv, Fund_Scorecard, Overall_Rank
FROM ({_SCORECARD})
"""
TOP_SCORED_FUNDS_SQL = _TOP5
REBASED_GROWTH_SQL = f"""
WITH w AS (SELECT start_date, end_date FROM ({_WINDOW}) WHERE years = 3),
s AS (SELECT 'fund' AS series_type, CAST(amfi_code AS VARCHAR) AS series_id, date, nav AS value
      FROM ({_VALID_NAV}) WHERE amfi_code IN (SELECT amfi_code FROM ({_TOP5}))
      UNION ALL SELECT 'index', index_name, date, close_value FROM ({_VALID_INDEX})
      WHERE index_name IN ('LC100', 'LC50'))
SELECT series_type, series_id, date,
  100.0 * value / first(value ORDER BY date) OVER (PARTITION BY series_type, series_id) AS rebased
FROM s, w WHERE s.date BETWEEN w.start_date AND w.end_date
"""
TRACKING_ERROR_SQL = f"""
WITH w AS (SELECT start_date, end_date FROM ({_WINDOW}) WHERE years = 3),
fi AS (SELECT * FROM ({_FUND_INDEX}) WHERE amfi_code IN (SELECT amfi_code FROM ({_TOP5}))),
p AS (SELECT fi.amfi_code, fr.daily_return - ir.daily_return AS diff
      FROM fi JOIN ({_FUND_RETURNS}) fr USING (amfi_code)
      JOIN ({_INDEX_RETURNS}) ir ON ir.index_name = fi.index_name AND ir.date = fr.date, w
      WHERE fr.date BETWEEN w.start_date AND w.end_date),
t AS (SELECT amfi_code, stddev_samp(diff) AS sd, count(*) AS n FROM p GROUP BY 1)
SELECT fi.amfi_code, fi.scheme_name, fi.benchmark, CASE WHEN t.n >= 2 THEN t.sd * sqrt(252) END AS Tracking_Error_3Y
FROM fi LEFT JOIN t USING (amfi_code)
"""
REPORTED_VS_COMPUTED_METRICS_SQL = f"""
WITH r AS (SELECT amfi_code, arg_max(as_of_date, as_of_date) AS as_of_date, arg_max(sharpe_ratio, as_of_date) AS rs,
                  arg_max(beta, as_of_date) AS rb FROM scheme_performance GROUP BY 1)
SELECT r.amfi_code, r.as_of_date, r.rs AS reported_sharpe, s.Sharpe_Ratio AS computed_sharpe,
  r.rs - s.Sharpe_Ratio AS sharpe_diff, r.rb AS reported_beta, g.Beta AS computed_beta, r.rb - g.Beta AS beta_diff
FROM r LEFT JOIN ({_SHARPE}) s USING (amfi_code) LEFT JOIN ({_FITS}) g USING (amfi_code)
WHERE r.amfi_code IN (SELECT amfi_code FROM fund_master)
"""
MAP_BENCHMARKS_SQL = """
SELECT f.benchmark, b.index_name, b.is_proxy, f.n_funds
FROM (SELECT benchmark, count(*) AS n_funds FROM fund_master GROUP BY 1) f LEFT JOIN benchmark_map b
  ON f.benchmark = b.benchmark
"""


def category_performance_summary(nav_history: DataFrame, index_levels: DataFrame, fund_master: DataFrame,
                                 benchmark_map: DataFrame) -> DataFrame:
    """Per fund category (NULL is a group): funds, funds with a 3-year CAGR, and the mean, smallest and largest
    3-year CAGR, Sharpe ratio and maximum drawdown of its funds; a peer-group view of the scorecard inputs."""
    base = fund_metrics(nav_history, index_levels, fund_master, benchmark_map)
    return base.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_funds"), F.count("CAGR_3Y").alias("n_with_cagr_3y"),
        F.avg("CAGR_3Y").alias("avg_cagr_3y"), F.min("CAGR_3Y").alias("min_cagr_3y"),
        F.max("CAGR_3Y").alias("max_cagr_3y"), F.avg("Sharpe_Ratio").alias("avg_sharpe"),
        F.avg("Max_Drawdown").alias("avg_max_drawdown"), F.min("Max_Drawdown").alias("worst_max_drawdown"))


CATEGORY_PERFORMANCE_SUMMARY_SQL = f"""
WITH base AS (
  SELECT f.amfi_code, f.category, c.CAGR_3Y, s.Sharpe_Ratio, d.Max_Drawdown
  FROM fund_master f LEFT JOIN ({_CAGR}) c USING (amfi_code) LEFT JOIN ({_SHARPE}) s USING (amfi_code)
  LEFT JOIN ({_MAX_DD}) d USING (amfi_code))
SELECT category, count(*) AS n_funds, count(CAGR_3Y) AS n_with_cagr_3y, avg(CAGR_3Y) AS avg_cagr_3y,
  min(CAGR_3Y) AS min_cagr_3y, max(CAGR_3Y) AS max_cagr_3y, avg(Sharpe_Ratio) AS avg_sharpe,
  avg(Max_Drawdown) AS avg_max_drawdown, min(Max_Drawdown) AS worst_max_drawdown
FROM base GROUP BY category
"""
