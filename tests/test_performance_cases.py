"""Return and risk metrics on hand-computed cases."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from fundspark.operators.series import trailing_window, valid_nav
from fundspark.plans import performance as perf
from tests.helpers import benchmark_table, index_table, master_table, nav_table, prices_from_returns


def test_daily_returns_between_consecutive_prices(spark):
    nav = nav_table(spark, {1: [100.0, 110.0, 99.0]})
    got = [r.daily_return for r in perf.fund_daily_returns(nav).orderBy("date").collect()]
    assert got == pytest.approx([0.1, -0.1])


def test_returns_ignore_invalid_and_repeated_prices(spark):
    rows = [(1, dt.date(2024, 1, 1), 100.0), (1, dt.date(2024, 1, 1), 100.0), (1, dt.date(2024, 1, 2), None),
            (1, dt.date(2024, 1, 3), -5.0), (1, dt.date(2024, 1, 4), 0.0), (1, dt.date(2024, 1, 5), 120.0),
            (1, dt.date(2024, 1, 5), 110.0)]
    nav = spark.createDataFrame(rows, "amfi_code bigint, date date, nav double")
    got = perf.fund_daily_returns(nav).collect()
    assert [(r.date, r.daily_return) for r in got] == [(dt.date(2024, 1, 5), pytest.approx(0.2))]


def test_trailing_window_on_leap_day(spark):
    dates = [dt.date(2023, 2, 27), dt.date(2023, 2, 28), dt.date(2023, 3, 1), dt.date(2024, 2, 29)]
    nav = spark.createDataFrame([(1, d, 10.0) for d in dates], "amfi_code bigint, date date, nav double")
    rows = {r.years: r for r in trailing_window(valid_nav(nav), (1, 3)).collect()}
    assert rows[1].target_start == dt.date(2023, 2, 28)
    assert rows[1].start_date == dt.date(2023, 2, 28)
    assert rows[3].start_date is None


def test_cagr_over_four_years(spark):
    nav = spark.createDataFrame([(1, dt.date(2021, 1, 1), 100.0), (1, dt.date(2025, 1, 1), 200.0)],
                                "amfi_code bigint, date date, nav double")
    master = master_table(spark, [(1, "B", 1.0)])
    row = perf.cagr_table(nav, master, (4, 5)).collect()[0]
    assert row.CAGR_4Y == pytest.approx(0.189207, abs=1e-6)
    assert row.CAGR_5Y is None


def test_sharpe_and_sortino(spark):
    returns = spark.createDataFrame([(1, float(r)) for r in (0.02, -0.01, 0.04, -0.03)],
                                    "amfi_code bigint, daily_return double")
    row = perf.sharpe_sortino(returns, rf=0.0).collect()[0]
    assert row.Sharpe_Ratio == pytest.approx(2.5529, abs=1e-4)
    assert row.Sortino_Ratio == pytest.approx(5.6125, abs=1e-4)
    one_negative = spark.createDataFrame([(1, 0.02), (1, -0.01), (1, 0.04)], "amfi_code bigint, daily_return double")
    assert perf.sharpe_sortino(one_negative, rf=0.0).collect()[0].Sortino_Ratio is None


def _regression_inputs(spark):
    index = prices_from_returns([0.01, 0.02, 0.03, 0.04])
    fund = prices_from_returns([0.01, 0.03, 0.02, 0.04])
    return (nav_table(spark, {1: fund}), index_table(spark, {"IDX": index}),
            master_table(spark, [(1, "Bench", 1.0)]), benchmark_table(spark, [("Bench", "IDX")]))


def test_alpha_beta_example(spark):
    nav, idx, master, bmap = _regression_inputs(spark)
    row = perf.alpha_beta(nav, idx, master, bmap).collect()[0]
    assert row.Beta == pytest.approx(0.8)
    assert row.Alpha_annualized == pytest.approx(1.26)
    assert row.R_squared == pytest.approx(0.64)
    assert row.p_value == pytest.approx(0.2, abs=1e-9)
    assert row.n_obs == 4 and row.Alpha_Rank == 1


def test_unmapped_fund_keeps_a_row(spark):
    nav, idx, _, bmap = _regression_inputs(spark)
    master = master_table(spark, [(1, "Unknown", 1.0)])
    row = perf.alpha_beta(nav, idx, master, bmap).collect()[0]
    assert row.n_obs == 0 and row.Beta is None and row.benchmark_series_used is None and row.Alpha_Rank is None


def test_tracking_error_example(spark):
    # The first price lies years before the others, so the 3-year window starts at the second date and the
    # return dated there (computed over the whole history) still counts.
    dates = [dt.date(2020, 1, 1)] + [dt.date(2024, 1, d) for d in (1, 2, 3, 4)]
    fund = prices_from_returns([0.01, 0.03, 0.02, 0.04])
    index = prices_from_returns([0.01, 0.02, 0.03, 0.04])
    nav = spark.createDataFrame([(1, d, v) for d, v in zip(dates, fund)], "amfi_code bigint, date date, nav double")
    idx = spark.createDataFrame([("IDX", d, v) for d, v in zip(dates, index)],
                                "index_name string, date date, close_value double")
    master, bmap = master_table(spark, [(1, "Bench", 1.0)]), benchmark_table(spark, [("Bench", "IDX")])
    top = spark.createDataFrame([(1,)], "amfi_code bigint")
    row = perf.tracking_error(nav, idx, master, bmap, top).collect()[0]
    assert row.Tracking_Error_3Y == pytest.approx(0.1296, abs=1e-4)


def test_max_drawdown_cases(spark):
    nav = nav_table(spark, {1: [100.0, 120.0, 120.0, 90.0, 120.0, 90.0], 2: [100.0, 101.0, 102.0]})
    master = master_table(spark, [(1, "B", 1.0), (2, "B", 1.0)])
    rows = {r.amfi_code: r for r in perf.max_drawdown(nav, master).collect()}
    first = dt.date(2024, 1, 1)
    assert rows[1].Max_Drawdown == pytest.approx(-0.25)
    assert (rows[1].Peak_Date, rows[1].Trough_Date, rows[1].Drawdown_Days) == (
        first + dt.timedelta(days=1), first + dt.timedelta(days=3), 2)
    assert (rows[2].Max_Drawdown, rows[2].Peak_Date, rows[2].Trough_Date, rows[2].Drawdown_Days) == (
        0.0, first, first, 0)
    assert (rows[2].MaxDD_Rank, rows[1].MaxDD_Rank) == (1, 2)


def test_drawdown_laws(spark):
    series = [100.0, 90.0, 130.0, 65.0, 70.0, 140.0, 139.0]
    base = perf.drawdown_series(nav_table(spark, {1: series})).orderBy("date").collect()
    scaled = perf.drawdown_series(nav_table(spark, {1: [v * 7.5 for v in series]})).orderBy("date").collect()
    assert all(-1 < r.drawdown <= 0 for r in base)
    assert [r.drawdown for r in base] == pytest.approx([r.drawdown for r in scaled])


def test_percentile_scores_average_ties(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 2.0), (4, 3.0), (5, None)], "amfi_code bigint, v double")
    from fundspark.operators.ranking import with_percentile_score

    got = {r.amfi_code: r.s for r in with_percentile_score(df, "v", "s", ascending=True).collect()}
    assert got == {1: 25.0, 2: 62.5, 3: 62.5, 4: 100.0, 5: None}


def test_scorecard_blend_and_tied_rank(spark):
    from fundspark.plans.performance import SCORE_WEIGHTS

    blend = sum(w * s for w, s in zip(SCORE_WEIGHTS.values(), (97.5, 100, 87.5, 45, 82.5)))
    assert round(blend, 10) == 86.75
    a = round(sum(w * s for w, s in zip(SCORE_WEIGHTS.values(), (5, 32.5, 37.5, 31.25, 7.5))), 10)
    b = round(sum(w * s for w, s in zip(SCORE_WEIGHTS.values(), (12.5, 25, 27.5, 3.75, 65))), 10)
    assert a == b == 22.5625
    from fundspark.operators.ranking import with_rank

    df = spark.createDataFrame([(1, 30.0), (2, a), (3, b), (4, 10.0)], "amfi_code bigint, s double")
    ranks = {r.amfi_code: r.rank for r in with_rank(df, "s", "rank").collect()}
    assert ranks == {1: 1, 2: 2, 3: 2, 4: 4}


def test_rolling_one_year_return_handles_each_price_once(spark, capsys):
    dates = [dt.date(2023, 2, 28), dt.date(2023, 3, 1), dt.date(2024, 2, 28), dt.date(2024, 2, 29), dt.date(2024, 3, 1)]
    nav = spark.createDataFrame([(1, d, 10.0) for d in dates], "amfi_code bigint, date date, nav double")
    rolling = perf.rolling_one_year_returns(nav)
    assert {r.date: r.base_date for r in rolling.collect()} == {dates[2]: dates[0], dates[3]: dates[0], dates[4]: dates[1]}
    rolling.explain()
    assert "Union" not in capsys.readouterr().out


def test_rolling_one_year_return_uses_latest_base_on_or_before(spark):
    rows = [(1, dt.date(2023, 1, 2), 100.0), (1, dt.date(2023, 1, 5), 105.0), (1, dt.date(2024, 1, 4), 110.0),
            (1, dt.date(2024, 1, 5), 126.0)]
    nav = spark.createDataFrame(rows, "amfi_code bigint, date date, nav double")
    got = {r.date: (r.base_date, r.return_1y) for r in perf.rolling_one_year_returns(nav).collect()}
    assert got[dt.date(2024, 1, 4)] == (dt.date(2023, 1, 2), pytest.approx(0.1))
    assert got[dt.date(2024, 1, 5)] == (dt.date(2023, 1, 5), pytest.approx(0.2))
    assert dt.date(2023, 1, 5) not in got


def test_rolling_volatility_needs_a_full_window(spark):
    nav = nav_table(spark, {1: prices_from_returns([0.01, -0.02, 0.03, 0.0, 0.01])})
    got = perf.rolling_volatility(nav, window=3).orderBy("date").collect()
    assert len(got) == 3
    expected = math.sqrt(sum((x - 0.00666666) ** 2 for x in (0.01, -0.02, 0.03)) / 2) * math.sqrt(252)
    assert got[0].vol_ann == pytest.approx(expected, rel=1e-4)
