"""Laws the metrics must obey, on generated series (invented for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundspark.plans import performance as perf
from tests.helpers import benchmark_table, master_table, prices_from_returns

returns_lists = st.lists(st.floats(min_value=-0.05, max_value=0.05, allow_nan=False), min_size=6, max_size=40)
long_returns = st.lists(st.floats(min_value=-0.05, max_value=0.05, allow_nan=False), min_size=25, max_size=40)


def _series(spark, code_values: dict[int, list[float]], start=dt.date(2018, 1, 1), step_days: int = 7):
    rows = [(code, start + dt.timedelta(days=step_days * i), v) for code, vs in code_values.items()
            for i, v in enumerate(vs)]
    return spark.createDataFrame(rows, "amfi_code bigint, date date, nav double")


@settings(max_examples=4, deadline=None)
@given(returns=long_returns)
def test_fund_equal_to_its_index(spark, returns):
    prices = prices_from_returns(returns)
    # Observations 60 days apart span more than three years, so the 3-year window holds several returns.
    nav = _series(spark, {1: prices}, step_days=60)
    idx = nav.selectExpr("'IDX' AS index_name", "date", "nav AS close_value")
    master, bmap = master_table(spark, [(1, "Bench", 1.0)]), benchmark_table(spark, [("Bench", "IDX")])
    row = perf.alpha_beta(nav, idx, master, bmap).first()
    if row.Beta is not None:
        assert row.Beta == pytest.approx(1.0, abs=1e-9)
        assert row.Alpha_annualized == pytest.approx(0.0, abs=1e-9)
    top = spark.createDataFrame([(1,)], "amfi_code bigint")
    te = perf.tracking_error(nav, idx, master, bmap, top).first()
    assert te.Tracking_Error_3Y == pytest.approx(0.0, abs=1e-12)


@settings(max_examples=4, deadline=None)
@given(returns=returns_lists, scale=st.floats(min_value=0.01, max_value=1000))
def test_scaling_prices_changes_no_metric(spark, returns, scale):
    prices = prices_from_returns(returns)
    base = _series(spark, {1: prices})
    scaled = _series(spark, {1: [p * scale for p in prices]})
    master = master_table(spark, [(1, "B", 1.0)])
    a = perf.sharpe_ranking(base, master).first()
    b = perf.sharpe_ranking(scaled, master).first()
    assert (a.Sharpe_Ratio is None) == (b.Sharpe_Ratio is None)
    if a.Sharpe_Ratio is not None:
        assert a.Sharpe_Ratio == pytest.approx(b.Sharpe_Ratio, rel=1e-6, abs=1e-9)
    da, db = perf.max_drawdown(base, master).first(), perf.max_drawdown(scaled, master).first()
    assert da.Max_Drawdown == pytest.approx(db.Max_Drawdown, abs=1e-9) and da.Trough_Date == db.Trough_Date


def test_results_ignore_input_partitioning(spark):
    from tests.conftest import data_dir
    from fundspark.sources.tables import Tables

    t = Tables(spark, data_dir("sf0.01"))
    plain = perf.fund_scorecard(t.nav_history, t.index_levels, t.fund_master, t.benchmark_map)
    shuffled = perf.fund_scorecard(t.nav_history.repartition(13).sortWithinPartitions("nav"), t.index_levels,
                                   t.fund_master.repartition(3), t.benchmark_map)
    a = {r.amfi_code: (r.Overall_Rank, r.Fund_Scorecard) for r in plain.collect()}
    b = {r.amfi_code: (r.Overall_Rank, r.Fund_Scorecard) for r in shuffled.collect()}
    assert a.keys() == b.keys()
    for code in a:
        assert a[code][0] == b[code][0]
        assert (a[code][1] is None and b[code][1] is None) or a[code][1] == pytest.approx(b[code][1], abs=1e-9)
