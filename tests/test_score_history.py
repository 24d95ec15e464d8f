"""Scorecards of past quarter ends against scorecards of tables that end there, and metrics merged month by month."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundspark.operators.series import valid_nav
from fundspark.plans import performance as perf
from fundspark.plans import queries, scorehistory
from fundspark.sources.tables import Tables
from tests.conftest import data_dir
from tests.helpers import benchmark_table, index_table, master_table, nav_table, prices_from_returns


def test_past_scorecards_ignore_later_prices(spark):
    t = Tables(spark, data_dir("odd"))
    history = queries.fund_score_history(spark, data_dir("odd")).collect()
    ends = sorted({r.quarter_end for r in history})
    assert len(ends) > 4
    rank = {(r.quarter_end, r.amfi_code): r.Overall_Rank for r in history}
    for r in history:
        before = [e for e in ends if e < r.quarter_end][-1:]
        assert r.Previous_Rank == rank.get((*before, r.amfi_code)) and (r.Previous_Rank is None) == (r.Rank_Change is None)
    end = ends[len(ends) // 2]
    card = perf.fund_scorecard(t.nav_history.where(F.col("date") <= end), t.index_levels.where(F.col("date") <= end),
                               t.fund_master, t.benchmark_map).where("Fund_Scorecard is not null").collect()
    own = {r.amfi_code: r for r in history if r.quarter_end == end}
    assert own.keys() == {r.amfi_code for r in card}
    for r in card:
        assert r.Fund_Scorecard == pytest.approx(own[r.amfi_code].Fund_Scorecard, abs=1e-9)
        assert r.Overall_Rank == own[r.amfi_code].Overall_Rank


def test_months_merge_to_the_whole_series(spark):
    """Ups and downs over several months, a flat fund, and a fund whose worst fall crosses month ends."""
    rng = np.random.default_rng(2)
    navs = nav_table(spark, {1: prices_from_returns(rng.normal(0, 0.02, 200).tolist()), 2: [50.0] * 100,
                             3: [100.0] * 20 + [120.0] * 10 + [90.0] * 40 + [60.0] * 30, 4: [10.0]})
    index = index_table(spark, {"IDX": prices_from_returns(rng.normal(0, 0.01, 200).tolist())})
    master, mapping = master_table(spark, [(i, "Bench", 1.0) for i in (1, 2, 3, 4)]), benchmark_table(spark, [("Bench", "IDX")])
    months = scorehistory.fund_months(valid_nav(navs), index, perf.fund_index(master, mapping))
    merged = scorehistory.metrics_to_date(months).groupBy("amfi_code").agg(F.max_by(F.struct(
        "Max_Drawdown", "Sharpe_Ratio", "Alpha_annualized"), "month").alias("m")).select("amfi_code", "m.*")
    whole = {r.amfi_code: r for r in perf.fund_metrics(navs, index, master, mapping).collect()}
    assert merged.count() == 4
    for r in merged.collect():
        for name in ("Max_Drawdown", "Sharpe_Ratio", "Alpha_annualized"):
            expected = whole[r.amfi_code][name]
            assert r[name] == (None if expected is None else pytest.approx(expected, rel=1e-9, abs=1e-12)), (r, name)
