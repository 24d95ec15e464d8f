"""Shared fixtures: one local Spark session and the folders of the test tables."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from fundspark.session import build_session

TABLES = ("fund_master", "nav_history", "index_levels", "benchmark_map", "market_holidays", "investor_transactions",
          "nav_payloads", "portfolio_holdings", "scheme_performance", "aum_snapshots")


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return str(Path(root) / name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="fundspark-test-ckpt-"),
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")
