"""Small invented tables for the unit tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from fundspark.schemas import BENCHMARK_MAP, FUND_MASTER, INDEX_LEVELS, INVESTOR_TRANSACTIONS, NAV_HISTORY


def day(i: int, start: dt.date = dt.date(2024, 1, 1)) -> dt.date:
    return start + dt.timedelta(days=i)


def prices_from_returns(returns: list[float], start: float = 100.0) -> list[float]:
    out = [start]
    for r in returns:
        out.append(out[-1] * (1 + r))
    return out


def nav_table(spark, series: dict[int, list[float]], start: dt.date = dt.date(2024, 1, 1)):
    rows = [(code, day(i, start), v) for code, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, NAV_HISTORY)


def index_table(spark, series: dict[str, list[float]], start: dt.date = dt.date(2024, 1, 1)):
    rows = [(name, day(i, start), v) for name, values in series.items() for i, v in enumerate(values)]
    return spark.createDataFrame(rows, INDEX_LEVELS)


def master_table(spark, funds: list[tuple[int, str, float]]):
    """Funds as (code, benchmark, expense ratio)."""
    rows = [(code, "House", f"Fund {code}", "Equity", "Large Cap", "Direct", dt.date(2010, 1, 1), bench, er, 0.0,
             500, 5000, "Manager", "High", "EQ01") for code, bench, er in funds]
    return spark.createDataFrame(rows, FUND_MASTER)


def benchmark_table(spark, pairs: list[tuple[str, str]]):
    return spark.createDataFrame([(b, i, False) for b, i in pairs], BENCHMARK_MAP)


def raw_txn(spark, rows: list[dict]):
    """Raw text transactions; unspecified fields take plain valid values."""
    base = {"investor_id": "INV000000001", "transaction_date": "2024-01-02", "amfi_code": "100001",
            "transaction_type": "SIP", "amount_inr": "1000.00", "state": "Alpha", "city": "Alphapur",
            "city_tier": "T30", "age_group": "26-35", "gender": "F", "annual_income_lakh": "10.5",
            "payment_mode": "UPI", "kyc_status": "Verified"}
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in INVESTOR_TRANSACTIONS.names) for r in full],
                                 INVESTOR_TRANSACTIONS)
