"""Declared schemas of the input tables and of the star schema."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, DT, B, I = StringType(), LongType(), DoubleType(), DateType(), BooleanType(), IntegerType()

FUND_MASTER = _schema(
    ("amfi_code", L), ("fund_house", S), ("scheme_name", S), ("category", S), ("sub_category", S), ("plan", S),
    ("launch_date", DT), ("benchmark", S), ("expense_ratio_pct", D), ("exit_load_pct", D), ("min_sip_amount", L),
    ("min_lumpsum_amount", L), ("fund_manager", S), ("risk_category", S), ("sebi_category_code", S),
)
NAV_HISTORY = _schema(("amfi_code", L), ("date", DT), ("nav", D))
INDEX_LEVELS = _schema(("index_name", S), ("date", DT), ("close_value", D))
BENCHMARK_MAP = _schema(("benchmark", S), ("index_name", S), ("is_proxy", B))
MARKET_HOLIDAYS = _schema(("holiday_date", DT), ("holiday_name", S))
RAW_TRANSACTION_COLUMNS = (
    "investor_id", "transaction_date", "amfi_code", "transaction_type", "amount_inr", "state", "city", "city_tier",
    "age_group", "gender", "annual_income_lakh", "payment_mode", "kyc_status",
)
INVESTOR_TRANSACTIONS = _schema(*[(c, S) for c in RAW_TRANSACTION_COLUMNS])
NAV_PAYLOADS = _schema(("scheme_name", S), ("scheme_code", L), ("fetched_at", TimestampType()), ("payload", S))
PORTFOLIO_HOLDINGS = _schema(
    ("amfi_code", L), ("stock_symbol", S), ("stock_name", S), ("sector", S), ("weight_pct", D),
    ("market_value_cr", D), ("current_price_inr", D), ("portfolio_date", DT),
)
SCHEME_PERFORMANCE = _schema(
    ("amfi_code", L), ("as_of_date", DT), ("scheme_name", S), ("category", S), ("plan", S), ("return_1yr_pct", S),
    ("return_3yr_pct", S), ("return_5yr_pct", S), ("expense_ratio_pct", S), ("sharpe_ratio", D), ("beta", D),
    ("std_dev_ann_pct", D), ("max_drawdown_pct", D), ("aum_crore", L), ("morningstar_rating", I), ("risk_grade", S),
)
AUM_SNAPSHOTS = _schema(("amfi_code", L), ("snapshot_date", DT), ("aum_inr", DecimalType(20, 2)))

INPUT_TABLES: dict[str, StructType] = {
    "fund_master": FUND_MASTER,
    "nav_history": NAV_HISTORY,
    "index_levels": INDEX_LEVELS,
    "benchmark_map": BENCHMARK_MAP,
    "market_holidays": MARKET_HOLIDAYS,
    "investor_transactions": INVESTOR_TRANSACTIONS,
    "nav_payloads": NAV_PAYLOADS,
    "portfolio_holdings": PORTFOLIO_HOLDINGS,
    "scheme_performance": SCHEME_PERFORMANCE,
    "aum_snapshots": AUM_SNAPSHOTS,
}

MONEY = DecimalType(15, 2)
INCOME = DecimalType(10, 2)
MONEY_SUM = DecimalType(25, 2)

CLEAN_TRANSACTIONS = _schema(
    ("investor_id", S), ("transaction_date", DT), ("amfi_code", L), ("transaction_type", S), ("amount_inr", MONEY),
    ("state", S), ("city", S), ("city_tier", S), ("age_group", S), ("gender", S), ("annual_income_lakh", INCOME),
    ("payment_mode", S), ("kyc_status", S), ("date_anomaly_flag", B),
)

DIM_FUND = _schema(
    ("amfi_code", L), ("scheme_name", S), ("fund_house", S), ("category", S), ("sub_category", S),
    ("expense_ratio", D), ("inception_date", DT),
)
DIM_DATE = _schema(
    ("date_key", DT), ("year", I), ("quarter", I), ("month", I), ("month_name", S), ("day", I),
    ("day_of_week", S), ("is_weekend", I), ("is_holiday", I),
)
FACT_TRANSACTIONS = _schema(
    ("transaction_id", L), ("investor_id", S), ("date_key", DT), ("amfi_code", L), ("transaction_type", S),
    ("amount_inr", MONEY), ("state", S), ("city", S), ("city_tier", S), ("age_group", S), ("gender", S),
    ("annual_income_lakh", INCOME), ("payment_mode", S), ("kyc_status", S), ("date_anomaly_flag", I),
)
FACT_NAV = _schema(("nav_id", L), ("amfi_code", L), ("date_key", DT), ("nav", D), ("was_forward_filled", I))
FACT_PERFORMANCE = _schema(
    ("performance_id", L), ("amfi_code", L), ("date_key", DT), ("return_1y", D), ("return_3y", D),
    ("return_5y", D), ("expense_ratio", D), ("is_anomaly", I),
)
FACT_AUM = _schema(("aum_id", L), ("amfi_code", L), ("year_month", S), ("aum_inr", DecimalType(20, 2)))
DAILY_FLOWS = _schema(
    ("amfi_code", L), ("transaction_date", DT), ("gross_inflow", MONEY_SUM), ("redemptions", MONEY_SUM),
    ("txn_count", L), ("rule", S),
)

NAV_RECORD = ArrayType(_schema(("date", S), ("nav", S)))
