"""Reference SQL of the queries for DuckDB, composed from the constants kept beside each query's code.

Each statement reads views named like the input tables. Transaction questions read ``cleaned``, which is defined
here as a common table expression over the raw ``investor_transactions`` view.
"""

from __future__ import annotations

from fundspark.plans import cleaning, navfeed, performance, quality, reports, warehouse

_CLEANED = [
    (reports, "TOP_FUNDS_BY_VALUE_SQL"), (reports, "SIP_YOY_GROWTH_SQL"), (reports, "TRANSACTIONS_BY_STATE_SQL"),
    (reports, "TYPE_MIX_BY_TIER_SQL"), (reports, "KYC_FUNNEL_BY_AGE_SQL"), (reports, "AVG_TICKET_SIZE_SQL"),
    (reports, "LARGE_SIPS_SQL"), (reports, "PENDING_KYC_SQL"), (reports, "INVESTMENT_BY_STATE_SQL"),
    (reports, "TOTALS_BY_TYPE_SQL"), (reports, "AVG_BY_AGE_GENDER_SQL"), (reports, "STATES_ABOVE_SQL"),
    (reports, "BUSY_PAYMENT_MODES_SQL"), (reports, "RANK_WITHIN_STATE_SQL"), (reports, "RUNNING_TOTAL_SQL"),
    (reports, "TYPE_SHARE_SQL"), (reports, "KYC_SUMMARY_SQL"), (reports, "TOP_CITIES_SQL"),
    (reports, "FUND_NET_FLOWS_MONTHLY_SQL"), (reports, "CATEGORY_FLOWS_MONTHLY_SQL"),
    (reports, "INVESTOR_SEGMENT_SUMMARY_SQL"),
    
    
    (warehouse, "DIM_DATE_HOLIDAYS_SQL"), (warehouse, "DIM_FUND_ENRICHED_SQL"), (warehouse, "LOW_EXPENSE_FUNDS_SQL"),
    (warehouse, "TOP_FUNDS_BY_RETURN_SQL"), (warehouse, "BUILD_STAR_SCHEMA_SQL"),
    (warehouse, "LOAD_RECONCILIATION_SQL"),
    (quality, "STAR_RULE_VIOLATIONS_SQL"), (quality, "ORPHAN_FUND_REFERENCES_SQL"),
]
_RAW = [
    (warehouse, "FACT_NAV_FORWARD_FILL_SQL"), (warehouse, "FACT_PERFORMANCE_LOAD_SQL"),
    (warehouse, "FACT_AUM_MONTHLY_SQL"), (warehouse, "TOP_FUNDS_BY_AUM_SQL"), (warehouse, "MONTHLY_AVG_NAV_SQL"),
    (warehouse, "FUND_HOUSE_AUM_SHARE_SQL"), (warehouse, "AUM_GROWTH_MONTHLY_SQL"),
    
    
    
    (quality, "NAV_CODE_COVERAGE_SQL"), (quality, "DISTINCT_MASTER_VALUES_SQL"), (quality, "NAV_MASTER_KEY_DIFF_SQL"),
    (quality, "NAV_DUPLICATE_KEYS_SQL"), (quality, "NAV_ROWS_PER_FUND_SQL"), (quality, "NAV_NON_POSITIVE_COUNT_SQL"),
    (quality, "NAV_SERIES_SPAN_SQL"), (quality, "UNIQUE_KEY_VIOLATIONS_SQL"), (quality, "NAV_CALENDAR_GAPS_SQL"),
    (performance, "FUND_DAILY_RETURNS_SQL"), (performance, "INDEX_DAILY_RETURNS_SQL"),
    (performance, "RETURN_DISTRIBUTION_SQL"), (performance, "EXTREME_RETURNS_SQL"),
    (performance, "TRAILING_WINDOW_SQL"), (performance, "CAGR_TABLE_SQL"), (performance, "CATEGORY_LEADERS_SQL"),
    (performance, "ROLLING_ONE_YEAR_RETURNS_SQL"), (performance, "ROLLING_VOLATILITY_SQL"),
    (performance, "SHARPE_RANKING_SQL"), (performance, "ALPHA_BETA_SQL"), (performance, "DRAWDOWN_SERIES_SQL"),
    (performance, "MAX_DRAWDOWN_SQL"), (performance, "PERCENTILE_SCORES_SQL"), (performance, "FUND_SCORECARD_SQL"),
    (performance, "TOP_SCORED_FUNDS_SQL"), (performance, "REBASED_GROWTH_SQL"), (performance, "TRACKING_ERROR_SQL"),
    (performance, "REPORTED_VS_COMPUTED_METRICS_SQL"), (performance, "MAP_BENCHMARKS_SQL"),
    (performance, "CATEGORY_PERFORMANCE_SUMMARY_SQL"),
    (navfeed, "NAV_PAYLOAD_FLATTEN_SQL"), (navfeed, "NAV_HISTORY_UPSERT_SQL"), (navfeed, "NAV_REVISION_AUDIT_SQL"),
]


def _name(constant: str) -> str:
    return constant.removesuffix("_SQL").lower()


def with_cleaned(sql: str) -> str:
    """Prefix a statement over ``cleaned`` with the cleaning as a common table expression."""
    body = sql.strip()
    head = f"WITH cleaned AS ({cleaning.CLEANED_TRANSACTIONS_SQL})"
    if body.upper().startswith("WITH "):
        return f"{head},\n{body[5:]}"
    return f"{head}\n{body}"


def reference_sql() -> dict[str, str]:
    """Query name → DuckDB SQL over views named like the input tables."""
    out = {"clean_transactions": cleaning.CLEANED_TRANSACTIONS_SQL.strip(),
           "transaction_cleaning_log": cleaning.TRANSACTION_CLEANING_LOG_SQL.strip()}
    for module, constant in _CLEANED:
        out[_name(constant)] = with_cleaned(getattr(module, constant))
    for module, constant in _RAW:
        out[_name(constant)] = getattr(module, constant).strip()
    return out
