"""Ready-to-run queries: each takes a session and the folder holding the input tables and returns a DataFrame.

These wire the input tables (read with their declared schemas) to the operators of the other modules; the
transaction queries read the cleaned transactions, as the reports of a data team would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fundspark.llm.common import stored
from fundspark.plans import cleaning, navfeed, performance, quality, reports, scorehistory, warehouse
from fundspark.plans.refresh import write_scorecard_reports
from fundspark.plans.warehouse_load import load_warehouse
from fundspark.session import work_dir
from fundspark.sources.payloads import nav_payload_flatten as flatten_payloads
from fundspark.sources.payloads import payload_status, write_per_scheme
from fundspark.sources.tables import Tables


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)


def cleaned(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The cleaned transactions, or only some of their ``columns``: what a report does not name is never shuffled."""
    return cleaning.clean_transactions(_t(spark, folder).investor_transactions, columns=columns or cleaning.CLEAN_COLUMNS)


def cleaned_once(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The cleaned transactions, or only some of their ``columns``, written once as a table in the checkpoint folder.

    For jobs that read them in several passes or branches (a ranking or numbering pass and the final join, lookups joined
    back to the rows, model fitting)."""
    return stored(cleaned(spark, folder, *columns), "cleaned-transactions")


#: What pricing an investor's transactions needs of them.
FLOWS = ("investor_id", "amfi_code", "transaction_date", "transaction_type", "amount_inr", "date_anomaly_flag")


# --- cleaning and loading ---------------------------------------------------------------------------------------

def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the cleaned table and the cleaning log to a new folder and returns the stored table."""
    paths = cleaning.write_cleaned(_t(spark, folder).investor_transactions, work_dir(spark, "cleaned"))
    return spark.read.parquet(paths["cleaned"])


def transaction_cleaning_log(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.cleaning_log(_t(spark, folder).investor_transactions)


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the transactions into a new star schema and returns its stored fact."""
    out = work_dir(spark, "star_schema")
    warehouse.write_star_schema(cleaned_once(spark, folder), out, _t(spark, folder).market_holidays)
    return spark.read.parquet(f"{out}/fact_transactions")


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the transactions into a new star schema and counts what was stored."""
    return warehouse.write_star_schema(cleaned_once(spark, folder), work_dir(spark, "star_schema"),
                                       _t(spark, folder).market_holidays)


def warehouse_load(spark: SparkSession, folder: str) -> DataFrame:
    """Loads all dimensions and facts into a new warehouse and reports what was stored."""
    t = _t(spark, folder)
    return load_warehouse(cleaned_once(spark, folder), t.fund_master, t.nav_history, t.market_holidays,
                          t.scheme_performance, t.aum_snapshots, work_dir(spark, "warehouse"))


def dim_date_holidays(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.dim_date_holidays(cleaned(spark, folder, "transaction_date"), _t(spark, folder).market_holidays)


def dim_fund_enriched(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return warehouse.dim_fund_enriched(t.fund_master, t.nav_history, cleaned(spark, folder, "amfi_code"))


def fact_nav_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Checks and stores the daily NAV fact in a new folder and returns it."""
    return spark.read.parquet(warehouse.write_fact_nav(_t(spark, folder).nav_history, work_dir(spark, "fact_nav")))


def fact_performance_load(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.fact_performance_load(_t(spark, folder).scheme_performance)


def fact_aum_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.fact_aum_monthly(_t(spark, folder).aum_snapshots)


# --- warehouse questions ----------------------------------------------------------------------------------------

def top_funds_by_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_funds_by_value(cleaned(spark, folder, "amfi_code", "amount_inr"))


def top_funds_by_aum(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.top_funds_by_aum(_t(spark, folder).aum_snapshots)


def monthly_avg_nav(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.monthly_avg_nav(_t(spark, folder).nav_history)


def sip_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sip_yoy_growth(cleaned(spark, folder, "transaction_date", "transaction_type", "amount_inr"))


def transactions_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.transactions_by_state(cleaned(spark, folder, "state", "amount_inr"))


def low_expense_funds(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return warehouse.low_expense_funds(t.scheme_performance, t.fund_master, t.nav_history, cleaned(spark, folder, "amfi_code"))


def type_mix_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    return reports.type_mix_by_tier(cleaned(spark, folder, "city_tier", "transaction_type", "amount_inr"))


def top_funds_by_return(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return warehouse.top_funds_by_return(t.scheme_performance, t.fund_master, t.nav_history, cleaned(spark, folder, "amfi_code"))


def kyc_funnel_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kyc_funnel_by_age(cleaned(spark, folder, "age_group", "kyc_status"))


def avg_ticket_size(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_ticket_size(cleaned(spark, folder, "payment_mode", "transaction_type", "amount_inr"))


def fund_house_aum_share(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return warehouse.fund_house_aum_share(t.aum_snapshots, t.fund_master)


# --- transaction practice queries -------------------------------------------------------------------------------

def large_sips(spark: SparkSession, folder: str) -> DataFrame:
    return reports.large_sips(cleaned(spark, folder, "investor_id", "transaction_date", "transaction_type", "amount_inr", "state", "city"))


def pending_kyc(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pending_kyc(cleaned(spark, folder, "investor_id", "state", "kyc_status", "transaction_type", "amount_inr"))


def investment_by_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.investment_by_state(cleaned(spark, folder, "state", "amount_inr"))


def totals_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.totals_by_type(cleaned(spark, folder, "transaction_type", "amount_inr"))


def avg_by_age_gender(spark: SparkSession, folder: str) -> DataFrame:
    return reports.avg_by_age_gender(cleaned(spark, folder, "age_group", "gender", "amount_inr"))


def states_above(spark: SparkSession, folder: str) -> DataFrame:
    return reports.states_above(cleaned(spark, folder, "state", "amount_inr"))


def busy_payment_modes(spark: SparkSession, folder: str) -> DataFrame:
    return reports.busy_payment_modes(cleaned(spark, folder, "payment_mode"))


def rank_within_state(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rank_within_state(cleaned_once(spark, folder, "investor_id", "state", "amount_inr"))


def running_total(spark: SparkSession, folder: str) -> DataFrame:
    return reports.running_total(cleaned_once(spark, folder, "transaction_date", "amount_inr"))


def type_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.type_share(cleaned(spark, folder, "transaction_type", "amount_inr"))


def kyc_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kyc_summary(cleaned(spark, folder, "kyc_status"))


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_cities(cleaned(spark, folder, "city", "investor_id"))


def approx_distinct_investors_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_investors_by_city(cleaned(spark, folder, "city", "investor_id"))


# --- investor analytics -----------------------------------------------------------------------------------------

def fund_net_flows_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fund_net_flows_monthly(cleaned(spark, folder, "amfi_code", "transaction_date", "transaction_type", "amount_inr"))


def category_flows_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_flows_monthly(cleaned(spark, folder, "amfi_code", "transaction_date", "transaction_type", "amount_inr"), _t(spark, folder).fund_master)


def investor_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.investor_segment_summary(cleaned(spark, folder, "investor_id", "city_tier", "age_group", "gender", "amount_inr", "annual_income_lakh"))


# --- returns and risk -------------------------------------------------------------------------------------------

def fund_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return performance.fund_daily_returns(_t(spark, folder).nav_history)


def index_daily_returns(spark: SparkSession, folder: str) -> DataFrame:
    return performance.index_daily_returns(_t(spark, folder).index_levels)


def return_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return performance.return_distribution(_t(spark, folder).nav_history)


def extreme_returns(spark: SparkSession, folder: str) -> DataFrame:
    return performance.extreme_returns(_t(spark, folder).nav_history)


def approx_return_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return performance.approx_return_quantiles(_t(spark, folder).nav_history)


def trailing_window(spark: SparkSession, folder: str) -> DataFrame:
    return performance.nav_trailing_window(_t(spark, folder).nav_history)


def cagr_table(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return performance.cagr_table(t.nav_history, t.fund_master)


def category_leaders(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return performance.category_leaders(t.nav_history, t.fund_master)


def rolling_one_year_returns(spark: SparkSession, folder: str) -> DataFrame:
    return performance.rolling_one_year_returns(_t(spark, folder).nav_history)


def rolling_volatility(spark: SparkSession, folder: str) -> DataFrame:
    return performance.rolling_volatility(_t(spark, folder).nav_history)


def sharpe_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return performance.sharpe_ranking(t.nav_history, t.fund_master)


def alpha_beta(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return performance.alpha_beta(t.nav_history, t.index_levels, t.fund_master, t.benchmark_map)


def drawdown_series(spark: SparkSession, folder: str) -> DataFrame:
    return performance.drawdown_series(_t(spark, folder).nav_history)


def max_drawdown(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return performance.max_drawdown(t.nav_history, t.fund_master)


def percentile_scores(spark: SparkSession, folder: str) -> DataFrame:
    return performance.percentile_scores(_t(spark, folder).fund_master)


def _metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return performance.fund_metrics(t.nav_history, t.index_levels, t.fund_master, t.benchmark_map)


def fund_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the scorecard, alpha-beta and tracking-error reports to a new folder and returns the scorecard."""
    return write_scorecard_reports(_metrics(spark, folder), work_dir(spark, "scorecard"))


def fund_score_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return scorehistory.fund_score_history(t.nav_history, t.index_levels, t.fund_master, t.benchmark_map)


def top_scored_funds(spark: SparkSession, folder: str) -> DataFrame:
    return performance.top_scored_funds(performance.scored(_metrics(spark, folder)))


def rebased_growth(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return performance.rebased_growth(t.nav_history, top_scored_funds(spark, folder), t.index_levels)


def tracking_error(spark: SparkSession, folder: str) -> DataFrame:
    metrics = _metrics(spark, folder)
    top = performance.top_scored_funds(performance.scored(metrics)).select("amfi_code")
    return metrics.join(top, "amfi_code", "left_semi").select("amfi_code", "scheme_name", "benchmark", "Tracking_Error_3Y")


def reported_vs_computed_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return performance.reported_vs_computed_metrics(t.scheme_performance, t.nav_history, t.index_levels,
                                                    t.fund_master, t.benchmark_map)


def map_benchmarks(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return performance.map_benchmarks(t.fund_master, t.benchmark_map)


def nav_pivot_export(spark: SparkSession, folder: str) -> DataFrame:
    """Price matrix of the five best-scored funds (the charted funds)."""
    top = [r.amfi_code for r in top_scored_funds(spark, folder).select("amfi_code").collect()]
    return performance.nav_pivot_export(_t(spark, folder).nav_history, top)


# --- holdings ---------------------------------------------------------------------------------------------------


# --- data quality -----------------------------------------------------------------------------------------------

def raw_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.raw_table_profile(spark, folder)


def missing_cells(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.missing_cells({name: getattr(t, name) for name in (
        "fund_master", "nav_history", "index_levels", "investor_transactions", "portfolio_holdings",
        "scheme_performance", "aum_snapshots")})


def nav_code_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.key_coverage(t.fund_master, t.nav_history)


def distinct_master_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.distinct_values(_t(spark, folder).fund_master)


def nav_master_key_diff(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.key_set_diff(t.fund_master, t.nav_history)


def nav_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.nav_duplicate_keys(t.nav_history, t.index_levels)


def nav_rows_per_fund(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rows_per_series(_t(spark, folder).nav_history)


def nav_non_positive_count(spark: SparkSession, folder: str) -> DataFrame:
    return quality.non_positive_count(_t(spark, folder).nav_history)


def nav_series_span(spark: SparkSession, folder: str) -> DataFrame:
    return quality.series_span(_t(spark, folder).nav_history)


def star_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.star_rule_violations(cleaned(spark, folder), t.nav_history, t.aum_snapshots, t.fund_master)


def unique_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.unique_key_violations(t.nav_history, t.index_levels, t.scheme_performance, t.aum_snapshots)


def orphan_fund_references(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.orphan_fund_references(t.fund_master, t.nav_history, t.portfolio_holdings, t.scheme_performance,
                                          t.aum_snapshots, t.nav_payloads, cleaned(spark, folder, "amfi_code"))


def nav_calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return quality.nav_calendar_gaps(t.nav_history, t.market_holidays)


# --- NAV feed ---------------------------------------------------------------------------------------------------

def nav_payload_status(spark: SparkSession, folder: str) -> DataFrame:
    return payload_status(_t(spark, folder).nav_payloads)


def benchmark_relative_cagr(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return performance.benchmark_relative_cagr(t.nav_history, t.index_levels, t.fund_master, t.benchmark_map)


def nav_payload_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Stores each scheme's records and the status of every payload in a new folder and returns the stored records."""
    payloads, out = _t(spark, folder).nav_payloads, work_dir(spark, "nav_payloads")
    payload_status(payloads).write.parquet(f"{out}/status")
    records = flatten_payloads(payloads)
    stored = spark.read.schema(records.schema).parquet(write_per_scheme(records, f"{out}/schemes"))
    return stored.select(*records.columns)


def nav_history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the upsert into a fresh stored table and returns the stored result."""
    t = _t(spark, folder)
    table = work_dir(spark, "nav_table")
    return navfeed.upsert_nav_table(spark, t.nav_history, t.nav_payloads, table, full=True)


def nav_revision_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return navfeed.nav_revision_audit(t.nav_payloads, t.nav_history)


# --- streams ----------------------------------------------------------------------------------------------------

def _stream_source(folder: str, table: str) -> str:
    """The table as a pattern: a stream then reads it whether it is one file or a folder of part files."""
    return f"{folder}/{table}.parque[t]"


# --- models and the daily refresh -------------------------------------------------------------------------------

def redemption_propensity(spark: SparkSession, folder: str) -> DataFrame:
    from fundspark.plans.propensity import PROFILE
    from fundspark.plans.propensity import redemption_propensity as model

    return model(cleaned_once(spark, folder, *FLOWS, *PROFILE, "annual_income_lakh"))


def fund_analytics_refresh(spark: SparkSession, folder: str) -> DataFrame:
    from fundspark.plans.refresh import fund_analytics_refresh as refresh

    return refresh(spark, folder, work_dir(spark, "refresh"))


def aum_growth_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.aum_growth_monthly(_t(spark, folder).aum_snapshots)


def category_performance_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return performance.category_performance_summary(t.nav_history, t.index_levels, t.fund_master, t.benchmark_map)
