"""Reporting queries over cleaned investor transactions: flows by state, type, tier, age, payment mode and city.

Every query groups the cleaned rows, so Spark aggregates partially before the shuffle: a hot state, fund or
investor costs one partial row per task. Shares of a total are windows over the small aggregated result. Row-level
ranks and running totals use the range-partitioned operators of :mod:`fundspark.operators.ranking` instead of a
window over one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions import pct, round_half_up
from fundspark.operators.ranking import cumulative, with_group_rank

PURCHASE_TYPES = ("SIP", "Lumpsum")
REDEMPTION = "Redemption"
KNOWN_TYPES = (*PURCHASE_TYPES, REDEMPTION)
MONEY_SUM = "decimal(25,2)"


def _count() -> F.Column:
    return F.count(F.lit(1))


def _total(c: str = "amount_inr") -> F.Column:
    return F.sum(c).cast(MONEY_SUM)


def top_funds_by_value(txn: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` funds with the largest gross amount: every type adds, redemptions included."""
    return (txn.groupBy("amfi_code").agg(_total().alias("total_txn_value"))
            .orderBy(F.col("total_txn_value").desc(), F.col("amfi_code").asc()).limit(k))


def sip_yoy_growth(txn: DataFrame) -> DataFrame:
    """Yearly SIP totals and the percent growth over the previous year present in the data."""
    yearly = (txn.where(F.col("transaction_type") == "SIP")
              .groupBy(F.date_format("transaction_date", "yyyy").alias("yr"))
              .agg(_total().alias("sip_total")))
    prev = F.lag("sip_total").over(Window.orderBy("yr"))
    growth = F.try_divide((F.col("sip_total") - F.col("prev_year_total")) * 100, F.col("prev_year_total"))
    return (yearly.withColumn("prev_year_total", prev.cast(MONEY_SUM))
            .withColumn("yoy_growth_pct", round_half_up(growth, 2))
            .select("yr", "sip_total", "prev_year_total", "yoy_growth_pct"))


def transactions_by_state(txn: DataFrame) -> DataFrame:
    """Count and total amount per state, largest total first."""
    return (txn.groupBy("state").agg(_count().alias("txn_count"), _total().alias("total_amount"))
            .orderBy(F.col("total_amount").desc(), F.col("state").asc_nulls_first()))


def type_mix_by_tier(txn: DataFrame) -> DataFrame:
    """Each type's count, value and share (percent, 2 places) of its city tier's value."""
    agg = txn.groupBy("city_tier", "transaction_type").agg(_count().alias("txn_count"),
                                                           _total().alias("total_amount"))
    tier_total = F.sum("total_amount").over(Window.partitionBy("city_tier"))
    return (agg.withColumn("pct_of_tier_value", round_half_up(pct("total_amount", tier_total), 2))
            .orderBy(F.col("city_tier").asc_nulls_first(), F.col("total_amount").desc()))


def kyc_funnel_by_age(txn: DataFrame) -> DataFrame:
    """Transactions per age group and KYC status, with the status's share of its age group."""
    agg = txn.groupBy("age_group", "kyc_status").agg(_count().alias("investor_count"))
    group_total = F.sum("investor_count").over(Window.partitionBy("age_group"))
    return agg.withColumn("pct_within_age_group", round_half_up(pct("investor_count", group_total), 2))


def avg_ticket_size(txn: DataFrame) -> DataFrame:
    """Count and mean amount (2 places, halves away from zero) per payment mode and type.

    The mean is the exact decimal quotient of the sum by the count (15 places), so rounding it to cents cannot be
    thrown off by an earlier rounding.
    """
    mean = F.sum("amount_inr") / _count().cast("decimal(20,0)")
    return (txn.groupBy("payment_mode", "transaction_type")
            .agg(_count().alias("txn_count"), F.round(mean, 2).cast("double").alias("avg_ticket_size"))
            .orderBy(F.col("payment_mode").asc_nulls_first(), F.col("transaction_type").asc_nulls_first()))


def large_sips(txn: DataFrame, above: float = 50000) -> DataFrame:
    """SIP rows with an amount strictly above ``above``, largest first."""
    return (txn.where((F.col("transaction_type") == "SIP") & (F.col("amount_inr") > F.lit(above)))
            .select("investor_id", "transaction_date", "amount_inr", "state", "city")
            .orderBy(F.col("amount_inr").desc(), "investor_id", "transaction_date"))


def pending_kyc(txn: DataFrame) -> DataFrame:
    """Rows whose standardised KYC status is Pending."""
    return (txn.where(F.col("kyc_status") == "Pending")
            .select("investor_id", "state", "kyc_status", "transaction_type", "amount_inr"))


def investment_by_state(txn: DataFrame) -> DataFrame:
    """Total amount and number of transactions per state."""
    return (txn.groupBy("state").agg(_total().alias("total_investment"), _count().alias("total_transactions"))
            .orderBy(F.col("total_investment").desc()))


def totals_by_type(txn: DataFrame) -> DataFrame:
    """Count and total per transaction type, most frequent first."""
    return (txn.groupBy("transaction_type").agg(_count().alias("transaction_count"), _total().alias("total_amount"))
            .orderBy(F.col("transaction_count").desc()))


def avg_by_age_gender(txn: DataFrame) -> DataFrame:
    """Unrounded mean amount per age group and gender."""
    return (txn.groupBy("age_group", "gender")
            .agg((F.sum("amount_inr").cast("double") / _count()).alias("avg_investment"))
            .orderBy(F.col("age_group").asc_nulls_first(), F.col("gender").asc_nulls_first()))


def states_above(txn: DataFrame, total: float = 300000000) -> DataFrame:
    """States whose total amount is strictly above ``total``, largest first."""
    return (txn.groupBy("state").agg(_total().alias("total_investment"))
            .where(F.col("total_investment") > F.lit(total)).orderBy(F.col("total_investment").desc()))


def busy_payment_modes(txn: DataFrame, count: int = 5000) -> DataFrame:
    """Payment modes used strictly more than ``count`` times, busiest first."""
    return (txn.groupBy("payment_mode").agg(_count().alias("usage_count"))
            .where(F.col("usage_count") > count).orderBy(F.col("usage_count").desc()))


def rank_within_state(txn: DataFrame) -> DataFrame:
    """Every row ranked by amount within its state (largest first, gaps after ties)."""
    rows = txn.select("investor_id", "state", "amount_inr")
    return with_group_rank(rows, ["state"], "amount_inr", "state_rank", ascending=False)


def running_total(txn: DataFrame) -> DataFrame:
    """Every row with the total of all amounts dated on or before its date (end-of-day totals)."""
    rows = txn.select("transaction_date", "amount_inr")
    daily = cumulative(rows, "transaction_date", ascending=True, weight="amount_inr")
    totals = daily.select(F.col("transaction_date").alias("_d"),
                          (F.col("_wbefore") + F.col("_wsum")).cast(MONEY_SUM).alias("running_total"))
    return (rows.join(totals, rows["transaction_date"] == totals["_d"])
            .select("transaction_date", "amount_inr", "running_total"))


def type_share(txn: DataFrame) -> DataFrame:
    """Each type's total and its share of the grand total (percent, 2 places)."""
    agg = txn.groupBy("transaction_type").agg(_total().alias("type_total"))
    grand = F.sum("type_total").over(Window.partitionBy())
    return agg.withColumn("pct_of_total", round_half_up(pct("type_total", grand), 2))


def kyc_summary(txn: DataFrame) -> DataFrame:
    """Rows per KYC status and their share of all rows (percent, 2 places)."""
    agg = txn.groupBy("kyc_status").agg(_count().alias("total"))
    grand = F.sum("total").over(Window.partitionBy())
    return agg.withColumn("percentage", round_half_up(pct("total", grand), 2))


def distinct_investors_by_city(txn: DataFrame) -> DataFrame:
    """Exact distinct investors per city (NULL city is a group)."""
    return txn.groupBy("city").agg(F.count_distinct("investor_id").alias("unique_investors"))


def top_cities(txn: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cities with the most distinct investors, ties by city ascending (NULL first)."""
    return (distinct_investors_by_city(txn)
            .orderBy(F.col("unique_investors").desc(), F.col("city").asc_nulls_first()).limit(k))


def approx_distinct_investors_by_city(txn: DataFrame, log_entries: int = 14) -> DataFrame:
    """Approximate distinct investors per city from one theta sketch per city.

    A sketch keeps up to 2^``log_entries`` hashes: the count is exact until it is full, and then has a standard error
    of 2^(-``log_entries``/2), 0.8% at the default.
    """
    sketch = F.call_function("theta_sketch_agg", F.col("investor_id"), F.lit(log_entries))
    return txn.groupBy("city").agg(
        F.coalesce(F.call_function("theta_sketch_estimate", sketch), F.lit(0)).cast("bigint").alias("approx_investors"))


def _flow_sums() -> list[F.Column]:
    t, amt = F.col("transaction_type"), F.col("amount_inr")
    zero = F.lit(0).cast(MONEY_SUM)
    gross = F.coalesce(F.sum(F.when(t.isin(*PURCHASE_TYPES), amt)).cast(MONEY_SUM), zero)
    red = F.coalesce(F.sum(F.when(t == REDEMPTION, amt)).cast(MONEY_SUM), zero)
    return [gross.alias("gross_inflow"), red.alias("redemptions"), _count().alias("txn_count")]


def daily_flows(txn: DataFrame) -> DataFrame:
    """Per fund and date: ``gross_inflow, redemptions, net_flow, txn_count`` of known-type rows."""
    known = txn.where(F.col("transaction_type").isin(*KNOWN_TYPES))
    return (known.groupBy("amfi_code", "transaction_date").agg(*_flow_sums())
            .select("amfi_code", "transaction_date", "gross_inflow", "redemptions",
                    (F.col("gross_inflow") - F.col("redemptions")).cast(MONEY_SUM).alias("net_flow"), "txn_count"))


def fund_net_flows_monthly(txn: DataFrame) -> DataFrame:
    """Per fund and month: gross purchases, redemptions, net flow and row count of known-type rows."""
    known = txn.where(F.col("transaction_type").isin(*KNOWN_TYPES))
    return (known.groupBy("amfi_code", F.date_format("transaction_date", "yyyy-MM").alias("year_month"))
            .agg(*_flow_sums())
            .select("amfi_code", "year_month", "gross_inflow", "redemptions",
                    (F.col("gross_inflow") - F.col("redemptions")).cast(MONEY_SUM).alias("net_flow"), "txn_count"))


def category_flows_monthly(txn: DataFrame, fund_master: DataFrame) -> DataFrame:
    """Monthly net inflow per fund category and sub-category.

    Flows are first summed per fund and month, so the join to the master sees one row per fund-month instead of
    every transaction of a hot fund.
    """
    per_fund = fund_net_flows_monthly(txn)
    master = fund_master.select("amfi_code", "category", "sub_category")
    joined = per_fund.join(master, "amfi_code")
    return (joined.groupBy("year_month", "category", "sub_category")
            .agg(F.sum("net_flow").cast(MONEY_SUM).alias("net_inflow"), F.sum("txn_count").alias("txn_count")))


def investor_segment_summary(txn: DataFrame) -> DataFrame:
    """Per city tier, age group and gender: distinct investors, rows, total amount and mean declared income."""
    return txn.groupBy("city_tier", "age_group", "gender").agg(
        F.count_distinct("investor_id").alias("investors"), _count().alias("txn_count"),
        _total().alias("total_amount"),
        F.try_divide(F.sum("annual_income_lakh").cast("double"), F.count("annual_income_lakh").cast("double"))
        .alias("avg_income_lakh"))


# Reference SQL (DuckDB) over a view ``cleaned`` of the cleaned transactions, one constant per query.
TOP_FUNDS_BY_VALUE_SQL = """
SELECT amfi_code, CAST(sum(amount_inr) AS DECIMAL(25,2)) AS total_txn_value
FROM cleaned GROUP BY amfi_code ORDER BY total_txn_value DESC, amfi_code LIMIT 5
"""
SIP_YOY_GROWTH_SQL = """
WITH y AS (SELECT strftime(transaction_date, '%Y') AS yr, CAST(sum(amount_inr) AS DECIMAL(25,2)) AS sip_total
           FROM cleaned WHERE transaction_type = 'SIP' GROUP BY 1),
l AS (SELECT yr, sip_total, lag(sip_total) OVER (ORDER BY yr) AS prev_year_total FROM y)
SELECT yr, sip_total, prev_year_total,
  CASE WHEN prev_year_total <> 0 THEN
    round(CAST(sip_total - prev_year_total AS DOUBLE) * 100 / CAST(prev_year_total AS DOUBLE), 2) END
    AS yoy_growth_pct
FROM l
"""
TRANSACTIONS_BY_STATE_SQL = """
SELECT state, count(*) AS txn_count, CAST(sum(amount_inr) AS DECIMAL(25,2)) AS total_amount
FROM cleaned GROUP BY state
"""
TYPE_MIX_BY_TIER_SQL = """
WITH a AS (SELECT city_tier, transaction_type, count(*) AS txn_count,
                  CAST(sum(amount_inr) AS DECIMAL(25,2)) AS total_amount
           FROM cleaned GROUP BY 1, 2)
SELECT *, round(CAST(total_amount AS DOUBLE) * 100
                / CAST(sum(total_amount) OVER (PARTITION BY city_tier) AS DOUBLE), 2) AS pct_of_tier_value
FROM a
"""
KYC_FUNNEL_BY_AGE_SQL = """
WITH a AS (SELECT age_group, kyc_status, count(*) AS investor_count FROM cleaned GROUP BY 1, 2)
SELECT *, round(investor_count * 100.0 / sum(investor_count) OVER (PARTITION BY age_group), 2)
  AS pct_within_age_group
FROM a
"""
AVG_TICKET_SIZE_SQL = """
SELECT payment_mode, transaction_type, count(*) AS txn_count,
  CAST((2 * sum(CAST(amount_inr * 100 AS HUGEINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_ticket_size
FROM cleaned GROUP BY 1, 2
"""
LARGE_SIPS_SQL = """
SELECT investor_id, transaction_date, amount_inr, state, city FROM cleaned
WHERE transaction_type = 'SIP' AND amount_inr > 50000
"""
PENDING_KYC_SQL = """
SELECT investor_id, state, kyc_status, transaction_type, amount_inr FROM cleaned WHERE kyc_status = 'Pending'
"""
INVESTMENT_BY_STATE_SQL = """
SELECT state, CAST(sum(amount_inr) AS DECIMAL(25,2)) AS total_investment, count(*) AS total_transactions
FROM cleaned GROUP BY state
"""
TOTALS_BY_TYPE_SQL = """
SELECT transaction_type, count(*) AS transaction_count, CAST(sum(amount_inr) AS DECIMAL(25,2)) AS total_amount
FROM cleaned GROUP BY transaction_type
"""
AVG_BY_AGE_GENDER_SQL = """
SELECT age_group, gender, CAST(sum(amount_inr) AS DOUBLE) / count(*) AS avg_investment FROM cleaned GROUP BY 1, 2
"""
STATES_ABOVE_SQL = """
SELECT state, CAST(sum(amount_inr) AS DECIMAL(25,2)) AS total_investment FROM cleaned GROUP BY state
HAVING sum(amount_inr) > 300000000
"""
BUSY_PAYMENT_MODES_SQL = """
SELECT payment_mode, count(*) AS usage_count FROM cleaned GROUP BY payment_mode HAVING count(*) > 5000
"""
RANK_WITHIN_STATE_SQL = """
SELECT investor_id, state, amount_inr,
  CAST(rank() OVER (PARTITION BY state ORDER BY amount_inr DESC) AS INTEGER) AS state_rank
FROM cleaned
"""
RUNNING_TOTAL_SQL = """
SELECT transaction_date, amount_inr,
  CAST(sum(amount_inr) OVER (ORDER BY transaction_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(25,2)) AS running_total
FROM cleaned
"""
TYPE_SHARE_SQL = """
WITH a AS (SELECT transaction_type, CAST(sum(amount_inr) AS DECIMAL(25,2)) AS type_total FROM cleaned GROUP BY 1)
SELECT *, round(CAST(type_total AS DOUBLE) * 100 / CAST(sum(type_total) OVER () AS DOUBLE), 2) AS pct_of_total FROM a
"""
KYC_SUMMARY_SQL = """
WITH a AS (SELECT kyc_status, count(*) AS total FROM cleaned GROUP BY 1)
SELECT *, round(total * 100.0 / sum(total) OVER (), 2) AS percentage FROM a
"""
TOP_CITIES_SQL = """
SELECT city, count(DISTINCT investor_id) AS unique_investors FROM cleaned GROUP BY city
ORDER BY unique_investors DESC, city ASC NULLS FIRST LIMIT 5
"""
FUND_NET_FLOWS_MONTHLY_SQL = """
SELECT amfi_code, strftime(transaction_date, '%Y-%m') AS year_month,
  CAST(coalesce(sum(amount_inr) FILTER (WHERE transaction_type IN ('SIP', 'Lumpsum')), 0) AS DECIMAL(25,2))
    AS gross_inflow,
  CAST(coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'Redemption'), 0) AS DECIMAL(25,2)) AS redemptions,
  CAST(coalesce(sum(amount_inr) FILTER (WHERE transaction_type IN ('SIP', 'Lumpsum')), 0)
       - coalesce(sum(amount_inr) FILTER (WHERE transaction_type = 'Redemption'), 0) AS DECIMAL(25,2)) AS net_flow,
  count(*) AS txn_count
FROM cleaned WHERE transaction_type IN ('SIP', 'Lumpsum', 'Redemption') GROUP BY 1, 2
"""
CATEGORY_FLOWS_MONTHLY_SQL = """
SELECT strftime(c.transaction_date, '%Y-%m') AS year_month, f.category, f.sub_category,
  CAST(sum(CASE WHEN c.transaction_type = 'Redemption' THEN -c.amount_inr ELSE c.amount_inr END) AS DECIMAL(25,2))
    AS net_inflow,
  count(*) AS txn_count
FROM cleaned c JOIN fund_master f ON c.amfi_code = f.amfi_code
WHERE c.transaction_type IN ('SIP', 'Lumpsum', 'Redemption') GROUP BY 1, 2, 3
"""
INVESTOR_SEGMENT_SUMMARY_SQL = """
SELECT city_tier, age_group, gender, count(DISTINCT investor_id) AS investors, count(*) AS txn_count,
  CAST(sum(amount_inr) AS DECIMAL(25,2)) AS total_amount,
  CAST(sum(annual_income_lakh) AS DOUBLE) / count(annual_income_lakh) AS avg_income_lakh
FROM cleaned GROUP BY 1, 2, 3
"""
