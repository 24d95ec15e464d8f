"""The scorecard at past quarter ends, from summaries of fund months that add up.

A month of a fund is summed up by sums and cross-products of its returns and by its highest and lowest price and worst fall.
Both kinds merge month by month: sums add, and the worst fall over two stretches is that of either one or from the high of
the first to the low of the second. So the metrics of any past month end come from the same small table, not from the prices.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.operators.ranking import with_group_rank, with_percentile_scores
from fundspark.operators.series import index_returns, valid_nav, with_returns
from fundspark.plans.performance import PERIODS_PER_YEAR, RISK_FREE_RATE, SCORE_WEIGHTS, SCORED, fund_index, priced_dates
from fundspark.session import ensure_checkpoint_dir

SUMS = ("n", "r", "rr", "pairs", "x", "y", "xx", "xy")


def fund_months(prices: DataFrame, index_levels: DataFrame, funds: DataFrame) -> DataFrame:
    """One row per fund and calendar month (``month``, its first day) with valid ``prices``.

    ``n``, ``r``, ``rr``: number, sum and sum of squares of the fund's daily returns. ``pairs``, ``x``, ``y``, ``xx``, ``xy``:
    the same and the cross-product over days on which its own index (x) has a return too. ``high``, ``low``, ``fall``: the
    highest and lowest price and the largest fall from an earlier high of the month.
    """
    month = Window.partitionBy("amfi_code", "month").orderBy("date")
    indices = index_returns(index_levels).withColumnRenamed("daily_return", "_x")
    rows = (with_returns(prices, "amfi_code", "nav", out="_r").withColumn("month", F.trunc("date", "month"))
            .withColumn("_fall", F.col("nav") / F.max("nav").over(month) - 1)
            .join(funds.select("amfi_code", "index_name"), "amfi_code")
            .join(F.broadcast(indices), ["index_name", "date"], "left"))
    r, x = F.col("_r"), F.col("_x")
    y = F.when(x.isNotNull(), r)
    x = F.when(r.isNotNull(), x)
    sums = {"n": F.count(r), "r": F.sum(r), "rr": F.sum(r * r), "pairs": F.count(y), "x": F.sum(x), "y": F.sum(y),
            "xx": F.sum(x * x), "xy": F.sum(x * y)}
    return rows.groupBy("amfi_code", "month").agg(
        *[F.coalesce(total, F.lit(0)).alias(name) for name, total in sums.items()],
        F.max("nav").alias("high"), F.min("nav").alias("low"), F.min("_fall").alias("fall"))


def metrics_to_date(months: DataFrame, rf: float = RISK_FREE_RATE, periods: int = PERIODS_PER_YEAR) -> DataFrame:
    """Sharpe ratio, alpha and largest drawdown of each fund from its first month up to each of its ``months``."""
    so_far = Window.partitionBy("amfi_code").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    across = F.col("low") / F.max("high").over(earlier) - 1
    merged = (months.withColumn("_fall", F.least("fall", across))
              .select("amfi_code", "month", F.min("_fall").over(so_far).alias("Max_Drawdown"),
                      *[F.sum(c).over(so_far).alias(c) for c in SUMS]))
    c = F.col
    spread = F.try_divide(c("rr") - c("r") * c("r") / c("n"), c("n") - 1)
    x_spread = c("xx") - c("x") * c("x") / c("pairs")
    slope = (c("xy") - c("x") * c("y") / c("pairs")) / x_spread
    return merged.select(
        "amfi_code", "month", "Max_Drawdown",
        F.when((c("n") > 1) & (spread > 0), (c("r") / c("n") - rf / periods) / F.sqrt(spread) * math.sqrt(periods)).alias("Sharpe_Ratio"),
        F.when((c("pairs") > 1) & (x_spread > 0), (c("y") - slope * c("x")) / c("pairs") * periods).alias("Alpha_annualized"))


def quarter_windows(dates: DataFrame, years: int = 3) -> DataFrame:
    """``quarter_end, end_date, start_date`` for every quarter end within the panel's ``dates``.

    ``end_date`` is the panel's last date up to then; ``start_date`` its first date from ``years`` before that on, NULL if the
    panel does not reach back so far.
    """
    dates = dates.distinct()
    span = dates.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    quarters = span.select("first", F.explode(F.sequence(F.trunc("first", "quarter"), "last", F.expr("interval 3 months"))).alias("q"), "last")
    quarters = quarters.withColumn("quarter_end", F.last_day(F.add_months("q", 2))).where("quarter_end <= last")
    ends = (dates.join(F.broadcast(quarters), F.col("date") <= F.col("quarter_end")).groupBy("quarter_end", "first")
            .agg(F.max("date").alias("end_date")).withColumn("target", F.add_months("end_date", -12 * years)))
    starts = (dates.join(F.broadcast(ends.where("target >= first")), F.col("date") >= F.col("target"))
              .groupBy("quarter_end").agg(F.min("date").alias("start_date")))
    return ends.select("quarter_end", "end_date").join(starts, "quarter_end", "left")


def growth_at(prices: DataFrame, windows: DataFrame) -> DataFrame:
    """``CAGR_3Y`` per fund and quarter end, for funds priced on both dates of its window."""
    days = F.datediff("end_date", "start_date")
    needed = windows.where("start_date < end_date").select("quarter_end", days.alias("days"), F.posexplode(
        F.array("start_date", "end_date")).alias("is_end", "date"))
    both = prices.join(F.broadcast(needed), "date").groupBy("amfi_code", "quarter_end", "days").agg(
        F.max(F.when(F.col("is_end") == 1, F.col("nav"))).alias("end"), F.max(F.when(F.col("is_end") == 0, F.col("nav"))).alias("start"))
    growth = F.pow(F.col("end") / F.col("start"), F.lit(365.25) / F.col("days")) - 1
    return both.select("amfi_code", "quarter_end", growth.alias("CAGR_3Y")).where("CAGR_3Y is not null")


def fund_score_history(nav_history: DataFrame, index_levels: DataFrame, fund_master: DataFrame,
                       benchmark_map: DataFrame) -> DataFrame:
    """The scorecard of every past quarter end, as if later prices did not exist, and each fund's change in rank.

    One row per quarter end and fund with a scorecard: the five scores, ``Fund_Scorecard``, ``Overall_Rank``,
    ``Previous_Rank`` (at the quarter end before) and ``Rank_Change``, positive when the fund rose. The fund master counts as
    it is today.
    """
    ensure_checkpoint_dir(nav_history.sparkSession)
    prices = valid_nav(nav_history).checkpoint()
    windows = quarter_windows(priced_dates(nav_history)).checkpoint()
    months = fund_months(prices, index_levels, fund_index(fund_master, benchmark_map))
    next_month = F.lead("month").over(Window.partitionBy("amfi_code").orderBy("month"))
    held = metrics_to_date(months).withColumn("_next", next_month)
    quarter_ends = windows.select("quarter_end")
    in_force = (F.col("month") <= F.col("quarter_end")) & (F.col("_next").isNull() | (F.col("_next") > F.col("quarter_end")))
    metrics = (held.join(F.broadcast(quarter_ends), in_force).drop("month", "_next")
               .join(growth_at(prices, windows), ["amfi_code", "quarter_end"], "left").checkpoint())

    key, expense = ["amfi_code", "quarter_end"], "expense_ratio_pct"
    scores = with_percentile_scores(metrics, key, {m: s for m, s in SCORED.items() if m != expense}, ("quarter_end",))
    costs = with_percentile_scores(fund_master.select("amfi_code", expense), ["amfi_code"], {expense: SCORED[expense]})
    blend = sum(F.col(name) * F.lit(w) for name, w in SCORE_WEIGHTS.items())
    card = (scores.join(costs, "amfi_code").withColumn("Fund_Scorecard", F.round(blend, 10))
            .where("Fund_Scorecard is not null"))
    ranked = with_group_rank(card, ["quarter_end"], "Fund_Scorecard", "Overall_Rank")
    by_fund = Window.partitionBy("amfi_code").orderBy("quarter_end")
    just_before = F.lag("quarter_end").over(by_fund) == F.last_day(F.add_months("quarter_end", -3))
    return (ranked.withColumn("Previous_Rank", F.when(just_before, F.lag("Overall_Rank").over(by_fund)))
            .select("quarter_end", "amfi_code", *SCORE_WEIGHTS, "Fund_Scorecard", "Overall_Rank", "Previous_Rank",
                    (F.col("Previous_Rank") - F.col("Overall_Rank")).alias("Rank_Change")))
