"""Star-schema build: date and fund dimensions, NAV, transaction, performance and AUM facts, rule checks.

Surrogate ids are numbered over a range-partitioned global order (:func:`with_row_ids`), never in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundspark.functions import PLAIN_NUMBER, strip
from fundspark.operators.ranking import with_row_ids
from fundspark.operators.series import valid_nav
from fundspark.plans.cleaning import KYC_STATUSES, TRANSACTION_TYPES
from fundspark.schemas import DIM_FUND, FACT_TRANSACTIONS

KNOWN_TYPES = tuple(TRANSACTION_TYPES.values())
KNOWN_KYC = tuple(s.capitalize() for s in KYC_STATUSES)
RETURN_BOUNDS = (-100.0, 1000.0)
EXPENSE_BOUNDS = (0.1, 2.5)


# --- dimensions -------------------------------------------------------------------------------------------------

def date_parts(dates: DataFrame, date_col: str = "date_key") -> DataFrame:
    """Calendar attributes of each date: full English month and day names; Saturday and Sunday are weekend."""
    d = F.col(date_col)
    return dates.select(
        d.alias("date_key"), F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"), F.dayofmonth(d).alias("day"),
        F.date_format(d, "EEEE").alias("day_of_week"), (F.weekday(d) >= 5).cast("int").alias("is_weekend"))


def dim_date(txn: DataFrame) -> DataFrame:
    """One row per observed transaction date, ``is_holiday`` 0."""
    dates = txn.select(F.col("transaction_date").alias("date_key")).where(F.col("date_key").isNotNull()).distinct()
    return date_parts(dates).withColumn("is_holiday", F.lit(0))


def mark_holidays(dim: DataFrame, holidays: DataFrame) -> DataFrame:
    """Set ``is_holiday`` from a holiday calendar (a fixed-size table, broadcast)."""
    h = holidays.select(F.col("holiday_date").alias("_h")).distinct()
    joined = dim.drop("is_holiday").join(F.broadcast(h), F.col("date_key") == F.col("_h"), "left")
    return joined.withColumn("is_holiday", F.col("_h").isNotNull().cast("int")).drop("_h")


def dim_date_holidays(txn: DataFrame, holidays: DataFrame) -> DataFrame:
    return mark_holidays(dim_date(txn), holidays)


def dim_fund(txn: DataFrame) -> DataFrame:
    """Distinct fund codes of the transactions, descriptive attributes NULL."""
    codes = txn.select("amfi_code").where(F.col("amfi_code").isNotNull()).distinct()
    return codes.select("amfi_code", *[F.lit(None).cast(f.dataType).alias(f.name) for f in DIM_FUND.fields[1:]])


def dim_fund_enriched(fund_master: DataFrame, nav_history: DataFrame, txn: DataFrame) -> DataFrame:
    """Every fund code used by the master, the NAV history or the transactions, with master attributes."""
    codes = (fund_master.select("amfi_code").unionByName(nav_history.select("amfi_code"))
             .unionByName(txn.select("amfi_code")).where(F.col("amfi_code").isNotNull()).distinct())
    attrs = fund_master.select("amfi_code", "scheme_name", "fund_house", "category", "sub_category",
                               F.col("expense_ratio_pct").alias("expense_ratio"),
                               F.col("launch_date").alias("inception_date"))
    return codes.join(attrs, "amfi_code", "left")


# --- facts ------------------------------------------------------------------------------------------------------

def fact_transaction_rows(txn: DataFrame, *more: str) -> DataFrame:
    """Cleaned rows in the fact's layout (no id yet): ``date_key`` and a 0/1 anomaly flag; ``more`` columns follow."""
    return txn.select(
        "investor_id", F.col("transaction_date").alias("date_key"), "amfi_code", "transaction_type", "amount_inr",
        "state", "city", "city_tier", "age_group", "gender", "annual_income_lakh", "payment_mode", "kyc_status",
        F.col("date_anomaly_flag").cast("int").alias("date_anomaly_flag"), *more)


def fact_rule_breaks() -> F.Column:
    """The first fact rule a row breaks, NULL when it breaks none."""
    c = F.col
    return (F.when(c("investor_id").isNull(), "investor_id NOT NULL")
            .when(c("date_key").isNull(), "date_key NOT NULL")
            .when(c("amfi_code").isNull(), "amfi_code NOT NULL")
            .when(c("transaction_type").isNull(), "transaction_type NOT NULL")
            .when(~c("transaction_type").isin(*KNOWN_TYPES), "transaction_type IN (SIP, Lumpsum, Redemption)")
            .when(c("amount_inr").isNull(), "amount_inr NOT NULL")
            .when(c("amount_inr") <= 0, "amount_inr > 0")
            .when(c("kyc_status").isNotNull() & ~c("kyc_status").isin(*KNOWN_KYC),
                  "kyc_status IN (Verified, Pending, Rejected)"))


def split_fact_rows(txn: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(loadable, quarantined)``: quarantined rows carry the ``rule`` they break."""
    tagged = fact_transaction_rows(txn).withColumn("rule", fact_rule_breaks())
    return tagged.where(F.col("rule").isNull()).drop("rule"), tagged.where(F.col("rule").isNotNull())


def fact_transactions(txn: DataFrame) -> DataFrame:
    """Loadable rows with ``transaction_id`` 1..n by fund, date, then the other columns (NULLs first)."""
    loadable, _ = split_fact_rows(txn)
    order = ["amfi_code", "date_key"] + [f.name for f in FACT_TRANSACTIONS.fields
                                         if f.name not in ("transaction_id", "amfi_code", "date_key")]
    ided = with_row_ids(loadable, order, "transaction_id")
    return ided.select(*[f.name for f in FACT_TRANSACTIONS.fields])


def price_stretches(nav_history: DataFrame) -> DataFrame:
    """Valid prices ``(amfi_code, date, nav)`` with ``until``, the last day on which each one holds.

    That is the day before the fund's next price; the last price holds on its own day only.
    """
    nxt = F.lead("date").over(Window.partitionBy("amfi_code").orderBy("date"))
    return valid_nav(nav_history).withColumn("until", F.coalesce(F.date_sub(nxt, 1), F.col("date")))


def spread_days(stretches: DataFrame) -> DataFrame:
    """One row per day of each stretch; days after the first are carried, ``was_forward_filled`` 1."""
    days = stretches.select("amfi_code", "nav", "date", F.explode(F.sequence("date", "until")).alias("date_key"))
    return days.select("amfi_code", "date_key", "nav",
                       (F.col("date_key") != F.col("date")).cast("int").alias("was_forward_filled"))


def daily_navs(nav_history: DataFrame) -> DataFrame:
    """Daily NAV per fund from its first to its last valid date; carried days flagged ``was_forward_filled`` 1."""
    return spread_days(price_stretches(nav_history))


def fact_nav_forward_fill(nav_history: DataFrame) -> DataFrame:
    """The rows of :func:`daily_navs` with ``nav_id`` 1..n by fund and date."""
    ided = with_row_ids(daily_navs(nav_history), ["amfi_code", "date_key"], "nav_id")
    return ided.select("nav_id", "amfi_code", "date_key", "nav", "was_forward_filled")


def _bounded(text: str, bounds: tuple[float, float]) -> tuple[F.Column, F.Column]:
    """``(value, is_anomaly)`` of a factsheet text figure: plain numbers inside ``bounds`` are kept."""
    t = strip(text)
    blank = t.isNull() | (t == "")
    number = F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))
    ok = number.between(bounds[0], bounds[1])
    value = F.when(ok, number)
    anomaly = ~blank & ~F.coalesce(ok, F.lit(False))
    return value, anomaly


def performance_rows(scheme_performance: DataFrame, return_bounds: tuple[float, float] = RETURN_BOUNDS,
                     expense_bounds: tuple[float, float] = EXPENSE_BOUNDS) -> DataFrame:
    """Factsheet returns and expense ratio parsed from text; implausible values NULL and the row flagged."""
    fields = {"return_1y": ("return_1yr_pct", return_bounds), "return_3y": ("return_3yr_pct", return_bounds),
              "return_5y": ("return_5yr_pct", return_bounds), "expense_ratio": ("expense_ratio_pct", expense_bounds)}
    cols, flags = [], []
    for out, (src, bounds) in fields.items():
        value, anomaly = _bounded(src, bounds)
        cols.append(value.alias(out))
        flags.append(anomaly)
    anomaly_any = flags[0] | flags[1] | flags[2] | flags[3]
    return scheme_performance.select("amfi_code", F.col("as_of_date").alias("date_key"), *cols,
                                     anomaly_any.cast("int").alias("is_anomaly"))


def fact_performance_load(scheme_performance: DataFrame) -> DataFrame:
    """The rows of :func:`performance_rows` with ``performance_id`` 1..n by fund and date."""
    ided = with_row_ids(performance_rows(scheme_performance), ["amfi_code", "date_key"], "performance_id")
    return ided.select("performance_id", "amfi_code", "date_key", "return_1y", "return_3y", "return_5y",
                       "expense_ratio", "is_anomaly")


def last_snapshots(aum_snapshots: DataFrame) -> DataFrame:
    """The latest valid snapshot per fund and month (largest value on a tied date), with its date."""
    valid = aum_snapshots.where(F.col("aum_inr").isNotNull() & (F.col("aum_inr") >= 0))
    monthly = (valid.groupBy("amfi_code", F.date_format("snapshot_date", "yyyy-MM").alias("year_month"))
               .agg(F.max(F.struct("snapshot_date", "aum_inr")).alias("_last")))
    return monthly.select("amfi_code", "year_month", "_last.aum_inr", "_last.snapshot_date")


def monthly_aum(aum_snapshots: DataFrame) -> DataFrame:
    """One AUM per fund and month, from :func:`last_snapshots`."""
    return last_snapshots(aum_snapshots).drop("snapshot_date")


def fact_aum_monthly(aum_snapshots: DataFrame) -> DataFrame:
    """The rows of :func:`monthly_aum` with ``aum_id`` 1..n by fund and month."""
    ided = with_row_ids(monthly_aum(aum_snapshots), ["amfi_code", "year_month"], "aum_id")
    return ided.select("aum_id", "amfi_code", "year_month", "aum_inr")


# --- warehouse queries ------------------------------------------------------------------------------------------

def performance_with_dim(scheme_performance: DataFrame, fund_master: DataFrame, nav_history: DataFrame,
                         txn: DataFrame) -> DataFrame:
    """Performance rows whose fund is in the fund dimension.

    Nearly all codes are in the master or the price history, so the transactions are cleaned and searched only when
    some code is in neither.
    """
    perf = fact_performance_load(scheme_performance)
    known = fund_master.select("amfi_code").union(nav_history.select("amfi_code")).distinct()
    unknown = perf.select("amfi_code").distinct().join(known, "amfi_code", "left_anti")
    if not unknown.isEmpty():
        known = known.union(unknown.join(txn, "amfi_code", "left_semi"))
    return perf.join(known, "amfi_code", "left_semi")


def low_expense_funds(scheme_performance: DataFrame, fund_master: DataFrame, nav_history: DataFrame,
                      txn: DataFrame, below: float = 1.0) -> DataFrame:
    """Performance rows with an expense ratio strictly below ``below``, cheapest first."""
    rows = performance_with_dim(scheme_performance, fund_master, nav_history, txn)
    return (rows.where(F.col("expense_ratio") < below).select("amfi_code", "expense_ratio")
            .orderBy("expense_ratio", "amfi_code"))


def top_funds_by_return(scheme_performance: DataFrame, fund_master: DataFrame, nav_history: DataFrame,
                        txn: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` performance rows with the highest 1-year return (NULLs last); a fund may repeat."""
    rows = performance_with_dim(scheme_performance, fund_master, nav_history, txn)
    return (rows.orderBy(F.col("return_1y").desc_nulls_last(), F.col("amfi_code").asc(), F.col("date_key").asc())
            .limit(k).select("amfi_code", "return_1y"))


def top_funds_by_aum(aum_snapshots: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest AUMs in the latest month of the whole monthly AUM fact."""
    fact = monthly_aum(aum_snapshots)
    latest = fact.select(F.max("year_month")).scalar()
    return (fact.where(F.col("year_month") == latest)
            .orderBy(F.col("aum_inr").desc(), F.col("amfi_code").asc()).limit(k)
            .select("amfi_code", "year_month", "aum_inr"))


def monthly_avg_nav(nav_history: DataFrame) -> DataFrame:
    """Mean NAV per fund and month over the forward-filled daily NAV fact, rounded half up to 4 places.

    The mean is taken in decimals (prices keep all the digits they are stored with), so a mean that lies exactly half-way rounds up
    whatever the summation order.
    """
    fact = daily_navs(nav_history)
    mean = F.avg(F.col("nav").cast("decimal(32,15)"))
    return (fact.groupBy("amfi_code", F.date_format("date_key", "yyyy-MM").alias("year_month"))
            .agg(F.round(mean, 4).cast("double").alias("avg_nav")))


def fund_house_aum_share(aum_snapshots: DataFrame, fund_master: DataFrame) -> DataFrame:
    """Monthly AUM per fund house and its share (percent, unrounded) of the month's total."""
    fact = monthly_aum(aum_snapshots)
    joined = fact.join(fund_master.select("amfi_code", "fund_house"), "amfi_code")
    agg = joined.groupBy("year_month", "fund_house").agg(F.sum("aum_inr").cast("decimal(30,2)").alias("aum_inr"),
                                                         F.count(F.lit(1)).alias("n_funds"))
    month_total = F.sum("aum_inr").over(Window.partitionBy("year_month"))
    return agg.withColumn("share_pct", F.try_divide(F.col("aum_inr").cast("double") * 100,
                                                    month_total.cast("double")))


# --- the transaction load ---------------------------------------------------------------------------------------

def build_star_schema(txn: DataFrame) -> DataFrame:
    """The transaction fact of the star schema (see :func:`write_star_schema` for the full load)."""
    return fact_transactions(txn)


def load_reconciliation(txn: DataFrame) -> DataFrame:
    """One row: cleaned source rows against loaded and quarantined fact rows, with dimension sizes."""
    tagged = fact_transaction_rows(txn).withColumn("rule", fact_rule_breaks())
    loaded = F.col("rule").isNull()
    agg = tagged.agg(
        F.count(F.lit(1)).alias("source_rows"), F.count_if(loaded).alias("loaded_rows"),
        F.count_if(~loaded).alias("quarantined_rows"),
        F.count_distinct(F.when(loaded, F.col("date_key"))).alias("dim_date_rows"),
        F.count_distinct(F.when(loaded, F.col("amfi_code"))).alias("dim_fund_rows"))
    return agg.select("source_rows", "loaded_rows", "quarantined_rows",
                      (F.col("source_rows") == F.col("loaded_rows") + F.col("quarantined_rows")).alias("matched"),
                      "dim_date_rows", "dim_fund_rows")


class LoadCheckFailed(RuntimeError):
    """Raised when a table about to be written breaks a unique or foreign-key rule."""


def write_star_schema(txn: DataFrame, out_dir: str, holidays: DataFrame | None = None) -> DataFrame:
    """Load cleaned transactions into the star schema under ``out_dir`` and return the reconciliation row.

    Dimensions are written first; rows breaking a fact rule go to ``quarantine`` with the rule; unique and
    foreign-key rules are checked before the fact is written; every table is replaced on a rerun.
    """
    base = out_dir.rstrip("/")
    loadable, quarantined = split_fact_rows(txn)
    dates = dim_date(loadable.withColumnRenamed("date_key", "transaction_date"))
    if holidays is not None:
        dates = mark_holidays(dates, holidays)
    funds = dim_fund(loadable)
    for name, dim, key in (("dim_date", dates, "date_key"), ("dim_fund", funds, "amfi_code")):
        if dim.groupBy(key).count().where("count > 1").limit(1).count():
            raise LoadCheckFailed(f"{name}: {key} is not unique")
        dim.write.mode("overwrite").parquet(f"{base}/{name}")
    spark = txn.sparkSession
    written_dates = spark.read.parquet(f"{base}/dim_date")
    written_funds = spark.read.parquet(f"{base}/dim_fund")
    fact = fact_transactions(txn)
    for key, dim in (("date_key", written_dates), ("amfi_code", written_funds)):
        orphans = fact.where(F.col(key).isNotNull()).join(dim.select(key), key, "left_anti")
        if orphans.limit(1).count():
            raise LoadCheckFailed(f"fact_transactions: {key} missing from its dimension")
    quarantined.write.mode("overwrite").parquet(f"{base}/quarantine")
    fact.write.mode("overwrite").parquet(f"{base}/fact_transactions")
    loaded = spark.read.parquet(f"{base}/fact_transactions")
    held = spark.read.parquet(f"{base}/quarantine")
    counts = F.struct(
        F.lit(txn.count()).alias("source_rows"), F.lit(loaded.count()).alias("loaded_rows"),
        F.lit(held.count()).alias("quarantined_rows"))
    recon = spark.range(1).select(counts.alias("c")).select("c.*")
    return recon.select("source_rows", "loaded_rows", "quarantined_rows",
                        (F.col("source_rows") == F.col("loaded_rows") + F.col("quarantined_rows")).alias("matched"),
                        F.lit(written_dates.count()).alias("dim_date_rows"),
                        F.lit(written_funds.count()).alias("dim_fund_rows"))


def write_fact_nav(nav_history: DataFrame, out_dir: str) -> str:
    """Check ``nav > 0`` and unique fund-date, then write the forward-filled daily NAV fact."""
    fact = fact_nav_forward_fill(nav_history)
    if fact.where(~(F.col("nav") > 0)).limit(1).count():
        raise LoadCheckFailed("fact_nav: nav > 0 broken")
    if fact.groupBy("amfi_code", "date_key").count().where("count > 1").limit(1).count():
        raise LoadCheckFailed("fact_nav: fund and date not unique")
    path = f"{out_dir.rstrip('/')}/fact_nav"
    fact.write.mode("overwrite").parquet(path)
    return path


# Reference SQL (DuckDB) over the raw input tables (and ``cleaned`` for the transaction questions).
VALID_NAV_SQL = "SELECT amfi_code, date, max(nav) AS nav FROM nav_history WHERE nav > 0 AND NOT isnan(nav) GROUP BY 1, 2"
DIM_DATE_HOLIDAYS_SQL = """
WITH d AS (SELECT DISTINCT transaction_date AS date_key FROM cleaned)
SELECT date_key, CAST(year(date_key) AS INTEGER) AS year, CAST(quarter(date_key) AS INTEGER) AS quarter,
  CAST(month(date_key) AS INTEGER) AS month, strftime(date_key, '%B') AS month_name,
  CAST(day(date_key) AS INTEGER) AS day, strftime(date_key, '%A') AS day_of_week,
  CAST(isodow(date_key) >= 6 AS INTEGER) AS is_weekend,
  CAST(date_key IN (SELECT holiday_date FROM market_holidays) AS INTEGER) AS is_holiday
FROM d
"""
DIM_FUND_ENRICHED_SQL = """
WITH c AS (SELECT amfi_code FROM fund_master UNION SELECT amfi_code FROM nav_history
           UNION SELECT amfi_code FROM cleaned)
SELECT c.amfi_code, f.scheme_name, f.fund_house, f.category, f.sub_category, f.expense_ratio_pct AS expense_ratio,
  f.launch_date AS inception_date
FROM c LEFT JOIN fund_master f USING (amfi_code) WHERE c.amfi_code IS NOT NULL
"""
FACT_NAV_FORWARD_FILL_SQL = f"""
WITH v AS ({VALID_NAV_SQL}),
s AS (SELECT amfi_code, date, nav, lead(date) OVER (PARTITION BY amfi_code ORDER BY date) AS nxt FROM v),
e AS (SELECT amfi_code, nav, date, unnest(generate_series(date, coalesce(nxt - INTERVAL 1 DAY, date),
                                                         INTERVAL 1 DAY)) AS d FROM s)
SELECT row_number() OVER (ORDER BY amfi_code, d) AS nav_id, amfi_code, CAST(d AS DATE) AS date_key, nav,
  CAST(CAST(d AS DATE) <> date AS INTEGER) AS was_forward_filled
FROM e
"""
_PERF_FIELD_SQL = """
CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+(\\.[0-9]+)?')
     THEN CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"""


def _perf_value(c: str, lo: float, hi: float) -> str:
    v = _PERF_FIELD_SQL.format(c=c)
    return f"CASE WHEN ({v}) BETWEEN {lo} AND {hi} THEN ({v}) END"


def _perf_anomaly(c: str, lo: float, hi: float) -> str:
    v = _PERF_FIELD_SQL.format(c=c)
    blank = f"({c} IS NULL OR regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '')"
    return f"(NOT {blank} AND NOT coalesce(({v}) BETWEEN {lo} AND {hi}, false))"


FACT_PERFORMANCE_LOAD_SQL = f"""
SELECT row_number() OVER (ORDER BY amfi_code, as_of_date) AS performance_id, amfi_code, as_of_date AS date_key,
  {_perf_value('return_1yr_pct', -100, 1000)} AS return_1y,
  {_perf_value('return_3yr_pct', -100, 1000)} AS return_3y,
  {_perf_value('return_5yr_pct', -100, 1000)} AS return_5y,
  {_perf_value('expense_ratio_pct', 0.1, 2.5)} AS expense_ratio,
  CAST({_perf_anomaly('return_1yr_pct', -100, 1000)} OR {_perf_anomaly('return_3yr_pct', -100, 1000)}
       OR {_perf_anomaly('return_5yr_pct', -100, 1000)} OR {_perf_anomaly('expense_ratio_pct', 0.1, 2.5)}
       AS INTEGER) AS is_anomaly
FROM scheme_performance
"""
FACT_AUM_MONTHLY_SQL = """
WITH v AS (SELECT DISTINCT * FROM aum_snapshots WHERE aum_inr IS NOT NULL AND aum_inr >= 0),
m AS (SELECT amfi_code, strftime(snapshot_date, '%Y-%m') AS year_month,
             arg_max(aum_inr, (snapshot_date, aum_inr)) AS aum_inr FROM v GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY amfi_code, year_month) AS aum_id, * FROM m
"""
LOW_EXPENSE_FUNDS_SQL = f"""
WITH p AS ({FACT_PERFORMANCE_LOAD_SQL}), d AS ({DIM_FUND_ENRICHED_SQL})
SELECT p.amfi_code, p.expense_ratio FROM p JOIN d USING (amfi_code) WHERE p.expense_ratio < 1.0
"""
TOP_FUNDS_BY_RETURN_SQL = f"""
WITH p AS ({FACT_PERFORMANCE_LOAD_SQL}), d AS ({DIM_FUND_ENRICHED_SQL})
SELECT p.amfi_code, p.return_1y FROM p JOIN d USING (amfi_code)
ORDER BY p.return_1y DESC NULLS LAST, p.amfi_code, p.date_key LIMIT 5
"""
TOP_FUNDS_BY_AUM_SQL = f"""
WITH f AS ({FACT_AUM_MONTHLY_SQL})
SELECT amfi_code, year_month, aum_inr FROM f WHERE year_month = (SELECT max(year_month) FROM f)
ORDER BY aum_inr DESC, amfi_code LIMIT 5
"""
MONTHLY_AVG_NAV_SQL = f"""
WITH f AS ({FACT_NAV_FORWARD_FILL_SQL})
SELECT amfi_code, year_month, CAST((2 * s + 100 * n) // (200 * n) AS DOUBLE) / 10000 AS avg_nav
FROM (SELECT amfi_code, strftime(date_key, '%Y-%m') AS year_month, sum(CAST(round(nav * 1000000) AS HUGEINT)) AS s,
             count(*) AS n FROM f GROUP BY 1, 2)
"""
FUND_HOUSE_AUM_SHARE_SQL = f"""
WITH f AS ({FACT_AUM_MONTHLY_SQL}),
a AS (SELECT year_month, fund_house, CAST(sum(aum_inr) AS DECIMAL(30,2)) AS aum_inr, count(*) AS n_funds
      FROM f JOIN fund_master USING (amfi_code) GROUP BY 1, 2)
SELECT *, CAST(aum_inr AS DOUBLE) * 100 / CAST(sum(aum_inr) OVER (PARTITION BY year_month) AS DOUBLE) AS share_pct
FROM a
"""
_FACT_RULES_SQL = """
investor_id IS NOT NULL AND transaction_date IS NOT NULL AND amfi_code IS NOT NULL AND transaction_type IS NOT NULL
AND transaction_type IN ('SIP', 'Lumpsum', 'Redemption') AND amount_inr IS NOT NULL AND amount_inr > 0
AND (kyc_status IS NULL OR kyc_status IN ('Verified', 'Pending', 'Rejected'))"""
BUILD_STAR_SCHEMA_SQL = f"""
SELECT row_number() OVER (ORDER BY amfi_code, transaction_date, investor_id NULLS FIRST,
    transaction_type NULLS FIRST, amount_inr NULLS FIRST, state NULLS FIRST, city NULLS FIRST,
    city_tier NULLS FIRST, age_group NULLS FIRST, gender NULLS FIRST, annual_income_lakh NULLS FIRST,
    payment_mode NULLS FIRST, kyc_status NULLS FIRST, date_anomaly_flag NULLS FIRST) AS transaction_id,
  investor_id, transaction_date AS date_key, amfi_code, transaction_type, amount_inr, state, city, city_tier,
  age_group, gender, annual_income_lakh, payment_mode, kyc_status, CAST(date_anomaly_flag AS INTEGER)
    AS date_anomaly_flag
FROM cleaned WHERE {_FACT_RULES_SQL}
"""
LOAD_RECONCILIATION_SQL = f"""
SELECT count(*) AS source_rows, count(*) FILTER (WHERE {_FACT_RULES_SQL}) AS loaded_rows,
  count(*) FILTER (WHERE NOT ({_FACT_RULES_SQL})) AS quarantined_rows, true AS matched,
  count(DISTINCT transaction_date) FILTER (WHERE {_FACT_RULES_SQL}) AS dim_date_rows,
  count(DISTINCT amfi_code) FILTER (WHERE {_FACT_RULES_SQL}) AS dim_fund_rows
FROM cleaned
"""


def aum_growth_monthly(aum_snapshots: DataFrame) -> DataFrame:
    """Per fund and month of the monthly AUM fact: the AUM, the previous month present for that fund and the percent
    growth since then (NULL for the fund's first month or a zero base). The window runs per fund, whose months are
    bounded by the calendar."""
    fact = monthly_aum(aum_snapshots)
    w = Window.partitionBy("amfi_code").orderBy("year_month")
    prev = fact.select("amfi_code", "year_month", "aum_inr",
                       F.lag("year_month").over(w).alias("prev_year_month"),
                       F.lag("aum_inr").over(w).alias("prev_aum_inr"))
    growth = F.try_divide((F.col("aum_inr") - F.col("prev_aum_inr")).cast("double") * 100,
                          F.col("prev_aum_inr").cast("double"))
    return prev.withColumn("growth_pct", growth)


AUM_GROWTH_MONTHLY_SQL = f"""
WITH f AS ({FACT_AUM_MONTHLY_SQL}),
l AS (SELECT amfi_code, year_month, aum_inr,
             lag(year_month) OVER (PARTITION BY amfi_code ORDER BY year_month) AS prev_year_month,
             lag(aum_inr) OVER (PARTITION BY amfi_code ORDER BY year_month) AS prev_aum_inr FROM f)
SELECT *, CASE WHEN prev_aum_inr <> 0 THEN CAST(aum_inr - prev_aum_inr AS DOUBLE) * 100 / CAST(prev_aum_inr AS DOUBLE)
  END AS growth_pct FROM l
"""
