"""Profiling and validation of the input tables and of the star schema's rules.

Each check is one aggregate (or one anti-join) per table; results are small tables of counts and offending keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundspark.operators.ranking import cumulative
from fundspark.operators.series import valid_nav
from fundspark.plans.warehouse import KNOWN_KYC, KNOWN_TYPES
from fundspark.schemas import INPUT_TABLES
from fundspark.sources.tables import read_table

MASTER_REVIEW_COLUMNS = ("fund_house", "category", "sub_category", "risk_category")


def _count() -> F.Column:
    return F.count(F.lit(1))


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Per column: ``table_name, column_name, ordinal, spark_type, row_count, null_count`` in one aggregate."""
    fields = df.schema.fields
    agg = df.agg(_count().alias("_rows"), *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}")
                                             for i, f in enumerate(fields)])
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                        F.lit(f.dataType.simpleString()).alias("spark_type"), F.col(f"_n{i}").alias("null_count"))
               for i, f in enumerate(fields)]
    return agg.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"),
                      F.explode(F.array(*entries)).alias("e")).select(
        "table_name", "e.column_name", "e.ordinal", "e.spark_type", "row_count", "e.null_count")


def raw_table_profile(spark: SparkSession, folder: str, names: tuple[str, ...] = tuple(INPUT_TABLES)) -> DataFrame:
    """Profile every input table of a folder, each read with its declared schema; unreadable tables are skipped
    (and named in the ``skipped`` attribute of the result)."""
    parts, skipped = [], []
    for name in names:
        try:
            profile = profile_table(name, read_table(spark, folder, name))
            parts.append(spark.createDataFrame(profile.collect(), profile.schema))  # a few rows, one per column
        except Exception:
            skipped.append(name)
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    result.skipped = skipped
    return result


def distinct_values(df: DataFrame, cols: tuple[str, ...] = MASTER_REVIEW_COLUMNS) -> DataFrame:
    """``column_name, value``: distinct non-NULL values of the chosen columns that exist in ``df``."""
    present = [c for c in cols if c in df.columns]
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string")
                                                  .alias("value")) for c in present])).alias("e")).select("e.*")
    return long.where(F.col("value").isNotNull()).distinct()


def key_coverage(master: DataFrame, detail: DataFrame, key: str = "amfi_code") -> DataFrame:
    """Distinct keys on each side and the master keys missing from the detail (count and sorted list)."""
    m = master.select(key).where(F.col(key).isNotNull()).distinct()
    d = detail.select(key).where(F.col(key).isNotNull()).distinct()
    missing = m.join(d, key, "left_anti")
    return missing.agg(
        F.count(F.lit(1)).alias("missing_count"),
        F.array_sort(F.collect_list(key)).alias("missing_codes")).select(
        m.select(F.count(F.lit(1))).scalar().alias("master_codes"),
        d.select(F.count(F.lit(1))).scalar().alias("nav_codes"),
        "missing_count", "missing_codes")


def key_set_diff(a: DataFrame, b: DataFrame, key: str = "amfi_code", a_name: str = "master_only",
                 b_name: str = "nav_only") -> DataFrame:
    """Keys found on exactly one side, with the side's name; no rows means the sets are equal."""
    ka = a.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_a", F.lit(True))
    kb = b.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_b", F.lit(True))
    both = ka.join(kb, key, "full_outer")
    return (both.where(F.col("_a").isNull() | F.col("_b").isNull())
            .select(key, F.when(F.col("_a").isNotNull(), F.lit(a_name)).otherwise(F.lit(b_name)).alias("side")))


class KeySetMismatch(RuntimeError):
    """Raised when two key sets that must be equal differ."""


def require_equal_keys(a: DataFrame, b: DataFrame, key: str = "amfi_code") -> None:
    """Stop a run when the two key sets differ (used before the performance analytics)."""
    diff = key_set_diff(a, b, key)
    sample = diff.limit(20).collect()
    if sample:
        raise KeySetMismatch(f"{key} sets differ, e.g. {[tuple(r) for r in sample]}")


def duplicate_key_summary(df: DataFrame, keys: list[str]) -> DataFrame:
    """``surplus_rows`` (rows beyond the first per key) and ``repeated_keys`` (keys seen more than once)."""
    counts = df.groupBy(*keys).agg(_count().alias("_n"))
    return counts.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
                      F.count_if(F.col("_n") > 1).alias("repeated_keys"))


def nav_duplicate_keys(nav_history: DataFrame, index_levels: DataFrame) -> DataFrame:
    return (duplicate_key_summary(nav_history, ["amfi_code", "date"]).select(F.lit("nav_history").alias("table_name"), "*")
            .unionByName(duplicate_key_summary(index_levels, ["index_name", "date"])
                         .select(F.lit("index_levels").alias("table_name"), "*")))


def rows_per_series(df: DataFrame, key: str = "amfi_code") -> DataFrame:
    """Number of series and the smallest and largest row count of any series."""
    counts = df.groupBy(key).agg(_count().alias("_n"))
    return counts.agg(_count().alias("n_funds"), F.min("_n").alias("min_rows"), F.max("_n").alias("max_rows"))


def non_positive_count(df: DataFrame, col: str = "nav") -> DataFrame:
    return df.agg(F.count_if(F.col(col) <= 0).alias("non_positive_rows"),
                  F.count_if(F.col(col).isNull()).alias("null_rows"))


def missing_cells(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing cells of each table, per column and in total: ``table_name, column_name, missing``.

    Each table is read once. NaN prices and levels pass for values in comparisons, so they count as missing here.
    """
    return reduce(DataFrame.unionByName, [null_counts(df).select(F.lit(name).alias("table_name"), "column_name", "missing")
                                          for name, df in tables.items()])


def null_counts(df: DataFrame) -> DataFrame:
    """Missing cells per column (NaN counts as missing for doubles) and in total: ``column_name, missing``."""
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        missing = c.isNull() | F.isnan(c) if f.dataType.typeName() in ("double", "float") else c.isNull()
        exprs.append(F.count_if(missing).alias(f.name))
    agg = df.agg(*exprs)
    long = agg.select(F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                                   F.col(f.name).alias("missing")) for f in df.schema.fields]))
                      .alias("e")).select("e.*")
    total = long.agg(F.lit("_total").alias("column_name"), F.sum("missing").cast("bigint").alias("missing"))
    return long.unionByName(total)


def series_span(df: DataFrame, key: str = "amfi_code", date: str = "date") -> DataFrame:
    return df.agg(F.count_distinct(key).alias("n_funds"), F.min(date).alias("first_date"),
                  F.max(date).alias("last_date")).withColumn(
        "span_years", F.datediff("last_date", "first_date") / 365.25)


def star_rule_violations(txn: DataFrame, nav_history: DataFrame, aum_snapshots: DataFrame,
                         fund_master: DataFrame) -> DataFrame:
    """Rows breaking each NOT NULL and CHECK rule; a NULL passes a CHECK (only NOT NULL catches it)."""
    c = F.col

    def check(rule: F.Column) -> F.Column:
        return F.count_if(~F.coalesce(rule, F.lit(True)))

    def table(name: str, df: DataFrame, rules: list[tuple[str, F.Column]]) -> DataFrame:
        agg = df.agg(*[expr.alias(f"_r{i}") for i, (_, expr) in enumerate(rules)])
        return agg.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(label).alias("rule"), c(f"_r{i}").alias("violations"))
            for i, (label, _) in enumerate(rules)])).alias("e")).select("e.*")

    txn_rules = [
        ("investor_id NOT NULL", F.count_if(c("investor_id").isNull())),
        ("amfi_code NOT NULL", F.count_if(c("amfi_code").isNull())),
        ("transaction_type NOT NULL", F.count_if(c("transaction_type").isNull())),
        ("transaction_type IN (SIP, Lumpsum, Redemption)", check(c("transaction_type").isin(*KNOWN_TYPES))),
        ("amount_inr NOT NULL", F.count_if(c("amount_inr").isNull())),
        ("amount_inr > 0", check(c("amount_inr") > 0)),
        ("kyc_status IN (Verified, Pending, Rejected)", check(c("kyc_status").isin(*KNOWN_KYC))),
    ]
    nav_rules = [("nav NOT NULL", F.count_if(c("nav").isNull())), ("nav > 0", check(c("nav") > 0))]
    aum_rules = [("aum_inr NOT NULL", F.count_if(c("aum_inr").isNull())), ("aum_inr >= 0", check(c("aum_inr") >= 0))]
    fund_rules = [("expense_ratio BETWEEN 0.1 AND 2.5", check(c("expense_ratio_pct").between(0.1, 2.5)))]
    return (table("fact_transactions", txn, txn_rules).unionByName(table("fact_nav", nav_history, nav_rules))
            .unionByName(table("fact_aum", aum_snapshots, aum_rules))
            .unionByName(table("dim_fund", fund_master, fund_rules)))


def _key_text(cols: list[F.Column]) -> F.Column:
    return F.concat_ws("|", *cols)


def duplicate_keys(name: str, df: DataFrame, keys: list[str], text: list[F.Column]) -> DataFrame:
    """Key values held by two or more rows: ``table_name, key_text, row_count``."""
    counts = df.groupBy(*keys).agg(_count().alias("row_count")).where(F.col("row_count") > 1)
    return counts.select(F.lit(name).alias("table_name"), _key_text(text).alias("key_text"), "row_count")


def unique_key_violations(nav_history: DataFrame, index_levels: DataFrame, scheme_performance: DataFrame,
                          aum_snapshots: DataFrame) -> DataFrame:
    c = F.col

    def d(name: str) -> F.Column:
        return F.date_format(F.col(name), "yyyy-MM-dd")

    return (duplicate_keys("nav_history", nav_history, ["amfi_code", "date"],
                           [c("amfi_code").cast("string"), d("date")])
            .unionByName(duplicate_keys("index_levels", index_levels, ["index_name", "date"],
                                        [c("index_name"), d("date")]))
            .unionByName(duplicate_keys("scheme_performance", scheme_performance, ["amfi_code", "as_of_date"],
                                        [c("amfi_code").cast("string"), d("as_of_date")]))
            .unionByName(duplicate_keys("aum_snapshots", aum_snapshots, ["amfi_code", "snapshot_date"],
                                        [c("amfi_code").cast("string"), d("snapshot_date")])))


def orphan_codes(name: str, df: DataFrame, col: str, master_codes: DataFrame) -> DataFrame:
    """Codes of ``df.col`` absent from the master, with the rows using each (counted before the anti-join, so a
    hot code is one partial row per task)."""
    counts = (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("amfi_code"))
              .agg(_count().alias("row_count")))
    return counts.join(master_codes, "amfi_code", "left_anti").select(
        F.lit(name).alias("table_name"), "amfi_code", "row_count")


def orphan_fund_references(fund_master: DataFrame, nav_history: DataFrame, portfolio_holdings: DataFrame,
                           scheme_performance: DataFrame, aum_snapshots: DataFrame, nav_payloads: DataFrame,
                           txn: DataFrame) -> DataFrame:
    codes = fund_master.select("amfi_code").where(F.col("amfi_code").isNotNull()).distinct()
    parts = [orphan_codes("nav_history", nav_history, "amfi_code", codes),
             orphan_codes("portfolio_holdings", portfolio_holdings, "amfi_code", codes),
             orphan_codes("scheme_performance", scheme_performance, "amfi_code", codes),
             orphan_codes("aum_snapshots", aum_snapshots, "amfi_code", codes),
             orphan_codes("nav_payloads", nav_payloads, "scheme_code", codes),
             orphan_codes("investor_transactions", txn, "amfi_code", codes)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def nav_calendar_gaps(nav_history: DataFrame, holidays: DataFrame) -> DataFrame:
    """Per fund: trading days between its first and last valid NAV, those without a price, and prices on
    non-trading days. Trading days are weekdays that are not holidays.

    A calendar of every day in the panel carries a running count of trading days, so each fund needs two
    equi-join lookups (its first and last date) instead of a range join.
    """
    valid = valid_nav(nav_history).select("amfi_code", "date")
    span = valid.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    hol = holidays.select(F.col("holiday_date").alias("_h")).distinct()
    flagged = (days.join(F.broadcast(hol), days["day"] == hol["_h"], "left")
               .select("day", ((F.weekday("day") < 5) & F.col("_h").isNull()).cast("int").alias("_t")))
    cal = cumulative(flagged, "day", weight="_t").select(
        "day", F.col("_wsum").alias("_t"), F.col("_wbefore").alias("_before"))
    marked = valid.join(cal, valid["date"] == cal["day"])
    per_fund = marked.groupBy("amfi_code").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.sum("_t").alias("_priced_trading"), F.count_if(F.col("_t") == 0).alias("extra_days"))
    first = cal.select(F.col("day").alias("first_date"), F.col("_before").alias("_before_first"))
    last = cal.select(F.col("day").alias("last_date"), (F.col("_before") + F.col("_t")).alias("_upto_last"))
    out = (per_fund.join(first, "first_date").join(last, "last_date")
           .withColumn("trading_days", (F.col("_upto_last") - F.col("_before_first")).cast("bigint")))
    return out.select("amfi_code", "first_date", "last_date", "trading_days",
                      (F.col("trading_days") - F.col("_priced_trading")).cast("bigint").alias("missing_days"),
                      "extra_days")


# Reference SQL (DuckDB) over the raw input tables (and ``cleaned`` for the transaction rules).
NAV_CODE_COVERAGE_SQL = """
WITH m AS (SELECT DISTINCT amfi_code FROM fund_master WHERE amfi_code IS NOT NULL),
n AS (SELECT DISTINCT amfi_code FROM nav_history WHERE amfi_code IS NOT NULL),
x AS (SELECT amfi_code FROM m EXCEPT SELECT amfi_code FROM n)
SELECT (SELECT count(*) FROM m) AS master_codes, (SELECT count(*) FROM n) AS nav_codes,
  (SELECT count(*) FROM x) AS missing_count,
  coalesce((SELECT list(amfi_code ORDER BY amfi_code) FROM x), []::BIGINT[]) AS missing_codes
"""
DISTINCT_MASTER_VALUES_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'fund_house' AS column_name, fund_house AS value FROM fund_master
  UNION ALL SELECT 'category', category FROM fund_master
  UNION ALL SELECT 'sub_category', sub_category FROM fund_master
  UNION ALL SELECT 'risk_category', risk_category FROM fund_master) WHERE value IS NOT NULL
"""
NAV_MASTER_KEY_DIFF_SQL = """
WITH m AS (SELECT DISTINCT amfi_code FROM fund_master WHERE amfi_code IS NOT NULL),
n AS (SELECT DISTINCT amfi_code FROM nav_history WHERE amfi_code IS NOT NULL)
SELECT amfi_code, 'master_only' AS side FROM (SELECT * FROM m EXCEPT SELECT * FROM n)
UNION ALL SELECT amfi_code, 'nav_only' FROM (SELECT * FROM n EXCEPT SELECT * FROM m)
"""
NAV_DUPLICATE_KEYS_SQL = """
SELECT 'nav_history' AS table_name, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows,
  count(*) FILTER (WHERE n > 1) AS repeated_keys
FROM (SELECT count(*) AS n FROM nav_history GROUP BY amfi_code, date)
UNION ALL
SELECT 'index_levels', CAST(coalesce(sum(n - 1), 0) AS BIGINT), count(*) FILTER (WHERE n > 1)
FROM (SELECT count(*) AS n FROM index_levels GROUP BY index_name, date)
"""
NAV_ROWS_PER_FUND_SQL = """
SELECT count(*) AS n_funds, min(n) AS min_rows, max(n) AS max_rows
FROM (SELECT amfi_code, count(*) AS n FROM nav_history GROUP BY amfi_code)
"""
NAV_NON_POSITIVE_COUNT_SQL = """
SELECT count(*) FILTER (WHERE nav <= 0) AS non_positive_rows, count(*) FILTER (WHERE nav IS NULL) AS null_rows
FROM nav_history
"""
NAV_SERIES_SPAN_SQL = """
SELECT count(DISTINCT amfi_code) AS n_funds, min(date) AS first_date, max(date) AS last_date,
  date_diff('day', min(date), max(date)) / 365.25 AS span_years
FROM nav_history
"""
STAR_RULE_VIOLATIONS_SQL = """
SELECT 'fact_transactions' AS table_name, r.rule, r.violations FROM (
  SELECT unnest([
    {'rule': 'investor_id NOT NULL', 'violations': count(*) FILTER (WHERE investor_id IS NULL)},
    {'rule': 'amfi_code NOT NULL', 'violations': count(*) FILTER (WHERE amfi_code IS NULL)},
    {'rule': 'transaction_type NOT NULL', 'violations': count(*) FILTER (WHERE transaction_type IS NULL)},
    {'rule': 'transaction_type IN (SIP, Lumpsum, Redemption)',
     'violations': count(*) FILTER (WHERE transaction_type NOT IN ('SIP', 'Lumpsum', 'Redemption'))},
    {'rule': 'amount_inr NOT NULL', 'violations': count(*) FILTER (WHERE amount_inr IS NULL)},
    {'rule': 'amount_inr > 0', 'violations': count(*) FILTER (WHERE amount_inr <= 0)},
    {'rule': 'kyc_status IN (Verified, Pending, Rejected)',
     'violations': count(*) FILTER (WHERE kyc_status NOT IN ('Verified', 'Pending', 'Rejected'))}
  ]) AS r FROM cleaned)
UNION ALL SELECT 'fact_nav', 'nav NOT NULL', count(*) FILTER (WHERE nav IS NULL) FROM nav_history
UNION ALL SELECT 'fact_nav', 'nav > 0', count(*) FILTER (WHERE NOT (nav > 0) OR isnan(nav)) FROM nav_history
UNION ALL SELECT 'fact_aum', 'aum_inr NOT NULL', count(*) FILTER (WHERE aum_inr IS NULL) FROM aum_snapshots
UNION ALL SELECT 'fact_aum', 'aum_inr >= 0', count(*) FILTER (WHERE aum_inr < 0) FROM aum_snapshots
UNION ALL SELECT 'dim_fund', 'expense_ratio BETWEEN 0.1 AND 2.5',
  count(*) FILTER (WHERE NOT (expense_ratio_pct BETWEEN 0.1 AND 2.5)) FROM fund_master
"""
UNIQUE_KEY_VIOLATIONS_SQL = """
SELECT 'nav_history' AS table_name, CAST(amfi_code AS VARCHAR) || '|' || strftime(date, '%Y-%m-%d') AS key_text,
  count(*) AS row_count FROM nav_history GROUP BY amfi_code, date HAVING count(*) > 1
UNION ALL SELECT 'index_levels', index_name || '|' || strftime(date, '%Y-%m-%d'), count(*)
  FROM index_levels GROUP BY index_name, date HAVING count(*) > 1
UNION ALL SELECT 'scheme_performance', CAST(amfi_code AS VARCHAR) || '|' || strftime(as_of_date, '%Y-%m-%d'),
  count(*) FROM scheme_performance GROUP BY amfi_code, as_of_date HAVING count(*) > 1
UNION ALL SELECT 'aum_snapshots', CAST(amfi_code AS VARCHAR) || '|' || strftime(snapshot_date, '%Y-%m-%d'),
  count(*) FROM aum_snapshots GROUP BY amfi_code, snapshot_date HAVING count(*) > 1
"""
ORPHAN_FUND_REFERENCES_SQL = """
WITH m AS (SELECT DISTINCT amfi_code FROM fund_master WHERE amfi_code IS NOT NULL),
r AS (SELECT 'nav_history' AS table_name, amfi_code FROM nav_history
      UNION ALL SELECT 'portfolio_holdings', amfi_code FROM portfolio_holdings
      UNION ALL SELECT 'scheme_performance', amfi_code FROM scheme_performance
      UNION ALL SELECT 'aum_snapshots', amfi_code FROM aum_snapshots
      UNION ALL SELECT 'nav_payloads', scheme_code FROM nav_payloads
      UNION ALL SELECT 'investor_transactions', amfi_code FROM cleaned)
SELECT table_name, amfi_code, count(*) AS row_count FROM r
WHERE amfi_code IS NOT NULL AND amfi_code NOT IN (SELECT amfi_code FROM m) GROUP BY 1, 2
"""
NAV_CALENDAR_GAPS_SQL = """
WITH v AS (SELECT DISTINCT amfi_code, date FROM nav_history WHERE nav > 0 AND NOT isnan(nav)),
cal AS (SELECT CAST(d AS DATE) AS day FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS d
        FROM v)),
t AS (SELECT day FROM cal WHERE isodow(day) <= 5 AND day NOT IN (SELECT holiday_date FROM market_holidays)),
f AS (SELECT amfi_code, min(date) AS first_date, max(date) AS last_date,
             count(*) FILTER (WHERE date IN (SELECT day FROM t)) AS priced,
             count(*) FILTER (WHERE date NOT IN (SELECT day FROM t)) AS extra_days FROM v GROUP BY 1)
SELECT amfi_code, first_date, last_date,
  (SELECT count(*) FROM t WHERE day BETWEEN first_date AND last_date) AS trading_days,
  (SELECT count(*) FROM t WHERE day BETWEEN first_date AND last_date) - priced AS missing_days, extra_days
FROM f
"""
