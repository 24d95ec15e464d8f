"""Load the whole star schema: fund and date dimensions and the transaction, NAV, performance and AUM facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.llm.common import stored
from fundspark.operators.ranking import with_row_ids
from fundspark.plans import warehouse as w
from fundspark.schemas import FACT_AUM, FACT_NAV, FACT_PERFORMANCE, FACT_TRANSACTIONS


def rule_missing(*columns: str) -> Column:
    """The first NOT NULL rule that a row breaks."""
    return F.coalesce(*[F.when(F.col(c).isNull(), f"{c} NOT NULL") for c in columns])


def require_unique(rows: DataFrame, key: list[str], name: str) -> None:
    if not rows.groupBy(*key).count().where("count > 1").isEmpty():
        raise w.LoadCheckFailed(f"{name}: {', '.join(key)} not unique")


def with_fund_rule(rows: DataFrame, funds: DataFrame) -> DataFrame:
    """``rows`` with the ``rule`` that their fund must be in ``funds``, where they break it and no other.

    The unknown funds are stored first, so their size is known: while they are few, Spark sends them to the rows instead of
    shuffling all rows by fund.
    """
    unknown = stored(rows.select("amfi_code").distinct().join(funds, "amfi_code", "left_anti"), "unknown-funds")
    return (rows.join(unknown.withColumn("orphan", F.lit("amfi_code IN dim_fund")), "amfi_code", "left")
            .withColumn("rule", F.coalesce("rule", "orphan")).drop("orphan"))


def load_warehouse(txn: DataFrame, fund_master: DataFrame, nav_history: DataFrame, holidays: DataFrame,
                   scheme_performance: DataFrame, aum_snapshots: DataFrame, out_dir: str) -> DataFrame:
    """Write the star schema under ``out_dir`` and return one row of counts and dates per stored table.

    ``txn`` holds cleaned transactions and is read several times, so store it first. Fact rows that break a NOT NULL or
    CHECK rule, or whose fund is not in ``dim_fund``, go to ``quarantine_<fact>`` with that rule. A repeated key stops the
    load before its table is written. ``dim_date`` has the dates of the loaded facts. Funds with an expense ratio outside
    the plausible range are listed in ``implausible_expense_ratios``. A rerun replaces every table.
    """
    spark = txn.sparkSession

    def store(rows: DataFrame, name: str) -> DataFrame:
        path = f"{out_dir.rstrip('/')}/{name}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    funds = w.dim_fund_enriched(fund_master, nav_history, txn)
    require_unique(funds, ["amfi_code"], "dim_fund")
    funds = store(funds, "dim_fund")
    store(funds.where(~F.col("expense_ratio").between(*w.EXPENSE_BOUNDS)), "implausible_expense_ratios")

    offered = {
        "fact_transactions": (w.fact_transaction_rows(txn), w.fact_rule_breaks(), FACT_TRANSACTIONS),
        "fact_nav": (w.daily_navs(nav_history), F.coalesce(
            rule_missing("amfi_code", "date_key", "nav"), F.when(F.col("nav") <= 0, "nav > 0")), FACT_NAV),
        "fact_performance": (w.performance_rows(scheme_performance), rule_missing("amfi_code", "date_key"), FACT_PERFORMANCE),
        "fact_aum": (w.monthly_aum(aum_snapshots), F.coalesce(
            rule_missing("amfi_code", "year_month", "aum_inr"), F.when(F.col("aum_inr") < 0, "aum_inr >= 0")), FACT_AUM)}
    checked = {}
    for name, (rows, rule, _) in offered.items():
        checked[name] = with_fund_rule(rows.withColumn("rule", rule), funds)

    dates = None
    for name in ("fact_transactions", "fact_nav", "fact_performance"):
        found = checked[name].where("rule IS NULL").select(F.col("date_key").alias("transaction_date")).distinct()
        dates = found if dates is None else dates.union(found)
    dates = store(w.dim_date_holidays(dates, holidays), "dim_date")

    def told(name: str, source: DataFrame, loaded: DataFrame, held: DataFrame | None, date: Column) -> DataFrame:
        quarantined = held.select(F.count(F.lit(1))).scalar() if held is not None else F.lit(0).cast("long")
        return loaded.agg(F.count(F.lit(1)).alias("loaded_rows"), F.min(date).alias("first_date"),
                          F.max(date).alias("last_date")).select(
            F.lit(name).alias("table_name"), source.select(F.count(F.lit(1))).scalar().alias("source_rows"), "loaded_rows",
            quarantined.alias("quarantined_rows"), "first_date", "last_date")

    no_date = F.lit(None).cast("date")
    report = told("dim_fund", funds, funds, None, no_date).union(told("dim_date", dates, dates, None, F.col("date_key")))
    for name, (rows, _, schema) in offered.items():
        id_column, *columns = schema.fieldNames()
        period = "year_month" if "year_month" in columns else "date_key"
        loadable = checked[name].where("rule IS NULL").drop("rule")
        if name != "fact_transactions":
            require_unique(loadable, ["amfi_code", period], name)
        held = store(checked[name].where("rule IS NOT NULL"), f"quarantine_{name}")
        order = ["amfi_code", period, *[c for c in columns if c not in ("amfi_code", period)]]
        loaded = store(with_row_ids(loadable, order, id_column).select(id_column, *columns), name)
        report = report.union(told(name, rows, loaded, held, F.col("date_key") if period == "date_key" else no_date))
    return report
