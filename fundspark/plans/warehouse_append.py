"""Append deliveries to the stored star schema: new rows once, corrections in place, ids for good."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fundspark.llm.common import stored as stored_once
from fundspark.operators.ranking import with_row_ids
from fundspark.plans import cleaning
from fundspark.plans import warehouse as w
from fundspark.plans.warehouse_load import require_unique, rule_missing
from fundspark.schemas import DIM_DATE, DIM_FUND, FACT_AUM, FACT_NAV, FACT_PERFORMANCE, FACT_TRANSACTIONS
from fundspark.session import ensure_checkpoint_dir
from fundspark.sources.versions import StoredTables

UNKNOWN_FUND = "amfi_code IN dim_fund"


@dataclass(frozen=True)
class Kept:
    """How a table is stored: its columns, the key under which later rows correct earlier ones, and ``extra`` columns
    that later deliveries need. Rows of a table without ``numbered`` ids have none."""

    name: str
    columns: StructType
    key: tuple[str, ...]
    extra: tuple[tuple[str, str], ...] = ()
    numbered: bool = True

    @property
    def schema(self) -> StructType:
        return StructType([*self.columns.fields, *StructType.fromDDL(", ".join(
            f"{n} {t}" for n, t in (*self.extra, ("rule", "string")))).fields])

    @property
    def values(self) -> list[str]:
        return self.schema.fieldNames()[self.numbered:]

    def period(self) -> Column:
        dated = next((c for c in ("date_key", "year_month") if c in self.columns.names), None)
        return F.coalesce(F.substring(F.col(dated).cast("string"), 1, 4), F.lit("none")) if dated else F.lit("all")


FUNDS = Kept("dim_fund", DIM_FUND, ("amfi_code",), numbered=False)
DATES = Kept("dim_date", DIM_DATE, ("date_key",), numbered=False)
TRANSACTIONS = Kept("fact_transactions", FACT_TRANSACTIONS, ("line",), (("line", "binary"),))
NAVS = Kept("fact_nav", FACT_NAV, ("amfi_code", "date_key"))
PERFORMANCE = Kept("fact_performance", FACT_PERFORMANCE, ("amfi_code", "date_key"))
AUM = Kept("fact_aum", FACT_AUM, ("amfi_code", "year_month"), (("snapshot_date", "date"),))
TABLES = (FUNDS, DATES, TRANSACTIONS, NAVS, PERFORMANCE, AUM)


def stored_rows(tables: StoredTables, kept: Kept) -> DataFrame:
    """The loaded rows of a table in its declared columns."""
    return tables.read(kept.name, kept.schema).where("rule is null").select(*kept.columns.names)


def differing(tables: StoredTables, kept: Kept, offered: DataFrame) -> DataFrame:
    """The ``offered`` rows that are not stored yet or stored with other values, once each.

    They get their ``period``, the stored id and ``was``: NULL, ``held``, ``same`` if only ``extra`` columns differ, or
    ``other``. Only stored rows of the same periods are read. Transactions, whose key stands for the whole line, are compared
    by key and ``rule`` alone.
    """
    offered = offered.select(*kept.values).withColumn("period", kept.period())
    periods = {r.period for r in offered.select("period").distinct().collect()}
    compared = ["rule"] if kept is TRANSACTIONS else kept.values
    declared = [c for c in compared if c in (*kept.columns.names, "rule")]
    id_column = kept.columns.names[0] if kept.numbered else None
    stored = tables.read(kept.name, kept.schema, periods).select(
        *[F.col(k).alias(f"_{k}") for k in kept.key], F.struct(*compared).alias("_values"), F.struct(*declared).alias("_told"),
        (F.col(id_column) if id_column else F.lit(None).cast("long")).alias("_id"))
    was = F.when(F.col("_values.rule").isNotNull(), "held").when(F.struct(*declared).eqNullSafe(F.col("_told")), "same")
    same_key = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in kept.key])
    changed = F.col("_values").isNull() | ~F.struct(*compared).eqNullSafe(F.col("_values"))
    return stored_once(offered.join(stored, same_key, "left").where(changed).select(
        *kept.values, "period", "_id", F.when(F.col("_values").isNotNull(), was.otherwise("other")).alias("was")), "changes")


def store(tables: StoredTables, kept: Kept, changes: DataFrame) -> tuple[int, int]:
    """Write the ``changes`` of :func:`differing`; how many rows were added and how many corrected.

    Periods without corrections only gain files. New rows are numbered from the table's row count on.
    """
    loaded = F.col("rule").isNull()
    counts = changes.groupBy("period").agg(
        F.count_if(loaded & (F.col("was").isNull() | (F.col("was") == "held"))).alias("added"),
        F.count_if(loaded & (F.col("was") == "other")).alias("corrected"), F.count("was").alias("known")).collect()
    if not counts:
        return 0, 0
    rows = changes.drop("_id", "was")
    if kept.numbered:
        number = kept.columns.names[0]
        order = [*[c for c in kept.key if c != "line"], *[c for c in kept.values if c not in kept.key and c != "rule"]]
        new = with_row_ids(changes.where(loaded & F.col("_id").isNull()).drop("_id"), order, "_id")
        offset = tables.rows(kept.name)[0]
        rows = (changes.where(~loaded | F.col("_id").isNotNull())
                .unionByName(new.withColumn("_id", F.col("_id") + offset)).withColumnRenamed("_id", number).drop("was"))
    replaced = {c.period for c in counts if c.known}
    if replaced:
        before = tables.read(kept.name, kept.schema, replaced).withColumn("period", kept.period())
        again = changes.where(F.col("was").isNotNull()).select(*[F.col(k).alias(f"_{k}") for k in kept.key])
        same_key = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in kept.key])
        rows = rows.unionByName(before.join(again, same_key, "left_anti"))
    tables.write(kept.name, rows, replaced)
    return sum(c.added for c in counts), sum(c.corrected for c in counts)


def price_changes(stored: DataFrame, nav_history: DataFrame) -> DataFrame:
    """Daily NAV rows that delivered prices add or may change.

    ``stored`` is the daily NAV fact. Every price holds until the day before the fund's next one, so only the days of
    stretches that are new, end elsewhere or have another price are spread out.
    """
    before = stored.where("was_forward_filled = 0").select("amfi_code", F.col("date_key").alias("date"), "nav")
    after = w.price_stretches(before.unionByName(nav_history.select("amfi_code", "date", "nav")))
    known = w.price_stretches(before).select(*[F.col(c).alias(f"_{c}") for c in ("amfi_code", "date", "nav", "until")])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("amfi_code", "date", "nav", "until")])
    return w.spread_days(after.join(known, same, "left_anti"))


def append_delivery(transactions: DataFrame, fund_master: DataFrame, nav_history: DataFrame, holidays: DataFrame,
                    scheme_performance: DataFrame, aum_snapshots: DataFrame, folder: str) -> DataFrame:
    """Add one delivery of raw tables to the star schema stored under ``folder``, which may be new.

    Afterwards the tables hold what one load of all deliveries would hold, ids aside. A line delivered again counts once. A
    later price or snapshot corrects the carried prices and the monthly AUM that depend on it; of factsheets for the same
    fund and date the latest delivery counts; funds and holidays take the attributes of the latest master and calendar.
    Stored rows keep their ids, and added ones take the next. Rows that break a rule are held back with it, and loaded as
    soon as their fund is known. All tables change together when everything is written, so an interrupted delivery can
    simply be repeated.

    One row per table: ``table_name``, ``added_rows``, ``changed_rows`` (stored before with other values) and the totals
    ``stored_rows`` and ``quarantined_rows``.
    """
    spark = fund_master.sparkSession
    ensure_checkpoint_dir(spark)
    tables = StoredTables(spark, folder)
    lines = stored_once(cleaning.clean_lines(transactions), "clean-lines")

    known = stored_rows(tables, FUNDS)
    funds = w.dim_fund_enriched(fund_master, nav_history, lines)
    require_unique(funds, ["amfi_code"], "dim_fund")
    gone = known.select("amfi_code").join(fund_master, "amfi_code", "left_anti")
    changes = {FUNDS: differing(tables, FUNDS, funds.join(gone, "amfi_code", "left_anti").withColumn("rule", F.lit(None).cast("string")))}
    # Stored, this list has a known size, so while it is short Spark sends it to the rows and never shuffles them by fund.
    all_funds = stored_once(known.select("amfi_code").union(funds.select("amfi_code")).distinct()
                            .withColumn("_known", F.lit(True)), "all-funds")

    held = {k: tables.read(k.name, k.schema).where(F.col("rule") == UNKNOWN_FUND) for k in (PERFORMANCE, AUM)}
    performance = w.performance_rows(scheme_performance).distinct()
    require_unique(performance, ["amfi_code", "date_key"], "fact_performance")
    waiting = held[PERFORMANCE].select(*performance.columns).join(performance, ["amfi_code", "date_key"], "left_anti")
    snapshots = tables.read(AUM.name, AUM.schema).select("amfi_code", "snapshot_date", "aum_inr").unionByName(
        aum_snapshots.select("amfi_code", "snapshot_date", "aum_inr"))
    offered = {
        TRANSACTIONS: (w.fact_transaction_rows(lines, "line"), w.fact_rule_breaks()),
        NAVS: (price_changes(stored_rows(tables, NAVS), nav_history), rule_missing("amfi_code", "date_key", "nav")),
        PERFORMANCE: (performance.unionByName(waiting), rule_missing("amfi_code", "date_key")),
        AUM: (w.last_snapshots(snapshots), rule_missing("amfi_code", "year_month", "aum_inr"))}
    for kept, (rows, rule) in offered.items():
        checked = rows.withColumn("rule", rule).join(all_funds, "amfi_code", "left").withColumn(
            "rule", F.coalesce("rule", F.when(F.col("_known").isNull(), UNKNOWN_FUND)))
        changes[kept] = differing(tables, kept, checked)

    dates = [stored_rows(tables, DATES).select("date_key")]
    dates += [changes[k].where("rule is null").select("date_key") for k in (TRANSACTIONS, NAVS, PERFORMANCE)]
    dates = reduce(DataFrame.union, dates).distinct().withColumnRenamed("date_key", "transaction_date")
    changes[DATES] = differing(tables, DATES, w.dim_date_holidays(dates, holidays).withColumn("rule", F.lit(None).cast("string")))

    report = [(k.name, *store(tables, k, changes[k]), *tables.rows(k.name)) for k in TABLES]
    tables.commit()
    return spark.createDataFrame(
        report, "table_name string, added_rows long, changed_rows long, stored_rows long, quarantined_rows long")
