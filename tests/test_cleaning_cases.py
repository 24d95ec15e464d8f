"""Cleaning rules, the cleaning log and star-schema rules on invented rows."""

from __future__ import annotations

import datetime as dt
import re

from fundspark.plans import cleaning, quality, reports, warehouse
from tests.helpers import raw_txn


def test_repeats_are_judged_on_raw_text(spark):
    raw = raw_txn(spark, [{"transaction_type": " sip "}, {"transaction_type": "SIP"}, {"transaction_type": "SIP"}])
    got = cleaning.clean_transactions(raw).collect()
    assert sorted(r.transaction_type for r in got) == ["SIP", "SIP"]


def test_unknown_type_is_kept_stripped(spark):
    got = cleaning.clean_transactions(raw_txn(spark, [{"transaction_type": " Switch "}])).collect()
    assert got[0].transaction_type == "Switch"


def test_only_plain_positive_amounts_survive(spark):
    amounts = ["0", "-5", "abc", "NaN", "1,200", " 12 ", "Infinity", "", None, "0.004", "0.005"]
    raw = raw_txn(spark, [{"amount_inr": a, "investor_id": f"INV{i}"} for i, a in enumerate(amounts)])
    got = sorted(float(r.amount_inr) for r in cleaning.clean_transactions(raw).collect())
    assert got == [0.01, 12.0]


def test_future_flag_compares_the_timestamp(spark):
    dates = ["2026-07-30", "2026-07-30 00:00:01", "2026-07-31", "2023-04-31", "23/08/2025", "2024-02-29T10:00:00"]
    raw = raw_txn(spark, [{"transaction_date": d, "investor_id": f"INV{i}"} for i, d in enumerate(dates)])
    got = {r.investor_id: (r.transaction_date, r.date_anomaly_flag) for r in cleaning.clean_transactions(raw).collect()}
    assert got == {"INV0": (dt.date(2026, 7, 30), False), "INV1": (dt.date(2026, 7, 30), True),
                   "INV2": (dt.date(2026, 7, 31), True), "INV5": (dt.date(2024, 2, 29), False)}


def test_kyc_and_fund_code(spark):
    raw = raw_txn(spark, [{"kyc_status": "not DONE", "amfi_code": "119551.0", "investor_id": "A"},
                          {"amfi_code": "12.5", "investor_id": "B"}, {"amfi_code": "x", "investor_id": "C"},
                          {"kyc_status": " PENDING", "amfi_code": " 100002 ", "investor_id": " D\t"}])
    got = {r.investor_id: (r.kyc_status, r.amfi_code) for r in cleaning.clean_transactions(raw).collect()}
    assert got == {"A": ("Not done", 119551), "D": ("Pending", 100002)}


def test_cleaning_log_counts_add_up(spark):
    raw = raw_txn(spark, [{}, {}, {"amount_inr": "abc", "investor_id": "X"}, {"transaction_date": "n/a", "investor_id": "Y"},
                          {"amfi_code": "x", "investor_id": "Z"}, {"transaction_type": "STP", "investor_id": "W"},
                          {"transaction_date": "2100-01-01", "investor_id": "F"}, {"kyc_status": None, "investor_id": "K"}])
    log = {r.metric: r.value for r in cleaning.cleaning_log(raw).collect()}
    assert log["rows_loaded"] == "8" and log["exact_duplicates_removed"] == "1"
    assert (log["invalid_amount_rows"], log["unparseable_date_rows"], log["invalid_fund_code_rows"]) == ("1", "1", "1")
    assert log["unknown_type_rows"] == "1" and log["type:STP"] == "1" and log["type:SIP"] == "6"
    assert (log["future_dated_rows"], log["future_min_date"], log["future_max_date"]) == ("1", "2100-01-01", "2100-01-01")
    assert log["unknown_kyc_rows"] == "1"
    assert int(log["final_rows"]) + 1 + 1 + 1 + 1 == int(log["rows_loaded"]) == 8
    assert log["removed_rows"] == "4"


def test_rank_and_running_total(spark):
    raw = raw_txn(spark, [{"amount_inr": "9", "investor_id": "a"}, {"amount_inr": "9", "investor_id": "b"},
                          {"amount_inr": "5", "investor_id": "c"}])
    ranks = sorted(r.state_rank for r in reports.rank_within_state(cleaning.clean_transactions(raw)).collect())
    assert ranks == [1, 1, 3]
    raw = raw_txn(spark, [{"amount_inr": "1", "investor_id": "a"}, {"amount_inr": "2", "investor_id": "b"},
                          {"amount_inr": "4", "investor_id": "c", "transaction_date": "2024-01-03"}])
    totals = sorted(float(r.running_total) for r in reports.running_total(cleaning.clean_transactions(raw)).collect())
    assert totals == [3.0, 3.0, 7.0]


def test_sip_growth_against_previous_present_year(spark):
    raw = raw_txn(spark, [{"transaction_date": "2021-05-01", "amount_inr": "100"},
                          {"transaction_date": "2023-05-01", "amount_inr": "150"}])
    rows = {r.yr: r.yoy_growth_pct for r in reports.sip_yoy_growth(cleaning.clean_transactions(raw)).collect()}
    assert rows == {"2021": None, "2023": 50.0}


def test_forward_fill_over_weekend(spark):
    nav = spark.createDataFrame([(1, dt.date(2024, 1, 5), 10.0), (1, dt.date(2024, 1, 8), 11.0)],
                                "amfi_code bigint, date date, nav double")
    got = [(r.date_key.day, r.nav, r.was_forward_filled, r.nav_id)
           for r in warehouse.fact_nav_forward_fill(nav).orderBy("date_key").collect()]
    assert got == [(5, 10.0, 0, 1), (6, 10.0, 1, 2), (7, 10.0, 1, 3), (8, 11.0, 0, 4)]


def test_duplicate_keys_and_rules(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (2, "c")], "k int, v string")
    row = quality.duplicate_key_summary(df, ["k"]).collect()[0]
    assert (row.surplus_rows, row.repeated_keys) == (2, 1)
    raw = raw_txn(spark, [{"kyc_status": None, "investor_id": "a"}])
    txn = cleaning.clean_transactions(raw)
    nav = spark.createDataFrame([(1, dt.date(2024, 1, 1), None)], "amfi_code bigint, date date, nav double")
    aum = spark.createDataFrame([(1, dt.date(2024, 1, 1), None)], "amfi_code bigint, snapshot_date date, aum_inr decimal(20,2)")
    from tests.helpers import master_table

    rules = {(r.table_name, r.rule): r.violations
             for r in quality.star_rule_violations(txn, nav, aum, master_table(spark, [(1, "B", 3.0)])).collect()}
    assert rules[("fact_transactions", "kyc_status IN (Verified, Pending, Rejected)")] == 0
    assert rules[("fact_nav", "nav NOT NULL")] == 1 and rules[("fact_nav", "nav > 0")] == 0
    assert rules[("dim_fund", "expense_ratio BETWEEN 0.1 AND 2.5")] == 1


def test_surrogate_ids_are_dense_and_ordered(spark):
    df = spark.range(0, 5000).selectExpr("id % 37 AS k", "id AS v").repartition(7)
    from fundspark.operators.ranking import with_row_ids

    rows = with_row_ids(df, ["k", "v"], "rid").orderBy("rid").collect()
    assert [r.rid for r in rows] == list(range(1, 5001))
    assert [(r.k, r.v) for r in rows] == sorted((r.k, r.v) for r in rows)


def test_only_named_columns_are_shuffled(spark):
    rows = cleaning.clean_transactions(raw_txn(spark, [{"state": " A "}, {"state": "A"}, {"state": "A"}]), columns=["state"])
    assert [r.state for r in rows.collect()] == ["A", "A"]
    shuffled = rows._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [")[1].split("]")[0]
    assert "state" in shuffled and "city" not in shuffled and "investor_id" not in shuffled


def test_lines_are_not_counted_before_the_shuffle(spark, capsys):
    cleaning.clean_transactions(raw_txn(spark, [{}])).explain()
    plan = capsys.readouterr().out
    below = plan[plan.rindex("Exchange"):]
    assert "Aggregate" not in below


def test_cleaning_log_reads_the_transactions_once(spark):
    log = cleaning.cleaning_log(raw_txn(spark, [{}, {"transaction_type": "Switch"}]))
    assert log.inputFiles() and all("transaction-types" in f for f in log.inputFiles())


def test_the_jvm_compiles_the_code_that_parses_a_row(spark, capsys):
    cleaning.parse_rows(raw_txn(spark, [{}])).drop("_raw").explain(mode="codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000  # longer methods stay interpreted
