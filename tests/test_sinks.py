"""Round trips through the file sources and sinks (all file contents are invented for the tests)."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from fundspark.sources.payloads import nav_payload_flatten, write_per_scheme
from fundspark.sources.sinks import write_report
from fundspark.sources.tables import Tables, load_folder, table_key
from tests.conftest import data_dir


def test_table_key_strips_prefix_and_copy_suffix():
    assert table_key("/x/01_fund_master.csv") == "fund_master"
    assert table_key("03_aum_by_fund_house (1).csv") == "aum_by_fund_house"


def test_load_folder_reads_each_csv(spark):
    folder = tempfile.mkdtemp(prefix="fundspark-csv-")
    with open(os.path.join(folder, "01_funds.csv"), "w") as f:
        f.write("code,name\n1,Alpha\n2,\n")
    with open(os.path.join(folder, "02_flows (1).csv"), "w") as f:
        f.write("month,amount\n2024-01,10\n")
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a table\n")
    tables = load_folder(spark, folder)
    assert set(tables) == {"funds", "flows"}
    rows = tables["funds"].orderBy("code").collect()
    assert [(r.code, r.name) for r in rows] == [("1", "Alpha"), ("2", None)]
    assert load_folder(spark, folder + "/missing") == {}


def test_write_per_scheme_replaces_only_present_schemes(spark):
    records = nav_payload_flatten(Tables(spark, data_dir("sf0.01")).nav_payloads)
    out = tempfile.mkdtemp(prefix="fundspark-schemes-") + "/nav"
    write_per_scheme(records, out)
    codes = sorted(r.scheme_code for r in records.select("scheme_code").distinct().collect())
    assert sorted(int(d.split("=")[1]) for d in os.listdir(out) if d.startswith("scheme_code=")) == codes
    one = records.where(F.col("scheme_code") == codes[0]).limit(3)
    write_per_scheme(one, out)
    back = spark.read.parquet(out)
    assert back.where(F.col("scheme_code") == codes[0]).count() == 3
    assert back.where(F.col("scheme_code") == codes[1]).count() == records.where(
        F.col("scheme_code") == codes[1]).count()


def test_report_rounds_doubles_and_keeps_empty_missing(spark):
    df = spark.createDataFrame([(1, 0.123456, None), (2, 2.00005, "x")], "id int, v double, s string")
    path = write_report(df, tempfile.mkdtemp(prefix="fundspark-report-") + "/r", order=["id"])
    back = spark.read.option("header", True).csv(path).orderBy("id").collect()
    assert [(r.id, r.v, r.s) for r in back] == [("1", "0.1235", None), ("2", "2.0", "x")]
