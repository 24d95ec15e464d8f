"""Cleaning of raw investor transactions, and its audit log.

Raw lines arrive as text. The cleaning runs these steps in order, each on the rows that reach it:

1. drop exact repeats of raw rows (raw text compared, NULLs equal);
2. standardise ``transaction_type`` (strip, case-insensitive SIP / Lumpsum / Redemption; unknown values kept);
3. keep rows whose amount is a plain decimal number that rounds (half up, 2 places) to more than zero;
4. keep rows whose date is ``yyyy-MM-dd``, optionally with `` HH:mm:ss`` or ``THH:mm:ss``, and flag dates after the
   cut-off;
5. standardise ``kyc_status`` (strip, first letter upper case; unknown values kept and counted);
6. strip the descriptive text columns;
7. keep rows whose fund code is a whole number.

All of it is one projection below one de-duplicating aggregate: a single shuffle of parsed columns and a digest of the
raw row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.functions import capitalize_first, plain_decimal, strip, whole_number
from fundspark.llm.common import stored
from fundspark.schemas import CLEAN_TRANSACTIONS, RAW_TRANSACTION_COLUMNS

# Canonical transaction types, keyed by their lower-case spelling.
TRANSACTION_TYPES = {"sip": "SIP", "lumpsum": "Lumpsum", "redemption": "Redemption"}
# KYC statuses that are known, in lower case.
KYC_STATUSES = ("verified", "pending", "rejected")
# Transactions stamped after this instant are flagged as future-dated (kept, not dropped).
DEFAULT_AS_OF = "2026-07-30 00:00:00"
STRIPPED_TEXT = ("investor_id", "state", "city", "city_tier", "age_group", "gender", "payment_mode")
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?$"

# Step numbers of the cleaning log at which a row can be dropped.
STEP_AMOUNT, STEP_DATE, STEP_FUND_CODE = 5, 6, 9
CLEAN_COLUMNS = [f.name for f in CLEAN_TRANSACTIONS.fields]
#: What the cleaning log reads of each row.
LOG_COLUMNS = ("transaction_type", "transaction_date", "date_anomaly_flag", "_unknown_kyc")


def standard_type(s: Column) -> Column:
    """The canonical spelling of a stripped type, whatever its case; unknown values stay."""
    low = F.lower(s)
    out = None
    for key, canonical in TRANSACTION_TYPES.items():
        out = F.when(low == key, F.lit(canonical)) if out is None else out.when(low == key, F.lit(canonical))
    return out.otherwise(s)


def parse_timestamp(text: Column) -> Column:
    """Timestamp (no time zone) of an ISO date with an optional time of day; NULL when not a real date.

    The pattern fixes the shape; Spark's own string-to-timestamp cast then rejects impossible dates and times
    (31 April, 29 February outside leap years, hour 24) without a per-row formatter.
    """
    return _timestamp(strip(text))


def _timestamp(stripped: Column) -> Column:
    return F.when(stripped.rlike(DATE_TEXT), stripped.try_cast("timestamp_ntz"))


def tag_transactions(raw: DataFrame, as_of: str = DEFAULT_AS_OF,
                     columns: Sequence[str] = (*CLEAN_COLUMNS, "_unknown_kyc")) -> DataFrame:
    """Distinct raw rows, parsed, with ``_drop_step`` (NULL for survivors) and the raw multiplicity ``_copies``."""
    return distinct_lines(parse_rows(raw, as_of), columns)


def distinct_lines(parsed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per raw row of ``parsed``, the result of :func:`parse_rows`, with only some of its ``columns``.

    Rows are told apart by ``line``, so only it and ``columns`` are shuffled, not the raw text. Nearly every line is there
    once, so counting copies before the shuffle would fill a task's memory, and then its disk, for nothing.
    """
    lines = parsed.select("line", "_drop_step", *columns).repartition("line").groupBy("line", *columns)
    # Copies were all dropped at the same step. As an aggregate, it keeps a filter on it from parsing every row a second time.
    return lines.agg(F.any_value("_drop_step").alias("_drop_step"), F.count(F.lit(1)).alias("_copies"))


def parse_rows(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Row-wise cleaning steps 2–7 (no shuffle; also used on streams), with the raw row as ``_raw`` and its digest ``line``."""
    # One function strips every column. Written out for each of them, the code generated for a row gets too long for the JVM
    # to compile, and runs at half the speed.
    raw = raw.withColumn("_texts", F.transform(F.array(*RAW_TRANSACTION_COLUMNS), strip))
    text = {c: F.col("_texts")[i] for i, c in enumerate(RAW_TRANSACTION_COLUMNS)}
    amount = plain_decimal(text["amount_inr"], 15, 2)
    kyc = text["kyc_status"]
    row = F.struct(*[F.col(c) for c in RAW_TRANSACTION_COLUMNS])
    parsed = raw.select(
        row.alias("_raw"),
        F.unhex(F.md5(F.to_json(row))).alias("line"),
        *[text[c].alias(c) for c in STRIPPED_TEXT],
        _timestamp(text["transaction_date"]).alias("_ts"),
        whole_number(text["amfi_code"]).alias("amfi_code"),
        standard_type(text["transaction_type"]).alias("transaction_type"),
        F.when(amount > 0, amount).alias("amount_inr"),
        plain_decimal(text["annual_income_lakh"], 10, 2).alias("annual_income_lakh"),
        capitalize_first(kyc).alias("kyc_status"),
        (kyc.isNull() | ~F.lower(kyc).isin(*KYC_STATUSES)).alias("_unknown_kyc"),
    )
    first_failure = (F.when(F.col("amount_inr").isNull(), STEP_AMOUNT)
                     .when(F.col("_ts").isNull(), STEP_DATE)
                     .when(F.col("amfi_code").isNull(), STEP_FUND_CODE))
    return parsed.select(
        "*",
        F.to_date("_ts").alias("transaction_date"),
        (F.col("_ts") > F.to_timestamp_ntz(F.lit(as_of))).alias("date_anomaly_flag"),
        first_failure.alias("_drop_step"),
    )


def clean_transactions(raw: DataFrame, as_of: str = DEFAULT_AS_OF, columns: Sequence[str] = CLEAN_COLUMNS) -> DataFrame:
    """Typed, cleaned transactions, or only some ``columns``: one row per distinct raw row that survives every step."""
    return tag_transactions(raw, as_of, columns).where(F.col("_drop_step").isNull()).select(*columns)


def clean_lines(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The rows of :func:`clean_transactions` with ``line``, a digest of the raw row that tells it in later deliveries."""
    return tag_transactions(raw, as_of, CLEAN_COLUMNS).where(F.col("_drop_step").isNull()).select(*CLEAN_COLUMNS, "line")


def cleaning_log(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Audit log ``(step, metric, value)`` of :func:`clean_transactions`; each count is taken on the rows reaching
    its step, so ``final_rows`` plus every drop count equals ``rows_loaded``."""
    return log_of(tag_transactions(raw, as_of, LOG_COLUMNS))


def log_of(tagged: DataFrame) -> DataFrame:
    """The audit log of the rows that :func:`tag_transactions` returns.

    One pass counts everything for each transaction type; the totals then add up that small table.
    """
    passed_5_6 = F.col("_drop_step").isNull() | (F.col("_drop_step") == STEP_FUND_CODE)
    future = passed_5_6 & F.col("date_anomaly_flag")
    by_type = stored(tagged.groupBy("transaction_type").agg(
        F.sum("_copies").alias("rows_loaded"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_drop_step") == STEP_AMOUNT).alias("invalid_amount_rows"),
        F.count_if(F.col("_drop_step") == STEP_DATE).alias("unparseable_date_rows"),
        F.count_if(future).alias("future_dated_rows"),
        F.min(F.when(future, F.col("transaction_date"))).alias("future_min"),
        F.max(F.when(future, F.col("transaction_date"))).alias("future_max"),
        F.count_if(passed_5_6 & F.col("_unknown_kyc")).alias("unknown_kyc_rows"),
        F.count_if(F.col("_drop_step") == STEP_FUND_CODE).alias("invalid_fund_code_rows"),
        F.count_if(F.col("_drop_step").isNull()).alias("final_rows"),
    ), "transaction-types")
    known = F.col("transaction_type").isin(*TRANSACTION_TYPES.values())
    counts = ("distinct_rows", "invalid_amount_rows", "unparseable_date_rows", "future_dated_rows", "unknown_kyc_rows",
              "invalid_fund_code_rows", "final_rows")
    totals = by_type.agg(
        F.sum("rows_loaded").alias("rows_loaded"),
        F.coalesce(F.sum(F.when(~known | F.col("transaction_type").isNull(), F.col("distinct_rows"))),
                   F.lit(0)).alias("unknown_type_rows"),
        F.min("future_min").alias("future_min"), F.max("future_max").alias("future_max"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])

    def text(c: str) -> Column:
        return F.col(c).cast("string")

    entries = [
        (1, "rows_loaded", text("rows_loaded")),
        (2, "exact_duplicates_removed", (F.col("rows_loaded") - F.col("distinct_rows")).cast("string")),
        (4, "unknown_type_rows", text("unknown_type_rows")),
        (5, "invalid_amount_rows", text("invalid_amount_rows")),
        (6, "unparseable_date_rows", text("unparseable_date_rows")),
        (7, "future_dated_rows", text("future_dated_rows")),
        (7, "future_min_date", F.date_format("future_min", "yyyy-MM-dd")),
        (7, "future_max_date", F.date_format("future_max", "yyyy-MM-dd")),
        (8, "unknown_kyc_rows", text("unknown_kyc_rows")),
        (9, "invalid_fund_code_rows", text("invalid_fund_code_rows")),
        (10, "final_rows", text("final_rows")),
        (10, "removed_rows", (F.col("rows_loaded") - F.col("final_rows")).cast("string")),
    ]
    log_rows = totals.select(F.explode(F.array(*[
        F.struct(F.lit(step).alias("step"), F.lit(metric).alias("metric"), value.alias("value"))
        for step, metric, value in entries
    ])).alias("e")).select("e.*")
    type_rows = by_type.select(
        F.lit(3).alias("step"), F.concat(F.lit("type:"), F.coalesce("transaction_type", F.lit("NULL"))).alias("metric"),
        text("distinct_rows").alias("value"))
    return log_rows.unionByName(type_rows)


def write_cleaned(raw: DataFrame, out_dir: str, as_of: str = DEFAULT_AS_OF) -> dict:
    """Write the cleaned rows (ordered by fund, then date) and the cleaning log, replacing earlier output."""
    cleaned_path = f"{out_dir.rstrip('/')}/investor_transactions_clean"
    log_path = f"{out_dir.rstrip('/')}/investor_transactions_cleaning_log"
    # Stored without the raw text: the range sample, the ordered write and the log then read parsed rows.
    tagged = stored(tag_transactions(raw, as_of).drop("line"), "parsed-transactions")
    (tagged.where(F.col("_drop_step").isNull()).select(*CLEAN_COLUMNS).repartitionByRange("amfi_code", "transaction_date")
     .sortWithinPartitions("amfi_code", "transaction_date")
     .write.mode("overwrite").parquet(cleaned_path))
    log_of(tagged).coalesce(1).write.mode("overwrite").option("header", True).csv(log_path)
    return {"cleaned": cleaned_path, "log": log_path}


# Reference SQL (DuckDB) over a view ``investor_transactions`` of the raw table: the parse of each distinct raw row
# (with its number of copies), the cleaned transactions, and the cleaning log.
PARSED_TRANSACTIONS_SQL = r"""
WITH raw AS (SELECT investor_id, transaction_date, amfi_code, transaction_type, amount_inr, state, city, city_tier,
                    age_group, gender, annual_income_lakh, payment_mode, kyc_status, count(*) AS copies
             FROM investor_transactions GROUP BY ALL),
s AS (
  SELECT copies,
    regexp_replace(investor_id, '^\s+|\s+$', '', 'g') AS investor_id,
    regexp_replace(transaction_date, '^\s+|\s+$', '', 'g') AS d,
    regexp_replace(amfi_code, '^\s+|\s+$', '', 'g') AS c,
    regexp_replace(transaction_type, '^\s+|\s+$', '', 'g') AS t,
    regexp_replace(amount_inr, '^\s+|\s+$', '', 'g') AS a,
    regexp_replace(state, '^\s+|\s+$', '', 'g') AS state,
    regexp_replace(city, '^\s+|\s+$', '', 'g') AS city,
    regexp_replace(city_tier, '^\s+|\s+$', '', 'g') AS city_tier,
    regexp_replace(age_group, '^\s+|\s+$', '', 'g') AS age_group,
    regexp_replace(gender, '^\s+|\s+$', '', 'g') AS gender,
    regexp_replace(annual_income_lakh, '^\s+|\s+$', '', 'g') AS inc,
    regexp_replace(payment_mode, '^\s+|\s+$', '', 'g') AS payment_mode,
    regexp_replace(kyc_status, '^\s+|\s+$', '', 'g') AS k
  FROM raw
),
p AS (
  SELECT *,
    CASE WHEN regexp_full_match(a, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN try_cast(round(try_cast(a AS DECIMAL(38,18)), 2) AS DECIMAL(15,2)) END AS amount,
    CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?')
         THEN try_strptime(d, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) END AS ts,
    CASE WHEN regexp_full_match(c, '[+-]?[0-9]+(\.0+)?')
         THEN try_cast(regexp_replace(c, '\.0+$', '') AS BIGINT) END AS code,
    CASE WHEN regexp_full_match(inc, '[+-]?[0-9]+(\.[0-9]+)?')
         THEN try_cast(round(try_cast(inc AS DECIMAL(38,18)), 2) AS DECIMAL(10,2)) END AS income,
    CASE lower(t) WHEN 'sip' THEN 'SIP' WHEN 'lumpsum' THEN 'Lumpsum' WHEN 'redemption' THEN 'Redemption' ELSE t END
      AS type_std
  FROM s
),
tagged AS (
  SELECT *, CASE WHEN amount IS NULL OR NOT amount > 0 THEN 5 WHEN ts IS NULL THEN 6 WHEN code IS NULL THEN 9 END
    AS drop_step
  FROM p
)
"""
CLEANED_TRANSACTIONS_SQL = PARSED_TRANSACTIONS_SQL + """
SELECT investor_id, CAST(ts AS DATE) AS transaction_date, code AS amfi_code, type_std AS transaction_type,
  amount AS amount_inr, state, city, city_tier, age_group, gender, income AS annual_income_lakh, payment_mode,
  upper(left(k, 1)) || lower(substr(k, 2)) AS kyc_status, ts > TIMESTAMP '2026-07-30 00:00:00' AS date_anomaly_flag
FROM tagged
WHERE drop_step IS NULL
"""
TRANSACTION_CLEANING_LOG_SQL = PARSED_TRANSACTIONS_SQL + """
, f AS (SELECT *, (drop_step IS NULL OR drop_step = 9) AS reached FROM tagged),
a AS (SELECT sum(copies) AS loaded, count(*) AS distinct_rows,
        count(*) FILTER (WHERE type_std IS NULL OR type_std NOT IN ('SIP', 'Lumpsum', 'Redemption')) AS unknown_type,
        count(*) FILTER (WHERE drop_step = 5) AS bad_amount, count(*) FILTER (WHERE drop_step = 6) AS bad_date,
        count(*) FILTER (WHERE reached AND ts > TIMESTAMP '2026-07-30 00:00:00') AS future,
        min(CAST(ts AS DATE)) FILTER (WHERE reached AND ts > TIMESTAMP '2026-07-30 00:00:00') AS fmin,
        max(CAST(ts AS DATE)) FILTER (WHERE reached AND ts > TIMESTAMP '2026-07-30 00:00:00') AS fmax,
        count(*) FILTER (WHERE reached AND (k IS NULL OR lower(k) NOT IN ('verified', 'pending', 'rejected')))
          AS unknown_kyc,
        count(*) FILTER (WHERE drop_step = 9) AS bad_code, count(*) FILTER (WHERE drop_step IS NULL) AS final
      FROM f)
SELECT 1 AS step, 'rows_loaded' AS metric, CAST(loaded AS VARCHAR) AS value FROM a
UNION ALL SELECT 2, 'exact_duplicates_removed', CAST(loaded - distinct_rows AS VARCHAR) FROM a
UNION ALL SELECT 3, 'type:' || coalesce(type_std, 'NULL'), CAST(count(*) AS VARCHAR) FROM tagged GROUP BY type_std
UNION ALL SELECT 4, 'unknown_type_rows', CAST(unknown_type AS VARCHAR) FROM a
UNION ALL SELECT 5, 'invalid_amount_rows', CAST(bad_amount AS VARCHAR) FROM a
UNION ALL SELECT 6, 'unparseable_date_rows', CAST(bad_date AS VARCHAR) FROM a
UNION ALL SELECT 7, 'future_dated_rows', CAST(future AS VARCHAR) FROM a
UNION ALL SELECT 7, 'future_min_date', strftime(fmin, '%Y-%m-%d') FROM a
UNION ALL SELECT 7, 'future_max_date', strftime(fmax, '%Y-%m-%d') FROM a
UNION ALL SELECT 8, 'unknown_kyc_rows', CAST(unknown_kyc AS VARCHAR) FROM a
UNION ALL SELECT 9, 'invalid_fund_code_rows', CAST(bad_code AS VARCHAR) FROM a
UNION ALL SELECT 10, 'final_rows', CAST(final AS VARCHAR) FROM a
UNION ALL SELECT 10, 'removed_rows', CAST(loaded - final AS VARCHAR) FROM a
"""
