"""Fetched NAV payload documents: ``{"meta": {...}, "data": [{"date": "dd-mm-yyyy", "nav": "123.4"}, ...]}``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.functions import plain_double, strip


def parsed_payloads(payloads: DataFrame) -> DataFrame:
    """Each payload row with its ``status`` and ``records``, the elements of its ``data`` as they are (NULL unless ok).

    ``status`` is ``NULL`` for a missing payload, ``malformed`` for anything but one complete JSON object whose ``data`` is
    an array, null or absent, ``empty`` without elements, and ``ok`` otherwise, whatever the elements hold. The parser
    ignores text after a document. So the payload is parsed as the first of two elements, and only a payload that ends
    where its object ends lets the parser reach the second, its own hash.
    """
    mark = F.xxhash64("payload")
    pair = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit(","), mark.cast("string"), F.lit("]")))
    rows = payloads.withColumn("_pair", pair).withColumn("_data", F.try_variant_get("_pair", "$[0].data", "variant"))
    kind = F.schema_of_variant("_data")
    is_object = F.schema_of_variant(F.try_variant_get("_pair", "$[0]", "variant")).startswith("OBJECT")
    whole = F.coalesce(is_object & (F.try_variant_get("_pair", "$[1]", "bigint") == mark), F.lit(False))
    no_data = F.col("_data").isNull() | (kind == "VOID")
    records = F.try_variant_get("_data", "$", "array<variant>")
    status = (F.when(F.col("payload").isNull(), "NULL").when(~whole | ~(no_data | kind.startswith("ARRAY")), "malformed")
              .when(no_data | (F.size(records) == 0), "empty").otherwise("ok"))
    return (rows.withColumn("status", status).withColumn("records", F.when(F.col("status") == "ok", records))
            .drop("_pair", "_data"))


def payload_status(payloads: DataFrame) -> DataFrame:
    """``scheme_name, scheme_code, fetched_at, status, n_records`` per payload row; see :func:`parsed_payloads`."""
    n = F.coalesce(F.size("records"), F.lit(0)).cast("bigint")
    return parsed_payloads(payloads).select("scheme_name", "scheme_code", "fetched_at", "status",
                                            F.when(F.col("status") == "ok", n).otherwise(0).alias("n_records"))


def nav_payload_flatten(payloads: DataFrame) -> DataFrame:
    """One row per element of every ok payload: ``scheme_name, scheme_code, fetched_at, nav_date, nav``.

    ``nav_date`` is the element's ``dd-MM-yyyy`` text as a date, ``nav`` its plain-number text as a double; either is NULL
    when absent or unreadable. Each element is read by itself, so an odd one costs only its own values.
    """
    records = parsed_payloads(payloads).select("scheme_name", "scheme_code", "fetched_at", F.explode("records").alias("r"))

    def text(name: str) -> Column:
        return strip(F.try_variant_get("r", f"$.{name}", "string"))

    return records.select("scheme_name", "scheme_code", "fetched_at", F.try_to_date(text("date"), "dd-MM-yyyy").alias("nav_date"),
                          plain_double(text("nav")).alias("nav"))


def usable_records(payloads: DataFrame) -> DataFrame:
    """Flattened records with a date and a NAV above zero."""
    return nav_payload_flatten(payloads).where(F.col("nav_date").isNotNull() & (F.col("nav") > 0))


def write_per_scheme(records: DataFrame, out_dir: str) -> str:
    """Write each scheme's records to its own folder ``scheme_code=<code>``, replacing only the schemes present."""
    (records.repartition("scheme_code").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("scheme_code").parquet(out_dir))
    return out_dir
