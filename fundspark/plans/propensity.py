"""Redemption propensity: the likelihood that an investor redeems within the next 90 days.

Features describe an investor's history up to a cut-off date (activity, amounts, recency, tenure, past
redemptions, breadth of funds) and profile (age group, gender, city tier, KYC status, income). A logistic
regression is fitted on the history up to ``horizon`` days before the last transaction date, labelled by whether
the investor redeemed in the following ``horizon`` days, then applied to features as of the last date. Features
are per-investor aggregates of rows that are shuffled by investor once for each date, and the model is fitted by
Spark ML's distributed optimiser.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundspark.plans.reports import KNOWN_TYPES, REDEMPTION
from fundspark.session import ensure_checkpoint_dir

HORIZON_DAYS = 90
PROFILE = ("age_group", "gender", "city_tier", "kyc_status")
NUMERIC = ("n_txn", "n_sip", "n_lumpsum", "n_redemption", "purchase_amount", "redemption_amount",
           "redemption_share", "days_since_last", "tenure_days", "n_funds", "recent_txn", "recent_redemptions",
           "income")


def counted_rows(txn: DataFrame) -> DataFrame:
    """Known-type, not future-dated rows."""
    return txn.where(F.col("transaction_type").isin(*KNOWN_TYPES) & ~F.col("date_anomaly_flag"))


def by_investor(txn: DataFrame) -> DataFrame:
    """The counted rows, each investor's in one task.

    They are narrower than the features, which counting distinct funds would otherwise shuffle twice for every date.
    """
    return counted_rows(txn).repartition("investor_id")


def features_as_of(rows: DataFrame, as_of, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per investor with a row on or before ``as_of`` (a date column expression): history and profile features."""
    hist = rows.where(F.col("transaction_date") <= as_of)
    t, amt = F.col("transaction_type"), F.col("amount_inr").cast("double")
    recent = F.col("transaction_date") > F.date_sub(as_of, horizon)
    agg = hist.groupBy("investor_id").agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.count_if(t == "SIP").alias("n_sip"), F.count_if(t == "Lumpsum").alias("n_lumpsum"),
        F.count_if(t == REDEMPTION).alias("n_redemption"),
        F.coalesce(F.sum(F.when(t != REDEMPTION, amt)), F.lit(0.0)).alias("purchase_amount"),
        F.coalesce(F.sum(F.when(t == REDEMPTION, amt)), F.lit(0.0)).alias("redemption_amount"),
        F.datediff(as_of, F.max("transaction_date")).alias("days_since_last"),
        F.datediff(as_of, F.min("transaction_date")).alias("tenure_days"),
        F.count_distinct("amfi_code").alias("n_funds"),
        F.count_if(recent).alias("recent_txn"), F.count_if(recent & (t == REDEMPTION)).alias("recent_redemptions"),
        F.avg(F.col("annual_income_lakh").cast("double")).alias("income"),
        *[F.max_by(F.col(c), F.col("transaction_date")).alias(c) for c in PROFILE])
    return agg.select(
        "*", F.try_divide(F.col("redemption_amount"), F.col("purchase_amount") + F.col("redemption_amount"))
        .alias("_share")).withColumn("redemption_share", F.coalesce("_share", F.lit(0.0))).drop("_share") \
        .fillna({"income": 0.0}).fillna({c: "unknown" for c in PROFILE})


def labelled(rows: DataFrame, cutoff, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Features at ``cutoff`` with ``label`` 1 when the investor redeemed in the next ``horizon`` days."""
    window = rows.where((F.col("transaction_date") > cutoff) & (F.col("transaction_date") <= F.date_add(cutoff, horizon))
                        & (F.col("transaction_type") == REDEMPTION))
    redeemers = window.select("investor_id").distinct().withColumn("label", F.lit(1.0))
    return (features_as_of(rows, cutoff, horizon).join(redeemers, "investor_id", "left")
            .withColumn("label", F.coalesce("label", F.lit(0.0))))


def propensity_model() -> Pipeline:
    stages = [StringIndexer(inputCols=list(PROFILE), outputCols=[f"{c}_ix" for c in PROFILE], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_ix" for c in PROFILE], outputCols=[f"{c}_oh" for c in PROFILE],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=list(NUMERIC), outputCol="_num", handleInvalid="keep"),
              StandardScaler(inputCol="_num", outputCol="_num_s", withMean=True, withStd=True),
              VectorAssembler(inputCols=["_num_s", *[f"{c}_oh" for c in PROFILE]], outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=25, regParam=0.01, tol=1e-5)]
    return Pipeline(stages=stages)


def redemption_propensity(txn: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Per investor: the modelled probability of a redemption within ``horizon`` days after the last date."""
    ensure_checkpoint_dir(txn.sparkSession)
    last = counted_rows(txn).select(F.max("transaction_date")).first()[0]
    rows = by_investor(txn)
    cutoff = F.date_sub(F.lit(last), horizon)
    # Materialised once: the fit scans its input several times (indexing, scaling, each optimiser pass).
    train = labelled(rows, cutoff, horizon).checkpoint(eager=True)
    model = propensity_model().fit(train)
    current = features_as_of(rows, F.lit(last), horizon).checkpoint(eager=True)
    scored = model.transform(current)
    return scored.select("investor_id", F.lit(last).alias("as_of_date"), "n_txn", "n_redemption", "days_since_last",
                         "redemption_share", vector_to_array("probability")[1].alias("propensity"))
