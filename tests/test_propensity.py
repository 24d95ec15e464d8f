"""The redemption-propensity model ranks held-out investors better than chance."""

from __future__ import annotations

import datetime

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fundspark.plans import cleaning
from fundspark.plans.propensity import HORIZON_DAYS, by_investor, counted_rows, features_as_of, labelled, propensity_model
from fundspark.sources.tables import Tables
from tests.conftest import data_dir


def test_held_out_auc_beats_chance(spark):
    txn = cleaning.clean_transactions(Tables(spark, data_dir("sf0.01")).investor_transactions)
    rows = counted_rows(txn)
    last = rows.select(F.max("transaction_date")).first()[0]
    data = labelled(rows, F.date_sub(F.lit(last), HORIZON_DAYS)).checkpoint(eager=True)
    train, test = data.randomSplit([0.7, 0.3], seed=7)
    model = propensity_model().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test))
    assert auc > 0.6


def test_features_are_not_shuffled(spark):
    """Rows that lie by investor are shuffled once, whatever is counted of them."""
    txn = spark.createDataFrame(
        [("i1", 1, datetime.date(2024, 1, 5), "SIP", 10.0, False, "18-25", "F", "T30", "Verified", 1.0)],
        "investor_id string, amfi_code long, transaction_date date, transaction_type string, amount_inr double, "
        "date_anomaly_flag boolean, age_group string, gender string, city_tier string, kyc_status string, "
        "annual_income_lakh double")
    features = features_as_of(by_investor(txn), F.lit("2024-02-01").cast("date"))
    assert features._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert features.first()["n_funds"] == 1
