"""Models that predict a shipment's transit time and SLA breach probability at pickup.

Both models are linear in carrier, zone, origin and pickup weekday. Feature hashing keeps the model
size fixed and handles null or unseen values. Shipments with identical features are pre-aggregated
into weighted rows, so training iterations do not rescan every shipment.
"""

import math
from datetime import datetime

from pyspark.ml import Estimator, PredictionModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, dayname, expr, lit, log1p, to_date

from haulhouse.functions.times import timestamp_literal
from haulhouse.operators.joins import union_all
from haulhouse.operators.lineage import materialise_and_measure
from haulhouse.plans.shipments import SHIPMENT_SLA_DAYS, filter_completed

FEATURES = ["carrier_id", "carrier_zone", "origin", "pickup_weekday"]

_HASH_BUCKETS = 2**15

# Regularisation strength as a pseudo-count: coefficients shrink as if this many extra shipments showed no effect.
_PRIOR_SHIPMENTS = 1.0

_SOLVER_PARAMS = {
    "weightCol": "weight",
    "standardization": False,
    "maxIter": 40,
    "tol": 1e-4,
}


def train_breach_model(milestones: DataFrame, cutoff: datetime, path: str) -> None:
    """Train the SLA breach classifier on shipments delivered before `cutoff` and save it to a new path."""
    training_df = (
        _delivered_before(milestones, cutoff)
        .groupBy(*FEATURES, col("sla_breached").cast("double").alias("label"))
        .agg(count("*").alias("weight"))
    )
    # A pseudo-count of 0.5 per class keeps the odds finite when the training data has only one class.
    prior_df = milestones.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.5D AS weight"
    )
    _fit_and_save(
        LogisticRegression(family="binomial", **_SOLVER_PARAMS),
        union_all([training_df, prior_df]),
        path,
    )


def predict_breaches(milestones: DataFrame, cutoff: datetime, path: str) -> DataFrame:
    """Predict breach probability for shipments picked up at or after `cutoff`, with actuals where known."""
    return _score(milestones, cutoff, LogisticRegressionModel.load(path)).select(
        "shipment_id",
        vector_to_array(col("probability"))[1].alias("breach_probability"),
        expr("if(transit_days >= 0, sla_breached, NULL) AS actual_breached"),
    )


def train_days_model(milestones: DataFrame, cutoff: datetime, path: str) -> None:
    """Train the transit time model on shipments delivered before `cutoff` and save it to a new path.

    The target is log-transformed so that outliers, such as parcels lost for months, do not inflate every estimate.
    """
    training_df = (
        _delivered_before(milestones, cutoff)
        .groupBy(*FEATURES)
        .agg(avg(log1p("transit_days")).alias("label"), count("*").alias("weight"))
    )
    # With no training data, the model falls back to predicting the SLA.
    prior_df = milestones.sparkSession.range(1, numPartitions=1).select(
        lit(math.log1p(SHIPMENT_SLA_DAYS)).alias("label"), lit(0.01).alias("weight")
    )
    _fit_and_save(
        LinearRegression(solver="l-bfgs", **_SOLVER_PARAMS),
        union_all([training_df, prior_df]),
        path,
    )


def predict_days(milestones: DataFrame, cutoff: datetime, path: str) -> DataFrame:
    """Predict transit days for shipments picked up at or after `cutoff`, with actuals where known."""
    return _score(milestones, cutoff, LinearRegressionModel.load(path)).selectExpr(
        "shipment_id",
        "greatest(expm1(prediction), 0D) AS predicted_days",
        "if(transit_days >= 0, transit_days, NULL) AS actual_days",
    )


def _with_features(milestones: DataFrame) -> DataFrame:
    return milestones.withColumn("pickup_weekday", dayname(to_date("pickup_ts")))


def _delivered_before(milestones: DataFrame, cutoff: datetime) -> DataFrame:
    return _with_features(
        filter_completed(milestones).filter(
            col("delivery_ts") < timestamp_literal(cutoff)
        )
    )


def _hash_features(df: DataFrame, num_features: int) -> DataFrame:
    return FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=num_features
    ).transform(df)


def _fit_and_save(estimator: Estimator, training_df: DataFrame, path: str) -> None:
    training_df, total_weight = materialise_and_measure(training_df, F.sum("weight"))
    estimator.setRegParam(_PRIOR_SHIPMENTS / total_weight).fit(
        _hash_features(training_df, _HASH_BUCKETS)
    ).save(path)


def _score(
    milestones: DataFrame, cutoff: datetime, model: PredictionModel
) -> DataFrame:
    scoring_df = milestones.filter(col("pickup_ts") >= timestamp_literal(cutoff))
    return model.transform(
        _hash_features(_with_features(scoring_df), model.numFeatures)
    )
