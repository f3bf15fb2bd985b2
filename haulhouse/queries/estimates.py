"""Approximate aggregations and model predictions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from haulhouse.models import demand, transit
from haulhouse.operators.lineage import materialise
from haulhouse.plans import estimates
from haulhouse.queries.datasets import Datasets
from haulhouse.session import new_checkpoint_path

# Models are trained on data available before June and evaluated on June data.
TRAINING_CUTOFF = datetime(2024, 6, 1)
FORECAST_START = date(2024, 6, 3)


def approx_transit_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate transit time percentiles per carrier and overall."""
    return estimates.estimate_transit_percentiles(
        Datasets(spark, data_dir).milestones()
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of customers with orders per warehouse and month, with subtotals."""
    return estimates.active_customers(Datasets(spark, data_dir).orders())


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for roughly 1% or more of a warehouse's orders."""
    return estimates.find_frequent_products(Datasets(spark, data_dir).orders())


def predict_sla_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the SLA breach probability at pickup for each shipment picked up since the training cutoff."""
    milestones = _load_milestones(spark, data_dir)
    model_path = new_checkpoint_path(spark, "model")
    transit.train_breach_model(milestones, TRAINING_CUTOFF, model_path)
    return transit.predict_breaches(milestones, TRAINING_CUTOFF, model_path)


def predict_transit_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict transit days for each shipment picked up since the training cutoff."""
    milestones = _load_milestones(spark, data_dir)
    model_path = new_checkpoint_path(spark, "model")
    transit.train_days_model(milestones, TRAINING_CUTOFF, model_path)
    return transit.predict_days(milestones, TRAINING_CUTOFF, model_path)


def forecast_weekly_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks of dispatches per product and warehouse."""
    return demand.weekly_dispatch(
        Datasets(spark, data_dir).stock_reports(), FORECAST_START
    )


def _load_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialise shipment milestones so scans are aggregated only once for training and scoring."""
    unused_columns = ("order_id", "destination", "last_scan_ts", "failed_attempts")
    return materialise(Datasets(spark, data_dir).milestones().drop(*unused_columns))
