"""Order queries: Silver tables, order history and delivery tracking."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulhouse.functions.times import timestamp_literal
from haulhouse.jobs import silver
from haulhouse.plans import order_flow, orders
from haulhouse.queries.datasets import FIRST_DAY, LAST_RUN, Datasets
from haulhouse.run import Run


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one validated row per order with its standardised status and 48-hour SLA flag."""
    lake = Datasets(spark, data_dir).lakehouse()
    silver.cleanse_orders(lake, LAST_RUN)
    return (
        lake.silver("silver_orders")
        .read()
        .drop(*orders.TIMESTAMP_TEXT_COLUMNS.values())
    )


def orders_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw order events missing a mandatory field, with the quarantine reason."""
    lake = Datasets(spark, data_dir).lakehouse()
    silver.write_quarantine(lake, LAST_RUN)
    return lake.silver("orders_quarantine").read().drop("load_date")


def orders_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open orders that have exceeded the SLA, as stored for operations alerts."""
    lake = Datasets(spark, data_dir).lakehouse("silver_orders")
    silver.write_orders_at_risk(lake, LAST_RUN)
    at_risk_df = lake.silver("orders_at_risk").read()
    return at_risk_df.select(
        "order_id",
        "customer_id",
        "product_id",
        "warehouse_id",
        "order_placed_at",
        "expected_delivery",
        "order_status_std",
        "quantity",
        "unit_price",
        "hours_since_order",
        "sla_breach_flag",
        "at_risk_logged_at",
        "load_date",
    )


def orders_nearing_sla(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that are within the SLA but will breach it if still open at the next daily run."""
    return orders.get_orders_nearing_sla(
        Datasets(spark, data_dir).orders(), LAST_RUN.clock
    )


def order_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to the order snapshot over the last week."""
    data = Datasets(spark, data_dir)
    baseline_run = Run.morning_of(LAST_RUN.load_date - timedelta(weeks=1))
    baseline_events = data.order_events().filter(
        col("ingestion_timestamp") <= timestamp_literal(baseline_run.clock)
    )
    return order_flow.detect_snapshot_changes(
        orders.build_snapshot(baseline_events, baseline_run), data.orders()
    )


def order_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and at-risk orders per warehouse as of each morning's run."""
    events = Datasets(spark, data_dir).order_events().drop("quantity", "unit_price")
    return order_flow.compute_daily_backlog(
        events, FIRST_DAY + timedelta(days=1), LAST_RUN.load_date
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and duration of order status transitions per warehouse."""
    events = (
        Datasets(spark, data_dir)
        .order_events()
        .drop("quantity", "unit_price", "ingestion_timestamp")
    )
    return order_flow.status_transitions(events)


def order_to_door(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's lead time from placement to final delivery, and whether it met the promised date."""
    data = Datasets(spark, data_dir)
    return order_flow.order_to_door(data.orders(), data.milestones())


def order_tracking_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile orders against carrier tracking and return the mismatches."""
    data = Datasets(spark, data_dir)
    return order_flow.tracking_mismatches(data.orders(), data.milestones())
