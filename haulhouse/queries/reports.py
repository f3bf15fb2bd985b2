"""Analyst report and dashboard queries."""

from pyspark.sql import DataFrame, SparkSession

from haulhouse.plans import dashboards, dimensions, kpis, reports
from haulhouse.queries.datasets import LAST_RUN, Datasets


def report_orders_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at-risk orders with customer, product and warehouse details, highest order value first."""
    datasets = Datasets(spark, data_dir)
    return reports.orders_at_risk(
        datasets.orders(),
        datasets.customers(),
        datasets.products(),
        datasets.warehouses(),
    )


def report_carrier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers and assign each a green, amber or red status for use in negotiations."""
    monthly_compliance = kpis.compute_sla_compliance(
        Datasets(spark, data_dir).shipments()
    )
    return reports.carrier_comparison(kpis.build_carrier_scorecard(monthly_compliance))


def report_stock_below_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products below their reorder threshold in each warehouse, largest shortfall first."""
    datasets = Datasets(spark, data_dir)
    return reports.stock_below_reorder(
        datasets.stock(), datasets.products(), datasets.warehouses()
    )


def report_monthly_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly fulfilment by region, latest month first."""
    return reports.monthly_fulfilment(Datasets(spark, data_dir).fulfilment())


def report_transit_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare transit time with the SLA by carrier name and region, worst performers first."""
    return reports.transit_analysis(Datasets(spark, data_dir).shipments())


def report_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily order count, order value and units for the last 30 days."""
    return reports.daily_volume(Datasets(spark, data_dir).orders(), LAST_RUN.load_date)


def report_weekly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders placed and delivery scans per calendar week, with weekend percentages, for shift planning."""
    datasets = Datasets(spark, data_dir)
    return reports.weekly_throughput(
        datasets.orders(), datasets.scans(), dimensions.build_date_dimension(spark)
    )


def report_inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inventory turnover by product category over the full history."""
    datasets = Datasets(spark, data_dir)
    return reports.inventory_turnover(datasets.stock_periods(), datasets.products())


def dash_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise current orders and SLA alerts by warehouse and status for the operations dashboard."""
    return dashboards.order_status(Datasets(spark, data_dir).orders())


def dash_stock_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily stock levels, low-stock counts, receipts and dispatches for the warehouse dashboard."""
    datasets = Datasets(spark, data_dir)
    return dashboards.stock_movement(
        datasets.stock_periods(), datasets.warehouses(), LAST_RUN.stock_day
    )


def dash_carrier_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the on-time rate and mean transit days by carrier and zone for the carrier dashboard."""
    return dashboards.carrier_zone(Datasets(spark, data_dir).shipments())


def dash_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fulfilment rate and revenue at risk by month, by region and overall for the management dashboard."""
    return dashboards.revenue_at_risk(Datasets(spark, data_dir).fulfilment())
