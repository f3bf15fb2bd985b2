"""Inventory queries: stock movements, daily snapshots, shortages and replenishment."""

from pyspark.sql import DataFrame, SparkSession

from haulhouse.plans import inventory, replenishment
from haulhouse.queries.datasets import LAST_RUN, Datasets


def silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily stock movements, reconciling opening stock plus receipts minus dispatches with the counted stock."""
    lake = Datasets(spark, data_dir).lakehouse("silver_inventory")
    return lake.silver("silver_inventory").read().drop(*inventory.VERSION_ORDER)


def stock_count_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely stock counts reconcile with receipts and dispatches, by warehouse and month."""
    raw_inventory = Datasets(spark, data_dir).raw("warehouse_inventory")
    return inventory.count_accuracy(
        inventory.build_movements(raw_inventory, LAST_RUN.load_date)
    )


def inventory_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full daily inventory snapshots from a source that reports only changes."""
    return inventory.build_snapshot_history(Datasets(spark, data_dir).stock_periods())


def low_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each product stayed below its reorder threshold in each warehouse."""
    return inventory.low_stock_spells(
        Datasets(spark, data_dir).stock_periods(), LAST_RUN.stock_day
    )


def open_order_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate warehouse stock to pending orders, oldest first, and report which are covered or have a shortfall."""
    datasets = Datasets(spark, data_dir)
    return replenishment.order_cover(datasets.orders(), datasets.stock())


def stock_days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate days of stock cover per product and warehouse at the recent dispatch rate."""
    return replenishment.days_of_cover(
        Datasets(spark, data_dir).stock_reports(), LAST_RUN.stock_day
    )


def stock_rebalancing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers from warehouses with surplus stock to those below their reorder threshold."""
    datasets = Datasets(spark, data_dir)
    return replenishment.rebalancing_plan(
        replenishment.compute_stock_balances(
            datasets.stock(), datasets.orders(), datasets.warehouses()
        )
    )


def stock_transfer_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of each planned transfer via the cheapest path and via the direct route."""
    datasets = Datasets(spark, data_dir)
    transfers = stock_rebalancing_plan(spark, data_dir)
    return replenishment.compute_transfer_costs(
        transfers, datasets.raw("transfer_routes"), datasets.warehouses()
    )
