"""Replenishment planning: stock allocation to orders, days of cover and warehouse transfers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    expr,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    when,
)

from haulhouse.operators.graphs import shortest_paths
from haulhouse.operators.joins import lookup_join
from haulhouse.operators.lineage import materialise
from haulhouse.operators.sequences import with_running_totals
from haulhouse.operators.skew import hot_keys
from haulhouse.plans.inventory import INVENTORY_KEYS

COVER_WINDOW_DAYS = 28


def get_orders_awaiting_stock(orders: DataFrame) -> DataFrame:
    """Return pending orders with a positive quantity."""
    return orders.filter("order_status_std = 'PENDING' AND quantity > 0")


def order_cover(orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Allocate stock to pending orders FIFO per product and warehouse, and report each order's shortfall."""
    pending_orders = materialise(
        get_orders_awaiting_stock(orders).select(
            "order_id",
            *INVENTORY_KEYS,
            "quantity",
            "sla_breach_flag",
            "order_placed_at",
        )
    )
    cumulative_demand = with_running_totals(
        pending_orders,
        INVENTORY_KEYS,
        [asc_nulls_last("order_placed_at"), "order_id"],
        {"place": lit(1), "demand": col("quantity")},
        hot_keys(pending_orders, INVENTORY_KEYS),
    )
    return (
        lookup_join(
            cumulative_demand,
            stock.select(*INVENTORY_KEYS, "stock_on_hand"),
            INVENTORY_KEYS,
        )
        .withColumn("available_stock", greatest("stock_on_hand", lit(0)))
        .withColumn(
            "covered_units",
            expr(
                "int(least(quantity, greatest(0, available_stock - (demand - quantity))))"
            ),
        )
        .selectExpr(
            "order_id",
            *INVENTORY_KEYS,
            "quantity",
            "sla_breach_flag",
            "int(place) AS queue_position",
            "available_stock",
            "covered_units",
            "quantity - covered_units AS short_units",
        )
    )


def days_of_cover(reports: DataFrame, as_of_date: date) -> DataFrame:
    """Compute days of cover per product and warehouse at the dispatch rate of the four weeks to `as_of_date`."""
    snapshot_date = col("snapshot_date")
    dispatched = col("units_dispatched")
    in_window = snapshot_date > as_of_date - timedelta(days=COVER_WINDOW_DAYS)
    stock_summary = (
        reports.filter(snapshot_date <= as_of_date)
        .groupBy(*INVENTORY_KEYS)
        .agg(
            max_by("stock_on_hand", snapshot_date).alias("stock_on_hand"),
            F.sum(when(in_window, dispatched).otherwise(0)).alias("dispatched_28d"),
            F.max(when(dispatched > 0, snapshot_date)).alias("last_dispatch_date"),
        )
    )
    available_stock = expr("if(stock_on_hand < 0, 0L, stock_on_hand)")
    cover = when(
        col("dispatched_28d") > 0,
        available_stock * COVER_WINDOW_DAYS / col("dispatched_28d"),
    )
    return stock_summary.select(
        *INVENTORY_KEYS,
        "stock_on_hand",
        "dispatched_28d",
        cover.alias("days_of_cover"),
        "last_dispatch_date",
    )


def compute_stock_balances(
    stock: DataFrame, orders: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Compute `balance` (stock minus reorder threshold and pending units) per product and active warehouse.

    Rows with a null stock or threshold are excluded, and negative stock is treated as zero.
    """
    pending_demand = (
        get_orders_awaiting_stock(orders)
        .groupBy(*INVENTORY_KEYS)
        .agg(F.sum("quantity").alias("pending_units"))
    )
    active_warehouses = warehouses.filter("is_active").select("warehouse_id", "region")
    with_demand = stock.dropna(subset=["stock_on_hand", "reorder_threshold"]).join(
        pending_demand, INVENTORY_KEYS, "left"
    )
    return lookup_join(
        with_demand.fillna(0, ["pending_units"]),
        active_warehouses,
        "warehouse_id",
        "inner",
    ).selectExpr(
        *INVENTORY_KEYS,
        "region",
        "stock_on_hand",
        "reorder_threshold",
        "pending_units",
        "below_reorder",
        "greatest(stock_on_hand, 0) - greatest(reorder_threshold, 0) - pending_units AS balance",
    )


def rebalancing_plan(balances: DataFrame) -> DataFrame:
    """Plan transfers from warehouses with surplus stock to those below their reorder threshold.

    A source retains enough for its threshold and pending orders; a destination receives at most enough
    for both. Stock moves within a region first, then between regions. Destinations that cannot fill their
    pending orders take priority, then the largest deficit. The largest surplus is used first.
    """
    imbalances = balances.filter(
        "balance > 0 OR (balance < 0 AND below_reorder)"
    ).selectExpr(
        *INVENTORY_KEYS,
        "region",
        "balance > 0 AS gives",
        "abs(balance) AS units",
        "greatest(pending_units - greatest(stock_on_hand, 0), 0) AS urgency",
    )
    # A product has at most one row per known warehouse, so all windows can share one shuffle by product.
    regional = _with_cumulative_units(
        materialise(imbalances).repartition("product_id"), ["product_id", "region"]
    )
    unmatched_units = expr(
        "if(region IS NULL, units, least(units, greatest(reach - matched, 0)))"
    )
    remaining = _with_cumulative_units(
        regional.withColumn("units", unmatched_units).filter("units > 0"),
        ["product_id"],
    )
    intra_region = _allocate_transfers(
        regional.filter("region IS NOT NULL"), ["product_id", "region"]
    )
    cross_region = _allocate_transfers(remaining, ["product_id"])
    return intra_region.withColumn("same_region", lit(True)).unionByName(
        cross_region.withColumn("same_region", lit(False))
    )


def compute_transfer_costs(
    transfers: DataFrame, routes: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Compute each transfer's cost by the cheapest path through active warehouses and by its direct route.

    `legs` is the fewest hops at the cheapest cost. Routes with a null or negative price are ignored.
    Every transfer is returned, with a null cost where the path or direct route does not exist.
    """
    route_keys = ["from_warehouse_id", "to_warehouse_id"]
    valid_routes = (
        routes.filter("cost_per_unit >= 0")
        .groupBy(*route_keys)
        .agg(F.min("cost_per_unit").alias("direct_price"))
    )
    for key in route_keys:
        valid_routes = valid_routes.join(
            warehouses.filter("is_active").select(col("warehouse_id").alias(key)),
            key,
            "left_semi",
        )
    edges = valid_routes.selectExpr(
        f"{route_keys[0]} AS source",
        f"{route_keys[1]} AS target",
        "bigint(direct_price * 100) AS cost",
    )
    paths = shortest_paths(edges.selectExpr("source AS origin").distinct(), edges).toDF(
        *route_keys, "cents", "legs"
    )
    return lookup_join(
        transfers, materialise(paths.join(valid_routes, route_keys, "left")), route_keys
    ).selectExpr(
        "product_id",
        *route_keys,
        "units",
        "legs",
        "CAST(units * cents * 0.01 AS decimal(31,2)) AS cheapest_cost",
        "CAST(units * direct_price AS decimal(31,2)) AS direct_cost",
    )


def _with_cumulative_units(
    imbalances: DataFrame, partition_keys: list[str]
) -> DataFrame:
    """Add separate running totals of supply and demand within each partition, in priority order.

    `reach` is the running total including the current row; `matched` is the lesser of total supply and demand.
    """
    window = Window.partitionBy(*partition_keys, "gives").orderBy(
        desc("urgency"), desc("units"), "warehouse_id"
    )
    supply, demand = (
        F.sum(expr(f"if({side}, units, 0)")).over(Window.partitionBy(*partition_keys))
        for side in ("gives", "NOT gives")
    )
    return imbalances.withColumns(
        {"reach": F.sum("units").over(window), "matched": least(supply, demand)}
    )


def _allocate_transfers(
    cumulative_units: DataFrame, partition_keys: list[str]
) -> DataFrame:
    """Split supply and demand into intervals at each running total. Each overlapping interval is one transfer."""
    descending_window = Window.partitionBy(*partition_keys).orderBy(
        desc("reach"), "gives"
    )
    source, destination = (
        last(expr(f"if({side}, warehouse_id, NULL)"), ignorenulls=True).over(
            descending_window
        )
        for side in ("gives", "NOT gives")
    )
    transfers = cumulative_units.select(
        "product_id",
        source.alias("from_warehouse_id"),
        destination.alias("to_warehouse_id"),
        (col("reach") - lead("reach", default=0).over(descending_window)).alias(
            "units"
        ),
    )
    return transfers.dropna().filter("units > 0")
