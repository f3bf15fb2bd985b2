"""Metrics for the operations, warehouse, carrier and management dashboards."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    grouping,
    isnotnull,
    lead,
    lit,
    sequence,
    when,
)

from haulhouse.functions.numbers import percent
from haulhouse.operators.joins import lookup_join
from haulhouse.plans import kpis
from haulhouse.plans.orders import order_value


def order_status(orders: DataFrame, by: str = "warehouse_id") -> DataFrame:
    """Aggregate order counts, value and SLA alerts per status and `by` column (warehouse by default)."""
    return orders.groupBy(by, "order_status_std").agg(
        count("*").alias("order_count"),
        count_if("sla_breach_flag").alias("at_risk_count"),
        F.sum(order_value()).alias("total_order_value"),
        F.min(expr("if(sla_breach_flag, order_placed_at, NULL)")).alias(
            "oldest_at_risk"
        ),
    )


def operations(
    fact_orders: DataFrame, at_risk_orders: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Aggregate orders and alerts per known warehouse and status. `new_alerts` counts newly at-risk orders."""
    alerts = at_risk_orders.selectExpr(
        "order_id", "first_listed_at = at_risk_logged_at AS is_new"
    )
    is_at_risk = isnotnull("is_new")
    grouped_orders = lookup_join(fact_orders, alerts, "order_id").groupBy(
        "warehouse_id", "order_status_std"
    )
    metrics = grouped_orders.agg(
        count("*").alias("order_count"),
        count("is_new").alias("at_risk_count"),
        count_if("is_new").alias("new_alerts"),
        F.sum(when(is_at_risk, col("order_value"))).alias("at_risk_value"),
        F.min(when(is_at_risk, col("order_placed_at"))).alias("oldest_at_risk"),
    )
    enriched = lookup_join(
        metrics, warehouses.select("warehouse_id", "warehouse_name"), "warehouse_id"
    )
    return enriched.select(*metrics.columns[:2], "warehouse_name", *metrics.columns[2:])


def stock_movement(
    periods: DataFrame, warehouses: DataFrame, end_date: date
) -> DataFrame:
    """Compute daily stock level, low-stock count and units in and out per warehouse.

    Each period emits a positive stock delta on its first day and a negative one the day after its last.
    Running sums of the deltas give daily levels without generating a row per product per day.
    """
    measures = ("units_in", "units_out", "stock", "counted", "low")
    deltas = periods.selectExpr(
        "warehouse_id",
        f"""stack(2,
            first_day, units_received, units_dispatched,
                bigint(stock_on_hand), int(stock_on_hand IS NOT NULL), int(below_reorder),
            last_day + 1, 0, 0,
                -bigint(stock_on_hand), -int(stock_on_hand IS NOT NULL), -int(below_reorder)
        ) AS (day, {", ".join(measures)})""",
    )
    daily_deltas = deltas.groupBy("warehouse_id", "day").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    warehouse_window = Window.partitionBy("warehouse_id").orderBy("day")
    stock_levels = daily_deltas.filter(col("day") <= end_date).withColumns(
        {
            "total_stock": when(
                F.sum("counted").over(warehouse_window) > 0,
                F.sum("stock").over(warehouse_window),
            ),
            "sku_below_reorder": F.sum("low").over(warehouse_window),
            "until": coalesce(
                date_sub(lead("day").over(warehouse_window), 1), lit(end_date)
            ),
        }
    )
    enriched = lookup_join(
        stock_levels,
        warehouses.select("warehouse_id", "warehouse_name"),
        "warehouse_id",
    )
    return enriched.withColumn(
        "stock_date", explode(sequence("day", "until"))
    ).selectExpr(
        "warehouse_id",
        "stock_date",
        "warehouse_name",
        "if(stock_date = day, units_in, 0) AS units_in",
        "if(stock_date = day, units_out, 0) AS units_out",
        "if(stock_date = day, units_in - units_out, 0) AS net_movement",
        "total_stock",
        "sku_below_reorder",
    )


def carrier_zone(shipments: DataFrame) -> DataFrame:
    """Compute on-time rate and mean transit days per carrier and zone, using the delivery scan's zone."""
    return kpis.compute_delivery_metrics(
        shipments, "carrier_id", "carrier_zone", "carrier_name", rate="on_time_rate"
    )


def revenue_at_risk(fulfilment: DataFrame) -> DataFrame:
    """Aggregate the fulfilment KPI by month, by region and as a grand total."""
    grouping_level = (
        when(grouping("month") == 0, "month")
        .when(grouping("region") == 0, "region")
        .otherwise("all")
    )
    totals = fulfilment.groupingSets(
        [["year", "month"], ["region"], []], "year", "month", "region"
    ).agg(
        grouping_level.alias("level"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("fulfilled_orders").alias("fulfilled_orders"),
        F.sum("total_order_value").cast("decimal(31,2)").alias("total_order_value"),
        F.sum("revenue_at_risk").cast("decimal(31,2)").alias("revenue_at_risk"),
    )
    return totals.select(
        "level",
        "year",
        "month",
        "region",
        "total_orders",
        "fulfilled_orders",
        "total_order_value",
        percent("fulfilled_orders", "total_orders").alias("fulfilment_rate"),
        "revenue_at_risk",
    )
