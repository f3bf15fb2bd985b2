"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    to_date,
    trunc,
    when,
    xxhash64,
)

from haulhouse.plans.shipments import filter_completed


def estimate_transit_percentiles(
    milestones: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate transit time percentiles per carrier and overall, with relative rank error at most `1 / accuracy`."""
    percentiles = (
        filter_completed(milestones)
        .rollup("carrier_id")
        .agg(
            when(grouping("carrier_id") == 0, "carrier")
            .otherwise("all")
            .alias("level"),
            count("*").alias("shipments"),
            percentile_approx("transit_days", [0.5, 0.9, 0.99], accuracy).alias("days"),
        )
    )
    return percentiles.selectExpr(
        "level",
        "carrier_id",
        "shipments",
        "days[0] AS p50_days",
        "days[1] AS p90_days",
        "days[2] AS p99_days",
    )


def active_customers(orders: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimate the number of distinct customers with orders per warehouse and month, with subtotals.

    Subtotals merge the per-group HyperLogLog sketches, so orders are read only once. The default
    sketch size has a standard error of 0.8 percent.
    """
    monthly_sketches = orders.groupBy(
        "warehouse_id", trunc(to_date("order_placed_at"), "month").alias("month_start")
    ).agg(
        count("*").alias("order_count"),
        # Hash the ID first because the sketch ignores empty strings.
        hll_sketch_agg(xxhash64("customer_id"), log2_registers).alias("customers"),
    )
    return (
        monthly_sketches.filter("month_start IS NOT NULL")
        .cube("warehouse_id", "month_start")
        .agg(
            F.sum("order_count").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("active_customers"),
        )
    )


def find_frequent_products(orders: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the most frequently ordered products in each warehouse using an approximate top-k sketch.

    The result includes every product with at least `min_share` of the orders, and none with less than half of that.
    """
    top_k = int(2 / min_share)
    # Five counters per candidate keep the estimation error below a quarter of `min_share`.
    top_products = call_function(
        "approx_top_k", "product_id", lit(top_k), lit(5 * top_k)
    )
    warehouse_stats = orders.groupBy("warehouse_id").agg(
        count("*").alias("warehouse_orders"), top_products.alias("top")
    )
    estimates = warehouse_stats.select(
        "*", inline("top").alias("product_id", "order_estimate")
    )
    return estimates.filter(
        col("order_estimate") >= col("warehouse_orders") * (0.75 * min_share)
    ).select("warehouse_id", "product_id", "warehouse_orders", "order_estimate")
