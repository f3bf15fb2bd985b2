"""Pre-aggregated KPI tables, each built from the facts of a single load date.

`region` is the carrier's region in delivery metrics and the warehouse's region in stock and order metrics.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    month,
    rank,
    year,
)

from haulhouse.functions.numbers import to_hundredths, percent
from haulhouse.functions.times import date_from_key
from haulhouse.operators.joins import lookup_join
from haulhouse.operators.versions import current_versions

CARRIER_COLUMNS = ["carrier_id", "carrier_name", "region"]

# Additive delivery measures, which can be safely summed and subtracted.
DELIVERY_TOTAL_COLUMNS = [
    "total_deliveries",
    "on_time_deliveries",
    "timed_deliveries",
    "transit_hundredths",
]


def year_and_month() -> list[Column]:
    """Return year and month columns derived from `date_key`, which are null outside the calendar range."""
    fact_date = date_from_key()
    return [year(fact_date).alias("year"), month(fact_date).alias("month")]


def filter_deliveries(shipments: DataFrame) -> DataFrame:
    """Filter to delivery scans with a shipment ID. Duplicate scans and redeliveries are retained."""
    return shipments.filter("event_type_std = 'DELIVERED' AND shipment_id IS NOT NULL")


def aggregate_deliveries(shipments: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate delivery totals by `keys`. Deliveries with an unknown transit time count as on time."""
    grouped = filter_deliveries(shipments).groupBy(*keys)
    return grouped.agg(
        count("*").alias("total_deliveries"),
        count_if(~col("sla_breached")).alias("on_time_deliveries"),
        count("transit_days").alias("timed_deliveries"),
        F.sum(to_hundredths("transit_days")).alias("transit_hundredths"),
    )


def with_delivery_rates(
    totals: DataFrame, rate: str = "sla_compliance_rate"
) -> DataFrame:
    """Add the mean transit time and on-time percentage to delivery totals. `rate` names the percentage column."""
    return totals.withColumns(
        {
            "avg_transit_days": expr(
                "try_divide(transit_hundredths, 100 * timed_deliveries)"
            ),
            rate: percent("on_time_deliveries", "total_deliveries"),
        }
    )


def compute_delivery_metrics(
    shipments: DataFrame, *keys: Column | str, rate: str = "sla_compliance_rate"
) -> DataFrame:
    """Compute total and on-time deliveries, mean transit time and on-time percentage by `keys`."""
    return with_delivery_rates(aggregate_deliveries(shipments, *keys), rate).drop(
        "timed_deliveries", "transit_hundredths"
    )


def compute_sla_compliance(fact_shipments: DataFrame) -> DataFrame:
    """Compute SLA compliance and mean transit days per scan month and carrier."""
    return compute_delivery_metrics(fact_shipments, *year_and_month(), *CARRIER_COLUMNS)


def sla_daily(fact_shipments: DataFrame) -> DataFrame:
    """Compute SLA compliance and mean transit days per scan date and carrier."""
    return compute_delivery_metrics(
        fact_shipments, date_from_key().alias("delivery_date"), *CARRIER_COLUMNS
    )


def build_carrier_scorecard(
    monthly_metrics: DataFrame, faster_wins_ties: bool = False
) -> DataFrame:
    """Rank carriers by the unweighted mean of their monthly SLA compliance rates, so all months count equally."""
    # Sum as integers and divide once, so carriers with the same exact mean get the same double and rank.
    mean_rate = F.sum(to_hundredths("sla_compliance_rate")) / (count("*") * 100)
    carrier_metrics = monthly_metrics.groupBy("carrier_id", "carrier_name").agg(
        mean_rate.alias("avg_on_time_rate"),
        avg(col("avg_transit_days").cast("decimal(28,18)"))
        .cast("double")
        .alias("avg_transit_days"),
        F.sum("total_deliveries").alias("total_deliveries"),
    )
    order_by = [
        desc("avg_on_time_rate"),
        *([asc_nulls_last("avg_transit_days")] if faster_wins_ties else []),
    ]
    # An unpartitioned window is safe here because there is only one row per carrier.
    return carrier_metrics.withColumn(
        "performance_rank", rank().over(Window.orderBy(*order_by))
    )


def compute_warehouse_stock(
    stock: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Aggregate stock levels and reorder thresholds by warehouse name, region and product category."""
    with_category = lookup_join(
        stock, current_versions(products, "product_id", "category"), "product_id"
    )
    with_warehouse = lookup_join(
        with_category,
        warehouses.select("warehouse_id", "warehouse_name", "region"),
        "warehouse_id",
    )
    return with_warehouse.groupBy("warehouse_name", "region", "category").agg(
        F.sum("stock_on_hand").alias("total_stock"),
        F.sum("reorder_threshold").alias("total_threshold"),
        count_if("below_reorder").alias("sku_below_reorder"),
    )


def compute_fulfilment_rate(fact_orders: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Compute the percentage of orders delivered and the revenue at risk from the rest, per month and region."""
    with_region = lookup_join(
        fact_orders, warehouses.select("warehouse_id", "region"), "warehouse_id"
    )
    totals = with_region.groupBy(*year_and_month(), "region").agg(
        count("*").alias("total_orders"),
        count_if(col("order_status_std") == "DELIVERED").alias("fulfilled_orders"),
        F.sum("order_value").alias("total_order_value"),
    )
    unfulfilled_share = expr("CAST(1 - fulfilment_rate / 100 AS decimal(5, 4))")
    return totals.withColumn(
        "fulfilment_rate", percent("fulfilled_orders", "total_orders")
    ).withColumn(
        "revenue_at_risk",
        (col("total_order_value") * unfulfilled_share).cast("decimal(31,2)"),
    )
