"""Standard analyst reports, sorted for display. Fact inputs must cover a single load date."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, trunc, try_divide, when

from haulhouse.functions.numbers import percent, rounded_ratio
from haulhouse.functions.times import date_from_key, day_name, in_calendar
from haulhouse.operators.joins import lookup_join, union_all
from haulhouse.operators.versions import current_versions
from haulhouse.plans import kpis

# Minimum on-time percentage for each status; anything lower is RED.
GREEN_THRESHOLD = 95
AMBER_THRESHOLD = 85


def orders_at_risk(
    fact_orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Return SLA-flagged orders with a known customer, product, warehouse and date, highest value first."""
    flagged_orders = fact_orders.filter(
        col("sla_breach_flag") & in_calendar()
    ).withColumn("order_date", date_from_key())
    current_customers = current_versions(
        customers, "customer_id", "customer_name", "city"
    )
    with_customer = lookup_join(
        flagged_orders, current_customers, "customer_id", "inner"
    )
    return (
        _with_product_and_warehouse(with_customer, products, warehouses).select(
            "order_id",
            "customer_name",
            "city",
            "product_name",
            "warehouse_name",
            "region",
            "order_date",
            "order_value",
            "order_status_std",
        )
        # Also sort by id so that orders of equal value are spread across tasks, avoiding skew.
        .orderBy(desc("order_value"), "order_id")
    )


def carrier_comparison(scorecard: DataFrame) -> DataFrame:
    """Add a GREEN, AMBER or RED status to the scorecard, based on the on-time rate as rounded for display."""
    rate = col("avg_on_time_rate").cast("decimal(5,2)")
    status = (
        when(rate >= GREEN_THRESHOLD, "GREEN")
        .when(rate >= AMBER_THRESHOLD, "AMBER")
        .otherwise("RED")
    )
    with_status = scorecard.withColumns(
        {"avg_on_time_rate": rate, "performance_status": status}
    )
    return with_status.orderBy("performance_rank", "carrier_id")


def stock_below_reorder(
    stock: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Return stock below its reorder threshold for known products and warehouses, largest shortfall first."""
    return (
        _with_product_and_warehouse(stock.filter("below_reorder"), products, warehouses)
        .selectExpr(
            "warehouse_id",
            "product_id",
            "warehouse_name",
            "region",
            "product_name",
            "category",
            "stock_on_hand",
            "reorder_threshold",
            "bigint(stock_on_hand) - reorder_threshold AS stock_vs_threshold",
            "units_received",
            "units_dispatched",
        )
        .orderBy("stock_vs_threshold", "warehouse_id", "product_id")
    )


def monthly_fulfilment(fulfilment: DataFrame) -> DataFrame:
    """Return fulfilment by region, latest month first."""
    return fulfilment.drop("total_order_value").orderBy(
        desc("year"), desc("month"), "region"
    )


def transit_analysis(shipments: DataFrame) -> DataFrame:
    """Summarise transit time and SLA compliance per carrier name and region, lowest on-time rate first."""
    delivery_metrics = kpis.compute_delivery_metrics(
        shipments, "carrier_name", "region", rate="on_time_pct"
    )
    return delivery_metrics.selectExpr(
        "carrier_name",
        "region",
        "total_deliveries AS total_shipments",
        "avg_transit_days",
        "on_time_deliveries AS on_time",
        "total_deliveries - on_time_deliveries AS breached",
        "on_time_pct",
    ).orderBy("on_time_pct", "carrier_name", "region")


def daily_volume(
    fact_orders: DataFrame, today: date, lookback_days: int = 30
) -> DataFrame:
    """Return daily order count, value and units from `lookback_days` before `today` onwards, latest first."""
    recent_orders = fact_orders.filter(
        in_calendar(since=today - timedelta(days=lookback_days))
    )
    per_day = recent_orders.groupBy(date_from_key().alias("full_date")).agg(
        count("*").alias("order_count"),
        F.sum("order_value").alias("total_order_value"),
        F.sum("quantity").alias("total_units"),
    )
    return per_day.select(
        "full_date",
        day_name("full_date").alias("day_of_week"),
        "order_count",
        "total_order_value",
        "total_units",
    ).orderBy(desc("full_date"))


def weekly_throughput(
    fact_orders: DataFrame, shipments: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Count orders and delivery scans per ISO week, with the weekend percentage of each, latest week first.

    Rows with an unparseable timestamp, or a date outside the calendar dimension, are grouped under a null week.
    """
    daily_orders = fact_orders.groupBy("date_key").agg(count("*").alias("orders"))
    daily_deliveries = (
        kpis.filter_deliveries(shipments)
        .groupBy("date_key")
        .agg(count("*").alias("deliveries"))
    )
    daily_counts = (
        union_all([daily_orders, daily_deliveries])
        .fillna(0, ["orders", "deliveries"])
        .join(calendar, "date_key", "left")
    )
    weekly_counts = daily_counts.groupBy(
        trunc("full_date", "week").alias("week_start"), "week"
    ).agg(
        F.sum("orders").alias("orders"),
        F.sum(F.expr("orders * int(is_weekend)")).alias("weekend_orders"),
        F.sum("deliveries").alias("deliveries"),
        F.sum(F.expr("deliveries * int(is_weekend)")).alias("weekend_deliveries"),
    )
    weekend_percentages = {
        f"weekend_{name}_pct": percent(f"weekend_{name}", name)
        for name in ("orders", "deliveries")
    }
    return weekly_counts.withColumns(weekend_percentages).orderBy(desc("week_start"))


def inventory_turnover(periods: DataFrame, products: DataFrame) -> DataFrame:
    """Compute turnover (units dispatched / mean daily stock) per current category, highest first.

    Each row of `periods` is weighted by the `days` its stock was held, which is 1 for daily snapshots.
    """
    measures = {
        "total_dispatched": "units_dispatched",
        "stock_days": "bigint(stock_on_hand) * days",
        "counted_days": "if(stock_on_hand IS NULL, 0, days)",
    }
    per_product = periods.groupBy("product_id").agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in measures.items())
    )
    with_category = per_product.join(
        current_versions(products, "product_id", "category"), "product_id"
    )
    per_category = with_category.groupBy("category").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    ratio = rounded_ratio(
        F.expr("CAST(total_dispatched AS decimal(19)) * counted_days"),
        col("stock_days"),
        4,
    )
    return per_category.select(
        "category",
        "total_dispatched",
        try_divide("stock_days", "counted_days").alias("avg_stock"),
        ratio.cast("double").alias("turnover_ratio"),
    ).orderBy(desc("turnover_ratio"), "category")


def _with_product_and_warehouse(
    df: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    with_product = lookup_join(
        df,
        current_versions(products, "product_id", "product_name", "category"),
        "product_id",
        "inner",
    )
    return lookup_join(
        with_product,
        warehouses.select("warehouse_id", "warehouse_name", "region"),
        "warehouse_id",
        "inner",
    )
