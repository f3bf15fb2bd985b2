"""Order, shipment and inventory fact tables. Lookups never drop or duplicate rows; unmatched IDs get a null key."""

from collections.abc import Collection, Mapping
from datetime import date
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    to_date,
    when,
)

from haulhouse.functions.times import date_key
from haulhouse.operators.joins import lookup_join, union_all
from haulhouse.operators.versions import current_versions, join_version_as_of
from haulhouse.plans.inventory import MOVEMENT_COLUMNS, INVENTORY_KEYS
from haulhouse.plans.orders import order_value

# Maps each join key column that needs salting to a predicate matching its hot keys.
HotKeys = Mapping[str, Column | None]
_NO_HOT_KEYS: HotKeys = MappingProxyType({})

# Fact attributes other than keys and measures. `source_warehouse_id` retains the source ID even when unmatched.
ORDER_DETAIL_COLUMNS = ("order_placed_at", "source_warehouse_id", "promo_code")
SHIPMENT_DETAIL_COLUMNS = ("carrier_zone", "origin", "destination")

STOCK_SURROGATE_KEYS = ("product_sk", "warehouse_sk")

# The grain of the stock fact, and the base measures from which its other measures are derived.
STOCK_GRAIN = (*INVENTORY_KEYS, "date_key")
STOCK_MEASURE_COLUMNS = ("stock_on_hand", "reorder_threshold", *MOVEMENT_COLUMNS)

_CUSTOMER_PRODUCT_KEYS = ("customer_sk", "product_sk", "customer_id", "product_id")


def with_order_measures(orders: DataFrame) -> DataFrame:
    """Add `date_key` and `order_value`, which is sufficient for metrics that need no surrogate keys."""
    return orders.withColumns(
        {"date_key": date_key("order_placed_at"), "order_value": order_value()}
    )


def with_shipment_date_key(events: DataFrame) -> DataFrame:
    """Add a `date_key` derived from each shipment event's timestamp."""
    return events.withColumn("date_key", date_key("event_timestamp"))


def with_customer_product_keys(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    hot: HotKeys = _NO_HOT_KEYS,
) -> DataFrame:
    """Add the surrogate keys of each order's current customer and product versions."""
    with_customer = _with_surrogate_key(
        orders, current_versions(customers), "customer", hot
    )
    return _with_surrogate_key(
        with_customer, current_versions(products), "product", hot
    )


def fact_orders(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    hot: HotKeys = _NO_HOT_KEYS,
) -> DataFrame:
    """Build one fact row per order with its keys, value, status, SLA flag and any `ORDER_DETAIL_COLUMNS` present."""
    with_measures = with_order_measures(orders).withColumn(
        "source_warehouse_id", col("warehouse_id")
    )
    with_keys = _with_surrogate_key(
        with_customer_product_keys(with_measures, customers, products, hot),
        warehouses,
        "warehouse",
        hot,
    )
    return with_keys.select(
        "order_id",
        "customer_sk",
        "product_sk",
        "warehouse_sk",
        "customer_id",
        "product_id",
        "warehouse_id",
        "date_key",
        "quantity",
        "unit_price",
        "order_value",
        "order_status_std",
        "sla_breach_flag",
        "load_date",
        *(name for name in ORDER_DETAIL_COLUMNS if name in with_measures.columns),
    )


def with_order_keys(
    events: DataFrame, orders_with_keys: DataFrame, hot: HotKeys = _NO_HOT_KEYS
) -> DataFrame:
    """Look up each shipment event's customer and product keys from its order."""
    order_keys = orders_with_keys.select("order_id", *_CUSTOMER_PRODUCT_KEYS)
    return lookup_join(
        events.drop(*_CUSTOMER_PRODUCT_KEYS),
        order_keys,
        "order_id",
        hot=hot.get("order_id"),
    )


def fact_shipments(
    events: DataFrame, orders_with_keys: DataFrame, hot: HotKeys = _NO_HOT_KEYS
) -> DataFrame:
    """Build one fact row per scan with its carrier, customer, product and date keys and `SHIPMENT_DETAIL_COLUMNS`."""
    return with_shipment_date_key(
        with_order_keys(events, orders_with_keys, hot)
    ).select(
        "shipment_id",
        "order_id",
        "carrier_id",
        "carrier_name",
        "carrier_type",
        "region",
        *_CUSTOMER_PRODUCT_KEYS,
        "date_key",
        "event_type_std",
        "event_timestamp",
        "pickup_ts",
        "delivery_ts",
        "transit_days",
        "sla_breached",
        "load_date",
        *SHIPMENT_DETAIL_COLUMNS,
    )


def fact_inventory(
    stock: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Build the stock fact from full snapshots, with `load_date` set to the day after the stock date.

    Unmatched rows retain their source IDs because those are part of the grain.
    """
    return to_stock_fact(with_stock_keys(stock, products, warehouses))


def with_stock_keys(
    stock: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Add the surrogate keys of the current product version and the warehouse to stock snapshots or periods."""
    with_product = lookup_join(
        stock, current_versions(products, "product_id", "product_sk"), "product_id"
    )
    return lookup_join(
        with_product, warehouses.select("warehouse_id", "warehouse_sk"), "warehouse_id"
    )


def to_stock_fact(stock_with_keys: DataFrame) -> DataFrame:
    """Project snapshots that already have `STOCK_SURROGATE_KEYS` onto the stock fact schema."""
    return stock_with_keys.select(
        *INVENTORY_KEYS,
        *STOCK_SURROGATE_KEYS,
        date_key("stock_date").alias("date_key"),
        "stock_on_hand",
        "reorder_threshold",
        "units_received",
        "units_dispatched",
        expr("bigint(units_received) - units_dispatched AS net_movement"),
        expr("bigint(stock_on_hand) - reorder_threshold AS stock_vs_threshold"),
        "below_reorder",
        date_add("stock_date", 1).alias("load_date"),
    )


def with_stock_row_state(
    fact: DataFrame, earlier_fact: DataFrame, untouched: Collection[date] = ()
) -> DataFrame:
    """Add `row_state` (ADDED, RESTATED or KEPT) by comparing the stock fact with an earlier version.

    `untouched` lists the load dates not written since that version. Their rows pass through without a shuffle.
    """
    is_untouched = col("load_date").isin(list(untouched))
    measures = struct(*STOCK_MEASURE_COLUMNS)
    earlier_measures = earlier_fact.filter(~is_untouched).select(
        *STOCK_GRAIN, measures.alias("earlier")
    )
    joined = fact.filter(~is_untouched).join(
        earlier_measures, list(STOCK_GRAIN), "left"
    )
    row_state = (
        when(isnull("earlier"), "ADDED")
        .when(col("earlier") == measures, "KEPT")
        .otherwise("RESTATED")
    )
    untouched_rows = fact.filter(is_untouched).withColumn("row_state", lit("KEPT"))
    return union_all(
        [joined.select(*fact.columns, row_state.alias("row_state")), untouched_rows]
    )


def build_point_in_time_orders(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join each order to the customer and product versions as of its order date, and compute its discount."""
    with_order_date = orders.withColumn("order_date", to_date("order_placed_at"))
    with_customer = join_version_as_of(
        with_order_date, customers, "customer_id", "order_date", "customer"
    )
    return join_version_as_of(
        with_customer, products, "product_id", "order_date", "product"
    ).selectExpr(
        "order_id",
        "order_date",
        "customer.start_date AS customer_start_date",
        "customer.city",
        "customer.loyalty_tier",
        "product.start_date AS product_start_date",
        "product.category",
        "product.unit_price AS list_price",
        "quantity * (product.unit_price - unit_price) AS discount_value",
    )


def _with_surrogate_key(
    rows: DataFrame, dimension: DataFrame, entity: str, hot: HotKeys
) -> DataFrame:
    """Look up the entity's surrogate key, setting the natural key to null as well when there is no match."""
    natural_key = f"{entity}_id"
    surrogate_key = f"{entity}_sk"
    joined = lookup_join(
        rows.drop(surrogate_key),
        dimension.select(natural_key, surrogate_key),
        natural_key,
        hot=hot.get(natural_key),
    )
    return joined.withColumn(
        natural_key, when(isnotnull(surrogate_key), col(natural_key))
    )
