"""Fact table queries (without surrogate keys) and KPI queries in DuckDB SQL."""

from haulhouse.queries.datasets_sql import (
    LAST_LOAD_DATE,
    MEAN_TRANSIT_DAYS,
    to_calendar_date,
    percentage,
    divide_rounded,
)
from haulhouse.queries.dimensions_sql import (
    CARRIERS,
    CURRENT_CUSTOMERS,
    CURRENT_PRODUCTS,
    CUSTOMER_HISTORY,
    CUSTOMER_VERSIONS,
    PRODUCT_HISTORY,
    PRODUCT_VERSIONS,
    WAREHOUSES,
)
from haulhouse.queries.orders_sql import SILVER_ORDERS
from haulhouse.queries.shipments_sql import SHIPMENT_EVENTS_WITH_ZONE, SILVER_SHIPMENTS
from haulhouse.queries.stock_sql import LAST_STOCK, stock_snapshots

ORDER_VALUE = "(quantity::DECIMAL(19, 0) * unit_price)::DECIMAL(21, 2)"

FACT_ORDERS = f"""
SELECT order_id, c.customer_id, p.product_id, w.warehouse_id, strftime(order_placed_at, '%Y%m%d')::INT AS date_key,
       quantity, unit_price, {ORDER_VALUE} AS order_value, order_status_std, sla_breach_flag, load_date
FROM ({SILVER_ORDERS}) o
LEFT JOIN ({CURRENT_CUSTOMERS}) c ON c.customer_id = o.customer_id
LEFT JOIN ({CURRENT_PRODUCTS}) p ON p.product_id = o.product_id
LEFT JOIN warehouse_master w ON w.warehouse_id = o.warehouse_id"""

FACT_SHIPMENTS = f"""
SELECT s.* EXCLUDE (location), customer_id, product_id, strftime(event_timestamp, '%Y%m%d')::INT AS date_key
FROM ({SILVER_SHIPMENTS}) s LEFT JOIN ({FACT_ORDERS}) o ON o.order_id = s.order_id"""

FACT_INVENTORY = f"""
SELECT * EXCLUDE (stock_date, reported_date), 20240630 AS date_key,
       units_received::BIGINT - units_dispatched AS net_movement,
       stock_on_hand::BIGINT - reorder_threshold AS stock_vs_threshold, {LAST_LOAD_DATE} AS load_date
FROM ({LAST_STOCK})"""

_DAILY_STOCK_SNAPSHOTS = stock_snapshots("2020-01-01", "2024-06-30")
_STOCK_MEASURES = "[stock_on_hand, reorder_threshold, units_received, units_dispatched]"

STOCK_HISTORY_AFTER_MISSED_RUNS = f"""
WITH early_extracts AS (FROM warehouse_inventory WHERE ingestion_timestamp <= TIMESTAMP '2024-06-24 06:00:00'),
     earlier AS (WITH warehouse_inventory AS (FROM early_extracts)
                 SELECT product_id, warehouse_id, stock_date, {_STOCK_MEASURES} AS figures
                 FROM ({stock_snapshots("2020-01-01", "2024-06-23")}))
SELECT * EXCLUDE (stock_date, reported_date, figures), strftime(stock_date, '%Y%m%d')::INT AS date_key,
       units_received::BIGINT - units_dispatched AS net_movement,
       stock_on_hand::BIGINT - reorder_threshold AS stock_vs_threshold, stock_date + 1 AS load_date,
       CASE WHEN figures IS NULL THEN 'ADDED' WHEN figures IS DISTINCT FROM {_STOCK_MEASURES} THEN 'RESTATED' ELSE 'KEPT' END
           AS row_state
FROM ({_DAILY_STOCK_SNAPSHOTS}) LEFT JOIN earlier USING (product_id, warehouse_id, stock_date)"""

FACT_ORDERS_POINT_IN_TIME = f"""
SELECT order_id, order_date, c.start_date AS customer_start_date, city, loyalty_tier,
       p.start_date AS product_start_date, category, p.unit_price AS list_price,
       (quantity::DECIMAL(19, 0) * (p.unit_price - o.unit_price))::DECIMAL(22, 2) AS discount_value
FROM (SELECT *, order_placed_at::DATE AS order_date FROM ({SILVER_ORDERS})) o
LEFT JOIN ({CUSTOMER_HISTORY}) c ON c.customer_id = o.customer_id
    AND c.start_date <= order_date AND order_date < coalesce(c.end_date, DATE 'infinity')
LEFT JOIN ({PRODUCT_HISTORY}) p ON p.product_id = o.product_id
    AND p.start_date <= order_date AND order_date < coalesce(p.end_date, DATE 'infinity')"""

DELIVERIES = f"""
SELECT * FROM ({SHIPMENT_EVENTS_WITH_ZONE}) WHERE event_type_std = 'DELIVERED' AND shipment_id IS NOT NULL"""

DELIVERY_COUNTS = f"""count(*) AS total_deliveries, count(*) FILTER (NOT sla_breached) AS on_time_deliveries,
    {MEAN_TRANSIT_DAYS} AS avg_transit_days"""

ON_TIME_RATE = percentage("count(*) FILTER (NOT sla_breached)", "count(*)")

KPI_SLA_COMPLIANCE = f"""
SELECT year({to_calendar_date("event_timestamp")})::INT AS year, month({to_calendar_date("event_timestamp")})::INT AS month,
       carrier_id, carrier_name, region, {DELIVERY_COUNTS}, {ON_TIME_RATE} AS sla_compliance_rate
FROM ({DELIVERIES}) GROUP BY ALL"""

KPI_SLA_DAILY = f"""
SELECT {to_calendar_date("event_timestamp")} AS delivery_date, carrier_id, carrier_name, region, {DELIVERY_COUNTS},
       {ON_TIME_RATE} AS sla_compliance_rate
FROM ({DELIVERIES}) GROUP BY ALL"""

KPI_CARRIER_SCORECARD = f"""
SELECT *, (rank() OVER (ORDER BY avg_on_time_rate DESC))::INT AS performance_rank
FROM (
    SELECT carrier_id, carrier_name, sum(sla_compliance_rate * 100)::BIGINT / (100 * count(*)) AS avg_on_time_rate,
           avg(avg_transit_days) AS avg_transit_days, sum(total_deliveries)::BIGINT AS total_deliveries
    FROM ({KPI_SLA_COMPLIANCE}) GROUP BY ALL
)"""


def stock_health(stock: str, current_products: str) -> str:
    return f"""
    SELECT warehouse_name, region, category, sum(stock_on_hand)::BIGINT AS total_stock,
           sum(reorder_threshold)::BIGINT AS total_threshold, count(*) FILTER (below_reorder) AS sku_below_reorder
    FROM ({stock}) LEFT JOIN warehouse_master USING (warehouse_id) LEFT JOIN ({current_products}) USING (product_id)
    GROUP BY ALL"""


def fulfilment(orders: str) -> str:
    return f"""
    SELECT *, {percentage("fulfilled_orders", "total_orders")} AS fulfilment_rate,
           {divide_rounded("(total_order_value * 100)::HUGEINT * (10000 - fulfilment_rate * 100)::INT", "1000000", 2)}
               ::DECIMAL(31, 2) AS revenue_at_risk
    FROM (
        SELECT year({to_calendar_date("order_placed_at")})::INT AS year,
               month({to_calendar_date("order_placed_at")})::INT AS month, region, count(*) AS total_orders,
               count(*) FILTER (order_status_std = 'DELIVERED') AS fulfilled_orders,
               sum({ORDER_VALUE})::DECIMAL(31, 2) AS total_order_value
        FROM ({orders}) LEFT JOIN warehouse_master USING (warehouse_id) GROUP BY ALL
    )"""


KPI_WAREHOUSE_STOCK = stock_health(LAST_STOCK, CURRENT_PRODUCTS)

KPI_FULFILMENT_RATE = fulfilment(SILVER_ORDERS)

KPI_SLA_LATE_REFRESH = f"""
WITH early_scans AS (SELECT * FROM shipment_tracking WHERE ingestion_timestamp <= TIMESTAMP '2024-06-03 06:00:00')
SELECT later.* EXCLUDE (carrier_name, region), earlier.total_deliveries AS previous_deliveries,
       earlier.on_time_deliveries AS previous_on_time
FROM ({KPI_SLA_COMPLIANCE}) later
LEFT JOIN (WITH shipment_tracking AS (FROM early_scans) FROM ({KPI_SLA_COMPLIANCE})) earlier
    ON earlier.year IS NOT DISTINCT FROM later.year AND earlier.month IS NOT DISTINCT FROM later.month
    AND earlier.carrier_id IS NOT DISTINCT FROM later.carrier_id"""


def table_totals(table_name: str, query: str, control_expr: str | None = None) -> str:
    total = f"coalesce(sum({control_expr}), 0)" if control_expr else "NULL"
    return f"""
    SELECT '{table_name}' AS table_name, count(*) AS row_count, {total}::DECIMAL(31, 2) AS control_total FROM ({query})"""


def star_schema_totals(orders: str, stock: str, customers: str, products: str) -> str:
    """Build SQL for the row counts and control totals of the twelve Gold tables."""
    queries = [
        table_totals("dim_customer", customers),
        table_totals("dim_product", products),
        table_totals("dim_carrier", CARRIERS),
        table_totals("dim_warehouse", WAREHOUSES),
        table_totals(
            "dim_date",
            "FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY)",
        ),
        table_totals("fact_orders", orders, ORDER_VALUE),
        table_totals("fact_shipments", SILVER_SHIPMENTS, "sla_breached::INT"),
        table_totals("fact_inventory", stock, "stock_on_hand"),
        table_totals("kpi_sla_compliance", KPI_SLA_COMPLIANCE, "on_time_deliveries"),
        table_totals(
            "kpi_carrier_scorecard", KPI_CARRIER_SCORECARD, "total_deliveries"
        ),
        table_totals(
            "kpi_warehouse_stock",
            stock_health(stock, f"FROM ({products}) WHERE is_current"),
            "total_stock",
        ),
        table_totals("kpi_fulfilment_rate", fulfilment(orders), "total_order_value"),
    ]
    return " UNION ALL ".join(queries)


GOLD_TOTALS = star_schema_totals(
    SILVER_ORDERS, LAST_STOCK, CUSTOMER_VERSIONS, PRODUCT_VERSIONS
)

PUBLISHED_FACT_ORDERS = f"""
SELECT order_id, date_key, quantity, unit_price, order_value, order_status_std, sla_breach_flag, load_date,
       concat_ws(',', if(length(order_id) > 50, 'order_id', NULL), if(customer_id IS NULL, 'customer_sk', NULL),
                 if(product_id IS NULL, 'product_sk', NULL), if(warehouse_id IS NULL, 'warehouse_sk', NULL),
                 if(date_key IS NULL, 'date_key', NULL), if(quantity IS NULL, 'quantity', NULL),
                 if(unit_price IS NULL, 'unit_price', NULL), if(order_value IS NULL, 'order_value', NULL))
           AS violations,
       violations = '' AS published
FROM (SELECT * REPLACE (try_cast(order_value AS DECIMAL(14, 2)) AS order_value) FROM ({FACT_ORDERS}))"""
