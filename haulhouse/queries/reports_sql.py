"""Report and dashboard queries in DuckDB SQL. Results are unordered."""

from haulhouse.queries.datasets_sql import (
    MEAN_TRANSIT_DAYS,
    to_calendar_date,
    percentage,
    divide_rounded,
)
from haulhouse.queries.dimensions_sql import CURRENT_CUSTOMERS, CURRENT_PRODUCTS
from haulhouse.queries.gold_sql import (
    DELIVERIES,
    DELIVERY_COUNTS,
    FACT_INVENTORY,
    KPI_CARRIER_SCORECARD,
    KPI_FULFILMENT_RATE,
    KPI_SLA_COMPLIANCE,
    ON_TIME_RATE,
    ORDER_VALUE,
)
from haulhouse.queries.orders_sql import SILVER_ORDERS
from haulhouse.queries.stock_sql import INVENTORY_SNAPSHOT_HISTORY

NAMED_ORDERS_AT_RISK = f"""
SELECT order_id, customer_name, buyers.city, product_name, warehouse_name, region,
       {to_calendar_date("order_placed_at")} AS order_date, {ORDER_VALUE} AS order_value, order_status_std
FROM ({SILVER_ORDERS}) JOIN ({CURRENT_CUSTOMERS}) buyers USING (customer_id)
JOIN ({CURRENT_PRODUCTS}) USING (product_id) JOIN warehouse_master USING (warehouse_id)
WHERE sla_breach_flag AND order_date IS NOT NULL"""

CARRIER_COMPARISON = f"""
WITH shown AS (
    SELECT carrier_id, {divide_rounded("sum(sla_compliance_rate * 100)", "100 * count(*)", 2)}::DECIMAL(5, 2) AS rate
    FROM ({KPI_SLA_COMPLIANCE}) GROUP BY carrier_id
)
SELECT card.* REPLACE (rate AS avg_on_time_rate),
       if(rate >= 95, 'GREEN', if(rate >= 85, 'AMBER', 'RED')) AS performance_status
FROM ({KPI_CARRIER_SCORECARD}) card JOIN shown ON card.carrier_id IS NOT DISTINCT FROM shown.carrier_id"""

STOCK_BELOW_REORDER = f"""
SELECT warehouse_id, product_id, warehouse_name, region, product_name, category, stock_on_hand, reorder_threshold,
       stock_vs_threshold, units_received, units_dispatched
FROM ({FACT_INVENTORY}) JOIN ({CURRENT_PRODUCTS}) USING (product_id) JOIN warehouse_master USING (warehouse_id)
WHERE below_reorder"""

MONTHLY_FULFILMENT = (
    f"SELECT * EXCLUDE (total_order_value) FROM ({KPI_FULFILMENT_RATE})"
)

TRANSIT_ANALYSIS = f"""
SELECT carrier_name, region, count(*) AS total_shipments, {MEAN_TRANSIT_DAYS} AS avg_transit_days,
       count(*) FILTER (NOT sla_breached) AS on_time, count(*) FILTER (sla_breached) AS breached,
       {ON_TIME_RATE} AS on_time_pct
FROM ({DELIVERIES}) GROUP BY ALL"""

DAILY_VOLUME = f"""
SELECT order_placed_at::DATE AS full_date, dayname(order_placed_at) AS day_of_week, count(*) AS order_count,
       sum({ORDER_VALUE})::DECIMAL(31, 2) AS total_order_value, sum(quantity)::BIGINT AS total_units
FROM ({SILVER_ORDERS}) WHERE order_placed_at::DATE BETWEEN DATE '2024-06-01' AND DATE '2030-12-31' GROUP BY ALL"""

WEEKLY_THROUGHPUT = f"""
SELECT *, {percentage("weekend_orders", "orders")} AS weekend_orders_pct,
       {percentage("weekend_deliveries", "deliveries")} AS weekend_deliveries_pct
FROM (
    SELECT date_trunc('week', day)::DATE AS week_start, week(day)::INT AS week,
           sum(placed)::BIGINT AS orders, sum(placed * (isodow(day) // 6))::BIGINT AS weekend_orders,
           sum(1 - placed)::BIGINT AS deliveries, sum((1 - placed) * (isodow(day) // 6))::BIGINT AS weekend_deliveries
    FROM (SELECT {to_calendar_date("order_placed_at")} AS day, 1 AS placed FROM ({SILVER_ORDERS})
          UNION ALL SELECT {to_calendar_date("event_timestamp")}, 0 FROM ({DELIVERIES}))
    GROUP BY ALL
)"""

INVENTORY_TURNOVER = f"""
SELECT category, sum(units_dispatched)::BIGINT AS total_dispatched,
       sum(stock_on_hand) / nullif(count(stock_on_hand), 0) AS avg_stock,
       {divide_rounded("sum(units_dispatched) * count(stock_on_hand)", "sum(stock_on_hand)", 4)}::DOUBLE AS turnover_ratio
FROM ({INVENTORY_SNAPSHOT_HISTORY}) JOIN ({CURRENT_PRODUCTS}) USING (product_id) GROUP BY category"""

ORDER_STATUS = f"""
SELECT warehouse_id, order_status_std, count(*) AS order_count, count(*) FILTER (sla_breach_flag) AS at_risk_count,
       sum({ORDER_VALUE})::DECIMAL(31, 2) AS total_order_value,
       min(order_placed_at) FILTER (sla_breach_flag) AS oldest_at_risk
FROM ({SILVER_ORDERS}) GROUP BY ALL"""

STOCK_MOVEMENT = f"""
SELECT warehouse_id, stock_date, warehouse_name, sum(units_received)::BIGINT AS units_in,
       sum(units_dispatched)::BIGINT AS units_out, units_in - units_out AS net_movement,
       sum(stock_on_hand)::BIGINT AS total_stock, count(*) FILTER (below_reorder) AS sku_below_reorder
FROM ({INVENTORY_SNAPSHOT_HISTORY}) LEFT JOIN warehouse_master USING (warehouse_id)
GROUP BY warehouse_id, stock_date, warehouse_name"""

CARRIER_ZONE = f"""
SELECT carrier_id, carrier_zone, carrier_name, {DELIVERY_COUNTS}, {ON_TIME_RATE} AS on_time_rate
FROM ({DELIVERIES}) GROUP BY ALL"""

REVENUE_AT_RISK = f"""
WITH kpi AS ({KPI_FULFILMENT_RATE}), levels AS (
    SELECT 'month' AS level, * REPLACE (NULL::VARCHAR AS region) FROM kpi
    UNION ALL SELECT 'region', * REPLACE (NULL AS year, NULL AS month) FROM kpi
    UNION ALL SELECT 'all', * REPLACE (NULL AS year, NULL AS month, NULL AS region) FROM kpi
)
SELECT level, year, month, region, sum(total_orders)::BIGINT AS total_orders,
       sum(fulfilled_orders)::BIGINT AS fulfilled_orders, sum(total_order_value)::DECIMAL(31, 2) AS total_order_value,
       {percentage("sum(fulfilled_orders)", "sum(total_orders)")} AS fulfilment_rate,
       sum(revenue_at_risk)::DECIMAL(31, 2) AS revenue_at_risk
FROM levels GROUP BY level, year, month, region"""
