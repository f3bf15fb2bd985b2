"""The stock queries in DuckDB SQL."""

from haulhouse.queries.datasets_sql import LAST_LOAD_DATE, percentage
from haulhouse.queries.orders_sql import SILVER_ORDERS

SILVER_INVENTORY = f"""
WITH reports AS (
    SELECT product_id, warehouse_id, snapshot_date, stock_on_hand, reorder_threshold,
           coalesce(units_received, 0) AS units_received, coalesce(units_dispatched, 0) AS units_dispatched
    FROM warehouse_inventory
    QUALIFY row_number() OVER (
        PARTITION BY product_id, warehouse_id, snapshot_date ORDER BY updated_at DESC, ingestion_timestamp DESC) = 1
)
SELECT *, units_received::BIGINT - units_dispatched AS net_movement,
       if(row_number() OVER pair = 1, stock_on_hand - net_movement, lag(stock_on_hand) OVER pair) AS opening_stock,
       opening_stock + net_movement AS closing_stock, stock_on_hand - closing_stock AS stock_variance,
       {LAST_LOAD_DATE} AS load_date
FROM reports WINDOW pair AS (PARTITION BY product_id, warehouse_id ORDER BY snapshot_date)"""

STOCK_COUNT_ACCURACY = f"""
SELECT *, {percentage("matching_counts", "counts")} AS accuracy_rate
FROM (
    SELECT warehouse_id, date_trunc('month', snapshot_date)::DATE AS month_start, count(*) AS counts,
           count(*) FILTER (stock_variance = 0) AS matching_counts,
           sum(if(stock_variance < 0, -stock_variance, 0))::BIGINT AS units_lost,
           sum(if(stock_variance > 0, stock_variance, 0))::BIGINT AS units_found
    FROM (FROM ({SILVER_INVENTORY})
          QUALIFY snapshot_date > min(snapshot_date) OVER (PARTITION BY product_id, warehouse_id))
    WHERE stock_variance IS NOT NULL GROUP BY ALL
)"""


def stock_snapshots(start_date: str, end_date: str) -> str:
    """Build the query for daily stock per product and warehouse over an inclusive date range."""
    return f"""
    SELECT product_id, warehouse_id, stock_date, snapshot_date AS reported_date, stock_on_hand, reorder_threshold,
           if(snapshot_date = stock_date, units_received, 0) AS units_received,
           if(snapshot_date = stock_date, units_dispatched, 0) AS units_dispatched,
           coalesce(stock_on_hand < reorder_threshold, false) AS below_reorder
    FROM ({SILVER_INVENTORY})
    JOIN (SELECT unnest(generate_series(DATE '{start_date}', DATE '{end_date}', INTERVAL 1 DAY))::DATE AS stock_date)
        ON snapshot_date <= stock_date
    QUALIFY row_number() OVER (PARTITION BY product_id, warehouse_id, stock_date ORDER BY snapshot_date DESC) = 1"""


INVENTORY_SNAPSHOT_HISTORY = stock_snapshots("2023-12-04", "2024-06-30")

LAST_STOCK = stock_snapshots("2024-06-30", "2024-06-30")

LOW_STOCK_SPELLS = f"""
SELECT product_id, warehouse_id, min(stock_date) AS first_day, max(stock_date) AS last_day,
       count(*)::INT AS spell_days, min(stock_on_hand) AS lowest_stock,
       (count(*) FILTER (stock_on_hand <= 0))::INT AS stockout_days, max(stock_date) = DATE '2024-06-30' AS ongoing
FROM (
    SELECT *, stock_date - (row_number() OVER (PARTITION BY product_id, warehouse_id ORDER BY stock_date))::INT AS spell
    FROM ({INVENTORY_SNAPSHOT_HISTORY}) WHERE below_reorder
)
GROUP BY product_id, warehouse_id, spell"""

OPEN_ORDER_STOCK_COVER = f"""
SELECT order_id, product_id, warehouse_id, quantity, sla_breach_flag, (row_number() OVER queue)::INT AS queue_position,
       greatest(coalesce(stock_on_hand, 0), 0) AS available_stock,
       least(quantity, greatest(0, available_stock - (sum(quantity) OVER queue - quantity)))::INT AS covered_units,
       quantity - covered_units AS short_units
FROM ({SILVER_ORDERS}) LEFT JOIN ({LAST_STOCK}) USING (product_id, warehouse_id)
WHERE order_status_std = 'PENDING' AND quantity > 0
WINDOW queue AS (PARTITION BY product_id, warehouse_id ORDER BY order_placed_at NULLS LAST, order_id)"""

STOCK_DAYS_OF_COVER = f"""
WITH dispatches AS (
    SELECT product_id, warehouse_id,
           coalesce(sum(units_dispatched) FILTER (snapshot_date >= DATE '2024-06-03'), 0)::BIGINT AS dispatched_28d,
           max(snapshot_date) FILTER (units_dispatched > 0) AS last_dispatch_date
    FROM ({SILVER_INVENTORY}) WHERE snapshot_date <= DATE '2024-06-30' GROUP BY ALL
)
SELECT product_id, warehouse_id, stock_on_hand, dispatched_28d,
       if(dispatched_28d > 0 AND stock_on_hand IS NOT NULL,
          greatest(stock_on_hand, 0)::BIGINT * 28 / nullif(dispatched_28d, 0), NULL) AS days_of_cover,
       last_dispatch_date
FROM ({LAST_STOCK}) JOIN dispatches USING (product_id, warehouse_id)"""
