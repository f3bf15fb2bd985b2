"""Order queries in DuckDB SQL."""

from haulhouse.queries.datasets_sql import (
    LAST_RUN_TIMESTAMP,
    seconds_between,
    parse_utc_timestamp,
)
from haulhouse.queries.shipments_sql import SHIPMENT_MILESTONES

IS_VALID = """(order_id IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
    AND order_placed_at IS NOT NULL AND order_status IS NOT NULL AND warehouse_id IS NOT NULL)"""

IS_OPEN = "order_status_std IN ('PENDING', 'SHIPPED', 'IN_TRANSIT')"

STANDARD_STATUS = """
CASE WHEN upper(order_status) IN ('PENDING', 'PND', 'P') THEN 'PENDING'
     WHEN upper(order_status) IN ('SHIPPED', 'SHP', 'S', 'DISPATCHED') THEN 'SHIPPED'
     WHEN upper(order_status) IN ('IN_TRANSIT', 'INTRANSIT', 'IT', 'IN TRANSIT') THEN 'IN_TRANSIT'
     WHEN upper(order_status) IN ('DELIVERED', 'DEL', 'D') THEN 'DELIVERED'
     WHEN upper(order_status) IN ('CANCELLED', 'CANCELED', 'CAN') THEN 'CANCELLED'
     ELSE 'UNKNOWN' END"""

_DEDUP_ORDER = """event_timestamp DESC, order_updated_at DESC, customer_id DESC, product_id DESC,
    warehouse_id DESC, order_placed_at DESC, expected_delivery DESC, order_status DESC, quantity DESC,
    unit_price DESC, promo_code DESC, customer_segment DESC, ingestion_timestamp DESC"""


def order_snapshot(events_table: str, as_of: str) -> str:
    """Build SQL for the order snapshot of `events_table`, evaluating the SLA at the `as_of` timestamp."""
    return f"""
    WITH latest AS (
        SELECT * FROM {events_table} WHERE {IS_VALID}
        QUALIFY row_number() OVER (PARTITION BY order_id, {as_of} ORDER BY {_DEDUP_ORDER}) = 1
    ), clean AS (
        SELECT * REPLACE ({parse_utc_timestamp("order_placed_at")} AS order_placed_at,
                          {parse_utc_timestamp("expected_delivery")} AS expected_delivery),
               {STANDARD_STATUS} AS order_status_std
        FROM latest
    )
    SELECT *, coalesce({IS_OPEN} AND {seconds_between("order_placed_at", as_of)} > 48 * 3600, false) AS sla_breach_flag,
           ({as_of})::DATE AS load_date
    FROM clean"""


def daily_snapshots(start_date: str, end_date: str) -> str:
    """Build SQL for one order snapshot per morning, using only the events ingested by that time."""
    ingested_events = f"""(
        SELECT * FROM order_events
        JOIN generate_series(TIMESTAMP '{start_date} 06:00:00', TIMESTAMP '{end_date} 06:00:00', INTERVAL 1 DAY)
            AS mornings(clock) ON ingestion_timestamp <= clock)"""
    return order_snapshot(ingested_events, "clock")


SILVER_ORDERS = order_snapshot("order_events", LAST_RUN_TIMESTAMP)

ORDERS_QUARANTINE = f"""
SELECT *,
       concat_ws(',', if(order_id IS NULL, 'order_id', NULL), if(customer_id IS NULL, 'customer_id', NULL),
                 if(product_id IS NULL, 'product_id', NULL), if(order_placed_at IS NULL, 'order_placed_at', NULL),
                 if(order_status IS NULL, 'order_status', NULL), if(warehouse_id IS NULL, 'warehouse_id', NULL))
           AS missing_fields,
       'missing_mandatory_field' AS quarantine_reason, {LAST_RUN_TIMESTAMP} AS quarantine_ts
FROM order_events WHERE NOT {IS_VALID}"""

ORDERS_AT_RISK = f"""
SELECT order_id, customer_id, product_id, warehouse_id, order_placed_at, expected_delivery, order_status_std,
       quantity, unit_price, {seconds_between("order_placed_at", LAST_RUN_TIMESTAMP)} / 3600 AS hours_since_order,
       sla_breach_flag, {LAST_RUN_TIMESTAMP} AS at_risk_logged_at, load_date
FROM ({SILVER_ORDERS}) WHERE sla_breach_flag"""

ORDERS_NEARING_SLA = f"""
SELECT order_id, customer_id, product_id, warehouse_id, order_status_std,
       (quantity::DECIMAL(19, 0) * unit_price)::DECIMAL(21, 2) AS order_value,
       order_placed_at + INTERVAL 48 HOUR AS sla_deadline, {seconds_between(LAST_RUN_TIMESTAMP, "sla_deadline")} / 3600 AS hours_left
FROM ({SILVER_ORDERS})
WHERE {IS_OPEN} AND sla_deadline >= {LAST_RUN_TIMESTAMP} AND sla_deadline < {LAST_RUN_TIMESTAMP} + INTERVAL 1 DAY"""

ORDER_SNAPSHOT_CHANGES = f"""
SELECT * FROM (
    SELECT order_id, if(earlier.load_date IS NULL, 'NEW', 'CHANGED') AS change_type,
           earlier.order_status_std AS old_status, later.order_status_std AS new_status,
           (earlier.quantity::DECIMAL(19, 0) * earlier.unit_price)::DECIMAL(21, 2) AS old_value,
           (later.quantity::DECIMAL(19, 0) * later.unit_price)::DECIMAL(21, 2) AS new_value,
           earlier.sla_breach_flag AS old_flag, later.sla_breach_flag AS new_flag
    FROM ({SILVER_ORDERS}) later LEFT JOIN ({daily_snapshots("2024-06-24", "2024-06-24")}) earlier USING (order_id)
)
WHERE old_status IS DISTINCT FROM new_status OR old_value IS DISTINCT FROM new_value
   OR old_flag IS DISTINCT FROM new_flag"""

ORDER_BACKLOG_DAILY = f"""
SELECT load_date, warehouse_id, count(*) AS open_orders, count(*) FILTER (sla_breach_flag) AS at_risk_orders
FROM ({daily_snapshots("2023-12-05", "2024-07-01")}) WHERE {IS_OPEN} GROUP BY ALL"""

ORDER_STATUS_TRANSITIONS = f"""
WITH moments AS (
    SELECT order_id, event_timestamp, warehouse_id, {STANDARD_STATUS} AS status
    FROM order_events WHERE {IS_VALID} AND event_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, event_timestamp ORDER BY {_DEDUP_ORDER}) = 1
), stays AS (
    SELECT * FROM moments
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY event_timestamp)
), moves AS (
    SELECT warehouse_id, lag(status) OVER timeline AS from_status, status AS to_status,
           epoch_us(event_timestamp) - epoch_us(lag(event_timestamp) OVER timeline) AS micros
    FROM stays WINDOW timeline AS (PARTITION BY order_id ORDER BY event_timestamp)
)
SELECT warehouse_id, from_status, to_status, count(*) AS transitions,
       sum(micros) / 1000000 / count(*) / 3600 AS avg_hours, max(micros) / 1000000 / 3600 AS max_hours
FROM moves WHERE from_status IS NOT NULL GROUP BY ALL"""

ORDER_TO_DOOR = f"""
WITH followed AS (
    SELECT order_id, order_status_std, order_placed_at, expected_delivery, count(shipment_id)::INT AS shipments,
           count(delivery_ts)::INT AS delivered_shipments, min(pickup_ts) AS first_pickup_ts,
           if(count(shipment_id) = count(delivery_ts), max(delivery_ts), NULL) AS completed_ts
    FROM ({SILVER_ORDERS}) LEFT JOIN ({SHIPMENT_MILESTONES}) USING (order_id) GROUP BY ALL
)
SELECT * EXCLUDE (order_placed_at, expected_delivery),
       {seconds_between("order_placed_at", "completed_ts")} / 3600 AS hours_to_door,
       completed_ts::DATE <= expected_delivery::DATE AS promise_kept
FROM followed"""

ORDER_TRACKING_MISMATCHES = f"""
WITH compared AS (
    SELECT order_id, order_status_std, count(shipment_id)::INT AS shipments,
           count(delivery_ts)::INT AS delivered_shipments
    FROM ({SILVER_ORDERS}) FULL JOIN ({SHIPMENT_MILESTONES}) USING (order_id) GROUP BY ALL
)
SELECT *,
       CASE WHEN order_status_std IS NULL THEN 'NO_ORDER'
            WHEN order_status_std IN ('SHIPPED', 'IN_TRANSIT', 'DELIVERED') AND shipments = 0 THEN 'NO_SHIPMENT'
            WHEN order_status_std = 'DELIVERED' AND delivered_shipments = 0 THEN 'DELIVERY_NOT_SCANNED'
            WHEN order_status_std = 'CANCELLED' AND delivered_shipments > 0 THEN 'CANCELLED_BUT_DELIVERED'
            WHEN {IS_OPEN} AND shipments > 0 AND shipments = delivered_shipments THEN 'STATUS_BEHIND'
       END AS mismatch
FROM compared WHERE order_id IS NOT NULL AND mismatch IS NOT NULL"""
