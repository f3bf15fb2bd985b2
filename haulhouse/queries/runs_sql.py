"""Expected results of the end-to-end pipeline runs in DuckDB SQL."""

from haulhouse.queries.datasets_sql import (
    LAST_RUN_TIMESTAMP,
    NEXT_RUN_TIMESTAMP,
    seconds_between,
)
from haulhouse.queries.dimensions_sql import versions
from haulhouse.queries.gold_sql import ORDER_VALUE, star_schema_totals, table_totals
from haulhouse.queries.landing_sql import (
    VALIDATED_LINES,
    LANDED_MASTER_DATA,
    LANDED_ORDERS,
    LANDED_TRACKING,
    ORDER_RECORDS,
    RAW_ORDER_RECORDS,
)
from haulhouse.queries.orders_sql import IS_VALID, daily_snapshots, order_snapshot
from haulhouse.queries.stock_sql import SILVER_INVENTORY, stock_snapshots
from haulhouse.sources.feeds import SOURCES

_NIGHT_RUN_TIMESTAMP = "TIMESTAMP '2024-07-29 02:00:00'"
_SINGLE_MERGE = "VALUES (DATE '2024-07-29', DATE '9999-12-31')"
_NEXT_ORDERS = order_snapshot("order_events", NEXT_RUN_TIMESTAMP)
_NEXT_STOCK = stock_snapshots("2024-07-28", "2024-07-28")


def _union_landed(landed_query: str, run_timestamp: str) -> str:
    return f"UNION ALL BY NAME SELECT *, {run_timestamp} AS ingestion_timestamp FROM ({landed_query})"


DAILY_RUN_TOTALS = f"""
WITH all_orders AS MATERIALIZED (FROM order_events {_union_landed(LANDED_ORDERS, NEXT_RUN_TIMESTAMP)}),
     all_scans AS MATERIALIZED (FROM shipment_tracking {_union_landed(LANDED_TRACKING, NEXT_RUN_TIMESTAMP)}),
     all_masters AS MATERIALIZED (FROM master_data {_union_landed(LANDED_MASTER_DATA, NEXT_RUN_TIMESTAMP)})
SELECT * FROM (
    WITH order_events AS (FROM all_orders), shipment_tracking AS (FROM all_scans), master_data AS (FROM all_masters)
    {star_schema_totals(_NEXT_ORDERS, _NEXT_STOCK, versions("customer", _SINGLE_MERGE), versions("product", _SINGLE_MERGE))}
    UNION ALL {table_totals("silver_orders", _NEXT_ORDERS)}
    UNION ALL {table_totals("orders_at_risk", f"FROM ({_NEXT_ORDERS}) WHERE sla_breach_flag")}
    UNION ALL {table_totals("orders_quarantine", f"FROM order_events WHERE NOT {IS_VALID}")}
    UNION ALL {table_totals("silver_shipments", "FROM shipment_tracking")}
    UNION ALL {table_totals("silver_inventory", SILVER_INVENTORY)}
)"""


def _incremental_load_ctes(first_run_timestamp: str) -> str:
    """Build CTEs for the orders ingested at `first_run_timestamp` and by the next daily run, and Bronze after each."""
    return f"""
    fetched AS ({ORDER_RECORDS}),
    night AS (FROM fetched WHERE fetched_at <= {first_run_timestamp} AND order_updated_at > {LAST_RUN_TIMESTAMP}),
    morning AS (FROM fetched WHERE fetched_at > {first_run_timestamp}
                AND order_updated_at > (SELECT coalesce(max(order_updated_at), {LAST_RUN_TIMESTAMP}) FROM night)),
    night_bronze AS (FROM order_events {_union_landed("FROM night", first_run_timestamp)}),
    morning_bronze AS (FROM night_bronze {_union_landed("FROM morning", NEXT_RUN_TIMESTAMP)})"""


_MID_MONTH_RUN_TIMESTAMP = "TIMESTAMP '2024-07-15 06:00:00'"
_DECLARED_COLUMNS = ", ".join(
    f"('{name}', {source.raw_schema.names})" for name, source in SOURCES.items()
)

NEW_SOURCE_COLUMNS = f"""
WITH {_incremental_load_ctes(_MID_MONTH_RUN_TIMESTAMP)},
     lines AS (FROM ({VALIDATED_LINES}) WHERE reason IS NULL),
     cells AS (
         SELECT 'orders' AS source_system, ingestion_timestamp, key AS column_name, type <> 'NULL' AS has_value
         FROM morning_bronze JOIN ({RAW_ORDER_RECORDS}) USING (page_id, record_no), json_each(record)
         UNION ALL
         SELECT source_system, {_MID_MONTH_RUN_TIMESTAMP}, name, fields[list_position(header, name)] <> ''
         FROM (SELECT *, unnest(list_distinct(header)) AS name FROM lines)),
     sizes AS (SELECT source_system, count(*) AS all_rows
               FROM (SELECT source_system FROM lines UNION ALL SELECT 'orders' FROM morning_bronze
                     UNION ALL SELECT 'shipment_tracking' FROM shipment_tracking
                     UNION ALL SELECT 'master_data' FROM master_data) GROUP BY ALL)
SELECT source_system, column_name, min(ingestion_timestamp)::DATE AS detected_on,
       count(*) FILTER (has_value) AS value_rows, all_rows - value_rows AS null_rows
FROM cells JOIN sizes USING (source_system)
JOIN (VALUES {_DECLARED_COLUMNS}) AS known(source_system, names) USING (source_system)
WHERE column_name <> '' AND NOT list_contains(names, column_name) GROUP BY source_system, column_name, all_rows"""

OPERATIONS_DASHBOARD_READINGS = f"""
WITH {_incremental_load_ctes(_NIGHT_RUN_TIMESTAMP)},
     states AS (SELECT {_NIGHT_RUN_TIMESTAMP} AS refreshed_at, * FROM ({order_snapshot("night_bronze", _NIGHT_RUN_TIMESTAMP)})
                UNION ALL SELECT {NEXT_RUN_TIMESTAMP}, * FROM ({order_snapshot("morning_bronze", NEXT_RUN_TIMESTAMP)}))
SELECT refreshed_at, w.warehouse_id, order_status_std, warehouse_name, count(*) AS order_count,
       count(*) FILTER (sla_breach_flag) AS at_risk_count, count(*) FILTER (sla_breach_flag AND NOT was) AS new_alerts,
       (sum({ORDER_VALUE}) FILTER (sla_breach_flag))::DECIMAL(31, 2) AS at_risk_value,
       min(order_placed_at) FILTER (sla_breach_flag) AS oldest_at_risk
FROM (SELECT *, lag(sla_breach_flag, 1, false) OVER (PARTITION BY order_id ORDER BY refreshed_at) AS was FROM states) s
LEFT JOIN warehouse_master w ON w.warehouse_id = s.warehouse_id GROUP BY ALL"""

REFRESHED_ORDERS_AT_RISK = f"""
WITH {_incremental_load_ctes(_NIGHT_RUN_TIMESTAMP)}
SELECT order_id, warehouse_id, order_status_std, order_placed_at,
       {seconds_between("order_placed_at", NEXT_RUN_TIMESTAMP)} / 3600 AS hours_since_order, {NEXT_RUN_TIMESTAMP} AS at_risk_logged_at,
       order_id NOT IN (SELECT order_id FROM ({order_snapshot("night_bronze", _NIGHT_RUN_TIMESTAMP)}) WHERE sla_breach_flag)
           AS newly_at_risk
FROM ({order_snapshot("morning_bronze", NEXT_RUN_TIMESTAMP)}) WHERE sla_breach_flag"""

BACKFILLED_SNAPSHOT_TOTALS = f"""
SELECT load_date, order_status_std, count(*) AS order_count, count(*) FILTER (sla_breach_flag) AS at_risk_count,
       sum({ORDER_VALUE})::DECIMAL(31, 2) AS total_order_value
FROM ({daily_snapshots("2024-06-25", "2024-07-01")}) GROUP BY ALL"""
