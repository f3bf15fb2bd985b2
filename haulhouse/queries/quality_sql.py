"""Data quality and schema drift queries in DuckDB SQL."""

from haulhouse.queries.datasets_sql import parse_utc_timestamp
from haulhouse.queries.dimensions_sql import (
    CARRIERS,
    CUSTOMER_VERSIONS,
    PRODUCT_VERSIONS,
    WAREHOUSES,
)
from haulhouse.queries.gold_sql import FACT_INVENTORY, FACT_ORDERS, FACT_SHIPMENTS
from haulhouse.queries.landing_sql import (
    VALIDATED_LINES,
    RAW_ORDER_RECORDS,
    SPLIT_LINES,
)
from haulhouse.queries.orders_sql import IS_VALID, SILVER_ORDERS, STANDARD_STATUS
from haulhouse.queries.shipments_sql import SILVER_SHIPMENTS, STANDARD_SCAN_TYPE
from haulhouse.queries.stock_sql import SILVER_INVENTORY

QUALITY_COUNTS = f"""
WITH kept AS ({SILVER_ORDERS}), scans AS ({SILVER_SHIPMENTS})
SELECT 'bronze_order_rows' AS metric, count(*) AS metric_value FROM order_events
UNION ALL SELECT 'valid_order_rows', count(*) FROM order_events WHERE {IS_VALID}
UNION ALL SELECT 'quarantined_order_rows', count(*) FROM order_events WHERE NOT {IS_VALID}
UNION ALL SELECT 'orders', count(*) FROM kept
UNION ALL SELECT 'orders_at_risk', count(*) FROM kept WHERE sla_breach_flag
UNION ALL SELECT 'orders_unknown_status', count(*) FROM kept WHERE order_status_std = 'UNKNOWN'
UNION ALL SELECT 'orders_unreadable_time', count(*) FROM kept WHERE order_placed_at IS NULL
UNION ALL SELECT 'shipment_rows', count(*) FROM scans
UNION ALL SELECT 'delivered_rows', count(*) FROM scans WHERE event_type_std = 'DELIVERED'
UNION ALL SELECT 'breached_rows', count(*) FROM scans WHERE sla_breached
UNION ALL SELECT 'unknown_event_rows', count(*) FROM scans WHERE event_type_std = 'UNKNOWN'
UNION ALL SELECT 'untimed_rows', count(*) FROM scans WHERE event_timestamp IS NULL
UNION ALL SELECT 'shipments_negative_transit', count(DISTINCT shipment_id) FROM scans WHERE transit_days < 0
UNION ALL SELECT 'shipments_delivered_twice', count(shipment_id)
    FROM (SELECT shipment_id FROM scans WHERE event_type_std = 'DELIVERED' GROUP BY ALL HAVING count(*) > 1)"""


def _duplicate_key_counts(table: str, *key_columns: str) -> str:
    key_not_null = " AND ".join(f"{column} IS NOT NULL" for column in key_columns)
    return f"""
    SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS row_count,
           (SELECT count(*) FROM {table} WHERE NOT ({key_not_null})) AS null_key_rows, count(*) AS distinct_keys,
           count(*) FILTER (copies > 1) AS repeated_keys, coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows,
           count(*) FILTER (variants > 1) AS conflicting_keys
    FROM (
        SELECT sum(copies) AS copies, count(*) AS variants
        FROM (SELECT * EXCLUDE (ingestion_timestamp), count(*) AS copies FROM {table} WHERE {key_not_null} GROUP BY ALL)
        GROUP BY {", ".join(key_columns)}
    )"""


DUPLICATE_KEYS = " UNION ALL ".join(
    [
        _duplicate_key_counts("order_events", "order_id", "event_timestamp"),
        _duplicate_key_counts(
            "shipment_tracking", "shipment_id", "event_type", "event_timestamp"
        ),
        _duplicate_key_counts(
            "warehouse_inventory", "product_id", "warehouse_id", "snapshot_date"
        ),
        _duplicate_key_counts("carrier_master", "carrier_id"),
    ]
)


def _unmapped_codes(source: str, table: str, column: str, mapping_expr: str) -> str:
    return f"""
    SELECT '{source}' AS source_system, raw_code, count(*) AS row_count, min(ingestion_timestamp) AS first_seen,
           max(ingestion_timestamp) AS last_seen, nullif({mapping_expr}, 'UNKNOWN') AS code_if_trimmed
    FROM (SELECT {column} AS raw_code, trim({column}, ' ') AS {column}, ingestion_timestamp
          FROM (FROM {table} WHERE {column} IS NOT NULL AND {mapping_expr} = 'UNKNOWN'))
    GROUP BY ALL"""


UNMAPPED_CODES = f"""
{_unmapped_codes("orders", "order_events", "order_status", STANDARD_STATUS)}
UNION ALL {_unmapped_codes("shipment_tracking", "shipment_tracking", "event_type", STANDARD_SCAN_TYPE)}"""

_ORPHANS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(*) AS row_count
        FROM {table} ANTI JOIN {parent_table} USING ({column}) WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, column, parent_table in [
        ("silver_orders", "customer_id", "customers"),
        ("silver_orders", "product_id", "products"),
        ("silver_orders", "warehouse_id", "warehouses"),
        ("silver_shipments", "order_id", "silver_orders"),
        ("silver_shipments", "carrier_id", "carriers"),
        ("silver_inventory", "product_id", "products"),
        ("silver_inventory", "warehouse_id", "warehouses"),
    ]
)

ORPHAN_KEYS = f"""
WITH silver_orders AS ({SILVER_ORDERS}), silver_shipments AS ({SILVER_SHIPMENTS}),
     silver_inventory AS ({SILVER_INVENTORY}), customers AS ({CUSTOMER_VERSIONS}), products AS ({PRODUCT_VERSIONS}),
     warehouses AS ({WAREHOUSES}), carriers AS ({CARRIERS})
{_ORPHANS}"""

_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name, count(*) AS checked_rows,
               count(*) FILTER ({violation_condition}) AS violating_rows FROM {table}"""
    for table, column, rule, violation_condition in [
        ("fact_shipments", "shipment_id", "not_null", "shipment_id IS NULL"),
        ("fact_shipments", "order_id", "not_null", "order_id IS NULL"),
        ("fact_shipments", "carrier_id", "not_null", "carrier_id IS NULL"),
        ("fact_shipments", "customer_sk", "not_null", "customer_id IS NULL"),
        ("fact_shipments", "product_sk", "not_null", "product_id IS NULL"),
        ("fact_shipments", "date_key", "not_null", "date_key IS NULL"),
        ("fact_shipments", "order_id", "max_length", "length(order_id) > 50"),
        ("fact_orders", "customer_sk", "not_null", "customer_id IS NULL"),
        ("fact_orders", "product_sk", "not_null", "product_id IS NULL"),
        ("fact_orders", "warehouse_sk", "not_null", "warehouse_id IS NULL"),
        ("fact_orders", "date_key", "not_null", "date_key IS NULL"),
        ("fact_orders", "quantity", "not_null", "quantity IS NULL"),
        ("fact_orders", "unit_price", "not_null", "unit_price IS NULL"),
        ("fact_orders", "order_value", "not_null", "order_value IS NULL"),
        ("fact_orders", "order_id", "max_length", "length(order_id) > 50"),
        (
            "fact_inventory",
            "product_sk",
            "not_null",
            "product_id NOT IN (SELECT product_id FROM dim_product)",
        ),
        (
            "fact_inventory",
            "warehouse_sk",
            "not_null",
            "warehouse_id NOT IN (SELECT warehouse_id FROM warehouses)",
        ),
        ("fact_inventory", "stock_on_hand", "not_null", "stock_on_hand IS NULL"),
        (
            "fact_inventory",
            "reorder_threshold",
            "not_null",
            "reorder_threshold IS NULL",
        ),
        (
            "fact_inventory",
            "stock_vs_threshold",
            "not_null",
            "stock_vs_threshold IS NULL",
        ),
        ("dim_customer", "customer_name", "max_length", "length(customer_name) > 200"),
        ("dim_customer", "email", "max_length", "length(email) > 200"),
        ("dim_product", "product_name", "max_length", "length(product_name) > 300"),
    ]
)

CONSTRAINT_VIOLATIONS = f"""
WITH fact_shipments AS ({FACT_SHIPMENTS}), fact_orders AS ({FACT_ORDERS}), fact_inventory AS ({FACT_INVENTORY}),
     dim_customer AS ({CUSTOMER_VERSIONS}), dim_product AS ({PRODUCT_VERSIONS}), warehouses AS ({WAREHOUSES})
{_VIOLATIONS}"""

_NUMBERED_SCHEMAS = """
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY source_system ORDER BY observed_at) AS n FROM feed_schemas)"""

SCHEMA_CHANGES = f"""
WITH {_NUMBERED_SCHEMAS}
SELECT source_system, observed_at, column_name,
       CASE WHEN old_type IS NULL THEN 'ADDED' WHEN new_type IS NULL THEN 'REMOVED' ELSE 'TYPE_CHANGED' END
           AS change_type,
       old_type, new_type, change_type <> 'ADDED' AS needs_review
FROM (SELECT source_system, n + 1 AS n, column_name, data_type AS old_type FROM numbered)
FULL JOIN (SELECT source_system, n, column_name, data_type AS new_type FROM numbered)
    USING (source_system, n, column_name)
JOIN (SELECT DISTINCT source_system, n, observed_at FROM numbered) USING (source_system, n)
WHERE n > 1 AND old_type IS DISTINCT FROM new_type"""

SCHEMA_BREAKING_CHECK = f"""
WITH RECURSIVE {_NUMBERED_SCHEMAS}, checks AS (
    SELECT source_system, observed_at, n, list(column_name) AS names, list(column_name || chr(0) || data_type) AS typed
    FROM numbered GROUP BY ALL
), judged AS (
    SELECT *, 0 AS columns_added, 0 AS columns_removed, 0 AS columns_retyped, true AS accepted, 1 AS schema_version
    FROM checks WHERE n = 1
    UNION ALL
    SELECT source_system, observed_at, n, if(fits, names, old_names), if(fits, typed, old_typed), added, removed,
           retyped, fits, schema_version + (fits AND added > 0)::INT
    FROM (
        SELECT checks.*, judged.names AS old_names, judged.typed AS old_typed, schema_version,
               len(list_intersect(checks.names, judged.names)) AS shared,
               (len(checks.names) - shared)::INT AS added, (len(judged.names) - shared)::INT AS removed,
               (shared - len(list_intersect(checks.typed, judged.typed)))::INT AS retyped,
               removed + retyped = 0 AS fits
        FROM judged JOIN checks ON checks.source_system = judged.source_system AND checks.n = judged.n + 1
    )
)
SELECT * EXCLUDE (n, names, typed) FROM judged"""

DROP_SCHEMAS = rf"""
WITH named AS (
    SELECT source_system, file_path, unnest(list_distinct(fields)) AS column_name
    FROM ({SPLIT_LINES}) WHERE line_no = 1
), cells AS (
    SELECT named.*, nullif(fields[list_position(header, column_name)], '') AS cell
    FROM named LEFT JOIN (FROM ({VALIDATED_LINES}) WHERE reason IS DISTINCT FROM 'malformed_line') USING (file_path)
    WHERE column_name <> ''
)
SELECT source_system, column_name, count(DISTINCT file_path) AS file_count, count(cell) AS value_count,
       count(*) FILTER (regexp_full_match(cell, '-?\d{{1,18}}')) AS integer_values,
       count(*) FILTER (regexp_full_match(cell, '-?\d+\.\d+')) AS decimal_values,
       count({parse_utc_timestamp("cell")}) AS time_values,
       CASE WHEN value_count = 0 THEN 'string' WHEN integer_values = value_count THEN 'bigint'
            WHEN integer_values + decimal_values = value_count THEN 'double'
            WHEN time_values = value_count THEN 'timestamp' ELSE 'string' END AS inferred_type
FROM cells GROUP BY source_system, column_name"""

ORDER_FIELD_DRIFT = f"""
SELECT field_name,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number'
                 WHEN 'DOUBLE' THEN 'number' ELSE lower(kind) END AS json_type,
       count(*) AS record_count, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       field_name NOT IN ('order_id', 'event_timestamp', 'order_updated_at', 'customer_id', 'product_id',
                          'warehouse_id', 'order_placed_at', 'expected_delivery', 'order_status', 'quantity',
                          'unit_price', 'promo_code', 'customer_segment') AS is_new
FROM (SELECT fetched_at, field.key AS field_name, field.type AS kind
      FROM ({RAW_ORDER_RECORDS}), json_each(record) AS field)
GROUP BY ALL"""
