"""Landing queries in DuckDB SQL."""

from haulhouse.queries.datasets_sql import (
    LAST_RUN_TIMESTAMP,
    LAST_LOAD_DATE,
    parse_utc_timestamp,
)
from haulhouse.sources.feeds import SOURCES

VALIDATED_PAGES = """
SELECT *, coalesce(http_status = 200 AND json_type(document, '$.orders') = 'ARRAY'
                   AND len(list_filter(records, lambda r: json_type(r) IS DISTINCT FROM 'OBJECT')) = 0, false) AS good
FROM (SELECT *, if(json_valid(body), body, NULL)::JSON AS document, json_extract(document, '$.orders[*]') AS records
      FROM order_api_pages)"""

RAW_ORDER_RECORDS = f"""
SELECT page_id, fetched_at, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record
FROM ({VALIDATED_PAGES}) WHERE good"""

ORDER_RECORDS = f"""
SELECT page_id, fetched_at, record_no, record ->> 'order_id' AS order_id,
       {parse_utc_timestamp("(record ->> 'event_timestamp')")} AS event_timestamp,
       {parse_utc_timestamp("(record ->> 'order_updated_at')")} AS order_updated_at,
       record ->> 'customer_id' AS customer_id, record ->> 'product_id' AS product_id,
       record ->> 'warehouse_id' AS warehouse_id, record ->> 'order_placed_at' AS order_placed_at,
       record ->> 'expected_delivery' AS expected_delivery, record ->> 'order_status' AS order_status,
       if(json_type(record, '$.quantity') IN ('BIGINT', 'UBIGINT'), try_cast(record ->> 'quantity' AS INT), NULL)
           AS quantity,
       if(json_type(record, '$.unit_price') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
          try_cast(record ->> 'unit_price' AS DECIMAL(10, 2)), NULL) AS unit_price,
       record ->> 'promo_code' AS promo_code, record ->> 'customer_segment' AS customer_segment
FROM ({RAW_ORDER_RECORDS})"""

LANDED_ORDERS = f"SELECT * EXCLUDE (fetched_at) FROM ({ORDER_RECORDS}) WHERE order_updated_at > {LAST_RUN_TIMESTAMP}"

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'

SPLIT_LINES = f"""
SELECT *, split_part(file_path, '/', 1) AS source_system,
       if(regexp_full_match(line_text, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*'),
          list_transform(regexp_extract_all(line_text || ',', '{_CSV_FIELD_PATTERN},', 1),
                         lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)), NULL) AS fields
FROM drop_file_lines
WHERE line_text <> '' AND regexp_full_match(file_path, '(shipment_tracking|master_data)/[^/]*')"""


def _extract_field(name: str) -> str:
    return f"nullif(fields[list_position(header, '{name}')], '')"


def _fields(names: str) -> str:
    return ", ".join(f"{_extract_field(name)} AS {name}" for name in names.split())


VALIDATED_LINES = rf"""
WITH split AS ({SPLIT_LINES})
SELECT *, CASE WHEN NOT coalesce(len(fields) = len(header), false) THEN 'malformed_line'
               WHEN source_system = 'master_data'
                    AND NOT regexp_full_match({_extract_field("unit_price")}, '-?\d{{1,8}}(\.\d\d?)?') THEN 'bad_value'
          END AS reason
FROM split LEFT JOIN (SELECT file_path, fields AS header FROM split WHERE line_no = 1) USING (file_path)
WHERE line_no <> 1"""

LANDED_TRACKING = f"""
SELECT file_path, {_fields("shipment_id order_id carrier_id event_type event_timestamp location carrier_zone")}
FROM ({VALIDATED_LINES}) WHERE source_system = 'shipment_tracking' AND reason IS NULL"""

LANDED_MASTER_DATA = f"""
SELECT file_path, {_fields("entity_type customer_id customer_name city loyalty_tier email")},
       {_fields("product_id product_name category sub_category")},
       try_cast({_extract_field("unit_price")} AS DECIMAL(10, 2)) AS unit_price
FROM ({VALIDATED_LINES}) WHERE source_system = 'master_data' AND reason IS NULL"""

LANDED_INVENTORY = """
WITH first_run AS (SELECT * FROM warehouse_inventory WHERE ingestion_timestamp <= TIMESTAMP '2024-06-03 06:00:00')
SELECT 1 AS run_no, * EXCLUDE (ingestion_timestamp) FROM first_run
UNION ALL
SELECT 2, * EXCLUDE (ingestion_timestamp) FROM warehouse_inventory
WHERE coalesce(updated_at > (SELECT max(updated_at) FROM first_run), true)"""

LANDED_CARRIERS = """
SELECT 'manual_run' AS run_id, * EXCLUDE (ingestion_timestamp) FROM carrier_master
QUALIFY ingestion_timestamp = max(ingestion_timestamp) OVER ()"""

LANDING_ERRORS = f"""
SELECT 'orders' AS source_system, page_id::VARCHAR AS origin,
       if(http_status <> 200, 'http_error', 'bad_body') AS reason, body AS raw_text
FROM ({VALIDATED_PAGES}) WHERE NOT good
UNION ALL
SELECT source_system, file_path, reason, line_text FROM ({VALIDATED_LINES}) WHERE reason IS NOT NULL"""

LANDING_GATE = """
SELECT run_id, scheduled_at, (5 - len(missing))::INT AS sources_landed,
       coalesce(array_to_string(missing, ','), '') AS missing_sources, len(missing) = 0 AS may_proceed
FROM (
    SELECT *, list_filter(['carrier_master', 'master_data', 'orders', 'shipment_tracking', 'warehouse_inventory'],
                          lambda name: NOT list_contains(landed, name)) AS missing
    FROM (SELECT run_id, min(scheduled_at) AS scheduled_at, list(if(status = 'Succeeded', source_system, '')) AS landed
          FROM copy_attempts GROUP BY run_id)
)"""

SOURCE_WATERMARKS = """
WITH updates AS (
    SELECT 'orders' AS source_system, ingestion_timestamp, order_updated_at AS updated FROM order_events
    UNION ALL SELECT 'warehouse_inventory', ingestion_timestamp, updated_at FROM warehouse_inventory
), marked AS (
    SELECT *, max(updated) OVER (loads GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_before,
           max(updated) OVER loads AS watermark_after
    FROM updates WINDOW loads AS (PARTITION BY source_system ORDER BY ingestion_timestamp)
)
SELECT source_system, ingestion_timestamp, count(*) AS row_count, watermark_before, watermark_after,
       count(*) FILTER (updated <= watermark_before) AS stale_rows
FROM marked GROUP BY ALL"""

_LOAD_DATE = "(ingestion_timestamp + INTERVAL 18 HOUR - INTERVAL 1 MICROSECOND)::DATE"
_ARRIVALS = " UNION ALL ".join(
    f"SELECT '{name}' AS source_system, {_LOAD_DATE} AS load_date FROM {source.raw_table}"
    for name, source in SOURCES.items()
)

SOURCE_VOLUME_CHECK = f"""
WITH loaded AS (SELECT source_system, load_date, count(*) AS row_count FROM ({_ARRIVALS}) GROUP BY ALL),
     days AS (SELECT source_system,
                     unnest(generate_series(min(load_date), {LAST_LOAD_DATE}, INTERVAL 1 DAY))::DATE AS load_date
              FROM loaded GROUP BY source_system),
     counted AS (SELECT source_system, load_date, coalesce(loaded.row_count, 0) AS row_count,
                        2 * count(loaded.row_count) OVER weekdays >= count(*) OVER weekdays AS regular
                 FROM days LEFT JOIN loaded USING (source_system, load_date)
                 WINDOW weekdays AS (PARTITION BY source_system, isodow(load_date) ORDER BY load_date))
SELECT *, CASE WHEN row_count = 0 AND usual_rows > 0 THEN 'MISSING' WHEN 3 * row_count < 2 * usual_rows THEN 'LOW'
               WHEN 2 * row_count > 3 * usual_rows THEN 'HIGH' WHEN usual_rows >= 0 THEN 'NORMAL' END AS volume_status
FROM (
    SELECT today.source_system, today.load_date, today.row_count,
           bool_or(earlier.regular)::INT * coalesce(list_median(
               (list(earlier.row_count ORDER BY earlier.load_date DESC) FILTER (earlier.row_count > 0))[:4]
           ), 0) AS usual_rows
    FROM counted today LEFT JOIN counted earlier ON earlier.source_system = today.source_system
        AND earlier.load_date < today.load_date AND isodow(earlier.load_date) = isodow(today.load_date)
    GROUP BY ALL
)"""
