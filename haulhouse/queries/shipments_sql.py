"""Shipment queries in DuckDB SQL."""

from haulhouse.queries.datasets_sql import (
    LAST_RUN_TIMESTAMP,
    LAST_LOAD_DATE,
    MEAN_TRANSIT_DAYS,
    days,
    divide_rounded,
    seconds_between,
    parse_utc_timestamp,
)
from haulhouse.queries.dimensions_sql import CARRIERS

STANDARD_SCAN_TYPE = """
CASE WHEN upper(event_type) IN ('PICKED_UP', 'PICKUP') THEN 'PICKED_UP'
     WHEN upper(event_type) IN ('IN_TRANSIT', 'INTRANSIT') THEN 'IN_TRANSIT'
     WHEN upper(event_type) = 'OUT_FOR_DEL' THEN 'OUT_FOR_DELIVERY'
     WHEN upper(event_type) IN ('DELIVERED', 'DEL') THEN 'DELIVERED'
     WHEN upper(event_type) = 'FAILED_DEL' THEN 'FAILED_DELIVERY'
     ELSE 'UNKNOWN' END"""

SCANS = f"""
SELECT * REPLACE ({parse_utc_timestamp("event_timestamp")} AS event_timestamp), {STANDARD_SCAN_TYPE} AS event_type_std
FROM shipment_tracking"""

SHIPMENT_EVENTS_WITH_ZONE = f"""
WITH spanned AS (
    SELECT *,
           min(event_timestamp) FILTER (event_type_std = 'PICKED_UP' AND shipment_id IS NOT NULL) OVER shipment
               AS pickup_ts,
           max(event_timestamp) FILTER (event_type_std = 'DELIVERED' AND shipment_id IS NOT NULL) OVER shipment
               AS delivery_ts
    FROM ({SCANS}) WINDOW shipment AS (PARTITION BY shipment_id)
)
SELECT shipment_id, order_id, carrier_id, carrier_name, carrier_type, region, event_type_std, event_timestamp,
       location, pickup_ts, delivery_ts, {days("pickup_ts", "delivery_ts")} AS transit_days,
       coalesce(transit_days > 5, false) AS sla_breached, {LAST_LOAD_DATE} AS load_date, carrier_zone
FROM spanned LEFT JOIN ({CARRIERS}) USING (carrier_id)"""

SILVER_SHIPMENTS = f"SELECT * EXCLUDE (carrier_zone) FROM ({SHIPMENT_EVENTS_WITH_ZONE})"


def _first_non_null(column: str, condition: str = "true") -> str:
    return f"first({column} ORDER BY event_timestamp NULLS LAST, {column}) FILTER ({column} IS NOT NULL AND {condition})"


SHIPMENT_MILESTONES = f"""
SELECT *, {days("pickup_ts", "delivery_ts")} AS transit_days, coalesce(transit_days > 5, false) AS sla_breached
FROM (
    SELECT shipment_id, {_first_non_null("order_id")} AS order_id, {_first_non_null("carrier_id")} AS carrier_id,
           {_first_non_null("carrier_zone")} AS carrier_zone,
           {_first_non_null("location", "event_type_std = 'PICKED_UP'")} AS origin,
           {_first_non_null("location", "event_type_std = 'DELIVERED'")} AS destination,
           min(event_timestamp) FILTER (event_type_std = 'PICKED_UP') AS pickup_ts,
           max(event_timestamp) FILTER (event_type_std = 'DELIVERED') AS delivery_ts,
           max(event_timestamp) AS last_scan_ts,
           (count(DISTINCT event_timestamp) FILTER (event_type_std = 'FAILED_DELIVERY'))::INT AS failed_attempts
    FROM ({SCANS}) WHERE shipment_id IS NOT NULL GROUP BY shipment_id
)"""

OVERDUE_SHIPMENTS = f"""
SELECT shipment_id, order_id, carrier_id, carrier_name, contact_email, pickup_ts, last_scan_ts,
       {days("pickup_ts", LAST_RUN_TIMESTAMP)} AS days_open
FROM ({SHIPMENT_MILESTONES}) LEFT JOIN ({CARRIERS}) USING (carrier_id)
WHERE delivery_ts IS NULL AND days_open > 5"""


def _percentile(column: str, percentile: int) -> str:
    return f"(list({column} ORDER BY {column}) FILTER ({column} IS NOT NULL))[({percentile} * count({column}) + 99) // 100]"


TRACKING_FEED_LATENESS = f"""
SELECT carrier_id, count(*) AS scan_rows, count(*) - count(delay) AS untimed_rows,
       count(*) FILTER (delay > 48 * 3600) AS late_rows,
       {_percentile("delay", 50)} AS p50_seconds, {_percentile("delay", 95)} AS p95_seconds
FROM (SELECT carrier_id, {seconds_between("event_timestamp", "ingestion_timestamp")} AS delay FROM ({SCANS}))
GROUP BY carrier_id"""

LANE_PERFORMANCE = f"""
SELECT origin, destination, count(*) AS shipments, count(*) FILTER (sla_breached) AS breached,
       count(*) FILTER (failed_attempts > 0) AS failed_shipments, {MEAN_TRANSIT_DAYS} AS avg_transit_days,
       {_percentile("transit_days", 90)} AS p90_transit_days
FROM ({SHIPMENT_MILESTONES}) WHERE origin IS NOT NULL AND destination IS NOT NULL AND transit_days >= 0
GROUP BY origin, destination"""

NETWORK_LEGS = f"""
WITH stops AS (
    SELECT DISTINCT shipment_id, event_timestamp, location FROM ({SCANS})
    WHERE shipment_id IS NOT NULL AND event_timestamp IS NOT NULL AND location IS NOT NULL
), moves AS (
    SELECT lag(location) OVER route AS from_location, location AS to_location,
           {seconds_between("lag(event_timestamp) OVER route", "event_timestamp")} AS duration
    FROM stops WINDOW route AS (PARTITION BY shipment_id ORDER BY event_timestamp, location)
)
SELECT from_location, to_location, count(*) AS legs, {_percentile("duration", 50)} AS median_seconds
FROM moves WHERE from_location <> to_location GROUP BY from_location, to_location"""

CARRIER_VOLUME_SHIFT = f"""
WITH volumes AS (
    SELECT carrier_zone, carrier_id, carrier_type, count(*) AS shipments, count(*) FILTER (sla_breached) AS breached
    FROM ({SHIPMENT_MILESTONES}) JOIN ({CARRIERS}) USING (carrier_id)
    WHERE carrier_zone IS NOT NULL AND carrier_type IS NOT NULL AND transit_days >= 0
    GROUP BY ALL HAVING count(*) >= 5
), best AS (
    SELECT * FROM volumes QUALIFY row_number() OVER (
        PARTITION BY carrier_zone, carrier_type ORDER BY breached / shipments, shipments DESC, carrier_id) = 1
)
SELECT volumes.*, best.carrier_id AS best_carrier_id,
       {divide_rounded("volumes.breached * best.shipments - volumes.shipments * best.breached", "best.shipments", 2)}
           ::DECIMAL(18, 2) AS avoidable_breaches
FROM volumes JOIN best USING (carrier_zone, carrier_type)"""

_ITERATION_CTES = "".join(f""", sweep_{iteration} AS (
        SELECT * EXCLUDE (lane_effect) REPLACE (avg(excess - lane_effect) OVER (PARTITION BY carrier_id) AS effect)
        FROM (SELECT *, avg(excess - effect) OVER (PARTITION BY origin, destination) AS lane_effect
              FROM sweep_{iteration - 1}))""" for iteration in range(1, 11))

CARRIER_LANE_ADJUSTED_TRANSIT = f"""
WITH sweep_0 AS (
    SELECT carrier_id, origin, destination, transit_days, avg(transit_days) OVER () AS overall,
           transit_days - overall AS excess, 0::DOUBLE AS effect
    FROM ({SHIPMENT_MILESTONES})
    WHERE carrier_id IS NOT NULL AND origin IS NOT NULL AND destination IS NOT NULL AND transit_days >= 0
){_ITERATION_CTES}
SELECT carrier_id, count(*) AS shipments, {MEAN_TRANSIT_DAYS} AS avg_transit_days,
       any_value(overall + effect) AS adjusted_transit_days
FROM sweep_10 GROUP BY carrier_id"""
