"""Transform raw carrier scans into cleaned events and per-shipment milestones."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    expr,
    isnotnull,
    lit,
    try_element_at,
    when,
)

from haulhouse.functions.codes import SCAN_TYPES, standardise_code, string_map_literal
from haulhouse.functions.times import days_between, parse_timestamp, timestamp_literal
from haulhouse.operators.joins import lookup_join, union_all
from haulhouse.operators.latest import sort_prefix
from haulhouse.operators.skew import hot_keys
from haulhouse.operators.upserts import split_affected

# A shipment that takes more days than this from pickup to delivery breaches the SLA.
SHIPMENT_SLA_DAYS = 5

EVENT_COLUMNS = (
    "shipment_id",
    "order_id",
    "carrier_id",
    "carrier_name",
    "carrier_type",
    "region",
    "event_type_std",
    "event_timestamp",
    "location",
    "pickup_ts",
    "delivery_ts",
    "transit_days",
    "sla_breached",
    "load_date",
)

# A shipment's origin and destination are the locations of its earliest scans of these types.
ENDPOINT_SCAN_TYPES = {"origin": "PICKED_UP", "destination": "DELIVERED"}

_CARRIER_DETAIL_COLUMNS = ("carrier_name", "carrier_type", "region")


def parse_scans(tracking: DataFrame) -> DataFrame:
    """Add the standardised `event_type_std` and parse `event_timestamp` as UTC, keeping every row."""
    return tracking.withColumns(
        {
            "event_type_std": standardise_code("event_type", SCAN_TYPES),
            "event_timestamp": parse_timestamp("event_timestamp"),
        }
    )


def is_scan_type(*standard_types: str) -> Column:
    """Return a predicate matching raw or parsed scans of any of the given standard types."""
    codes = ", ".join(
        f"'{code}'" for name in standard_types for code in SCAN_TYPES[name]
    )
    return expr(f"upper(event_type) IN ({codes})")


def affects_transit_time() -> Column:
    """Return a predicate matching pickup and delivery scans with a non-null `shipment_id`."""
    return isnotnull("shipment_id") & is_scan_type("PICKED_UP", "DELIVERED")


def span_aggregates() -> list[Column]:
    """Return aggregates for a shipment's first pickup, last delivery and last scan, independent of arrival order."""
    event_time = col("event_timestamp")
    return [
        F.min(when(is_scan_type("PICKED_UP"), event_time)).alias("pickup_ts"),
        F.max(when(is_scan_type("DELIVERED"), event_time)).alias("delivery_ts"),
        F.max(event_time).alias("last_scan_ts"),
    ]


def with_transit_metrics(
    df: DataFrame, sla_days: float = SHIPMENT_SLA_DAYS
) -> DataFrame:
    """Add `transit_days` and `sla_breached`. The SLA check uses rounded days; null is not a breach."""
    with_transit = df.withColumn(
        "transit_days", days_between("pickup_ts", "delivery_ts")
    )
    return with_transit.withColumn(
        "sla_breached", coalesce(col("transit_days") > sla_days, lit(False))
    )


def build_scans_with_transit(
    tracking: DataFrame, sla_days: float = SHIPMENT_SLA_DAYS, hot: Column | None = None
) -> DataFrame:
    """Parse each scan and add its shipment's pickup, delivery, origin, destination, transit days and SLA flag."""
    return _with_spans(parse_scans(tracking), sla_days, hot)


def build_events(
    tracking: DataFrame,
    carriers: DataFrame,
    load_date: date,
    sla_days: float = SHIPMENT_SLA_DAYS,
    hot: Column | None = None,
) -> DataFrame:
    """Build one cleaned row per scan, enriched with carrier details and the shipment's transit time and endpoints.

    `region` is the carrier's region. Extra source columns, such as `carrier_zone`, follow the standard ones.
    `hot` identifies skewed shipments whose scans should be spread across tasks.
    """
    return _to_events(
        build_scans_with_transit(tracking, sla_days, hot), carriers, load_date
    )


def merge_events(
    stored_events: DataFrame,
    new_tracking: DataFrame,
    carriers: DataFrame,
    load_date: date,
    sla_days: float = SHIPMENT_SLA_DAYS,
) -> DataFrame:
    """Incrementally merge new scans into the stored events. Equivalent to `build_events` on all scans."""
    affected, unaffected = split_affected(
        stored_events.drop(*_CARRIER_DETAIL_COLUMNS), new_tracking, ["shipment_id"]
    )
    new_scans = parse_scans(new_tracking)
    scans = union_all([new_scans, events_to_scans(affected)]).select(new_scans.columns)
    recomputed = _with_spans(scans, sla_days, hot_keys(scans, ["shipment_id"]))
    return _to_events(union_all([recomputed, unaffected]), carriers, load_date)


def events_to_scans(stored_events: DataFrame) -> DataFrame:
    """Convert stored events back to parsed scans, using the first raw code of each standard type."""
    raw_codes = string_map_literal(
        {standard: codes[0] for standard, codes in SCAN_TYPES.items()}
    )
    return stored_events.withColumn(
        "event_type", try_element_at(raw_codes, "event_type_std")
    )


def milestones(tracking: DataFrame) -> DataFrame:
    """Return one row per shipment with its order, carrier, zone, endpoints, timestamps and failed attempts."""
    return aggregate_milestones(parse_scans(tracking))


def aggregate_milestones(parsed_scans: DataFrame) -> DataFrame:
    """Compute `milestones` from already parsed scans."""
    scans = _with_endpoints(parsed_scans.filter("shipment_id IS NOT NULL")).withColumn(
        "_prefix", sort_prefix("shipment_id")
    )
    group_keys = ["_prefix", "shipment_id"]
    first_values = map(
        _first_non_null,
        ("order_id", "carrier_id", "carrier_zone", *ENDPOINT_SCAN_TYPES),
    )
    aggregated = scans.groupBy(*group_keys).agg(*first_values, *span_aggregates())
    # Aggregate failures separately, because a distinct count would send every scan through a second shuffle.
    failures = (
        scans.filter(is_scan_type("FAILED_DELIVERY"))
        .groupBy(*group_keys)
        .agg(count_distinct("event_timestamp").cast("int").alias("failed_attempts"))
    )
    return with_transit_metrics(
        aggregated.join(failures, group_keys, "left")
        .drop("_prefix")
        .fillna(0, ["failed_attempts"])
    )


def filter_completed(shipments: DataFrame) -> DataFrame:
    """Keep shipments that were picked up and delivered with a non-negative transit time."""
    return shipments.filter("transit_days >= 0")


def get_overdue_shipments(
    shipments: DataFrame, carriers: DataFrame, as_of: datetime
) -> DataFrame:
    """Return undelivered shipments that are past the SLA at `as_of`, with carrier contact details."""
    overdue = (
        shipments.filter("delivery_ts IS NULL")
        .withColumn("days_open", days_between("pickup_ts", timestamp_literal(as_of)))
        .filter(col("days_open") > SHIPMENT_SLA_DAYS)
    )
    return lookup_join(
        overdue,
        carriers.select("carrier_id", "carrier_name", "contact_email"),
        "carrier_id",
    ).select(
        "shipment_id",
        "order_id",
        "carrier_id",
        "carrier_name",
        "contact_email",
        "pickup_ts",
        "last_scan_ts",
        "days_open",
    )


def _with_spans(scans: DataFrame, sla_days: float, hot: Column | None) -> DataFrame:
    # Aggregate and join back to avoid skew: a window would put all of a shipment's scans in one task.
    per_shipment = _with_endpoints(scans.filter(affects_transit_time())).groupBy(
        sort_prefix("shipment_id"), "shipment_id"
    )
    aggregated = per_shipment.agg(
        *span_aggregates(), *map(_first_non_null, ENDPOINT_SCAN_TYPES)
    )
    spans = aggregated.select(
        "shipment_id", "pickup_ts", "delivery_ts", *ENDPOINT_SCAN_TYPES
    )
    return with_transit_metrics(
        lookup_join(scans, spans, "shipment_id", hot=hot), sla_days
    )


def _with_endpoints(scans: DataFrame) -> DataFrame:
    return scans.withColumns(
        {
            name: when(is_scan_type(scan_type), col("location"))
            for name, scan_type in ENDPOINT_SCAN_TYPES.items()
        }
    )


def _to_events(
    scans_with_transit: DataFrame, carriers: DataFrame, load_date: date
) -> DataFrame:
    enriched = lookup_join(
        scans_with_transit,
        carriers.select("carrier_id", *_CARRIER_DETAIL_COLUMNS),
        "carrier_id",
    )
    extra_columns = scans_with_transit.drop(
        *EVENT_COLUMNS, *ENDPOINT_SCAN_TYPES, "event_type", "ingestion_timestamp"
    ).columns
    return enriched.withColumn("load_date", lit(load_date)).select(
        *EVENT_COLUMNS, *ENDPOINT_SCAN_TYPES, *extra_columns
    )


def _first_non_null(name: str) -> Column:
    """Aggregate a column to its earliest non-null value. Null timestamps sort last; ties take the smallest value."""
    earliest = f"min(struct(event_timestamp IS NULL, event_timestamp, {name})) FILTER (WHERE {name} IS NOT NULL)"
    return expr(f"({earliest}).{name} AS {name}")
