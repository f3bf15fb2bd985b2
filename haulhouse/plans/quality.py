"""Data quality checks on the raw and Silver tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, isnull, trim, xxhash64

from haulhouse.functions.codes import (
    ORDER_STATUSES,
    SCAN_TYPES,
    UNKNOWN,
    CodeMapping,
    lookup_code,
)
from haulhouse.operators.joins import union_with_label
from haulhouse.plans import orders as order_rules
from haulhouse.plans import shipments as shipment_rules
from haulhouse.sources.feeds import ORDERS, TRACKING

# The columns that should uniquely identify a row in each raw table.
NATURAL_KEYS = {
    "order_events": ["order_id", "event_timestamp"],
    "shipment_tracking": ["shipment_id", "event_type", "event_timestamp"],
    "warehouse_inventory": ["product_id", "warehouse_id", "snapshot_date"],
    "carrier_master": ["carrier_id"],
}


def compute_order_metrics(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return `metric` and `metric_value` rows for the raw order events and the snapshot built from them."""
    event_metrics = events.agg(
        F.count("*").alias("bronze_order_rows"),
        count_if(order_rules.is_valid()).alias("valid_order_rows"),
        count_if(~order_rules.is_valid()).alias("quarantined_order_rows"),
    )
    snapshot_metrics = orders.agg(
        F.count("*").alias("orders"),
        count_if("sla_breach_flag").alias("orders_at_risk"),
        count_if(col("order_status_std") == UNKNOWN).alias("orders_unknown_status"),
        count_if(isnull("order_placed_at")).alias("orders_unreadable_time"),
    )
    return _unpivot_metrics(event_metrics).unionByName(
        _unpivot_metrics(snapshot_metrics)
    )


def compute_shipment_metrics(tracking: DataFrame) -> DataFrame:
    """Return `metric` and `metric_value` rows for the scans, pre-aggregating by shipment to avoid a join."""
    row_counts = {
        "shipment_rows": F.count("*"),
        "delivered_rows": count_if(col("event_type_std") == "DELIVERED"),
        "unknown_event_rows": count_if(col("event_type_std") == UNKNOWN),
        "untimed_rows": count_if(isnull("event_timestamp")),
    }
    per_shipment = (
        shipment_rules.parse_scans(tracking)
        .groupBy("shipment_id")
        .agg(
            *shipment_rules.span_aggregates(),
            *(count.alias(name) for name, count in row_counts.items()),
        )
    )
    totals = shipment_rules.with_transit_metrics(per_shipment).selectExpr(
        *(f"sum({name}) AS {name}" for name in row_counts),
        "sum(shipment_rows) FILTER (WHERE shipment_id IS NOT NULL AND sla_breached) AS breached_rows",
        "count(shipment_id) FILTER (WHERE transit_days < 0) AS shipments_negative_transit",
        "count(shipment_id) FILTER (WHERE delivered_rows > 1) AS shipments_delivered_twice",
    )
    return _unpivot_metrics(totals.fillna(0))


def count_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count a table's duplicate keys and how many of them have conflicting values."""
    value_columns = [
        name for name in df.columns if name not in (*key_columns, "ingestion_timestamp")
    ]
    # Rows are compared by a 64-bit hash, and only within a key. xxhash64 skips nulls, so include null flags.
    row_hash = xxhash64(*value_columns, *map(isnull, value_columns))
    per_key = df.groupBy(*key_columns).agg(
        F.count("*").alias("copies"),
        (F.min(row_hash) != F.max(row_hash)).alias("conflict"),
    )
    key_not_null = expr(" AND ".join(f"{name} IS NOT NULL" for name in key_columns))
    return per_key.withColumn("whole", key_not_null).selectExpr(
        "zeroifnull(sum(copies)) AS row_count",
        "zeroifnull(sum(copies) FILTER (WHERE NOT whole)) AS null_key_rows",
        "count_if(whole) AS distinct_keys",
        "count_if(whole AND copies > 1) AS repeated_keys",
        "zeroifnull(sum(copies - 1) FILTER (WHERE whole)) AS surplus_rows",
        "count_if(whole AND conflict) AS conflicting_keys",
    )


def unmapped_codes(order_events: DataFrame, tracking: DataFrame) -> DataFrame:
    """Return unmapped order statuses and scan types, with the code each would map to if trimmed."""
    codes_by_source = {
        ORDERS.name: _find_unmapped_codes(order_events, "order_status", ORDER_STATUSES),
        TRACKING.name: _find_unmapped_codes(tracking, "event_type", SCAN_TYPES),
    }
    return union_with_label("source_system", codes_by_source)


def find_orphan_keys(
    tables: Mapping[str, DataFrame], parent_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return foreign key values missing from their parent table. `tables` must contain only id columns.

    `parent_tables` maps each id column name to the table it references.
    """
    unpivoted = union_with_label(
        "table_name",
        {
            name: df.unpivot([], None, "column_name", "missing_id")
            for name, df in tables.items()
        },
    )
    child_keys = (
        unpivoted.dropna()
        .groupBy("table_name", "column_name", "missing_id")
        .agg(F.count("*").alias("row_count"))
    )
    parent_keys = union_with_label(
        "column_name",
        {
            name: parent.select(col(name).alias("missing_id"))
            for name, parent in parent_tables.items()
        },
    )
    return child_keys.join(
        parent_keys.distinct(), ["column_name", "missing_id"], "left_anti"
    ).select(child_keys.columns)


def _find_unmapped_codes(df: DataFrame, column: str, mapping: CodeMapping) -> DataFrame:
    code_stats = df.groupBy(col(column).alias("raw_code")).agg(
        F.count("*").alias("row_count"),
        F.min("ingestion_timestamp").alias("first_seen"),
        F.max("ingestion_timestamp").alias("last_seen"),
    )
    unmapped = code_stats.filter(
        isnotnull("raw_code") & isnull(lookup_code("raw_code", mapping))
    )
    return unmapped.withColumn(
        "code_if_trimmed", lookup_code(trim("raw_code"), mapping)
    )


def _unpivot_metrics(totals: DataFrame) -> DataFrame:
    return totals.unpivot([], None, "metric", "metric_value")
