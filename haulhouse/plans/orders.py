"""Validate, deduplicate and standardise raw order events into one row per order."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_add,
    date_sub,
    desc,
    expr,
    greatest,
    isnull,
    lit,
    timestamp_add,
    to_date,
    when,
)

from haulhouse.functions.codes import OPEN_STATUSES, ORDER_STATUSES, standardise_code
from haulhouse.functions.times import (
    date_literal,
    hours_between,
    parse_timestamp,
    timestamp_literal,
)
from haulhouse.operators.joins import union_all
from haulhouse.operators.latest import latest_per_key
from haulhouse.operators.lineage import materialise
from haulhouse.operators.upserts import split_affected
from haulhouse.run import DAILY_RUN_TIME, Run

# An order that is still open this long after it was placed is at risk.
ORDER_SLA = timedelta(hours=48)

# An event is invalid if any of these fields is null. Empty strings count as present.
MANDATORY_FIELDS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_placed_at",
    "order_status",
    "warehouse_id",
)

# Maps each string timestamp column to the snapshot column that preserves its raw value for tie-breaking.
TIMESTAMP_TEXT_COLUMNS = {
    "order_placed_at": "order_placed_text",
    "expected_delivery": "expected_delivery_text",
}


def is_valid() -> Column:
    """Return whether all mandatory fields of a raw event are non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in MANDATORY_FIELDS))


def order_value() -> Column:
    """Return quantity multiplied by the unit price paid, without rounding."""
    return expr("quantity * unit_price")


def build_quarantine(events: DataFrame, logged_at: Column) -> DataFrame:
    """Return invalid events with their original values, missing field names and quarantine metadata."""
    missing_fields = [when(isnull(name), name) for name in MANDATORY_FIELDS]
    return events.filter(~is_valid()).withColumns(
        {
            "missing_fields": concat_ws(",", *missing_fields),
            "quarantine_reason": lit("missing_mandatory_field"),
            "quarantine_ts": logged_at,
        }
    )


def precedence(columns: Sequence[str]) -> list[str]:
    """Return the sort columns for an order's events: event time, then the rest as deterministic tie-breakers."""
    return [
        "event_timestamp",
        *(name for name in columns if name not in ("order_id", "event_timestamp")),
    ]


def standardise(events: DataFrame) -> DataFrame:
    """Parse timestamp strings as UTC, preserving the raw values, and add `order_status_std` after the raw status."""
    columns: list[Column | str] = []
    for name in events.columns:
        columns += (
            [
                parse_timestamp(name).alias(name),
                col(name).alias(TIMESTAMP_TEXT_COLUMNS[name]),
            ]
            if name in TIMESTAMP_TEXT_COLUMNS
            else [name]
        )
        if name == "order_status":
            columns.append(
                standardise_code(name, ORDER_STATUSES).alias("order_status_std")
            )
    return events.select(columns)


def build_snapshot(
    events: DataFrame, run: Run, sla: timedelta = ORDER_SLA
) -> DataFrame:
    """Return the latest valid event for each order, flagging SLA breaches as of the run time.

    Additional columns are passed through.
    """
    latest_events = latest_per_key(
        events.filter(is_valid()), ["order_id"], precedence(events.columns)
    )
    return _with_sla_flag(standardise(latest_events), run, sla)


def merge_snapshot(
    existing_snapshot: DataFrame,
    new_events: DataFrame,
    run: Run,
    sla: timedelta = ORDER_SLA,
) -> DataFrame:
    """Upsert new events into an existing snapshot. Equivalent to running `build_snapshot` on all events."""
    affected, unaffected = split_affected(existing_snapshot, new_events, ["order_id"])
    with_raw_timestamps = affected.withColumns(
        {name: col(text_column) for name, text_column in TIMESTAMP_TEXT_COLUMNS.items()}
    )
    candidate_events = union_all([new_events, with_raw_timestamps]).select(
        new_events.columns
    )
    return union_all(
        [
            build_snapshot(candidate_events, run, sla),
            _with_sla_flag(unaffected, run, sla),
        ]
    )


def at_risk(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Return the orders in a snapshot that are flagged as breaching the SLA, with their age in hours."""
    as_of_ts = timestamp_literal(as_of)
    return orders.filter("sla_breach_flag").withColumns(
        {
            "hours_since_order": hours_between("order_placed_at", as_of_ts),
            "at_risk_logged_at": as_of_ts,
        }
    )


def get_orders_nearing_sla(orders: DataFrame, as_of: datetime) -> DataFrame:
    """Return open orders that are within the SLA but will breach it by the next daily run unless delivered."""
    as_of_ts = timestamp_literal(as_of)
    next_run_ts = timestamp_literal(Run(as_of).next_daily_clock)
    nearing_breach = orders.filter(
        ~_breaches_sla(as_of_ts, ORDER_SLA) & _breaches_sla(next_run_ts, ORDER_SLA)
    )
    deadline = col("order_placed_at") + lit(ORDER_SLA)
    return nearing_breach.select(
        "order_id",
        "customer_id",
        "product_id",
        "warehouse_id",
        "order_status_std",
        order_value().alias("order_value"),
        deadline.alias("sla_deadline"),
        hours_between(as_of_ts, deadline).alias("hours_left"),
    )


def first_load_date_after(timestamp: Column) -> Column:
    """Return the load date of the first daily run strictly after `timestamp`."""
    run_time_offset = timedelta(
        hours=DAILY_RUN_TIME.hour, minutes=DAILY_RUN_TIME.minute
    )
    return date_add(to_date(timestamp - lit(run_time_offset)), 1)


def first_load_date_at_or_after(ingested_at: Column) -> Column:
    """Return the load date of the first daily run at or after `ingested_at`."""
    return first_load_date_after(ingested_at - lit(timedelta(microseconds=1)))


def build_state_intervals(
    events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the standardised events that appear in at least one daily snapshot in the date range.

    Each event is current from load date `kept_from` to `kept_to`, inclusive. This selects the same
    events as `build_snapshot`, but for every date in a single pass.
    """
    first_load_date = first_load_date_at_or_after(col("ingestion_timestamp"))
    valid_events = events.filter(is_valid()).withColumn(
        "kept_from", greatest(first_load_date, date_literal(start_date))
    )
    order_by = precedence(events.columns)
    # Deduplicate per order and day, so each window partition below has at most one row per day in the range.
    daily_latest = latest_per_key(
        valid_events.filter(col("kept_from") <= end_date),
        ["order_id", "kept_from"],
        order_by,
    )
    precedence_window = Window.partitionBy("order_id").orderBy(*map(desc, order_by))
    superseded_on = F.min("kept_from").over(
        precedence_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    intervals = daily_latest.withColumn(
        "kept_to", coalesce(date_sub(superseded_on, 1), lit(end_date))
    )
    return standardise(intervals.filter("kept_from <= kept_to"))


def build_daily_snapshots(
    events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build a snapshot for each daily run in the date range, using only the events ingested by that run.

    State intervals are materialised once and scanned per day, so each task processes part of a single
    day regardless of the length of the range.
    """
    states = materialise(build_state_intervals(events, start_date, end_date))
    load_dates = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    with_load_date = union_all(
        states.withColumn("load_date", date_literal(load_date))
        for load_date in load_dates
    )
    snapshots = with_load_date.filter("load_date BETWEEN kept_from AND kept_to")
    run_ts = timestamp_add(
        "MINUTE",
        lit(DAILY_RUN_TIME.hour * 60 + DAILY_RUN_TIME.minute),
        col("load_date").cast("timestamp_ntz"),
    )
    return snapshots.select(
        *states.drop("kept_from", "kept_to").columns,
        _breaches_sla(run_ts, ORDER_SLA).alias("sla_breach_flag"),
        "load_date",
    )


def _with_sla_flag(orders: DataFrame, run: Run, sla: timedelta) -> DataFrame:
    is_breached = _breaches_sla(timestamp_literal(run.clock), sla)
    return orders.withColumns(
        {"sla_breach_flag": is_breached, "load_date": lit(run.load_date)}
    )


def _breaches_sla(as_of_ts: Column, sla: timedelta) -> Column:
    is_overdue = col("order_status_std").isin(*OPEN_STATUSES) & (
        col("order_placed_at") < as_of_ts - lit(sla)
    )
    return coalesce(is_overdue, lit(False))
