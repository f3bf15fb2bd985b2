"""Order lifecycle analysis: snapshot changes, backlog, status transitions and delivery tracking."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    lit,
    sequence,
    to_date,
    when,
)

from haulhouse.functions.codes import OPEN_STATUSES
from haulhouse.functions.times import SECONDS_PER_HOUR, hours_between
from haulhouse.operators.latest import latest_per_key
from haulhouse.operators.sequences import with_previous
from haulhouse.operators.skew import hot_keys
from haulhouse.plans import orders as order_rules


def detect_snapshot_changes(
    old_snapshot: DataFrame, new_snapshot: DataFrame
) -> DataFrame:
    """Return orders that are new or whose status, value or SLA flag changed between two snapshots."""

    def select_comparison_columns(orders: DataFrame, prefix: str) -> DataFrame:
        return orders.select(
            "order_id",
            col("order_status_std").alias(f"{prefix}_status"),
            order_rules.order_value().alias(f"{prefix}_value"),
            col("sla_breach_flag").alias(f"{prefix}_flag"),
        )

    joined = select_comparison_columns(new_snapshot, "new").join(
        select_comparison_columns(old_snapshot, "old"), "order_id", "left"
    )
    is_unchanged = expr(
        "old_status <=> new_status AND old_value <=> new_value AND old_flag <=> new_flag"
    )
    return joined.filter(~is_unchanged).select(
        "order_id",
        when(isnull("old_status"), "NEW").otherwise("CHANGED").alias("change_type"),
        *(
            f"{prefix}_{field}"
            for field in ("status", "value", "flag")
            for prefix in ("old", "new")
        ),
    )


def compute_daily_backlog(
    events: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count open and at-risk orders per warehouse as of each daily run.

    An order only changes its warehouse's counts when it opens, becomes overdue or closes. A running
    sum of these deltas avoids exploding each order into one row per day it was open.
    """
    states = order_rules.build_state_intervals(events, start_date, end_date)
    overdue_date = order_rules.first_load_date_after(
        col("order_placed_at") + lit(order_rules.ORDER_SLA)
    )
    open_states = states.filter(
        col("order_status_std").isin(*OPEN_STATUSES)
    ).withColumn("overdue", overdue_date)
    at_risk_from = when(
        col("overdue") <= col("kept_to"), greatest("overdue", "kept_from")
    )
    deltas = open_states.withColumn("risk_from", at_risk_from).selectExpr(
        "warehouse_id",
        """stack(3,
            kept_from, 1, 0,
            risk_from, 0, 1,
            kept_to + 1, -1, if(risk_from IS NULL, 0, -1)
        ) AS (day, opened, flagged)""",
    )
    daily_deltas = deltas.groupBy("warehouse_id", "day").agg(
        F.sum("opened").alias("opened"), F.sum("flagged").alias("flagged")
    )
    warehouse_window = Window.partitionBy("warehouse_id").orderBy("day")
    running_totals = daily_deltas.filter("day IS NOT NULL").withColumns(
        {
            "open_orders": F.sum("opened").over(warehouse_window),
            "at_risk_orders": F.sum("flagged").over(warehouse_window),
            "until": date_sub(lead("day").over(warehouse_window), 1),
        }
    )
    return running_totals.filter("open_orders > 0").select(
        explode(sequence("day", "until")).alias("load_date"),
        "warehouse_id",
        "open_orders",
        "at_risk_orders",
    )


def status_transitions(events: DataFrame) -> DataFrame:
    """Compute the count and duration of transitions between standardised order statuses, per warehouse.

    Consecutive events with the same status are collapsed into the first. A transition runs from the first
    event of one status to the first event of the next, and is attributed to the later event's warehouse.
    """
    valid_events = events.filter(order_rules.is_valid() & isnotnull("event_timestamp"))
    partition_keys = ["order_id"]
    order_by = ["event_timestamp"]
    is_hot_key = hot_keys(valid_events, partition_keys)
    if is_hot_key is None:
        # With no hot keys, all three windows below can reuse a single shuffle on order_id.
        valid_events = valid_events.repartition(*partition_keys)
    deduplicated = latest_per_key(
        valid_events, partition_keys + order_by, order_rules.precedence(events.columns)
    )
    statuses = order_rules.standardise(deduplicated).select(
        *partition_keys, *order_by, "warehouse_id", "order_status_std"
    )
    status_starts = (
        with_previous(
            statuses, partition_keys, order_by, ["order_status_std"], is_hot_key
        )
        .filter("order_status_std IS DISTINCT FROM previous.order_status_std")
        .drop("previous")
    )
    transitions = with_previous(
        status_starts,
        partition_keys,
        order_by,
        ["order_status_std", *order_by],
        is_hot_key,
    ).filter("previous IS NOT NULL")
    duration_seconds = expr(
        "CAST(event_timestamp - previous.event_timestamp AS decimal(18, 6))"
    )
    return transitions.groupBy(
        "warehouse_id",
        col("previous.order_status_std").alias("from_status"),
        col("order_status_std").alias("to_status"),
    ).agg(
        count("*").alias("transitions"),
        (F.sum(duration_seconds).cast("double") / count("*") / SECONDS_PER_HOUR).alias(
            "avg_hours"
        ),
        (F.max(duration_seconds).cast("double") / SECONDS_PER_HOUR).alias("max_hours"),
    )


def order_to_door(orders: DataFrame, milestones: DataFrame) -> DataFrame:
    """Compute each order's shipment counts, lead time to final delivery and whether it met the expected date."""
    with_shipments = _with_shipment_summary(orders, milestones, "left").withColumn(
        "completed_ts", when(_all_delivered(), col("last_delivery_ts"))
    )
    return with_shipments.select(
        "order_id",
        "order_status_std",
        "shipments",
        "delivered_shipments",
        "first_pickup_ts",
        "completed_ts",
        hours_between("order_placed_at", "completed_ts").alias("hours_to_door"),
        (to_date("completed_ts") <= to_date("expected_delivery")).alias("promise_kept"),
    )


def tracking_mismatches(orders: DataFrame, milestones: DataFrame) -> DataFrame:
    """Reconcile orders against carrier scans, returning each mismatch with the first applicable reason."""
    status = col("order_status_std")
    shipment_count = col("shipments")
    delivered_count = col("delivered_shipments")
    mismatch_reason = (
        when(status.isNull(), "NO_ORDER")
        .when(
            status.isin("SHIPPED", "IN_TRANSIT", "DELIVERED") & (shipment_count == 0),
            "NO_SHIPMENT",
        )
        .when((status == "DELIVERED") & (delivered_count == 0), "DELIVERY_NOT_SCANNED")
        .when(
            (status == "CANCELLED") & (delivered_count > 0), "CANCELLED_BUT_DELIVERED"
        )
        .when(status.isin(*OPEN_STATUSES) & _all_delivered(), "STATUS_BEHIND")
    )
    return (
        _with_shipment_summary(orders, milestones, "full")
        .select(
            "order_id",
            mismatch_reason.alias("mismatch"),
            status,
            shipment_count,
            delivered_count,
        )
        .filter("mismatch IS NOT NULL")
    )


def _with_shipment_summary(
    orders: DataFrame, milestones: DataFrame, how: str
) -> DataFrame:
    # Aggregate shipments per order first so the join is one-to-one.
    shipment_summary = milestones.groupBy("order_id").agg(
        count("*").cast("int").alias("shipments"),
        count("delivery_ts").cast("int").alias("delivered_shipments"),
        F.min("pickup_ts").alias("first_pickup_ts"),
        F.max("delivery_ts").alias("last_delivery_ts"),
    )
    joined = orders.join(
        shipment_summary.filter("order_id IS NOT NULL"), "order_id", how
    )
    return joined.fillna(0, ["shipments", "delivered_shipments"])


def _all_delivered() -> Column:
    return expr("shipments > 0 AND delivered_shipments = shipments")
