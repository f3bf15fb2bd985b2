"""Silver layer: cleansed snapshots of orders, shipments and stock, one per load date.

Each job's output covers all Bronze data visible to the run. A job overwrites only its own load date partition
and returns the counts collected during the write. New batches are merged incrementally into the latest
snapshot, so historical Bronze rows are read only on an initial load or a rebuild.
"""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, least

from haulhouse.functions.times import timestamp_literal
from haulhouse.jobs import progress
from haulhouse.jobs.schema_log import log_new_columns, write_evolving
from haulhouse.jobs.stages import chain_steps, run_in_parallel
from haulhouse.lakehouse import Lakehouse
from haulhouse.operators.joins import union_all
from haulhouse.operators.lineage import intermediate_results
from haulhouse.operators.skew import hot_keys
from haulhouse.plans import inventory, orders, shipments
from haulhouse.run import Run
from haulhouse.sources.feeds import INVENTORY, ORDERS, TRACKING, Source
from haulhouse.sources.tables import Metrics, rebalance_for_write

TABLES = (
    "silver_orders",
    "orders_at_risk",
    "orders_quarantine",
    "silver_shipments",
    "silver_inventory",
)

Counts = dict[str, int]


def cleanse_orders(lake: Lakehouse, run: Run) -> Counts:
    """Write the order snapshot, at-risk list and quarantine table, and count the valid Bronze events."""
    (order_counts, at_risk_counts), quarantine_counts, event_count = run_in_parallel(
        lake.spark,
        chain_steps(
            partial(write_orders, lake, run), partial(write_orders_at_risk, lake, run)
        ),
        partial(write_quarantine, lake, run),
        lake.read_bronze(ORDERS, run).count,
    )
    return (
        {"valid": event_count - quarantine_counts["quarantined"]}
        | quarantine_counts
        | order_counts
        | at_risk_counts
    )


def write_orders(lake: Lakehouse, run: Run) -> Counts:
    """Write the order snapshot, with one row per order."""
    increment = _get_increment(lake, run, ORDERS, "silver_orders")
    if increment.stored is None:
        snapshot = orders.build_snapshot(increment.arrived, run)
    else:
        snapshot = orders.merge_snapshot(increment.stored, increment.arrived, run)
    return {
        "kept": _write_with_checkpoint(lake, run, "silver_orders", snapshot, increment)[
            "rows"
        ]
    }


def write_quarantine(lake: Lakehouse, run: Run) -> Counts:
    """Quarantine order events that are missing a required field."""
    increment = _get_increment(lake, run, ORDERS, "orders_quarantine")
    quarantine_ts = timestamp_literal(run.clock)
    quarantine_df = orders.build_quarantine(increment.arrived, quarantine_ts)
    if increment.stored is not None:
        quarantine_df = union_all(
            [quarantine_df, increment.stored.withColumn("quarantine_ts", quarantine_ts)]
        )
    return {
        "quarantined": _write_with_checkpoint(
            lake,
            run,
            "orders_quarantine",
            rebalance_for_write(quarantine_df),
            increment,
        )["rows"]
    }


def write_orders_at_risk(lake: Lakehouse, run: Run) -> Counts:
    """Overwrite the load date's at-risk list with the flagged orders from the stored snapshot.

    `first_listed_at` is preserved while an order remains at risk, so its alert is raised only once.
    """
    table = lake.silver("orders_at_risk")
    at_risk_orders = orders.at_risk(
        lake.silver("silver_orders").read(load_date=run.load_date), run.clock
    )
    first_listed_at = col("at_risk_logged_at")
    if (previous_df := table.read_latest(run.load_date)) is not None:
        at_risk_orders = at_risk_orders.join(
            previous_df.select("order_id", "first_listed_at"), "order_id", "left"
        )
        first_listed_at = least("first_listed_at", "at_risk_logged_at")
    write_stats = table.replace(
        at_risk_orders.withColumn("first_listed_at", first_listed_at),
        load_date=run.load_date,
    )
    return {"at_risk": write_stats["rows"]}


def backfill_orders(lake: Lakehouse, first_day: date, last_day: date) -> int:
    """Backfill order snapshots as of each morning in a range of load dates, reading Bronze once."""
    if last_day < first_day:
        raise ValueError(f"The range from {first_day} to {last_day} is empty")
    last_run = Run.morning_of(last_day)
    table = lake.silver("silver_orders")
    if first_day == last_day:
        return write_orders(lake, replace(last_run, rebuild=True))["kept"]
    load_dates = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    with intermediate_results():
        snapshots = orders.build_daily_snapshots(
            lake.read_bronze(ORDERS, last_run), first_day, last_day
        )
        log_new_columns(lake, last_run, table.path, table.new_columns(snapshots))
        return table.replace_each(snapshots, load_dates)


def write_shipments(lake: Lakehouse, run: Run) -> Counts:
    """Write one cleansed row per tracking scan. The carrier dimension must be loaded first."""
    increment = _get_increment(lake, run, TRACKING, "silver_shipments")
    carriers = lake.dimension("dim_carrier").read()
    if increment.stored is None:
        events = shipments.build_events(
            increment.arrived,
            carriers,
            run.load_date,
            hot=hot_keys(increment.arrived, ["shipment_id"]),
        )
    else:
        events = shipments.merge_events(
            increment.stored, increment.arrived, carriers, run.load_date
        )
    metrics = {
        "delivered": count_if(col("event_type_std") == "DELIVERED"),
        "breached": count_if("sla_breached"),
    }
    counts = _write_with_checkpoint(
        lake, run, "silver_shipments", events, increment, metrics
    )
    return {"written": counts.pop("rows"), **counts}


def write_milestones(lake: Lakehouse, run: Run) -> Counts:
    """Aggregate the load date's stored scans into one row per shipment for downstream analysis."""
    events = lake.silver("silver_shipments").read(load_date=run.load_date)
    milestones = shipments.aggregate_milestones(shipments.events_to_scans(events))
    return {
        "written": lake.silver("shipment_milestones").replace(
            milestones, load_date=run.load_date
        )["rows"]
    }


def write_inventory(lake: Lakehouse, run: Run) -> Counts:
    """Write the daily stock movements."""
    increment = _get_increment(lake, run, INVENTORY, "silver_inventory")
    if increment.stored is None:
        movements = inventory.build_movements(increment.arrived, run.load_date)
    else:
        movements = inventory.merge_movements(
            increment.stored, increment.arrived, run.load_date
        )
    return {
        "written": _write_with_checkpoint(
            lake, run, "silver_inventory", movements, increment
        )["rows"]
    }


def _get_increment(
    lake: Lakehouse, run: Run, source: Source, name: str
) -> progress.Increment:
    return progress.get_increment(
        lake, run, source, lake.silver(name).read_latest(run.load_date)
    )


def _write_with_checkpoint(
    lake: Lakehouse,
    run: Run,
    name: str,
    rows: DataFrame,
    increment: progress.Increment,
    metrics: Metrics | None = None,
) -> Counts:
    table = lake.silver(name)
    counts = write_evolving(lake, run, table, rows, metrics, load_date=run.load_date)
    progress.save_checkpoint(
        lake, table.read(load_date=run.load_date), increment.extent
    )
    return counts
