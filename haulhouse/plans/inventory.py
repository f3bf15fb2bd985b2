"""Build stock movements and full daily snapshots from incremental inventory extracts.

An inventory key identifies a product in a warehouse. Extracts are first deduplicated to one report
per key and day, so the size of each window partition is bounded by the number of calendar days.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from haulhouse.functions.numbers import percent
from haulhouse.functions.times import date_literal
from haulhouse.operators.joins import union_all
from haulhouse.operators.latest import latest_per_key
from haulhouse.operators.upserts import split_affected

INVENTORY_KEYS = ["product_id", "warehouse_id"]
MOVEMENT_COLUMNS = ["units_received", "units_dispatched"]

# Ordering columns used to select the latest version of a daily report.
VERSION_ORDER = ["updated_at", "ingestion_timestamp"]


def below_reorder() -> Column:
    """Return whether stock is strictly below the reorder threshold, or false if either value is null."""
    return expr("(stock_on_hand < reorder_threshold) IS TRUE")


def get_latest_daily_reports(extracts: DataFrame) -> DataFrame:
    """Return the latest report per inventory key and day, filling null movements with 0."""
    return latest_per_key(
        extracts, [*INVENTORY_KEYS, "snapshot_date"], VERSION_ORDER
    ).fillna(0, MOVEMENT_COLUMNS)


def build_movements(extracts: DataFrame, load_date: date) -> DataFrame:
    """Compute each daily report's opening stock, closing stock and variance between counted and book stock."""
    inventory_window = Window.partitionBy(*INVENTORY_KEYS).orderBy("snapshot_date")
    is_first = isnull(lag("snapshot_date").over(inventory_window))
    opening_stock = when(is_first, expr("stock_on_hand - net_movement")).otherwise(
        lag("stock_on_hand").over(inventory_window)
    )
    return (
        get_latest_daily_reports(extracts)
        .withColumn("net_movement", expr("bigint(units_received) - units_dispatched"))
        .withColumn("opening_stock", opening_stock)
        .withColumn("closing_stock", expr("opening_stock + net_movement"))
        .withColumns(
            {
                "stock_variance": expr("stock_on_hand - closing_stock"),
                "load_date": lit(load_date),
            }
        )
    )


def merge_movements(
    existing_movements: DataFrame, new_extracts: DataFrame, load_date: date
) -> DataFrame:
    """Merge new extracts into existing movements. Equivalent to running `build_movements` on all extracts."""
    affected, unaffected = split_affected(
        existing_movements, new_extracts, INVENTORY_KEYS
    )
    recomputed = build_movements(
        union_all([new_extracts, affected]).select(new_extracts.columns), load_date
    )
    return union_all([recomputed, unaffected.withColumn("load_date", lit(load_date))])


def count_accuracy(movements: DataFrame) -> DataFrame:
    """Compute how often counted stock matches book stock, and the units lost or found, per warehouse and month.

    The first count for an inventory key sets its opening balance, so only counts with a previous count are included.
    """
    variance = col("stock_variance")
    previous_count = lag("stock_on_hand").over(
        Window.partitionBy(*INVENTORY_KEYS).orderBy("snapshot_date")
    )
    monthly_totals = (
        movements.withColumn("earlier_count", previous_count)
        .dropna(subset=["earlier_count", "stock_variance"])
        .groupBy("warehouse_id", trunc("snapshot_date", "month").alias("month_start"))
        .agg(
            count("*").alias("counts"),
            count_if(variance == 0).alias("matching_counts"),
            F.sum(greatest(-variance, lit(0))).alias("units_lost"),
            F.sum(greatest(variance, lit(0))).alias("units_found"),
        )
    )
    return monthly_totals.withColumn(
        "accuracy_rate", percent("matching_counts", "counts")
    )


def get_stock_as_of(reports: DataFrame, as_of_date: date) -> DataFrame:
    """Return end-of-day stock per inventory key, forward-filled from its latest report on or before `as_of_date`.

    Accepts daily reports or raw extracts, since report versions are deduplicated in the same step.
    """
    latest_reports = latest_per_key(
        reports.filter(col("snapshot_date") <= as_of_date),
        INVENTORY_KEYS,
        ["snapshot_date", *VERSION_ORDER],
    )
    return _to_snapshot(
        latest_reports.fillna(0, MOVEMENT_COLUMNS).withColumn(
            "stock_date", lit(as_of_date)
        )
    )


def stock_periods(reports: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Add each daily report's validity period (`first_day`, `last_day`, `days`), clipped to the date range.

    Any sum over daily snapshots can be computed from these periods, which have far fewer rows.
    Movements reported before `start_date` are set to 0.
    """
    next_report_date = lead("snapshot_date").over(
        Window.partitionBy(*INVENTORY_KEYS).orderBy("snapshot_date")
    )
    in_range = col("snapshot_date") >= date_literal(start_date)
    periods = reports.filter(col("snapshot_date") <= end_date).withColumns(
        {
            "first_day": greatest("snapshot_date", date_literal(start_date)),
            "last_day": coalesce(date_sub(next_report_date, 1), lit(end_date)),
            "below_reorder": below_reorder(),
            **{
                name: when(in_range, col(name)).otherwise(0)
                for name in MOVEMENT_COLUMNS
            },
        }
    )
    return periods.withColumn("days", datediff("last_day", "first_day") + 1).filter(
        "days > 0"
    )


def split_periods_into_blocks(
    periods: DataFrame, start_date: date, block_days: int
) -> DataFrame:
    """Split periods from `start_date` onwards at every `block_days` boundary, adding a zero-based `block` index."""
    range_start = date_literal(start_date)
    clipped_periods = periods.filter(col("last_day") >= range_start).withColumn(
        "first_day", greatest("first_day", range_start)
    )
    first_block, last_block = (
        floor(datediff(date_column, range_start) / block_days).cast("int")
        for date_column in ("first_day", "last_day")
    )
    block_start = date_add(range_start, col("block") * block_days)
    split_periods = clipped_periods.withColumn(
        "block", explode(sequence(first_block, last_block))
    ).withColumns(
        {
            "first_day": greatest("first_day", block_start),
            "last_day": least("last_day", date_add(block_start, block_days - 1)),
        }
    )
    return split_periods.withColumn("days", datediff("last_day", "first_day") + 1)


def build_snapshot_history(
    periods: DataFrame, start_date: date = date.min, carried: Sequence[str] = ()
) -> DataFrame:
    """Explode periods into full daily snapshots from `start_date` onwards, passing through the `carried` columns."""
    stock_date = explode(
        sequence(greatest("first_day", date_literal(start_date)), "last_day")
    )
    return _to_snapshot(
        periods.filter(col("last_day") >= date_literal(start_date)).withColumn(
            "stock_date", stock_date
        ),
        carried,
    )


def low_stock_spells(periods: DataFrame, end_date: date) -> DataFrame:
    """Return each streak of consecutive days on which an inventory key was below its reorder threshold."""
    # Gaps and islands: periods in the same streak share a running count of periods not below the threshold.
    streak_id = count_if(~col("below_reorder")).over(
        Window.partitionBy(*INVENTORY_KEYS).orderBy("snapshot_date")
    )
    return (
        periods.withColumn("spell", streak_id)
        .filter("below_reorder")
        .groupBy(*INVENTORY_KEYS, "spell")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.sum("days").cast("int").alias("spell_days"),
            F.min("stock_on_hand").alias("lowest_stock"),
            F.sum(expr("if(stock_on_hand <= 0, days, 0)"))
            .cast("int")
            .alias("stockout_days"),
        )
        .withColumn("ongoing", col("last_day") == end_date)
        .drop("spell")
    )


def _to_snapshot(daily_stock: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Select the snapshot columns, carrying stock forward but counting movements only on their report date."""
    return daily_stock.select(
        *INVENTORY_KEYS,
        "stock_date",
        col("snapshot_date").alias("reported_date"),
        "stock_on_hand",
        "reorder_threshold",
        *(
            expr(f"if(snapshot_date = stock_date, {name}, 0) AS {name}")
            for name in MOVEMENT_COLUMNS
        ),
        below_reorder().alias("below_reorder"),
        *carried,
    )
