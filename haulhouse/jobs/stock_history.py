"""Maintain daily inventory history: backfill missed runs and restate days affected by late-arriving reports."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, lit, pmod, sequence

from haulhouse.functions.times import CALENDAR_START
from haulhouse.jobs import progress
from haulhouse.lakehouse import Lakehouse
from haulhouse.operators.joins import lookup_join
from haulhouse.operators.lineage import discard, materialise_and_measure
from haulhouse.plans import facts, inventory
from haulhouse.run import Run
from haulhouse.sources import folders
from haulhouse.sources.extents import Extent
from haulhouse.sources.feeds import INVENTORY

# Each task writes BLOCK_DAYS days of snapshots for a bucket of products sized to about ROWS_PER_TASK rows.
BLOCK_DAYS = 14
ROWS_PER_TASK = 2_000_000

_ONE_DAY = timedelta(days=1)
_REPORT_KEY = [*inventory.INVENTORY_KEYS, "snapshot_date"]


def maintain(lake: Lakehouse, run: Run) -> int:
    """Sync every stock day in `fact_inventory` with the run's Silver inventory. Returns the number of days written.

    Each day is stored in the next day's load date partition. Only days that are missing or affected by
    new reports are written. An initial load or a rebuild writes all days.
    """
    reports = lake.silver("silver_inventory").read(load_date=run.load_date)
    fact_table = lake.fact("fact_inventory")
    checkpoint_paths = sorted(
        folders.glob_paths(lake.spark, f"{_checkpoint_dir(lake)}/*.json")
    )
    applied_extent = (
        Extent.from_json(folders.read_text(lake.spark, checkpoint_paths[-1]))
        if checkpoint_paths and not run.rebuild
        else None
    )
    extent = progress.read_checkpoint(lake, reports)
    is_incremental = (
        applied_extent is not None
        and extent is not None
        and extent.includes(applied_extent)
    )

    existing_days = {
        date.fromisoformat(load_date) - _ONE_DAY
        for load_date in fact_table.partitions()
    }
    last_day = max(existing_days | {run.stock_day}) if is_incremental else run.stock_day
    periods, lookback_days = materialise_and_measure(
        inventory.stock_periods(reports, CALENDAR_START, last_day),
        F.max(datediff(lit(last_day), "first_day")),
    )
    days_to_write = {
        last_day - offset * _ONE_DAY for offset in range((lookback_days or 0) + 1)
    }
    if is_incremental:
        days_to_write = (days_to_write - existing_days) | _get_affected_dates(
            periods, lake.read_extent(INVENTORY, extent, beyond=applied_extent)
        )
    if days_to_write:
        fact_table.replace_each(
            _build_history(lake, periods, min(days_to_write), last_day),
            [day + _ONE_DAY for day in days_to_write],
        )
    discard(periods)
    if extent is not None and extent != applied_extent:
        folders.create_text(
            lake.spark,
            f"{_checkpoint_dir(lake)}/{len(checkpoint_paths):08d}.json",
            extent.to_json(),
        )
    return len(days_to_write)


def _build_history(
    lake: Lakehouse, periods: DataFrame, since: date, last_day: date
) -> DataFrame:
    """Build fact rows from `since` onwards. Periods are exploded into days only after the key lookups and shuffle."""
    dimensions = (
        lake.dimension(name).read() for name in ("dim_product", "dim_warehouse")
    )
    period_blocks = inventory.split_periods_into_blocks(
        facts.with_stock_keys(periods, *dimensions), since, BLOCK_DAYS
    )
    num_inventory_keys = periods.filter(col("last_day") == last_day).count()
    num_blocks = (last_day - since).days // BLOCK_DAYS + 1
    num_buckets = max(1, math.ceil(num_inventory_keys * BLOCK_DAYS / ROWS_PER_TASK))
    partition_id = col("block") * num_buckets + pmod(
        F.hash("product_id"), lit(num_buckets)
    )
    repartitioned_df = period_blocks.repartitionById(
        num_blocks * num_buckets, partition_id
    )
    return facts.to_stock_fact(
        inventory.build_snapshot_history(
            repartitioned_df, since, carried=facts.STOCK_SURROGATE_KEYS
        )
    )


def _get_affected_dates(periods: DataFrame, new_reports: DataFrame) -> set[date]:
    """Return the dates on which a new report is the latest for its inventory key. The calendar bounds the result size."""
    affected_periods = lookup_join(
        periods, new_reports.select(_REPORT_KEY).distinct(), _REPORT_KEY, "left_semi"
    )
    date_ranges = affected_periods.select("first_day", "last_day").distinct()
    return {
        day
        for (day,) in date_ranges.select(explode(sequence("first_day", "last_day")))
        .distinct()
        .collect()
    }


def _checkpoint_dir(lake: Lakehouse) -> str:
    return f"{lake.control_dir}/progress/stock_history"
