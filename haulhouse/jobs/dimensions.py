"""Dimension load jobs. Each overwrites the entire dimension table and returns its row count."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from haulhouse.jobs import progress
from haulhouse.lakehouse import Lakehouse
from haulhouse.operators.versions import changed_after, merge_versions
from haulhouse.plans import dimensions
from haulhouse.plans.dimensions import MasterEntity
from haulhouse.run import Run
from haulhouse.sources.feeds import CARRIERS, MASTER_DATA

log = logging.getLogger(__name__)


def merge_master(
    lake: Lakehouse, run: Run, entity: MasterEntity, full_copy: DataFrame | None = None
) -> int:
    """Merge the latest master record for each customer or product into its SCD Type 2 dimension.

    Expired versions and their replacements are committed together, and reruns add no versions. The merge is
    skipped if the load date precedes the dimension's latest change, since it would rewrite history.

    Records missing from Bronze are not expired. If `full_copy`, a full snapshot of the master feed, is
    provided, it is merged instead and any ids missing from it are expired.
    """
    table = lake.dimension(entity.table)
    existing = table.read() if table.exists() else None
    if existing is not None and changed_after(existing, run.load_date):
        log.warning(
            "Skipping the merge of %s: %s holds later changes",
            run.load_date,
            entity.table,
        )
        return existing.count()
    if full_copy is not None:
        updates = entity.rows(full_copy).withColumn("start_date", lit(run.load_date))
        return table.replace(
            merge_versions(
                entity.dimension, updates, existing, close_missing_on=run.load_date
            )
        )["rows"]
    increment = progress.get_increment(lake, run, MASTER_DATA, existing)
    if increment.is_empty:
        return existing.count()
    master_data = (
        increment.arrived
        if _arrived_in_order(lake, increment)
        else lake.read_extent(MASTER_DATA, increment.extent)
    )
    updates = entity.rows(master_data).withColumn("start_date", lit(run.load_date))
    rows_written = table.replace(merge_versions(entity.dimension, updates, existing))[
        "rows"
    ]
    progress.save_checkpoint(lake, table.read(), increment.extent)
    return rows_written


def _arrived_in_order(lake: Lakehouse, increment: progress.Increment) -> bool:
    """Check that all new rows have later ingestion timestamps than those already merged, so they take precedence."""
    if (
        increment.applied is None
        or increment.extent.batches == increment.applied.batches
    ):
        return True
    max_applied_ts = (
        lake.read_extent(MASTER_DATA, increment.applied)
        .agg(F.max("ingestion_timestamp"))
        .scalar()
    )
    return increment.arrived.filter(
        col("ingestion_timestamp") <= max_applied_ts
    ).isEmpty()


def rebuild_history(lake: Lakehouse, run: Run, entity: MasterEntity) -> int:
    """Rebuild an SCD Type 2 dimension from the full daily history of ingested master data."""
    history = dimensions.history(entity, lake.read_bronze(MASTER_DATA, run))
    return lake.dimension(entity.table).replace(history)["rows"]


def load_carriers(lake: Lakehouse, run: Run, keep_departed: bool = True) -> int:
    """Overwrite the carrier dimension, by default retaining carriers missing from newer snapshots."""
    snapshots = lake.read_bronze(CARRIERS, run)
    carriers = dimensions.carriers(
        (
            snapshots
            if keep_departed
            else dimensions.get_latest_carrier_snapshot(snapshots)
        ),
        run.load_date,
    )
    return lake.dimension("dim_carrier").replace(carriers)["rows"]


def load_warehouses(lake: Lakehouse, warehouse_master: DataFrame) -> int:
    """Overwrite the warehouse dimension."""
    return lake.dimension("dim_warehouse").replace(
        dimensions.warehouses(warehouse_master)
    )["rows"]
