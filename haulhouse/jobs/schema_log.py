"""Log schema changes and alert on every new column so that schema drift does not go unnoticed."""

import hashlib
import logging
from collections.abc import Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit

from haulhouse.functions.times import timestamp_literal
from haulhouse.jobs.stages import run_in_parallel
from haulhouse.lakehouse import Lakehouse
from haulhouse.plans import drift
from haulhouse.run import Run
from haulhouse.sources.schemas import ADDED, SchemaChange
from haulhouse.sources.tables import Metrics, PartitionedTable

log = logging.getLogger(__name__)


def write_evolving(
    lake: Lakehouse,
    run: Run,
    table: PartitionedTable,
    df: DataFrame,
    metrics: Metrics | None = None,
    alert: bool = False,
    **partition: Any,
) -> dict[str, Any]:
    """Overwrite a partition with schema evolution, logging any new columns first.

    Set `alert` for the table where columns first enter the lakehouse. Downstream tables only log them.
    """
    log_new_columns(lake, run, table.path, table.new_columns(df, **partition), alert)
    return table.replace(df, metrics, **partition)


def log_new_columns(
    lake: Lakehouse,
    run: Run,
    path: str,
    new_columns: Sequence[SchemaChange],
    alert: bool = False,
) -> None:
    """Log the columns about to be added to the table at `path`. Each column is logged only once across runs."""
    if new_columns:
        table_name = path.rpartition("/")[2]
        run_in_parallel(
            lake.spark,
            *(
                partial(_log_new_column, lake, run, table_name, change, alert)
                for change in new_columns
            ),
        )


def _log_new_column(
    lake: Lakehouse, run: Run, table: str, change: SchemaChange, alert: bool
) -> None:
    entry_id = f"{table}-{hashlib.sha256(change.column_name.encode()).hexdigest()[:16]}"
    if (lake.schema_alerts if alert else lake.schema_log).exists(entry=entry_id):
        return
    log.warning("New column in %s: %s", table, change.column_name)
    entry_df = lake.spark.range(1, numPartitions=1).select(
        lit(table).alias("source_system"),
        timestamp_literal(run.clock).alias("observed_at"),
        *(
            lit(value).cast("string").alias(name)
            for name, value in change._asdict().items()
        ),
        lit(False).alias("needs_review"),
    )
    _append(lake, entry_id, entry_df, "table_write", alert)


def log_feed_changes(lake: Lakehouse, run: Run, feed_schemas: DataFrame) -> int:
    """Log changes between observed source schemas, skipping those already logged by another run."""
    entry_id = f"feeds-{run.run_id}"
    changes = drift.detect_schema_changes(feed_schemas)
    if lake.schema_log.exists():
        logged_changes = lake.schema_log.read().filter(col("entry") != entry_id)
        changes = changes.join(
            logged_changes, ["source_system", "observed_at", "column_name"], "left_anti"
        )
    return _append(lake, entry_id, changes, "feed_check")


def _append(
    lake: Lakehouse,
    entry_id: str,
    changes: DataFrame,
    detected_by: str,
    alert: bool = True,
) -> int:
    write_stats = lake.schema_log.replace(
        changes.withColumn("detected_by", lit(detected_by)), entry=entry_id
    )
    if alert:
        additions = lake.schema_log.read(entry=entry_id).filter(
            col("change_type") == ADDED
        )
        message = format_string(
            "New column %s (%s) in %s", "column_name", "new_type", "source_system"
        )
        alerts = additions.select(
            "source_system", "observed_at", "column_name", message.alias("message")
        )
        lake.schema_alerts.replace(alerts, entry=entry_id)
    return write_stats["rows"]
