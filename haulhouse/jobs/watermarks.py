"""Manage the control table that stores the high watermark of each incremental source."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from haulhouse.functions.times import timestamp_literal
from haulhouse.jobs.stages import run_in_parallel
from haulhouse.lakehouse import Lakehouse
from haulhouse.operators.joins import union_all
from haulhouse.operators.lineage import materialise
from haulhouse.plans import loads
from haulhouse.run import Run
from haulhouse.sources.feeds import SOURCES, Source

# Placeholder run id for watermarks that were not produced by a landing run.
_INITIAL_RUN_ID = "starting_point"

_INCREMENTAL_SOURCES = [SOURCES[name] for name in loads.WATERMARK_COLUMNS]


def get_watermark(lake: Lakehouse, source: Source) -> datetime | None:
    """Return the source's maximum watermark across all runs, so it never moves backwards."""
    if not lake.watermarks.exists(source_system=source.name):
        return None
    return (
        lake.watermarks.read(source_system=source.name)
        .agg(F.max("watermark"))
        .collect()[0][0]
    )


def is_advanced(lake: Lakehouse, run: Run, source: Source) -> bool:
    """Return whether this run has already stored its watermark."""
    return lake.watermarks.exists(source_system=source.name, run_id=run.run_id)


def advance(
    lake: Lakehouse, run_id: str, source: Source, watermark: datetime | None
) -> None:
    """Store the watermark that a run has reached."""
    watermark_df = lake.spark.range(1, numPartitions=1).select(
        timestamp_literal(watermark).alias("watermark")
    )
    lake.watermarks.replace(watermark_df, source_system=source.name, run_id=run_id)


def start_from(lake: Lakehouse, source: Source, watermark: datetime | None) -> None:
    """Set the initial watermark, marking all data up to `watermark` as loaded."""
    advance(lake, _INITIAL_RUN_ID, source, watermark)


def start_from_bronze(lake: Lakehouse, run: Run, source: Source) -> None:
    """Set the initial watermark to the source's latest timestamp in Bronze."""
    _initialise_from_latest(
        lake,
        source,
        lake.read_bronze(source, run),
        loads.WATERMARK_COLUMNS[source.name],
    )


def restore(lake: Lakehouse, run: Run) -> dict[str, datetime | None]:
    """Restore the watermarks of all incremental sources from Bronze and return them by source name."""
    for source in _INCREMENTAL_SOURCES:
        start_from_bronze(lake, run, source)
    return {source.name: get_watermark(lake, source) for source in _INCREMENTAL_SOURCES}


def rebuild(lake: Lakehouse, run: Run) -> DataFrame:
    """Restore the watermarks from Bronze and return the watermark history per load."""
    updates_df = union_all(
        loads.select_update_times(source.name, lake.read_bronze(source, run))
        for source in _INCREMENTAL_SOURCES
    )
    history_df = materialise(loads.build_watermark_history(updates_df))

    def store_watermark(source: Source) -> None:
        _initialise_from_latest(
            lake,
            source,
            history_df.filter(col("source_system") == source.name),
            "watermark_after",
        )

    run_in_parallel(
        lake.spark,
        *(partial(store_watermark, source) for source in _INCREMENTAL_SOURCES)
    )
    return loads.with_stale_row_counts(history_df, updates_df)


def _initialise_from_latest(
    lake: Lakehouse, source: Source, df: DataFrame, watermark_column: str
) -> None:
    watermark_df = df.agg(F.max(watermark_column).alias("watermark"))
    lake.watermarks.replace(
        watermark_df, source_system=source.name, run_id=_INITIAL_RUN_ID
    )
