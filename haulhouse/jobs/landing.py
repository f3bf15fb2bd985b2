"""Landing layer: write each source's new rows as Parquet, organised by source and run ID.

Malformed pages and lines go to the error table and never fail a run. A retry overwrites only its own run's
data and errors. Each job returns the number of rows it landed.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulhouse.jobs import watermarks
from haulhouse.jobs.stages import run_in_parallel
from haulhouse.lakehouse import Lakehouse
from haulhouse.operators.lineage import discard, materialise
from haulhouse.plans.loads import WATERMARK_COLUMNS
from haulhouse.run import Run
from haulhouse.sources import drop_files, order_pages
from haulhouse.sources.databases import filter_after_watermark
from haulhouse.sources.feeds import ORDERS, SOURCES, Source
from haulhouse.sources.tables import rebalance_for_write, create_empty_df


class MissingSourcesError(RuntimeError):
    """Raised when Bronze ingestion cannot start because some sources have not landed."""


def land_order_pages(lake: Lakehouse, run: Run, pages: DataFrame) -> int:
    """Parse order API pages and land the records newer than the watermark."""
    parsed_df = materialise(order_pages.parse(pages))
    row_count, _ = run_in_parallel(
        lake.spark,
        partial(land_increment, lake, run, ORDERS, order_pages.records(parsed_df)),
        partial(log_errors, lake, run, ORDERS, order_pages.errors(parsed_df)),
    )
    discard(parsed_df)
    return row_count


def land_drop(lake: Lakehouse, run: Run, source: Source, lines: DataFrame) -> int:
    """Parse and land the lines from a source's CSV drop folder."""
    parsed_df = materialise(drop_files.parse(lines, source.schema))
    row_count, _ = run_in_parallel(
        lake.spark,
        partial(land_whole, lake, run, source, drop_files.extract_records(parsed_df)),
        partial(log_errors, lake, run, source, drop_files.extract_errors(parsed_df)),
    )
    discard(parsed_df)
    return row_count


def land_whole(lake: Lakehouse, run: Run, source: Source, rows: DataFrame) -> int:
    """Land all rows as a full load, including unchanged rows."""
    return lake.landed(source).replace(rows, run_id=run.run_id)["rows"]


def land_nothing(lake: Lakehouse, run: Run, source: Source) -> int:
    """Land an empty batch for a source with no data, using its last known schema."""
    schema = lake.landed(source).schema() or StructType(
        [*source.provenance, *source.schema]
    )
    return land_whole(lake, run, source, create_empty_df(lake.spark, schema))


def land_increment(lake: Lakehouse, run: Run, source: Source, rows: DataFrame) -> int:
    """Land rows updated after the stored watermark, advancing it only after the write succeeds."""
    table = lake.landed(source)
    if watermarks.is_advanced(lake, run, source):
        # This run already advanced the watermark, so filtering again would overwrite its rows with an empty batch.
        return table.read(run_id=run.run_id).count()
    watermark_column = WATERMARK_COLUMNS[source.name]
    watermark = watermarks.get_watermark(lake, source)
    metrics = {"newest": F.max(watermark_column).cast("string")}
    write_stats = table.replace(
        filter_after_watermark(rows, watermark_column, watermark),
        metrics,
        run_id=run.run_id,
    )
    if write_stats["newest"] is not None:
        watermark = datetime.fromisoformat(write_stats["newest"])
    watermarks.advance(lake, run.run_id, source, watermark)
    return write_stats["rows"]


def log_errors(lake: Lakehouse, run: Run, source: Source, errors: DataFrame) -> int:
    """Write a source's rejected pages or lines to the error table."""
    return lake.landing_errors.replace(
        rebalance_for_write(errors), source_system=source.name, run_id=run.run_id
    )["rows"]


def require_all_landed(lake: Lakehouse, run: Run) -> None:
    """Raise unless all five sources have landed in this run. An empty batch counts as landed."""
    missing = [
        name
        for name, source in SOURCES.items()
        if not lake.landed(source).exists(run_id=run.run_id)
    ]
    if missing:
        raise MissingSourcesError(
            f"Run {run.run_id} has not landed {', '.join(missing)}"
        )
