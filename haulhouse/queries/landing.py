"""Landing zone ingestion queries and load audit metrics."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulhouse.jobs import landing, watermarks
from haulhouse.jobs.stages import run_in_parallel
from haulhouse.plans import dimensions, loads
from haulhouse.queries.datasets import LAST_RUN, NEXT_RUN, Datasets
from haulhouse.run import Run
from haulhouse.sources import drop_files, order_pages
from haulhouse.sources.feeds import (
    CARRIERS,
    INVENTORY,
    MASTER_DATA,
    ORDERS,
    SOURCES,
    TRACKING,
    UNKNOWN_FIELDS,
    Source,
)


def land_order_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land typed order records from the pending API pages, keeping those newer than the last run's watermark."""
    data = Datasets(spark, data_dir)
    lake = data.lakehouse()
    watermarks.start_from(lake, ORDERS, LAST_RUN.clock)
    landing.land_order_pages(lake, NEXT_RUN, data.raw("order_api_pages"))
    return lake.landed(ORDERS).read().drop("run_id", UNKNOWN_FIELDS)


def land_tracking_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land scans from the tracking drop folder, regardless of each file's column order."""
    return _land_drop_files(Datasets(spark, data_dir), TRACKING)


def land_master_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land customer and product rows from the master data drop folder."""
    return _land_drop_files(Datasets(spark, data_dir), MASTER_DATA)


def land_inventory_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land two inventory extracts: a full load in early June, then an incremental load of later changes."""
    lake = Datasets(spark, data_dir).lakehouse()
    first_extract_ts = datetime(2024, 6, 3, 6)
    for run in (
        Run(first_extract_ts, "1", ingested_through=first_extract_ts),
        Run(LAST_RUN.clock, "2"),
    ):
        landing.land_increment(
            lake,
            run,
            INVENTORY,
            lake.read_bronze(INVENTORY, run).drop("ingestion_timestamp"),
        )
    return (
        lake.landed(INVENTORY)
        .read()
        .select(col("run_id").cast("int").alias("run_no"), *INVENTORY.schema.names)
    )


def land_carrier_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest carrier snapshot as a full load."""
    data = Datasets(spark, data_dir)
    lake = data.lakehouse()
    snapshot_df = dimensions.get_latest_carrier_snapshot(
        data.raw("carrier_master")
    ).drop("ingestion_timestamp")
    landing.land_whole(lake, LAST_RUN, CARRIERS, snapshot_df)
    return lake.landed(CARRIERS).read().select("run_id", *CARRIERS.schema.names)


def landing_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rejected API page and file line, with its raw text so it can be corrected."""
    data = Datasets(spark, data_dir)
    lake = data.lakehouse()

    def log_errors(source: Source) -> None:
        if source is ORDERS:
            errors = order_pages.errors(order_pages.parse(data.raw("order_api_pages")))
        else:
            errors = drop_files.extract_errors(
                drop_files.parse(data.drop_lines(source), source.schema)
            )
        landing.log_errors(lake, NEXT_RUN, source, errors)

    run_in_parallel(
        spark,
        *(partial(log_errors, source) for source in (ORDERS, TRACKING, MASTER_DATA))
    )
    return lake.landing_errors.read().select(
        "source_system", "origin", "reason", "raw_text"
    )


def landing_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all five sources have landed for each daily run, so the Bronze load can start."""
    return loads.check_landing_completeness(
        Datasets(spark, data_dir).raw("copy_attempts")
    )


def source_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the watermarks and late-arriving row count per load for both incremental sources."""
    return watermarks.rebuild(Datasets(spark, data_dir).lakehouse(), LAST_RUN)


def source_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per source and day, flagging missing loads and volume anomalies."""
    data = Datasets(spark, data_dir)
    sources = {name: data.raw(source.raw_table) for name, source in SOURCES.items()}
    return loads.volume_check(sources, LAST_RUN.load_date)


def _land_drop_files(data: Datasets, source: Source) -> DataFrame:
    lake = data.lakehouse()
    landing.land_drop(lake, NEXT_RUN, source, data.drop_lines(source))
    return lake.landed(source).read().drop("run_id", UNKNOWN_FIELDS)
