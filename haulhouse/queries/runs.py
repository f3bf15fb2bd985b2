"""End-to-end pipeline runs, each returning the results it wrote to the lakehouse."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulhouse.functions.times import timestamp_literal
from haulhouse.jobs import bronze, gold, runs, silver, watermarks
from haulhouse.jobs.reports import Reports
from haulhouse.jobs.stages import run_in_parallel
from haulhouse.operators.joins import union_all
from haulhouse.operators.lineage import materialise
from haulhouse.plans import dashboards
from haulhouse.queries.datasets import LAST_RUN, NEXT_RUN, FAST_RETRIES, Datasets
from haulhouse.run import Run
from haulhouse.sources.feeds import INVENTORY, MASTER_DATA, ORDERS, RAW_TABLES, TRACKING
from haulhouse.sources.tables import create_empty_df


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process pending API pages and files through to Gold and return control totals for the Silver and Gold tables."""
    datasets = Datasets(spark, data_dir)
    lake = datasets.lakehouse()
    run_in_parallel(
        spark,
        partial(watermarks.start_from, lake, ORDERS, LAST_RUN.clock),
        partial(watermarks.start_from_bronze, lake, LAST_RUN, INVENTORY),
    )
    inputs = runs.DailyInputs(
        order_pages=datasets.raw("order_api_pages"),
        tracking_lines=datasets.drop_lines(TRACKING),
        master_lines=datasets.drop_lines(MASTER_DATA),
        inventory=datasets.raw("warehouse_inventory").drop("ingestion_timestamp"),
        warehouses=datasets.raw("warehouse_master"),
    )
    runs.run_daily(lake, NEXT_RUN, inputs, FAST_RETRIES)
    silver_tables = {name: lake.silver(name).read() for name in silver.TABLES}
    return gold.control_totals(gold.register_views(lake) | silver_tables)


def absorb_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two daily loads and a retry, then report the new source columns and how many Bronze rows populate each."""
    datasets = Datasets(spark, data_dir)
    lake = datasets.lakehouse()
    pages = datasets.raw("order_api_pages")
    watermarks.start_from(lake, ORDERS, LAST_RUN.clock)
    first_run = Run(NEXT_RUN.clock - timedelta(weeks=2))
    in_first_batch = col("fetched_at") <= timestamp_literal(first_run.clock)
    lines = datasets.drop_lines(TRACKING)
    empty_inventory = create_empty_df(spark, INVENTORY.schema)
    empty_warehouses = create_empty_df(spark, RAW_TABLES["warehouse_master"])
    first_batch = runs.DailyInputs(
        pages.filter(in_first_batch),
        lines,
        empty_inventory,
        empty_warehouses,
        datasets.drop_lines(MASTER_DATA),
    )
    second_batch = runs.DailyInputs(
        pages.filter(~in_first_batch),
        create_empty_df(spark, lines.schema),
        empty_inventory,
        empty_warehouses,
    )
    for run, inputs in (
        (first_run, first_batch),
        (NEXT_RUN, second_batch),
        (NEXT_RUN, second_batch),
    ):
        runs.run_to_silver(lake, run, inputs, FAST_RETRIES)
    return bronze.new_column_report(lake, NEXT_RUN)


def operations_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two order refreshes through to Gold and return a snapshot of the operations dashboard after each."""
    datasets = Datasets(spark, data_dir)
    lake = datasets.lakehouse("dim_customer", "dim_product", "dim_warehouse")
    lake.gold("dim_warehouse").replace(lake.dimension("dim_warehouse").read())
    watermarks.start_from(lake, ORDERS, LAST_RUN.clock)
    snapshots = []
    for run, pages in _get_refresh_batches(datasets):
        runs.refresh_operations(lake, run, pages, FAST_RETRIES)
        snapshot = (
            Reports(lake)
            .operations()
            .select(timestamp_literal(run.clock).alias("refreshed_at"), "*")
        )
        snapshots.append(materialise(snapshot))
    gold.register_views(lake, names=["fact_orders", "dim_warehouse"])
    return union_all(snapshots)


def orders_intraday_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two order refreshes four hours apart and return the at-risk orders, flagging those newly at risk."""
    datasets = Datasets(spark, data_dir)
    lake = datasets.lakehouse()
    watermarks.start_from(lake, ORDERS, LAST_RUN.clock)
    for run, pages in _get_refresh_batches(datasets):
        runs.refresh_orders(lake, run, pages, FAST_RETRIES)
    at_risk_orders = lake.silver("orders_at_risk").read()
    return at_risk_orders.selectExpr(
        "order_id",
        "warehouse_id",
        "order_status_std",
        "order_placed_at",
        "hours_since_order",
        "at_risk_logged_at",
        "first_listed_at = at_risk_logged_at AS newly_at_risk",
    )


def backfill_load_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the last seven daily order snapshots, rerun the middle date and summarise the stored snapshots."""
    lake = Datasets(spark, data_dir).lakehouse()
    end_date = LAST_RUN.load_date
    rerun_date = end_date - timedelta(days=3)
    silver.backfill_orders(lake, end_date - timedelta(days=6), end_date)
    silver.backfill_orders(lake, rerun_date, rerun_date)
    return dashboards.order_status(
        lake.silver("silver_orders").read(), by="load_date"
    ).drop("oldest_at_risk")


def _get_refresh_batches(datasets: Datasets) -> list[tuple[Run, DataFrame]]:
    """Return the last two refresh runs up to the next daily run, each paired with the pending API pages it ingests."""
    night_run = Run(NEXT_RUN.clock - timedelta(hours=4), "night")
    morning_run = Run(NEXT_RUN.clock, "morning")
    pages = datasets.raw("order_api_pages")
    in_night_batch = col("fetched_at") <= timestamp_literal(night_run.clock)
    return [
        (night_run, pages.filter(in_night_batch)),
        (morning_run, pages.filter(~in_night_batch)),
    ]
