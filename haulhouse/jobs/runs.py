"""Scheduled pipelines: the morning load of the whole lakehouse and the intraday order refreshes.

A stage that exhausts its retries blocks all downstream stages. Restarting a run with the same ID
resumes it, skipping completed stages.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from haulhouse.jobs import bronze, dimensions, gold, landing, silver, stock_history
from haulhouse.jobs.stages import (
    RetryPolicy,
    StageRunner,
    Step,
    chain_steps,
    run_in_parallel,
)
from haulhouse.lakehouse import Lakehouse
from haulhouse.plans.dimensions import CUSTOMERS, PRODUCTS
from haulhouse.run import Run
from haulhouse.sources.feeds import (
    CARRIERS,
    INVENTORY,
    MASTER_DATA,
    ORDERS,
    SOURCES,
    TRACKING,
    Source,
)


@dataclass(frozen=True)
class DailyInputs:
    """Source data for one daily run.

    order_pages: order API responses, see `sources.order_pages`.
    tracking_lines: the daily CSV drop of tracking scans, see `sources.drop_files`.
    inventory: the stock table; only rows newer than the watermark are read.
    warehouses: the warehouse master data.
    master_lines, carriers: the weekly CSV drop of master data and the weekly full extract of the
        carrier table; None on other days, which lands an empty batch.
    """

    order_pages: DataFrame
    tracking_lines: DataFrame
    inventory: DataFrame
    warehouses: DataFrame
    master_lines: DataFrame | None = None
    carriers: DataFrame | None = None


def run_morning(
    lake: Lakehouse, run: Run, inputs: DailyInputs, retries: RetryPolicy = RetryPolicy()
) -> None:
    """Run the daily pipeline, then update the stock history and shipment milestones used for historical analysis."""
    run_daily(lake, run, inputs, retries)
    stage = StageRunner(lake, run, retries).stage
    run_in_parallel(
        lake.spark,
        stage("stock_history", stock_history.maintain, run),
        stage("shipment_milestones", silver.write_milestones, run),
    )


def run_daily(
    lake: Lakehouse, run: Run, inputs: DailyInputs, retries: RetryPolicy = RetryPolicy()
) -> None:
    """Land the five sources, append them to Bronze, and write Silver and Gold for the load date."""
    run_to_silver(lake, run, inputs, retries)
    StageRunner(lake, run, retries).stage("gold", gold.load, run)()


def run_to_silver(
    lake: Lakehouse, run: Run, inputs: DailyInputs, retries: RetryPolicy = RetryPolicy()
) -> None:
    """Run the daily pipeline through Silver. New fields and columns in raw feeds are ingested and trigger an alert."""
    runner = StageRunner(lake, run, retries)
    stage = runner.stage

    def build_landing_step(
        source: Source, job: Callable[..., int], source_df: DataFrame | None
    ) -> Step:
        if source_df is None:
            return stage(f"land_{source.name}", landing.land_nothing, run, source)
        return stage(f"land_{source.name}", job, run, source, source_df)

    run_in_parallel(
        lake.spark,
        stage("land_orders", landing.land_order_pages, run, inputs.order_pages),
        build_landing_step(TRACKING, landing.land_drop, inputs.tracking_lines),
        build_landing_step(MASTER_DATA, landing.land_drop, inputs.master_lines),
        build_landing_step(INVENTORY, landing.land_increment, inputs.inventory),
        build_landing_step(CARRIERS, landing.land_whole, inputs.carriers),
    )
    landing.require_all_landed(lake, run)
    run_in_parallel(
        lake.spark,
        *(
            stage(f"bronze_{name}", bronze.ingest, run, source)
            for name, source in SOURCES.items()
        ),
    )
    run_in_parallel(
        lake.spark,
        chain_steps(
            stage("dim_carrier", dimensions.load_carriers, run),
            stage("silver_shipments", silver.write_shipments, run),
        ),
        *_silver_order_steps(runner),
        stage("silver_inventory", silver.write_inventory, run),
        stage("dim_customer", dimensions.merge_master, run, CUSTOMERS),
        stage("dim_product", dimensions.merge_master, run, PRODUCTS),
        stage("dim_warehouse", dimensions.load_warehouses, inputs.warehouses),
    )


def refresh_orders(
    lake: Lakehouse, run: Run, pages: DataFrame, retries: RetryPolicy = RetryPolicy()
) -> None:
    """Ingest new order pages and overwrite the load date's order snapshot, quarantine and at-risk list."""
    runner = StageRunner(lake, run, retries)
    runner.stage("land_orders", landing.land_order_pages, run, pages)()
    runner.stage("bronze_orders", bronze.ingest, run, ORDERS)()
    run_in_parallel(lake.spark, *_silver_order_steps(runner))


def refresh_operations(
    lake: Lakehouse, run: Run, pages: DataFrame, retries: RetryPolicy = RetryPolicy()
) -> None:
    """Refresh orders and overwrite the run's `fact_orders` partition, which feeds the operations dashboard."""
    refresh_orders(lake, run, pages, retries)
    load_orders(lake, run, retries)


def load_orders(
    lake: Lakehouse, run: Run, retries: RetryPolicy = RetryPolicy()
) -> None:
    """Load Bronze orders through Silver into `fact_orders` without refreshing the dimensions."""
    runner = StageRunner(lake, run, retries)
    run_in_parallel(lake.spark, *_silver_order_steps(runner))
    runner.stage("fact_orders", gold.load_fact_orders, run)()


def _silver_order_steps(runner: StageRunner) -> list[Step]:
    return [
        chain_steps(
            runner.stage("silver_orders", silver.write_orders, runner.run),
            runner.stage("orders_at_risk", silver.write_orders_at_risk, runner.run),
        ),
        runner.stage("orders_quarantine", silver.write_quarantine, runner.run),
    ]
