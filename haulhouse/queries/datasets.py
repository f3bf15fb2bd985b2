"""Shared query inputs: reporting dates and datasets derived from the raw tables."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from haulhouse.jobs import dimensions as dimension_jobs
from haulhouse.jobs import silver
from haulhouse.jobs.stages import RetryPolicy, chain_steps, run_in_parallel
from haulhouse.lakehouse import Lakehouse
from haulhouse.plans import dimensions, facts, inventory, kpis, orders, shipments
from haulhouse.run import Run
from haulhouse.session import new_checkpoint_path
from haulhouse.sources import drop_files
from haulhouse.sources.feeds import Source, read_raw_table

# The raw tables cover the period from this date up to this run.
FIRST_DAY = date(2023, 12, 4)
LAST_RUN = Run(datetime(2024, 7, 1, 6), "manual_run")

# The run that ingests the pending pages and files.
NEXT_RUN = Run(datetime(2024, 7, 29, 6))

# The SCD Type 2 dimensions are merged at the start of each quarter.
MERGE_DATES = (date(2024, 4, 1), LAST_RUN.load_date)

# Queries are interactive, so their stages use a short retry delay.
FAST_RETRIES = RetryPolicy(wait_seconds=1)


@dataclass(frozen=True)
class Datasets:
    """The Silver and Gold datasets as of the last run, as lazy DataFrames over a directory of raw tables."""

    spark: SparkSession
    data_dir: str

    def raw(self, name: str) -> DataFrame:
        return read_raw_table(self.spark, self.data_dir, name)

    def drop_lines(self, source: Source) -> DataFrame:
        return drop_files.filter_folder_lines(self.raw("drop_file_lines"), source.name)

    def order_events(self) -> DataFrame:
        """Return order events without the marketing columns, which feed no metric and are the last tie-breakers."""
        return self.raw("order_events").drop("promo_code", "customer_segment")

    def orders(self) -> DataFrame:
        return facts.with_order_measures(
            orders.build_snapshot(
                self.order_events().drop("ingestion_timestamp"), LAST_RUN
            )
        )

    def scans(self) -> DataFrame:
        """Return shipment events without carrier details or transit times, which each require a join."""
        return facts.with_shipment_date_key(
            shipments.parse_scans(self.raw("shipment_tracking"))
        )

    def shipments(self) -> DataFrame:
        events = shipments.build_events(
            self.raw("shipment_tracking"), self.carriers(), LAST_RUN.load_date
        )
        return facts.with_shipment_date_key(events)

    def milestones(self) -> DataFrame:
        return shipments.milestones(self.raw("shipment_tracking"))

    def stock_reports(self) -> DataFrame:
        return inventory.get_latest_daily_reports(self.raw("warehouse_inventory"))

    def stock(self) -> DataFrame:
        return inventory.get_stock_as_of(
            self.raw("warehouse_inventory"), LAST_RUN.stock_day
        )

    def stock_periods(self) -> DataFrame:
        return inventory.stock_periods(
            self.stock_reports(), FIRST_DAY, LAST_RUN.stock_day
        )

    def customers(self) -> DataFrame:
        return dimensions.history(
            dimensions.CUSTOMERS, self.raw("master_data"), MERGE_DATES
        )

    def products(self) -> DataFrame:
        return dimensions.history(
            dimensions.PRODUCTS, self.raw("master_data"), MERGE_DATES
        )

    def carriers(self) -> DataFrame:
        return dimensions.carriers(self.raw("carrier_master"), LAST_RUN.load_date)

    def warehouses(self) -> DataFrame:
        return dimensions.warehouses(self.raw("warehouse_master"))

    def fulfilment(self) -> DataFrame:
        return kpis.compute_fulfilment_rate(self.orders(), self.warehouses())

    def lakehouse(self, *table_names: str) -> Lakehouse:
        """Create a lakehouse with the raw tables as Bronze, and write the named Silver and dimension tables."""
        lake = Lakehouse.under(
            self.spark,
            new_checkpoint_path(self.spark, "lakehouse"),
            history_dir=self.data_dir,
        )
        steps = {
            "silver_orders": partial(silver.write_orders, lake, LAST_RUN),
            "silver_shipments": chain_steps(
                partial(dimension_jobs.load_carriers, lake, LAST_RUN),
                partial(silver.write_shipments, lake, LAST_RUN),
            ),
            "silver_inventory": partial(silver.write_inventory, lake, LAST_RUN),
            "dim_customer": lambda: lake.dimension("dim_customer").replace(
                self.customers()
            ),
            "dim_product": lambda: lake.dimension("dim_product").replace(
                self.products()
            ),
            "dim_warehouse": lambda: dimension_jobs.load_warehouses(
                lake, self.raw("warehouse_master")
            ),
        }
        if table_names:
            run_in_parallel(self.spark, *(steps[name] for name in table_names))
        return lake

    def stored_in_gold(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a Gold table in a new lakehouse with `df`, and read it back."""
        table = self.lakehouse().gold(name)
        table.replace(df)
        return table.read()
