"""Analyses that read Bronze and Silver because they need finer-grained data than Gold provides."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from haulhouse.jobs import bronze
from haulhouse.lakehouse import Lakehouse
from haulhouse.models import demand
from haulhouse.plans import (
    dashboards,
    dimensions,
    inventory,
    loads,
    order_flow,
    orders,
    quality,
    replenishment,
    shipments,
    transport,
)
from haulhouse.run import Run
from haulhouse.sources.feeds import MASTER_DATA, ORDERS, SOURCES, TRACKING, Source


@dataclass(frozen=True)
class Analyses:
    """Each public method runs an analysis as of `run.clock`, using the Silver tables for the run's load date.

    Daily analyses start at the earliest date in the data or at `first_day`, whichever is later.
    """

    lake: Lakehouse
    run: Run
    first_day: date = date.min

    def quality_counts(self) -> DataFrame:
        """Count valid, quarantined and suspect rows."""
        order_metrics = quality.compute_order_metrics(
            self._bronze(ORDERS), self._silver("silver_orders")
        )
        return order_metrics.unionByName(
            quality.compute_shipment_metrics(self._bronze(TRACKING))
        )

    def unmapped_codes(self) -> DataFrame:
        """List the raw status and scan codes that default to UNKNOWN."""
        return quality.unmapped_codes(self._bronze(ORDERS), self._bronze(TRACKING))

    def volume_check(self) -> DataFrame:
        """Compare each source's daily row count with its baseline."""
        return loads.volume_check(
            {name: self._bronze(source) for name, source in SOURCES.items()},
            self.run.load_date,
        )

    def new_columns(self) -> DataFrame:
        """List the columns added by sources, with their non-null and null row counts."""
        return bronze.new_column_report(self.lake, self.run)

    def orders_nearing_sla(self) -> DataFrame:
        """Return orders that are currently within SLA but will be at risk by the next daily run."""
        return orders.get_orders_nearing_sla(
            self._silver("silver_orders"), self.run.clock
        )

    def order_backlog(self) -> DataFrame:
        """Count open and at-risk orders per warehouse as of each morning."""
        return order_flow.compute_daily_backlog(
            self._bronze(ORDERS), self.first_day, self.run.load_date
        )

    def status_transitions(self) -> DataFrame:
        """Compute the frequency and duration of order status transitions."""
        return order_flow.status_transitions(self._bronze(ORDERS))

    def order_to_door(self) -> DataFrame:
        """Compute each order's lead time from placement to final delivery."""
        return order_flow.order_to_door(
            self._silver("silver_orders"), self.milestones()
        )

    def tracking_mismatches(self) -> DataFrame:
        """Return orders for which the order system and the tracking scans disagree."""
        return order_flow.tracking_mismatches(
            self._silver("silver_orders"), self.milestones()
        )

    def milestones(self) -> DataFrame:
        """Return one row per shipment, read from the morning run's output if available or else computed from scans."""
        table = self.lake.silver("shipment_milestones")
        if table.exists(load_date=self.run.load_date):
            return self._silver("shipment_milestones").drop("load_date")
        return shipments.milestones(self._bronze(TRACKING))

    def overdue_shipments(self) -> DataFrame:
        """Return undelivered shipments that have breached the SLA."""
        return shipments.get_overdue_shipments(
            self.milestones(), self.lake.dimension("dim_carrier").read(), self.run.clock
        )

    def feed_lateness(self) -> DataFrame:
        """Compute the ingestion lag of each carrier's scans."""
        return transport.feed_lateness(self._bronze(TRACKING))

    def carrier_zones(self) -> DataFrame:
        """Compute the on-time rate and mean transit days by carrier and zone."""
        return dashboards.carrier_zone(self._silver("silver_shipments"))

    def lane_performance(self) -> DataFrame:
        """Aggregate transit times, SLA breaches and failed deliveries by origin and destination."""
        return transport.lane_performance(self.milestones())

    def lane_adjusted_transit(self) -> DataFrame:
        """Compute each carrier's transit time adjusted for lane difficulty."""
        return transport.lane_adjusted_transit(self.milestones())

    def volume_shift(self) -> DataFrame:
        """Estimate the SLA breaches avoided by moving volume to the best carrier for each type and zone."""
        return transport.volume_shift(
            self.milestones(), self.lake.dimension("dim_carrier").read()
        )

    def fastest_routes(self) -> DataFrame:
        """Find the fastest observed route from each origin to every reachable location."""
        return transport.fastest_routes(self._bronze(TRACKING))

    def count_accuracy(self) -> DataFrame:
        """Measure how well each warehouse's stock counts reconcile with its stock movements."""
        return inventory.count_accuracy(self._silver("silver_inventory"))

    def low_stock_spells(self) -> DataFrame:
        """Compute how long each product stayed below its reorder threshold."""
        last_day = self.run.stock_day
        periods = inventory.stock_periods(
            self._silver("silver_inventory"), self.first_day, last_day
        )
        return inventory.low_stock_spells(periods, last_day)

    def days_of_cover(self) -> DataFrame:
        """Estimate how many days the stock will last at its recent dispatch rate."""
        return replenishment.days_of_cover(
            self._silver("silver_inventory"), self.run.stock_day
        )

    def order_cover(self) -> DataFrame:
        """Determine which pending orders can be fulfilled from their warehouse's stock."""
        return replenishment.order_cover(self._silver("silver_orders"), self._stock())

    def rebalancing_plan(self) -> DataFrame:
        """Plan stock transfers from warehouses with a surplus to those with a shortage."""
        warehouses = self.lake.dimension("dim_warehouse").read()
        balances = replenishment.compute_stock_balances(
            self._stock(), self._silver("silver_orders"), warehouses
        )
        return replenishment.rebalancing_plan(balances)

    def dispatch_forecast(self) -> DataFrame:
        """Forecast the units dispatched in each of the next four weeks."""
        return demand.weekly_dispatch(
            self._silver("silver_inventory"), self.run.load_date
        ).drop("actual_units")

    def customer_identities(self) -> DataFrame:
        """Group customer ids linked by shared email addresses."""
        return dimensions.build_identity_groups(self._bronze(MASTER_DATA))

    def _bronze(self, source: Source) -> DataFrame:
        return self.lake.read_bronze(source, self.run).select(source.raw_schema.names)

    def _silver(self, name: str) -> DataFrame:
        return self.lake.silver(name).read(load_date=self.run.load_date)

    def _stock(self) -> DataFrame:
        return inventory.get_stock_as_of(
            self._silver("silver_inventory"), self.run.stock_day
        )
