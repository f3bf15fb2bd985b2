"""Standard reports and dashboard metrics, built only from Gold tables and the at-risk list."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from haulhouse.functions.times import date_from_key
from haulhouse.jobs import gold
from haulhouse.lakehouse import Lakehouse
from haulhouse.plans import dashboards, kpis, reports
from haulhouse.run import Run


@dataclass(frozen=True)
class Reports:
    """Reports over the fact tables for one load date, defaulting to each table's latest.

    Dimensions and KPI tables are not partitioned by load date, so they always reflect the latest Gold load.
    """

    lake: Lakehouse
    load_date: date | None = None

    def orders_at_risk(self) -> DataFrame:
        """Return flagged orders with their customer, product and warehouse, highest value first."""
        return reports.orders_at_risk(
            *self._read("fact_orders", "dim_customer", "dim_product", "dim_warehouse")
        )

    def order_status(self) -> DataFrame:
        """Return order count, order value and SLA alerts by warehouse and status."""
        (orders,) = self._read("fact_orders")
        return dashboards.order_status(
            orders.withColumn("warehouse_id", col("source_warehouse_id"))
        )

    def at_risk_list(self) -> DataFrame:
        """Return at-risk orders as of the last refresh with the time each was first listed, oldest order first."""
        return self._at_risk().orderBy("order_placed_at", "order_id")

    def operations(self) -> DataFrame:
        """Count orders, at-risk orders and new alerts by warehouse and status as of the last refresh."""
        orders, warehouses = self._read("fact_orders", "dim_warehouse")
        return dashboards.operations(orders, self._at_risk(), warehouses)

    def daily_volume(self) -> DataFrame:
        """Return daily order count, value and units for the last 30 days."""
        return reports.daily_volume(
            *self._read("fact_orders"), self._load_date_of("fact_orders")
        )

    def weekly_throughput(self) -> DataFrame:
        """Return weekly order and delivery counts with their weekend share."""
        return reports.weekly_throughput(
            *self._read("fact_orders", "fact_shipments", "dim_date")
        )

    def monthly_fulfilment(self) -> DataFrame:
        """Return fulfilment metrics by month and region."""
        return reports.monthly_fulfilment(*self._read("kpi_fulfilment_rate"))

    def revenue_at_risk(self) -> DataFrame:
        """Return fulfilment metrics and revenue at risk by month, by region and in total."""
        return dashboards.revenue_at_risk(*self._read("kpi_fulfilment_rate"))

    def carrier_comparison(self) -> DataFrame:
        """Return carriers by rank with a green, amber or red status."""
        return reports.carrier_comparison(*self._read("kpi_carrier_scorecard"))

    def transit_analysis(self) -> DataFrame:
        """Compare transit time with the SLA by carrier name and region, worst first."""
        return reports.transit_analysis(*self._read("fact_shipments"))

    def sla_daily(self) -> DataFrame:
        """Return SLA compliance by day and carrier."""
        return kpis.sla_daily(*self._read("fact_shipments"))

    def stock_below_reorder(self) -> DataFrame:
        """Return products below their reorder point by warehouse, largest shortfall first."""
        return reports.stock_below_reorder(
            *self._read("fact_inventory", "dim_product", "dim_warehouse")
        )

    def stock_movement(self) -> DataFrame:
        """Return stock levels and inbound and outbound units by warehouse for each stored snapshot date."""
        last_day = Run.morning_of(self._load_date_of("fact_inventory")).stock_day
        return dashboards.stock_movement(
            self._stock_periods(), *self._read("dim_warehouse"), last_day
        )

    def inventory_turnover(self) -> DataFrame:
        """Return inventory turnover by product category across all stored snapshot dates."""
        return reports.inventory_turnover(
            self._stock_periods(), *self._read("dim_product")
        )

    def _read(self, *names: str) -> list[DataFrame]:
        return [gold.read(self.lake, name, self.load_date) for name in names]

    def _load_date_of(self, fact_name: str) -> date:
        return self.load_date or gold.latest_load_date(self.lake, fact_name)

    def _at_risk(self) -> DataFrame:
        return self.lake.silver("orders_at_risk").read(
            load_date=self._load_date_of("fact_orders")
        )

    def _stock_periods(self) -> DataFrame:
        """Return all stock snapshots up to the load date as one-day periods."""
        snapshots = gold.read_as_of(self.lake, "fact_inventory", self.load_date)
        return snapshots.withColumns(
            {"first_day": date_from_key(), "last_day": date_from_key(), "days": lit(1)}
        )
