"""Queries that build and publish the star schema's fact and KPI tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from haulhouse.jobs import gold, publish, silver, sla_refresh, stock_history
from haulhouse.lakehouse import Lakehouse
from haulhouse.operators.lineage import materialise
from haulhouse.plans import dimensions, facts, kpis
from haulhouse.queries.datasets import LAST_RUN, Datasets
from haulhouse.run import Run


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its dimension keys, value, status and SLA flag."""
    lake = Datasets(spark, data_dir).lakehouse(
        "silver_orders", "dim_customer", "dim_product", "dim_warehouse"
    )
    gold.load_fact_orders(lake, LAST_RUN)
    return gold.read(lake, "fact_orders").drop(*facts.ORDER_DETAIL_COLUMNS)


def fact_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per scan with its carrier, customer, product and date keys, transit days and SLA flag."""
    lake = Datasets(spark, data_dir).lakehouse(
        "silver_shipments", "silver_orders", "dim_customer", "dim_product"
    )
    gold.load_fact_shipments(lake, LAST_RUN)
    return gold.read(lake, "fact_shipments").drop(*facts.SHIPMENT_DETAIL_COLUMNS)


def fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock snapshot per product and warehouse for the last full day."""
    lake = Datasets(spark, data_dir).lakehouse(
        "silver_inventory", "dim_product", "dim_warehouse"
    )
    gold.load_fact_inventory(lake, LAST_RUN)
    return gold.read(lake, "fact_inventory")


def gold_stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily inventory facts after a week of missed runs, flagging rows the last run added or restated."""
    lake = Datasets(spark, data_dir).lakehouse("dim_product", "dim_warehouse")

    def refresh_history(run: Run) -> DataFrame:
        silver.write_inventory(lake, run)
        stock_history.maintain(lake, run)
        return gold.register_views(lake, names=["fact_inventory"])["fact_inventory"]

    initial_df = refresh_history(
        Run.morning_of(LAST_RUN.load_date - timedelta(weeks=1))
    )
    before_df = materialise(
        initial_df.select(*facts.STOCK_GRAIN, *facts.STOCK_MEASURE_COLUMNS, "load_date")
    )
    table = lake.fact("fact_inventory")
    files_before = table.files()
    after_df = refresh_history(LAST_RUN)
    unchanged_days = [
        date.fromisoformat(day)
        for day, files in table.files().items()
        if files == files_before.get(day)
    ]
    return facts.with_stock_row_state(after_df, before_df, unchanged_days)


def fact_orders_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to its customer and product attributes as of the order date."""
    data = Datasets(spark, data_dir)
    customers = dimensions.history(dimensions.CUSTOMERS, data.raw("master_data"))
    products = dimensions.history(dimensions.PRODUCTS, data.raw("master_data"))
    return facts.build_point_in_time_orders(
        data.orders(), customers.drop("customer_sk"), products.drop("product_sk")
    )


def kpi_sla_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly SLA compliance and mean transit days per carrier."""
    data = Datasets(spark, data_dir)
    return data.stored_in_gold(
        "kpi_sla_compliance", kpis.compute_sla_compliance(data.shipments())
    )


def kpi_sla_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily SLA compliance and mean transit days per carrier."""
    data = Datasets(spark, data_dir)
    return data.stored_in_gold("kpi_sla_daily", kpis.sla_daily(data.shipments()))


def kpi_carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by their mean monthly on-time rate."""
    data = Datasets(spark, data_dir)
    return data.stored_in_gold(
        "kpi_carrier_scorecard",
        kpis.build_carrier_scorecard(kpis.compute_sla_compliance(data.shipments())),
    )


def kpi_warehouse_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stock levels with reorder thresholds per warehouse and product category."""
    data = Datasets(spark, data_dir)
    stock_health_df = kpis.compute_warehouse_stock(
        data.stock(), data.products(), data.warehouses()
    )
    return data.stored_in_gold("kpi_warehouse_stock", stock_health_df)


def kpi_fulfilment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly fulfilment rate and revenue at risk per warehouse region."""
    data = Datasets(spark, data_dir)
    return data.stored_in_gold("kpi_fulfilment_rate", data.fulfilment())


def kpi_sla_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly SLA table with scans ingested since early June and return it with its previous counts."""
    data = Datasets(spark, data_dir)
    lake, carriers = data.lakehouse(), data.carriers()
    table = lake.gold(sla_refresh.TABLE)
    sla_refresh.refresh(lake, Run.morning_of(date(2024, 6, 3)), carriers)
    before_df = table.read()
    sla_refresh.refresh(lake, LAST_RUN, carriers)
    after_df = table.read()
    join_keys = ("year", "month", "carrier_id")
    metric_columns = (
        "total_deliveries",
        "on_time_deliveries",
        "avg_transit_days",
        "sla_compliance_rate",
    )
    return after_df.join(
        before_df,
        [after_df[name].eqNullSafe(before_df[name]) for name in join_keys],
        "left",
    ).select(
        *(after_df[name] for name in (*join_keys, *metric_columns)),
        before_df["total_deliveries"].alias("previous_deliveries"),
        before_df["on_time_deliveries"].alias("previous_on_time"),
    )


def gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full star schema, register its SQL views, and return each stored table's control totals."""
    return gold.control_totals(
        gold.register_views(build_gold_lakehouse(spark, data_dir))
    )


def publish_fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order facts cast to their declared types, with any constraint violations that block publishing."""
    data = Datasets(spark, data_dir)
    lake = data.lakehouse()
    fact_df = facts.fact_orders(
        data.orders(), data.customers(), data.products(), data.warehouses()
    )
    lake.fact("fact_orders").replace(fact_df, load_date=LAST_RUN.load_date)
    publish.publish(lake, "fact_orders")
    return publish.read_validated_rows(lake, "fact_orders").select(
        "order_id",
        "date_key",
        "quantity",
        "unit_price",
        "order_value",
        "order_status_std",
        "sla_breach_flag",
        "load_date",
        "published",
        "violations",
    )


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all twelve Gold tables and count their rows by constraint violations and orphaned foreign keys."""
    lake = build_gold_lakehouse(spark, data_dir)
    publish.publish_all(lake)
    return publish.data_quality_summary(lake)


def build_silver_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse with the Silver tables that Gold depends on."""
    return Datasets(spark, data_dir).lakehouse(
        "silver_shipments",
        "silver_orders",
        "silver_inventory",
        "dim_customer",
        "dim_product",
        "dim_warehouse",
    )


def build_gold_lakehouse(spark: SparkSession, data_dir: str) -> Lakehouse:
    """Create a lakehouse with Silver and Gold loaded from the raw tables."""
    lake = build_silver_lakehouse(spark, data_dir)
    gold.load(lake, LAST_RUN)
    return lake
