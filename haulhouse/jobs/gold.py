"""Gold layer: a star schema with five dimensions, three fact tables and four KPI tables."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from haulhouse.jobs.schema_log import log_new_columns, write_evolving
from haulhouse.jobs.stages import chain_steps, run_in_parallel
from haulhouse.lakehouse import Lakehouse
from haulhouse.operators.joins import union_with_label
from haulhouse.operators.skew import hot_keys
from haulhouse.plans import dimensions, facts, inventory, kpis
from haulhouse.run import Run
from haulhouse.sources.schemas import check_schema

SILVER_DIMENSIONS = ("dim_customer", "dim_product", "dim_carrier", "dim_warehouse")
FACTS = ("fact_orders", "fact_shipments", "fact_inventory")
KPIS = (
    "kpi_sla_compliance",
    "kpi_carrier_scorecard",
    "kpi_warehouse_stock",
    "kpi_fulfilment_rate",
)
TABLES = (*SILVER_DIMENSIONS, "dim_date", *FACTS, *KPIS)

# The column summed as a control total to reconcile each table with its source.
CONTROL_COLUMNS = {
    "fact_orders": "order_value",
    "fact_shipments": "sla_breached",
    "fact_inventory": "stock_on_hand",
    "kpi_sla_compliance": "on_time_deliveries",
    "kpi_carrier_scorecard": "total_deliveries",
    "kpi_warehouse_stock": "total_stock",
    "kpi_fulfilment_rate": "total_order_value",
}


def load(lake: Lakehouse, run: Run) -> None:
    """Load all twelve Gold tables from the Silver tables for the run's load date.

    KPIs are computed from the persisted fact tables to keep the two consistent.
    """

    def load_orders_and_shipments() -> None:
        load_fact_orders(lake, run)
        keyed_orders = read(lake, "fact_orders", run.load_date)
        run_in_parallel(
            lake.spark,
            partial(load_fulfilment_kpi, lake, run),
            chain_steps(
                partial(load_fact_shipments, lake, run, keyed_orders),
                partial(load_delivery_kpis, lake, run),
            ),
        )

    run_in_parallel(
        lake.spark,
        load_orders_and_shipments,
        chain_steps(
            partial(load_fact_inventory, lake, run), partial(load_stock_kpi, lake, run)
        ),
        partial(load_dimensions, lake, run),
    )


def load_dimensions(lake: Lakehouse, run: Run) -> None:
    """Write the date dimension and copy the Silver dimensions, since analysts can only access Gold.

    Customers are enriched with their segment, which is only available on their orders.
    """
    dimension_dfs = dict(zip(SILVER_DIMENSIONS, _dimensions(lake, *SILVER_DIMENSIONS)))
    orders = lake.silver("silver_orders").read(load_date=run.load_date)
    dimension_dfs["dim_customer"] = dimensions.with_customer_segment(
        dimension_dfs["dim_customer"], orders
    )
    for name, df in (
        dimension_dfs | {"dim_date": dimensions.build_date_dimension(lake.spark)}
    ).items():
        table = lake.gold(name)
        if table.exists():
            new_columns = check_schema(
                table.path, table.read().schema, df.schema, allow_new_columns=True
            )
            log_new_columns(lake, run, table.path, new_columns)
        table.replace(df)


def load_fact_orders(lake: Lakehouse, run: Run) -> int:
    """Overwrite the `fact_orders` partition for the run's load date."""
    orders = lake.silver("silver_orders").read(load_date=run.load_date)
    hot_ids = _find_hot_ids(orders, "customer_id", "product_id")
    fact = facts.fact_orders(
        orders,
        *_dimensions(lake, "dim_customer", "dim_product", "dim_warehouse"),
        hot_ids,
    )
    return write_evolving(
        lake, run, lake.fact("fact_orders"), fact, load_date=run.load_date
    )["rows"]


def load_fact_shipments(
    lake: Lakehouse, run: Run, keyed_orders: DataFrame | None = None
) -> int:
    """Overwrite the run's `fact_shipments` partition. Pass the order fact to reuse its surrogate keys."""
    if keyed_orders is None:
        orders = lake.silver("silver_orders").read(load_date=run.load_date)
        hot_ids = _find_hot_ids(orders, "customer_id", "product_id")
        keyed_orders = facts.with_customer_product_keys(
            orders, *_dimensions(lake, "dim_customer", "dim_product"), hot_ids
        )
    events = lake.silver("silver_shipments").read(load_date=run.load_date)
    fact = facts.fact_shipments(events, keyed_orders, _find_hot_ids(events, "order_id"))
    return write_evolving(
        lake, run, lake.fact("fact_shipments"), fact, load_date=run.load_date
    )["rows"]


def load_fact_inventory(lake: Lakehouse, run: Run) -> int:
    """Write the snapshot for the run's stock day to `fact_inventory`, preserving other load date partitions."""
    stock = inventory.get_stock_as_of(
        lake.silver("silver_inventory").read(load_date=run.load_date), run.stock_day
    )
    fact = facts.fact_inventory(
        stock, *_dimensions(lake, "dim_product", "dim_warehouse")
    )
    return lake.fact("fact_inventory").replace(fact, load_date=run.load_date)["rows"]


def load_delivery_kpis(lake: Lakehouse, run: Run) -> None:
    """Overwrite the monthly SLA table and the carrier scorecard."""
    sla_table = lake.gold("kpi_sla_compliance")
    sla_table.replace(
        kpis.compute_sla_compliance(read(lake, "fact_shipments", run.load_date))
    )
    lake.gold("kpi_carrier_scorecard").replace(
        kpis.build_carrier_scorecard(sla_table.read())
    )


def load_stock_kpi(lake: Lakehouse, run: Run) -> None:
    """Overwrite the warehouse stock KPI table."""
    stock = read(lake, "fact_inventory", run.load_date)
    kpi = kpis.compute_warehouse_stock(
        stock, *_dimensions(lake, "dim_product", "dim_warehouse")
    )
    lake.gold("kpi_warehouse_stock").replace(kpi)


def load_fulfilment_kpi(lake: Lakehouse, run: Run) -> None:
    """Overwrite the fulfilment rate KPI table."""
    kpi = kpis.compute_fulfilment_rate(
        read(lake, "fact_orders", run.load_date), lake.dimension("dim_warehouse").read()
    )
    lake.gold("kpi_fulfilment_rate").replace(kpi)


def read(lake: Lakehouse, name: str, load_date: date | None = None) -> DataFrame:
    """Read a Gold table. Fact partitions are full snapshots, so only one load date is read (default: latest)."""
    if name not in FACTS:
        return lake.gold(name).read()
    return lake.fact(name).read(load_date=load_date or latest_load_date(lake, name))


def latest_load_date(lake: Lakehouse, fact_name: str) -> date:
    load_dates = lake.fact(fact_name).partitions()
    if not load_dates:
        raise FileNotFoundError(f"{lake.gold_dir} holds no load of {fact_name}")
    return date.fromisoformat(load_dates[-1])


def read_as_of(lake: Lakehouse, name: str, load_date: date | None = None) -> DataFrame:
    """Read a Gold table's full contents as of a load date, without duplicates from overlapping snapshots.

    Each `fact_inventory` partition covers a different day, so all its partitions up to that date are included.
    """
    if name != "fact_inventory":
        return read(lake, name, load_date)
    return lake.fact(name).read().filter(col("load_date") <= (load_date or date.max))


def register_views(
    lake: Lakehouse, load_date: date | None = None, names: Sequence[str] = TABLES
) -> dict[str, DataFrame]:
    """Register temp views for the tables (via `read_as_of`) and the at-risk orders, and return the tables.

    `<fact>_all_loads` exposes every load date of a fact table, and `fact_inventory_latest` the latest stock day.
    """
    tables = {name: read_as_of(lake, name, load_date) for name in names}
    views = tables | {
        f"{name}_all_loads": lake.fact(name).read() for name in names if name in FACTS
    }
    if "fact_inventory" in names:
        views["fact_inventory_latest"] = read(lake, "fact_inventory", load_date)
    if (
        at_risk_orders := lake.silver("orders_at_risk").read_latest(
            load_date or date.max
        )
    ) is not None:
        views["orders_at_risk"] = at_risk_orders
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    return tables


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's `row_count` and the sum of its control column (null if it has none)."""
    return union_with_label(
        "table_name",
        {name: table.agg(*_control_aggregates(name)) for name, table in tables.items()},
    )


def control_totals_by_value(
    tables: Mapping[str, DataFrame], columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return `control_totals` per distinct value, including null, of the given string `columns` in each table."""

    def aggregate_by_value(name: str) -> DataFrame:
        control_columns = [CONTROL_COLUMNS[name]] if name in CONTROL_COLUMNS else []
        unpivoted_df = tables[name].unpivot(
            control_columns, list(columns[name]), "column_name", "column_value"
        )
        return unpivoted_df.groupBy("column_name", "column_value").agg(
            *_control_aggregates(name)
        )

    return union_with_label(
        "table_name", {name: aggregate_by_value(name) for name in columns}
    )


def _control_aggregates(name: str) -> list[Column]:
    total = lit(None)
    if name in CONTROL_COLUMNS:
        total = zeroifnull(F.sum(col(CONTROL_COLUMNS[name]).cast("decimal(31,2)")))
    return [
        count("*").alias("row_count"),
        total.cast("decimal(31,2)").alias("control_total"),
    ]


def _dimensions(lake: Lakehouse, *names: str) -> list[DataFrame]:
    return [lake.dimension(name).read() for name in names]


def _find_hot_ids(df: DataFrame, *columns: str) -> facts.HotKeys:
    return dict(
        zip(
            columns,
            run_in_parallel(
                df.sparkSession, *(partial(hot_keys, df, [name]) for name in columns)
            ),
        )
    )
