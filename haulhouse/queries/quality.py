"""Data quality and schema drift queries."""

from pyspark.sql import DataFrame, SparkSession

from haulhouse.jobs import schema_log
from haulhouse.operators.constraints import count_violations
from haulhouse.operators.joins import union_with_label
from haulhouse.operators.lineage import materialise
from haulhouse.plans import drift, facts, quality
from haulhouse.plans.dimensions import CUSTOMERS, PRODUCTS
from haulhouse.plans.inventory import INVENTORY_KEYS
from haulhouse.plans.orders import is_valid
from haulhouse.plans.serving import TABLE_DEFINITIONS
from haulhouse.queries.datasets import LAST_RUN, Datasets
from haulhouse.sources.feeds import MASTER_DATA, TRACKING

# Declared constraints that source data is known to violate, as table -> rule -> columns.
MONITORED_CONSTRAINTS = {
    "fact_shipments": {
        "not_null": (
            "shipment_id",
            "order_id",
            "carrier_id",
            "customer_sk",
            "product_sk",
            "date_key",
        ),
        "max_length": ("order_id",),
    },
    "fact_orders": {
        "not_null": (
            "customer_sk",
            "product_sk",
            "warehouse_sk",
            "date_key",
            "quantity",
            "unit_price",
            "order_value",
        ),
        "max_length": ("order_id",),
    },
    "fact_inventory": {
        "not_null": (
            "product_sk",
            "warehouse_sk",
            "stock_on_hand",
            "reorder_threshold",
            "stock_vs_threshold",
        ),
    },
    "dim_customer": {"max_length": ("customer_name", "email")},
    "dim_product": {"max_length": ("product_name",)},
}


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the data quality metrics of a Silver run for the morning check."""
    datasets = Datasets(spark, data_dir)
    order_metrics = quality.compute_order_metrics(
        datasets.order_events(), datasets.orders()
    )
    return order_metrics.unionByName(
        quality.compute_shipment_metrics(datasets.raw("shipment_tracking"))
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate natural keys in each raw table, distinguishing exact duplicates from conflicting rows."""
    datasets = Datasets(spark, data_dir)
    counts = {
        name: quality.count_duplicate_keys(datasets.raw(name), key)
        for name, key in quality.NATURAL_KEYS.items()
    }
    return union_with_label("table_name", counts)


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw status and scan codes that default to UNKNOWN, so the code mappings can be extended."""
    datasets = Datasets(spark, data_dir)
    return quality.unmapped_codes(
        datasets.order_events(), datasets.raw("shipment_tracking")
    )


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in Silver with no matching customer, product, warehouse, carrier or order."""
    datasets = Datasets(spark, data_dir)
    # Silver retains every scan and dimensions retain every ID, so those IDs are read directly from the raw tables.
    child_tables = {
        "silver_orders": datasets.orders().select("customer_id", *INVENTORY_KEYS),
        "silver_shipments": datasets.raw("shipment_tracking").select(
            "order_id", "carrier_id"
        ),
        "silver_inventory": datasets.stock_reports().select(*INVENTORY_KEYS),
    }
    parent_tables = {
        "customer_id": CUSTOMERS.rows(datasets.raw("master_data")),
        "product_id": PRODUCTS.rows(datasets.raw("master_data")),
        "warehouse_id": datasets.raw("warehouse_master"),
        "carrier_id": datasets.raw("carrier_master"),
        "order_id": datasets.order_events().filter(is_valid()),
    }
    return quality.find_orphan_keys(child_tables, parent_tables)


def gold_contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the Gold rows that violate the declared not-null and length constraints, per column."""
    datasets = Datasets(spark, data_dir)
    dimension_names = ("dim_customer", "dim_product", "dim_warehouse")
    lake = datasets.lakehouse(*dimension_names)
    customers, products, warehouses = (
        lake.dimension(name).read() for name in dimension_names
    )
    fact_orders = materialise(
        facts.fact_orders(datasets.orders(), customers, products, warehouses)
    )
    tables = {
        "fact_shipments": facts.with_order_keys(datasets.scans(), fact_orders),
        "fact_orders": fact_orders,
        "fact_inventory": facts.fact_inventory(datasets.stock(), products, warehouses),
        "dim_customer": customers,
        "dim_product": products,
    }
    counts = {
        name: count_violations(
            tables[name], TABLE_DEFINITIONS[name], MONITORED_CONSTRAINTS[name]
        )
        for name in tables
    }
    return union_with_label("table_name", counts)


def schema_version_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record every source schema change in the schema log and return the log entries."""
    datasets = Datasets(spark, data_dir)
    lake = datasets.lakehouse()
    schema_log.log_feed_changes(lake, LAST_RUN, datasets.raw("feed_schemas"))
    return lake.schema_log.read().drop("detected_by", "entry")


def schema_breaking_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each observed schema as accepted, or as rejected if it removes a column or changes a column's type."""
    return drift.check_breaking_changes(Datasets(spark, data_dir).raw("feed_schemas"))


def infer_drop_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each CSV drop folder from all of its headers and values."""
    datasets = Datasets(spark, data_dir)
    schemas = {
        source.name: drift.infer_column_types(datasets.drop_lines(source))
        for source in (TRACKING, MASTER_DATA)
    }
    return union_with_label("source_system", schemas)


def order_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new fields and type changes in raw order records, which parsing with a fixed schema would hide."""
    return drift.detect_order_field_drift(
        Datasets(spark, data_dir).raw("order_api_pages")
    )
