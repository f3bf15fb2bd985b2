"""Dimension tables: customer and product (SCD2), carrier, warehouse and date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_format,
    dayname,
    expr,
    isnotnull,
    lit,
    lower,
    month,
    quarter,
    to_date,
    trim,
    weekofyear,
    when,
    year,
)

from haulhouse.functions.times import CALENDAR_END, CALENDAR_START, date_key, day_name
from haulhouse.operators.graphs import connected_components
from haulhouse.operators.joins import lookup_join
from haulhouse.operators.latest import latest_per_key
from haulhouse.operators.versions import (
    Scd2Definition,
    merge_versions,
    with_surrogate_key,
)
from haulhouse.sources.feeds import CARRIERS


@dataclass(frozen=True)
class MasterEntity:
    """An entity type in the shared master data feed and the dimension built from it."""

    entity_type: str
    table: str
    dimension: Scd2Definition

    def rows(self, master_data: DataFrame) -> DataFrame:
        """Return the rows that match this entity type exactly and have a non-null key."""
        entity_rows = master_data.filter(
            (col("entity_type") == self.entity_type) & isnotnull(self.dimension.key)
        )
        return entity_rows.select(
            self.dimension.key, *self.dimension.attributes, "ingestion_timestamp"
        )


CUSTOMERS = MasterEntity(
    "customer",
    "dim_customer",
    Scd2Definition(
        key="customer_id",
        surrogate_key="customer_sk",
        attributes=("customer_name", "email", "city", "loyalty_tier"),
        tracked=("city", "loyalty_tier"),
        precedence=(
            "ingestion_timestamp",
            "customer_name",
            "city",
            "loyalty_tier",
            "email",
        ),
    ),
)
PRODUCTS = MasterEntity(
    "product",
    "dim_product",
    Scd2Definition(
        key="product_id",
        surrogate_key="product_sk",
        attributes=("product_name", "category", "sub_category", "unit_price"),
        tracked=("category", "unit_price"),
        precedence=(
            "ingestion_timestamp",
            "product_name",
            "category",
            "sub_category",
            "unit_price",
        ),
    ),
)


def history(
    entity: MasterEntity,
    master_data: DataFrame,
    load_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Rebuild the SCD2 history in one pass, as if a merge had run on each load date.

    Each merge includes the rows ingested by the end of its load date, and the last includes all rows.
    If `load_dates` is omitted, every ingestion date is treated as a load date.
    """
    ingestion_date = to_date("ingestion_timestamp")
    load_date = (
        ingestion_date
        if load_dates is None
        else _first_on_or_after(ingestion_date, sorted(load_dates))
    )
    return merge_versions(
        entity.dimension, entity.rows(master_data).withColumn("start_date", load_date)
    )


def get_latest_carrier_snapshot(carrier_master: DataFrame) -> DataFrame:
    """Return the latest full snapshot, which excludes carriers deleted from the source."""
    latest_timestamp = carrier_master.agg(F.max("ingestion_timestamp")).scalar()
    return carrier_master.filter(col("ingestion_timestamp") == latest_timestamp)


def carriers(carrier_master: DataFrame, load_date: date) -> DataFrame:
    """Return the latest record for each carrier, without history (SCD Type 1)."""
    latest = latest_per_key(carrier_master, ["carrier_id"], ["ingestion_timestamp"])
    return latest.select(*CARRIERS.schema.names, lit(load_date).alias("last_updated"))


def with_customer_segment(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the latest non-null `customer_segment` from each customer's orders to their current version."""
    order_segments = orders.select(
        "customer_id", "event_timestamp", "customer_segment"
    ).dropna(subset="customer_segment")
    latest_segments = latest_per_key(
        order_segments, ["customer_id"], ["event_timestamp", "customer_segment"]
    ).drop("event_timestamp")
    segment = expr("if(is_current, customer_segment, NULL) AS customer_segment")
    return lookup_join(customers, latest_segments, "customer_id").select(
        *customers.columns, segment
    )


def warehouses(warehouse_master: DataFrame) -> DataFrame:
    """Build the warehouse dimension with surrogate keys, defaulting null `is_active` to true."""
    keyed_warehouses = with_surrogate_key(
        warehouse_master.fillna(True, ["is_active"]), "warehouse_sk", ["warehouse_id"]
    )
    return keyed_warehouses.select(
        "warehouse_sk",
        "warehouse_id",
        "warehouse_name",
        "city",
        "region",
        "country",
        "is_active",
    )


def build_date_dimension(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Return one row per day, with ISO week numbers and English month and day names."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        date_add(lit(start_date), col("id").cast("int")).alias("full_date")
    ).select(
        date_key("full_date").alias("date_key"),
        "full_date",
        year("full_date").alias("year"),
        quarter("full_date").alias("quarter"),
        month("full_date").alias("month"),
        date_format("full_date", "MMMM").alias("month_name"),
        weekofyear("full_date").alias("week"),
        day_name("full_date").alias("day_of_week"),
        dayname("full_date").isin("Sat", "Sun").alias("is_weekend"),
    )


def build_identity_groups(master_data: DataFrame) -> DataFrame:
    """Group customer ids that are transitively linked by shared current or historical email addresses."""
    customers = CUSTOMERS.rows(master_data)
    customers_with_email = customers.filter(col("email").contains("@"))
    customer_emails = customers_with_email.select(
        "customer_id", lower(trim("email")).alias("address")
    ).distinct()
    # Linking each customer to the minimum id per address gives the same components as linking every pair.
    min_id_per_email = customer_emails.groupBy("address").agg(
        F.min("customer_id").alias("other")
    )
    edges = lookup_join(
        customer_emails, min_id_per_email, "address", "inner"
    ).selectExpr("customer_id AS node", "other")
    members = connected_components(edges).selectExpr(
        "node AS customer_id", "component AS group_id"
    )
    group_sizes = members.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    all_customers = (
        customers.select("customer_id").distinct().join(members, "customer_id", "left")
    )
    customer_groups = all_customers.withColumn(
        "group_id", coalesce("group_id", "customer_id")
    )
    return (
        lookup_join(customer_groups, group_sizes, "group_id")
        .fillna(1, ["group_size"])
        .select("customer_id", "group_id", "group_size")
    )


def _first_on_or_after(ingestion_date: Column, load_dates: Sequence[date]) -> Column:
    assigned_date = lit(load_dates[-1])
    for load_date in reversed(load_dates[:-1]):
        assigned_date = when(ingestion_date <= load_date, load_date).otherwise(
            assigned_date
        )
    return assigned_date
