"""Dimension queries, returning each table as stored."""

from pyspark.sql import DataFrame, SparkSession

from haulhouse.jobs import dimensions as dimension_jobs
from haulhouse.plans import dimensions
from haulhouse.plans.dimensions import CUSTOMERS, PRODUCTS, MasterEntity
from haulhouse.queries.datasets import LAST_RUN, MERGE_DATES, Datasets
from haulhouse.run import Run


def scd2_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer dimension after the quarterly merges, tracking city and loyalty tier."""
    return _merge_quarterly(Datasets(spark, data_dir), CUSTOMERS)


def scd2_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 product dimension after the quarterly merges, tracking category and price."""
    return _merge_quarterly(Datasets(spark, data_dir), PRODUCTS)


def scd2_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full customer history from every master data load in Bronze."""
    return _rebuild_dimension(Datasets(spark, data_dir), CUSTOMERS)


def scd2_product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full product history from every master data load in Bronze."""
    return _rebuild_dimension(Datasets(spark, data_dir), PRODUCTS)


def scd1_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each carrier (SCD Type 1)."""
    lake = Datasets(spark, data_dir).lakehouse()
    dimension_jobs.load_carriers(lake, LAST_RUN)
    return lake.dimension("dim_carrier").read().drop("contact_phone")


def dim_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse dimension with its surrogate keys."""
    return (
        Datasets(spark, data_dir)
        .lakehouse("dim_warehouse")
        .dimension("dim_warehouse")
        .read()
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer IDs into identity groups linked by shared email addresses."""
    return dimensions.build_identity_groups(
        Datasets(spark, data_dir).raw("master_data")
    )


def _merge_quarterly(data: Datasets, entity: MasterEntity) -> DataFrame:
    lake = data.lakehouse()
    for run in (*map(Run.end_of, MERGE_DATES[:-1]), LAST_RUN):
        dimension_jobs.merge_master(lake, run, entity)
    return lake.dimension(entity.table).read()


def _rebuild_dimension(data: Datasets, entity: MasterEntity) -> DataFrame:
    lake = data.lakehouse()
    dimension_jobs.rebuild_history(lake, LAST_RUN, entity)
    return lake.dimension(entity.table).read()
