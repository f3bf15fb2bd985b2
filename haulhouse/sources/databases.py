"""Full and watermark-based incremental reads from operational databases."""

from collections.abc import Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from haulhouse.functions.times import timestamp_literal


class JdbcPartitioning(NamedTuple):
    """Range partitioning for a parallel JDBC read. Rows outside the bounds are still read."""

    column: str
    lower: int | date
    upper: int | date
    connections: int


def build_jdbc_options(
    url: str, table: str, partitioning: JdbcPartitioning | None = None
) -> dict[str, str]:
    """Build the JDBC reader options for a table, reading timestamps as TIMESTAMP_NTZ."""
    options = {
        "url": url,
        "dbtable": table,
        "preferTimestampNTZ": "true",
        "fetchsize": "10000",
    }
    if partitioning is not None:
        option_names = ("partitionColumn", "lowerBound", "upperBound", "numPartitions")
        options.update(zip(option_names, map(str, partitioning)))
    return options


def read_database_table(
    spark: SparkSession,
    url: str,
    table: str,
    partitioning: JdbcPartitioning | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table over JDBC. `properties` holds connection properties, such as the username."""
    return (
        spark.read.format("jdbc")
        .options(**build_jdbc_options(url, table, partitioning), **(properties or {}))
        .load()
    )


def filter_after_watermark(
    df: DataFrame, column: str, watermark: datetime | None
) -> DataFrame:
    """Return rows updated strictly after the watermark, or all rows if there is no watermark yet.

    Comparing against a literal lets Spark push the predicate down to the database or Parquet scan.
    """
    return (
        df
        if watermark is None
        else df.filter(col(column) > timestamp_literal(watermark))
    )
