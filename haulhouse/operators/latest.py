"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, xxhash64


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by `order_by` descending with nulls last.

    Spark runs this as a window group limit: each task keeps only its top row per key before the
    shuffle, so a hot key shuffles one row per task.
    """
    key_window = Window.partitionBy(sort_prefix(*keys), *keys)
    row_number = F.row_number().over(key_window.orderBy(*map(desc, order_by)))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def sort_prefix(*keys: str) -> Column:
    """Return a hash to prepend to window or sort-aggregation keys. Grouping is unaffected.

    Spark sorts fastest when the first eight bytes of a key differ, but ids share long prefixes.
    """
    return xxhash64(*keys)
