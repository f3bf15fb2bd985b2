"""Joins and unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    when,
)

# At this row count, a table with an id and a few numeric columns takes tens of megabytes.
BROADCAST_MAX_ROWS = 500_000

# The rows of one hot key are spread over at most this many tasks.
_MAX_SALTS = 1_000


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    hot: Column | None = None,
) -> DataFrame:
    """Left, inner or semi join potentially skewed `rows` to a `lookup_df` with few rows per key.

    Spark broadcasts the lookup table if it is small at runtime, and otherwise splits the skewed
    partitions it detects in `rows`. Keys matching `hot` (see `skew.hot_keys`) are salted, so they are
    distributed across tasks regardless of Spark's skew detection.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if hot is None:
        return rows.join(
            lookup_df.withColumns({key: force_separate_shuffle(key) for key in keys}),
            keys,
            how,
        )
    # Salting by partition id spreads even identical rows and is stable across task retries.
    salted = rows.withColumn(
        "_salt", when(hot, spark_partition_id() % _MAX_SALTS).otherwise(0)
    )
    salts = sequence(lit(0), when(hot, _MAX_SALTS - 1).otherwise(0))
    return salted.join(
        lookup_df.withColumn("_salt", explode(salts)), [*keys, "_salt"], how
    ).drop("_salt")


def force_separate_shuffle(key: Column | str) -> Column:
    """Wrap a join key in a no-op expression to force a separate shuffle on this side of the join.

    Spark optimises a skewed join only when both sides read directly from a shuffle. A table just
    grouped or windowed by the join key would otherwise reuse its existing partitioning.
    """
    return greatest(key, key)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if `row_count` is at most `BROADCAST_MAX_ROWS`."""
    return broadcast(df) if row_count <= BROADCAST_MAX_ROWS else df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that holds each DataFrame's name."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
