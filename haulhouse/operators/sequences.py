"""Ordered window functions for keys that may have too many rows for one task.

Non-skewed keys use a standard window. Rows with hot keys are range-partitioned into consecutive
slices. Each slice is windowed independently, and one summary row per slice propagates the result
across slice boundaries. Both paths produce the same values. `is_hot` comes from `skew.hot_keys`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    spark_partition_id,
    struct,
    zeroifnull,
)

from haulhouse.operators.lineage import materialise

_SLICE_KEYS = ["_key", "_slice"]


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    columns: Sequence[str],
    is_hot: Column | None,
) -> DataFrame:
    """Add a `previous` struct with `columns` from the preceding row per key, or null for the first row."""
    values = struct(*columns)
    previous_values = lag(values).over(Window.partitionBy(*keys).orderBy(*order_by))
    if is_hot is None:
        return df.withColumn("previous", previous_values)

    partitioned = _range_partition(df.filter(is_hot), keys, order_by)
    slice_window = Window.partitionBy(*_SLICE_KEYS).orderBy(*order_by)
    boundary_values = (
        partitioned.withColumn("_is_last", lead("_slice").over(slice_window).isNull())
        .filter("_is_last")
        .select(
            *_SLICE_KEYS,
            lag(values)
            .over(Window.partitionBy("_key").orderBy("_slice"))
            .alias("_before"),
        )
    )
    hot_result = partitioned.join(boundary_values, _SLICE_KEYS).select(
        *df.columns,
        coalesce(lag(values).over(slice_window), "_before").alias("previous"),
    )
    return (
        df.filter(~is_hot)
        .withColumn("previous", previous_values)
        .unionByName(hot_result)
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    is_hot: Column | None,
) -> DataFrame:
    """Add a running total per key for each amount, including the current row. Amounts must be non-null."""

    def build_running_totals(partition_by: Sequence[str]) -> dict[str, Column]:
        running_window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {
            name: F.sum(amount).over(running_window) for name, amount in amounts.items()
        }

    if is_hot is None:
        return df.withColumns(build_running_totals(keys))

    partitioned = _range_partition(df.filter(is_hot), keys, order_by)
    offset_window = (
        Window.partitionBy("_key")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*_SLICE_KEYS)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *_SLICE_KEYS,
            *(
                zeroifnull(F.sum(name).over(offset_window)).alias(f"_{name}")
                for name in amounts
            ),
        )
    )
    hot_result = partitioned.join(offsets, _SLICE_KEYS).select(
        *df.columns,
        *(
            (total + col(f"_{name}")).alias(name)
            for name, total in build_running_totals(_SLICE_KEYS).items()
        ),
    )
    return (
        df.filter(~is_hot)
        .withColumns(build_running_totals(keys))
        .unionByName(hot_result)
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    # Range bounds can differ between evaluations, so materialise the slices before use.
    partitioned = df.repartitionByRange(*keys, *order_by)
    return materialise(
        partitioned.withColumns({"_key": struct(*keys), "_slice": spark_partition_id()})
    )
