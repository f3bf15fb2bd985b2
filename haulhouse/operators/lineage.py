"""Checkpointing of intermediate results to Parquet, so they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation

from haulhouse.session import new_checkpoint_path
from haulhouse.sources.folders import resolve_hadoop_path

_materialised_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scoped_intermediates: ContextVar[list[DataFrame]] = ContextVar("intermediate results")


def materialise(df: DataFrame) -> DataFrame:
    """Write `df` to the shared checkpoint directory and read it back.

    This truncates the lineage and gives Spark accurate size statistics, so downstream joins
    broadcast the result exactly when it is small.
    """
    spark = df.sparkSession
    path = new_checkpoint_path(spark, "step")
    df.write.parquet(path)
    materialised = spark.read.schema(df.schema).parquet(path)
    _materialised_paths[materialised] = path
    _scoped_intermediates.get([]).append(materialised)
    return materialised


def materialise_and_measure(df: DataFrame, aggregate: Column) -> tuple[DataFrame, Any]:
    """Materialise `df`, computing one aggregate over its rows in the same pass."""
    observation = Observation()
    materialised = materialise(df.observe(observation, aggregate.alias("value")))
    return materialised, observation.get["value"]


def discard(*dfs: DataFrame) -> None:
    """Delete the checkpoint files of DataFrames that will not be read again.

    Raises KeyError for any DataFrame that was not returned by `materialise` in this process.
    """
    for df in dfs:
        file_system, path = resolve_hadoop_path(
            df.sparkSession, _materialised_paths.pop(df)
        )
        file_system.delete(path, True)


@contextmanager
def intermediate_results() -> Iterator[list[DataFrame]]:
    """Discard everything materialised in this context on exit. Intended for jobs that write their own output."""
    intermediates: list[DataFrame] = []
    token = _scoped_intermediates.set(intermediates)
    try:
        yield intermediates
    finally:
        _scoped_intermediates.reset(token)
        discard(*(df for df in intermediates if df in _materialised_paths))


def materialise_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Materialise the result of `compute` and discard its intermediate results."""
    with intermediate_results() as intermediates:
        result = materialise(compute())
        intermediates.remove(result)
    return result
