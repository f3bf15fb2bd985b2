"""Helpers for managing broadcast variables and shuffle files on executors."""

import pickle
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size together with its code. Each Python worker loads it once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value. Spark's broadcast would otherwise pickle its class by reference."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files when each query finishes instead of waiting for garbage collection.

    Use for queries whose results are materialised, so the shuffle files are not needed for recomputation.
    """
    previous_value = spark.conf.get(_FILE_CLEANUP)
    spark.conf.set(_FILE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_FILE_CLEANUP, previous_value)
