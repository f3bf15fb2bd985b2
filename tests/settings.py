"""Temporary Spark session config overrides for tests."""

from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def overridden(spark: SparkSession, settings: dict):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
