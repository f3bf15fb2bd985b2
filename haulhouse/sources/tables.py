"""Parquet tables with idempotent writes.

Both table types store their schema in a sidecar file. Reads therefore skip schema inference from
Parquet footers, work on empty tables, and return null for columns missing from older files.
"""

import json
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_join, col, collect_set, count, lit
from pyspark.sql.types import StructType

from haulhouse.sources import folders
from haulhouse.sources.schemas import SchemaChange, check_schema

Metrics = Mapping[str, Column]


@dataclass(frozen=True)
class PartitionedTable:
    """A table written one partition at a time, by load date, run or batch.

    Appends are partition overwrites, so retries never duplicate rows. Spark writes to a hidden
    staging directory, so uncommitted data is never visible. The commit is not atomic: it deletes
    the old partition and then renames the new one. A failure between these steps leaves the
    partition missing until the write is retried.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...]
    allow_new_columns: bool = False
    compression: str | None = None

    def schema(self) -> StructType | None:
        """Return the table's schema, or None before its first write."""
        # Schema evolution only adds columns, so the widest schema is the latest.
        schema_files = folders.glob_paths(self.spark, f"{self.path}/_schema-*.json")
        return _read_schema(self.spark, max(schema_files)) if schema_files else None

    def exists(self, **partition: Any) -> bool:
        """Return whether the table, or the given partition, has been written."""
        return (
            folders.exists(self.spark, self.folder(**partition))
            and self.schema() is not None
        )

    def folder(self, **partition: Any) -> str:
        """Return the partition path for the given leading partition column values."""
        segments = [
            f"{name}={partition[name]}" for name in self.partition_by[: len(partition)]
        ]
        for segment in segments:
            if not re.fullmatch(r"\w+=[\w.-]+", segment, re.ASCII):
                raise ValueError(
                    f"Use only letters, digits, '_', '.' and '-' in {segment!r}"
                )
        return "/".join([self.path, *segments])

    def partitions(self, **prefix: Any) -> list[str]:
        """List the values, as strings, of the first partition column not specified in `prefix`."""
        paths = folders.glob_paths(
            self.spark, f"{self.folder(**prefix)}/{self.partition_by[len(prefix)]}=*"
        )
        return sorted(path.rpartition("=")[2] for path in paths)

    def files(self) -> dict[str, set[str]]:
        """Return data files grouped by top-level partition value. Every write generates new file names."""
        files_by_partition = defaultdict(set)
        for file in self.read().inputFiles():
            files_by_partition[
                file.split("/")[-1 - len(self.partition_by)].rpartition("=")[2]
            ].add(file)
        return dict(files_by_partition)

    def read(self, **partition: Any) -> DataFrame:
        """Read the whole table, or one partition without listing the others."""
        folder = self.folder(**partition)
        if not folders.exists(self.spark, folder):
            raise FileNotFoundError(f"{folder} has not been written")
        return self.read_folders([folder])

    def read_folders(self, partition_folders: Sequence[str]) -> DataFrame:
        """Read zero or more partitions without listing the others."""
        schema = self.schema()
        if schema is None:
            raise FileNotFoundError(f"{self.path} has not been written")
        if not partition_folders:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*partition_folders)
            .to(schema)
        )

    def read_latest(self, as_of_date: date) -> DataFrame | None:
        """Read the latest date partition on or before `as_of_date`, or return None if there is none."""
        partition_dates = [
            value for value in self.partitions() if value <= str(as_of_date)
        ]
        return (
            self.read(**{self.partition_by[0]: partition_dates[-1]})
            if partition_dates
            else None
        )

    def new_columns(self, rows: DataFrame, **partition: Any) -> list[SchemaChange]:
        """Return the columns that writing `rows` would add. Raise if the schema is incompatible."""
        table_schema = self.schema()
        if table_schema is None:
            return []
        return check_schema(
            self.path,
            table_schema,
            _with_partition_columns(rows, partition).schema,
            self.allow_new_columns,
        )

    def replace(
        self, rows: DataFrame, metrics: Metrics | None = None, **partition: Any
    ) -> dict[str, Any]:
        """Overwrite one partition. Return the row count under the "rows" key, plus any requested metrics."""
        if set(partition) != set(self.partition_by):
            raise ValueError(f"Name exactly the partition columns {self.partition_by}")
        folder = self.folder(**partition)
        write_metrics = self._overwrite(rows, metrics, partition)
        if not write_metrics["rows"]:
            self._write_empty(rows, folder)
        return write_metrics

    def replace_each(self, rows: DataFrame, partition_values: Sequence[Any]) -> int:
        """Overwrite several partitions in a single write. Requires exactly one partition column."""
        (partition_column,) = self.partition_by
        filtered_df = rows.filter(col(partition_column).isin(list(partition_values)))
        written_partitions = array_join(
            collect_set(partition_column).cast("array<string>"), ","
        )
        write_metrics = self.replace_present(
            filtered_df, {"filled": written_partitions}
        )
        for value in set(map(str, partition_values)) - set(
            write_metrics["filled"].split(",")
        ):
            self._write_empty(rows, self.folder(**{partition_column: value}))
        return write_metrics["rows"]

    def replace_present(
        self, rows: DataFrame, metrics: Metrics | None = None
    ) -> dict[str, Any]:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        return self._overwrite(rows, metrics, partition={})

    def _overwrite(
        self, rows: DataFrame, metrics: Metrics | None, partition: Mapping[str, Any]
    ) -> dict[str, Any]:
        observed_df, observation = _observe(rows, metrics)
        # Add the partition columns last so Spark recognises them as constants and skips sorting by them.
        output_df = _with_partition_columns(observed_df, partition)
        if self.schema() is None or self.new_columns(output_df):
            self._record_schema(output_df.schema)
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*self.partition_by).parquet(
            self.path, compression=self.compression
        )
        return observation.get

    def _write_empty(self, template_df: DataFrame, folder: str) -> None:
        # Dynamic overwrite skips partitions with no incoming rows, which would leave stale data here.
        template_df.drop(*self.partition_by).filter("false").write.mode(
            "overwrite"
        ).parquet(folder)

    def _record_schema(self, schema: StructType) -> None:
        schema_file = f"{self.path}/_schema-{len(schema):05d}.json"
        try:
            folders.create_text(self.spark, schema_file, schema.toNullable().json())
        except OSError:
            # A concurrent write to another partition may have already created the file.
            if not folders.exists(self.spark, schema_file):
                raise


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table that is fully replaced on each write.

    Each write goes to a new version directory and is committed by creating its schema file. Readers
    always see a consistent snapshot, and a new version can safely be derived from the previous one.
    """

    spark: SparkSession
    path: str

    def versions(self) -> list[str]:
        """Return the paths of the committed versions, oldest first."""
        schema_files = folders.glob_paths(
            self.spark, f"{self.path}/version-*/_schema.json"
        )
        return sorted(file.rpartition("/")[0] for file in schema_files)

    def exists(self) -> bool:
        return bool(self.versions())

    def read(self) -> DataFrame:
        """Read the latest committed version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"{self.path} has not been written")
        schema = _read_schema(self.spark, f"{versions[-1]}/_schema.json")
        return self.spark.read.schema(schema).parquet(versions[-1])

    def replace(
        self, rows: DataFrame, metrics: Metrics | None = None
    ) -> dict[str, Any]:
        """Write a new version. Return the row count under the "rows" key, plus any requested metrics."""
        version_paths = folders.glob_paths(self.spark, f"{self.path}/version-*")
        next_version = 1 + max(
            (int(path.rpartition("-")[2]) for path in version_paths), default=0
        )
        folder = f"{self.path}/version-{next_version:08d}"
        observed_df, observation = _observe(rows, metrics)
        observed_df.write.parquet(folder)
        folders.create_text(self.spark, f"{folder}/_schema.json", rows.schema.json())
        return observation.get


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.sql(
        f"SELECT inline(CAST(array() AS array<struct<{schema.toDDL()}>>)) LIMIT 0"
    )


def rebalance_for_write(rows: DataFrame) -> DataFrame:
    """Rebalance partitions after a selective filter on a large scan, to avoid writing a small file per task."""
    return rows.hint("rebalance")


def _with_partition_columns(rows: DataFrame, partition: Mapping[str, Any]) -> DataFrame:
    return (
        rows.withColumns({name: lit(value) for name, value in partition.items()})
        if partition
        else rows
    )


def _observe(rows: DataFrame, metrics: Metrics | None) -> tuple[DataFrame, Observation]:
    """Collect the row count and metrics during the write, without a second pass or double-counting task retries."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in (metrics or {}).items()]
    return (
        rows.observe(observation, count(lit(1)).alias("rows"), *metric_columns),
        observation,
    )


def _read_schema(spark: SparkSession, schema_file: str) -> StructType:
    return StructType.fromJson(json.loads(folders.read_text(spark, schema_file)))
