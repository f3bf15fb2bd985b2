"""Storage layout and table accessors for the lakehouse."""

import json
from collections.abc import Set
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string

from haulhouse.functions.times import timestamp_literal
from haulhouse.operators.joins import union_all
from haulhouse.run import Run
from haulhouse.sources import folders
from haulhouse.sources.extents import Extent
from haulhouse.sources.feeds import Source, read_raw_table
from haulhouse.sources.tables import PartitionedTable, VersionedTable, create_empty_df

MANIFEST = "_manifest.json"

_RUN_PARTITION_COLUMNS = ("source_system", "run_id")
_BATCH_PARTITION_COLUMNS = (*_RUN_PARTITION_COLUMNS, "batch_id")


@dataclass(frozen=True)
class Lakehouse:
    """Root directories of the layers, kept separate so that each can have its own permissions.

    `history_dir` holds raw tables that predate this lakehouse. They are treated as the earliest
    Bronze data and are read in place, never copied or modified.
    """

    spark: SparkSession
    landing_dir: str
    bronze_dir: str
    silver_dir: str
    gold_dir: str
    serving_dir: str
    control_dir: str
    history_dir: str | None = None

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, history_dir: str | None = None
    ) -> "Lakehouse":
        """Create a lakehouse with all layers under one root directory."""
        layers = ("landing", "bronze", "silver", "gold", "serving", "control")
        return cls(spark, *(f"{root}/{layer}" for layer in layers), history_dir)

    def landed(self, source: Source) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.landing_dir}/{source.name}",
            ("run_id",),
            allow_new_columns=True,
        )

    def bronze(self, source: Source) -> PartitionedTable:
        """Return the table `jobs.bronze` appends batches to. Read it with `read_bronze`, which handles compacted batches."""
        return PartitionedTable(
            self.spark,
            f"{self.bronze_dir}/{source.name}",
            _BATCH_PARTITION_COLUMNS,
            allow_new_columns=True,
        )

    def read_bronze(self, source: Source, run: Run) -> DataFrame:
        """Read all source rows visible to the run, including their `ingestion_timestamp`."""
        return self.read_extent(source, self.bronze_extent(source, run))

    def bronze_extent(self, source: Source, run: Run) -> Extent:
        """Return the source extent currently visible to the run. A batch is visible once it is in the audit log."""
        batches = self.logged_batches(source)
        if not batches and not self.history_dir:
            raise FileNotFoundError(f"{self.bronze(source).path} has not been written")
        return Extent(batches, self.history_dir, run.ingested_through)

    def logged_batches(self, source: Source) -> frozenset[str]:
        paths = folders.glob_paths(
            self.spark,
            f"{self.audit_log.folder(source_system=source.name)}/*/batch_id=*",
        )
        return frozenset("/".join(path.split("/")[-2:]) for path in paths)

    def read_extent(
        self, source: Source, extent: Extent, beyond: Extent | None = None
    ) -> DataFrame:
        """Read the rows of `extent`, optionally excluding those of `beyond`, an earlier extent that it contains."""
        ingested_at = col("ingestion_timestamp")
        if beyond is None:
            df = self._source_rows(source, extent)
        else:
            df = self._source_rows(source, Extent(extent.batches - beyond.batches))
            if beyond.ingested_through != extent.ingested_through:
                after_cutoff_df = self._source_rows(source, beyond).filter(
                    ingested_at > timestamp_literal(beyond.ingested_through)
                )
                df = union_all([df, after_cutoff_df])
        return (
            df.filter(ingested_at <= timestamp_literal(extent.ingested_through))
            if extent.ingested_through
            else df
        )

    def read_batches(self, source: Source, batches: Set[str]) -> DataFrame:
        """Read the given batches, including audit columns, from their original or compacted files."""
        table = self.bronze(source)
        compacted = self.merged_batches(source)
        source_dir = table.folder(source_system=source.name)
        df = table.read_folders(
            [f"{source_dir}/{batch}" for batch in batches - compacted.keys()]
        )
        if compacted_paths := {
            compacted[batch] for batch in batches & compacted.keys()
        }:
            excluded_batches = [
                batch
                for batch, path in compacted.items()
                if path in compacted_paths and batch not in batches
            ]
            is_excluded = format_string(
                "run_id=%s/batch_id=%s", "run_id", "batch_id"
            ).isin(excluded_batches)
            df = df.unionByName(
                self.spark.read.schema(df.schema)
                .parquet(*compacted_paths)
                .filter(~is_excluded)
            )
        return df

    def merged_dir(self, source: Source) -> str:
        return f"{self.bronze_dir}/merged/{source.name}"

    def merged_batches(self, source: Source) -> dict[str, str]:
        """Map each batch compacted by `jobs.compaction` to its current directory."""
        return {
            batch: manifest_path.replace(MANIFEST, month)
            for manifest_path in sorted(
                folders.glob_paths(
                    self.spark, f"{self.merged_dir(source)}/*/{MANIFEST}"
                )
            )
            for month, batches in json.loads(
                folders.read_text(self.spark, manifest_path)
            ).items()
            for batch in batches
        }

    def _source_rows(self, source: Source, extent: Extent) -> DataFrame:
        """Read source rows with columns in declared order (used for tie-breaking), followed by any added later."""
        if extent.history_dir:
            df = read_raw_table(self.spark, extent.history_dir, source.raw_table)
        else:
            df = create_empty_df(self.spark, source.raw_schema)
        return (
            union_all(
                [
                    df,
                    self.read_batches(source, extent.batches).drop(
                        *_BATCH_PARTITION_COLUMNS
                    ),
                ]
            )
            if extent.batches
            else df
        )

    def _snapshots(self, path: str) -> PartitionedTable:
        """Return a table with a full snapshot per load date. Snapshots dominate storage, so they use zstd compression."""
        return PartitionedTable(
            self.spark, path, ("load_date",), allow_new_columns=True, compression="zstd"
        )

    def silver(self, name: str) -> PartitionedTable:
        return self._snapshots(f"{self.silver_dir}/{name}")

    def dimension(self, name: str) -> VersionedTable:
        """Return a Silver dimension table."""
        return VersionedTable(self.spark, f"{self.silver_dir}/{name}")

    def fact(self, name: str) -> PartitionedTable:
        return self._snapshots(f"{self.gold_dir}/{name}")

    def gold(self, name: str) -> VersionedTable:
        """Return a Gold dimension or KPI table."""
        return VersionedTable(self.spark, f"{self.gold_dir}/{name}")

    def served(self, name: str) -> VersionedTable:
        """Return the serving table of Gold rows that satisfy the declared constraints."""
        return VersionedTable(self.spark, f"{self.serving_dir}/{name}")

    def rejected(self, name: str) -> VersionedTable:
        """Return the quarantine table of Gold rows excluded from serving."""
        return VersionedTable(self.spark, f"{self.control_dir}/rejected/{name}")

    @property
    def landing_errors(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.control_dir}/landing_errors", _RUN_PARTITION_COLUMNS
        )

    @property
    def watermarks(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.control_dir}/watermarks", _RUN_PARTITION_COLUMNS
        )

    @property
    def audit_log(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.control_dir}/audit_log", _BATCH_PARTITION_COLUMNS
        )

    @property
    def schema_log(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.control_dir}/schema_log", ("entry",)
        )

    @property
    def schema_alerts(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.control_dir}/schema_alerts", ("entry",)
        )
