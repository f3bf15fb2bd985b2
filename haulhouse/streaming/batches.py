"""File stream sources and exactly-once micro-batch writes.

If a query stops before committing its checkpoint, Spark replays the batch with the same ID and rows.
Every write here overwrites its `batch_id` partition, so replays are idempotent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from haulhouse.lakehouse import Lakehouse
from haulhouse.operators.latest import latest_per_key
from haulhouse.operators.lineage import intermediate_results
from haulhouse.sources import folders
from haulhouse.sources.tables import PartitionedTable


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source over a directory of Parquet files. `files_per_batch` limits the micro-batch size."""

    folder: str
    files_per_batch: int = 1_000

    def stream(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.folder)
        )


def start(
    lake: Lakehouse,
    stream_name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint for `stream_name`.

    With a `trigger_interval` such as "5 minutes", the query keeps running; otherwise it processes all
    available data and then stops.
    """
    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        intermediate_results()(write_batch)
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", f"{lake.control_dir}/streams/{stream_name}"
    ).start()


def get_batch_table(lake: Lakehouse, table_name: str) -> PartitionedTable:
    """Return a stream's output table, to which each micro-batch appends a `batch_id` partition."""
    return PartitionedTable(
        lake.spark, f"{lake.silver_dir}/live/{table_name}", ("batch_id",)
    )


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with one row per key. Upsert cost scales with batch size, not table size.

    Each batch writes only its own rows, and readers select the highest-ranked row per key by `precedence`.
    Every `compact_every` batches, compaction writes a full snapshot so readers can skip older partitions.
    """

    changes: PartitionedTable
    keys: tuple[str, ...]
    precedence: tuple[str, ...] = ("batch_id",)
    compact_every: int = 50

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch containing at most one row per key."""
        if batch_id and batch_id % self.compact_every == 0:
            combined_df = df.withColumn("batch_id", lit(batch_id)).unionByName(
                self.offered_through(batch_id - 1)
            )
            df = latest_per_key(combined_df, self.keys, self.precedence)
        self.changes.replace(df, batch_id=batch_id)

    def read(self) -> DataFrame:
        """Read the table as of the latest written batch."""
        latest_batch_id = max(map(int, self.changes.partitions()), default=0)
        return latest_per_key(
            self.offered_through(latest_batch_id), self.keys, self.precedence
        ).drop("batch_id")

    def offered_through(self, batch_id: int) -> DataFrame:
        """Read from the last compaction through `batch_id`, without deduplicating or listing older partitions."""
        batch_ids = range(batch_id - batch_id % self.compact_every, batch_id + 1)
        partition_paths = (self.changes.folder(batch_id=i) for i in batch_ids)
        return self.changes.read_folders(
            [
                path
                for path in partition_paths
                if folders.exists(self.changes.spark, path)
            ]
        )
