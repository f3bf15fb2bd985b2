"""Streaming ingestion of landing files into Bronze."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from haulhouse.jobs import bronze
from haulhouse.lakehouse import Lakehouse
from haulhouse.run import Run
from haulhouse.sources.feeds import Source
from haulhouse.streaming.batches import FileStreamSource, start


def start_ingest(
    lake: Lakehouse,
    source: Source,
    run_id: str,
    inbox: FileStreamSource,
    every: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch of new files to the source's Bronze table and log its row count.

    `run_id` is the stream's stable identifier: a restart with the same ID skips files already processed.
    Rows are stamped with the ingestion time of their micro-batch.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        bronze.append(
            lake, Run(datetime.now(timezone.utc), run_id), source, batch_df, batch_id
        )

    source_stream = inbox.stream(lake.spark, source.schema)
    return start(
        lake,
        f"bronze-{source.name}-{run_id}",
        source_stream,
        write_batch,
        "append",
        every,
    )
