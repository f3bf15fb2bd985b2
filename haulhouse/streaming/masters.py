"""Streaming merge of master data into an SCD Type 2 dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from haulhouse.lakehouse import Lakehouse
from haulhouse.operators.latest import latest_per_key
from haulhouse.operators.lineage import materialise_and_measure
from haulhouse.operators.versions import merge_affected_versions, merge_versions
from haulhouse.plans.dimensions import MasterEntity
from haulhouse.sources.feeds import MASTER_DATA
from haulhouse.streaming.batches import (
    FileStreamSource,
    UpsertTable,
    get_batch_table,
    start,
)


def start_dimension_merge(
    lake: Lakehouse,
    entity: MasterEntity,
    inbox: FileStreamSource,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each micro-batch into the entity's dimension, using each row's ingestion date as its load date.

    A micro-batch may contain several loads or a partial one, so the highest-precedence row per key and
    day is stored even if it created no new version. Each key in the batch is merged using its stored
    rows from the batch's earliest date onward. Other keys are excluded from the merge.
    """
    dimension = entity.dimension
    table = lake.dimension(entity.table)
    dedup_keys = (dimension.key, "start_date")
    daily_records = UpsertTable(
        get_batch_table(lake, f"{entity.table}_sightings"),
        dedup_keys,
        dimension.precedence,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_date_expr = F.min("start_date").cast("string")
        deduped_df, min_date = materialise_and_measure(
            latest_per_key(batch_df, dedup_keys, dimension.precedence), min_date_expr
        )
        daily_records.upsert(deduped_df, batch_id)
        if not table.exists():
            table.replace(merge_versions(dimension, deduped_df))
        elif min_date is not None:
            recent_df = daily_records.offered_through(batch_id).filter(
                col("start_date") >= lit(min_date).cast("date")
            )
            affected_df = recent_df.join(
                deduped_df.select(dimension.key), dimension.key, "left_semi"
            )
            table.replace(merge_affected_versions(dimension, affected_df, table.read()))

    entity_stream = entity.rows(inbox.stream(lake.spark, MASTER_DATA.raw_schema))
    dated_stream = entity_stream.withColumn(
        "start_date", to_date("ingestion_timestamp")
    )
    return start(lake, entity.table, dated_stream, write_batch, "append", every)
