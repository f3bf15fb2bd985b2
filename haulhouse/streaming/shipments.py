"""Streaming shipment pickup, delivery and SLA breach status, updated as late scans arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from haulhouse.lakehouse import Lakehouse
from haulhouse.plans import shipments
from haulhouse.sources.feeds import TRACKING
from haulhouse.streaming.batches import (
    FileStreamSource,
    UpsertTable,
    get_batch_table,
    start,
)


def start_sla(
    lake: Lakehouse, inbox: FileStreamSource, every: str | None = None
) -> StreamingQuery:
    """Upsert one row per shipment and append an alert the first time a shipment breaches its SLA."""
    scans = shipments.parse_scans(inbox.stream(lake.spark, TRACKING.raw_schema)).filter(
        "shipment_id IS NOT NULL"
    )
    transit_metrics = shipments.with_transit_metrics(
        scans.groupBy("shipment_id").agg(*shipments.span_aggregates())
    )
    sla_table = _sla_table(lake)
    alerts_table = _alerts_table(lake)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sla_table.upsert(batch_df, batch_id)
        # Read the written batch back to avoid recomputing the stateful aggregation.
        breached_df = sla_table.changes.read(batch_id=batch_id).filter("sla_breached")
        if batch_id:
            breached_df = breached_df.join(
                alerts_table.offered_through(batch_id - 1), "shipment_id", "left_anti"
            )
        alerts_table.upsert(
            breached_df.withColumnRenamed("batch_id", "raised_in_batch"), batch_id
        )

    return start(lake, "shipment_sla", transit_metrics, write_batch, "update", every)


def read_sla(lake: Lakehouse) -> DataFrame:
    """Return each shipment's SLA status based on the scans processed so far."""
    return _sla_table(lake).read()


def read_alerts(lake: Lakehouse) -> DataFrame:
    """Return each breached shipment's state as of the micro-batch that first detected the breach."""
    return _alerts_table(lake).read()


def _sla_table(lake: Lakehouse) -> UpsertTable:
    return UpsertTable(get_batch_table(lake, "shipment_sla"), ("shipment_id",))


def _alerts_table(lake: Lakehouse) -> UpsertTable:
    return UpsertTable(get_batch_table(lake, "shipment_sla_alerts"), ("shipment_id",))
