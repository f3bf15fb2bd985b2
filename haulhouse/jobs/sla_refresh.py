"""Incrementally refresh the monthly SLA table from new tracking scans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import negative

from haulhouse.jobs import progress
from haulhouse.lakehouse import Lakehouse
from haulhouse.operators.joins import lookup_join, union_all
from haulhouse.operators.lineage import materialise
from haulhouse.operators.skew import hot_keys
from haulhouse.operators.upserts import split_affected
from haulhouse.plans import facts, kpis, shipments
from haulhouse.run import Run
from haulhouse.sources.feeds import TRACKING

TABLE = "kpi_sla_compliance_running"


def refresh(lake: Lakehouse, run: Run, carriers: DataFrame) -> bool:
    """Process the batches added to Bronze since the last refresh, regardless of their timestamps.

    A late-arriving pickup or second delivery scan changes the transit time of deliveries already counted,
    even in other months. The affected shipments' previous contributions are therefore retracted and their
    recomputed ones added; other groups keep their totals. Returns whether there was new data.
    """
    table = lake.gold(TABLE)
    increment = progress.get_increment(
        lake, run, TRACKING, table.read() if table.exists() else None
    )
    if increment.is_empty:
        return False
    if increment.stored is None:
        totals = _monthly_totals(_select_endpoint_scans(increment.arrived))
    else:
        totals = _restate_totals(
            increment.stored,
            _select_endpoint_scans(lake.read_extent(TRACKING, increment.applied)),
            _select_endpoint_scans(increment.arrived),
        )
    table.replace(
        kpis.with_delivery_rates(
            lookup_join(totals, carriers.select(kpis.CARRIER_COLUMNS), "carrier_id")
        )
    )
    progress.save_checkpoint(lake, table.read(), increment.extent)
    return True


def _restate_totals(
    existing_totals: DataFrame, processed_scans: DataFrame, new_scans: DataFrame
) -> DataFrame:
    affected_scans = materialise(
        split_affected(processed_scans, new_scans, ["shipment_id"])[0]
    )
    retractions = _monthly_totals(affected_scans).withColumns(
        {name: negative(name) for name in kpis.DELIVERY_TOTAL_COLUMNS}
    )
    return (
        union_all(
            [
                existing_totals,
                retractions,
                _monthly_totals(affected_scans.unionByName(new_scans)),
            ]
        )
        .groupBy("year", "month", "carrier_id")
        .agg(*(F.sum(name).alias(name) for name in kpis.DELIVERY_TOTAL_COLUMNS))
    )


def _select_endpoint_scans(tracking: DataFrame) -> DataFrame:
    scans = tracking.filter(shipments.affects_transit_time())
    return scans.select(
        "shipment_id", "carrier_id", "event_type", "event_timestamp", "location"
    )


def _monthly_totals(endpoint_scans: DataFrame) -> DataFrame:
    events = facts.with_shipment_date_key(
        shipments.build_scans_with_transit(
            endpoint_scans, hot=hot_keys(endpoint_scans, ["shipment_id"])
        )
    )
    return kpis.aggregate_deliveries(events, *kpis.year_and_month(), "carrier_id")
