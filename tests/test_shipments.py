"""Tests for transit times, milestones, routes and the incremental SLA refresh."""

from datetime import timedelta

import pytest

from haulhouse.jobs import bronze, dimensions, silver, sla_refresh
from haulhouse.operators import joins
from haulhouse.plans import shipments, transport
from haulhouse.queries.shipments import fastest_routes
from haulhouse.queries.shipments_sql import NETWORK_LEGS, SHIPMENT_MILESTONES
from haulhouse.run import Run
from haulhouse.sources.feeds import CARRIERS, TRACKING
from tests import brute_force
from tests.compare import collect_rows, fetch_sql_rows
from tests.samples import RUN_TIMESTAMP, RUN, carrier, make_june_timestamp, raw, scan


def make_shipment_scans(
    shipment_id, delivered_at: str, picked_up_at: str = "2024-06-01", **fields
) -> list[dict]:
    return [
        scan(shipment_id, "PICKUP", picked_up_at, **fields),
        scan(shipment_id, "DEL", delivered_at, **fields),
    ]


def test_sla_breach_uses_rounded_transit_time(spark):
    scans = [
        *make_shipment_scans("barely in time", "2024-06-06 00:07:11"),
        *make_shipment_scans("barely late", "2024-06-06 00:07:12"),
        *make_shipment_scans("backwards", "2024-05-31"),
        *make_shipment_scans("untimed", "n/a"),
        *make_shipment_scans(None, "2024-06-30"),
    ]
    transit_df = shipments.build_scans_with_transit(
        raw(spark, "shipment_tracking", *scans)
    ).filter("event_type_std = 'DELIVERED'")
    assert collect_rows(transit_df, "shipment_id", "transit_days", "sla_breached") == [
        (None, None, False),
        ("backwards", -1.0, False),
        ("barely in time", 5.0, False),
        ("barely late", 5.01, True),
        ("untimed", None, False),
    ]


def test_silver_keeps_all_scans_and_returns_write_counts(spark, lake):
    scans = [
        *make_shipment_scans("S1", "2024-06-09"),
        scan("S1", "DEL", "2024-06-02"),
        scan(None, None, None, carrier_id="K9"),
    ]
    bronze.append(lake, RUN, TRACKING, raw(spark, "shipment_tracking", *scans))
    bronze.append(
        lake, RUN, CARRIERS, raw(spark, "carrier_master", carrier("K1"), carrier("K1"))
    )
    dimensions.load_carriers(lake, RUN)
    assert silver.write_shipments(lake, RUN) == {
        "written": 4,
        "delivered": 2,
        "breached": 3,
    }
    silver_df = lake.silver("silver_shipments").read()
    assert collect_rows(silver_df, "carrier_name", "transit_days") == [
        (None, None),
        *[("Swiftmoor", 8.0)] * 3,
    ]


def test_milestones_use_earliest_non_null_value_per_attribute(spark):
    scans_df = raw(
        spark,
        "shipment_tracking",
        scan(
            "S1",
            "PICKUP",
            "n/a",
            location="Aldmere",
            carrier_id="K0",
            carrier_zone="Z9",
        ),
        scan("S1", "PICKUP", "2024-06-01", location="Dunlow", carrier_id=None),
        scan("S1", "PICKUP", "2024-06-01", location="Brisk", carrier_id=None),
        *(
            scan("S1", "FAILED_DEL", day, carrier_id="K2")
            for day in ("2024-06-02", "2024-06-02 00:00:00", None)
        ),
        scan("S1", "DEL", "2024-06-04", location="Eskby"),
        scan("S1", "DEL", "2024-06-03", location="Farrow"),
    )
    columns = (
        "carrier_id",
        "carrier_zone",
        "origin",
        "destination",
        "delivery_ts",
        "failed_attempts",
    )
    assert collect_rows(shipments.milestones(scans_df), *columns) == [
        ("K2", "Z9", "Brisk", "Farrow", make_june_timestamp(4), 1)
    ]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
def test_fastest_routes_match_dijkstra_on_observed_legs(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    legs = [leg for leg in fetch_sql_rows(data_dir, NETWORK_LEGS) if leg["legs"] >= 3]
    edges = [
        (leg["from_location"], leg["to_location"], leg["median_seconds"])
        for leg in legs
    ]
    origins = {
        shipment["origin"] for shipment in fetch_sql_rows(data_dir, SHIPMENT_MILESTONES)
    } - {None}
    assert collect_rows(fastest_routes(spark, data_dir)) == brute_force.cheapest_paths(
        origins, edges
    )


@pytest.mark.parametrize("broadcast_max_rows", [0, 100], ids=["shuffled", "broadcast"])
def test_adjusted_transit_controls_for_carrier_lane_mix(
    spark, monkeypatch, broadcast_max_rows
):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", broadcast_max_rows)
    # K1 is one day faster than K2 on both lanes, but mostly serves the long lane.
    trips = (
        [("K1", "long", 8)] * 2
        + [("K1", "short", 1), ("K2", "long", 9)]
        + [("K2", "short", 2)] * 2
    )
    scans = [
        event
        for index, (carrier_id, lane, days) in enumerate(trips)
        for event in make_shipment_scans(
            f"S{index}", f"2024-06-{1 + days:02}", carrier_id=carrier_id, location=lane
        )
    ]
    adjusted_df = transport.lane_adjusted_transit(
        shipments.milestones(raw(spark, "shipment_tracking", *scans)), sweeps=4
    )
    k1_row, k2_row = sorted(adjusted_df.collect())
    assert k1_row.avg_transit_days > k2_row.avg_transit_days
    assert (
        k1_row.adjusted_transit_days,
        k2_row.adjusted_transit_days,
    ) == pytest.approx((4.5, 5.5), abs=0.01)


def test_late_arriving_pickup_restates_earlier_month_exactly_once(spark, lake):
    def read_monthly_counts() -> list[tuple]:
        return collect_rows(
            lake.gold(sla_refresh.TABLE).read(),
            "month",
            "total_deliveries",
            "on_time_deliveries",
        )

    carriers_df = raw(spark, "carrier_master", carrier("K1"))
    next_run = Run(RUN_TIMESTAMP + timedelta(days=1))
    scans = [
        *make_shipment_scans("S1", "2024-05-30", "2024-05-29"),
        *make_shipment_scans("S2", "2024-06-02"),
    ]
    bronze.append(lake, RUN, TRACKING, raw(spark, "shipment_tracking", *scans))
    sla_refresh.refresh(lake, RUN, carriers_df)
    assert read_monthly_counts() == [(5, 1, 1), (6, 1, 1)]

    bronze.append(
        lake,
        next_run,
        TRACKING,
        raw(spark, "shipment_tracking", scan("S1", "PICKUP", "2024-05-01")),
    )
    assert [sla_refresh.refresh(lake, next_run, carriers_df) for _ in range(2)] == [
        True,
        False,
    ]
    assert read_monthly_counts() == [(5, 1, 0), (6, 1, 1)]


def test_sla_refresh_counts_batches_with_equal_or_out_of_order_timestamps(spark, lake):
    carriers_df = raw(spark, "carrier_master", carrier("K1"))
    batches = [
        (10, make_shipment_scans("S1", "2024-06-02")),
        (10, make_shipment_scans("S2", "2024-06-02")),
        (
            0,
            [
                *make_shipment_scans("S3", "2024-06-02"),
                scan("S1", "PICKUP", "2024-05-01"),
            ],
        ),
    ]
    for index, (offset_minutes, scans) in enumerate(batches):
        run = Run(RUN_TIMESTAMP + timedelta(minutes=offset_minutes), f"run{index}")
        bronze.append(lake, run, TRACKING, raw(spark, "shipment_tracking", *scans))
        assert sla_refresh.refresh(lake, run, carriers_df)
    incremental_df = lake.gold(sla_refresh.TABLE).read()
    assert collect_rows(incremental_df, "total_deliveries", "on_time_deliveries") == [
        (3, 2)
    ]
    sla_refresh.refresh(lake, Run(RUN_TIMESTAMP, rebuild=True), carriers_df)
    assert collect_rows(lake.gold(sla_refresh.TABLE).read()) == collect_rows(
        incremental_df
    )
