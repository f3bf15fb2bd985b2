"""Tests for streaming tables, checked between micro-batches. Each batch after the first also restarts the query."""

from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from haulhouse.plans.dimensions import CUSTOMERS
from haulhouse.sources.feeds import TRACKING
from haulhouse.sources.tables import PartitionedTable
from haulhouse.streaming import bronze, masters, orders, shipments
from haulhouse.streaming import stock as live_stock
from haulhouse.streaming.batches import FileStreamSource, UpsertTable, get_batch_table
from tests.compare import collect_rows, collect_values
from tests.samples import (
    make_customer,
    create_df,
    make_june_timestamp,
    order,
    raw,
    scan,
    stock,
    write_raw_parquet,
)


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes rows to a new Parquet file in a table's streaming source directory."""
    file_ids = count()

    def write_source_file(table: str, *rows: dict) -> FileStreamSource:
        write_raw_parquet(tmp_path / table / f"{next(file_ids)}.parquet", table, rows)
        return FileStreamSource(str(tmp_path / table))

    return write_source_file


@pytest.fixture
def crash_after_first_write(monkeypatch):
    """Let the next write succeed, then fail the query before it commits the batch to its checkpoint."""
    original_replace = PartitionedTable.replace

    def replace_and_crash(*args, **kwargs):
        original_replace(*args, **kwargs)
        monkeypatch.undo()
        raise OSError("made to crash")

    monkeypatch.setattr(PartitionedTable, "replace", replace_and_crash)


def test_bronze_ingests_batch_exactly_once_after_crash(
    lake, deliver, crash_after_first_write
):
    source = deliver("shipment_tracking", scan("S1", "DEL", ""), scan("S1", "DEL", ""))
    with pytest.raises(StreamingQueryException):
        bronze.start_ingest(lake, TRACKING, "live", source).awaitTermination()
    bronze.start_ingest(
        lake, TRACKING, "live", deliver("shipment_tracking", scan(None, None, None))
    ).awaitTermination()
    assert collect_values(lake.bronze(TRACKING).read(), "shipment_id") == [
        None,
        "S1",
        "S1",
    ]
    assert collect_rows(lake.audit_log.read(), "batch_id", "records_written") == [
        (0, 2),
        (1, 1),
    ]


def test_late_order_event_does_not_overwrite_newer_event(lake, deliver):
    batches = [
        [
            order(event_timestamp=make_june_timestamp(5), order_status="DEL"),
            order("O2"),
            order(None),
        ],
        [
            order(event_timestamp=make_june_timestamp(2), order_status="SHP"),
            order("O2", event_timestamp=make_june_timestamp(2), order_status="SHP"),
        ],
    ]
    for batch in batches:
        orders.start_status(lake, deliver("order_events", *batch)).awaitTermination()
    assert collect_rows(orders.read_status(lake), "order_id", "order_status_std") == [
        ("O1", "DELIVERED"),
        ("O2", "SHIPPED"),
    ]
    assert collect_values(
        get_batch_table(lake, "orders_quarantine").read(), "missing_fields"
    ) == ["order_id"]


def test_window_counts_deduplicate_events_and_include_very_late_events(lake, deliver):
    batches = [
        [make_june_timestamp(30, 2), make_june_timestamp(30, 5, 59)],
        [make_june_timestamp(30, 2), make_june_timestamp(30, 6), datetime(1970, 1, 1)],
    ]
    for timestamps in batches:
        source = deliver(
            "order_events",
            *(order(event_timestamp=timestamp) for timestamp in timestamps),
        )
        orders.start_windows(lake, source).awaitTermination()
    assert collect_rows(orders.read_windows(lake), "window_start", "event_count") == [
        (datetime(1969, 12, 31, 22), 1),
        (make_june_timestamp(30, 2), 2),
        (make_june_timestamp(30, 6), 1),
    ]


def test_delivery_join_matches_once_regardless_of_arrival_order(lake, deliver):
    scan_times = {
        "at once": "06-01",
        "last moment": "07-01",
        "too late": "07-01 00:00:01",
        "too early": "05-31",
    }
    early_scans = [
        scan(shipment_id, "DEL", f"2024-{scan_time}")
        for shipment_id, scan_time in scan_times.items()
    ]
    batches = [
        ([order("O2")], early_scans),
        (
            [order(), order(), order("O2")],
            [*early_scans, scan("after its order", "DEL", "2024-06-02", order_id="O2")],
        ),
    ]
    for events, scans in batches:
        sources = deliver("order_events", *events), deliver("shipment_tracking", *scans)
        orders.start_deliveries(lake, *sources).awaitTermination()
    matches = collect_rows(orders.read_deliveries(lake), "shipment_id", "hours_to_door")
    assert matches == [
        ("after its order", 24.0),
        ("at once", 0.0),
        ("last moment", 720.0),
    ]


def test_delivery_join_recovers_from_crash_without_state_store(
    lake, deliver, crash_after_first_write
):
    first_scan = scan("S1", "DEL", "2024-06-03")
    second_scan = scan("S2", "DEL", "2024-06-04")
    sources = deliver("order_events", order()), deliver("shipment_tracking", first_scan)
    with pytest.raises(StreamingQueryException):
        orders.start_deliveries(lake, *sources).awaitTermination()
    for _ in range(2):  # Send the same records twice to exercise deduplication.
        deliver(
            "order_events",
            order(),
            order(order_placed_at="2024-06-02"),
            order(order_placed_at="n/a"),
        )
        deliver(
            "shipment_tracking",
            first_scan,
            second_scan,
            scan(None, "DEL", "2024-06-04"),
        )
        query = orders.start_deliveries(lake, *sources)
        query.awaitTermination()
    matches = collect_rows(orders.read_deliveries(lake), "shipment_id", "hours_to_door")
    assert matches == [("S1", 24.0), ("S1", 48.0), ("S2", 48.0), ("S2", 72.0)]
    assert query.lastProgress.stateOperators == []


def test_late_scans_update_shipment_and_alert_only_once(
    lake, deliver, crash_after_first_write
):
    initial_scans = [
        scan("S1", "PICKUP", "2024-06-08"),
        scan("S1", "DEL", "2024-06-10"),
        scan("S2", "lost", None),
    ]
    with pytest.raises(StreamingQueryException):
        shipments.start_sla(
            lake, deliver("shipment_tracking", *initial_scans)
        ).awaitTermination()
    for late_scan in (
        scan("S1", "PICKUP", "2024-06-01"),
        scan("S1", "DEL", "2024-06-11"),
    ):
        shipments.start_sla(
            lake, deliver("shipment_tracking", late_scan)
        ).awaitTermination()
    assert collect_rows(shipments.read_sla(lake), "shipment_id", "transit_days") == [
        ("S1", 10.0),
        ("S2", None),
    ]
    assert collect_rows(shipments.read_alerts(lake), "shipment_id", "transit_days") == [
        ("S1", 9.0)
    ]


def test_stock_alerts_use_latest_snapshot_date_regardless_of_arrival_order(
    spark, lake, deliver
):
    warehouses_df = raw(
        spark, "warehouse_master", {"warehouse_id": "W1", "warehouse_name": "Depot"}
    )
    steps = [
        (
            [stock(5, 3), stock(5, 1, warehouse_id="W2")],
            [("W1", "Depot", 7), ("W2", None, 9)],
        ),
        (
            [
                stock(4, 50, updated_at=make_june_timestamp(9)),
                stock(6, None, warehouse_id="W2"),
            ],
            [("W1", "Depot", 7)],
        ),
        ([stock(6, 10)], []),
    ]
    for reports, expected in steps:
        live_stock.start_alerts(
            lake, warehouses_df, deliver("warehouse_inventory", *reports)
        ).awaitTermination()
        assert (
            collect_rows(
                live_stock.read_open_alerts(lake),
                "warehouse_id",
                "warehouse_name",
                "shortfall",
            )
            == expected
        )


def test_customer_history_is_independent_of_batch_boundaries(lake, deliver):
    # The June 15 load spans both batches. The row that wins the tie-break arrives first and changes no attributes.
    batches = [
        [
            make_customer("C1", 1, "Aldmere"),
            make_customer("C1", 8, "Colmar"),
            make_customer("C1", 15, "Colmar"),
        ],
        [make_customer("C1", 15, "Brisk"), make_customer("C1", 22, "Aldmere")],
    ]
    table = lake.dimension("dim_customer")
    keys_by_batch = []
    for batch in batches:
        masters.start_dimension_merge(
            lake, CUSTOMERS, deliver("master_data", *batch)
        ).awaitTermination()
        assert table.read().filter("is_current").count() == 1
        keys_by_batch.append(
            set(collect_rows(table.read(), "start_date", "customer_sk"))
        )
    expected = [
        (date(2024, 6, day), city)
        for day, city in ((1, "Aldmere"), (8, "Colmar"), (22, "Aldmere"))
    ]
    assert collect_rows(table.read(), "start_date", "city") == expected
    assert keys_by_batch[0] < keys_by_batch[1]


def test_upsert_table_is_correct_after_compaction_and_batch_replay(spark, lake):
    table = UpsertTable(get_batch_table(lake, "levels"), ("id",), compact_every=2)
    batches = [
        (0, [("a", 1), ("b", 1)]),
        (1, [("a", 2)]),
        (2, [("c", 3)]),
        (2, [("c", 3)]),
        (3, [("b", 0)]),
        (4, []),
    ]
    expected = {}
    for batch_id, rows in batches:
        table.upsert(create_df(spark, "id string, level int", rows), batch_id)
        expected.update(rows)
        assert collect_rows(table.read()) == sorted(expected.items())
