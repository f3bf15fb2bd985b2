"""Tests for order business rules and the Silver order tables."""

from datetime import date, timedelta

from pyspark.sql.functions import lit

from haulhouse.jobs import bronze, silver
from haulhouse.plans import order_flow, orders, shipments
from haulhouse.run import Run
from haulhouse.sources.feeds import ORDERS
from tests.compare import collect_rows, collect_values
from tests.samples import RUN_TIMESTAMP, RUN, make_june_timestamp, order, raw, scan

ORDER_TABLES = ("silver_orders", "orders_at_risk", "orders_quarantine")


def build_order_snapshot(spark, *events):
    return orders.build_snapshot(raw(spark, "order_events", *events), RUN)


def append_order_events(lake, run, *events):
    bronze.append(lake, run, ORDERS, raw(lake.spark, "order_events", *events))


def test_snapshot_keeps_latest_valid_event_and_breaks_ties_by_greatest_row(spark):
    snapshot_df = build_order_snapshot(
        spark,
        order(event_timestamp=None, quantity=9),
        order(event_timestamp=make_june_timestamp(2), quantity=None),
        order(event_timestamp=make_june_timestamp(2), quantity=2),
        order(event_timestamp=make_june_timestamp(3), quantity=3, customer_id=None),
    )
    assert collect_values(snapshot_df, "quantity") == [2]


def test_only_open_orders_placed_over_48_hours_ago_are_at_risk(spark):
    snapshot_df = build_order_snapshot(
        spark,
        order("just over", order_placed_at="2024-06-29 05:59:59"),
        order("exactly", order_placed_at="2024-06-29 06:00:00"),
        order("by its offset", order_placed_at="2024-06-29T07:00:00+02:00"),
        order("unreadable", order_placed_at="n/a"),
        *(order(status, order_status=status) for status in ("DEL", "CAN", "lost")),
    )
    assert collect_rows(
        orders.at_risk(snapshot_df, RUN_TIMESTAMP), "order_id", "hours_since_order"
    ) == [
        ("by its offset", 49.0),
        ("just over", (48 * 3600 + 1) / 3600),
    ]


def test_orders_nearing_sla_become_at_risk_by_next_run(spark):
    placed_times = {
        "flagged": "29 05:00",
        "due now": "29 06:00",
        "due tonight": "29 20:30",
        "due later": "30 06:00",
    }
    snapshot_df = build_order_snapshot(
        spark,
        *(
            order(order_id, order_placed_at=f"2024-06-{time}:00")
            for order_id, time in placed_times.items()
        ),
    )
    assert collect_rows(
        orders.get_orders_nearing_sla(snapshot_df, RUN_TIMESTAMP),
        "order_id",
        "hours_left",
    ) == [("due now", 0), ("due tonight", 14.5)]
    assert collect_values(
        orders.get_orders_nearing_sla(snapshot_df, RUN_TIMESTAMP + timedelta(hours=12)),
        "order_id",
    ) == ["due tonight"]
    assert collect_values(
        orders.get_orders_nearing_sla(snapshot_df, RUN_TIMESTAMP - timedelta(hours=4)),
        "order_id",
    ) == ["flagged"]


def test_cleanse_orders_returns_counts_and_is_idempotent(lake):
    invalid_event = order(None, warehouse_id=None)
    append_order_events(
        lake,
        RUN,
        order(),
        order(),
        order("O2", order_status="DEL", customer_id=""),
        invalid_event,
        invalid_event,
    )
    run_outputs = []
    for _ in range(2):
        assert silver.cleanse_orders(lake, RUN) == {
            "valid": 3,
            "quarantined": 2,
            "kept": 2,
            "at_risk": 1,
        }
        run_outputs.append(
            [collect_rows(lake.silver(name).read()) for name in ORDER_TABLES]
        )
    assert run_outputs[0] == run_outputs[1]
    assert (
        collect_values(lake.silver("orders_quarantine").read(), "missing_fields")
        == ["order_id,warehouse_id"] * 2
    )


def test_refresh_with_no_at_risk_orders_clears_only_its_own_partition(lake):
    yesterday_run = Run(RUN_TIMESTAMP - timedelta(days=1))
    noon_run = Run(RUN_TIMESTAMP + timedelta(hours=6))
    append_order_events(lake, yesterday_run, order())
    for run in (yesterday_run, RUN):
        silver.cleanse_orders(lake, run)
    append_order_events(
        lake,
        noon_run,
        order(event_timestamp=make_june_timestamp(30), order_status="DELIVERED"),
    )
    silver.cleanse_orders(lake, noon_run)
    assert collect_values(lake.silver("orders_at_risk").read(), "load_date") == [
        yesterday_run.load_date
    ]


def test_new_source_column_propagates_to_silver_with_schema_alert(spark, lake):
    append_order_events(lake, RUN, order())
    silver.cleanse_orders(lake, RUN)
    next_run = Run(RUN_TIMESTAMP + timedelta(days=1))
    evolved_df = raw(spark, "order_events", order("O2")).withColumn(
        "channel", lit("web")
    )
    bronze.append(lake, next_run, ORDERS, evolved_df, allow_new_columns=True)
    silver.cleanse_orders(lake, next_run)
    assert collect_values(lake.silver("silver_orders").read(), "channel") == [
        None,
        None,
        "web",
    ]
    assert ("silver_orders", "channel") in collect_rows(
        lake.schema_log.read(), "source_system", "column_name"
    )
    assert collect_rows(lake.schema_alerts.read(), "source_system", "column_name") == [
        ("orders", "channel")
    ]


def test_each_backfill_task_writes_at_most_one_date_partition(lake):
    append_order_events(lake, Run(make_june_timestamp(1, 6)), order(), order("O2"))
    assert silver.backfill_orders(lake, date(2024, 6, 1), date(2024, 6, 4)) == 8
    # A task that writes to several date partitions uses the same file name in each.
    file_names = [
        file.rpartition("/")[2]
        for file in lake.silver("silver_orders").read().inputFiles()
    ]
    assert len(set(file_names)) == len(file_names) >= 4


def test_backfill_matches_equivalent_daily_runs(lake):
    append_order_events(
        lake,
        Run(make_june_timestamp(2, 6)),
        order(
            order_placed_at="2024-06-01 06:00:00",
            event_timestamp=make_june_timestamp(2),
        ),
    )
    append_order_events(
        lake, Run(make_june_timestamp(3, 6, 1)), order("O2"), order(order_status="CAN")
    )
    append_order_events(
        lake,
        Run(make_june_timestamp(4, 10)),
        order(event_timestamp=make_june_timestamp(4), order_status="DEL"),
    )
    silver.backfill_orders(lake, date(2024, 6, 1), date(2024, 6, 5))
    table = lake.silver("silver_orders")
    for day in range(1, 6):
        run = Run.morning_of(date(2024, 6, day))
        expected_df = orders.build_snapshot(lake.read_bronze(ORDERS, run), run)
        assert collect_rows(table.read(load_date=run.load_date)) == collect_rows(
            expected_df
        )

    files_before = set(table.read().inputFiles())
    silver.backfill_orders(lake, date(2024, 6, 3), date(2024, 6, 3))
    changed_files = files_before ^ set(table.read().inputFiles())
    assert changed_files and all(
        "load_date=2024-06-03" in file for file in changed_files
    )


def test_backlog_counts_events_only_after_ingestion(spark):
    events_df = raw(
        spark,
        "order_events",
        order(),
        order(
            event_timestamp=make_june_timestamp(2),
            warehouse_id="W2",
            ingestion_timestamp=make_june_timestamp(3, 10),
        ),
        order(
            event_timestamp=make_june_timestamp(3),
            order_status="DEL",
            ingestion_timestamp=make_june_timestamp(5, 6),
        ),
        order(
            event_timestamp=make_june_timestamp(1, 12),
            ingestion_timestamp=make_june_timestamp(6, 6),
        ),
    )
    backlog = collect_rows(
        order_flow.compute_daily_backlog(events_df, date(2024, 6, 1), date(2024, 6, 9))
    )
    expected = [(1, "W1", 1, 0), (2, "W1", 1, 0), (3, "W1", 1, 1), (4, "W2", 1, 1)]
    assert [(day.day, *values) for day, *values in backlog] == expected


def test_transition_duration_is_measured_from_entry_into_previous_status(spark):
    status_by_hour = {0: "P", 1: "PND", 3: "SHP", 4: "PENDING", 9: "S"}
    events = [
        order(event_timestamp=make_june_timestamp(1, hour), order_status=status)
        for hour, status in status_by_hour.items()
    ]
    assert collect_rows(
        order_flow.status_transitions(raw(spark, "order_events", *events, *events))
    ) == [
        ("W1", "PENDING", "SHIPPED", 2, 4.0, 5.0),
        ("W1", "SHIPPED", "PENDING", 1, 1.0, 1.0),
    ]


def test_order_is_complete_when_last_shipment_is_delivered(spark):
    scans_df = raw(
        spark,
        "shipment_tracking",
        scan("S1", "DEL", "2024-06-02"),
        scan("S2", "DEL", "2024-06-03 23:00:00"),
        scan("S3", "DEL", "2024-06-02", order_id="O2"),
        scan("S4", "PICKUP", "2024-06-02", order_id="O2"),
    )
    snapshot_df = build_order_snapshot(
        spark, order(expected_delivery="2024-06-03"), order("O2"), order("O3")
    )
    order_to_door_df = order_flow.order_to_door(
        snapshot_df, shipments.milestones(scans_df)
    )
    assert collect_rows(
        order_to_door_df, "order_id", "shipments", "hours_to_door", "promise_kept"
    ) == [
        ("O1", 2, 71.0, True),
        ("O2", 2, None, None),
        ("O3", 0, None, None),
    ]
