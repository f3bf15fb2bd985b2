"""Tests that incremental loads match a full rebuild without rereading old Bronze files."""

from contextlib import contextmanager
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

from haulhouse.jobs import bronze, dimensions, publish, silver, stock_history
from haulhouse.jobs.reports import Reports
from haulhouse.plans.dimensions import CUSTOMERS
from haulhouse.queries import reports_sql
from haulhouse.queries.datasets import LAST_RUN, Datasets
from haulhouse.run import Run
from haulhouse.sources.feeds import CARRIERS, INVENTORY, MASTER_DATA, ORDERS, TRACKING
from tests.compare import assert_matches_sql, collect_rows, collect_values
from tests.samples import (
    RUN_TIMESTAMP,
    RUN,
    carrier,
    make_customer,
    make_june_timestamp,
    order,
    raw,
    scan,
    stock,
)

NOON = Run(RUN_TIMESTAMP + timedelta(hours=6))
TOMORROW = Run(RUN_TIMESTAMP + timedelta(days=1))


def append_to_bronze(lake, run, source, *rows):
    bronze.append(lake, run, source, raw(lake.spark, source.raw_table, *rows))


@contextmanager
def unreadable(lake, source, run):
    """Temporarily corrupt the run's Bronze files so that any attempt to read them fails."""
    original_contents = {
        file: file.read_bytes()
        for file in Path(lake.bronze(source).path).glob(
            f"*/run_id={run.run_id}/*/part-*"
        )
    }
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def assert_equals_rebuild(lake, run, job, table_name):
    incremental_rows = collect_rows(
        lake.silver(table_name).read(load_date=run.load_date)
    )
    job(lake, replace(run, rebuild=True))
    assert (
        collect_rows(lake.silver(table_name).read(load_date=run.load_date))
        == incremental_rows
    )


def test_incremental_orders_handle_late_events_and_timestamp_ties(lake):
    # The earlier timestamp sorts after the later one when compared as strings.
    earlier = "2024-06-01T00:00:00"
    later = "2024-06-01 05:00:00"
    unchanged_order = order("untouched", order_placed_at="2024-06-29 08:00:00")
    first_batch = [
        order("late", event_timestamp=make_june_timestamp(5)),
        order("tied", order_placed_at=earlier),
        unchanged_order,
        order(None),
    ]
    append_to_bronze(lake, RUN, ORDERS, *first_batch)
    silver.cleanse_orders(lake, RUN)
    second_batch = [
        order("late", quantity=9),
        order("tied", order_placed_at=later),
        order("new"),
        order(None),
    ]
    append_to_bronze(lake, NOON, ORDERS, *second_batch)
    with unreadable(lake, ORDERS, RUN):
        assert silver.write_orders(lake, NOON) | silver.write_quarantine(
            lake, NOON
        ) == {"kept": 4, "quarantined": 2}
    assert collect_rows(
        lake.silver("silver_orders").read(),
        "order_id",
        "ingestion_timestamp",
        "sla_breach_flag",
    ) == [
        ("late", RUN_TIMESTAMP, True),
        ("new", NOON.clock, True),
        ("tied", RUN_TIMESTAMP, True),
        ("untouched", RUN_TIMESTAMP, True),
    ]
    assert_equals_rebuild(lake, NOON, silver.write_orders, "silver_orders")
    assert_equals_rebuild(lake, NOON, silver.write_quarantine, "orders_quarantine")
    assert silver.write_orders(lake, Run.morning_of(RUN.load_date)) == {"kept": 3}


def test_incremental_shipments_handle_late_arriving_pickup_and_renamed_carrier(lake):
    initial_scans = [
        scan("S1", "PICKUP", "2024-06-08", location="B"),
        scan("S1", "DEL", "2024-06-10", location="C"),
    ]
    append_to_bronze(
        lake,
        RUN,
        TRACKING,
        *initial_scans,
        scan("S1", "OUT_FOR_DEL", ""),
        scan("S2", "DEL", None),
        scan(None, "x", None),
    )
    append_to_bronze(lake, RUN, CARRIERS, carrier("K1"))
    dimensions.load_carriers(lake, RUN)
    silver.write_shipments(lake, RUN)
    append_to_bronze(
        lake,
        TOMORROW,
        TRACKING,
        scan("S1", "PICKUP", "2024-06-01", location="A"),
        scan(None, "x", None),
    )
    append_to_bronze(lake, TOMORROW, CARRIERS, carrier("K1", carrier_name="Renamed"))
    dimensions.load_carriers(lake, TOMORROW)
    with unreadable(lake, TRACKING, RUN):
        assert silver.write_shipments(lake, TOMORROW) == {
            "written": 7,
            "delivered": 2,
            "breached": 4,
        }
    events_df = lake.silver("silver_shipments").read(load_date=TOMORROW.load_date)
    shipments = set(
        collect_rows(events_df, "carrier_name", "origin", "destination", "transit_days")
    )
    assert shipments == {("Renamed", "A", "C", 9.0), ("Renamed", None, None, None)}
    assert_equals_rebuild(lake, TOMORROW, silver.write_shipments, "silver_shipments")


def test_merge_ignores_master_rows_older_than_already_merged_rows(lake):
    resumed_run = Run(RUN_TIMESTAMP - timedelta(days=1), load_date=TOMORROW.load_date)
    for run, city in (
        (RUN, "Aldmere"),
        (resumed_run, "Brisk"),
        (Run(RUN_TIMESTAMP + timedelta(days=2)), "Colmar"),
    ):
        append_to_bronze(lake, run, MASTER_DATA, make_customer("C1", 1, city))
        dimensions.merge_master(lake, run, CUSTOMERS)
    assert collect_values(lake.dimension("dim_customer").read(), "city") == [
        "Aldmere",
        "Colmar",
    ]


def test_stock_history_backfills_missing_days_and_rewrites_only_corrected_partitions(
    spark, empty_dir
):
    lake = Datasets(spark, empty_dir).lakehouse("dim_product", "dim_warehouse")
    first_run = Run(make_june_timestamp(7, 6))
    second_run = Run(make_june_timestamp(9, 6))
    fact_table = lake.fact("fact_inventory")
    append_to_bronze(
        lake,
        first_run,
        INVENTORY,
        stock(1, 10),
        stock(3, 30),
        stock(5, 50),
        stock(6, 1, warehouse_id="W2"),
    )
    silver.write_inventory(lake, first_run)
    assert stock_history.maintain(lake, first_run) == 6
    original_files = set(fact_table.read().inputFiles())

    append_to_bronze(
        lake, second_run, INVENTORY, stock(3, 33, updated_at=make_june_timestamp(8))
    )
    with unreadable(lake, INVENTORY, first_run):
        silver.write_inventory(lake, second_run)
        assert [stock_history.maintain(lake, second_run) for _ in range(2)] == [4, 0]
    stock_levels = collect_rows(
        fact_table.read().filter("warehouse_id = 'W1'"), "date_key", "stock_on_hand"
    )
    assert stock_levels == list(
        enumerate([10, 10, 33, 33, 50, 50, 50, 50], start=20240601)
    )
    rewritten_partitions = {
        Path(file).parent.name
        for file in original_files - set(fact_table.read().inputFiles())
    }
    assert rewritten_partitions == {"load_date=2024-06-04", "load_date=2024-06-05"}
    assert_equals_rebuild(lake, second_run, silver.write_inventory, "silver_inventory")


def test_stock_reports_and_published_fact_cover_full_history(spark, small_dir):
    lake = Datasets(spark, small_dir).lakehouse("dim_product", "dim_warehouse")
    for table_name in ("dim_product", "dim_warehouse"):
        lake.gold(table_name).replace(lake.dimension(table_name).read())
    for run in (Run.morning_of(date(2024, 6, 20)), LAST_RUN):
        silver.write_inventory(lake, run)
        stock_history.maintain(lake, run)
    assert_matches_sql(
        Reports(lake).stock_movement(), small_dir, reports_sql.STOCK_MOVEMENT
    )
    assert_matches_sql(
        Reports(lake).inventory_turnover(), small_dir, reports_sql.INVENTORY_TURNOVER
    )
    publish.publish(lake, "fact_inventory", LAST_RUN.load_date)
    assert (
        lake.served("fact_inventory").read().select("date_key").distinct().count()
        == 210
    )
