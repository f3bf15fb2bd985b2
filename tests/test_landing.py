"""Tests for landing and Bronze ingestion: watermarks, retries, source readiness, and audit and schema logs."""

import json
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit, raise_error

from haulhouse.jobs import bronze, landing, schema_log, watermarks
from haulhouse.plans import loads
from haulhouse.run import Run
from haulhouse.sources.feeds import CARRIERS, INVENTORY, ORDERS, SOURCES, TRACKING
from haulhouse.sources.schemas import SchemaMismatchError
from tests.compare import collect_rows, collect_values
from tests.samples import (
    RUN_TIMESTAMP,
    RUN,
    carrier,
    create_df,
    make_june_timestamp,
    order,
    raw,
    stock,
)

NEXT_DAY_RUN = Run(RUN_TIMESTAMP + timedelta(days=1), "later_run")


def create_inventory_extract(spark, *rows):
    return raw(spark, "warehouse_inventory", *rows).drop("ingestion_timestamp")


def create_carrier_snapshot(spark, *carrier_ids):
    return raw(spark, "carrier_master", *map(carrier, carrier_ids)).drop(
        "ingestion_timestamp"
    )


def test_incremental_load_lands_only_rows_after_watermark(spark, lake):
    assert (
        landing.land_increment(
            lake, RUN, INVENTORY, create_inventory_extract(spark, stock(2, 5))
        )
        == 1
    )
    updated_extract_df = create_inventory_extract(
        spark, stock(1, 4), stock(2, 5), stock(3, 6)
    )
    assert (
        landing.land_increment(lake, NEXT_DAY_RUN, INVENTORY, updated_extract_df) == 1
    )
    assert (
        landing.land_increment(
            lake, Run(RUN_TIMESTAMP, "third_run"), INVENTORY, updated_extract_df
        )
        == 0
    )
    assert collect_rows(lake.landed(INVENTORY).read(), "run_id", "stock_on_hand") == [
        ("later_run", 6),
        ("test_run", 5),
    ]
    assert watermarks.get_watermark(lake, INVENTORY) == make_june_timestamp(3, 23)


def test_failed_landing_does_not_advance_watermark(spark, lake):
    extract_df = create_inventory_extract(spark, stock(2, 5))
    failing_df = extract_df.repartition(1).withColumn(
        "stock_on_hand", raise_error("connection lost").cast("int")
    )
    with pytest.raises(Exception, match="connection lost"):
        landing.land_increment(lake, RUN, INVENTORY, failing_df)
    assert watermarks.get_watermark(lake, INVENTORY) is None
    assert landing.land_increment(lake, RUN, INVENTORY, extract_df) == 1


def test_order_page_retry_preserves_landed_rows_without_duplicating_errors(spark, lake):
    update_timestamps = ["2024-06-02T00:00:00Z", "2024-06-01T00:00:00Z", None]
    body = json.dumps(
        {
            "orders": [
                {"order_updated_at": updated_at} for updated_at in update_timestamps
            ]
        }
    )
    pages_df = raw(
        spark,
        "order_api_pages",
        *(
            {"page_id": status, "http_status": status, "body": body}
            for status in (200, 500)
        )
    )
    watermarks.start_from(lake, ORDERS, make_june_timestamp(1))
    assert [landing.land_order_pages(lake, RUN, pages_df) for _ in range(2)] == [1, 1]
    assert collect_values(lake.landed(ORDERS).read(), "order_updated_at") == [
        make_june_timestamp(2)
    ]
    assert collect_rows(lake.landing_errors.read(), "run_id", "origin", "raw_text") == [
        ("test_run", "500", body)
    ]


def test_full_load_retry_overwrites_only_its_own_run(spark, lake):
    for run, carrier_id in ((RUN, "K1"), (NEXT_DAY_RUN, "K2"), (NEXT_DAY_RUN, "K3")):
        landing.land_whole(
            lake, run, CARRIERS, create_carrier_snapshot(spark, carrier_id)
        )
    assert collect_rows(lake.landed(CARRIERS).read(), "run_id", "carrier_id") == [
        ("later_run", "K3"),
        ("test_run", "K1"),
    ]


def test_bronze_requires_all_sources_to_have_landed(lake):
    for source in SOURCES.values():
        with pytest.raises(landing.MissingSourcesError, match=source.name):
            landing.require_all_landed(lake, RUN)
        landing.land_nothing(lake, RUN, source)
    landing.require_all_landed(lake, RUN)


def test_bronze_appends_each_run_once_with_audit_columns(spark, lake):
    for run in (RUN, RUN, NEXT_DAY_RUN):
        landing.land_whole(
            lake, run, CARRIERS, create_carrier_snapshot(spark, "K1", "K1")
        )
        bronze.ingest(lake, run, CARRIERS)
    audit_columns = ("ingestion_timestamp", "source_system", "run_id")
    expected_audit_rows = [
        (run.clock, "carrier_master", run.run_id) for run in (RUN, NEXT_DAY_RUN)
    ]
    assert collect_rows(lake.bronze(CARRIERS).read(), *audit_columns) == sorted(
        expected_audit_rows * 2
    )
    log_entries = collect_rows(
        lake.audit_log.read(), *audit_columns, "records_written", "status"
    )
    assert log_entries == [(*row, 2, "SUCCESS") for row in expected_audit_rows]


def test_batch_from_abandoned_run_is_ingested_exactly_once(spark, lake):
    landing.land_increment(
        lake, RUN, INVENTORY, create_inventory_extract(spark, stock(1, 4))
    )
    landing.land_increment(
        lake,
        NEXT_DAY_RUN,
        INVENTORY,
        create_inventory_extract(spark, stock(1, 4), stock(2, 5)),
    )
    assert [bronze.ingest(lake, run, INVENTORY) for run in (NEXT_DAY_RUN, RUN)] == [
        2,
        0,
    ]
    assert collect_rows(lake.bronze(INVENTORY).read(), "stock_on_hand", "run_id") == [
        (4, "test_run"),
        (5, "later_run"),
    ]


def test_csv_ingestion_preserves_whitespace(lake, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "scans.csv").write_text(
        ",".join(TRACKING.schema.names) + '\n S1 ,,,,,"a, ""b""\nc\\",\n'
    )
    bronze.ingest(lake, RUN, replace(TRACKING, multi_line=True), str(tmp_path / "drop"))
    assert collect_rows(lake.bronze(TRACKING).read(), "shipment_id", "location") == [
        (" S1 ", 'a, "b"\nc\\')
    ]


def test_bronze_schema_evolution_is_opt_in_and_logged(spark, lake):
    bronze.append(lake, RUN, CARRIERS, create_carrier_snapshot(spark, "K1"))
    evolved_df = create_carrier_snapshot(spark, "K2").withColumn("fleet", lit(9))
    with pytest.raises(SchemaMismatchError, match="fleet ADDED"):
        bronze.append(lake, NEXT_DAY_RUN, CARRIERS, evolved_df)
    assert lake.audit_log.read().count() == 1

    bronze.append(lake, NEXT_DAY_RUN, CARRIERS, evolved_df, allow_new_columns=True)
    assert collect_rows(
        lake.read_bronze(CARRIERS, NEXT_DAY_RUN), "carrier_id", "fleet"
    ) == [("K1", None), ("K2", 9)]
    assert collect_values(lake.schema_alerts.read(), "message") == [
        "New column fleet (int) in carrier_master"
    ]


def test_watermarks_can_be_restored_from_bronze(spark, lake):
    bronze.append(
        lake,
        RUN,
        ORDERS,
        raw(spark, "order_events", order(order_updated_at=make_june_timestamp(9))),
    )
    bronze.append(lake, RUN, INVENTORY, create_inventory_extract(spark, stock(4, 1)))
    bronze.append(
        lake, NEXT_DAY_RUN, INVENTORY, create_inventory_extract(spark, stock(3, 1))
    )
    history_df = watermarks.rebuild(lake, NEXT_DAY_RUN)
    assert [
        watermarks.get_watermark(lake, source) for source in (ORDERS, INVENTORY)
    ] == [make_june_timestamp(9), make_june_timestamp(4, 23)]
    assert collect_rows(
        history_df.filter("stale_rows > 0"), "ingestion_timestamp", "stale_rows"
    ) == [(NEXT_DAY_RUN.clock, 1)]


def test_schema_changes_are_logged_once_across_runs(spark, lake):
    def make_schema_snapshot(day: int, **column_types: str) -> list[dict]:
        return [
            {
                "source_system": "orders",
                "observed_at": make_june_timestamp(day),
                "column_name": name,
                "data_type": data_type,
            }
            for name, data_type in column_types.items()
        ]

    initial_rows = [
        *make_schema_snapshot(1, id="int"),
        *make_schema_snapshot(8, id="int", promo="string"),
    ]
    for run, schema_rows in (
        (RUN, initial_rows),
        (RUN, initial_rows),
        (NEXT_DAY_RUN, initial_rows + make_schema_snapshot(15, id="string")),
    ):
        schema_log.log_feed_changes(lake, run, raw(spark, "feed_schemas", *schema_rows))
    assert collect_rows(
        lake.schema_log.read(),
        "observed_at",
        "column_name",
        "change_type",
        "needs_review",
    ) == [
        (make_june_timestamp(8), "promo", "ADDED", False),
        (make_june_timestamp(15), "id", "TYPE_CHANGED", True),
        (make_june_timestamp(15), "promo", "REMOVED", True),
    ]
    assert collect_values(lake.schema_alerts.read(), "column_name") == ["promo"]


def test_weekly_source_is_flagged_missing_only_on_expected_weekday(spark):
    row_counts_by_day = {
        datetime(2024, 5, 27): 10,
        make_june_timestamp(3): 10,
        make_june_timestamp(10): 4,
        make_june_timestamp(17): 21,
    }
    ingestion_rows = [
        (day,) for day, row_count in row_counts_by_day.items() for _ in range(row_count)
    ]
    sources = {
        "master_data": create_df(
            spark, "ingestion_timestamp timestamp_ntz", ingestion_rows
        )
    }
    anomalies_df = loads.volume_check(sources, date(2024, 6, 26)).filter(
        "volume_status <> 'NORMAL'"
    )
    assert collect_rows(anomalies_df, "load_date", "volume_status") == [
        (date(2024, 6, 10), "LOW"),
        (date(2024, 6, 17), "HIGH"),
        (date(2024, 6, 24), "MISSING"),
    ]


def collect_volume_anomalies(spark, ingestion_timestamps, end_date):
    sources = {
        "orders": create_df(
            spark,
            "ingestion_timestamp timestamp_ntz",
            [(ts,) for ts in ingestion_timestamps],
        )
    }
    anomalies_df = loads.volume_check(sources, end_date).filter(
        "volume_status <> 'NORMAL'"
    )
    return collect_rows(anomalies_df, "load_date", "volume_status")


def test_volume_check_flags_doubled_load_as_high_and_stopped_feed_as_missing(spark):
    mondays = [datetime(2024, 3, 4, 6) + timedelta(weeks=week) for week in range(11)]
    ad_hoc_timestamp = datetime(2024, 3, 27, 6)
    assert collect_volume_anomalies(
        spark, [*mondays[:5], mondays[4], ad_hoc_timestamp] * 48, mondays[-1].date()
    ) == [
        (ad_hoc_timestamp.date(), "HIGH"),
        (date(2024, 4, 1), "HIGH"),
        *((monday.date(), "MISSING") for monday in mondays[5:]),
    ]


def test_volume_check_does_not_flag_partial_current_day(spark):
    ingestion_timestamps = [
        RUN_TIMESTAMP - timedelta(hours=4 * offset) for offset in range(6 * 30)
    ]
    assert (
        collect_volume_anomalies(spark, ingestion_timestamps, RUN_TIMESTAMP.date())
        == []
    )
