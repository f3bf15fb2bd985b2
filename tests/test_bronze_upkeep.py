"""Tests for bronze schema evolution and small-file compaction. All feeds and their names are fictional."""

import json
from datetime import date, datetime, timedelta

import pytest

from haulhouse.jobs import bronze, compaction, gold, runs
from haulhouse.jobs.stages import RetryPolicy
from haulhouse.queries.datasets import Datasets
from haulhouse.run import Run
from haulhouse.sources import drop_files, folders
from haulhouse.sources.feeds import ORDERS, TRACKING
from haulhouse.sources.schemas import to_column_name
from tests.compare import collect_rows, collect_values
from tests.samples import (
    RUN_TIMESTAMP,
    RUN,
    make_june_timestamp,
    order,
    raw,
    scan,
    write_raw_tables,
)


def offered(spark, record: dict, *lines: str) -> runs.DailyInputs:
    line_rows = (
        {"file_path": "drop/a", "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    )
    page = {
        "page_id": 1,
        "http_status": 200,
        "body": json.dumps({"orders": [record]}, default=str),
    }
    return runs.DailyInputs(
        raw(spark, "order_api_pages", page),
        drop_files.filter_folder_lines(
            raw(spark, "drop_file_lines", *line_rows), "drop"
        ),
        raw(spark, "warehouse_inventory").drop("ingestion_timestamp"),
        raw(spark, "warehouse_master"),
    )


def test_new_fields_and_headers_alert_once_and_preserve_values(spark, tmp_path):
    history_dir = write_raw_tables(
        tmp_path,
        order_events=[order("old")],
        shipment_tracking=[scan("S0", None, None)],
    )
    lake = Datasets(spark, history_dir).lakehouse()
    next_run = Run(RUN_TIMESTAMP + timedelta(days=1))
    new_fields = {"gift": True, "Order_ID": "x", "load_date": None, "a.b `c`": {"d": 1}}
    first_inputs = offered(
        spark,
        order("O1") | new_fields,
        "shipment_id,kilos,kilos,,region,customer_id",
        "S1,2,9,x,,C7",
    )
    second_inputs = offered(
        spark, order("O2", order_updated_at=make_june_timestamp(2), gift="no")
    )
    for run, inputs in (
        (RUN, first_inputs),
        (RUN, first_inputs),
        (next_run, second_inputs),
    ):
        runs.run_daily(lake, run, inputs, RetryPolicy(count=0))

    assert lake.schema_alerts.read().count() == 7
    assert collect_rows(bronze.new_column_report(lake, next_run)) == [
        ("orders", "Order_ID", RUN.load_date, 1, 2),
        ("orders", "a.b `c`", RUN.load_date, 1, 2),
        ("orders", "gift", RUN.load_date, 2, 1),
        ("orders", "load_date", RUN.load_date, 0, 3),
        ("shipment_tracking", "customer_id", RUN.load_date, 1, 1),
        ("shipment_tracking", "kilos", RUN.load_date, 1, 1),
        ("shipment_tracking", "region", RUN.load_date, 0, 2),
    ]
    orders_df, scans_df = (
        lake.silver(f"silver_{name}").read_latest(next_run.load_date)
        for name in ("orders", "shipments")
    )
    order_rows = collect_rows(orders_df, "order_id", "gift", to_column_name("a.b `c`"))
    assert order_rows == [
        ("O1", "true", '{"d":1}'),
        ("O2", "no", None),
        ("old", None, None),
    ]
    assert collect_rows(scans_df, "shipment_id", "kilos") == [("S0", None), ("S1", "2")]
    assert (
        bronze.append(
            lake,
            Run(RUN_TIMESTAMP, "stream"),
            TRACKING,
            raw(spark, "shipment_tracking", scan("S2", "", "")),
        )
        == 1
    )


def test_fact_table_adds_column_once_and_earlier_partitions_remain_readable(
    spark, tmp_path
):
    history_dir = write_raw_tables(tmp_path, order_events=[order(promo_code="SPRING")])
    lake = Datasets(spark, history_dir).lakehouse(
        "silver_orders", "dim_customer", "dim_product", "dim_warehouse"
    )
    lake.fact("fact_orders").replace(
        spark.sql("SELECT 'O0' AS order_id"), load_date=date(2024, 6, 30)
    )
    for _ in range(2):
        gold.load_fact_orders(lake, RUN)
    assert collect_rows(lake.fact("fact_orders").read(), "order_id", "promo_code") == [
        ("O0", None),
        ("O1", "SPRING"),
    ]
    assert (
        collect_values(lake.schema_log.read(), "column_name").count("promo_code") == 1
    )


@pytest.fixture
def loads(spark, lake) -> list[Run]:
    load_runs = [
        Run(datetime(2024, month, day)) for month in (5, 6, 7) for day in (1, 2)
    ]
    for run in load_runs:
        bronze.append(
            lake,
            run,
            ORDERS,
            raw(spark, "order_events", order(""), order(None), order(None)).coalesce(1),
        )
    return load_runs


def read_bronze_orders(lake):
    return collect_rows(
        lake.read_batches(ORDERS, lake.bronze_extent(ORDERS, RUN).batches)
    )


def test_compaction_preserves_rows_and_is_idempotent(spark, lake, loads):
    rows_before = read_bronze_orders(lake)
    assert compaction.compact(lake, ORDERS, date(2024, 7, 15)) == [
        date(2024, 5, 1),
        date(2024, 6, 1),
    ]
    assert compaction.compact(lake, ORDERS, date(2024, 7, 15)) == []
    assert (
        bronze.append(lake, loads[0], ORDERS, raw(spark, "order_events", order())) == 0
    )
    assert read_bronze_orders(lake) == rows_before
    summary_rows = collect_rows(compaction.monthly_summary(lake, ORDERS))
    assert [row[2:] for row in summary_rows] == [
        (2, 6, 4, 1),
        (2, 6, 4, 1),
        (2, 6, 4, 2),
    ]
    superseded_folders = compaction.list_superseded_folders(lake, ORDERS)
    active_files = lake.read_bronze(ORDERS, RUN).inputFiles()
    assert len(superseded_folders) == 4 and not any(
        folder in file for folder in superseded_folders for file in active_files
    )


def test_late_batch_is_compacted_and_remains_visible_to_incremental_reads(
    spark, lake, loads
):
    compaction.compact(lake, ORDERS, date(2024, 7, 1))
    processed_extent = lake.bronze_extent(ORDERS, RUN)
    bronze.append(
        lake,
        Run(make_june_timestamp(1), "resumed"),
        ORDERS,
        raw(spark, "order_events", order("late")),
    )
    assert compaction.compact(lake, ORDERS, date(2024, 7, 1)) == [date(2024, 6, 1)]
    assert (
        len(read_bronze_orders(lake)) == 19
        and len(compaction.list_superseded_folders(lake, ORDERS)) == 6
    )
    assert collect_values(
        lake.read_extent(
            ORDERS, lake.bronze_extent(ORDERS, RUN), beyond=processed_extent
        ),
        "order_id",
    ) == ["late"]


def test_failed_compaction_leaves_data_unchanged_and_can_be_retried(
    lake, loads, monkeypatch
):
    def raise_os_error(*_args):
        raise OSError("made to stop")

    rows_before = read_bronze_orders(lake)
    with monkeypatch.context() as patcher, pytest.raises(OSError):
        patcher.setattr(folders, "create_text", raise_os_error)
        compaction.compact(lake, ORDERS, date(2024, 7, 1))
    assert (
        read_bronze_orders(lake) == rows_before
        and compaction.list_superseded_folders(lake, ORDERS) == []
    )
    assert (
        len(compaction.compact(lake, ORDERS, date(2024, 7, 1))) == 2
        and read_bronze_orders(lake) == rows_before
    )


@pytest.mark.parametrize("files", [2, 4])
def test_each_compacted_file_is_written_by_a_separate_task(spark, lake, files):
    events_df = raw(
        spark, "order_events", *(order(f"O{n}") for n in range(80))
    ).repartition(8)
    for month in (4, 5, 6):
        bronze.append(lake, Run(datetime(2024, month, 1)), ORDERS, events_df)
    rows_before = read_bronze_orders(lake)
    sizes_by_month = compaction.file_sizes_by_month(
        lake, ORDERS, compaction.batches_by_month(lake, ORDERS)
    )
    compaction.compact(
        lake,
        ORDERS,
        date(2024, 7, 1),
        target_file_bytes=max(map(sum, sizes_by_month.values())) // files + 1,
    )
    # A task reuses its file name across month partitions, so unique names imply one task per file.
    file_names = [
        file.rpartition("/")[2] for file in lake.read_bronze(ORDERS, RUN).inputFiles()
    ]
    assert (
        len(set(file_names)) == len(file_names) == 3 * files
        and read_bronze_orders(lake) == rows_before
    )
