"""Tests for stage execution, retries, restarts and end-to-end CLI runs over real files."""

import json
from datetime import date

import pytest

from haulhouse import cli
from haulhouse.jobs import gold, silver
from haulhouse.jobs.stages import RetryPolicy, StageRunner, chain_steps, run_in_parallel
from haulhouse.operators.lineage import materialise
from haulhouse.sources import folders
from haulhouse.sources.schemas import SchemaMismatchError
from tests.compare import collect_rows, collect_values
from tests.samples import RUN, carrier, scan, stock, write_raw_parquet

NO_WAIT_RETRIES = RetryPolicy(wait_seconds=0)


class FlakyJob:
    """A job that fails a given number of times before it succeeds."""

    def __init__(self, failures: int, error: type[Exception] = OSError):
        self.failures = failures
        self.error = error
        self.calls = 0

    def __call__(self, *_args) -> None:
        self.calls += 1
        if self.calls <= self.failures:
            raise self.error("made to fail")


def test_stage_is_retried_three_times_and_skipped_once_complete(lake):
    job = FlakyJob(3)
    for _restart in range(2):
        StageRunner(lake, RUN, NO_WAIT_RETRIES).stage("copy", job)()
    assert job.calls == 4


def test_failed_stage_blocks_only_downstream_stages(lake):
    runner = StageRunner(lake, RUN, NO_WAIT_RETRIES)
    failing_job = FlakyJob(9)
    chain = chain_steps(
        runner.stage("broken", failing_job), runner.stage("dependant", FlakyJob(0))
    )
    with pytest.raises(OSError):
        run_in_parallel(lake.spark, chain, runner.stage("other", FlakyJob(0)))
    assert failing_job.calls == 4
    assert [runner.is_finished(name) for name in ("broken", "dependant", "other")] == [
        False,
        False,
        True,
    ]


def test_stage_cleans_up_only_its_own_intermediate_results(spark, lake):
    def job(_lake) -> None:
        files.extend(
            run_in_parallel(spark, lambda: materialise(input_df).inputFiles()[0])
        )

    input_df, files = materialise(spark.range(3)), []
    StageRunner(lake, RUN, NO_WAIT_RETRIES).stage("copy", job)()
    assert not folders.exists(spark, files[0]) and input_df.count() == 3


def test_schema_mismatch_is_not_retried(lake):
    job = FlakyJob(1, SchemaMismatchError)
    with pytest.raises(SchemaMismatchError):
        StageRunner(lake, RUN, NO_WAIT_RETRIES).stage("append", job)()
    assert job.calls == 1


@pytest.fixture
def haulhouse(spark, tmp_path):
    """Return a function that runs a CLI command against the test lakehouse."""

    def run_cli(clock: str, *args) -> None:
        cli.main(
            [
                "--lake",
                str(tmp_path / "lake"),
                "--retry-wait",
                "0",
                "--clock",
                clock,
                *map(str, args),
            ]
        )

    return run_cli


def write_order_page(output_dir, status: str, updated_at: str) -> None:
    record = {
        "order_id": "O1",
        "customer_id": "C1",
        "product_id": "P1",
        "warehouse_id": "W1",
        "order_status": status,
    }
    record |= {
        "order_placed_at": "2024-06-20",
        "event_timestamp": updated_at,
        "order_updated_at": updated_at,
    }
    body = json.dumps({"orders": [record | {"quantity": 2, "unit_price": 4.5}]})
    write_raw_parquet(
        output_dir / f"{status}.parquet",
        "order_api_pages",
        [{"page_id": 1, "http_status": 200, "body": body}],
    )


def write_sample_feeds(output_dir, weekly: bool) -> list:
    """Write one day of sample feeds and return the CLI arguments for their paths."""
    write_order_page(output_dir / "order-pages", "PND", "2024-06-20T00:00:00Z")
    write_raw_parquet(
        output_dir / "inventory" / "part.parquet", "warehouse_inventory", [stock(30, 3)]
    )
    write_raw_parquet(
        output_dir / "warehouses" / "part.parquet",
        "warehouse_master",
        [{"warehouse_id": "W1"}],
    )
    (output_dir / "tracking-drop").mkdir()
    if weekly:
        write_raw_parquet(
            output_dir / "carriers" / "part.parquet", "carrier_master", [carrier("K1")]
        )
        scans_csv = "shipment_id,carrier_id,event_type,event_timestamp\nS1,K1,PICKUP,2024-06-20\nS1,K1,DEL,2024-06-22\nEND"
        (output_dir / "tracking-drop" / "scans.csv").write_text(scans_csv)
        (output_dir / "master-drop").mkdir()
        (output_dir / "master-drop" / "all.csv").write_text(
            "entity_type,customer_id,product_id\ncustomer,C1,\nproduct,,P1"
        )
    return [
        arg
        for feed_dir in output_dir.iterdir()
        for arg in (f"--{feed_dir.name}", feed_dir)
    ]


def test_two_day_end_to_end_run_from_raw_files_to_reports(
    spark, lake, haulhouse, tmp_path, monkeypatch, capsys
):
    monday_args = (
        "2024-07-01T06:00",
        "daily",
        *write_sample_feeds(tmp_path / "monday", weekly=True),
    )
    with monkeypatch.context() as patch:
        patch.setattr(silver, "write_shipments", FlakyJob(4))
        with pytest.raises(OSError):
            haulhouse(*monday_args)
    assert not lake.fact("fact_orders").exists()

    files_before_restart = lake.silver("silver_orders").read().inputFiles()
    haulhouse(*monday_args)
    assert lake.silver("silver_orders").read().inputFiles() == files_before_restart
    assert lake.audit_log.read().count() == 5
    assert collect_values(lake.landing_errors.read(), "raw_text") == ["END"]

    paths_before_rerun = set((tmp_path / "lake").rglob("*"))
    haulhouse(*monday_args)
    assert set((tmp_path / "lake").rglob("*")) == paths_before_rerun

    haulhouse(
        "2024-07-01T07:00", "report", "orders_at_risk", "--output", tmp_path / "report"
    )
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "report")), "order_id", "order_value"
    ) == [("O1", 9)]
    haulhouse("2024-07-01T07:00", "report", "at_risk_list")
    assert "|O1|" in capsys.readouterr().out.replace(" ", "")

    write_order_page(tmp_path / "noon", "DEL", "2024-07-01T09:00:00Z")
    haulhouse("2024-07-01T10:00", "refresh-orders", "--order-pages", tmp_path / "noon")
    assert lake.silver("orders_at_risk").read().count() == 0
    haulhouse("2024-07-01T11:00", "report", "operations")
    assert "|W1|DELIVERED|NULL|1|0|0|" in capsys.readouterr().out.replace(" ", "")

    haulhouse(
        "2024-07-02T06:00",
        "daily",
        *write_sample_feeds(tmp_path / "tuesday", weekly=False),
    )
    assert collect_rows(
        lake.fact("fact_orders").read(), "load_date", "order_status_std"
    ) == [
        (date(2024, 7, 1), "DELIVERED"),
        (date(2024, 7, 2), "DELIVERED"),
    ]
    assert collect_values(gold.read(lake, "fact_inventory"), "stock_on_hand") == [3]

    haulhouse(
        "2024-07-02T07:00",
        "sql",
        "SELECT carrier_name, avg_transit_days FROM kpi_carrier_scorecard",
    )
    assert "|Swiftmoor|2.0|" in capsys.readouterr().out.replace(" ", "")
    haulhouse("2024-07-02T07:00", "analyse", "quality_counts")
    assert "|bronze_order_rows|2|" in capsys.readouterr().out.replace(" ", "")


def test_cli_runs_individual_jobs_and_streams(lake, haulhouse, tmp_path):
    write_raw_parquet(
        tmp_path / "carriers" / "copy.parquet", "carrier_master", [carrier("K1")]
    )
    write_raw_parquet(
        tmp_path / "scans" / "first.parquet",
        "shipment_tracking",
        [scan("S1", "DEL", "2024-06-22")],
    )
    haulhouse("2024-07-01T06:00", "ingest", "carrier_master", tmp_path / "carriers")
    haulhouse("2024-07-01T06:00", "stream", "tracking-bronze", tmp_path / "scans")
    haulhouse("2024-07-01T06:00", "job", "carriers", "shipments")
    assert collect_rows(
        lake.silver("silver_shipments").read(), "shipment_id", "carrier_name"
    ) == [("S1", "Swiftmoor")]
