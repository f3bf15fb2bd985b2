"""Tests for the daily stock fact table, which is far larger than its source reports and so must not be shuffled."""

from datetime import date

from haulhouse.jobs import silver, stock_history
from haulhouse.plans import facts, inventory
from haulhouse.queries import gold
from haulhouse.queries.datasets import Datasets
from haulhouse.sources.tables import PartitionedTable
from tests.compare import collect_rows
from tests.samples import (
    RUN,
    make_june_timestamp,
    make_product,
    stock,
    write_raw_tables,
)
from tests.settings import overridden


def test_daily_rows_are_exploded_after_last_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    reports = [
        stock(day, day, product_id=f"P{n}", units_received=n)
        for n in range(3)
        for day in (1 + n, 14 + n)
    ]
    datasets = Datasets(
        spark,
        write_raw_tables(
            tmp_path,
            warehouse_inventory=reports,
            master_data=[make_product("P1", 1, "A")],
        ),
    )
    lake = datasets.lakehouse("dim_product", "dim_warehouse")
    original_replace_each = PartitionedTable.replace_each

    def explain_and_replace(table, rows, values):
        rows.explain()
        return original_replace_each(table, rows, values)

    monkeypatch.setattr(PartitionedTable, "replace_each", explain_and_replace)
    monkeypatch.setattr(stock_history, "ROWS_PER_TASK", 20)
    silver.write_inventory(lake, RUN)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert stock_history.maintain(lake, RUN) == 30
    physical_plan = capsys.readouterr().out
    assert physical_plan.index("Generate") < physical_plan.index("Exchange")
    snapshots_df = inventory.build_snapshot_history(datasets.stock_periods())
    expected_df = facts.fact_inventory(
        snapshots_df, datasets.products(), datasets.warehouses()
    )
    assert collect_rows(lake.fact("fact_inventory").read()) == collect_rows(expected_df)


def test_only_rewritten_days_are_compared_with_previous_rows(
    spark, tmp_path, monkeypatch
):
    initial_reports = [
        stock(day, 5, ingestion_timestamp=make_june_timestamp(23))
        for day in (20, 21, 22)
    ]
    data_dir = write_raw_tables(
        tmp_path, warehouse_inventory=[*initial_reports, stock(21, 6), stock(23, 5)]
    )
    original_with_row_state = facts.with_stock_row_state
    untouched_dates = []

    def capture_untouched_dates(fact, earlier_fact, untouched=()):
        untouched_dates.extend(untouched)
        return original_with_row_state(fact, earlier_fact, untouched)

    monkeypatch.setattr(facts, "with_stock_row_state", capture_untouched_dates)
    states = collect_rows(
        gold.gold_stock_history(spark, data_dir), "date_key", "row_state"
    )
    assert states == list(
        enumerate(["KEPT", "RESTATED", "KEPT", "KEPT", *["ADDED"] * 7], start=20240620)
    )
    assert sorted(untouched_dates) == [date(2024, 6, 21), date(2024, 6, 23)]
