"""Tests for stock movements, snapshots, shortages and the rebalancing plan."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from haulhouse.plans import dimensions, inventory, orders, replenishment
from haulhouse.queries.datasets import Datasets
from haulhouse.queries.stock import stock_rebalancing_plan
from tests.compare import collect_rows
from tests.samples import RUN, create_df, make_june_timestamp, order, raw, stock


def create_inventory_df(spark, *reports):
    return raw(spark, "warehouse_inventory", *reports)


def compute_stock_periods(spark, first_day: int, last_day: int, *reports):
    daily_df = inventory.get_latest_daily_reports(create_inventory_df(spark, *reports))
    return inventory.stock_periods(
        daily_df, date(2024, 6, first_day), date(2024, 6, last_day)
    )


def test_movements_use_previous_count_as_opening_stock_and_report_variance(spark):
    reports_df = create_inventory_df(
        spark,
        stock(1, 20, units_received=5),
        stock(9, 99, units_dispatched=1),
        stock(9, 15, units_dispatched=3, updated_at=make_june_timestamp(12)),
        stock(10, None),
        stock(11, 7),
    )
    movements_df = inventory.build_movements(reports_df, RUN.load_date)
    rows = collect_rows(
        movements_df,
        "snapshot_date",
        "opening_stock",
        "closing_stock",
        "stock_variance",
    )
    assert [row[1:] for row in rows] == [
        (15, 20, 0),
        (20, 17, -2),
        (15, 15, None),
        (None, None, None),
    ]
    assert collect_rows(inventory.count_accuracy(movements_df)) == [
        ("W1", date(2024, 6, 1), 1, 0, 2, 0, Decimal("0.00"))
    ]


def test_count_accuracy_excludes_initial_counts(spark):
    reports_df = create_inventory_df(
        spark, stock(1, 20), stock(2, 20), stock(3, 23), stock(1, 5, warehouse_id="W2")
    )
    accuracy_df = inventory.count_accuracy(
        inventory.build_movements(reports_df, RUN.load_date)
    )
    assert collect_rows(accuracy_df) == [
        ("W1", date(2024, 6, 1), 2, 1, 0, 3, Decimal("50.00"))
    ]


def test_stock_is_forward_filled_but_movements_count_once(spark):
    reports = [
        stock(1, 20, units_received=5),
        stock(4, 8, units_received=2),
        stock(9, 0),
    ]
    history_df = inventory.build_snapshot_history(
        compute_stock_periods(spark, 3, 5, *reports)
    )
    rows = collect_rows(
        history_df, "stock_date", "stock_on_hand", "units_received", "below_reorder"
    )
    assert [(stock_date.day, *metrics) for stock_date, *metrics in rows] == [
        (3, 20, 0, False),
        (4, 8, 2, True),
        (5, 8, 0, True),
    ]


def test_null_count_ends_low_stock_spell(spark):
    reports = [stock(1, 10), stock(2, 9), stock(4, 0), stock(6, None), stock(8, -1)]
    spells_df = inventory.low_stock_spells(
        compute_stock_periods(spark, 1, 10, *reports), date(2024, 6, 10)
    )
    assert collect_rows(
        spells_df, "first_day", "spell_days", "lowest_stock", "stockout_days", "ongoing"
    ) == [
        (date(2024, 6, 2), 4, 0, 2, False),
        (date(2024, 6, 8), 3, -1, 3, True),
    ]


def test_stock_is_allocated_to_oldest_orders_first(spark):
    events_df = raw(
        spark,
        "order_events",
        order("untimed", quantity=1, order_placed_at="n/a"),
        order("second", quantity=4, order_placed_at="2024-06-02"),
        order("first", quantity=3),
        order("shipped", quantity=9, order_status="SHP"),
        order("unstocked", quantity=2, warehouse_id="W2"),
    )
    stock_df = inventory.get_stock_as_of(
        create_inventory_df(spark, stock(1, 5)), RUN.stock_day
    )
    coverage_df = replenishment.order_cover(
        orders.build_snapshot(events_df, RUN), stock_df
    )
    assert collect_rows(
        coverage_df, "order_id", "queue_position", "covered_units", "short_units"
    ) == [
        ("first", 1, 3, 0),
        ("second", 2, 2, 2),
        ("unstocked", 1, 0, 2),
        ("untimed", 3, 0, 1),
    ]


def test_rebalancing_prioritizes_same_region_then_open_orders(spark):
    warehouses = {
        "N1": ("North", 19),
        "N2": ("North", 6),
        "S1": ("South", 0),
        "S2": ("South", 1),
        "X": ("South", 99),
    }
    master_rows = [
        {"warehouse_id": name, "region": warehouses[name][0], "is_active": name != "X"}
        for name in warehouses
    ]
    reports = [
        stock(1, units, warehouse_id=name) for name, (_, units) in warehouses.items()
    ]
    balances_df = replenishment.compute_stock_balances(
        inventory.get_stock_as_of(create_inventory_df(spark, *reports), RUN.stock_day),
        orders.build_snapshot(
            raw(spark, "order_events", order(warehouse_id="S2", quantity=2)), RUN
        ),
        dimensions.warehouses(raw(spark, "warehouse_master", *master_rows)),
    )
    plan_df = replenishment.rebalancing_plan(balances_df)
    assert collect_rows(
        plan_df, "from_warehouse_id", "to_warehouse_id", "units", "same_region"
    ) == [
        ("N1", "N2", 4, True),
        ("N1", "S2", 5, False),
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_rebalancing_maximizes_transfers_without_exceeding_surplus_or_deficit(
    request, spark, folder
):
    datasets = Datasets(spark, request.getfixturevalue(folder))
    surplus, deficit = Counter(), Counter()
    for row in replenishment.compute_stock_balances(
        datasets.stock(), datasets.orders(), datasets.warehouses()
    ).collect():
        surplus[row.product_id, row.warehouse_id] = max(row.balance, 0)
        deficit[row.product_id, row.warehouse_id] = (
            -row.balance if row.below_reorder else 0
        )
    sent, received = Counter(), Counter()
    for transfer in stock_rebalancing_plan(spark, datasets.data_dir).collect():
        sent[transfer.product_id, transfer.from_warehouse_id] += transfer.units
        received[transfer.product_id, transfer.to_warehouse_id] += transfer.units

    def sum_units(units: Counter, product_id: str) -> int:
        return sum(
            count for (product, _), count in units.items() if product == product_id
        )

    assert sent and sent <= surplus and received <= deficit
    for product_id, _ in surplus:
        assert sum_units(sent, product_id) == min(
            sum_units(surplus, product_id), sum_units(deficit, product_id)
        )


def test_transfer_costs_use_only_active_warehouses_and_priced_routes(spark):
    route_costs = {
        "AB": "1.10",
        "BC": "0",
        "AC": "2.00",
        "AX": "0",
        "XC": "0",
        "CA": None,
        "AA": "0",
    }
    routes = [
        {
            "from_warehouse_id": origin,
            "to_warehouse_id": destination,
            "cost_per_unit": cost and Decimal(cost),
        }
        for (origin, destination), cost in route_costs.items()
    ]
    warehouses_df = raw(
        spark,
        "warehouse_master",
        *({"warehouse_id": name, "is_active": name != "X"} for name in "ABCX")
    )
    schema = "product_id string, from_warehouse_id string, to_warehouse_id string, units bigint"
    plan_df = create_df(
        spark, schema, [("P1", "A", "B", 2), ("P1", "A", "C", 3), ("P2", "C", "A", 1)]
    )
    costs_df = replenishment.compute_transfer_costs(
        plan_df, raw(spark, "transfer_routes", *routes, *routes), warehouses_df
    )
    assert collect_rows(
        costs_df, "to_warehouse_id", "legs", "cheapest_cost", "direct_cost"
    ) == [
        ("A", None, None, None),
        ("B", 1, Decimal("2.20"), Decimal("2.20")),
        ("C", 2, Decimal("3.30"), Decimal("6.00")),
    ]
