"""Tests that analyses over a materialized lakehouse match the reference queries over the raw tables."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from haulhouse.jobs import silver
from haulhouse.jobs.analyses import Analyses
from haulhouse.queries import (
    dimensions_sql,
    landing_sql,
    orders_sql,
    quality_sql,
    reports_sql,
    shipments_sql,
    stock_sql,
)
from haulhouse.queries.datasets import FIRST_DAY, LAST_RUN, Datasets
from haulhouse.queries.shipments import fastest_routes
from haulhouse.queries.stock import stock_rebalancing_plan
from tests.compare import assert_matches_sql, collect_rows, collect_values
from tests.samples import order, stock, write_raw_tables

REFERENCE_QUERIES = {
    Analyses.quality_counts: quality_sql.QUALITY_COUNTS,
    Analyses.unmapped_codes: quality_sql.UNMAPPED_CODES,
    Analyses.volume_check: landing_sql.SOURCE_VOLUME_CHECK,
    Analyses.orders_nearing_sla: orders_sql.ORDERS_NEARING_SLA,
    Analyses.order_backlog: orders_sql.ORDER_BACKLOG_DAILY,
    Analyses.status_transitions: orders_sql.ORDER_STATUS_TRANSITIONS,
    Analyses.order_to_door: orders_sql.ORDER_TO_DOOR,
    Analyses.tracking_mismatches: orders_sql.ORDER_TRACKING_MISMATCHES,
    Analyses.milestones: shipments_sql.SHIPMENT_MILESTONES,
    Analyses.overdue_shipments: shipments_sql.OVERDUE_SHIPMENTS,
    Analyses.feed_lateness: shipments_sql.TRACKING_FEED_LATENESS,
    Analyses.carrier_zones: reports_sql.CARRIER_ZONE,
    Analyses.lane_performance: shipments_sql.LANE_PERFORMANCE,
    Analyses.lane_adjusted_transit: shipments_sql.CARRIER_LANE_ADJUSTED_TRANSIT,
    Analyses.volume_shift: shipments_sql.CARRIER_VOLUME_SHIFT,
    Analyses.count_accuracy: stock_sql.STOCK_COUNT_ACCURACY,
    Analyses.low_stock_spells: stock_sql.LOW_STOCK_SPELLS,
    Analyses.days_of_cover: stock_sql.STOCK_DAYS_OF_COVER,
    Analyses.order_cover: stock_sql.OPEN_ORDER_STOCK_COVER,
    Analyses.customer_identities: dimensions_sql.CUSTOMER_IDENTITY_GROUPS,
}


@pytest.fixture(scope="module")
def analyses(spark, awkward_dir) -> Analyses:
    materialized_tables = (
        "silver_orders",
        "silver_shipments",
        "silver_inventory",
        "dim_warehouse",
    )
    lake = Datasets(spark, awkward_dir).lakehouse(*materialized_tables)
    silver.write_milestones(lake, LAST_RUN)
    return Analyses(lake, LAST_RUN, FIRST_DAY)


@pytest.mark.parametrize(
    "analysis", REFERENCE_QUERIES, ids=lambda analysis: analysis.__name__
)
def test_analysis_matches_reference_sql(analyses, awkward_dir, analysis):
    if analysis is Analyses.order_backlog:
        # The reference SQL for the backlog starts on the morning after FIRST_DAY.
        analyses = replace(analyses, first_day=FIRST_DAY + timedelta(days=1))
    assert_matches_sql(analysis(analyses), awkward_dir, REFERENCE_QUERIES[analysis])


def test_fastest_routes_and_rebalancing_plan_match_queries(
    spark, analyses, awkward_dir
):
    assert (
        collect_rows(analyses.fastest_routes())
        == collect_rows(fastest_routes(spark, awkward_dir))
        != []
    )
    assert (
        collect_rows(analyses.rebalancing_plan())
        == collect_rows(stock_rebalancing_plan(spark, awkward_dir))
        != []
    )


def test_forecast_starts_on_load_date(analyses):
    weeks = sorted(set(collect_values(analyses.dispatch_forecast(), "week_start")))
    assert [(week - LAST_RUN.load_date).days for week in weeks] == [0, 7, 14, 21]


def test_all_public_analyses_are_covered():
    tested_separately = {
        Analyses.fastest_routes,
        Analyses.rebalancing_plan,
        Analyses.dispatch_forecast,
        Analyses.new_columns,
    }
    public_methods = {
        member
        for name, member in vars(Analyses).items()
        if callable(member) and name[0] != "_"
    }
    assert public_methods == REFERENCE_QUERIES.keys() | tested_separately


def test_new_columns_is_empty_without_schema_drift(analyses):
    assert analyses.new_columns().collect() == []


def test_daily_metrics_start_at_earliest_date_in_data(spark, tmp_path):
    historical_fields = {"ingestion_timestamp": datetime(2023, 1, 1)}
    tables = {
        "warehouse_inventory": [stock(1, 3, snapshot_date=date(2023, 1, 1))],
        "order_events": [order(**historical_fields)],
    }
    full_history = Analyses(
        Datasets(spark, write_raw_tables(tmp_path, **tables)).lakehouse(
            "silver_inventory"
        ),
        LAST_RUN,
    )
    assert collect_rows(full_history.low_stock_spells(), "first_day", "spell_days") == [
        (date(2023, 1, 1), 547)
    ]
    assert full_history.order_backlog().count() == 548
