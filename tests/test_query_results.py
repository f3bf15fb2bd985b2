"""Compare every query expressible in SQL with its reference SQL on realistic, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from haulhouse.queries import (
    dimensions,
    dimensions_sql,
    gold,
    gold_sql,
    landing,
    landing_sql,
    orders,
    orders_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    runs,
    runs_sql,
    shipments,
    shipments_sql,
    stock,
    stock_sql,
)
from tests.compare import assert_matches_sql

REFERENCE_QUERIES = {
    landing.land_order_pages: landing_sql.LANDED_ORDERS,
    landing.land_tracking_files: landing_sql.LANDED_TRACKING,
    landing.land_master_files: landing_sql.LANDED_MASTER_DATA,
    landing.land_inventory_increment: landing_sql.LANDED_INVENTORY,
    landing.land_carrier_full_load: landing_sql.LANDED_CARRIERS,
    landing.landing_error_log: landing_sql.LANDING_ERRORS,
    landing.landing_gate: landing_sql.LANDING_GATE,
    landing.source_watermarks: landing_sql.SOURCE_WATERMARKS,
    landing.source_volume_check: landing_sql.SOURCE_VOLUME_CHECK,
    orders.silver_orders: orders_sql.SILVER_ORDERS,
    orders.orders_quarantine: orders_sql.ORDERS_QUARANTINE,
    orders.orders_at_risk: orders_sql.ORDERS_AT_RISK,
    orders.orders_nearing_sla: orders_sql.ORDERS_NEARING_SLA,
    orders.order_snapshot_changes: orders_sql.ORDER_SNAPSHOT_CHANGES,
    orders.order_backlog_daily: orders_sql.ORDER_BACKLOG_DAILY,
    orders.order_status_transitions: orders_sql.ORDER_STATUS_TRANSITIONS,
    orders.order_to_door: orders_sql.ORDER_TO_DOOR,
    orders.order_tracking_mismatches: orders_sql.ORDER_TRACKING_MISMATCHES,
    shipments.silver_shipments: shipments_sql.SILVER_SHIPMENTS,
    shipments.shipment_milestones: shipments_sql.SHIPMENT_MILESTONES,
    shipments.overdue_shipments: shipments_sql.OVERDUE_SHIPMENTS,
    shipments.tracking_feed_lateness: shipments_sql.TRACKING_FEED_LATENESS,
    shipments.lane_performance: shipments_sql.LANE_PERFORMANCE,
    shipments.network_legs: shipments_sql.NETWORK_LEGS,
    shipments.carrier_volume_shift: shipments_sql.CARRIER_VOLUME_SHIFT,
    shipments.carrier_lane_adjusted_transit: shipments_sql.CARRIER_LANE_ADJUSTED_TRANSIT,
    stock.silver_inventory: stock_sql.SILVER_INVENTORY,
    stock.stock_count_accuracy: stock_sql.STOCK_COUNT_ACCURACY,
    stock.inventory_snapshot_history: stock_sql.INVENTORY_SNAPSHOT_HISTORY,
    stock.low_stock_spells: stock_sql.LOW_STOCK_SPELLS,
    stock.open_order_stock_cover: stock_sql.OPEN_ORDER_STOCK_COVER,
    stock.stock_days_of_cover: stock_sql.STOCK_DAYS_OF_COVER,
    dimensions.scd2_customer: dimensions_sql.CUSTOMER_VERSIONS,
    dimensions.scd2_product: dimensions_sql.PRODUCT_VERSIONS,
    dimensions.scd2_customer_history: dimensions_sql.CUSTOMER_HISTORY,
    dimensions.scd2_product_history: dimensions_sql.PRODUCT_HISTORY,
    dimensions.scd1_carrier: dimensions_sql.CARRIERS,
    dimensions.dim_warehouse: dimensions_sql.WAREHOUSES,
    dimensions.customer_identity_groups: dimensions_sql.CUSTOMER_IDENTITY_GROUPS,
    gold.fact_orders: gold_sql.FACT_ORDERS,
    gold.fact_shipments: gold_sql.FACT_SHIPMENTS,
    gold.fact_inventory: gold_sql.FACT_INVENTORY,
    gold.fact_orders_point_in_time: gold_sql.FACT_ORDERS_POINT_IN_TIME,
    gold.kpi_sla_compliance: gold_sql.KPI_SLA_COMPLIANCE,
    gold.kpi_sla_daily: gold_sql.KPI_SLA_DAILY,
    gold.kpi_carrier_scorecard: gold_sql.KPI_CARRIER_SCORECARD,
    gold.kpi_warehouse_stock: gold_sql.KPI_WAREHOUSE_STOCK,
    gold.kpi_fulfilment_rate: gold_sql.KPI_FULFILMENT_RATE,
    gold.kpi_sla_late_refresh: gold_sql.KPI_SLA_LATE_REFRESH,
    gold.gold_load: gold_sql.GOLD_TOTALS,
    gold.gold_stock_history: gold_sql.STOCK_HISTORY_AFTER_MISSED_RUNS,
    gold.publish_fact_orders: gold_sql.PUBLISHED_FACT_ORDERS,
    runs.daily_run: runs_sql.DAILY_RUN_TOTALS,
    runs.orders_intraday_refresh: runs_sql.REFRESHED_ORDERS_AT_RISK,
    runs.operations_dashboard_refresh: runs_sql.OPERATIONS_DASHBOARD_READINGS,
    runs.absorb_source_columns: runs_sql.NEW_SOURCE_COLUMNS,
    runs.backfill_load_dates: runs_sql.BACKFILLED_SNAPSHOT_TOTALS,
    reports.report_orders_at_risk: reports_sql.NAMED_ORDERS_AT_RISK,
    reports.report_carrier_comparison: reports_sql.CARRIER_COMPARISON,
    reports.report_stock_below_reorder: reports_sql.STOCK_BELOW_REORDER,
    reports.report_monthly_fulfilment: reports_sql.MONTHLY_FULFILMENT,
    reports.report_transit_analysis: reports_sql.TRANSIT_ANALYSIS,
    reports.report_daily_volume: reports_sql.DAILY_VOLUME,
    reports.report_weekly_throughput: reports_sql.WEEKLY_THROUGHPUT,
    reports.report_inventory_turnover: reports_sql.INVENTORY_TURNOVER,
    reports.dash_order_status: reports_sql.ORDER_STATUS,
    reports.dash_stock_movement: reports_sql.STOCK_MOVEMENT,
    reports.dash_carrier_zone: reports_sql.CARRIER_ZONE,
    reports.dash_revenue_at_risk: reports_sql.REVENUE_AT_RISK,
    quality.quality_counts: quality_sql.QUALITY_COUNTS,
    quality.duplicate_keys: quality_sql.DUPLICATE_KEYS,
    quality.unmapped_codes: quality_sql.UNMAPPED_CODES,
    quality.orphan_keys: quality_sql.ORPHAN_KEYS,
    quality.gold_contract_violations: quality_sql.CONSTRAINT_VIOLATIONS,
    quality.schema_version_log: quality_sql.SCHEMA_CHANGES,
    quality.schema_breaking_check: quality_sql.SCHEMA_BREAKING_CHECK,
    quality.infer_drop_schemas: quality_sql.DROP_SCHEMAS,
    quality.order_field_drift: quality_sql.ORDER_FIELD_DRIFT,
}


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected query comparisons concurrently, since no single query saturates the cores."""
    data_dir = request.getfixturevalue(request.param)
    selected_queries = dict.fromkeys(
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    )

    def compare(query) -> None:
        assert_matches_sql(query(spark, data_dir), data_dir, REFERENCE_QUERIES[query])

    pool = ThreadPoolExecutor(6)
    yield {query: pool.submit(compare, query) for query in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
