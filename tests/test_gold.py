"""Tests for the persisted star schema: surrogate keys, KPI tables, reports, SQL access and publishing."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from haulhouse.jobs import bronze, dimensions, gold, publish, silver, tsql
from haulhouse.jobs.reports import Reports
from haulhouse.plans import kpis, reports
from haulhouse.plans.dimensions import PRODUCTS, build_date_dimension
from haulhouse.plans.serving import TABLE_DEFINITIONS
from haulhouse.queries import gold_sql, reports_sql
from haulhouse.queries.datasets import LAST_RUN
from haulhouse.queries.gold import build_gold_lakehouse
from haulhouse.run import Run
from haulhouse.sources.feeds import INVENTORY, MASTER_DATA
from tests.compare import assert_matches_sql, collect_rows, collect_values
from tests.samples import create_df, make_june_timestamp, make_product, raw, stock

REPORT_REFERENCE_QUERIES = {
    Reports.orders_at_risk: reports_sql.NAMED_ORDERS_AT_RISK,
    Reports.order_status: reports_sql.ORDER_STATUS,
    Reports.carrier_comparison: reports_sql.CARRIER_COMPARISON,
    Reports.stock_below_reorder: reports_sql.STOCK_BELOW_REORDER,
    Reports.monthly_fulfilment: reports_sql.MONTHLY_FULFILMENT,
    Reports.transit_analysis: reports_sql.TRANSIT_ANALYSIS,
    Reports.sla_daily: gold_sql.KPI_SLA_DAILY,
    Reports.daily_volume: reports_sql.DAILY_VOLUME,
    Reports.weekly_throughput: reports_sql.WEEKLY_THROUGHPUT,
    Reports.revenue_at_risk: reports_sql.REVENUE_AT_RISK,
}


@pytest.fixture(scope="module")
def star(spark, awkward_dir):
    lake = build_gold_lakehouse(spark, awkward_dir)
    silver.write_orders_at_risk(lake, LAST_RUN)
    return lake


def create_monthly_rates_df(spark, *rates):
    schema = (
        "carrier_id string, sla_compliance_rate decimal(5,2), avg_transit_days double"
    )
    rows = [(carrier_id, Decimal(rate), days) for carrier_id, rate, days in rates]
    return create_df(spark, schema, rows).selectExpr(
        "*", "carrier_id AS carrier_name", "1 AS total_deliveries"
    )


def test_carriers_with_equal_mean_compliance_share_rank(spark):
    rates_df = create_monthly_rates_df(
        spark,
        ("A", "0.10", 3.0),
        ("A", "0.20", None),
        ("B", "0.15", 2.0),
        ("C", "0.14", 1.0),
    )
    assert collect_rows(
        kpis.build_carrier_scorecard(rates_df), "carrier_id", "performance_rank"
    ) == [("A", 1), ("B", 1), ("C", 3)]
    tie_broken_df = kpis.build_carrier_scorecard(rates_df, faster_wins_ties=True)
    assert collect_rows(tie_broken_df, "carrier_id", "performance_rank") == [
        ("A", 2),
        ("B", 1),
        ("C", 3),
    ]


def test_performance_status_uses_rounded_rate(spark):
    rates_df = create_monthly_rates_df(
        spark,
        ("C", "84.99", 1.0),
        ("B", "85.00", 1.0),
        ("A", "94.99", 1.0),
        ("A", "95.00", 1.0),
    )
    comparison_rows = reports.carrier_comparison(
        kpis.build_carrier_scorecard(rates_df)
    ).collect()
    assert [
        (row.carrier_id, row.performance_status) for row in comparison_rows
    ] == list(zip("ABC", ("GREEN", "AMBER", "RED")))


def test_weekly_throughput_includes_weekend_percentages_and_undated_rows(spark):
    friday, saturday = 20240628, 20240629
    orders_df = create_df(
        spark, "date_key int", [(friday,), (friday,), (saturday,), (None,), (19700101,)]
    )
    scans_df = create_df(spark, "date_key int", [(saturday,), (None,)])
    deliveries_df = scans_df.selectExpr(
        "*", "'S1' AS shipment_id", "'DELIVERED' AS event_type_std"
    )
    assert collect_rows(
        reports.weekly_throughput(orders_df, deliveries_df, build_date_dimension(spark))
    ) == [
        (None, None, 2, None, 1, None, None, None),
        (date(2024, 6, 24), 26, 3, 1, 1, 1, Decimal("33.33"), Decimal("100.00")),
    ]


@pytest.mark.parametrize(
    "fact, entities",
    [
        ("fact_orders", ["customer", "product", "warehouse"]),
        ("fact_shipments", ["customer", "product"]),
        ("fact_inventory", ["product", "warehouse"]),
    ],
)
def test_fact_foreign_keys_reference_current_dimension_versions(star, fact, entities):
    rows = gold.read(star, fact).collect()
    for entity in entities:
        natural_key, surrogate_key = f"{entity}_id", f"{entity}_sk"
        versions = [
            version.asDict() for version in gold.read(star, f"dim_{entity}").collect()
        ]
        assert len({version[surrogate_key] for version in versions} - {None}) == len(
            versions
        )
        current_keys = {
            version[natural_key]: version[surrogate_key]
            for version in versions
            if version.get("is_current", True)
        }
        assert all(
            row[surrogate_key] == current_keys.get(row[natural_key]) for row in rows
        )


def test_star_schema_views_can_be_joined_in_sql(spark, star):
    gold.register_views(star)
    flagged_df = spark.sql("""SELECT order_id, full_date FROM fact_orders
           JOIN dim_customer USING (customer_sk) JOIN dim_product USING (product_sk)
           JOIN dim_warehouse USING (warehouse_sk) JOIN dim_date USING (date_key)
           WHERE sla_breach_flag""")
    assert (
        collect_rows(flagged_df)
        == collect_rows(Reports(star).orders_at_risk(), "order_id", "order_date")
        != []
    )


def test_tsql_queries_with_bit_flags_and_getdate_run_unmodified(spark, star):
    tsql.register_views(star, LAST_RUN.clock)
    low_stock_df = spark.sql(
        """SELECT s.product_id, s.warehouse_id FROM fact_inventory s, dim_product p
           WHERE s.product_sk = p.product_sk AND p.is_current = 1 AND s.below_reorder <> 0
             AND s.warehouse_sk IS NOT NULL AND CAST(GETDATE() AS DATE) = s.load_date"""
    )
    assert (
        collect_rows(low_stock_df)
        == collect_rows(Reports(star).stock_below_reorder(), *low_stock_df.columns)
        != []
    )
    daily_volume_df = spark.sql(
        """SELECT full_date, COUNT(*) AS order_count FROM fact_orders JOIN dim_date USING (date_key)
           WHERE DATEADD(DAY, 30, full_date) >= CAST(GETDATE() AS DATE) GROUP BY full_date"""
    )
    assert (
        collect_rows(daily_volume_df)
        == collect_rows(Reports(star).daily_volume(), *daily_volume_df.columns)
        != []
    )


@pytest.mark.parametrize(
    "report", REPORT_REFERENCE_QUERIES, ids=lambda report: report.__name__
)
def test_reports_on_persisted_tables_match_reference_sql(star, awkward_dir, report):
    assert_matches_sql(
        report(Reports(star)), awkward_dir, REPORT_REFERENCE_QUERIES[report]
    )


@pytest.mark.parametrize(
    "name, column, descending",
    [
        ("orders_at_risk", "order_value", True),
        ("stock_below_reorder", "stock_vs_threshold", False),
        ("monthly_fulfilment", "year", True),
        ("transit_analysis", "on_time_pct", False),
        ("daily_volume", "full_date", True),
        ("inventory_turnover", "turnover_ratio", True),
    ],
)
def test_reports_are_sorted_with_nulls_last(star, name, column, descending):
    values = [row[column] for row in getattr(Reports(star), name)().collect()]
    sorted_non_null = sorted(
        (value for value in values if value is not None), reverse=descending
    )
    assert sorted_non_null and values[: len(sorted_non_null)] == sorted_non_null


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, member in vars(Reports).items()
        if callable(member) and name[0] != "_"
    ],
)
def test_every_report_has_rows(star, name):
    assert getattr(Reports(star), name)().collect()


def test_carrier_zone_metrics_can_be_queried_in_sql(spark, star, awkward_dir):
    gold.register_views(star)
    deliveries_sql = "FROM fact_shipments WHERE event_type_std = 'DELIVERED' AND shipment_id IS NOT NULL"
    zones_df = spark.sql(
        f"SELECT carrier_id, carrier_zone, count(*) AS total_deliveries {deliveries_sql} GROUP BY ALL"
    )
    assert_matches_sql(
        zones_df,
        awkward_dir,
        f"SELECT {', '.join(zones_df.columns)} FROM ({reports_sql.CARRIER_ZONE})",
    )


def test_publish_supports_totals_above_int32_max(spark, lake):
    totals_sql = (
        "3000000000 AS total_stock, 1L AS total_threshold, 0L AS sku_below_reorder"
    )
    kpi_df = spark.sql(
        f"SELECT 'Depot' AS warehouse_name, 'North' AS region, 'Toys' AS category, {totals_sql}"
    )
    lake.gold("kpi_warehouse_stock").replace(kpi_df)
    assert publish.publish(lake, "kpi_warehouse_stock") == {
        "published": 1,
        "rejected": 0,
    }
    assert collect_values(lake.served("kpi_warehouse_stock").read(), "total_stock") == [
        3_000_000_000
    ]


def test_flags_orphan_foreign_keys_in_published_facts(spark, lake):
    lake.served("dim_product").replace(create_df(spark, "product_sk bigint", [(1,)]))
    lake.served("dim_date").replace(create_df(spark, "date_key int", [(20240601,)]))
    foreign_keys = [(1, 20240601), (2, 20240601), (2, 19700101)]
    lake.served("fact_orders").replace(
        create_df(spark, "product_sk bigint, date_key int", foreign_keys)
    )
    orphan_keys = collect_values(
        publish.with_orphan_keys(lake, "fact_orders"), "dangling_keys"
    )
    assert orphan_keys == ["", "product_sk", "product_sk,date_key"]


def test_gold_load_is_idempotent(star):
    rows_before = {name: collect_rows(gold.read(star, name)) for name in gold.TABLES}
    gold.load(star, LAST_RUN)
    assert {
        name: collect_rows(gold.read(star, name)) for name in gold.TABLES
    } == rows_before


def test_publish_enforces_constraints_and_row_counts_reconcile(star):
    counts = publish.publish_all(star)
    quality_summary = publish.data_quality_summary(star).collect()
    for name, definition in TABLE_DEFINITIONS.items():
        published_df = star.served(name).read()
        assert published_df.dtypes == [
            (field.name, field.data_type) for field in definition.fields
        ]
        for row in published_df.collect():
            for field, value in zip(definition.fields, row):
                assert value is not None or not field.required
                assert field.max_length is None or len(value or "") <= field.max_length
        assert sum(counts[name].values()) == gold.read(star, name).count()
        rejected_counts = [
            row.row_count
            for row in quality_summary
            if row.table_name == name and not row.published
        ]
        assert sum(rejected_counts) == counts[name]["rejected"]
    assert all(counts["fact_orders"].values())


def test_daily_stock_snapshots_accumulate_for_trend_reports(spark, lake):
    first_run = Run(make_june_timestamp(2, 6))
    changes = [stock(1, 12, units_received=12), stock(3, 6, units_dispatched=6)]
    bronze.append(
        lake, first_run, INVENTORY, raw(spark, "warehouse_inventory", *changes)
    )
    bronze.append(
        lake,
        first_run,
        MASTER_DATA,
        raw(spark, "master_data", make_product("P1", 1, "Toys")),
    )
    dimensions.merge_master(lake, first_run, PRODUCTS)
    dimensions.load_warehouses(
        lake, raw(spark, "warehouse_master", {"warehouse_id": "W1"})
    )
    for name in ("dim_product", "dim_warehouse"):
        lake.gold(name).replace(lake.dimension(name).read())
    for run in (Run(first_run.clock + timedelta(days=offset)) for offset in range(3)):
        silver.write_inventory(lake, run)
        gold.load_fact_inventory(lake, run)

    assert collect_values(gold.read(lake, "fact_inventory"), "date_key") == [20240603]
    assert collect_rows(Reports(lake, date(2024, 6, 4)).inventory_turnover()) == [
        ("Toys", 6, 10.0, 0.6)
    ]
    movement_df = Reports(lake, date(2024, 6, 4)).stock_movement()
    daily_rows = collect_rows(
        movement_df, "stock_date", "net_movement", "total_stock", "sku_below_reorder"
    )
    assert [(day.day, *metrics) for day, *metrics in daily_rows] == [
        (1, 12, 12, 0),
        (2, 0, 12, 0),
        (3, -6, 6, 1),
    ]
