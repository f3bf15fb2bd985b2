"""Tests for query plan scalability: skew join handling, pre-shuffle row reduction and scan pruning."""

import re

import pytest
from pyspark.sql.functions import (
    expr,
    input_file_name,
    lit,
    spark_partition_id,
    to_date,
)

from haulhouse.jobs import bronze, gold, silver
from haulhouse.operators import graphs
from haulhouse.operators.lineage import materialise, materialise_and_measure
from haulhouse.operators.versions import merge_affected_versions, merge_versions
from haulhouse.plans import dimensions, facts, orders, shipments
from haulhouse.plans.dimensions import CUSTOMERS, PRODUCTS
from haulhouse.plans.reports import daily_volume
from haulhouse.queries import estimates, reports
from haulhouse.queries.datasets import Datasets
from haulhouse.sources.databases import filter_after_watermark
from haulhouse.sources.feeds import TRACKING
from haulhouse.streaming.orders import join_deliveries
from tests.compare import collect_rows, collect_values
from tests.samples import (
    RUN,
    carrier,
    make_customer,
    create_df,
    make_june_timestamp,
    order,
    raw,
    scan,
)
from tests.settings import overridden

# Cluster thresholds scaled down to a few thousand rows, with automatic broadcast joins disabled.
SMALL_CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with overridden(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
            df.explain()
        return capsys.readouterr().out

    return explain


def create_skewed_df(spark, *columns: str):
    """Create a DataFrame from rows of which one third share the same `key`."""
    df = spark.range(30_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, 'C0', concat('C', id)) AS key"
    )
    return df.selectExpr("md5(string(id)) AS order_id", *columns)


def test_transit_join_splits_skewed_shipment_across_tasks(spark, plan_of):
    scans_df = create_skewed_df(
        spark,
        "key AS shipment_id",
        "'DEL' AS event_type",
        "'2024-06-01' AS event_timestamp",
    )
    with overridden(spark, SMALL_CLUSTER_CONF):
        transit_df = shipments.build_scans_with_transit(
            scans_df.withColumn("location", lit("Aldmere"))
        )
        assert len(transit_df.collect()) == 30_000
    assert "skew=true" in plan_of(transit_df) and "Window" not in plan_of(transit_df)


def test_point_in_time_join_splits_skewed_customer_across_tasks(
    spark, plan_of, awkward_dir
):
    placed_at_expr = "timestamp_ntz'2024-06-01' AS order_placed_at"
    orders_df = create_skewed_df(
        spark,
        "key AS customer_id",
        "string(id) AS product_id",
        placed_at_expr,
        "1 AS quantity",
        "1 AS unit_price",
    )
    master_df = Datasets(spark, awkward_dir).raw("master_data")
    history_dfs = [
        dimensions.history(entity, master_df) for entity in (CUSTOMERS, PRODUCTS)
    ]
    with overridden(spark, SMALL_CLUSTER_CONF):
        joined_df = facts.build_point_in_time_orders(orders_df, *history_dfs)
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in plan_of(joined_df)


def test_shipment_loads_distribute_duplicate_scans_across_write_tasks(spark, lake):
    scans_df = spark.range(75_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 'S0', concat('S', id)) AS shipment_id",
        "if(id % 3 = 0, 'O1', concat('O-', id)) AS order_id",
    )
    constant_columns = {
        "carrier_id": "K1",
        "event_type": "DEL",
        "event_timestamp": "2024-06-01",
        "location": "Aldmere",
    }
    bronze.append(
        lake,
        RUN,
        TRACKING,
        scans_df.withColumns(
            {name: lit(value) for name, value in constant_columns.items()}
        ),
    )
    lake.dimension("dim_carrier").replace(raw(spark, "carrier_master", carrier("K1")))
    keyed_orders_df = raw(spark, "order_events", order()).selectExpr(
        "*", "1 AS customer_sk", "2 AS product_sk"
    )
    # Disable AQE's skew handling. Only the carrier dimension is small enough to broadcast.
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": "4k",
    }
    with overridden(
        spark,
        SMALL_CLUSTER_CONF | no_aqe_conf | {"spark.sql.files.maxPartitionBytes": "4m"},
    ):
        silver.write_shipments(lake, RUN)
        gold.load_fact_shipments(lake, RUN, keyed_orders_df.hint("merge"))
    for table in (lake.silver("silver_shipments"), lake.fact("fact_shipments")):
        rows_per_file = collect_values(
            table.read().groupBy(input_file_name()).count(), "count"
        )
        assert sum(rows_per_file) == 75_000 and max(rows_per_file) < 12_500
    assert lake.fact("fact_shipments").read().where("customer_sk = 1").count() == 25_000


def test_shipment_fact_derives_date_key_after_shuffle_and_uses_zstd(
    spark, lake, plan_of
):
    scans_df = raw(spark, "shipment_tracking", scan("S1", "DEL", "2024-06-02"))
    events_df = materialise(
        shipments.build_events(
            scans_df, raw(spark, "carrier_master", carrier("K1")), RUN.load_date
        )
    )
    keyed_orders_df = raw(spark, "order_events", order()).selectExpr(
        "*", "1 AS customer_sk", "2 AS product_sk"
    )
    with overridden(spark, SMALL_CLUSTER_CONF):
        fact_df = facts.fact_shipments(events_df, keyed_orders_df)
        _, _, pre_shuffle_plan = plan_of(fact_df).partition("Exchange")
    assert "event_timestamp" in pre_shuffle_plan and "date_key" not in pre_shuffle_plan
    table = lake.fact("fact_shipments")
    table.replace(fact_df, load_date=RUN.load_date)
    assert collect_rows(table.read(), "date_key", "customer_sk") == [(20240602, 1)]
    assert all(file.endswith(".zstd.parquet") for file in table.read().inputFiles())


def test_order_snapshot_deduplicates_within_partitions_before_single_shuffle(
    spark, plan_of, small_dir
):
    plan = plan_of(
        orders.build_snapshot(Datasets(spark, small_dir).raw("order_events"), RUN)
    )
    _, pre_shuffle_plan = plan.split("Exchange")
    assert re.search("WindowGroupLimit .* Partial", pre_shuffle_plan)


def test_watermark_filter_is_pushed_down(spark, plan_of, small_dir):
    plan = plan_of(
        filter_after_watermark(
            Datasets(spark, small_dir).raw("warehouse_inventory"),
            "updated_at",
            make_june_timestamp(1),
        )
    )
    assert re.search(r"PushedFilters: \[.*GreaterThan\(updated_at", plan)


def test_30_day_filter_is_pushed_down_to_fact_scan(spark, plan_of, small_dir):
    fact_df = materialise(Datasets(spark, small_dir).orders())
    assert re.search(
        r"PushedFilters: \[.*\(date_key,20240601\)",
        plan_of(daily_volume(fact_df, RUN.load_date)),
    )


@pytest.mark.parametrize(
    "query", [reports.report_carrier_comparison, estimates.approx_transit_percentiles]
)
def test_carrier_metrics_prune_unused_columns_and_avoid_python_udfs(
    spark, plan_of, small_dir, query
):
    plan = plan_of(query(spark, small_dir))
    assert "location:" not in plan and "order_id:" not in plan
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_delivery_join_distributes_single_order_across_tasks(spark):
    timestamp_expr = "timestamp_ntz'2024-06-01' + make_dt_interval(0, 0, int(id))"
    placements_df = spark.range(5).selectExpr(
        "'O1' AS order_id", f"{timestamp_expr} AS order_placed_at"
    )
    deliveries_df = spark.range(10, 410).selectExpr(
        "'O1' AS order_id", "id AS shipment_id", f"{timestamp_expr} AS delivered_at"
    )
    with overridden(spark, SMALL_CLUSTER_CONF | {"spark.sql.adaptive.enabled": False}):
        rows_per_task = collect_values(
            join_deliveries(placements_df, deliveries_df)
            .groupBy(spark_partition_id())
            .count(),
            "count",
        )
    assert sum(rows_per_task) == 2_000 and max(rows_per_task) < 1_000


def test_streaming_merge_does_not_shuffle_unaffected_versions(spark, plan_of):
    def create_customer_updates(*rows):
        customers_df = CUSTOMERS.rows(raw(spark, "master_data", *rows))
        return customers_df.withColumn("start_date", to_date("ingestion_timestamp"))

    existing_df = materialise(
        merge_versions(
            CUSTOMERS.dimension,
            create_customer_updates(
                make_customer("C1", 1, "A"), make_customer("C2", 1, "B")
            ),
        )
    )
    updates_df = create_customer_updates(make_customer("C1", 8, "C"))
    with overridden(spark, SMALL_CLUSTER_CONF):
        merged_df = merge_affected_versions(
            CUSTOMERS.dimension, updates_df, existing_df
        )
        assert "hashpartitioning" not in plan_of(merged_df)
    assert collect_rows(merged_df) == collect_rows(
        merge_versions(CUSTOMERS.dimension, updates_df, existing_df)
    )

    new_key = merged_df.where("city = 'C'").first().customer_sk
    key_collision_df = existing_df.withColumn(
        "customer_sk", expr(f"if(city = 'B', {new_key}, customer_sk)")
    )
    keys_by_city = dict(
        collect_rows(
            merge_affected_versions(CUSTOMERS.dimension, updates_df, key_collision_df),
            "city",
            "customer_sk",
        )
    )
    assert keys_by_city["B"] == new_key != keys_by_city["C"]


def test_shortest_paths_materialises_only_new_paths_per_iteration(spark, monkeypatch):
    row_counts = []

    def materialise_and_record_count(df, aggregate):
        materialised_df, metric = materialise_and_measure(df, aggregate)
        row_counts.append(materialised_df.count())
        return materialised_df, metric

    monkeypatch.setattr(graphs, "materialise_and_measure", materialise_and_record_count)
    chain_df = create_df(
        spark,
        "source int, target int, cost int",
        [(node, node + 1, 1) for node in range(4)],
    )
    assert (
        graphs.shortest_paths(create_df(spark, "origin int", [(0,)]), chain_df).count()
        == 4
    )
    assert row_counts == [1, 1, 1, 1, 0]
