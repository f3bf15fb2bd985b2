"""Tests comparing approximate aggregates with exact results, and predictions with actual outcomes."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from haulhouse.models import demand, transit
from haulhouse.plans import estimates as sketches
from haulhouse.plans import inventory, shipments
from haulhouse.queries import estimates
from haulhouse.queries.estimates import FORECAST_START, TRAINING_CUTOFF
from haulhouse.queries.orders_sql import SILVER_ORDERS
from haulhouse.queries.shipments_sql import SHIPMENT_MILESTONES
from haulhouse.queries.stock_sql import SILVER_INVENTORY
from tests.compare import collect_rows, fetch_sql_rows, collect_values
from tests.samples import raw, scan, stock


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_transit_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in fetch_sql_rows(
        data_dir,
        f"FROM ({SHIPMENT_MILESTONES}) WHERE transit_days >= 0 ORDER BY transit_days",
    ):
        for group_key in (("carrier", row["carrier_id"]), ("all", None)):
            groups[group_key].append(row["transit_days"])
    for row in estimates.approx_transit_percentiles(spark, data_dir).collect():
        transit_days = groups.pop((row.level, row.carrier_id))
        assert row.shipments == len(transit_days)
        for quantile, estimate in (
            (0.5, row.p50_days),
            (0.9, row.p90_days),
            (0.99, row.p99_days),
        ):
            assert (
                bisect_right(transit_days, estimate)
                >= (quantile - 0.005) * len(transit_days) - 1
            )
            assert (
                bisect_left(transit_days, estimate)
                <= (quantile + 0.005) * len(transit_days) + 1
            )
    assert not groups


def test_approx_active_customers_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for row in fetch_sql_rows(
        data_dir, f"FROM ({SILVER_ORDERS}) WHERE order_placed_at IS NOT NULL"
    ):
        for warehouse_id in (row["warehouse_id"], None):
            for month in (row["order_placed_at"].date().replace(day=1), None):
                groups[warehouse_id, month].append(row["customer_id"])
    for row in estimates.approx_active_customers(spark, data_dir).collect():
        customer_ids = groups.pop((row.warehouse_id, row.month_start))
        assert row.order_count == len(customer_ids)
        assert row.active_customers == pytest.approx(len(set(customer_ids)), rel=0.05)
    assert not groups


def assert_frequent_products(actual_df, warehouse_product_pairs: list[tuple]) -> None:
    counts = Counter(warehouse_product_pairs)
    totals = Counter(warehouse_id for warehouse_id, _ in warehouse_product_pairs)
    for row in actual_df.collect():
        count = counts.pop((row.warehouse_id, row.product_id))
        assert row.warehouse_orders == totals[row.warehouse_id]
        assert abs(row.order_estimate - count) <= 0.005 * row.warehouse_orders <= count
    assert all(
        count < 0.01 * totals[warehouse_id]
        for (warehouse_id, _), count in counts.items()
    )


def test_finds_frequent_products(spark, data_dir):
    warehouse_product_pairs = [
        (row["warehouse_id"], row["product_id"])
        for row in fetch_sql_rows(data_dir, SILVER_ORDERS)
    ]
    assert_frequent_products(
        estimates.approx_frequent_products(spark, data_dir), warehouse_product_pairs
    )


def test_finds_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    product_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id < 900 THEN '' WHEN id % 300 = 1 THEN 'rare' ELSE string(id) END"
    orders_df = spark.range(60_000, numPartitions=6).selectExpr(
        "'W1' AS warehouse_id", f"{product_expr} AS product_id"
    )
    assert_frequent_products(
        sketches.find_frequent_products(orders_df), collect_rows(orders_df)
    )


def test_breach_model_meets_auc_threshold_on_holdout_set(spark, medium_dir):
    predictions = estimates.predict_sla_breach(spark, medium_dir).collect()
    positive_scores, negative_scores = (
        [row[1] for row in predictions if row.actual_breached is label]
        for label in (True, False)
    )
    auc = fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert min(len(positive_scores), len(negative_scores)) >= 30 and auc >= 0.82


def test_transit_days_model_beats_mean_baseline_on_holdout_set(spark, medium_dir):
    training_sql = f"FROM ({SHIPMENT_MILESTONES}) WHERE transit_days >= 0 AND delivery_ts < '{TRAINING_CUTOFF}'"
    training_mean = fmean(
        row["transit_days"] for row in fetch_sql_rows(medium_dir, training_sql)
    )
    labelled_rows = (
        estimates.predict_transit_days(spark, medium_dir)
        .dropna(subset="actual_days")
        .collect()
    )
    mae = fmean(abs(row.predicted_days - row.actual_days) for row in labelled_rows)
    assert len(labelled_rows) >= 300 and mae <= 0.75 * fmean(
        abs(training_mean - row.actual_days) for row in labelled_rows
    )


@pytest.mark.parametrize(
    "train, predict",
    [
        (transit.train_breach_model, transit.predict_breaches),
        (transit.train_days_model, transit.predict_days),
    ],
    ids=["breach", "days"],
)
def test_models_ignore_post_cutoff_deliveries_and_score_unseen_inputs(
    spark, tmp_path, train, predict
):
    def train_and_score(model_name: str, *historical_scans: dict) -> list[float]:
        new_scans = [
            scan("null", "PICKUP", "2024-06-01", carrier_id=None),
            scan("new", "PICKUP", "2024-06-02"),
        ]
        milestones_df = shipments.milestones(
            raw(spark, "shipment_tracking", *historical_scans, *new_scans)
        )
        train(milestones_df, TRAINING_CUTOFF, str(tmp_path / model_name))
        return [
            row[1]
            for row in collect_rows(
                predict(milestones_df, TRAINING_CUTOFF, str(tmp_path / model_name))
            )
        ]

    untrained_scores = train_and_score("untrained")
    assert len(untrained_scores) == 2 and all(
        0 <= score < math.inf for score in untrained_scores
    )
    assert (
        train_and_score(
            "late", scan("S1", "PICKUP", "2024-05-01"), scan("S1", "DEL", "2024-06-01")
        )
        == untrained_scores
    )
    trained_scores = train_and_score(
        "early", scan("S1", "PICKUP", "2024-05-01"), scan("S1", "DEL", "2024-05-31")
    )
    assert all(
        before < after < math.inf
        for before, after in zip(untrained_scores, trained_scores)
    )


def test_forecast_beats_naive_last_week_baseline(spark, medium_dir):
    last_week_units = Counter()
    for row in fetch_sql_rows(medium_dir, SILVER_INVENTORY):
        if 0 < (FORECAST_START - row["snapshot_date"]).days <= 7:
            last_week_units[row["product_id"], row["warehouse_id"]] += row[
                "units_dispatched"
            ]
    weekly_forecasts = estimates.forecast_weekly_dispatch(spark, medium_dir).collect()
    mse = fmean(
        (week.forecast_units - week.actual_units) ** 2 for week in weekly_forecasts
    )
    naive_mse = fmean(
        (last_week_units[week.product_id, week.warehouse_id] - week.actual_units) ** 2
        for week in weekly_forecasts
    )
    assert len(weekly_forecasts) >= 1_000 and mse <= 0.75 * naive_mse


def test_forecast_has_no_data_leakage_from_forecast_period(spark):
    historical_rows = [stock(day, 9, units_dispatched=2) for day in range(1, 21)]
    future_rows = [
        stock(21, 9, units_dispatched=500),
        stock(22, 9, units_dispatched=1, product_id="new"),
    ]
    returns_row = stock(1, 9, units_dispatched=-5, product_id="returned")
    reports_df = inventory.get_latest_daily_reports(
        raw(spark, "warehouse_inventory", *historical_rows, *future_rows, returns_row)
    )
    forecast_df = demand.weekly_dispatch(reports_df, date(2024, 6, 21), weeks=2)
    assert collect_values(forecast_df, "forecast_units") == pytest.approx(
        [0, 0, 14, 14]
    )
    assert collect_values(
        forecast_df.filter(col("product_id") == "P1"), "actual_units"
    ) == [0, 500]
