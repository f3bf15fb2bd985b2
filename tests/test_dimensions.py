"""Tests for SCD Type 1 and Type 2 dimensions, the date dimension and customer identity resolution."""

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql.functions import col, isnull, lit, when, xxhash64

from haulhouse.jobs import bronze
from haulhouse.jobs import dimensions as jobs
from haulhouse.operators.versions import with_surrogate_key
from haulhouse.plans import dimensions, facts, orders
from haulhouse.plans.dimensions import CUSTOMERS, PRODUCTS
from haulhouse.run import Run
from haulhouse.sources.feeds import CARRIERS, MASTER_DATA
from tests.compare import collect_rows, collect_values
from tests.samples import (
    RUN,
    carrier,
    make_customer,
    create_df,
    make_june_timestamp,
    order,
    make_product,
    raw,
)


def merge_customers(lake, run_timestamp, *rows) -> None:
    bronze.append(
        lake, Run(run_timestamp), MASTER_DATA, raw(lake.spark, "master_data", *rows)
    )
    jobs.merge_master(lake, Run(run_timestamp), CUSTOMERS)


def get_version_history(versions_df, attribute: str = "city") -> list[tuple]:
    """Return (customer ID, start day of month, end day of month, attribute) for each version."""
    assert versions_df.filter(col("is_current") != isnull("end_date")).isEmpty()
    return collect_rows(
        versions_df.selectExpr(
            "customer_id", "day(start_date) AS a", "day(end_date) AS b", attribute
        )
    )


def test_scd2_versions_only_tracked_changes_including_nulls(lake):
    table = lake.dimension("dim_customer")
    merge_customers(
        lake,
        make_june_timestamp(1),
        make_customer("C1", 1, "Aldmere"),
        make_customer("C2", 1, "Brisk"),
        make_customer("C3", 1, None),
    )
    initial_keys = collect_rows(
        table.read(), "customer_id", "start_date", "customer_sk"
    )
    merge_customers(
        lake,
        make_june_timestamp(8),
        make_customer("C1", 8, None),
        make_customer("C2", 8, "Brisk", customer_name="Renamed"),
    )
    assert get_version_history(table.read()) == [
        ("C1", 1, 8, "Aldmere"),
        ("C1", 8, None, None),
        ("C2", 1, None, "Brisk"),
        ("C3", 1, None, None),
    ]
    assert "Renamed" not in collect_values(table.read(), "customer_name")
    assert set(initial_keys) < set(
        collect_rows(table.read(), "customer_id", "start_date", "customer_sk")
    )
    assert len(set(collect_values(table.read(), "customer_sk"))) == 4

    rows_before = collect_rows(table.read())
    for day in (8, 9):
        jobs.merge_master(lake, Run(make_june_timestamp(day)), CUSTOMERS)
        assert collect_rows(table.read()) == rows_before


def test_second_change_on_same_day_replaces_version(lake):
    for run_timestamp, city in (
        (make_june_timestamp(1), "Aldmere"),
        (make_june_timestamp(8, 6), "Brisk"),
        (make_june_timestamp(8, 10), "Colmar"),
    ):
        merge_customers(
            lake, run_timestamp, make_customer("C1", run_timestamp.day, city)
        )
    assert get_version_history(lake.dimension("dim_customer").read()) == [
        ("C1", 1, 8, "Aldmere"),
        ("C1", 8, None, "Colmar"),
    ]
    merge_customers(lake, make_june_timestamp(8, 14), make_customer("C1", 8, "Aldmere"))
    assert get_version_history(lake.dimension("dim_customer").read()) == [
        ("C1", 1, None, "Aldmere")
    ]


def test_replaying_old_run_does_not_rewrite_history(lake):
    merge_customers(lake, make_june_timestamp(1), make_customer("C1", 1, "Aldmere"))
    merge_customers(
        lake,
        make_june_timestamp(8),
        make_customer("C1", 8, "Brisk"),
        make_customer("C2", 8, "Colmar"),
    )
    rows_before = collect_rows(lake.dimension("dim_customer").read())
    jobs.merge_master(lake, Run(make_june_timestamp(1)), CUSTOMERS)
    assert collect_rows(lake.dimension("dim_customer").read()) == rows_before


def test_full_snapshot_expires_missing_customers_and_reinserts_returning_ones(
    spark, lake
):
    for day, customer_ids in ((1, ["C1", "C2"]), (8, ["C2"]), (15, ["C1", "C2"])):
        snapshot_df = raw(
            spark,
            "master_data",
            *(
                make_customer(customer_id, day, "Aldmere")
                for customer_id in customer_ids
            ),
        )
        jobs.merge_master(
            lake, Run(make_june_timestamp(day)), CUSTOMERS, full_copy=snapshot_df
        )
    validity_ranges = [
        version[:3]
        for version in get_version_history(lake.dimension("dim_customer").read())
    ]
    assert validity_ranges == [("C1", 1, 8), ("C1", 15, None), ("C2", 1, None)]


def test_untracked_attributes_can_be_overwritten_in_place(spark):
    entity = replace(
        CUSTOMERS, dimension=replace(CUSTOMERS.dimension, overwrite_untracked=True)
    )
    updates = [
        (1, "Aldmere", "First"),
        (8, "Aldmere", "Second"),
        (15, "Brisk", "Third"),
    ]
    master_df = raw(
        spark,
        "master_data",
        *(
            make_customer("C1", day, city, customer_name=name)
            for day, city, name in updates
        ),
    )
    history_df = dimensions.history(entity, master_df)
    assert get_version_history(history_df, "customer_name") == [
        ("C1", 1, 15, "Second"),
        ("C1", 15, None, "Third"),
    ]


def test_surrogate_key_collision_preserves_existing_key(spark):
    ids_df = create_df(spark, "id string", [("new",), ("old",)])
    colliding_df = ids_df.withColumn(
        "sk", when(col("id") == "old", xxhash64(lit("new")))
    )
    keys = dict(collect_rows(with_surrogate_key(colliding_df, "sk", ["id"])))
    assert keys["old"] == dict(collect_rows(colliding_df))["old"] and keys[
        "new"
    ] not in (None, keys["old"])


def test_point_in_time_join_uses_versions_valid_on_order_date(spark):
    master_rows = [
        make_customer("C1", 2, "Aldmere"),
        make_customer("C1", 8, "Brisk"),
        make_product("P1", 8, "Toys"),
    ]
    master_df = raw(spark, "master_data", *master_rows)
    events_df = raw(
        spark,
        "order_events",
        *(order(f"O{day}", order_placed_at=f"2024-06-0{day}") for day in (1, 7, 8)),
    )
    orders_df = facts.build_point_in_time_orders(
        orders.build_snapshot(events_df, RUN),
        dimensions.history(CUSTOMERS, master_df),
        dimensions.history(PRODUCTS, master_df),
    )
    assert collect_rows(orders_df, "order_id", "city", "category") == [
        ("O1", None, None),
        ("O7", "Aldmere", None),
        ("O8", "Brisk", "Toys"),
    ]


def test_scd1_upserts_carriers_and_optionally_deletes_missing_ones(spark, lake):
    for day, snapshot_rows in (
        (1, [carrier("K1"), carrier("K2")]),
        (8, [carrier("K1", carrier_name=None)]),
    ):
        bronze.append(
            lake,
            Run(make_june_timestamp(day)),
            CARRIERS,
            raw(spark, "carrier_master", *snapshot_rows),
        )
    for keep_missing, expected in (
        (True, [("K1", None), ("K2", "Swiftmoor")]),
        (False, [("K1", None)]),
    ):
        jobs.load_carriers(lake, RUN, keep_missing)
        assert (
            collect_rows(
                lake.dimension("dim_carrier").read(), "carrier_id", "carrier_name"
            )
            == expected
        )


def test_date_dimension_matches_standard_library(spark):
    def build_expected_row(day: date) -> tuple:
        attributes = (
            f"{day:%B}",
            day.isocalendar().week,
            f"{day:%A}",
            day.weekday() >= 5,
        )
        return (
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            (day.month + 2) // 3,
            day.month,
            *attributes,
        )

    assert collect_rows(dimensions.build_date_dimension(spark)) == [
        build_expected_row(date(2020, 1, 1) + timedelta(n)) for n in range(4018)
    ]


def test_identity_resolution_links_customers_transitively_by_email(spark):
    # These email addresses are synthetic.
    emails = [
        ("C3", "a@x.example"),
        ("C2", " A@X.example"),
        ("C2", "b@x.example"),
        ("C1", "b@x.example"),
    ]
    emails += [("C4", "unknown"), ("C5", "unknown"), ("C6", None)]
    master_df = raw(
        spark,
        "master_data",
        *(
            make_customer(customer_id, 1, None, email=email)
            for customer_id, email in emails
        ),
    )
    linked = [(f"C{n}", "C1", 3) for n in (1, 2, 3)]
    singletons = [(f"C{n}", f"C{n}", 1) for n in (4, 5, 6)]
    assert (
        collect_rows(dimensions.build_identity_groups(master_df)) == linked + singletons
    )
