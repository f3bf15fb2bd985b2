"""Tests for timestamp parsing, code standardisation and exact ratios."""

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql.functions import col

from haulhouse.functions.codes import ORDER_STATUSES, SCAN_TYPES, standardise_code
from haulhouse.functions.numbers import percent, rounded_ratio
from haulhouse.functions.times import (
    date_from_key,
    date_key,
    days_between,
    parse_timestamp,
)
from haulhouse.run import Run
from tests.samples import create_df, make_june_timestamp


def evaluate_expression(spark, schema: str, cases: dict, expression) -> dict:
    """Evaluate `expression` on each key of `cases` and return a mapping of input to result."""
    inputs = [case if isinstance(case, tuple) else (case,) for case in cases]
    return dict(
        zip(
            cases,
            (
                row[0]
                for row in create_df(spark, schema, inputs).select(expression).collect()
            ),
        )
    )


def test_timestamp_strings_are_parsed_as_utc(spark):
    cases = {
        "2024-05-06": datetime(2024, 5, 6),
        " 2024-05-06 07:08:09 ": datetime(2024, 5, 6, 7, 8, 9),
        "2024-05-06T07:08:09.25Z": datetime(2024, 5, 6, 7, 8, 9, 250_000),
        "2024-05-06T07:08:09.123456789": datetime(2024, 5, 6, 7, 8, 9, 123_456),
        "2024-05-06T22:00:00-05:00": datetime(2024, 5, 7, 3),
        "2024-05-06 02:00:00+05:30 ": datetime(2024, 5, 5, 20, 30),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    assert (
        evaluate_expression(spark, "text string", cases, parse_timestamp("text"))
        == cases
    )


def test_malformed_and_out_of_range_timestamps_parse_to_null(spark):
    malformed = [
        "",
        "2024",
        "2024-05",
        "2024-5-6",
        "2024-05-06 07:08",
        "2024-05-06Z",
        "2024-05-06\n",
        "\t2024-05-06",
    ]
    out_of_range = [
        "2024-02-30",
        "2024-05-06 24:00:00",
        "2024-05-06 07:08:60",
        "2024-05-06 07:08:09+25:00",
    ]
    cases = dict.fromkeys(
        [*malformed, *out_of_range, "03/14/2024 4:20 PM", "now", None]
    )
    assert (
        evaluate_expression(spark, "text string", cases, parse_timestamp("text"))
        == cases
    )


def test_days_between_rounds_half_away_from_zero(spark):
    days_by_seconds = {
        431: 0.0,
        432: 0.01,
        -432: -0.01,
        86_832: 1.01,
        432_431: 5.0,
        432_432: 5.01,
    }
    cases = {
        (
            make_june_timestamp(1),
            make_june_timestamp(1) + timedelta(seconds=seconds),
        ): days
        for seconds, days in days_by_seconds.items()
    }
    assert (
        evaluate_expression(
            spark, "a timestamp_ntz, b timestamp_ntz", cases, days_between("a", "b")
        )
        == cases
    )


def test_date_keys_round_trip_only_within_date_dimension_range(spark):
    cases = {
        day: day
        for day in (date(2020, 1, 1), date(2024, 2, 29), date(2030, 12, 31), None)
    }
    cases |= dict.fromkeys([date(2019, 12, 31), date(2031, 1, 1)])
    assert (
        evaluate_expression(spark, "day date", cases, date_from_key(date_key("day")))
        == cases
    )


def test_order_status_mapping_ignores_case_but_not_whitespace(spark):
    cases = {
        "shp": "SHIPPED",
        "Dispatched": "SHIPPED",
        "in transit": "IN_TRANSIT",
        "CANCELED": "CANCELLED",
    }
    cases |= dict.fromkeys([" SHP", "", "LOST", None], "UNKNOWN")
    assert (
        evaluate_expression(
            spark, "code string", cases, standardise_code("code", ORDER_STATUSES)
        )
        == cases
    )


def test_scan_type_mapping_accepts_only_raw_carrier_codes(spark):
    cases = {
        "pickup": "PICKED_UP",
        "OUT_FOR_DEL": "OUT_FOR_DELIVERY",
        "OUT_FOR_DELIVERY": "UNKNOWN",
    }
    assert (
        evaluate_expression(
            spark, "code string", cases, standardise_code("code", SCAN_TYPES)
        )
        == cases
    )


def test_ratios_are_rounded_from_their_exact_value(spark):
    cases = {
        (201, 200): Decimal("1.01"),
        (-201, 200): Decimal("-1.01"),
        (201, -200): Decimal("-1.01"),
        (1005 * 10**15 - 1, 10**18): Decimal("1.00"),
        (1, 0): None,
        (None, 1): None,
    }
    assert (
        evaluate_expression(
            spark, "a bigint, b bigint", cases, rounded_ratio(col("a"), col("b"), 2)
        )
        == cases
    )


def test_percent_rounds_to_two_decimal_places(spark):
    cases = {
        (1, 32): Decimal("3.13"),
        (2, 3): Decimal("66.67"),
        (7, 7): Decimal("100.00"),
    }
    assert (
        evaluate_expression(
            spark, "part bigint, total bigint", cases, percent("part", "total")
        )
        == cases
    )


def test_run_derives_id_and_dates_from_utc_timestamp():
    run = Run(datetime(2024, 6, 30, 22, tzinfo=timezone(timedelta(hours=-8))))
    assert (run.clock, run.run_id) == (datetime(2024, 7, 1, 6), "run-20240701T060000")
    assert (run.load_date, run.stock_day) == (date(2024, 7, 1), date(2024, 6, 30))
