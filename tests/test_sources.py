"""Tests for reading API pages, CSV drop files and database tables. Malformed pages and lines are synthetic."""

import json
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from haulhouse.sources import drop_files, order_pages
from haulhouse.sources.databases import JdbcPartitioning, build_jdbc_options
from haulhouse.sources.feeds import TRACKING, UNKNOWN_FIELDS, read_landed
from tests.compare import sort_rows, collect_rows, collect_values
from tests.samples import raw
from tests.settings import overridden


def parse_order_pages(spark, *bodies, status=200):
    pages = (
        {"page_id": page_id, "http_status": status, "body": body}
        for page_id, body in enumerate(bodies)
    )
    return order_pages.parse(raw(spark, "order_api_pages", *pages))


def parse_field_values(spark, field_name: str, json_values) -> list:
    records_json = ", ".join(
        f'{{"{field_name}": {json_value}}}' for json_value in json_values
    )
    records_df = order_pages.records(
        parse_order_pages(spark, f'{{"orders": [{records_json}]}}')
    )
    return [value for _, value in collect_rows(records_df, "record_no", field_name)]


def parse_drop_files(spark, **files: list[str]):
    lines = [
        {"file_path": f"drop/{file_name}", "line_no": line_no, "line_text": line_text}
        for file_name, file_lines in files.items()
        for line_no, line_text in enumerate(file_lines, start=1)
    ]
    schema = StructType.fromDDL("id string, note string, price decimal(10,2)")
    parsed_df = drop_files.parse(
        drop_files.filter_folder_lines(raw(spark, "drop_file_lines", *lines), "drop"),
        schema,
    )
    return drop_files.extract_records(parsed_df).drop(
        UNKNOWN_FIELDS
    ), drop_files.extract_errors(parsed_df)


def test_page_body_must_be_object_with_array_of_objects(spark):
    invalid_json = [
        None,
        "",
        "<html>",
        '{"orders": [{}',
        "{'orders': [{}]}",
        '{"orders": [{}]} x',
        '{"orders": [{}]},{}',
    ]
    wrong_shape = [
        '[{"orders": [{}]}]',
        "{}",
        '{"Orders": [{}]}',
        '{"orders": {}}',
        '{"orders": "[]"}',
        "null",
    ]
    wrong_elements = [
        '{"orders": [{}, null]}',
        '{"orders": [{}, 1]}',
        '{"orders": [[]]}',
        '{"orders": [""]}',
    ]
    unbalanced = [
        '{"orders":[{"order_id":"A"}]}], "x": [1',
        '{"orders":[]},{"closed":true}',
        '],"parts":[{"orders":[]}',
    ]
    bad_bodies = [*invalid_json, *unbalanced, *wrong_shape, *wrong_elements]
    pages_df = parse_order_pages(
        spark, '{"orders": []}', '{\n"orders": [{}, {"order_id": "O1"}]\n}', *bad_bodies
    )
    assert collect_rows(
        order_pages.records(pages_df), "page_id", "record_no", "order_id"
    ) == [(1, 1, None), (1, 2, "O1")]
    assert collect_rows(
        order_pages.errors(pages_df), "reason", "raw_text"
    ) == sort_rows(("bad_body", body) for body in bad_bodies)


def test_records_errors_and_schema_drift_handle_duplicate_keys_consistently(spark):
    pages_df = parse_order_pages(
        spark,
        '{"orders":[{"order_id":"B","extra":{"a":1,"a":2},"order_id":7,"":1,"Gift":null}]}',
    )
    (record,) = order_pages.records(pages_df).collect()
    assert (record.order_id, record[UNKNOWN_FIELDS]) == (
        "B",
        {"extra": '{"a":1,"a":2}', "Gift": None},
    )
    assert order_pages.errors(pages_df).count() == 0
    expected_fields = [
        ("", "number"),
        ("Gift", "null"),
        ("extra", "object"),
        ("order_id", "string"),
    ]
    assert (
        collect_rows(
            order_pages.extract_record_fields(pages_df), "field_name", "json_type"
        )
        == expected_fields
    )


def test_http_error_rejects_page_with_valid_body(spark):
    pages_df = parse_order_pages(spark, '{"orders": [{}]}', status=503)
    assert order_pages.records(pages_df).count() == 0
    assert collect_rows(order_pages.errors(pages_df), "origin", "reason") == [
        ("0", "http_error")
    ]


def test_quantities_must_be_json_integers_in_range(spark):
    cases = {"3": 3, "-2": -2} | dict.fromkeys(
        ['"3"', "3.0", "1e2", "true", "2147483648", "9" * 45, "null", "[3]"]
    )
    assert parse_field_values(spark, "quantity", cases) == list(cases.values())


def test_prices_must_be_json_numbers_and_round_half_away_from_zero(spark):
    cases = {
        "3": Decimal("3.00"),
        "2.675": Decimal("2.68"),
        "-0.125": Decimal("-0.13"),
        "1.5e2": Decimal("150.00"),
    }
    cases |= {"2.6749999999999998": Decimal("2.67")}
    cases |= dict.fromkeys(['"2.50"', "true", "99999999.995", "1e400", "{}"])
    assert parse_field_values(spark, "unit_price", cases) == list(cases.values())


def test_text_fields_decode_strings_and_preserve_other_values_as_json(spark):
    cases = {
        json.dumps(' é "x"\n'): ' é "x"\n',
        '""': "",
        "12": "12",
        "true": "true",
        '{"a":[1]}': '{"a":[1]}',
    }
    cases |= {
        text: text for text in ('{"unit_price":1.50,"s":"2"}', r'["a\"1","\\",""]')
    }
    assert parse_field_values(spark, "promo_code", cases) == list(cases.values())


def test_columns_are_matched_by_header_per_file(spark):
    records_df, errors_df = parse_drop_files(
        spark,
        a=["id,note,price", "1,x,2.5"],
        b=["extra,note,ID,note", "e, y ,2,z"],
        c=["id"],
    )
    assert collect_rows(records_df) == [
        ("drop/a", "1", "x", Decimal("2.50")),
        ("drop/b", None, " y ", None),
    ]
    assert errors_df.count() == 0


def test_quoted_fields_are_unquoted_and_empty_fields_are_null(spark):
    long_note = '""a,' * 20_000
    records_df, _ = parse_drop_files(
        spark, a=['"id",note', '1,"a, ""b"""', '"",', '2,"\\"', f'3,"{long_note}"']
    )
    assert collect_rows(records_df, "id", "note") == [
        (None, None),
        ("1", 'a, "b"'),
        ("2", "\\"),
        ("3", '"a,' * 20_000),
    ]


def test_every_non_empty_data_line_is_a_record_or_an_error(spark):
    malformed = ["1,x", "1,x,2,3", '1,"x,2', '1,x"y,2', '1,"x"y,2', '1, "x",2', " "]
    bad_prices = [
        "1,x,TBD",
        '1,x,"12,99"',
        "1,x,1.234",
        "1,x,123456789",
        "1,x, 1",
        "1,x,1e2",
    ]
    records_df, errors_df = parse_drop_files(
        spark,
        a=["id,note,price", "", "1,x,-7", "1,x,-7", *malformed, *bad_prices],
        b=['"', "1"],
    )
    assert collect_values(records_df, "price") == [Decimal(-7)] * 2
    expected = [("malformed_line", line) for line in [*malformed, "1"]] + [
        ("bad_value", line) for line in bad_prices
    ]
    assert collect_rows(errors_df, "reason", "raw_text") == sorted(expected)


def test_folder_is_read_in_splits_and_ignores_subfolders(spark, tmp_path):
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive" / "old.csv").write_text("id\nold\n")
    (tmp_path / "large.csv").write_text(
        "note,id\r\n" + "".join(f"filler,{i}\r\n" for i in range(500))
    )
    (tmp_path / "small.csv").write_text("id\nid\n")
    (tmp_path / "empty.csv").write_text("")
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        lines_df = drop_files.read_folder_lines(spark, str(tmp_path))
        parsed_df = drop_files.parse(lines_df, StructType.fromDDL("id string"))
        assert collect_values(drop_files.extract_records(parsed_df), "id") == sorted(
            ["id", *map(str, range(500))]
        )
        assert drop_files.extract_errors(parsed_df).count() == 0


def test_large_landed_csv_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "scans.csv").write_text(
        ",".join(TRACKING.schema.names) + "\n" + 'S1,,,,,"a, b",\n' * 500
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        landed_df = read_landed(spark, TRACKING, str(tmp_path))
        partition_counts = collect_values(
            landed_df.groupBy(spark_partition_id()).count(), "count"
        )
    assert sum(partition_counts) == 500 and max(partition_counts) < 100


def test_jdbc_reads_can_be_partitioned_by_column():
    partitioning = JdbcPartitioning(
        "snapshot_date", date(2024, 1, 1), date(2024, 7, 1), 16
    )
    options = build_jdbc_options("jdbc:example://stock", "inventory", partitioning)
    option_names = ("partitionColumn", "lowerBound", "upperBound", "numPartitions")
    assert [options[name] for name in option_names] == [
        "snapshot_date",
        "2024-01-01",
        "2024-07-01",
        "16",
    ]
