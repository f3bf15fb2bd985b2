"""Parse JSON records from order API response pages (`page_id`, `fetched_at`, `http_status`, `body`).

A page is valid if its status is 200 and its body is a single JSON object whose `orders` field is an
array of objects. A valid page yields all its records, even those with invalid fields; an invalid page
yields one error. Only `parse` validates pages; the other functions consume its output.

Records are parsed as string maps, so no field value can fail parsing. To distinguish "3" from 3 in
these maps, every JSON string, including keys, is tagged with an "s" prefix before parsing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    lit,
    map_from_entries,
    map_keys,
    posexplode,
    regexp_replace,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructField

from haulhouse.functions.codes import string_map_literal
from haulhouse.functions.times import parse_timestamp
from haulhouse.sources.feeds import INT, ORDERS, PRICE, TIME, UNKNOWN_FIELDS

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

_STRING_CONTENT_PATTERN = r'((?:[^"\\]++|\\.)*+)'
_NUMBER_PATTERN = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)"

# Maps the first character of a tagged value to its JSON type. Any other character indicates a number.
_JSON_TYPES = {
    "": "null",
    "s": "string",
    "t": "boolean",
    "f": "boolean",
    "{": "object",
    "[": "array",
}


def parse(pages_df: DataFrame) -> DataFrame:
    """Add a `records` column, which is null for invalid pages. Retain `body` only for invalid pages."""
    tagged_body = regexp_replace("body", f'"{_STRING_CONTENT_PATTERN}"', '"s$1"')
    # Quote prices so they do not lose precision by being parsed as doubles.
    quoted_body = regexp_replace(
        tagged_body,
        rf'"sunit_price"[ \t\r\n]*:[ \t\r\n]*{_NUMBER_PATTERN}',
        '"sunit_price":"$1"',
    )
    # The JSON reader ignores content after the first value. To detect it, wrap the body in an array with
    # a sentinel as the second element. The sentinel's key is untagged, so a body cannot spoof it.
    envelope = concat(lit('{"parts": ['), quoted_body, lit(', {"closed": true}]}'))
    schema = "parts array<struct<sorders: array<map<string, string>>, closed: boolean>>, corrupt string"
    # The generator blocks pushdown, so the body is parsed once regardless of how often it is referenced.
    parsed_df = pages_df.withColumn(
        "json", explode(array(from_json(envelope, schema, _STRICT_JSON_OPTIONS)))
    )
    is_valid = expr(
        """http_status = 200 AND json.corrupt IS NULL AND get(json.parts, 1).closed
           AND forall(get(json.parts, 0).sorders, record -> record IS NOT NULL)"""
    ).eqNullSafe(True)
    columns = {
        "records": when(is_valid, expr("get(json.parts, 0).sorders")),
        "body": when(~is_valid, col("body")),
    }
    return parsed_df.withColumns(columns).drop("json")


def records(parsed_df: DataFrame) -> DataFrame:
    """Return one typed row per record, with its `page_id`, 1-based position (`record_no`) and unknown fields."""
    exploded_df = parsed_df.select(
        "page_id", posexplode("records").alias("index", "record")
    )
    unknown_keys = array_except(
        map_keys("record"), lit([f"s{name}" for name in ("", *ORDERS.schema.names)])
    )
    unknown_entries = transform(
        unknown_keys, lambda key: struct(_to_text(key), _to_text(col("record")[key]))
    )
    return exploded_df.select(
        "page_id",
        (col("index") + 1).alias("record_no"),
        *(_extract_typed_field(field).alias(field.name) for field in ORDERS.schema),
        map_from_entries(unknown_entries).alias(UNKNOWN_FIELDS),
    )


def errors(parsed_df: DataFrame) -> DataFrame:
    """Return `origin`, `reason` and `raw_text` for each invalid page."""
    return parsed_df.filter("records IS NULL").select(
        col("page_id").cast("string").alias("origin"),
        when(col("http_status") != 200, "http_error")
        .otherwise("bad_body")
        .alias("reason"),
        col("body").alias("raw_text"),
    )


def extract_record_fields(parsed_df: DataFrame) -> DataFrame:
    """Return `fetched_at`, `field_name` and `json_type` for each top-level field of each record."""
    exploded_df = parsed_df.select("fetched_at", explode("records").alias("record"))
    fields_df = exploded_df.withColumn(
        "name", explode(array_distinct(map_keys("record")))
    )
    first_char = coalesce(expr("left(record[name], 1)"), lit(""))
    json_type = coalesce(
        try_element_at(string_map_literal(_JSON_TYPES), first_char), lit("number")
    )
    return fields_df.select(
        "fetched_at",
        _to_text(col("name")).alias("field_name"),
        json_type.alias("json_type"),
    )


def _extract_typed_field(field: StructField) -> Column:
    """Extract a field as its declared type.

    Duplicate keys resolve to the first occurrence. JSON strings are never coerced to numbers.
    """
    value = col("record")[f"s{field.name}"]
    if field.dataType in (INT, PRICE):
        return value.try_cast(field.dataType)
    return (
        parse_timestamp(substr(value, lit(2)))
        if field.dataType == TIME
        else _to_text(value)
    )


def _to_text(value: Column) -> Column:
    """Strip the tag from a string value, or return any other value as JSON text."""
    untagged_json = regexp_replace(
        value, f'"{_NUMBER_PATTERN}"|(")s{_STRING_CONTENT_PATTERN}(")', "$1$2$3$4"
    )
    return when(value.startswith("s"), substr(value, lit(2))).otherwise(untagged_json)
