"""Parse partner CSV drop files, which may have differing headers and malformed lines.

Spark's CSV reader assumes one column order per directory and silently repairs invalid quoting, so
files are read as lines (`file_path`, `is_header`, `line_text`) and each line is joined to its file's
header. No file has to be collected into a single task.

Fields are comma-delimited. A field containing commas or quotes is wrapped in double quotes, with inner
quotes escaped by doubling. Multiline records are not supported, and empty lines are skipped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    array_size,
    col,
    concat,
    explode,
    expr,
    get,
    length,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DecimalType, StructType

from haulhouse.operators.joins import lookup_join, union_all
from haulhouse.operators.lineage import materialise
from haulhouse.sources.feeds import UNKNOWN_FIELDS

MALFORMED_LINE = "malformed_line"
BAD_VALUE = "bad_value"

# Possessive quantifiers never backtrack, so a line of any length is matched in a single pass.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def read_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines from the files directly under `folder`. Large files are split across tasks."""
    text_df = spark.read.text(folder).select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        col("value").alias("line_text"),
    )
    # Generated IDs are only comparable within one scan, so materialise each file's first split.
    numbered_df = text_df.withColumn("place", monotonically_increasing_id())
    first_splits_df = materialise(numbered_df.filter("file_block_start = 0"))
    header_ids_df = materialise(
        first_splits_df.groupBy("file_path").agg(F.min("place").alias("first_place"))
    )
    lines_df = union_all(
        [
            lookup_join(first_splits_df, header_ids_df, "file_path"),
            text_df.filter("file_block_start > 0"),
        ]
    )
    return lines_df.selectExpr(
        "file_path", "(place = first_place) IS TRUE AS is_header", "line_text"
    )


def filter_folder_lines(lines_df: DataFrame, folder: str) -> DataFrame:
    """Filter a table of `file_path`, `line_no` and `line_text` to the files directly under `folder`."""
    path = col("file_path")
    relative_path = substr(path, lit(len(folder) + 2))
    is_direct_child = path.startswith(f"{folder}/") & ~relative_path.contains("/")
    return lines_df.filter(is_direct_child).selectExpr(
        "file_path", "line_no = 1 AS is_header", "line_text"
    )


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Return `file_path` and `header` (an array of column names) for each file with a parseable header.

    Headers are materialised so Spark has accurate size statistics and can avoid shuffling the lines.
    """
    header_lines_df = lines_df.filter("is_header AND line_text <> ''")
    headers_df = header_lines_df.select(
        "file_path", transform(_fields(), _unquote).alias("header")
    )
    return materialise(headers_df).filter("header IS NOT NULL")


def parse(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each data line into a record or an error. Pass the result to `extract_records` and `extract_errors`."""
    positions = array(
        *(array_position("header", name).cast("int") - 1 for name in schema.names)
    )
    unknown_names = array_except("header", lit(["", *schema.names]))
    split_df = _split(
        lines_df,
        read_headers(lines_df).withColumns(
            {"places": positions, "unknown": unknown_names}
        ),
    )
    raw_values = [_field_text_at(col("places")[index]) for index in range(len(schema))]
    error_reason = when(~col("well_formed"), MALFORMED_LINE)
    for field, raw_value in zip(schema, raw_values):
        if isinstance(field.dataType, DecimalType):
            error_reason = error_reason.when(
                ~raw_value.rlike(_decimal_pattern(field.dataType)), BAD_VALUE
            )
    unknown_values = transform(
        "unknown",
        lambda name: _field_text_at(array_position("header", name).cast("int") - 1),
    )
    return split_df.withColumn("reason", error_reason).select(
        "file_path",
        *(
            raw_value.try_cast(field.dataType).alias(field.name)
            for field, raw_value in zip(schema, raw_values)
        ),
        map_from_arrays("unknown", unknown_values).alias(UNKNOWN_FIELDS),
        "reason",
        expr("if(reason IS NULL, NULL, line_text) AS raw_text"),
    )


def extract_records(parsed_df: DataFrame) -> DataFrame:
    """Return valid records: `file_path`, declared columns matched by header name, and unknown fields.

    Empty and missing fields are null.
    """
    return parsed_df.filter("reason IS NULL").drop("reason", "raw_text")


def extract_errors(parsed_df: DataFrame) -> DataFrame:
    """Return `origin`, `reason` and `raw_text` for each rejected line."""
    return parsed_df.filter("reason IS NOT NULL").selectExpr(
        "file_path AS origin", "reason", "raw_text"
    )


def explode_fields(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return `column_name` and `value` for each non-empty field in well-formed lines, declared or not.

    If a header has duplicate column names, only the first occurrence is used.
    """
    names = expr(
        "transform(header, (name, place) -> if(array_position(header, name) = place + 1, name, NULL))"
    )
    split_df = _split(lines_df, headers_df.withColumn("names", names)).filter(
        "well_formed"
    )
    exploded_df = split_df.select("names", posexplode("fields").alias("place", "field"))
    return (
        exploded_df.filter(~col("field").isin("", '""'))
        .select(
            get("names", "place").alias("column_name"),
            _unquote(col("field")).alias("value"),
        )
        .filter("column_name IS NOT NULL")
    )


def _split(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Split each data line into `fields`, join its file's header and add a `well_formed` flag."""
    data_df = lines_df.filter("NOT is_header AND line_text <> ''")
    # The generator blocks predicate pushdown, so each line is split once rather than once per filter.
    split_df = data_df.select(
        "file_path", "line_text", explode(array(_fields())).alias("fields")
    )
    joined_df = lookup_join(
        split_df, headers_df.withColumn("width", array_size("header")), "file_path"
    )
    return joined_df.withColumn(
        "well_formed", expr("(array_size(fields) = width) IS TRUE")
    )


def _fields() -> Column:
    """Split `line_text` into fields, preserving quotes. Return null if the quoting is invalid."""
    line = col("line_text")
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_FIELD_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"^{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"),
        quoted_fields,
    )


def _field_text_at(position: Column) -> Column:
    return nullif(_unquote(get("fields", position)), lit(""))


def _unquote(field: Column) -> Column:
    content = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def _decimal_pattern(decimal_type: DecimalType) -> str:
    return rf"^-?\d{{1,{decimal_type.precision - decimal_type.scale}}}(?:\.\d{{1,{decimal_type.scale}}})?\z"
