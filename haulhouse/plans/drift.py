"""Schema drift detection for source columns, CSV headers and JSON fields."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_except,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    element_at,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    size,
    sort_array,
    struct,
    when,
)

from haulhouse.functions.times import parse_timestamp
from haulhouse.operators.joins import lookup_join
from haulhouse.sources import drop_files, order_pages
from haulhouse.sources.feeds import ORDERS
from haulhouse.sources.schemas import ADDED, REMOVED, TYPE_CHANGED

_SCHEMA_VERSION_KEYS = ["source_system", "observed_at"]


def detect_schema_changes(feed_schemas: DataFrame) -> DataFrame:
    """Return the columns added, removed or changed in type between consecutive schema observations of a source."""
    source_window = Window.partitionBy("source_system").orderBy("observed_at")
    observations = feed_schemas.select(*_SCHEMA_VERSION_KEYS).distinct()
    adjacent_observations = observations.withColumns(
        {
            "previous_at": lag("observed_at").over(source_window),
            "next_at": lead("observed_at").over(source_window),
        }
    )
    # Emit each type twice: as new_type for its own observation (except the first) and as old_type for the next.
    stacked_types = lookup_join(
        feed_schemas, adjacent_observations, _SCHEMA_VERSION_KEYS, "inner"
    ).selectExpr(
        "source_system",
        "column_name",
        """stack(2,
            if(previous_at IS NULL, NULL, observed_at), NULL, data_type,
            next_at, data_type, NULL
        ) AS (observed_at, old_type, new_type)""",
    )
    type_pairs = stacked_types.groupBy(*_SCHEMA_VERSION_KEYS, "column_name").agg(
        F.max("old_type").alias("old_type"), F.max("new_type").alias("new_type")
    )
    change_type = (
        when(isnull("old_type"), ADDED)
        .when(isnull("new_type"), REMOVED)
        .otherwise(TYPE_CHANGED)
    )
    return type_pairs.filter(
        "observed_at IS NOT NULL AND old_type IS DISTINCT FROM new_type"
    ).select(
        *_SCHEMA_VERSION_KEYS,
        "column_name",
        change_type.alias("change_type"),
        "old_type",
        "new_type",
        isnotnull("old_type").alias("needs_review"),
    )


def check_breaking_changes(feed_schemas: DataFrame) -> DataFrame:
    """Validate each schema against the source's last accepted version, allowing only additive changes.

    Accepted schemas only gain columns, so a schema that did not become a new version when first
    observed cannot become one later. The version history therefore depends only on the first
    observation of each distinct schema. Only those few rows are collected per source, regardless
    of the total number of observations.
    """
    schemas = feed_schemas.groupBy(*_SCHEMA_VERSION_KEYS).agg(
        sort_array(collect_set(struct("column_name", "data_type"))).alias("columns")
    )
    distinct_schemas = schemas.groupBy("source_system", "columns").agg(
        F.min("observed_at").alias("since")
    )
    sorted_schemas = distinct_schemas.groupBy("source_system").agg(
        sort_array(collect_list(struct("since", "columns"))).alias("sightings")
    )

    def append_if_compatible(versions: Column, candidate: Column) -> Column:
        incompatible_columns = array_except(
            element_at(versions, -1)["columns"], candidate["columns"]
        )
        return when(
            size(incompatible_columns) == 0, array_append(versions, candidate)
        ).otherwise(versions)

    candidates = expr("slice(sightings, 2, size(sightings))")
    version_history = sorted_schemas.select(
        "source_system",
        aggregate(candidates, F.slice("sightings", 1, 1), append_if_compatible).alias(
            "chain"
        ),
    )

    observations = lookup_join(
        schemas, version_history, "source_system", "inner"
    ).selectExpr(
        *_SCHEMA_VERSION_KEYS,
        "columns",
        "chain[greatest(size(filter(chain, v -> v.since < observed_at)) - 1, 0)].columns AS in_force",
        "size(filter(chain, v -> v.since <= observed_at)) AS schema_version",
    )
    incompatible_count = size(array_except("in_force", "columns"))
    removed_count = size(array_except("in_force.column_name", "columns.column_name"))
    return observations.select(
        *_SCHEMA_VERSION_KEYS,
        size(array_except("columns.column_name", "in_force.column_name")).alias(
            "columns_added"
        ),
        removed_count.alias("columns_removed"),
        (incompatible_count - removed_count).alias("columns_retyped"),
        (incompatible_count == 0).alias("accepted"),
        "schema_version",
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in a drop folder."""
    headers = drop_files.read_headers(lines)
    header_columns = headers.select(
        explode(array_distinct("header")).alias("column_name")
    )
    value = col("value")
    counts = (
        drop_files.explode_fields(lines, headers)
        .unionByName(header_columns, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count_if(value.isNull()).alias("file_count"),
            count(value).alias("value_count"),
            count_if(value.rlike(r"^-?\d{1,18}\z")).alias("integer_values"),
            count_if(value.rlike(r"^-?\d+\.\d+\z")).alias("decimal_values"),
            count(parse_timestamp(value)).alias("time_values"),
        )
    )
    inferred_type = expr("""CASE value_count
            WHEN 0 THEN 'string'
            WHEN integer_values THEN 'bigint'
            WHEN integer_values + decimal_values THEN 'double'
            WHEN time_values THEN 'timestamp'
            ELSE 'string'
        END""")
    return counts.filter("column_name <> ''").withColumn("inferred_type", inferred_type)


def detect_order_field_drift(pages: DataFrame) -> DataFrame:
    """Profile the fields and JSON types of raw order records, flagging fields missing from the declared schema."""
    field_stats = (
        order_pages.extract_record_fields(order_pages.parse(pages))
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("record_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    return field_stats.withColumn(
        "is_new", ~col("field_name").isin(ORDERS.schema.names)
    )
