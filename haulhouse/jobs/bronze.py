"""Bronze ingestion: append landed rows unchanged, add audit columns and record each batch in the audit log."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    map_keys,
    struct,
)
from pyspark.sql.types import StructType

from haulhouse.functions.times import timestamp_literal
from haulhouse.jobs import schema_log
from haulhouse.lakehouse import Lakehouse
from haulhouse.operators.joins import union_all
from haulhouse.run import Run
from haulhouse.sources.feeds import SOURCES, UNKNOWN_FIELDS, Source, read_landed
from haulhouse.sources.schemas import (
    ADDED,
    SchemaChange,
    SchemaMismatchError,
    check_schema,
    to_column_name,
)
from haulhouse.sources.tables import create_empty_df

# A table with more columns than this would be unusable. The landed rows retain every field regardless.
MAX_UNKNOWN_FIELDS = 5_000

_NEW_COLUMN_REPORT_SCHEMA = "source_system string, column_name string, detected_on date, value_rows bigint, null_rows bigint"


def ingest(
    lake: Lakehouse,
    run: Run,
    source: Source,
    folder: str | None = None,
    allow_new_columns: bool = False,
) -> int:
    """Append the run's landed data, or the files in `folder`, to the source's Bronze table.

    Increments landed by abandoned runs are also ingested, under their original run ids. The watermark
    has already advanced past them, so they will not be extracted from the source again.
    """
    if folder is not None:
        return append(
            lake,
            run,
            source,
            read_landed(lake.spark, source, folder),
            allow_new_columns=allow_new_columns,
        )
    rows_added = 0
    for run_id in sorted(_find_uningested_runs(lake, source) | {run.run_id}):
        landed_df = (
            lake.landed(source)
            .read(run_id=run_id)
            .drop("run_id", *source.provenance.names)
        )
        rows_added += append(
            lake,
            replace(run, run_id=run_id),
            source,
            landed_df,
            allow_new_columns=allow_new_columns,
        )
    return rows_added


def append(
    lake: Lakehouse,
    run: Run,
    source: Source,
    df: DataFrame,
    batch_id: int = 0,
    allow_new_columns: bool = False,
) -> int:
    """Append one batch, then record it in the audit log. Return the number of rows added, or 0 if already logged.

    Unknown fields captured during landing become string columns, with one alert per new field. Any other
    schema mismatch rejects the batch. With `allow_new_columns`, columns added by the source are accepted
    and raise an alert. Removing a declared column or changing its type is always rejected.
    """
    partition = {
        "source_system": source.name,
        "run_id": run.run_id,
        "batch_id": batch_id,
    }
    if lake.audit_log.exists(**partition):
        return 0
    table = lake.bronze(source)
    schema = table.schema()
    expected_schema = (
        source.raw_schema
        if schema is None
        else StructType([field for field in schema if field.name not in partition])
    )
    unknown_fields = _find_unknown_fields(df, source)
    missing_fields = [
        field
        for field in expected_schema
        if field.name not in (*source.raw_schema.names, *df.columns)
    ]
    bronze_df = df.withColumns(
        {"ingestion_timestamp": timestamp_literal(run.clock)}
        | {field.name: lit(None).cast(field.dataType) for field in missing_fields}
        | {column: col(UNKNOWN_FIELDS)[name] for column, name in unknown_fields.items()}
    ).drop(UNKNOWN_FIELDS)

    new_columns = [
        column for column in unknown_fields if column not in expected_schema.names
    ]
    changes = [
        SchemaChange(unknown_fields[column], ADDED, None, "string")
        for column in new_columns
    ]
    if schema is not None or lake.history_dir:
        changes += check_schema(
            table.path,
            expected_schema,
            bronze_df.drop(*new_columns).schema,
            allow_new_columns,
        )
    schema_log.log_new_columns(lake, run, table.path, changes, alert=True)
    rows_written = table.replace(bronze_df, **partition)["rows"]
    lake.audit_log.replace(
        _build_audit_entry(lake, run.clock, rows_written), **partition
    )
    return rows_written


def new_column_report(lake: Lakehouse, run: Run) -> DataFrame:
    """Report each column added by a source, with its detection date and its non-null and null row counts."""
    reports = [
        create_empty_df(lake.spark, StructType.fromDDL(_NEW_COLUMN_REPORT_SCHEMA))
    ]
    alerts = lake.schema_alerts.read().collect() if lake.schema_alerts.exists() else []
    for name, source in SOURCES.items():
        count_exprs = [
            struct(
                lit(name).alias("source_system"),
                lit(alert.column_name).alias("column_name"),
                lit(alert.observed_at.date()).alias("detected_on"),
                count(column).alias("value_rows"),
                count_if(column.isNull()).alias("null_rows"),
            )
            for alert, column in _alerted_columns(lake, source, alerts)
        ]
        if count_exprs:
            counts_df = lake.read_bronze(source, run).agg(
                array(*count_exprs).alias("counts")
            )
            reports.append(counts_df.select(inline("counts")))
    return union_all(reports)


def _alerted_columns(
    lake: Lakehouse, source: Source, alerts: Sequence[Row]
) -> Iterator[tuple[Row, Column]]:
    """Yield (alert, column) pairs for the schema alerts raised while writing the source's Bronze table."""
    schema = lake.bronze(source).schema() or StructType()
    for alert in alerts:
        matches = [
            name
            for name in (to_column_name(alert.column_name), alert.column_name)
            if name in schema.names
        ]
        if alert.entry.startswith(f"{source.name}-") and matches:
            yield alert, col(f"`{matches[0]}`")


def _find_unknown_fields(df: DataFrame, source: Source) -> dict[str, str]:
    """Return the names of undeclared fields found in any row, keyed by target column name."""
    if UNKNOWN_FIELDS not in df.columns:
        return {}
    field_rows = (
        df.select(explode(map_keys(UNKNOWN_FIELDS)))
        .distinct()
        .take(MAX_UNKNOWN_FIELDS + 1)
    )
    if len(field_rows) > MAX_UNKNOWN_FIELDS:
        raise SchemaMismatchError(
            f"{source.name} has over {MAX_UNKNOWN_FIELDS} unknown fields; its names look like data"
        )
    return {
        to_column_name(name): name
        for (name,) in sorted(field_rows)
        if name not in source.raw_schema.names
    }


def _find_uningested_runs(lake: Lakehouse, source: Source) -> set[str]:
    """Return the ids of runs that landed data and advanced the source's watermark but are not yet in Bronze."""
    landed_runs = set(lake.landed(source).partitions()) & set(
        lake.watermarks.partitions(source_system=source.name)
    )
    return landed_runs - set(lake.audit_log.partitions(source_system=source.name))


def _build_audit_entry(
    lake: Lakehouse, ingested_at: datetime, rows_written: int
) -> DataFrame:
    return lake.spark.range(1, numPartitions=1).select(
        timestamp_literal(ingested_at).alias("ingestion_timestamp"),
        lit(rows_written).cast("bigint").alias("records_written"),
        lit("SUCCESS").alias("status"),
    )
