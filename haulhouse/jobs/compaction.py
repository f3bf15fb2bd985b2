"""Compact the small files created by frequent Bronze appends, by ingestion month, without changing any rows.

Readers switch to the compacted files only after they are verified and a manifest lists their batches, so an
interrupted compaction has no visible effect and is safe to rerun. Nothing is deleted, because jobs that started
earlier may still be reading the old files. `list_superseded_folders` lists the folders eligible for cleanup.
"""

import json
import math
from collections import defaultdict
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    input_file_name,
    lit,
    struct,
    to_date,
    to_json,
    trunc,
    xxhash64,
)

from haulhouse.jobs.stages import run_in_parallel
from haulhouse.lakehouse import MANIFEST, Lakehouse
from haulhouse.operators.joins import union_all
from haulhouse.sources import folders
from haulhouse.sources.feeds import Source

TARGET_FILE_BYTES = 512 << 20


class CompactionError(RuntimeError):
    """Raised when the compacted data does not match the original. The compacted files are not committed."""


def compact(
    lake: Lakehouse,
    source: Source,
    before: date,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> list[date]:
    """Compact ingestion months that precede the month of `before` and have too many files. Return those months."""
    target_file_counts: dict[date, int] = {}
    batches = batches_by_month(lake, source)
    compacted = lake.merged_batches(source)
    eligible = {
        month: ids
        for month, ids in batches.items()
        if month < before.replace(day=1) and ids - compacted.keys()
    }
    for month, sizes in file_sizes_by_month(lake, source, eligible).items():
        num_files = max(1, math.ceil(sum(sizes) / target_file_bytes))
        if len(sizes) > num_files:
            target_file_counts[month] = num_files
    if not target_file_counts:
        return []

    root = lake.merged_dir(source)
    output_dir = f"{root}/{len(folders.glob_paths(lake.spark, f'{root}/*')):08d}"

    def compact_month(month: date) -> DataFrame:
        month_df = lake.read_batches(source, batches[month])
        _partition_for_output(month_df, target_file_counts[month]).write.parquet(
            f"{output_dir}/_month={month}"
        )
        return month_df.withColumn("_month", _ingestion_month())

    input_df = union_all(
        run_in_parallel(
            lake.spark, *(partial(compact_month, month) for month in target_file_counts)
        )
    )
    if _compute_monthly_checksums(
        lake.spark.read.schema(input_df.schema)
        .parquet(output_dir)
        .select(input_df.columns)
    ) != _compute_monthly_checksums(input_df):
        raise CompactionError(
            f"{output_dir} does not hold the rows that it was made from"
        )
    manifest = {
        f"_month={month}": sorted(batches[month]) for month in target_file_counts
    }
    folders.create_text(lake.spark, f"{output_dir}/{MANIFEST}", json.dumps(manifest))
    return sorted(target_file_counts)


def batches_by_month(lake: Lakehouse, source: Source) -> dict[date, set[str]]:
    """Group the source's logged batches by ingestion month, keyed by the first day of the month."""
    batches = defaultdict(set)
    if lake.audit_log.exists(source_system=source.name):
        entries = lake.audit_log.read(source_system=source.name).select(
            _ingestion_month(), "run_id", "batch_id"
        )
        for month, run_id, batch_id in entries.collect():
            batches[month].add(f"run_id={run_id}/batch_id={batch_id}")
    return dict(batches)


def file_sizes_by_month(
    lake: Lakehouse, source: Source, batches: dict[date, set[str]]
) -> dict[date, list[int]]:
    """Return the sizes of the active data files for each month's `batches`."""
    bronze_dir = lake.bronze(source).folder(source_system=source.name)
    compacted = lake.merged_batches(source)
    paths = {
        month: {
            compacted.get(batch, f"{bronze_dir}/{batch}") for batch in batches[month]
        }
        for month in batches
    }
    return {
        month: [
            size
            for path in paths[month]
            for size in folders.get_file_sizes(lake.spark, f"{path}/*.parquet")
        ]
        for month in paths
    }


def monthly_summary(lake: Lakehouse, source: Source) -> DataFrame:
    """Count the loads, rows, distinct rows and data files in each non-empty ingestion month."""
    df = lake.read_batches(source, lake.logged_batches(source))
    data_columns = df.drop(*lake.bronze(source).partition_by).columns
    annotated_df = df.withColumns(
        {"month_start": _ingestion_month(), "_file": input_file_name()}
    )
    rows_per_file = annotated_df.groupBy(
        "month_start", "ingestion_timestamp", "_file"
    ).count()
    distinct_counts = (
        annotated_df.select("month_start", *data_columns)
        .distinct()
        .groupBy("month_start")
        .count()
    )
    monthly_counts = rows_per_file.groupBy("month_start").agg(
        count_distinct("ingestion_timestamp").alias("load_count"),
        F.sum("count").alias("row_count"),
        count_distinct("_file").alias("files"),
    )
    return monthly_counts.join(
        distinct_counts.withColumnRenamed("count", "distinct_rows"), "month_start"
    ).select(
        lit(source.name).alias("source_system"),
        "month_start",
        "load_count",
        "row_count",
        "distinct_rows",
        "files",
    )


def list_superseded_folders(lake: Lakehouse, source: Source) -> list[str]:
    """List the folders superseded by compaction, which the storage retention policy can remove."""
    bronze_dir = lake.bronze(source).folder(source_system=source.name)
    compacted = lake.merged_batches(source)
    manifests = folders.glob_paths(
        lake.spark, f"{lake.merged_dir(source)}/*/{MANIFEST}"
    )
    month_dirs = {
        path
        for file in manifests
        for path in folders.glob_paths(lake.spark, file.replace(MANIFEST, "_month=*"))
    }
    return sorted(
        {f"{bronze_dir}/{batch}" for batch in compacted}
        | (month_dirs - set(compacted.values()))
    )


def _partition_for_output(df: DataFrame, num_files: int) -> DataFrame:
    """Create one partition per output file, so each task reads and writes roughly the target file size.

    A shuffle is needed only when the output files are smaller than Spark's input splits.
    """
    return (
        df.coalesce(num_files)
        if num_files <= df.rdd.getNumPartitions()
        else df.repartition(num_files)
    )


def _ingestion_month() -> Column:
    return trunc(to_date("ingestion_timestamp"), "month")


def _compute_monthly_checksums(df: DataFrame) -> set[tuple]:
    """Return each month's row count and hash sum. JSON distinguishes nulls from empty strings and by column."""
    checksum = F.sum(xxhash64(to_json(struct("*"))).cast("decimal(38,0)"))
    return set(df.groupBy("_month").agg(count("*"), checksum).collect())
