"""Load audit metrics: source completeness before a run, watermarks and volume checks."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    last,
    lead,
    lit,
    percentile,
    sequence,
    weekday,
    when,
)

from haulhouse.operators.joins import union_with_label, lookup_join
from haulhouse.plans.orders import first_load_date_at_or_after
from haulhouse.sources.feeds import INVENTORY, ORDERS, SOURCES

# Maps each incremental source to its watermark column.
WATERMARK_COLUMNS = {ORDERS.name: "order_updated_at", INVENTORY.name: "updated_at"}

_LOAD_KEYS = ["source_system", "ingestion_timestamp"]


def check_landing_completeness(copy_attempts: DataFrame) -> DataFrame:
    """Report which sources have no successful copy attempt in each run, and whether the run may proceed."""
    succeeded = col("status") == "Succeeded"
    missing_sources = [
        when(count_if(succeeded & (col("source_system") == name)) == 0, name)
        for name in sorted(SOURCES)
    ]
    runs = copy_attempts.groupBy("run_id").agg(
        F.min("scheduled_at").alias("scheduled_at"),
        array_compact(array(*missing_sources)).alias("missing"),
    )
    return runs.selectExpr(
        "run_id",
        "scheduled_at",
        f"{len(SOURCES)} - size(missing) AS sources_landed",
        "array_join(missing, ',') AS missing_sources",
        "size(missing) = 0 AS may_proceed",
    )


def select_update_times(source_name: str, df: DataFrame) -> DataFrame:
    """Project an incremental source's raw rows onto `source_system`, `ingestion_timestamp` and `updated`."""
    updated_at = col(WATERMARK_COLUMNS[source_name]).alias("updated")
    return df.select(
        lit(source_name).alias("source_system"), "ingestion_timestamp", updated_at
    )


def build_watermark_history(updates: DataFrame) -> DataFrame:
    """Return one row per source and load, with the watermark before and after that load."""
    loads = updates.groupBy(*_LOAD_KEYS).agg(
        count("*").alias("row_count"), F.max("updated").alias("newest")
    )
    source_window = Window.partitionBy("source_system").orderBy("ingestion_timestamp")
    return loads.select(
        *_LOAD_KEYS,
        "row_count",
        F.max("newest")
        .over(source_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("watermark_before"),
        F.max("newest")
        .over(source_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("watermark_after"),
    )


def with_stale_row_counts(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Add each load's count of rows at or below the previous watermark, which a strict filter would miss."""
    with_watermark = lookup_join(
        updates, history.select(*_LOAD_KEYS, "watermark_before"), _LOAD_KEYS, "inner"
    )
    stale_counts = (
        with_watermark.filter("updated <= watermark_before")
        .groupBy(*_LOAD_KEYS)
        .agg(count("*").alias("stale_rows"))
    )
    return history.join(stale_counts, _LOAD_KEYS, "left").fillna(0, ["stale_rows"])


def volume_check(
    sources: Mapping[str, DataFrame],
    end_date: date,
    lookback_weeks: int = 4,
    tolerance: float = 1.5,
) -> DataFrame:
    """Compare each source's row count per load date with the median of its recent loads on the same weekday.

    A successful copy can still be partial, empty or duplicated. `volume_status` is MISSING for an
    unexpectedly empty load, LOW or HIGH outside the `tolerance` factor, NORMAL within it, and null during
    a source's first week.

    Each load date ends at its daily run, so the last one covers a full day like the others. Days without
    data are excluded from the median, so a feed that has stopped stays MISSING. The expected count is 0
    for a weekday until the source has loaded on at least half of that weekday's occurrences.

    `sources` maps each source name to its raw rows.
    """
    ingestion_times = union_with_label(
        "source_system",
        {name: df.select("ingestion_timestamp") for name, df in sources.items()},
    )
    load_counts = ingestion_times.groupBy(
        "source_system",
        first_load_date_at_or_after(col("ingestion_timestamp")).alias("day"),
    ).count()
    next_load_date = lead("day").over(
        Window.partitionBy("source_system").orderBy("day")
    )
    lookback_window = (
        Window.partitionBy("source_system", weekday("day"))
        .orderBy("day")
        .rowsBetween(1 - lookback_weeks, 0)
    )
    daily_counts = (
        load_counts.filter(col("day") <= end_date)
        .withColumn("median", percentile("count", 0.5).over(lookback_window))
        .withColumn("until", coalesce(date_sub(next_load_date, 1), lit(end_date)))
        .withColumn("load_date", explode(sequence("day", "until")))
        .withColumn("row_count", expr("if(load_date = day, count, 0)"))
    )
    weekday_window = Window.partitionBy("source_system", weekday("load_date")).orderBy(
        "load_date"
    )
    preceding_window = weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    row_count = col("row_count")
    usual_rows = col("usual_rows")
    with_regular_flag = daily_counts.withColumn(
        "regular", avg((row_count > 0).cast("int")).over(weekday_window) >= 0.5
    )
    is_load_expected = bool_or("regular").over(preceding_window)
    baseline = last(when(row_count > 0, col("median")), ignorenulls=True).over(
        preceding_window
    )
    status = (
        when((row_count == 0) & (usual_rows > 0), "MISSING")
        .when(row_count * tolerance < usual_rows, "LOW")
        .when(row_count > usual_rows * tolerance, "HIGH")
        .when(usual_rows.isNotNull(), "NORMAL")
    )
    expected_count = (
        when(is_load_expected, baseline)
        .when(~is_load_expected, 0.0)
        .alias("usual_rows")
    )
    return with_regular_flag.select(
        "source_system", "load_date", "row_count", expected_count
    ).withColumn("volume_status", status)
