"""Exact percentiles from a histogram."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, struct, when

from haulhouse.operators.lineage import materialise


def summarise_with_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    totals: Mapping[str, Column],
    band_width: int | None = None,
) -> DataFrame:
    """Return one row per key with additive `totals` (counts or sums) and percentiles of `value_col`.

    Uses the nearest-rank method: the p-th percentile is the smallest value with at least p percent of
    the key's non-null values at or below it. Rows are first counted per distinct value, so window
    size is bounded by the cardinality of a discrete `value_col` rather than the key's row count.

    Set `band_width` when there are few keys with very many distinct values. A first pass then finds the
    bands of that width that contain a percentile, and only those are counted per distinct value.
    """
    aggregates = [
        count(value_col).alias("_rows"),
        *(total.alias(name) for name, total in totals.items()),
    ]
    if band_width is None:
        histogram = df.groupBy(*keys, value_col).agg(*aggregates)
    else:
        histogram = _banded_histogram(
            df, keys, value_col, aggregates, percentiles.values(), band_width
        )
    candidates = {
        name: when(expr(_reaches_percentile_sql("_so_far", percentile)), col(value_col))
        for name, percentile in percentiles.items()
    }
    return (
        _with_cumulative_counts(histogram, keys, value_col)
        .groupBy(*keys)
        .agg(
            *(F.sum(name).alias(name) for name in totals),
            *(F.min(candidates[name]).alias(name) for name in candidates),
        )
    )


def _banded_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    aggregates: list[Column],
    percentiles: Iterable[int],
    band_width: int,
) -> DataFrame:
    """Build a histogram that collapses each band without a requested percentile into a single row."""
    banded = df.withColumn(
        "_band", struct(*keys, floor(col(value_col) / band_width).alias("number"))
    )
    coarse_histogram = _with_cumulative_counts(
        banded.groupBy(*keys, "_band").agg(
            F.max(value_col).alias(value_col), *aggregates
        ),
        keys,
        value_col,
    )
    band_conditions = [
        f"({_reaches_percentile_sql('_so_far', percentile)} AND NOT {_reaches_percentile_sql('_so_far - _rows', percentile)})"
        for percentile in percentiles
    ]
    bands = materialise(
        coarse_histogram.withColumn("_holds", expr(" OR ".join(band_conditions)))
    )
    fine_histogram = (
        banded.join(bands.filter("_holds").select("_band"), "_band", "left_semi")
        .groupBy(*keys, value_col)
        .agg(*aggregates)
    )
    return fine_histogram.unionByName(
        bands.filter("NOT _holds").select(fine_histogram.columns)
    )


def _with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    value_window = Window.partitionBy(*keys).orderBy(value_col)
    frame_start = Window.unboundedPreceding
    frame_end = Window.unboundedFollowing
    return histogram.withColumns(
        {
            "_so_far": F.sum("_rows").over(
                value_window.rowsBetween(frame_start, Window.currentRow)
            ),
            "_all": F.sum("_rows").over(
                value_window.rowsBetween(frame_start, frame_end)
            ),
        }
    )


def _reaches_percentile_sql(count_sql: str, percentile: int) -> str:
    return f"100 * ({count_sql}) >= {percentile:d} * _all"
