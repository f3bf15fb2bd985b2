"""Weekly dispatch forecasts per product and warehouse."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    floor,
    greatest,
    lit,
    posexplode,
    when,
)

from haulhouse.plans.inventory import INVENTORY_KEYS

# Minimum averaging period, so one busy first day does not inflate a new product-warehouse pair's forecast.
_MIN_HISTORY_DAYS = 14


def weekly_dispatch(
    reports: DataFrame, start_date: date, weeks: int = 4, half_life_days: float = 91
) -> DataFrame:
    """Return forecast and actual units dispatched for each week from `start_date`.

    Demand is intermittent for most product-warehouse pairs, so the forecast is flat: an exponentially
    weighted daily mean since the pair's first report, with a half-life of `half_life_days`. Only days
    before `start_date` are used, and days without a report count as zero. The mean is computed in a
    single aggregation, without generating rows for missing days.
    """
    decay = 0.5 ** (1 / half_life_days)
    day_offset = datediff("snapshot_date", lit(start_date))
    units = col("units_dispatched")
    weekly_actuals = [
        F.sum(when(floor(day_offset / 7) == week, units).otherwise(0))
        for week in range(weeks)
    ]
    dispatch_stats = reports.groupBy(*INVENTORY_KEYS).agg(
        F.max(-day_offset).alias("history_days"),
        F.sum(when(day_offset < 0, units * F.pow(decay, -day_offset - 1))).alias(
            "weighted_units"
        ),
        array(*weekly_actuals).alias("reported"),
    )
    weighted_days = (
        1 - F.pow(decay, greatest("history_days", lit(_MIN_HISTORY_DAYS)))
    ) / (1 - decay)
    forecast = greatest(7 * col("weighted_units") / weighted_days, lit(0.0))
    weekly_forecasts = dispatch_stats.filter("history_days > 0").select(
        *INVENTORY_KEYS,
        forecast.alias("forecast_units"),
        posexplode("reported").alias("week", "actual_units")
    )
    week_start = date_add(lit(start_date), col("week") * 7).alias("week_start")
    return weekly_forecasts.select(
        *INVENTORY_KEYS, week_start, "forecast_units", "actual_units"
    )
