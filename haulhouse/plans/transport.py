"""Transport network analysis and like-for-like carrier comparisons, derived from tracking scans."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
)

from haulhouse.functions.numbers import to_hundredths, rounded_ratio
from haulhouse.functions.times import SECONDS_PER_HOUR, seconds_between
from haulhouse.operators.graphs import shortest_paths
from haulhouse.operators.joins import broadcast_if_small, lookup_join
from haulhouse.operators.lineage import materialise, materialise_and_measure
from haulhouse.operators.percentiles import summarise_with_percentiles
from haulhouse.operators.sequences import with_previous
from haulhouse.operators.skew import hot_keys
from haulhouse.plans import shipments as shipment_rules
from haulhouse.plans.shipments import filter_completed, is_scan_type, parse_scans

# Materialise an iterative fit at this interval to truncate lineage and keep query plans small.
_ITERATIONS_PER_PLAN = 4


def feed_lateness(tracking: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Summarise scan ingestion latency per carrier."""
    delays = parse_scans(tracking).select(
        "carrier_id",
        seconds_between("event_timestamp", "ingestion_timestamp").alias("delay"),
    )
    aggregates = {
        "scan_rows": count("*"),
        "untimed_rows": count_if(isnull("delay")),
        "late_rows": count_if(col("delay") > late_after_hours * SECONDS_PER_HOUR),
    }
    percentiles = {"p50_seconds": 50, "p95_seconds": 95}
    return summarise_with_percentiles(
        delays,
        ["carrier_id"],
        "delay",
        percentiles,
        aggregates,
        band_width=SECONDS_PER_HOUR,
    )


def lane_performance(milestones: DataFrame) -> DataFrame:
    """Summarise transit times, SLA breaches and failed deliveries per origin and destination."""
    lane_keys = ["origin", "destination"]
    aggregates = {
        "shipments": count("*"),
        "breached": count_if("sla_breached"),
        "failed_shipments": count_if(col("failed_attempts") > 0),
        "transit_hundredths": F.sum(to_hundredths("transit_days")),
    }
    lane_stats = summarise_with_percentiles(
        filter_completed(milestones).dropna(subset=lane_keys),
        lane_keys,
        "transit_days",
        {"p90_transit_days": 90},
        aggregates,
    )
    return lane_stats.selectExpr(
        *lane_keys,
        "shipments",
        "breached",
        "failed_shipments",
        "transit_hundredths / (100 * shipments) AS avg_transit_days",
        "p90_transit_days",
    )


def build_network_legs(tracking: DataFrame) -> DataFrame:
    """Compute the traffic and median duration for each pair of consecutive locations in shipments' scans."""
    keys = ["shipment_id"]
    order_by = ["event_timestamp", "location"]
    stops = parse_scans(tracking.dropna(subset=[*keys, *order_by])).select(
        *keys, *order_by
    )
    hot = hot_keys(tracking.dropna(subset=keys), keys)
    # Duplicate stops produce no leg, so deduplication is only needed to keep a hot key's partitions balanced.
    stop_pairs = with_previous(
        stops if hot is None else stops.distinct(), keys, order_by, order_by, hot
    )
    # Unparseable timestamps sort first. Filtering them here rather than earlier avoids parsing each timestamp twice.
    legs = stop_pairs.filter(
        "previous.event_timestamp IS NOT NULL AND previous.location <> location"
    ).select(
        col("previous.location").alias("from_location"),
        col("location").alias("to_location"),
        seconds_between("previous.event_timestamp", "event_timestamp").alias("seconds"),
    )
    leg_keys = ["from_location", "to_location"]
    percentiles = {"median_seconds": 50}
    aggregates = {"legs": count("*")}
    return summarise_with_percentiles(
        materialise(legs),
        leg_keys,
        "seconds",
        percentiles,
        aggregates,
        band_width=SECONDS_PER_HOUR,
    )


def fastest_routes(tracking: DataFrame, min_traffic: int = 3) -> DataFrame:
    """Find the fastest path from each origin to every reachable location over legs used at least `min_traffic` times."""
    frequent_legs = build_network_legs(tracking).filter(col("legs") >= min_traffic)
    edges = frequent_legs.selectExpr(
        "from_location AS source", "to_location AS target", "median_seconds AS cost"
    )
    origins = (
        shipment_rules.milestones(tracking.filter(is_scan_type("PICKED_UP")))
        .select("origin")
        .dropna()
        .distinct()
    )
    return shortest_paths(origins, edges).selectExpr(
        "origin", "node AS destination", "cost AS total_seconds", "hops"
    )


def volume_shift(
    milestones: DataFrame, carriers: DataFrame, min_shipments: int = 5
) -> DataFrame:
    """Estimate the SLA breaches avoided by moving each carrier's volume to the best carrier of its type in the zone."""
    volumes = (
        filter_completed(milestones)
        .filter("carrier_zone IS NOT NULL")
        .groupBy("carrier_zone", "carrier_id")
        .agg(count("*").alias("shipments"), count_if("sla_breached").alias("breached"))
        .filter(col("shipments") >= min_shipments)
        .join(carriers.select("carrier_id", "carrier_type").dropna(), "carrier_id")
    )
    ranking_key = expr(
        "struct(breached / shipments AS share, -shipments AS size, carrier_id, shipments, breached)"
    )
    # The window holds one row per known carrier, regardless of a zone's shipment volume.
    best_carrier = F.min(ranking_key).over(
        Window.partitionBy("carrier_zone", "carrier_type")
    )
    excess_numerator = expr(
        "CAST(breached AS decimal(19)) * best.shipments - CAST(shipments AS decimal(19)) * best.breached"
    )
    return volumes.withColumn("best", best_carrier).select(
        "carrier_zone",
        "carrier_id",
        "carrier_type",
        "shipments",
        "breached",
        col("best.carrier_id").alias("best_carrier_id"),
        rounded_ratio(excess_numerator, col("best.shipments"), 2)
        .cast("decimal(18,2)")
        .alias("avoidable_breaches"),
    )


def lane_adjusted_transit(milestones: DataFrame, sweeps: int = 10) -> DataFrame:
    """Compute each carrier's mean transit time, adjusted for lane difficulty.

    Fits transit = lane effect + carrier effect by backfitting for `sweeps` iterations. The fit
    uses only totals per carrier and lane, so the shipments are read once.
    """
    lane_keys = ["origin", "destination"]
    carrier_lane_totals, carrier_count = materialise_and_measure(
        filter_completed(milestones)
        .dropna(subset=["carrier_id", *lane_keys])
        .groupBy("carrier_id", *lane_keys)
        .agg(
            count("*").alias("shipments"),
            (F.sum(to_hundredths("transit_days")) / 100).alias("days"),
        ),
        approx_count_distinct("carrier_id"),
    )
    # Iterations in the same query plan reuse this shuffle. A lane has one row per carrier, regardless of volume.
    by_lane = carrier_lane_totals.repartition(*lane_keys)
    lane_window = Window.partitionBy(*lane_keys)
    residual_sum = expr("sum(days - shipments * effect)")
    shipment_count = F.sum("shipments")

    # The lane effects absorb the overall mean, which leaves the carrier effects as offsets from it.
    with_carrier_effect = by_lane.withColumn("effect", lit(0.0))
    for iteration in range(1, sweeps + 1):
        with_lane_effect = with_carrier_effect.withColumn(
            "effect", residual_sum.over(lane_window) / shipment_count.over(lane_window)
        )
        carrier_effects = with_lane_effect.groupBy("carrier_id").agg(
            (residual_sum / shipment_count).alias("effect")
        )
        if iteration % _ITERATIONS_PER_PLAN == 0:
            carrier_effects = materialise(carrier_effects)
        with_carrier_effect = lookup_join(
            by_lane, broadcast_if_small(carrier_effects, carrier_count), "carrier_id"
        )

    overall_mean = carrier_lane_totals.selectExpr("sum(days) / sum(shipments)").scalar()
    per_carrier = with_carrier_effect.groupBy("carrier_id", "effect").agg(
        shipment_count.alias("shipments"),
        (F.sum("days") / shipment_count).alias("avg_transit_days"),
    )
    return per_carrier.withColumn(
        "adjusted_transit_days", overall_mean + col("effect")
    ).drop("effect")
