"""Shipment queries: Silver events, milestones, lanes, the transport network and carrier performance."""

from pyspark.sql import DataFrame, SparkSession

from haulhouse.plans import shipments, transport
from haulhouse.queries.datasets import LAST_RUN, Datasets


def silver_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned scans with carrier details, pickup and delivery times, transit days and the five-day SLA flag."""
    lake = Datasets(spark, data_dir).lakehouse("silver_shipments")
    return lake.silver("silver_shipments").read().select(*shipments.EVENT_COLUMNS)


def shipment_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per shipment with its origin, destination, pickup and delivery times and failed attempts."""
    return Datasets(spark, data_dir).milestones()


def overdue_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return undelivered shipments past the SLA, which delivery-based metrics never count as breaches."""
    datasets = Datasets(spark, data_dir)
    return shipments.get_overdue_shipments(
        datasets.milestones(), datasets.carriers(), LAST_RUN.clock
    )


def tracking_feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the ingestion latency of each carrier's scans."""
    return transport.feed_lateness(Datasets(spark, data_dir).raw("shipment_tracking"))


def lane_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transit times, SLA breaches and failed deliveries by origin and destination."""
    return transport.lane_performance(Datasets(spark, data_dir).milestones())


def network_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leg of the transport network with its traffic volume and median duration."""
    return transport.build_network_legs(
        Datasets(spark, data_dir).raw("shipment_tracking")
    )


def fastest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fastest route from each origin to every location reachable over the observed legs."""
    return transport.fastest_routes(Datasets(spark, data_dir).raw("shipment_tracking"))


def carrier_volume_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the SLA breaches avoided by moving each carrier's volume to the best carrier of its type in the zone."""
    datasets = Datasets(spark, data_dir)
    return transport.volume_shift(datasets.milestones(), datasets.carriers())


def carrier_lane_adjusted_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's mean transit time, controlling for the lanes it serves."""
    return transport.lane_adjusted_transit(Datasets(spark, data_dir).milestones())
