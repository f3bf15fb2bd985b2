"""Streaming order tables: current status, windowed event counts and orders joined to delivery scans."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    convert_timezone,
    count,
    explode,
    floor,
    isnotnull,
    lit,
    localtimestamp,
    pmod,
    sequence,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from haulhouse.functions.times import hours_between
from haulhouse.lakehouse import Lakehouse
from haulhouse.operators.joins import union_all
from haulhouse.operators.latest import latest_per_key
from haulhouse.operators.lineage import materialise
from haulhouse.operators.skew import hot_keys
from haulhouse.operators.upserts import split_affected
from haulhouse.plans import orders, shipments
from haulhouse.sources.feeds import ORDERS, TRACKING
from haulhouse.streaming.batches import (
    FileStreamSource,
    UpsertTable,
    get_batch_table,
    start,
)

# Windows align with the order extraction schedule: every four hours, at 02:00, 06:00 and so on.
WINDOW_LENGTH = "4 hours"
WINDOW_OFFSET = "2 hours"

# A delivery matches a placement of the same order only if it occurs within this interval after it.
DELIVERY_HORIZON = timedelta(days=30)

# An order with at least this many deliveries is treated as a hot key.
HOT_ORDER_DELIVERY_THRESHOLD = 100

# A hot order's deliveries are salted across this many buckets, and its placements are replicated to each.
DELIVERY_SALT_BUCKETS = 8

_PLACEMENT_COLUMNS = ("order_id", "order_placed_at")
_DELIVERY_COLUMNS = ("order_id", "shipment_id", "delivered_at")


def start_status(
    lake: Lakehouse, inbox: FileStreamSource, every: str | None = None
) -> StreamingQuery:
    """Upsert each order's latest valid event and quarantine invalid events.

    The table ranks an order's rows by column values rather than arrival order, so an old event never
    overwrites a newer one and the query can be stateless.
    """
    table = _status_table(lake)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        now = convert_timezone(None, lit("UTC"), localtimestamp())
        get_batch_table(lake, "orders_quarantine").replace(
            orders.build_quarantine(batch_df, now), batch_id=batch_id
        )
        table.upsert(
            latest_per_key(
                batch_df.filter(orders.is_valid()), table.keys, table.precedence
            ),
            batch_id,
        )

    return start(
        lake,
        "order_status",
        inbox.stream(lake.spark, ORDERS.raw_schema),
        write_batch,
        "append",
        every,
    )


def read_status(lake: Lakehouse) -> DataFrame:
    """Return the standardised current state of each order."""
    return orders.standardise(_status_table(lake).read())


def start_windows(
    lake: Lakehouse, inbox: FileStreamSource, every: str | None = None
) -> StreamingQuery:
    """Count distinct events by event-time window, warehouse and standardised status."""
    valid_events = inbox.stream(lake.spark, ORDERS.raw_schema).filter(
        orders.is_valid() & isnotnull("event_timestamp")
    )
    events = orders.standardise(valid_events).select(
        "order_id", "event_timestamp", "warehouse_id", "order_status_std"
    )
    window = F.window("event_timestamp", WINDOW_LENGTH, startTime=WINDOW_OFFSET)
    counts = (
        events.dropDuplicates()
        .groupBy(window, "warehouse_id", "order_status_std")
        .agg(count("*").alias("event_count"))
        .selectExpr(
            "window.start AS window_start",
            "warehouse_id",
            "order_status_std",
            "event_count",
        )
    )
    return start(
        lake, "order_windows", counts, _window_table(lake).upsert, "update", every
    )


def read_windows(lake: Lakehouse) -> DataFrame:
    """Return the current event counts for all non-empty windows."""
    return _window_table(lake).read()


def start_deliveries(
    lake: Lakehouse,
    order_inbox: FileStreamSource,
    scan_inbox: FileStreamSource,
    every: str | None = None,
    salts: int = DELIVERY_SALT_BUCKETS,
) -> StreamingQuery:
    """Append each matching placement and delivery pair once, regardless of arrival order.

    Either side can arrive arbitrarily late, so no records can be evicted. They are stored in a table and
    batch-joined, which is much cheaper than per-record state store lookups.
    """
    events = order_inbox.stream(lake.spark, ORDERS.raw_schema).filter(orders.is_valid())
    placements = orders.standardise(events).select(*_PLACEMENT_COLUMNS).dropna()
    scans = scan_inbox.stream(lake.spark, TRACKING.raw_schema).filter(
        shipments.is_scan_type("DELIVERED")
    )
    deliveries = shipments.parse_scans(scans).withColumnRenamed(
        "event_timestamp", "delivered_at"
    )
    combined_stream = union_all(
        [placements, deliveries.select(*_DELIVERY_COLUMNS).dropna()]
    )
    history_table = UpsertTable(
        get_batch_table(lake, "placements_and_deliveries"),
        tuple(combined_stream.columns),
    )

    def join_events(placements_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
        return join_deliveries(
            placements_df.select(*_PLACEMENT_COLUMNS).dropna(),
            deliveries_df.select(*_DELIVERY_COLUMNS).dropna(),
            salts,
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        history_table.upsert(batch_df.distinct(), batch_id)
        incoming_df = history_table.changes.read(batch_id=batch_id)
        if batch_id:
            history_df, _ = split_affected(
                history_table.offered_through(batch_id - 1), incoming_df, ["order_id"]
            )
            is_new = (F.min("batch_id") == batch_id).alias("is_new")
            combined_df = materialise(
                union_all([incoming_df, history_df])
                .groupBy(*history_table.keys)
                .agg(is_new)
            )
            new_df = combined_df.filter("is_new")
            existing_df = combined_df.filter("NOT is_new")
            matches = union_all(
                [join_events(new_df, combined_df), join_events(existing_df, new_df)]
            )
        else:
            matches = join_events(incoming_df, incoming_df)
        get_batch_table(lake, "order_deliveries").replace(matches, batch_id=batch_id)

    return start(
        lake, "order_deliveries", combined_stream, write_batch, "append", every
    )


def join_deliveries(
    placements: DataFrame, deliveries: DataFrame, salts: int = DELIVERY_SALT_BUCKETS
) -> DataFrame:
    """Join each placement to all deliveries of the same order within `DELIVERY_HORIZON`.

    A few input rows can fan out into many pairs, which Spark does not detect as skew, so the join key also includes
    a time bucket and a salt. Time buckets are as wide as the horizon, so a matching delivery falls in its
    placement's bucket or the next. Each delivery is assigned a single salt.
    """
    placed_at = col("order_placed_at")
    delivered_at = col("delivered_at")
    is_hot_key = hot_keys(deliveries, ["order_id"], HOT_ORDER_DELIVERY_THRESHOLD)
    salt_count = lit(1) if is_hot_key is None else when(is_hot_key, salts).otherwise(1)
    salt = pmod(F.hash("shipment_id", delivered_at), salt_count)
    return (
        placements.withColumn(
            "period",
            explode(array(_time_bucket(placed_at), _time_bucket(placed_at) + 1)),
        )
        .withColumn("salt", explode(sequence(lit(0), salt_count - 1)))
        .join(
            deliveries.withColumns(
                {"period": _time_bucket(delivered_at), "salt": salt}
            ),
            ["order_id", "period", "salt"],
        )
        .filter(delivered_at.between(placed_at, placed_at + lit(DELIVERY_HORIZON)))
        .select(
            "order_id",
            placed_at,
            "shipment_id",
            delivered_at,
            hours_between(placed_at, delivered_at).alias("hours_to_door"),
        )
    )


def read_deliveries(lake: Lakehouse) -> DataFrame:
    """Return all matches so far, with the hours from placement to delivery."""
    return get_batch_table(lake, "order_deliveries").read().drop("batch_id")


def _status_table(lake: Lakehouse) -> UpsertTable:
    precedence = tuple(orders.precedence(ORDERS.raw_schema.names))
    return UpsertTable(get_batch_table(lake, "order_status"), ("order_id",), precedence)


def _window_table(lake: Lakehouse) -> UpsertTable:
    return UpsertTable(
        get_batch_table(lake, "order_windows"),
        ("window_start", "warehouse_id", "order_status_std"),
    )


def _time_bucket(timestamp: Column) -> Column:
    return floor(unix_date(to_date(timestamp)) / DELIVERY_HORIZON.days)
