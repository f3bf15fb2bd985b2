"""Low-stock alerts raised and cleared as stock updates arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct
from pyspark.sql.streaming import StreamingQuery

from haulhouse.lakehouse import Lakehouse
from haulhouse.operators.joins import lookup_join
from haulhouse.plans.inventory import INVENTORY_KEYS, VERSION_ORDER, below_reorder
from haulhouse.sources.feeds import INVENTORY
from haulhouse.streaming.batches import (
    FileStreamSource,
    UpsertTable,
    get_batch_table,
    start,
)

_REPORT_COLUMNS = ("snapshot_date", "stock_on_hand", "reorder_threshold")


def start_alerts(
    lake: Lakehouse,
    warehouses: DataFrame,
    inbox: FileStreamSource,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert alerts from the latest snapshot per product and warehouse. Late corrections to older dates have no effect."""
    snapshot = struct(
        "snapshot_date", *VERSION_ORDER, "stock_on_hand", "reorder_threshold"
    )
    latest_snapshots = (
        inbox.stream(lake.spark, INVENTORY.raw_schema)
        .groupBy(*INVENTORY_KEYS)
        .agg(F.max(snapshot).alias("report"))
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = lookup_join(
            batch_df,
            warehouses.select("warehouse_id", "warehouse_name"),
            "warehouse_id",
        )
        shortfall = expr("bigint(reorder_threshold) - stock_on_hand AS shortfall")
        alerts = enriched_df.select(
            *INVENTORY_KEYS,
            "warehouse_name",
            *_REPORT_COLUMNS,
            shortfall,
            below_reorder().alias("is_open")
        )
        _alerts_table(lake).upsert(alerts, batch_id)

    return start(
        lake,
        "low_stock_alerts",
        latest_snapshots.select(*INVENTORY_KEYS, "report.*"),
        write_batch,
        "update",
        every,
    )


def read_open_alerts(lake: Lakehouse) -> DataFrame:
    """Return the product and warehouse pairs whose latest stock level is below the reorder threshold."""
    return _alerts_table(lake).read().filter("is_open").drop("is_open")


def _alerts_table(lake: Lakehouse) -> UpsertTable:
    return UpsertTable(get_batch_table(lake, "low_stock_alerts"), tuple(INVENTORY_KEYS))
