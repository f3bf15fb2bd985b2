"""Test data factories. All names, IDs and addresses are fictional; tests override only the fields they need."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from haulhouse.run import Run
from haulhouse.sources.feeds import RAW_TABLES

RUN_TIMESTAMP = datetime(2024, 7, 1, 6)
RUN = Run(RUN_TIMESTAMP, "test_run")


def make_june_timestamp(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, 6, day, hour, minute)


def order(order_id: str | None = "O1", **fields) -> dict:
    return {
        "order_id": order_id,
        "event_timestamp": make_june_timestamp(1),
        "order_updated_at": make_june_timestamp(1),
        "customer_id": "C1",
        "product_id": "P1",
        "warehouse_id": "W1",
        "order_placed_at": "2024-06-01 00:00:00",
        "order_status": "PENDING",
        "quantity": 1,
        "unit_price": Decimal("10.00"),
        "ingestion_timestamp": make_june_timestamp(1, 6),
    } | fields


def scan(
    shipment_id: str | None,
    event_type: str | None,
    event_timestamp: str | None,
    **fields,
) -> dict:
    return {
        "shipment_id": shipment_id,
        "order_id": "O1",
        "carrier_id": "K1",
        "event_type": event_type,
        "event_timestamp": event_timestamp,
        "ingestion_timestamp": make_june_timestamp(30, 6),
    } | fields


def stock(day: int, stock_on_hand: int | None, **fields) -> dict:
    return {
        "product_id": "P1",
        "warehouse_id": "W1",
        "snapshot_date": date(2024, 6, day),
        "stock_on_hand": stock_on_hand,
        "reorder_threshold": 10,
        "updated_at": make_june_timestamp(day, 23),
        "ingestion_timestamp": RUN_TIMESTAMP,
    } | fields


def make_customer(
    customer_id: str | None, day: int, city: str | None, **fields
) -> dict:
    return {
        "entity_type": "customer",
        "customer_id": customer_id,
        "customer_name": "Vorna Quill",
        "city": city,
        "ingestion_timestamp": make_june_timestamp(day, 6),
    } | fields


def make_product(product_id: str, day: int, category: str | None, **fields) -> dict:
    return {
        "entity_type": "product",
        "product_id": product_id,
        "category": category,
        "ingestion_timestamp": make_june_timestamp(day, 6),
    } | fields


def carrier(carrier_id: str, day: int = 1, **fields) -> dict:
    return {
        "carrier_id": carrier_id,
        "carrier_name": "Swiftmoor",
        "ingestion_timestamp": make_june_timestamp(day, 6),
    } | fields


def raw(spark: SparkSession, table: str, *rows: dict) -> DataFrame:
    """Create a DataFrame with the given raw table's schema. Omitted fields are null."""
    return spark.createDataFrame(
        _to_arrow_table(RAW_TABLES[table], rows), RAW_TABLES[table]
    )


def create_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(schema.names, row)) for row in rows]), schema
    )


def write_raw_parquet(path: Path, table: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(RAW_TABLES[table], rows), path)


def write_raw_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every raw table as Parquet and return the directory path. Omitted tables are written empty."""
    for table in RAW_TABLES:
        write_raw_parquet(output_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(output_dir)


def _to_arrow_table(schema: StructType, rows) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
