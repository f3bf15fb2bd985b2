"""Definitions and schemas for the five source systems and the other raw tables."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()
PRICE = DecimalType(10, 2)

# String map column holding any fields of a landed record that are not in the source schema.
UNKNOWN_FIELDS = "unknown_fields"


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Source:
    """A source system's name, raw history table, file format and schema.

    provenance: metadata columns recording a landed row's origin. They are not written to Bronze.
    multi_line: whether CSV fields may span lines. Multiline files cannot be split across tasks.
    """

    name: str
    raw_table: str
    file_format: str
    schema: StructType
    provenance: StructType = field(default_factory=StructType)
    multi_line: bool = False

    @property
    def raw_schema(self) -> StructType:
        """The source schema plus the `ingestion_timestamp` column."""
        return StructType([*self.schema, StructField("ingestion_timestamp", TIME)])


ORDERS = Source(
    "orders",
    "order_events",
    "parquet",
    _build_schema(
        order_id=TEXT,
        event_timestamp=TIME,
        order_updated_at=TIME,
        customer_id=TEXT,
        product_id=TEXT,
        warehouse_id=TEXT,
        order_placed_at=TEXT,
        expected_delivery=TEXT,
        order_status=TEXT,
        quantity=INT,
        unit_price=PRICE,
        promo_code=TEXT,
        customer_segment=TEXT,
    ),
    provenance=_build_schema(page_id=LONG, record_no=INT),
)
TRACKING = Source(
    "shipment_tracking",
    "shipment_tracking",
    "csv",
    _build_schema(
        shipment_id=TEXT,
        order_id=TEXT,
        carrier_id=TEXT,
        event_type=TEXT,
        event_timestamp=TEXT,
        location=TEXT,
        carrier_zone=TEXT,
    ),
    provenance=_build_schema(file_path=TEXT),
)
INVENTORY = Source(
    "warehouse_inventory",
    "warehouse_inventory",
    "parquet",
    _build_schema(
        product_id=TEXT,
        warehouse_id=TEXT,
        snapshot_date=DateType(),
        stock_on_hand=INT,
        reorder_threshold=INT,
        units_received=INT,
        units_dispatched=INT,
        updated_at=TIME,
    ),
)
CARRIERS = Source(
    "carrier_master",
    "carrier_master",
    "parquet",
    _build_schema(
        carrier_id=TEXT,
        carrier_name=TEXT,
        carrier_type=TEXT,
        region=TEXT,
        contact_email=TEXT,
        contact_phone=TEXT,
    ),
)
MASTER_DATA = Source(
    "master_data",
    "master_data",
    "csv",
    _build_schema(
        entity_type=TEXT,
        customer_id=TEXT,
        customer_name=TEXT,
        city=TEXT,
        loyalty_tier=TEXT,
        email=TEXT,
        product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        sub_category=TEXT,
        unit_price=PRICE,
    ),
    provenance=_build_schema(file_path=TEXT),
)

SOURCES = {
    source.name: source
    for source in (CARRIERS, MASTER_DATA, ORDERS, TRACKING, INVENTORY)
}

RAW_TABLES = {
    **{source.raw_table: source.raw_schema for source in SOURCES.values()},
    "warehouse_master": _build_schema(
        warehouse_id=TEXT,
        warehouse_name=TEXT,
        city=TEXT,
        region=TEXT,
        country=TEXT,
        is_active=BooleanType(),
    ),
    "order_api_pages": _build_schema(
        page_id=LONG, fetched_at=TIME, http_status=INT, body=TEXT
    ),
    "drop_file_lines": _build_schema(file_path=TEXT, line_no=LONG, line_text=TEXT),
    "copy_attempts": _build_schema(
        attempt_id=LONG,
        run_id=TEXT,
        scheduled_at=TIME,
        source_system=TEXT,
        status=TEXT,
        started_at=TIME,
        finished_at=TIME,
        error_message=TEXT,
    ),
    "feed_schemas": _build_schema(
        source_system=TEXT,
        observed_at=TIME,
        column_name=TEXT,
        data_type=TEXT,
        column_no=INT,
    ),
    "transfer_routes": _build_schema(
        from_warehouse_id=TEXT,
        to_warehouse_id=TEXT,
        distance_km=INT,
        cost_per_unit=PRICE,
    ),
}


def read_raw_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read `folder/table_name.parquet` with its declared schema."""
    return spark.read.schema(RAW_TABLES[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def read_landed(
    spark: SparkSession, source: Source, folder: str, file_format: str | None = None
) -> DataFrame:
    """Read a directory of well-formed files as is. `file_format` defaults to the source's format.

    Parquet schemas are merged across files. Every CSV header must match the declared schema, and
    any malformed line fails the read; use `sources.drop_files` for files that may not conform.
    """
    file_format = file_format or source.file_format
    if file_format != "csv":
        return spark.read.format(file_format).option("mergeSchema", True).load(folder)
    strict_reader = spark.read.options(
        header=True, enforceSchema=False, mode="FAILFAST", escape='"'
    )
    return strict_reader.csv(folder, source.schema, multiLine=source.multi_line)
