"""A logistics lakehouse on Spark: orders, shipments and stock from raw feeds to a star schema."""

__version__ = "0.1.0"
