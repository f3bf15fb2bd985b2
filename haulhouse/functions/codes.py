"""Mappings that standardise raw order status and scan type codes."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, from_json, lit, try_element_at, upper

CodeMapping = Mapping[str, Sequence[str]]

UNKNOWN = "UNKNOWN"

# Maps each standard order status to its aliases in the order system.
ORDER_STATUSES: CodeMapping = {
    "PENDING": ("PENDING", "PND", "P"),
    "SHIPPED": ("SHIPPED", "SHP", "S", "DISPATCHED"),
    "IN_TRANSIT": ("IN_TRANSIT", "INTRANSIT", "IT", "IN TRANSIT"),
    "DELIVERED": ("DELIVERED", "DEL", "D"),
    "CANCELLED": ("CANCELLED", "CANCELED", "CAN"),
}

# Statuses of orders that are still awaiting delivery.
OPEN_STATUSES = ("PENDING", "SHIPPED", "IN_TRANSIT")

# Maps each standard scan type to the raw codes sent by carriers.
SCAN_TYPES: CodeMapping = {
    "PICKED_UP": ("PICKED_UP", "PICKUP"),
    "IN_TRANSIT": ("IN_TRANSIT", "INTRANSIT"),
    "OUT_FOR_DELIVERY": ("OUT_FOR_DEL",),
    "DELIVERED": ("DELIVERED", "DEL"),
    "FAILED_DELIVERY": ("FAILED_DEL",),
}


def string_map_literal(entries: Mapping[str, str]) -> Column:
    """Build a `map<string, string>` literal."""
    return from_json(lit(json.dumps(entries)), "map<string, string>")


def lookup_code(raw_code: Column | str, mapping: CodeMapping) -> Column:
    """Look up the standard code, or null if unmapped. Matching is case-insensitive but does not trim whitespace."""
    code_by_alias = {
        alias: code for code, aliases in mapping.items() for alias in aliases
    }
    return try_element_at(string_map_literal(code_by_alias), upper(raw_code))


def standardise_code(raw_code: Column | str, mapping: CodeMapping) -> Column:
    """Map a raw code to its standard code, defaulting to UNKNOWN."""
    return coalesce(lookup_code(raw_code, mapping), lit(UNKNOWN))
