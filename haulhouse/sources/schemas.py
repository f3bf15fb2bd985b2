"""Detect schema drift between a batch and its target table."""

import hashlib
import re
from typing import NamedTuple

from pyspark.sql.types import StructType

ADDED = "ADDED"
REMOVED = "REMOVED"
TYPE_CHANGED = "TYPE_CHANGED"

# Columns added to the source data by the landing, Bronze and Silver layers.
_DERIVED_COLUMNS = frozenset(
    """unknown_fields page_id record_no file_path source_system run_id batch_id load_date
    order_status_std order_placed_text expected_delivery_text sla_breach_flag hours_since_order at_risk_logged_at
    first_listed_at missing_fields quarantine_reason quarantine_ts carrier_name carrier_type region event_type_std
    pickup_ts delivery_ts origin destination transit_days sla_breached""".split()
)


class SchemaChange(NamedTuple):
    column_name: str
    change_type: str
    old_type: str | None
    new_type: str | None


class SchemaMismatchError(ValueError):
    """Raised when a batch's schema is incompatible with the target table. Not retryable."""


def to_column_name(field_name: str) -> str:
    """Return a safe column name for an undeclared source field.

    Lowercase identifiers that are not reserved are returned unchanged. Other names could be misparsed or
    ambiguous in Spark, so they are sanitised and given a hash suffix to avoid collisions.
    """
    if (
        re.fullmatch(r"[a-z][a-z0-9_]*", field_name)
        and field_name not in _DERIVED_COLUMNS
    ):
        return field_name
    sanitised_name = re.sub(r"[^a-z0-9]+", "_", field_name.lower()).strip("_")
    return (
        f"source_{sanitised_name}_{hashlib.sha256(field_name.encode()).hexdigest()[:8]}"
    )


def compare_schemas(old: StructType, new: StructType) -> list[SchemaChange]:
    """Return column additions, removals and type changes, ignoring order and nullability."""
    old_types, new_types = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (old, new)
    )
    changes = []
    for name in old_types | new_types:
        if old_types.get(name) != new_types.get(name):
            change_type = (
                ADDED
                if name not in old_types
                else REMOVED if name not in new_types else TYPE_CHANGED
            )
            changes.append(
                SchemaChange(
                    name, change_type, old_types.get(name), new_types.get(name)
                )
            )
    return changes


def check_schema(
    table: str, old: StructType, new: StructType, allow_new_columns: bool
) -> list[SchemaChange]:
    """Return a batch's added columns, or raise `SchemaMismatchError` if its schema is incompatible."""
    changes = compare_schemas(old, new)
    incompatible_changes = [
        change
        for change in changes
        if not (allow_new_columns and change.change_type == ADDED)
    ]
    if incompatible_changes:
        reasons = ", ".join(
            f"{change.column_name} {change.change_type}"
            for change in incompatible_changes
        )
        raise SchemaMismatchError(f"The batch does not fit {table}: {reasons}")
    return changes
