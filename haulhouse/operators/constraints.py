"""Table definitions and validation: column types, not-null and length constraints, defaults and primary keys."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    map_from_entries,
    struct,
    when,
)

from haulhouse.operators.joins import lookup_join


@dataclass(frozen=True)
class Field:
    """A column definition. `max_length` is measured in code points; `default` replaces nulls."""

    name: str
    data_type: str
    required: bool = False
    max_length: int | None = None
    default: bool | int | None = None

    def offered(self) -> Column:
        """Return the input value with the default applied."""
        return (
            col(self.name)
            if self.default is None
            else coalesce(self.name, lit(self.default))
        )

    def stored(self) -> Column:
        """Cast the value to its declared type, returning null if the cast fails."""
        return self.offered().try_cast(self.data_type)

    def rules(self) -> dict[str, Column]:
        """Map each constraint name to a condition that is true for violating rows."""
        rules = {}
        if self.required:
            rules["not_null"] = isnull(self.offered())
        if self.max_length is not None:
            rules["max_length"] = length(self.name) > self.max_length
        return rules

    def unfit(self) -> Column:
        return isnotnull(self.name) & isnull(self.stored())

    def violated(self) -> Column:
        """Return a condition that is true if the value violates a constraint or cannot be cast."""
        is_invalid = self.unfit()
        for condition in self.rules().values():
            is_invalid = is_invalid | condition
        return is_invalid


@dataclass(frozen=True)
class TableDefinition:
    """A table's ordered column definitions and optional primary key."""

    fields: tuple[Field, ...]
    primary_key: tuple[str, ...] = ()


def conform(df: DataFrame, definition: TableDefinition) -> DataFrame:
    """Cast `df` to the declared schema and add `violations`, which is an empty string for valid rows.

    `violations` lists the invalid columns, followed by `primary_key` if the key is duplicated.
    Rows are never dropped and strings are never truncated. Values that fail to cast become null,
    and the originals are preserved as strings in the `unfit_values` map.
    """
    violations = [when(field.violated(), field.name) for field in definition.fields]
    if definition.primary_key:
        df = lookup_join(
            df, find_duplicate_keys(df, definition.primary_key), definition.primary_key
        )
        violations.append(when(isnotnull("key_rows"), "primary_key"))
    cast_failures = [
        when(
            field.unfit(),
            struct(lit(field.name), col(field.name).cast("string").alias("offered")),
        )
        for field in definition.fields
    ]
    return df.select(
        *(field.stored().alias(field.name) for field in definition.fields),
        concat_ws(",", *violations).alias("violations"),
        map_from_entries(array_compact(array(*cast_failures))).alias("unfit_values"),
    )


def find_duplicate_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return the keys that occur more than once, with their row count as `key_rows`."""
    return df.groupBy(*keys).agg(count("*").alias("key_rows")).filter("key_rows > 1")


def count_violations(
    df: DataFrame,
    definition: TableDefinition,
    columns_by_rule: Mapping[str, Collection[str]] | None = None,
) -> DataFrame:
    """Count violating rows per constraint in a single pass, optionally restricted to `columns_by_rule`."""
    counts = [
        struct(
            lit(field.name).alias("column_name"),
            lit(rule_name).alias("rule_name"),
            count("*").alias("checked_rows"),
            count_if(condition).alias("violating_rows"),
        )
        for field in definition.fields
        for rule_name, condition in field.rules().items()
        if columns_by_rule is None or field.name in columns_by_rule.get(rule_name, ())
    ]
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))
