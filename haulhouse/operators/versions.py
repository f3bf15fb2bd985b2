"""Type 2 slowly changing dimensions (SCD2).

Each key's existing versions and incoming rows are unioned and deduplicated to at most one record
per day. A record opens a new version if its tracked values differ from the previous record's.
Initial loads, incremental merges, reruns and full rebuilds therefore share the same logic, and a
key's window never holds more than one row per day.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from haulhouse.operators.joins import (
    broadcast_if_small,
    force_separate_shuffle,
    union_all,
)
from haulhouse.operators.latest import latest_per_key
from haulhouse.operators.lineage import materialise_and_measure
from haulhouse.operators.upserts import split_affected

# Priority of records with the same key and date, from lowest to highest.
_CLOSURE, _STORED, _OBSERVED = range(3)


@dataclass(frozen=True)
class Scd2Definition:
    """The definition of an SCD2 dimension.

    attributes: the columns stored in each version.
    tracked: the attributes whose change opens a new version, using null-safe comparison.
    precedence: the columns used to deduplicate incoming rows per key and day; the highest row is kept.
    overwrite_untracked: use each version's latest untracked values instead of its initial ones.
    """

    key: str
    surrogate_key: str
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]
    precedence: tuple[str, ...]
    overwrite_untracked: bool = False

    @property
    def columns(self) -> list[str]:
        return [
            self.surrogate_key,
            self.key,
            *self.attributes,
            "start_date",
            "end_date",
            "is_current",
        ]


def merge_versions(
    dimension: Scd2Definition,
    incoming: DataFrame,
    existing: DataFrame | None = None,
    close_missing_on: date | None = None,
) -> DataFrame:
    """Merge `incoming`, whose `start_date` is each row's load date, and return the full dimension.

    A second change on the same day replaces that day's version. If `close_missing_on` is set, keys
    with no incoming row on that date are closed without a new version.
    """
    inputs = [incoming.withColumn("_kind", lit(_OBSERVED))]
    if existing is None:
        inputs[0] = inputs[0].withColumn(
            dimension.surrogate_key, lit(None).cast("bigint")
        )
    else:
        close_date = coalesce("end_date", lit(close_missing_on)).alias("start_date")
        tombstones = existing.select(
            dimension.key, close_date, lit(_CLOSURE).alias("_kind")
        )
        inputs += [
            existing.withColumn("_kind", lit(_STORED)),
            tombstones.filter("start_date IS NOT NULL"),
        ]
    daily_records = latest_per_key(
        union_all(inputs),
        [dimension.key, "start_date"],
        ["_kind", *dimension.precedence],
    )

    history_window = Window.partitionBy(dimension.key).orderBy("start_date")
    tracked_values = when(col("_kind") != _CLOSURE, struct(*dimension.tracked))
    flagged_records = daily_records.withColumn(
        "_changed", ~tracked_values.eqNullSafe(lag(tracked_values).over(history_window))
    )
    if dimension.overwrite_untracked:
        flagged_records = _with_latest_untracked(dimension, flagged_records)
    versions = (
        flagged_records.filter("_changed")
        .withColumn("end_date", lead("start_date").over(history_window))
        .filter(col("_kind") != _CLOSURE)
        .withColumn("is_current", isnull("end_date"))
    )
    keyed_versions = with_surrogate_key(
        versions, dimension.surrogate_key, [dimension.key, "start_date"]
    )
    return keyed_versions.select(dimension.columns)


def merge_affected_versions(
    dimension: Scd2Definition, incoming: DataFrame, existing: DataFrame
) -> DataFrame:
    """Run `merge_versions` on a small set of incoming keys without shuffling unaffected versions.

    Only the merged surrogate keys are checked against unaffected ones. A rare collision triggers a full merge.
    """
    affected, unaffected = split_affected(existing, incoming, [dimension.key])
    merged, row_count = materialise_and_measure(
        merge_versions(dimension, incoming, affected), count("*")
    )
    merged_keys = broadcast_if_small(merged.select(dimension.surrogate_key), row_count)
    if unaffected.join(merged_keys, dimension.surrogate_key, "left_semi").isEmpty():
        return merged.unionByName(unaffected)
    return merge_versions(dimension, incoming, existing)


def with_surrogate_key(
    df: DataFrame, key_col: str, natural_keys: list[str]
) -> DataFrame:
    """Populate `key_col` with a hash of the `natural_keys` columns, preserving existing surrogate keys.

    Hashing needs no counter and is deterministic across reruns. Collisions are possible among billions
    of rows; the row that already has the key keeps it and the other is rehashed.
    """
    existing_key = col(key_col) if key_col in df.columns else lit(None).cast("bigint")
    candidates = df.withColumn(
        "_proposed", coalesce(existing_key, xxhash64(*natural_keys))
    )
    collision_rank = row_number().over(
        Window.partitionBy("_proposed").orderBy(existing_key.isNull(), *natural_keys)
    )
    surrogate_key = when(col("_claim") == 1, col("_proposed")).otherwise(
        xxhash64("_claim", *natural_keys)
    )
    return (
        candidates.withColumn("_claim", collision_rank)
        .withColumn(key_col, surrogate_key)
        .drop("_proposed", "_claim")
    )


def changed_after(versions: DataFrame, cutoff: date) -> bool:
    """Return whether any version was opened or closed after `cutoff`."""
    return not versions.filter(
        (col("start_date") > cutoff) | (col("end_date") > cutoff)
    ).isEmpty()


def current_versions(versions: DataFrame, *columns: str) -> DataFrame:
    """Return the current version of each key, optionally selecting only `columns`."""
    return versions.filter("is_current").select(*(columns or versions.columns))


def join_version_as_of(
    df: DataFrame, versions: DataFrame, key: str, date_col: str, output_col: str
) -> DataFrame:
    """Add an `output_col` struct with the key's version effective on `date_col`, or null if there is none."""
    version_structs = versions.select(struct(*versions.columns).alias(output_col))
    version = col(output_col)
    is_effective = (version["start_date"] <= df[date_col]) & coalesce(
        df[date_col] < version["end_date"], lit(True)
    )
    return df.join(
        version_structs,
        (df[key] == force_separate_shuffle(version[key])) & is_effective,
        "left",
    )


def _with_latest_untracked(
    dimension: Scd2Definition, flagged_records: DataFrame
) -> DataFrame:
    history_window = Window.partitionBy(dimension.key).orderBy("start_date")
    latest_first_window = Window.partitionBy(dimension.key, "_version").orderBy(
        desc("start_date")
    )
    untracked_cols = [
        name for name in dimension.attributes if name not in dimension.tracked
    ]
    versioned_records = flagged_records.withColumn(
        "_version", count_if("_changed").over(history_window)
    )
    return versioned_records.withColumns(
        {name: first(name).over(latest_first_window) for name in untracked_cols}
    )
