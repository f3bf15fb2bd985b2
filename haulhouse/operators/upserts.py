"""Incremental upsert support: reprocess only the rows of a large table affected by incoming data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, xxhash64

from haulhouse.operators.joins import broadcast_if_small
from haulhouse.operators.lineage import materialise_and_measure


def split_affected(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `existing` into (affected, unaffected) rows by the keys in `incoming`, ignoring null incoming keys.

    Joins only on hashes of the incoming keys. When there are few, they are broadcast and unaffected rows
    are not shuffled. On a hash collision, all rows of the colliding key are treated as affected.
    """
    key_hash = xxhash64(*keys)
    distinct_hashes = (
        incoming.dropna(subset=list(keys)).select(key_hash.alias("_touched")).distinct()
    )
    incoming_hashes = broadcast_if_small(
        *materialise_and_measure(distinct_hashes, count("*"))
    )
    join_condition = key_hash == col("_touched")
    return existing.join(incoming_hashes, join_condition, "left_semi"), existing.join(
        incoming_hashes, join_condition, "left_anti"
    )
