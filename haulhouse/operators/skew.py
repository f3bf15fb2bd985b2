"""Detection of hot keys with too many rows for one task. Affects performance only, never results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, xxhash64

HOT_KEY_MIN_ROWS = 20_000

# Keys outside the top 2,000 each hold less than 1/2,000 of the rows and get no skew handling.
_MAX_HOT_KEYS = 2_000


def hot_keys(
    rows: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_MIN_ROWS
) -> Column | None:
    """Return a condition matching rows with hot keys, or None if no key has at least `min_rows` rows.

    Reads only the key columns, and shuffles one hash and count per key per task.
    """
    key_hash = xxhash64(*keys)
    key_counts = (
        rows.groupBy(key_hash.alias("fingerprint"))
        .count()
        .filter(col("count") >= min_rows)
    )
    hot_hashes = [
        row.fingerprint for row in key_counts.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None
