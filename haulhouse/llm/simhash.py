"""Near-duplicate detection using SimHash (Charikar, 2002) with bit-sliced comparison.

Fingerprints within the Hamming radius differ in at most `radius` bands, so they share a key in at least
one of a few tables (Manku et al., 2007). Keys are hash-partitioned into cells, and each cell's fingerprints
are compared using bit slices. No matching pair is missed, and identical fingerprints are compared only once.
"""

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    explode,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from haulhouse.llm.documents import document_key, text_bytes
from haulhouse.llm.kernels.bit_slices import BITS, BitSlices
from haulhouse.llm.tiles import Tile, compare_in_tiles, with_component_ids
from haulhouse.operators.joins import lookup_join
from haulhouse.operators.lineage import materialise, materialise_and_measure
from haulhouse.operators.skew import hot_keys

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
CELL_ROWS = 1_024

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16
_MAX_TABLES = 256


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_DISTANCE,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `radius`.

    Text is split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in the
    XXH64 hash of more than half the shingles, counting repeats; ties give 0. A text with too few words forms
    a single shingle. Null or blank text has fingerprint 0 and is matched normally.

    Returns one row per input row, including duplicates: `doc_id`, `doc` (document key), `fingerprint` (as a
    signed long) and `component_id`, the smallest ID in the component. Documents with null IDs are matched
    normally but never supply a component ID. Other columns are ignored. Empty input gives empty output.
    """
    if not 0 <= radius < BITS or shingle_words < 1:
        raise ValueError("radius must be from 0 to 63, and a shingle needs a word.")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprint_col = arrow_udf(compute_fingerprints, "bigint")(text_bytes())
    fingerprinted = materialise(
        docs.select(
            "doc_id", document_key().alias("doc"), fingerprint_col.alias("node")
        )
    )
    distinct_fingerprints = fingerprinted.groupBy("node").agg(
        F.min("doc_id").alias("first_id")
    )
    nodes, n_nodes = materialise_and_measure(distinct_fingerprints, count("*"))
    components = with_component_ids(
        nodes, _build_edges(nodes, n_nodes, radius, cell_rows)
    )
    labelled = lookup_join(
        fingerprinted, components, "node", hot=hot_keys(fingerprinted, ["node"])
    )
    return labelled.select(
        "doc_id", "doc", col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the document with the smallest ID in each `find_near_duplicates` component, with all its columns.

    Rows with the same ID and text are deduplicated. Distinct texts that share the smallest ID are all
    kept, as are those in a component whose IDs are all null.
    """
    canonical = find_near_duplicates(docs, shingle_words, radius).filter(
        col("doc_id").eqNullSafe(col("component_id"))
    )
    canonical_keys = materialise(canonical.select("doc").distinct())
    # Match the key types exactly so that the window and the join share a single shuffle of the texts.
    keyed = docs.select(
        document_key().cast(canonical_keys.schema["doc"].dataType).alias("doc"),
        struct("*").alias("row"),
    )
    # Spark applies this limit within each task before the shuffle, so heavily duplicated rows do not cause skew.
    deduplicated = keyed.withColumn(
        "copy", row_number().over(Window.partitionBy("doc").orderBy("doc"))
    ).filter("copy = 1")
    return deduplicated.join(canonical_keys, "doc").select("row.*")


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def table_masks(n_fingerprints: int, radius: int, cell_rows: int) -> list[int]:
    """Return bit masks (signed longs) such that any two fingerprints within `radius` match under at least one.

    Larger inputs use more tables with longer keys, so that the expected number of rows per key fits in a cell.
    """
    bands_per_key = 1
    while (
        n_fingerprints
        > cell_rows * 2 ** (BITS * bands_per_key / (bands_per_key + radius))
        and math.comb(bands_per_key + 1 + radius, radius) <= _MAX_TABLES
    ):
        bands_per_key += 1
    bands = [
        sum(1 << bit for bit in range(band, BITS, bands_per_key + radius))
        for band in range(bands_per_key + radius)
    ]
    return [
        (sum(key_bands) + 2**63) % 2**64 - 2**63
        for key_bands in combinations(bands, bands_per_key)
    ]


def _build_edges(
    nodes: DataFrame, n_nodes: int, radius: int, cell_rows: int
) -> DataFrame:
    cells_per_table = max(1, math.ceil(n_nodes / cell_rows))
    cells = [
        pmod(xxhash64(col("node").bitwiseAND(mask)), lit(cells_per_table))
        + table * cells_per_table
        for table, mask in enumerate(table_masks(n_nodes, radius, cell_rows))
    ]
    node_cells = nodes.select("node", explode(array(*cells)).alias("cell"))
    return compare_in_tiles(
        node_cells,
        partial(_link_tile, radius),
        "node bigint, other bigint",
        2 * cell_rows,
    )


def _link_tile(radius: int, tile: Tile) -> pa.Table:
    slices = BitSlices(tile.nodes)
    for probes, candidate_starts in tile.strips():
        tile.link(*slices.within(probes, candidate_starts, radius))
    return tile.forest().filter(pc.field("node") != pc.field("other"))
