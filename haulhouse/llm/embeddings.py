"""Detect near-duplicate vectors using rotated binary codes with confidence bounds.

1. Each vector is materialised once with its code, correction factor and a bucket in each of a few
   random-hyperplane LSH tables. No training is involved, so the stated recall holds for any data.
2. Exact duplicates collapse into one node. Only codes are shuffled into the buckets, where the confidence
   bounds select the candidate vectors.
3. Only candidates are joined to their full vectors. For pairs that the bounds cannot rule out, exact cosine
   similarity is computed in the first table in which they collide.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from haulhouse.llm.kernels.buffers import texts_from_buffers, flatten_texts
from haulhouse.llm.kernels.rotated_codes import (
    QuantisedVectors,
    InnerProductEstimator,
    encode,
    random_rotation,
)
from haulhouse.llm.tiles import Tile, compare_in_tiles, with_component_ids
from haulhouse.operators.joins import lookup_join
from haulhouse.operators.lineage import materialise
from haulhouse.operators.skew import hot_keys

MIN_COSINE = 0.95
RECALL = 0.999
CELL_ROWS = 1_024

# Number of standard errors between the estimate and its upper confidence bound.
_DEVIATIONS = 4.5
_SEED = 42
_COMPONENTS_PER_BATCH = 1 << 20

_CODE_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "dimensions": pa.int32(),
        "buckets": pa.list_(pa.int32()),
        "signs": pa.binary(),
        "factor": pa.float32(),
        "levels": pa.binary(),
        "step": pa.float32(),
    }
)


@dataclass(frozen=True)
class HyperplaneTables:
    """A set of `count` LSH tables, each hashing a vector to a bucket using `bits` random hyperplanes."""

    bits: int
    count: int

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, recall: float, cell_rows: int
    ) -> "HyperplaneTables":
        """Size the tables to average at most `cell_rows` per bucket and achieve `recall` for pairs at the threshold."""
        bits = min(31, math.ceil(math.log2(max(1, n_vectors / cell_rows))))
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            bits,
            (
                1
                if collision_prob >= recall
                else math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
            ),
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        normals = np.random.default_rng([_SEED, 2]).standard_normal(
            (unit_vectors.shape[1], self.count * self.bits)
        )
        return (unit_vectors @ normals > 0).reshape(
            len(unit_vectors), self.count, self.bits
        ) @ (1 << np.arange(self.bits))


def near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = MIN_COSINE,
    recall: float = RECALL,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Link rows of `vectors_df` (`vec_id`, `embedding`) whose cosine similarity is at least `threshold`.

    Similarity is computed in double precision, and no pair below the threshold is linked. A pair exactly at the
    threshold is found with probability about `recall`, which rises with similarity. Returns one row per input row:

    n_links: the number of other rows directly linked to this one.
    component_id: the smallest id in the row's connected component, including its own.
    kept: whether the row's id equals `component_id`.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked; nor are vectors
    of different dimensions. Duplicate rows link to each other. A row with a null id is linked like any other,
    but never supplies the component id and is kept only if all ids in its component are null. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1).")
    lsh_tables = HyperplaneTables.sized_for(
        vectors_df.count(), threshold, recall, cell_rows
    )
    encoded_df = materialise(_with_codes(vectors_df, lsh_tables))
    vectors_by_digest = encoded_df.where("code IS NOT NULL").groupBy("code.digest")
    nodes_df = materialise(
        vectors_by_digest.agg(
            F.min("row").alias("node"),
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            any_value(col("code").dropFields("digest")).alias("code"),
        )
    )
    edges_df = materialise(
        _build_edges(
            nodes_df,
            encoded_df.selectExpr("row AS node", "embedding"),
            threshold,
            cell_rows,
        )
    )
    degrees_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    components_df = lookup_join(
        with_component_ids(nodes_df.drop("code"), edges_df), degrees_df, "node"
    )
    component_id = coalesce("component_id", "vec_id")
    digests_df = encoded_df.select("vec_id", "code.digest")
    return lookup_join(
        digests_df, components_df, "digest", hot=hot_keys(digests_df, ["digest"])
    ).select(
        "vec_id",
        (coalesce(col("copies") - 1, lit(0)) + coalesce("links", lit(0))).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def _with_codes(vectors_df: DataFrame, lsh_tables: HyperplaneTables) -> DataFrame:
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rotation_cache = {}
        for embeddings in batches:
            yield _encode_batch(embeddings, lsh_tables, rotation_cache)

    is_float = dict(vectors_df.dtypes).get("embedding") == "array<float>"
    embedding = col("embedding").cast("array<float>" if is_float else "array<double>")
    code = arrow_udf(encode_batches, from_arrow_type(_CODE_TYPE))(embedding)
    return vectors_df.select(
        "vec_id",
        embedding.alias("embedding"),
        code.alias("code"),
        monotonically_increasing_id().alias("row"),
    )


def _build_edges(
    nodes_df: DataFrame, vectors_df: DataFrame, threshold: float, cell_rows: int
) -> DataFrame:
    """Return edges (`node`, `other`) spanning the connected components, with each node's `links` count per tile."""
    node_cells_df = _assign_cells(
        nodes_df.select("node", "code"), sequence(lit(0), size("code.buckets") - 1)
    )
    screened_df = compare_in_tiles(
        node_cells_df,
        partial(_screen_tile, threshold),
        "node bigint, table int",
        2 * cell_rows,
    )
    candidates_df = screened_df.groupBy("node").agg(
        collect_set("table").alias("tables")
    )
    candidate_vectors_df = materialise(
        candidates_df.join(nodes_df.select("node", "copies", "code"), "node").join(
            vectors_df, "node"
        )
    )
    candidate_cells_df = _assign_cells(candidate_vectors_df, col("tables")).drop(
        "tables"
    )
    # Exact cosine similarity costs tens of times more than an estimate, so use smaller tiles.
    schema = "node bigint, other bigint, links bigint"
    block_rows = math.ceil(cell_rows / 4)
    return compare_in_tiles(
        candidate_cells_df, partial(_link_tile, threshold), schema, block_rows
    )


def _assign_cells(df: DataFrame, table_ids: Column) -> DataFrame:
    """Explode rows by `table_ids`, adding the `cell` for each table and keeping only the buckets of earlier tables."""
    buckets = col("code.buckets")
    table_id = col("table")
    cell = struct("code.dimensions", "table", buckets[table_id].alias("bucket"))
    truncated_code = col("code").withField("buckets", F.slice(buckets, 1, table_id))
    return df.withColumn("table", explode(table_ids)).withColumns(
        {"cell": cell, "code": truncated_code}
    )


def _encode_batch(
    embeddings: pa.Array,
    lsh_tables: HyperplaneTables,
    rotation_cache: dict[int, np.ndarray],
) -> pa.Array:
    """Encode a batch of vectors, returning null for invalid ones."""
    lengths = pc.list_value_length(embeddings).fill_null(0).to_numpy()
    code_arrays = [pa.nulls(1, _CODE_TYPE)]
    code_indices = np.zeros(len(embeddings), np.int64)
    for dimensions in map(int, np.unique(lengths[lengths > 0])):
        row_indices = np.flatnonzero(lengths == dimensions)
        matrix = _to_matrix(embeddings.take(row_indices))
        is_valid = np.isfinite(matrix).all(axis=1) & matrix.any(axis=1)
        row_indices, matrix = row_indices[is_valid], _rescale_rows(matrix[is_valid])
        if dimensions not in rotation_cache:
            rotation_cache[dimensions] = random_rotation(dimensions, _SEED)
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        codes = encode(unit_vectors @ rotation_cache[dimensions], _SEED)
        columns = (
            pa.array(
                [xxhash.xxh3_128_digest(vector.tobytes()) for vector in matrix],
                pa.binary(),
            ),
            pa.array(np.full(len(row_indices), dimensions, np.int32)),
            pa.array(lsh_tables.buckets(unit_vectors).tolist(), pa.list_(pa.int32())),
            _to_binary_array(codes.signs),
            pa.array(codes.factor),
            _to_binary_array(codes.levels),
            pa.array(codes.step),
        )
        code_indices[row_indices] = sum(map(len, code_arrays)) + np.arange(
            len(row_indices)
        )
        code_arrays.append(pa.StructArray.from_arrays(columns, fields=list(_CODE_TYPE)))
    return pa.concat_arrays(code_arrays).take(code_indices)


def _candidate_pairs(
    threshold: float, tile: Tile
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs in a tile that their codes cannot rule out and that did not collide in an earlier table."""
    codes = tile.rows["code"].combine_chunks()
    signs, levels = (
        flatten_texts(codes.field(name))[0].reshape(len(codes), -1)
        for name in ("signs", "levels")
    )
    estimator = InnerProductEstimator(
        QuantisedVectors(
            signs,
            codes.field("factor").to_numpy(),
            levels,
            codes.field("step").to_numpy(),
        )
    )
    buckets = codes.field("buckets").flatten().to_numpy().reshape(len(codes), -1)
    for probes, target_starts in tile.strips():
        targets = slice(target_starts[0], len(codes))
        is_candidate = estimator.may_reach(probes, targets, threshold, _DEVIATIONS)
        probe_offsets, target_offsets = np.nonzero(
            is_candidate & (np.arange(len(codes))[targets] >= target_starts[:, None])
        )
        left = probes[probe_offsets]
        right = target_offsets + targets.start
        for earlier_buckets in buckets.T:
            is_new_pair = earlier_buckets[left] != earlier_buckets[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
        yield left, right


def _screen_tile(threshold: float, tile: Tile) -> pa.Table:
    is_candidate = np.zeros(len(tile.nodes), bool)
    for left, right in _candidate_pairs(threshold, tile):
        is_candidate[left] = is_candidate[right] = True
    return tile.rows.select(["node", "table"]).filter(is_candidate)


def _link_tile(threshold: float, tile: Tile) -> pa.Table:
    matrix = _rescale_rows(_to_matrix(tile.rows["embedding"].combine_chunks()))
    copy_counts = tile.rows["copies"].to_numpy()
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    link_counts = np.zeros(len(matrix), np.int64)
    for pairs in _candidate_pairs(threshold, tile):
        n_batches = len(pairs[0]) * matrix.shape[1] // _COMPONENTS_PER_BATCH + 1
        for left, right in np.array_split(np.stack(pairs), n_batches, axis=1):
            similarities = np.einsum("ij,ij->i", matrix[left], matrix[right]) / np.sqrt(
                squared_norms[left] * squared_norms[right]
            )
            left = left[similarities >= threshold]
            right = right[similarities >= threshold]
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            tile.link(left, right)
    return (
        tile.forest()
        .append_column("links", pa.array(link_counts))
        .filter(link_counts > 0)
    )


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to the rows of a float64 matrix, with NaN for null elements."""
    return (
        embeddings.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow or underflow when squaring. Preserves cosine similarity."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    return texts_from_buffers(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).cast(pa.binary())
