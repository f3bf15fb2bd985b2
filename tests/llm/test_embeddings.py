"""Tests for rotation-based quantization and vector deduplication against exact pairwise cosine similarity."""

import math

import numpy as np
import pytest

from haulhouse.llm import embeddings, queries
from haulhouse.llm.kernels.rotated_codes import (
    InnerProductEstimator,
    encode,
    random_rotation,
)
from tests.llm.corpus import (
    sort_rows,
    compute_component_ids,
    collect_sorted_tuples,
    add_conflicting_columns,
)


def create_embeddings_df(spark, rows, element_type="float"):
    return add_conflicting_columns(
        spark.createDataFrame(rows, f"vec_id bigint, embedding array<{element_type}>")
    )


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def generate_similar_vectors(rng, matrix, cosine):
    noise = rng.standard_normal(matrix.shape)
    orthogonal = units(noise - matrix * (noise * matrix).sum(axis=1, keepdims=True))
    return cosine * matrix + math.sqrt(1 - cosine**2) * orthogonal


def test_estimates_are_unbiased():
    rng = np.random.default_rng(1)
    base_vector = units(rng.standard_normal((1, 40)))
    pair = np.vstack([base_vector, generate_similar_vectors(rng, base_vector, 0.6)])
    estimators = [
        InnerProductEstimator(encode(pair @ random_rotation(40, seed), seed))
        for seed in range(600)
    ]
    assert np.mean(
        [estimator.estimates(np.array([0]), slice(1, 2)) for estimator in estimators]
    ) == pytest.approx(0.6, abs=0.01)


def test_bounds_keep_pairs_at_threshold_and_prune_dissimilar_pairs():
    rng = np.random.default_rng(2)
    left = units(rng.standard_normal((1_000, 64)))
    estimator = InnerProductEstimator(
        encode(
            np.vstack([left, generate_similar_vectors(rng, left, 0.95)])
            @ random_rotation(64, 0),
            0,
        )
    )
    candidate_mask = estimator.may_reach(
        np.arange(1_000), slice(1_000, 2_000), 0.95, 4.5
    )
    assert candidate_mask.diagonal().all() and candidate_mask.sum() < 1_010


def test_recall_at_threshold_with_dense_cluster_and_duplicates(spark):
    rng = np.random.default_rng(3)
    base_vectors = units(rng.standard_normal((300, 48)))
    cluster = generate_similar_vectors(
        rng, np.repeat(base_vectors[:1], 300, axis=0), 0.98
    )
    above_threshold = generate_similar_vectors(rng, base_vectors[:200], 0.9501)
    below_threshold = generate_similar_vectors(rng, base_vectors[200:], 0.9499)
    matrix = np.vstack(
        [
            base_vectors,
            above_threshold,
            below_threshold,
            cluster,
            3 * cluster[:5],
            cluster[:20],
            cluster[:20],
        ]
    ).astype(np.float32)
    normalized = units(matrix.astype(np.float64))
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(len(matrix), dtype=bool)

    embeddings_df = create_embeddings_df(spark, list(enumerate(matrix.tolist())))
    actual = sorted(
        embeddings.near_duplicate_vectors(embeddings_df, cell_rows=40).collect()
    )
    n_links = np.array([row.n_links for row in actual])
    assert (
        n_links <= adjacency.sum(axis=1)
    ).all() and n_links.sum() >= 0.995 * adjacency.sum()
    assert (n_links[1:200] == 1).mean() >= 0.98
    component_ids = compute_component_ids(
        list(range(len(matrix))), np.argwhere(adjacency)
    )
    assert (
        np.mean(
            [
                row.component_id == component_id
                for row, component_id in zip(actual, component_ids)
            ]
        )
        >= 0.99
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    similar_rows = [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
        (21, [1e-300, 2.1e-300]),
    ]
    singleton_rows = [
        (22, [1.0, 2.0, 0.0]),
        (23, [-1.0, -2.0]),
        (24, [1.0] * 700),
        (None, [2.0, -1.0]),
    ]
    result_df = embeddings.near_duplicate_vectors(
        create_embeddings_df(
            spark,
            [*enumerate(invalid_vectors), *similar_rows, *singleton_rows],
            "double",
        )
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        [
            (vec_id, 0, vec_id, True)
            for vec_id in [*range(len(invalid_vectors)), 22, 23, 24, None]
        ]
        + [
            (20, 3, 20, True),
            (20, 3, 20, True),
            (None, 3, 20, False),
            (21, 3, 20, False),
        ]
    )


def test_empty_input(spark):
    assert (
        embeddings.near_duplicate_vectors(create_embeddings_df(spark, [])).collect()
        == []
    )


def test_query_matches_brute_force_on_realistic_vectors(spark, small_dir):
    input_rows = sorted(
        queries.table(spark, small_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    normalized = units(np.array([row.embedding for row in input_rows]))
    actual = sorted(queries.embedding_near_dedup(spark, small_dir).collect())
    assert [row.n_links for row in actual] == list(
        (normalized @ normalized.T >= 0.95).sum(axis=1) - 1
    )
