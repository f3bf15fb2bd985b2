"""Tests for SimHash fingerprints and clustering against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from haulhouse.llm import queries, simhash
from haulhouse.llm.kernels.bit_slices import BitSlices
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    generate_random_text,
    compute_component_ids,
    run_duckdb_query,
    collect_sorted_tuples,
)


def compute_reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[pos : pos + 3])
        for pos in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_brute_force(rows, radius=3):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
    return list(zip(ids, fingerprints, compute_component_ids(ids, edges)))


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 30, 63])
def test_bit_slices_find_exactly_the_pairs_within_hamming_radius(radius):
    rng, values = random.Random(radius), [0]
    while len(values) < 150:
        values.append(
            rng.choice(
                [
                    rng.getrandbits(64),
                    *[rng.choice(values) ^ 1 << rng.randrange(64)] * 4,
                ]
            )
        )
    indices = np.arange(len(values))
    actual = BitSlices(np.array(values, np.uint64).view(np.int64)).within(
        indices, indices + 1, radius
    )
    expected = [
        (a, b)
        for a, b in combinations(indices, 2)
        if (values[a] ^ values[b]).bit_count() <= radius
    ]
    assert sorted(zip(*actual)) == expected


@pytest.mark.parametrize(
    ("n_fingerprints", "n_tables"), [(10**6, 4), (10**9, 10), (10**11, 20)]
)
def test_any_three_bit_flips_leave_a_table_key_unchanged(n_fingerprints, n_tables):
    masks = simhash.table_masks(n_fingerprints, 3, simhash.CELL_ROWS)
    assert len(masks) == n_tables
    for a, b, c in combinations(range(64), 3):
        assert any(not mask & (1 << a | 1 << b | 1 << c) for mask in masks)


def test_transitive_matches_and_dense_cluster_with_small_tiles(spark):
    words = generate_random_text(1, 900).split()
    overlapping_texts = [" ".join(words[pos : pos + 400]) for pos in range(0, 400, 4)]
    near_duplicates = [f"{generate_random_text(2, 150)} {n}" for n in range(120)]
    rows = list(
        enumerate(
            [
                *overlapping_texts,
                *near_duplicates,
                *EDGE_CASE_TEXTS,
                "one two three four",
                "ONE two\vthree  four",
                generate_random_text(3, 70_000),
            ]
        )
    )
    actual = simhash.find_near_duplicates(
        create_documents_df(spark, rows), cell_rows=8
    ).collect()
    assert sorted(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == cluster_brute_force(rows)


def test_keeps_one_row_per_cluster_with_null_ids_and_duplicate_rows(spark):
    a = generate_random_text(1, 50)
    b = generate_random_text(2, 50)
    c = generate_random_text(3, 50)
    docs_df = create_documents_df(
        spark,
        [
            (None, a),
            (5, a),
            (4, a),
            (4, a),
            (None, b),
            (None, b),
            (4, c),
            (7, None),
            (8, ""),
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == sort_rows(
        [(4, a), (None, b), (4, c), (7, None)]
    )


def test_empty_input(spark):
    assert simhash.find_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_on_realistic_documents(spark, small_dir):
    expected = cluster_brute_force(
        run_duckdb_query("SELECT doc_id, text FROM documents", small_dir)
    )
    expected_hex = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    ]
    assert collect_sorted_tuples(
        queries.simhash_near_dedup(spark, small_dir)
    ) == sort_rows(expected_hex)
