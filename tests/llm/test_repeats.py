"""Tests for suffix sorting and repeated substring removal against brute-force window counts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from haulhouse.llm import queries, repeats
from haulhouse.llm.kernels import suffixes
from haulhouse.llm.kernels.buffers import sizes_to_offsets, true_runs
from haulhouse.llm.kernels.segments import split_into_segments
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    generate_random_text,
    run_duckdb_query,
    collect_sorted_tuples,
)

LOW_CARDINALITY_BYTES = st.lists(st.sampled_from([0, 1, 255]), max_size=120).map(bytes)


def remove_repeats_brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - length + 1):
            if window_counts[text[pos : pos + length]] > 1:
                removed_mask[pos : pos + length] = True
        spans = [
            (int(start), int(end - start))
            for start, end in zip(*true_runs(removed_mask))
        ]
        yield doc_id, len(text), int(removed_mask.sum()), spans, np.frombuffer(
            text, np.uint8
        )[~removed_mask].tobytes()


def assert_matches_brute_force(spark, rows, length, **options):
    result_rows = repeats.remove_repeated_substrings(
        create_documents_df(spark, rows), length, **options
    ).collect()
    actual = [
        (
            r.doc_id,
            r.n_bytes,
            r.n_removed,
            list(map(tuple, r.removed_spans)),
            bytes(r.kept_bytes),
        )
        for r in result_rows
    ]
    assert sort_rows(actual) == sort_rows(remove_repeats_brute_force(rows, length))


@settings(deadline=None, database=None)
@given(LOW_CARDINALITY_BYTES, st.integers(1, 4), st.integers(1, 60))
def test_suffixes_are_sorted_up_to_depth(chunk, n_copies, depth):
    text = chunk * n_copies
    order = suffixes.suffix_array(np.frombuffer(text, np.uint8), depth)
    prefixes = [text[pos : pos + depth].ljust(depth, b"\0") for pos in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)


def test_refinement_reuses_pointers_of_refined_buckets():
    text = np.frombuffer(generate_random_text(1, 300).encode() * 2, np.uint8)
    buckets = suffixes.BucketPointers(text, 200)
    for suffix in (suffixes.Q, 0):
        buckets.refine(
            np.flatnonzero(buckets.pointer[buckets.order] == buckets.pointer[suffix])
        )
    assert buckets.shared[suffixes.Q] == 200 and buckets.shared[0] == 200 + suffixes.Q


@settings(deadline=None, database=None)
@given(
    st.lists(LOW_CARDINALITY_BYTES, max_size=5), st.integers(1, 12), st.integers(1, 12)
)
def test_each_window_is_in_one_segment_and_equal_windows_share_a_key(
    texts, length, n_candidates
):
    data = b"".join(texts)
    offsets = sizes_to_offsets([len(text) for text in texts])
    key_by_window, starts = {}, []
    for segments in split_into_segments(
        np.frombuffer(data, np.uint8),
        offsets,
        length,
        min(n_candidates, length),
        seed=0,
    ):
        for _, segment_start, size, key, may_self_repeat in zip(*segments):
            window_starts = range(segment_start, segment_start + size - length + 1)
            windows = {data[pos : pos + length] for pos in window_starts}
            assert all(
                key_by_window.setdefault(window, key) == key for window in windows
            )
            assert may_self_repeat or len(windows) == len(window_starts)
            starts += window_starts
    assert starts == [
        pos
        for start, end in zip(offsets, offsets[1:])
        for pos in range(start, end - length + 1)
    ]


def test_edge_case_rows_boundary_lengths_and_self_overlaps(spark):
    at_threshold = generate_random_text(1, 99).replace("é", "e")[:200]
    below_threshold = generate_random_text(2, 99).replace("é", "e")[:199]
    long_text = generate_random_text(3, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[
            (10, f"1{at_threshold}2"),
            (11, f"3{at_threshold}4"),
            (12, f"5{below_threshold}6"),
            (13, f"7{below_threshold}8"),
        ],
        *[
            (14, "a" * 200),
            (15, "b" * 201),
            (16, "cd" * 100_000),
            (17, f"{generate_random_text(4, 50)}|{generate_random_text(4, 50)}"),
        ],
        *[
            (18, long_text),
            (19, long_text[60_000:70_000]),
            (20, below_threshold[:100]),
            (21, below_threshold[100:] + "6"),
        ],
        *[
            (None, generate_random_text(5, 80)),
            (None, generate_random_text(6, 80)),
            (22, generate_random_text(7, 80)),
            (22, generate_random_text(7, 80)),
            (22, generate_random_text(8, 80)),
        ],
    ]
    assert_matches_brute_force(spark, rows, 200)


def test_hot_keys_are_split_without_missing_repeats(spark, monkeypatch):
    monkeypatch.setattr(repeats, "_HOT_SEGMENTS", 100)
    rng = random.Random(0)
    shared_text = generate_random_text(9, 3)
    rows = [
        (n, "".join([*rng.choices("ab", k=25), shared_text, *rng.choices("ab", k=25)]))
        for n in range(300)
    ]
    assert_matches_brute_force(
        spark,
        rows + [(300 + n, generate_random_text(10, 20)) for n in range(150)],
        32,
        cell_bytes=1_000,
    )


def test_drops_partial_utf8_characters_from_text_and_preserves_extra_columns(spark):
    shared_text = "shared passage"
    result_df = repeats.remove_repeated_substrings(
        create_documents_df(
            spark, [(1, f"a{shared_text}éz"), (2, f"b{shared_text}èy")]
        ),
        len(shared_text),
    )
    assert collect_sorted_tuples(result_df, "kept_text", "kept_bytes", "start") == [
        ("az", b"a\xa9z", "extra"),
        ("by", b"b\xa8y", "extra"),
    ]


def test_accepts_empty_input_and_rejects_invalid_length(spark):
    assert (
        repeats.remove_repeated_substrings(create_documents_df(spark, [])).collect()
        == []
    )
    with pytest.raises(ValueError):
        repeats.remove_repeated_substrings(create_documents_df(spark, []), length=0)


def test_query_matches_brute_force_on_realistic_documents(spark, small_dir):
    rows = run_duckdb_query("SELECT doc_id, text FROM documents", small_dir)
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, n_bytes, n_removed, spans, kept_bytes in remove_repeats_brute_force(
            rows, 200
        )
    ]
    assert collect_sorted_tuples(
        queries.suffix_array_dedup(spark, small_dir)
    ) == sort_rows(expected)
