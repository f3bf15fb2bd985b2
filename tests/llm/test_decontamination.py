"""Tests for phrase and proximity matching, using a brute-force scan as the reference."""

import random

from pyspark.sql.functions import spark_partition_id

from haulhouse.llm import decontamination, queries, queries_sql
from haulhouse.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    generate_random_text,
    run_duckdb_query,
    collect_sorted_tuples,
    add_conflicting_columns,
    tokenize_words,
)


def items(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "item_id bigint, text string")
    )


def is_anchored_subsequence(ngram, span):
    remaining_words = iter(span)
    return span[0] == ngram[0] and all(word in remaining_words for word in ngram)


def find_overlaps_brute_force(doc_rows, item_rows, size, slop):
    tokenized_items = [(item_id, tokenize_words(text)) for item_id, text in item_rows]
    ngrams = [
        (item_id, words[start : start + size])
        for item_id, words in tokenized_items
        if words
        for start in range(max(1, len(words) - size + 1))
    ]
    for doc_id, text in doc_rows:
        words, matched_positions, exact_item_ids, near_item_ids = (
            tokenize_words(text),
            set(),
            set(),
            set(),
        )
        for item_id, ngram in ngrams:
            for start in (
                position for position, word in enumerate(words) if word == ngram[0]
            ):
                if words[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    exact_item_ids.add(item_id)
                elif is_anchored_subsequence(
                    ngram, words[start : start + len(ngram) + slop]
                ):
                    near_item_ids.add(item_id)
        yield doc_id, len(words), len(matched_positions), sorted(
            exact_item_ids
        ), sorted(near_item_ids - exact_item_ids), bool(matched_positions)


def assert_matches_brute_force(spark, doc_rows, item_rows, size, slop):
    result_df = decontamination.flag_contaminated(
        create_documents_df(spark, doc_rows), items(spark, item_rows), size, slop
    )
    columns = (
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
        "near_item_ids",
        "contaminated",
    )
    assert collect_sorted_tuples(result_df, *columns) == sort_rows(
        find_overlaps_brute_force(doc_rows, item_rows, size, slop)
    )


def test_edge_case_documents_and_items_match_brute_force(spark):
    item_words = generate_random_text(1, 14).split()
    item_rows = [
        *[(1, " ".join(item_words))] * 2,
        (2, "Größe, ÜBER"),
        (3, None),
        (4, "?!"),
        (5, "x"),
        (5, "q q"),
    ]
    doc_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[
            (10, " ".join(item_words[:9])),
            (11, ";\n".join(item_words[2:12]).replace("a", "A")),
            (12, "größe über"),
        ],
        (13, " ".join([*item_words[:5], "put", "in", *item_words[5:10]])),
        (14, " ".join([*item_words[:5], "a", "b", "c", *item_words[5:10]])),
        *[
            (None, " ".join(item_words)),
            (None, "clean"),
            (15, "x y x"),
            (15, "x y x"),
            (15, "other"),
        ],
        *[
            (16, f"{generate_random_text(2, 60_000)} {' '.join(item_words)}"),
            (17, "q " * 20_000),
        ],
    ]
    assert_matches_brute_force(spark, doc_rows, item_rows, size=10, slop=2)


def test_frequent_words_match_brute_force_without_broadcast_hints(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_MAX_ROWS", -1)
    rng = random.Random(0)
    doc_rows = [
        (n, " ".join(rng.choices("abcde", [8, 4, 2, 1, 1], k=rng.randrange(40))))
        for n in range(80)
    ]
    item_rows = [
        (n, " ".join(rng.choices("abcdef", k=rng.randrange(2, 9)))) for n in range(25)
    ]
    assert_matches_brute_force(spark, doc_rows, item_rows, size=4, slop=3)


def test_large_partition_is_indexed_in_small_sorted_shards(spark, monkeypatch):
    doc_rows = [(n, generate_random_text(n, 20)) for n in range(600)]
    monkeypatch.setattr(
        decontamination, "SHARD_BYTES", sum(len(text) for _, text in doc_rows) // 40
    )
    index_df = decontamination.build_inverted_index(
        create_documents_df(spark, doc_rows).coalesce(1)
    )
    terms_by_shard = {}
    for shard, term in index_df.select(spark_partition_id(), "term").collect():
        terms_by_shard.setdefault(shard, []).append(term)
    n_words = sum(len(tokenize_words(text)) for _, text in doc_rows)
    assert sum(map(len, terms_by_shard.values())) == n_words
    assert all(
        terms == sorted(terms) and len(terms) < n_words / 15
        for terms in terms_by_shard.values()
    )


def test_handles_empty_corpus_or_empty_benchmark(spark):
    assert_matches_brute_force(spark, [], [(1, "some words")], size=10, slop=0)
    docs_df = create_documents_df(spark, [(1, "some words")])
    assert (
        decontamination.drop_contaminated(docs_df, items(spark, [])).collect()
        == docs_df.collect()
    )


def test_decontamination_query_matches_duckdb_on_sample_corpus(spark, medium_dir):
    result_df = queries.benchmark_decontamination(spark, medium_dir).drop(
        "n_near_items"
    )
    expected = run_duckdb_query(queries_sql.BENCHMARK_WINDOW_HITS, medium_dir)
    assert collect_sorted_tuples(result_df) == sort_rows(expected) and any(
        row[-1] for row in expected
    )
