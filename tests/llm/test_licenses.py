"""Tests for license detection using handwritten notices."""

import pytest

from haulhouse.llm import licenses, queries, queries_sql
from haulhouse.llm.license_templates import LICENSE_NOTICES, Template
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    generate_random_text,
    run_duckdb_query,
    collect_sorted_tuples,
    tokenize_words,
)

COLUMNS = (
    "doc_id",
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
    "labels",
    "score",
)


def test_matches_phrases_in_edge_case_rows(spark):
    rows = [
        (10, "CC-BY-NC, cc by nc; under the MIT\nlicense"),
        (11, "under the new mit license, apache license version 20"),
        (12, f"{generate_random_text(1, 60_000)} Apache License, Version 2.0"),
        (13, "cc by nc " * 5_000),
        *[
            (None, "All rights reserved."),
            (None, "under the mit"),
            (14, "x cc by nc"),
            (14, "x cc by nc"),
            (14, "y"),
        ],
    ]
    expected = [
        (10, 10, 3, 0, 6, ["cc-by-nc", "mit"], ["cc-by-nc", "mit"], 1.0),
        (11, 9, 0, None, None, [], [], 0.0),
        (12, 60_005, 1, 60_000, 60_000, ["apache-2"], ["apache-2"], 1.0),
        (13, 15_000, 5_000, 0, 14_997, ["cc-by-nc"], ["cc-by-nc"], 1.0),
        (None, 3, 0, None, None, [], ["all-rights-reserved"], 1.0),
        (None, 3, 0, None, None, [], [], 0.0),
        *[(14, 4, 1, 1, 1, ["cc-by-nc"], ["cc-by-nc"], 1.0)] * 2,
        (14, 1, 0, None, None, [], [], 0.0),
        *[
            (n, len(tokenize_words(text)), 0, None, None, [], [], 0.0)
            for n, text in enumerate(EDGE_CASE_TEXTS)
        ],
    ]
    result_df = licenses.scan_licenses(
        create_documents_df(spark, [*rows, *enumerate(EDGE_CASE_TEXTS)])
    )
    assert collect_sorted_tuples(result_df, *COLUMNS) == sort_rows(expected)


def test_merges_nearby_diagonals_and_verifies_spans(spark):
    notice = [f"w{n}" for n in range(20)]
    words_by_doc_id = {
        1: ["a", "b", *notice[:10], "put", "in", *notice[10:], "c"],
        2: ["a", *notice[:10], *notice[11:]],
        3: [*notice[:10], "changed", *notice[11:]],
        4: [*notice[:10], *["far"] * 9, *notice[10:]],
        5: [*notice[10:], *notice[:10]],
        6: notice[2:],
    }
    docs_df = create_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in words_by_doc_id.items()]
    )
    spans_df = licenses.find_license_spans(docs_df, [Template("own", " ".join(notice))])
    assert collect_sorted_tuples(
        spans_df, "doc.id", "start", "length", "similarity"
    ) == [
        (1, 2, 22, 20 / 22),
        (2, 1, 19, 19 / 20),
        (3, 0, 20, 19 / 20),
        (6, 0, 18, 18 / 20),
    ]


def test_each_notice_matches_only_its_own_label(spark):
    docs_df = create_documents_df(
        spark,
        [
            (n, f"Some words. {notice.text}. More.")
            for n, notice in enumerate(LICENSE_NOTICES)
        ],
    )
    actual = licenses.scan_licenses(docs_df).orderBy("doc_id").collect()
    assert [row.labels for row in actual] == [
        [notice.label] for notice in LICENSE_NOTICES
    ]


def test_accepts_empty_input_and_rejects_short_template(spark):
    assert licenses.scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(Exception, match="A template needs"):
        licenses.find_license_spans(
            create_documents_df(spark, [(1, "a b c")]), [Template("short", "two words")]
        )


def test_query_matches_reference_sql_on_realistic_documents(spark, medium_dir):
    expected = run_duckdb_query(queries_sql.LICENSE_PHRASE_MATCHES, medium_dir)
    assert collect_sorted_tuples(
        queries.license_scan(spark, medium_dir), *COLUMNS[:6]
    ) == sort_rows(expected)
    assert any(row[-1] for row in expected)
