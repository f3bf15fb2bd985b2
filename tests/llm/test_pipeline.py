"""Tests for the corpus pipeline using a synthetic corpus with one injected case per stage."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    generate_random_text,
    collect_sorted_tuples,
)

PASSAGE = generate_random_text(1_000, 60)
ITEM = generate_random_text(1_001, 20)


def write_corpus(spark, data_dir, rows, label_rows, benchmark_rows):
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(label_rows, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_rows, "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs_df


@pytest.fixture
def checked_stages(monkeypatch):
    """Wrap every stage except the last to assert that it preserves column names and types."""

    def with_schema_check(stage):
        def wrapper(spark, docs_df, data_dir):
            result_df = stage(spark, docs_df, data_dir)
            assert result_df.dtypes == docs_df.dtypes
            return result_df

        return wrapper

    *filter_stages, final_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            *((name, with_schema_check(stage)) for name, stage in filter_stages),
            final_stage,
        ],
    )


def test_removes_injected_cases_and_preserves_clean_documents(
    spark, tmp_path, checked_stages
):
    clean = {n: generate_random_text(n, 40) for n in range(100)} | {
        300: generate_random_text(300, 50_000),
        301: None,
        None: generate_random_text(302, 40),
    }
    toxic = {n: f"{generate_random_text(n, 40)} zorblat" for n in range(100, 140)}
    duplicates = {400: clean[0], 401: clean[300] + " more", 402: ""}
    overlapping = {
        500: f"{generate_random_text(500, 200)}<{PASSAGE}>",
        501: f"[{PASSAGE}]{generate_random_text(501, 200)}",
    }
    rows = [
        *(clean | toxic | duplicates | overlapping).items(),
        (1, clean[1]),
        (600, f"{generate_random_text(600, 80)} {ITEM}"),
    ]
    docs_df = write_corpus(
        spark, tmp_path, rows, [(n, int(n >= 100)) for n in range(140)], [(1, ITEM)]
    )

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    actual = result_df.collect()
    expected = clean | {
        doc_id: text.replace(PASSAGE, "") for doc_id, text in overlapping.items()
    }
    assert (
        len(actual) == len(expected)
        and {row.doc_id: row.text for row in actual} == expected
    )
    assert all(
        row.round_trips and row.n_chars == (row.text and len(row.text))
        for row in actual
    )
    assert all(
        row.n_tokens == len(row.token_ids) and row.score == "extra" for row in actual
    )
    assert set(docs_df.columns) <= set(result_df.columns)


@pytest.mark.parametrize(
    ("name", "stay"),
    [
        ("toxicity", {}),
        ("simhash_near_dedup", {2: [], 3: [PASSAGE]}),
        ("suffix_array_dedup", {3: ["", ""]}),
        ("benchmark_decontamination", {}),
        ("byte_level_bpe", {}),
    ],
)
def test_each_stage_handles_null_empty_and_duplicate_rows(spark, tmp_path, name, stay):
    texts_by_doc_id = {
        1: [None],
        2: [""],
        3: [PASSAGE, PASSAGE],
        None: [generate_random_text(1, 30), generate_random_text(2, 30)],
    }
    rows = [
        (doc_id, text) for doc_id, texts in texts_by_doc_id.items() for text in texts
    ]
    docs_df = write_corpus(
        spark,
        tmp_path,
        rows,
        [(3, 0), (3, 0), (None, 1), (1, None)],
        [(None, ITEM), (1, None)],
    )
    expected = [
        (doc_id, text)
        for doc_id, texts in (texts_by_doc_id | stay).items()
        for text in texts
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    assert collect_sorted_tuples(result_df, "doc_id", "text") == sort_rows(expected)


def test_empty_tables(spark, tmp_path, checked_stages):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
