"""Tests for the toxicity classifier on held-out labels and on synthetic text with nonsense words as toxic terms."""

import math

import numpy as np
import pyarrow as pa
import pytest

from haulhouse.llm import queries, toxicity
from haulhouse.llm.kernels.ftrl import WORD_PATTERNS, Ftrl, hashed_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    run_duckdb_query,
    add_conflicting_columns,
)


def labels(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, toxic int")
    )


def create_training_df(spark):
    """Return documents and labels where only "zorblat" and the skip-gram "quux <word> wibble" are toxic."""
    labeled_phrases = [
        ("zorblat", 1),
        ("quux {} wibble", 1),
        ("quux", 0),
        ("wibble", 0),
        ("wibble {} quux", 0),
        ("", 0),
    ] * 50
    texts = [
        f"{generate_random_text(n, 15)} {phrase.format(n)} {generate_random_text(-n - 1000, 15)}"
        for n, (phrase, _) in enumerate(labeled_phrases)
    ]
    return create_documents_df(spark, enumerate(texts)), labels(
        spark, [(n, label) for n, (_, label) in enumerate(labeled_phrases)]
    )


@pytest.fixture(scope="module")
def model(spark):
    return toxicity.train(*create_training_df(spark))


def test_two_ftrl_updates_match_manual_calculation():
    first_weight = (0.5 - 0.1) / (1 + 0.5)
    gradient = 1 / (1 + math.exp(-2 * first_weight)) - 1
    gradient_norm = math.sqrt(0.25 + gradient**2)
    second_weight = (0.5 - gradient + (gradient_norm - 0.5) * first_weight - 0.1) / (
        1 + gradient_norm
    )
    weights = Ftrl(alpha=1, beta=1, l1=0.1, dropout=0, steps=2).fit(
        [np.array([0])], np.array([1]), 2
    )
    assert list(weights) == pytest.approx([second_weight, 0, second_weight])


def test_features_ignore_case_and_respect_document_boundaries():
    row_indices, features = hashed_features(
        pa.array(["A b, c d", "", "a B c\nd", "e"]), WORD_PATTERNS
    )
    assert list(np.bincount(row_indices)) == [10, 0, 10, 1]
    assert (
        set(features[row_indices == 0]) == set(features[row_indices == 2])
        and len(set(features)) == 11
    )


def test_detects_words_and_skip_grams_at_any_position(spark, model):
    toxic = ["ZORBLAT!", "quux any wibble", f"{'plain ' * 300_000}zorblat"]
    clean = [*EDGE_CASE_TEXTS, "wibble any quux", "plain " * 300_000]
    docs_df = create_documents_df(
        spark, [*enumerate(toxic + clean), (None, "zorblat"), (None, "zorblat")]
    )
    assert [row.predicted for row in model.score(docs_df).collect()] == [1] * 3 + [
        0
    ] * len(clean) + [1] * 2
    assert model.drop_toxic(docs_df).collect() == docs_df.collect()[3:-2]
    assert len(model.weights) < 20


def test_stem_features_differ_from_word_features_and_require_minimum_length():
    row_indices, features = hashed_features(
        pa.array(["zorb", "Zorbl", "zorblat"]), [()], stem_bytes=[5]
    )
    short, exact, longer = (set(features[row_indices == row]) for row in range(3))
    assert [len(short), len(exact), len(longer), len(exact & longer)] == [1, 2, 2, 1]


def test_detects_unseen_inflected_form(spark):
    terms = [f"zorblat{n}" if n % 4 == 0 else "" for n in range(200)]
    docs_df = create_documents_df(
        spark,
        [(n, f"{generate_random_text(n, 20)} {term}") for n, term in enumerate(terms)],
    )
    model = toxicity.train(
        docs_df, labels(spark, [(n, int(bool(term))) for n, term in enumerate(terms)])
    )
    unseen_df = create_documents_df(
        spark, enumerate(["such zorblatters", "such zorba", "such blatters"])
    )
    assert [row.predicted for row in model.score(unseen_df).collect()] == [1, 0, 0]


def test_training_sample_is_bounded_and_unaffected_by_partitioning_or_dirty_labels(
    spark,
):
    docs_df, labels_df = create_training_df(spark)
    dirty_labels_df = labels_df.union(labels_df).union(
        labels(spark, [(None, 1), (0, None), (0, 0), (10_000, 1)])
    )
    baseline = toxicity.train(docs_df, labels_df, max_examples=60)
    retrained = toxicity.train(
        docs_df.union(docs_df).repartition(5), dirty_labels_df, max_examples=60
    )
    assert (
        baseline.bias == retrained.bias
        and list(baseline.weights) == list(retrained.weights)
        and len(baseline.weights)
    )
    assert not len(toxicity.train(docs_df, labels_df, max_sample_features=150).weights)


def test_empty_labels_and_empty_input(spark, model):
    docs_df = create_documents_df(spark, [(1, "zorblat")])
    assert (
        toxicity.train(docs_df, labels(spark, [])).score(docs_df).first().score == 0.5
    )
    assert model.score(create_documents_df(spark, [])).collect() == []


def test_held_out_accuracy_on_realistic_documents(spark, medium_dir):
    true_labels = dict(run_duckdb_query("SELECT doc_id, toxic FROM labels", medium_dir))
    held_out = [
        row
        for row in queries.toxicity_scores(spark, medium_dir).collect()
        if row.held_out
    ]
    toxic_scores, clean_scores = (
        np.array(
            [row.score for row in held_out if true_labels.get(row.doc_id) == label]
        )
        for label in (1, 0)
    )
    assert (
        (toxic_scores[:, None] > clean_scores).mean() > 0.9
        and (toxic_scores >= 0.7).mean() >= 0.5
        and (clean_scores >= 0.7).mean() < 0.02
    )
