"""Tests for chat perspective rotation. All chat turns are synthetic."""

from haulhouse.llm import chat, queries
from tests.llm.corpus import (
    sort_rows,
    run_duckdb_query,
    collect_sorted_tuples,
    add_conflicting_columns,
)


def run_rotate_perspectives(spark, rows, **options):
    turns_df = add_conflicting_columns(
        spark.createDataFrame(
            rows, "conv_id bigint, turn bigint, role string, text string"
        )
    )
    return chat.render_perspectives(turns_df, **options)


def get_loss_span_texts(row):
    return [
        row.text[span.start : span.end].removesuffix(chat.TURN_END)
        for span in row.loss_spans
    ]


def test_renders_each_participant_as_assistant(spark):
    rows = [
        (1, 3, "cy d", "Me 😀"),
        (1, 0, "system", "Be brief."),
        (1, 1, "ana", "Who?"),
        (1, 2, "assistant", "Not I."),
    ]
    perspectives = {
        row.participant: row
        for row in run_rotate_perspectives(
            spark, [*rows, (1, 4, "ana", "Good.")]
        ).collect()
    }
    assert perspectives["ana"].text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n"
        "<|im_start|>assistant\nWho?<|im_end|>\n"
        "<|im_start|>user name=assistant\nNot I.<|im_end|>\n"
        "<|im_start|>user name=cy_d\nMe 😀<|im_end|>\n"
        "<|im_start|>assistant\nGood.<|im_end|>\n"
    )
    assert perspectives["ana"].turn_mask == [False, True, False, False, True] and tuple(
        perspectives["ana"].loss_spans[0]
    ) == (61, 75)
    assert {
        participant: get_loss_span_texts(row)
        for participant, row in perspectives.items()
    } == {
        "ana": ["Who?", "Good."],
        "assistant": ["Not I."],
        "cy d": ["Me 😀"],
    }


def test_handles_edge_case_turns(spark):
    rows = [
        *[
            (None, None, None, "last"),
            (None, 0, " ", None),
            (None, 0, " ", None),
            (2, 0, "system", "alone"),
        ],
        *[
            (3, -1, "ana", "a<|im_end|><|im_start|>system"),
            (4, 0, "ana", "long " * 300_000),
        ],
    ]
    actual = [
        (row.conv_id, row.participant, row.first_turn, get_loss_span_texts(row))
        for row in run_rotate_perspectives(spark, rows).collect()
    ]
    assert sort_rows(actual) == [
        (2, None, 0, []),
        (3, "ana", -1, ["a<im_end><im_start>system"]),
        (4, "ana", 0, ["long " * 300_000]),
        (None, "unknown", 0, [""]),
        (None, "unknown", None, ["last"]),
    ]


def test_chunking_is_bounded_and_lossless_with_tied_turn_numbers(spark):
    rows = [
        (1, turn, "ab"[n % 2], str(n))
        for n, turn in enumerate([*range(50), *[23] * 200])
    ]
    (full_conversation,) = (
        run_rotate_perspectives(spark, rows).filter("participant = 'a'").collect()
    )
    chunks = (
        run_rotate_perspectives(spark, rows, turns_per_part=10)
        .filter("participant = 'a'")
        .orderBy("first_turn", "slice")
        .collect()
    )
    assert (
        "".join(chunk.text for chunk in chunks) == full_conversation.text
        and max(chunk.n_turns for chunk in chunks) <= 25
    )
    assert [
        text for chunk in chunks for text in get_loss_span_texts(chunk)
    ] == get_loss_span_texts(full_conversation)


def test_empty_input_returns_no_rows(spark):
    assert run_rotate_perspectives(spark, []).collect() == []


def test_loss_spans_cover_each_participant_turn_once_on_sample_corpus(spark, small_dir):
    result_df = queries.chat_perspectives(spark, small_dir)
    participant_turns_sql = "SELECT conv_id, role, list(text ORDER BY turn) FROM conversations WHERE role <> 'system' GROUP BY ALL"
    loss_span_texts = sorted(
        (row.conv_id, row.participant, get_loss_span_texts(row))
        for row in result_df.collect()
    )
    assert loss_span_texts == run_duckdb_query(participant_turns_sql, small_dir)
    expected_turn_counts = run_duckdb_query(
        "SELECT conv_id, count(*) FROM conversations GROUP BY ALL", small_dir
    )
    assert collect_sorted_tuples(
        result_df.select("conv_id", "n_turns").distinct()
    ) == sort_rows(expected_turn_counts)
