"""Tests for BPE pre-tokenization, merging and decoding, using regex and tiktoken as references."""

import hashlib
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from haulhouse.llm import queries
from haulhouse.llm.bpe import BytePairCodec, read_ranks
from haulhouse.llm.kernels import merges
from haulhouse.llm.kernels.buffers import flatten_texts
from haulhouse.llm.kernels.pieces import PreTokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    generate_random_text,
    run_duckdb_query,
    collect_sorted_tuples,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def splitter():
    return PreTokenizer()


@pytest.fixture(scope="module")
def codec(spark, ranks):
    return BytePairCodec(spark, ranks)


@settings(deadline=None, database=None, max_examples=1_000)
@given(st.lists(st.text("''''  \n\u00a0\x1cstrevmldS1²!é😀", max_size=14), max_size=4))
def test_pretokenizer_matches_reference_regex(splitter, texts):
    data, offsets = flatten_texts(pa.array(texts, pa.string()))
    pieces = [
        data[start:end].tobytes().decode()
        for start, end in pairwise(splitter.boundaries(data, offsets))
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


def test_encodes_all_unicode_planes_with_cache_overflow(ranks, library, monkeypatch):
    monkeypatch.setattr(merges, "_CACHE_BYTES", 100_000)
    monkeypatch.setattr(merges, "_SLOT_BITS", 8)
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 37),
        *range(0xE000, 0x110000, 211),
    ]
    texts = [
        f"a{chr(code_point)}'s 1{chr(code_point)} {chr(code_point)}."
        for code_point in code_points
    ]
    encoder = merges.PieceEncoder(lambda piece: merges.merge_pairs(ranks, piece))
    for batch in (texts[start : start + 1_000] for start in range(0, len(texts), 500)):
        assert encoder.encode(pa.array(batch)).to_pylist() == [
            library.encode_ordinary(text) for text in batch
        ]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, codec, library):
    long_texts = [
        generate_random_text(1, 250_000),
        "a" * 20_001,
        " " * 3_000 + "x",
        generate_random_text(2, 3_000).replace(" ", ""),
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *long_texts]),
        (None, "they'll"),
        (None, "they'll"),
    ]
    actual = (
        codec.encode(create_documents_df(spark, rows))
        .withColumn("decoded", codec.decode(col("token_ids")))
        .collect()
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert (
            row.token_ids == library.encode_ordinary(row.text or "")
            and row.decoded == (row.text or "").encode()
        )
        assert (
            row.token_offsets
            == [0, *accumulate(map(len, library.decode_tokens_bytes(row.token_ids)))][
                :-1
            ]
        )


def test_handles_spans_unknown_token_ids_and_invalid_utf8(spark, codec):
    encoded_df = codec.encode(create_documents_df(spark, [(1, "one two three four")]))
    assert (
        encoded_df.select(codec.decode_span(lit(3), lit(13))).first()[0]
        == b" two three"
    )
    token_ids_df = spark.createDataFrame(
        [(None,), ([0, None],), ([],), ([-1],), ([0, 60_000],), ([0],)],
        "ids array<int>",
    )
    assert [
        row[0] for row in token_ids_df.select(codec.decode(col("ids"))).collect()
    ] == [None, None, b"", None, None, b"!"]
    # The input is intentionally invalid UTF-8.
    invalid_utf8_df = codec.encode(
        spark.sql("SELECT CAST(x'61ff62' AS STRING) AS text")
    )
    assert (
        invalid_utf8_df.select(codec.decode(col("token_ids"))).first()[0]
        == "a\ufffdb".encode()
    )


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark, codec):
    assert codec.encode(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        BytePairCodec(spark, {b"a": 0})


def test_round_trip_query_matches_tiktoken_on_sample_corpus(spark, small_dir, library):
    expected = []
    for doc_id, text in run_duckdb_query(
        "SELECT doc_id, coalesce(text, '') FROM documents", small_dir
    ):
        token_ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, token_ids)), text)
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, small_dir)) == sort_rows(
        expected
    )
