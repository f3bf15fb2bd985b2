"""Tests for token store contents, checked against the tokenizers library, and Parquet file layout."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from haulhouse.llm import queries
from haulhouse.llm.token_store import StorageLayout, TokenStore
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    sort_rows,
    generate_random_text,
    run_duckdb_query,
    collect_sorted_tuples,
)
from tests.settings import overridden

END = 50_256
MULTI_SHARD_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def tokenizer_file():
    return queries.tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_edge_case_rows_round_trip_through_full_and_range_reads(
    spark, tmp_path, tokenizer_file, encode
):
    unicode_text = "".join(
        f"{chr(code_point)}'s "
        for code_point in [*range(0x3000), *range(0xE000, 0x32000, 7)]
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "it's  \n\n we'll 12³ ",
        unicode_text,
        generate_random_text(1, 220_000),
        *(generate_random_text(n, 30) for n in range(40)),
    ]
    rows = [(None, "no id"), *enumerate(texts), *[(99, "again")] * 3]
    store = TokenStore(spark, str(tmp_path / "store"))
    with overridden(spark, MULTI_SHARD_CONF):
        store.write(
            create_documents_df(spark, reversed(rows)),
            tokenizer_file,
            END,
            metadata=["shard"],
        )
    expected = [[*encode(text), END] for _, text in rows]
    actual = store.read().orderBy("start").collect()
    assert [row.token_ids for row in actual] == expected and [
        row.doc_id for row in actual
    ] == [row[0] for row in rows]
    assert [row.start for row in actual] == [0, *accumulate(map(len, expected))][:-1]
    assert (
        len({row.shard for row in actual}) == 3 and actual[0].metadata.shard == "extra"
    )

    token_stream = [token for token_ids in expected for token in token_ids]
    for start, end in [
        (0, 5),
        (len(token_stream) - 2_500, len(token_stream) - 3),
        (len(token_stream), len(token_stream) + 9),
    ]:
        chunks = store.read_tokens(start, end).orderBy("start").collect()
        assert [token for chunk in chunks for token in chunk.token_ids] == token_stream[
            start:end
        ]


@pytest.mark.parametrize(
    ("encoding", "used"),
    [("dictionary", "PLAIN_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_files_have_expected_encoding_row_groups_and_page_indexes(
    spark, tmp_path, tokenizer_file, encode, encoding, used
):
    store = TokenStore(spark, str(tmp_path))
    layout = StorageLayout(encoding, row_group_bytes=60_000, page_rows=16)
    store.write(
        create_documents_df(
            spark, [(n, generate_random_text(n, 100)) for n in range(600)]
        ),
        tokenizer_file,
        END,
        layout=layout,
    )
    (file,) = (tmp_path / "documents").glob("*.parquet")
    metadata = pq.read_metadata(file)
    token_ids_column = metadata.row_group(0).column(metadata.num_columns - 1)
    assert (
        metadata.num_row_groups > 2
        and token_ids_column.path_in_schema == "token_ids.list.element"
    )
    assert (
        used in token_ids_column.encodings
        and token_ids_column.has_offset_index
        and metadata.row_group(0).column(0).has_column_index
    )

    filtered_df = store.read().filter("doc_id = 321")
    assert filtered_df.first().token_ids == [
        *encode(generate_random_text(321, 100)),
        END,
    ]
    with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = (
            filtered_df.select("start", "n_tokens")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert "EqualTo(doc_id,321)" in plan and "token_ids" not in plan


def test_accepts_empty_input_and_rejects_overwrite_and_unsupported_tokenizer(
    spark, tmp_path, tokenizer_file
):
    store = TokenStore(spark, str(tmp_path))
    empty_df = create_documents_df(spark, [])
    store.write(empty_df, tokenizer_file, END)
    assert store.read().collect() == []
    with pytest.raises(AnalysisException):
        store.write(empty_df, tokenizer_file, END)
    with pytest.raises(ValueError):
        store.write(empty_df, queries.tokenizer_file("word_bpe_49k.json"), END)


def test_query_matches_reference_tokenizer_on_realistic_documents(
    spark, small_dir, encode
):
    expected, start = [], 0
    for doc_id, text in run_duckdb_query(
        "SELECT doc_id, text FROM documents", small_dir
    ):
        token_ids = [*encode(text), 0]
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        start += len(token_ids)
    assert collect_sorted_tuples(queries.token_id_files(spark, small_dir)) == sort_rows(
        expected
    )
