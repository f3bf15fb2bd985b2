"""Byte-level BPE encoding and decoding of documents, without a shuffle."""

import base64
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8, size

from haulhouse.llm.cluster import broadcast
from haulhouse.llm.documents import text, with_struct_fields
from haulhouse.llm.kernels.buffers import (
    texts_from_buffers,
    chunks,
    flatten_texts,
    sizes_to_offsets,
    release_free_memory,
)
from haulhouse.llm.kernels.merges import PieceEncoder, merge_pairs

# Limits the broadcast size. The largest public vocabularies are a quarter of this size.
MAX_VOCABULARY = 1 << 20

_LISTS_PER_BATCH = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a local file with one Base64-encoded token and its rank per line."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BytePairCodec:
    """BPE encoder and decoder backed by a broadcast vocabulary. A token's id is its rank."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if (
            any(bytes([value]) not in ranks for value in range(256))
            or max(ranks.values()) >= MAX_VOCABULARY
        ):
            raise ValueError(
                f"A vocabulary needs every single byte, and ranks below {MAX_VOCABULARY}."
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        vocabulary = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.large_binary(),
        )
        self._tokens = broadcast(spark, vocabulary)
        self._encoder = broadcast(
            spark, PieceEncoder(partial(merge_pairs, dict(ranks)))
        )

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Tokenise each full text, adding `token_ids` and each token's starting byte offset as `token_offsets`.

        Existing columns with those names are replaced. No special tokens are used. Null or empty text yields no
        tokens, and invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently, regardless of ids or
        duplicates; a piece of n bytes takes O(n log n) time. Empty input returns an empty DataFrame.
        """
        return self._encoded(docs_df, decode_again=False)

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Run `encode` and, in the same pass, add the bytes decoded from the token ids alone as `decoded`."""
        return self._encoded(docs_df, decode_again=True)

    def decode(self, token_ids: Column) -> Column:
        """Decode an array of token ids to bytes. Returns null if the array is null or has a null or unknown id."""
        vocabulary = self._tokens

        def decode_lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _LISTS_PER_BATCH):
                    yield _decode(
                        vocabulary.value, batch.slice(start, _LISTS_PER_BATCH)
                    )

        return arrow_udf(decode_lists, "binary")(token_ids)

    def decode_span(self, start: Column, end: Column) -> Column:
        """Decode only the tokens that start in the byte range [`start`, `end`). Requires the output of `encode`."""
        n_skipped = size(F.filter("token_offsets", lambda offset: offset < start))
        n_selected = size(
            F.filter("token_offsets", lambda offset: (offset >= start) & (offset < end))
        )
        return self.decode(F.slice("token_ids", n_skipped + 1, n_selected))

    def _encoded(self, docs_df: DataFrame, decode_again: bool) -> DataFrame:
        encoder, vocabulary = self._encoder, self._tokens

        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in chain.from_iterable(map(chunks, batches)):
                token_ids = encoder.value.encode(texts)
                fields = {
                    "token_ids": token_ids,
                    "token_offsets": _token_offsets(vocabulary.value, token_ids),
                }
                if decode_again:
                    fields["decoded"] = _decode(vocabulary.value, token_ids)
                yield pa.record_batch(fields).to_struct_array()
            release_free_memory()

        schema = "token_ids array<int>, token_offsets array<int>" + (
            ", decoded binary" if decode_again else ""
        )
        return with_struct_fields(
            docs_df, arrow_udf(encode_texts, schema)(make_valid_utf8(text()))
        )


def _token_offsets(vocabulary: pa.Array, token_ids: pa.Array) -> pa.Array:
    byte_offsets = sizes_to_offsets(
        pc.binary_length(vocabulary).take(token_ids.values).to_numpy()
    )
    row_offsets = token_ids.offsets.to_numpy()
    relative_offsets = byte_offsets[:-1] - np.repeat(
        byte_offsets[row_offsets[:-1]], np.diff(row_offsets)
    )
    return pa.ListArray.from_arrays(
        token_ids.offsets, relative_offsets.astype(np.int32)
    )


def _decode(vocabulary: pa.Array, token_ids: pa.Array) -> pa.Array:
    flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
    tokens = vocabulary.take(
        pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary)))
    )
    row_offsets = sizes_to_offsets(
        pc.list_value_length(token_ids).fill_null(0).to_numpy()
    )
    is_invalid = token_ids.is_null().to_numpy(zero_copy_only=False)
    is_invalid[
        np.searchsorted(
            row_offsets, pc.indices_nonzero(tokens.is_null()).to_numpy(), "right"
        )
        - 1
    ] = True
    data, byte_offsets = flatten_texts(tokens)
    return pc.if_else(
        is_invalid,
        None,
        texts_from_buffers(data, byte_offsets[row_offsets]).cast(pa.binary()),
    )
