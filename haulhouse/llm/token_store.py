"""Token IDs stored as Parquet list columns, readable by document, by token range or without loading tokens.

A store is a directory with two tables:

documents: one file per shard, sorted by document ID within and across shards. Columns are `doc_id`, `shard`,
    `shard_offset` (the document's token offset within its shard), `n_tokens`, `token_ids` and `metadata`.
shards: one row per shard, with its global token offset (`shard_start`) and token count (`shard_tokens`).

Row groups and pages have a configured size, and the page index holds min/max statistics for every page. Since
`doc_id`, `shard` and `shard_offset` are sorted, filters on them read only a few pages from a few row groups.
"""

from codecs import charmap_decode
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    make_valid_utf8,
    spark_partition_id,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer, pre_tokenizers

from haulhouse.llm.bpe import MAX_VOCABULARY
from haulhouse.llm.cluster import broadcast
from haulhouse.llm.documents import text
from haulhouse.llm.kernels.buffers import chunks
from haulhouse.llm.kernels.merges import PieceEncoder
from haulhouse.operators.joins import broadcast_if_small

# Byte-level vocabularies map these bytes to themselves, and all others to code points starting at U+0100.
_PRINTABLE_BYTES = frozenset(
    [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
)
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - _PRINTABLE_BYTES)
_BYTE_TO_UNICODE = "".join(
    chr(b if b in _PRINTABLE_BYTES else 0x100 + _NON_PRINTABLE_BYTES.index(b))
    for b in range(256)
)


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding and sizing options for a token store.

    encoding: "dictionary" bit-packs each token ID to the width its row group requires. "delta" bit-packs
        differences, which only helps when IDs are mostly ascending.
    row_group_bytes: the unit of parallel reads. page_rows, page_bytes: the unit of selective reads.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_rows: int = 128
    page_bytes: int = 1 << 20

    def writer_options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"Unknown encoding: {self.encoding}")
        return {
            "parquet.enable.dictionary": self.encoding == "dictionary",
            # Parquet v2 delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": (
                "PARQUET_1_0" if self.encoding == "dictionary" else "PARQUET_2_0"
            ),
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


class TokenStore:
    """A store of token IDs at `path`, on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.documents_path = f"{path}/documents"
        self.shards_path = f"{path}/shards"

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        metadata: Sequence[str] = (),
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Encode each full text with a byte-level BPE from `tokenizers`, append `end_id` and write the store.

        Special token strings are encoded as ordinary text. Null or empty text encodes to just `end_id`. Null
        document IDs sort first, ties are ordered by text hash, and duplicate rows are preserved. Columns listed
        in `metadata` are stored in a struct of that name; others are ignored. Empty input gives an empty store.
        The store must not already exist. It becomes readable once `shards` is written in the final step.
        """
        encoder = broadcast(self.spark, _load_library_encoder(tokenizer_file))
        metadata_cols = [struct(*metadata).alias("metadata")] if metadata else []
        texts = docs.select(
            "doc_id", *metadata_cols, make_valid_utf8(text()).alias("text")
        )
        # Sort before encoding, since texts are smaller than their token IDs. The last two sort keys
        # spread the rows of a skewed document ID across shards.
        sort_keys = ("doc_id", xxhash64("text"), "origin")
        partitioned = texts.withColumn(
            "origin", spark_partition_id()
        ).repartitionByRange(*sort_keys)
        ordered = (
            partitioned.sortWithinPartitions(*sort_keys)
            .drop("origin")
            .withColumn("shard", spark_partition_id())
        )
        schema = f"{ordered.drop('text').schema.toDDL()}, shard_offset bigint, n_tokens bigint, token_ids array<int>"
        encoded = ordered.mapInArrow(partial(_encode_shard, encoder, end_id), schema)
        encoded.write.options(**layout.writer_options()).parquet(self.documents_path)

        shard_sizes = (
            self._documents()
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("shard_tokens"))
        )
        running_total = F.sum("shard_tokens").over(Window.orderBy("shard"))
        shard_sizes.withColumn(
            "shard_start", running_total - col("shard_tokens")
        ).write.parquet(self.shards_path)

    def read(self) -> DataFrame:
        """Read the documents with their global token offset (`start`). Filters and projections are pushed down."""
        return self._placed(self._documents())

    def read_tokens(self, start: int, end: int) -> DataFrame:
        """Read the tokens in the global range [`start`, `end`), returning `doc_id`, `start` and `token_ids`."""
        shards = self.spark.read.parquet(self.shards_path)
        overlapping = shards.filter(
            (col("shard_start") < end)
            & (col("shard_start") + col("shard_tokens") > start)
        )
        first_shard, last_shard, last_shard_start = overlapping.agg(
            F.min("shard"), F.max("shard"), F.max("shard_start")
        ).first()
        candidates = self._documents().filter(
            col("shard").between(first_shard, last_shard)
        )
        leading_docs = self._placed(candidates).filter(
            (col("shard") == first_shard) & (col("start") <= start)
        )
        min_offset = leading_docs.agg(F.max("shard_offset")).first()[0] or 0
        docs = candidates.filter(
            (col("shard") > first_shard) | (col("shard_offset") >= min_offset)
        ).filter(
            (col("shard") < last_shard)
            | (col("shard_offset") < end - (last_shard_start or 0))
        )
        slice_start = greatest("start", lit(start))
        size = (least(col("start") + col("n_tokens"), lit(end)) - slice_start).cast(
            "int"
        )
        token_ids = F.slice(
            "token_ids", (slice_start - col("start") + 1).cast("int"), size
        )
        return (
            self._placed(docs)
            .filter(size > 0)
            .select("doc_id", slice_start.alias("start"), token_ids.alias("token_ids"))
        )

    def _documents(self) -> DataFrame:
        return self.spark.read.parquet(self.documents_path)

    def _placed(self, docs: DataFrame) -> DataFrame:
        shards = self.spark.read.parquet(self.shards_path).select(
            "shard", "shard_start"
        )
        joined = docs.join(broadcast_if_small(shards, shards.count()), "shard")
        return joined.withColumn(
            "start", col("shard_start") + col("shard_offset")
        ).drop("shard_start")


def _load_library_encoder(tokenizer_file: str) -> PieceEncoder:
    """Load an encoder that calls the `tokenizers` model once per distinct piece rather than per occurrence."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
        or tokenizer.normalizer is not None
        or not all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        or tokenizer.get_vocab_size() > MAX_VOCABULARY
    ):
        raise ValueError(
            f"{tokenizer_file} is not a plain byte-level tokenizer of up to {MAX_VOCABULARY} tokens."
        )
    return PieceEncoder(partial(_encode_piece, tokenizer.model))


def _encode_piece(model, piece: bytes) -> list[int]:
    return [
        token.id
        for token in model.tokenize(
            charmap_decode(piece, "strict", _BYTE_TO_UNICODE)[0]
        )
    ]


def _encode_shard(
    encoder: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_offset = 0
    for batch in batches:
        row_offset = 0
        for texts in chunks(batch["text"]):
            ids = encoder.value.encode(texts)
            offsets = ids.offsets.to_numpy()
            terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            rows = batch.slice(row_offset, len(texts)).drop_columns("text")
            rows = rows.append_column(
                "shard_offset", pa.array(shard_offset + offsets[:-1])
            )
            rows = rows.append_column("n_tokens", pa.array(np.diff(offsets)))
            yield rows.append_column(
                "token_ids",
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), terminated_ids),
            )
            shard_offset = shard_offset + len(terminated_ids)
            row_offset = row_offset + len(texts)
