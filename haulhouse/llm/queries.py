"""Run each operator with production settings on a directory of `NAME.parquet` tables and return a compact report."""

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from haulhouse.llm import (
    chat,
    decontamination,
    embeddings,
    licenses,
    repeats,
    simhash,
    toxicity,
    urls,
)
from haulhouse.llm.bpe import BytePairCodec, read_ranks
from haulhouse.llm.token_store import TokenStore
from haulhouse.session import new_checkpoint_path

END_OF_DOCUMENT_ID = 0

URL_RULES = (
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with the spans to train on."""
    return chat.render_perspectives(table(spark, sf_dir, "conversations"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity and flag the third of documents held out from training."""
    docs = table(spark, sf_dir, "documents")
    scored = toxicity.train(docs, training_labels(spark, sf_dir)).score(docs)
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 200-byte substrings, with a digest of the rest."""
    return repeats.remove_repeated_substrings(table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the licences that each document names or quotes."""
    return licenses.scan_licenses(table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        array_join("base_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents, then read back each document's offset, token count and checksum."""
    store = TokenStore(spark, new_checkpoint_path(spark, "tokens"))
    docs = table(spark, sf_dir, "documents")
    metadata_cols = [name for name in ("lang", "source") if name in docs.columns]
    store.write(
        docs, tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT_ID, metadata_cols
    )
    checksum = arrow_udf(_crc32_of_ids, "bigint")("token_ids")
    return store.read().select(
        "doc_id", "start", "n_tokens", checksum.alias("ids_crc32")
    )


def embedding_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster vectors linked by a cosine similarity of at least 0.95 and select one to keep per cluster."""
    return embeddings.near_duplicate_vectors(table(spark, sf_dir, "embeddings"))


def simhash_near_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking fingerprints within Hamming distance 3."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    components = simhash.find_near_duplicates(table(spark, sf_dir, "documents"))
    return components.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def benchmark_decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which items they match."""
    flagged = decontamination.flag_contaminated(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return flagged.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        size("near_item_ids").cast("long").alias("n_near_items"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's byte-level BPE token ids and of the decoded bytes."""
    return (
        byte_pair_codec(spark)
        .round_trip(table(spark, sf_dir, "documents"))
        .select(
            "doc_id",
            size("token_ids").cast("long").alias("n_tokens"),
            sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
                "ids_sha256"
            ),
            sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def url_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed, the matching rule, and any blocklisted terms it contains."""
    return urls.classify_urls(table(spark, sf_dir, "pages"), URL_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        "strict_terms",
        "soft_terms",
        "soft_weight",
    )


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the labels in the training split. The rest are held out for evaluation."""
    return table(spark, sf_dir, "labels").filter(~_is_held_out())


def byte_pair_codec(spark: SparkSession) -> BytePairCodec:
    return BytePairCodec(spark, read_ranks(tokenizer_file("byte_bpe_50k.tiktoken")))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _crc32_of_ids(lists: pa.Array) -> pa.Array:
    return pa.array(
        [zlib.crc32(np.asarray(ids.values, "<u4")) for ids in lists], pa.int64()
    )
