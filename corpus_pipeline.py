"""Corpus pipeline: toxicity filtering, near-duplicate and substring deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output, and the directory containing the `documents`,
`labels` and `benchmark` tables. Every stage except the last returns its input columns, including any extras.
Null text is treated as empty and stays null, nulls in other columns pass through, text is never truncated,
and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from haulhouse.llm import decontamination, repeats, simhash, toxicity
from haulhouse.llm.cluster import freeing_shuffles
from haulhouse.llm.documents import text_bytes
from haulhouse.llm.queries import byte_pair_codec, table, training_labels
from haulhouse.operators.lineage import discard, materialise_with_cleanup


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on labelled documents and drop rows scoring >= 0.7. Duplicates get the same result."""
    return toxicity.train(
        table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    ).drop_toxic(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per SimHash cluster, keeping the lowest id. Documents with no words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated substrings of at least 200 bytes and update `n_chars` if present.

    No rows are dropped. Fully repeated text, such as that of a duplicate row, becomes an empty string.
    """
    deduped = repeats.remove_repeated_substrings(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped.select(
        when(col("n_removed") > 0, updated_row).otherwise(col("row")).alias("row")
    ).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Duplicates get the same result."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `token_offsets`, `n_tokens` and `round_trips` (whether the ids decode to the original text)."""
    encoded = byte_pair_codec(spark).round_trip(docs)
    derived_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "round_trips": col("decoded") == text_bytes(),
    }
    return encoded.withColumns(derived_columns).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_level_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet for the next stage to read."""
    docs = source_docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with freeing_shuffles(spark):
            previous_docs, docs = docs, materialise_with_cleanup(
                partial(stage, spark, docs, sf_dir)
            )
        if previous_docs is not source_docs:
            discard(previous_docs)
    return docs
