"""Shared helpers for document operators: document keys, word tokenisation and joining results back to rows.

A document DataFrame has the columns `doc_id` and `text`. Null text is treated as empty. Ids may be null or
duplicated, so a document is identified by its id and text together.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    regexp_count,
    regexp_extract_all,
    transform,
    translate,
    xxhash64,
)

from haulhouse.operators.joins import broadcast_if_small
from haulhouse.operators.lineage import materialise_and_measure

# A word is a sequence of any characters except ASCII control characters, whitespace and punctuation.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"


def text(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def text_bytes() -> Column:
    return text().cast("binary")


def document_key() -> Column:
    """Build a join key from the id and a hash of the text. It is never null, so an equi-join matches null ids."""
    return F.struct(col("doc_id").alias("id"), xxhash64(text()).alias("content"))


def document_hash() -> Column:
    """Hash the document key to keep large indexes compact. Hashes may collide, so verify with `fetch_excerpts`."""
    return xxhash64(document_key())


def ascii_lower(value: Column) -> Column:
    return translate(value, string.ascii_uppercase, string.ascii_lowercase)


def split_words(column: str = "text") -> Column:
    """Split text into words, lowercasing ASCII letters only."""
    return regexp_extract_all(ascii_lower(text(column)), lit(_WORD_PATTERN), 0)


def word_count() -> Column:
    return regexp_count(text(), lit(_WORD_PATTERN)).cast("long")


def eval_once(value: Column) -> Column:
    """Evaluate `value` once per row. Spark would otherwise inline the expression into the lambdas that use it."""
    return explode(F.array(value))


def slice_array(array: str, start: Column, length: Column) -> Column:
    """Return up to `length` elements from zero-based `start`. Inside a lambda, `slice` would copy the whole array."""
    return array_compact(
        transform(
            array_repeat(start, length), lambda base, offset: get(array, base + offset)
        )
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing existing columns with the same names."""
    temp_column = _unused_column_name(df)
    df = df.withColumn(temp_column, struct)
    return df.withColumns(
        {
            field: col(temp_column)[field]
            for field in df.schema[temp_column].dataType.names
        }
    ).drop(temp_column)


def join_findings(
    docs_df: DataFrame, findings_df: DataFrame, defaults: Mapping[str, Column]
) -> DataFrame:
    """Left join the columns named in `defaults` from `findings_df`, filling nulls with the default values.

    `findings_df` must have at most one row per document key `doc`.
    """
    temp_column = _unused_column_name(docs_df)
    nested_df = findings_df.select(F.struct("doc", *defaults).alias(temp_column))
    joined_df = docs_df.join(
        nested_df, document_key() == col(temp_column)["doc"], "left"
    )
    values = {
        column: coalesce(col(temp_column)[column], default)
        for column, default in defaults.items()
    }
    return joined_df.withColumns(values).drop(temp_column)


def materialise_for_join(findings_df: DataFrame, n_entries: Column) -> DataFrame:
    """Materialise per-document findings, with a broadcast hint if the sum of `n_entries` is small.

    A broadcast join avoids shuffling the document text. Above the size limit, the join shuffles it.
    """
    materialised_df, total_entries = materialise_and_measure(
        findings_df, F.sum(n_entries)
    )
    return broadcast_if_small(materialised_df, total_entries or 0)


def fetch_excerpts(docs_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Fetch the words in the given spans, tokenising only the referenced documents.

    `spans_df` has `doc_hash`, `start` (zero-based word position), `length` and any other columns. Returns the
    document key `doc` in place of `doc_hash`, and the words as `excerpt`, truncated at the end of the text.
    Duplicate documents produce duplicate rows.
    """
    span_struct = F.struct(*(name for name in spans_df.columns if name != "doc_hash"))
    grouped_df = spans_df.groupBy("doc_hash").agg(
        collect_set(span_struct).alias("places")
    )
    doc_spans_df, n_docs = materialise_and_measure(grouped_df, count("*"))
    # If the requested hashes can be broadcast, the semi join filters out other documents before the shuffle.
    hashed_df = docs_df.select("doc_id", "text", document_hash().alias("doc_hash"))
    filtered_df = hashed_df.join(
        broadcast_if_small(doc_spans_df.select("doc_hash"), n_docs),
        "doc_hash",
        "left_semi",
    )
    candidates_df = filtered_df.join(doc_spans_df.hint("merge"), "doc_hash")
    tokenised_df = candidates_df.select(
        document_key().alias("doc"), "places", eval_once(split_words()).alias("words")
    )
    excerpts = transform(
        "places",
        lambda span: span.withField(
            "excerpt", slice_array("words", span["start"], span["length"])
        ),
    )
    return tokenised_df.select("doc", inline(excerpts))


def _unused_column_name(df: DataFrame) -> str:
    return "_" * (1 + max(map(len, df.columns)))
