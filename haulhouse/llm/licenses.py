"""Licence notice detection by diagonal voting, in pure Spark SQL.

Document word trigrams are hashed and joined to template trigrams. A match at document position d and
template position t votes for the diagonal d - t. An exact notice puts all its votes on one diagonal, while
insertions and deletions shift later votes to a nearby one. Nearby diagonals are therefore merged into a
candidate span, which is verified by its word-level edit distance from the template.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    arrays_zip,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    contains,
    decode,
    floor,
    greatest,
    inline,
    lag,
    levenshtein,
    lit,
    posexplode,
    raise_error,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from haulhouse.llm.cluster import freeing_shuffles
from haulhouse.llm.documents import (
    document_hash,
    fetch_excerpts,
    eval_once,
    materialise_for_join,
    join_findings,
    word_count,
    split_words,
)
from haulhouse.llm.license_templates import LICENSE_NOTICES, LICENSE_PHRASES, Template

GRAM_WORDS = 3
MIN_SIMILARITY = 0.8
MAX_DRIFT = 4

# Limit the total size of the templates because they are broadcast.
MAX_TEMPLATE_CHARACTERS = 2_000_000

# To compute word-level edit distance, each distinct template word is encoded as one character from this range.
_FIRST_SYMBOL, _MAX_SYMBOLS = 0x4E00, 20_000


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[Template] = LICENSE_PHRASES,
    notices: Sequence[Template] = LICENSE_NOTICES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Scan each document's full text for licences. Returns every row with these columns added or replaced:

    n_words: the word count. n_base: the number of exact matches of `phrases`, including overlapping ones.
    first_word, last_word: start positions of the first and last such match, or null. base_labels: their labels.
    labels: the labels of all spans from `find_license_spans`, including `notices`. Both label lists are sorted.
    score: the highest similarity of any span, or 0.

    Null or empty text has zero words. Duplicate rows get the same result, null ids are treated like any
    other id, and empty input produces empty output.
    """
    is_exact_phrase = (col("template") < len(phrases)) & (col("similarity") == 1)
    phrase_start = when(is_exact_phrase, col("start").cast("long"))
    empty_labels = array().cast("array<string>")
    metrics = {
        "n_base": (F.count(phrase_start), lit(0)),
        "first_word": (F.min(phrase_start), lit(None)),
        "last_word": (F.max(phrase_start), lit(None)),
        "base_labels": (
            sort_array(collect_set(when(is_exact_phrase, col("label")))),
            empty_labels,
        ),
        "labels": (sort_array(collect_set("label")), empty_labels),
        "score": (F.max("similarity"), lit(0.0)),
    }
    with freeing_shuffles(docs.sparkSession):
        spans = find_license_spans(docs, [*phrases, *notices], min_similarity)
        doc_metrics = spans.groupBy("doc").agg(
            *(expr.alias(name) for name, (expr, _) in metrics.items())
        )
        findings = materialise_for_join(doc_metrics, size("labels"))
    defaults = {name: default for name, (_, default) in metrics.items()}
    return join_findings(docs.withColumn("n_words", word_count()), findings, defaults)


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[Template],
    min_similarity: float = MIN_SIMILARITY,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return verified spans: `doc` (document key), `template` (index), `label`, `start`, `length`, `similarity`.

    Positions are zero-based word offsets. Similarity is 1 - (word-level edit distance / longer length).
    Diagonals up to `max_drift` apart are merged.
    """
    template_df = _build_template_table(docs.sparkSession, templates)
    template_ngrams = _explode_ngrams(
        template_df, "template", size("words").alias("size")
    ).withColumnRenamed("at", "place")
    doc_ngrams = _explode_ngrams(
        docs.select(
            document_hash().alias("doc_hash"), eval_once(split_words()).alias("words")
        ),
        "doc_hash",
    )
    matches = doc_ngrams.join(broadcast(template_ngrams), "gram")
    diagonals = matches.groupBy(
        "doc_hash", "template", "size", (col("at") - col("place")).alias("diagonal")
    ).agg(
        size(collect_set("place")).alias("votes"),
        F.min("place").alias("first"),
        F.max("place").alias("last"),
    )
    # Each edit removes at most GRAM_WORDS votes, so spans below this vote count cannot reach min_similarity.
    max_edits = floor(col("size") * (1 - min_similarity) / min_similarity + 1e-9)
    candidates = _merge_adjacent_diagonals(diagonals, max_drift).filter(
        col("votes") >= _max_votes() - GRAM_WORDS * max_edits
    )
    start = greatest("opening", lit(0))
    length = greatest(col("closing") + col("size") - start, lit(0))
    candidate_spans = candidates.select(
        "doc_hash", "template", start.alias("start"), length.alias("length")
    )

    excerpts = fetch_excerpts(docs, candidate_spans).join(
        broadcast(template_df), "template"
    )
    similarity = eval_once(_similarity(col("excerpt"), col("words"))).alias(
        "similarity"
    )
    scored_spans = excerpts.filter(
        contains(_join_padded("excerpt"), _join_padded("required"))
    ).select(
        "doc", "template", "label", "start", size("excerpt").alias("length"), similarity
    )
    return scored_spans.filter(col("similarity") >= min_similarity).distinct()


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates may have {MAX_TEMPLATE_CHARACTERS} characters in all."
        )
    rows = array(
        *(
            struct(*map(lit, (index, *template)))
            for index, template in enumerate(templates)
        )
    )
    template_df = spark.range(1).select(
        inline(rows).alias("template", "label", "text", "key")
    )
    tokenized_df = template_df.select(
        "template",
        "label",
        "text",
        split_words().alias("words"),
        split_words("key").alias("required"),
    )
    error_message = concat(
        lit(f"A template needs {GRAM_WORDS} to {_MAX_SYMBOLS} words: "), "text"
    )
    has_valid_length = size("words").between(GRAM_WORDS, _MAX_SYMBOLS)
    validated_words = when(has_valid_length, col("words")).otherwise(
        raise_error(error_message)
    )
    return tokenized_df.select(
        "template", "label", "required", eval_once(validated_words).alias("words")
    )


def _explode_ngrams(df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Return one row per n-gram of `words`, with its position `at` and its hash `gram`."""
    count = greatest(size("words") - GRAM_WORDS + 1, lit(0))
    ngrams = arrays_zip(
        *(F.slice("words", start, count) for start in range(1, GRAM_WORDS + 1))
    )
    return (
        df.select(*keep_cols, posexplode(ngrams).alias("at", "run"))
        .withColumn("gram", xxhash64("run"))
        .drop("run")
    )


def _max_votes() -> Column:
    return col("size") - GRAM_WORDS + 1


def _merge_adjacent_diagonals(diagonals: DataFrame, max_drift: int) -> DataFrame:
    """Merge nearby diagonals into chains. The template starts on the `opening` diagonal and ends on `closing`.

    A diagonal with the maximum vote count is a complete match and is never merged.
    """
    is_complete = col("votes") == _max_votes()
    window = Window.partitionBy("doc_hash", "template").orderBy("diagonal")
    extends_chain = (
        (col("diagonal") - lag("diagonal").over(window) <= max_drift)
        & ~is_complete
        & ~lag(is_complete).over(window)
    )
    flagged = diagonals.withColumn("begins", when(extends_chain, 0).otherwise(1))
    chains = flagged.withColumn("chain", F.sum("begins").over(window)).groupBy(
        "doc_hash", "template", "size", "chain"
    )
    return chains.agg(
        F.min(struct("first", "diagonal"))["diagonal"].alias("opening"),
        F.max(struct("last", "diagonal"))["diagonal"].alias("closing"),
        F.sum("votes").alias("votes"),
    )


def _similarity(excerpt: Column, template: Column) -> Column:
    def encode_words(words: Column) -> Column:
        symbols = transform(
            words, lambda word: F.hex(array_position(template, word) + _FIRST_SYMBOL)
        )
        return decode(unhex(array_join(symbols, "")), "UTF-16BE")

    max_length = greatest(size(excerpt), size(template))
    return (
        max_length - levenshtein(encode_words(excerpt), encode_words(template))
    ) / max_length


def _join_padded(column: str) -> Column:
    return concat_ws(" ", lit(""), column, lit(""))
