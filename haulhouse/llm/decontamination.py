"""Detect benchmark text in training documents with a positional inverted index, using only Spark SQL.

The index holds a posting for every word of every document. A window of benchmark words is looked up by its
two rarest terms: their posting lists are shifted by the terms' distance in the window and intersected. The
few remaining candidates are verified against the document text. Posting lists of frequent words stay on disk
unless a window has no rarer terms.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    lit,
    octet_length,
    posexplode,
    sequence,
    signum,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from haulhouse.llm.cluster import freeing_shuffles
from haulhouse.llm.documents import (
    document_hash,
    fetch_excerpts,
    eval_once,
    materialise_for_join,
    slice_array,
    join_findings,
    word_count,
    split_words,
)
from haulhouse.operators.joins import broadcast_if_small, lookup_join
from haulhouse.operators.lineage import discard, materialise, materialise_and_measure

WINDOW_WORDS = 10
SLOP = 2

# Target text size per index shard. Sorting its postings takes 10 to 20 times as much memory.
SHARD_BYTES = 4 << 20


def flag_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Flag documents whose full text contains a window from the benchmark `items_df` (`item_id`, `text`).

    A window is `window_size` consecutive words of an item, or the whole item if it is shorter. Returns every
    row of `docs_df` with these columns added or replaced:

    n_words: the document's word count.
    n_hit: the number of words covered by an exact window match.
    contaminated: whether the document has any exact match.
    item_ids: the sorted ids of items with an exact match.
    near_item_ids: the ids of other items with a window that matches with up to `slop` intervening words.

    Null or empty text has no words or windows. Duplicate rows get the same result, and null ids are treated
    like any other id. Rows of `items_df` that share an id form one item. Empty input produces no matches.
    """
    with freeing_shuffles(docs_df.sparkSession):
        index_df = materialise(build_inverted_index(docs_df))
        windows_df = materialise(build_item_windows(items_df, window_size))
        matches_df = materialise(
            find_window_matches(docs_df, index_df, windows_df.select("words"), slop)
        )
        discard(index_df)
        n_entries = size("item_ids") + size("near_item_ids")
        findings_df = materialise_for_join(
            _count_matched_words(matches_df).join(
                _collect_matched_items(matches_df, windows_df), "doc", "right"
            ),
            n_entries,
        )
    empty_ids = array().cast(findings_df.schema["item_ids"].dataType)
    defaults = {"n_hit": lit(0), "item_ids": empty_ids, "near_item_ids": empty_ids}
    flagged_df = join_findings(
        docs_df.withColumn("n_words", word_count()), findings_df, defaults
    )
    return flagged_df.withColumn("contaminated", col("n_hit") > 0)


def drop_contaminated(
    docs_df: DataFrame, items_df: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of `docs_df`, unchanged, that contain no exact match for any window of `items_df`."""
    flagged_df = flag_contaminated(
        docs_df.select("doc_id", "text", struct("*").alias("row")),
        items_df,
        window_size,
        slop=0,
    )
    return flagged_df.filter("NOT contaminated").select("row.*")


def build_inverted_index(docs_df: DataFrame) -> DataFrame:
    """Build one posting per word: `term` (the word's hash), `doc_hash` and `position`. Materialise it for reuse.

    Documents are hash-partitioned into shards of about `SHARD_BYTES`, each sorted by term. This keeps sorts
    small regardless of input partitioning and distributes frequent words as evenly as the documents.
    """
    (total_bytes,) = docs_df.agg(zeroifnull(F.sum(octet_length("text")))).first()
    n_shards = max(
        docs_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / SHARD_BYTES),
    )
    hashed_df = docs_df.select("text", document_hash().alias("doc_hash")).repartition(
        n_shards, "doc_hash"
    )
    words_df = hashed_df.select(
        "doc_hash", posexplode(split_words()).alias("position", "word")
    )
    return words_df.select(
        F.hash("word").alias("term"), "doc_hash", "position"
    ).sortWithinPartitions("term")


def build_item_windows(
    items_df: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return one row (`item_id`, `words`) per distinct sliding window of each item."""
    if window_size < 1:
        raise ValueError("A window needs a word.")
    tokenised_df = items_df.select(
        "item_id", eval_once(split_words()).alias("all_words")
    ).filter(size("all_words") > 0)
    starts = sequence(lit(0), greatest(lit(0), size("all_words") - window_size))
    windows = transform(
        starts, lambda start: slice_array("all_words", start, lit(window_size))
    )
    return tokenised_df.select("item_id", explode(windows).alias("words")).distinct()


def find_window_matches(
    docs_df: DataFrame, index_df: DataFrame, windows_df: DataFrame, slop: int = SLOP
) -> DataFrame:
    """Find every position where a window's `words` occur in order with at most `slop` intervening words.

    `index_df` is the output of `build_inverted_index` for `docs_df`. Returns the document key `doc`, `words`,
    `start` (zero-based word position) and `gaps` (minimum number of intervening words, 0 for an exact match).
    """
    if slop < 0:
        raise ValueError("slop cannot be negative.")
    windows_df = _materialise_for_join(
        windows_df.distinct().select(xxhash64("words").alias("window"), "words")
    )
    rarest_terms_df = _materialise_for_join(_rarest_terms(index_df, windows_df))
    term_pairs_df = rarest_terms_df.select("term", "partner", "distance").distinct()
    gap = explode(sequence(lit(0), lit(slop)))

    first_postings_df = lookup_join(
        index_df, term_pairs_df, "term", "inner"
    ).withColumn("gap", gap)
    expected_position = (
        col("position") + col("distance") + signum("distance").cast("int") * col("gap")
    )
    second_postings_df = lookup_join(
        index_df.withColumnRenamed("term", "partner"),
        term_pairs_df.select("partner").distinct(),
        "partner",
        "semi",
    )
    intersection_df = first_postings_df.withColumn("expected", expected_position).join(
        second_postings_df.withColumnRenamed("position", "expected"),
        ["doc_hash", "partner", "expected"],
        "semi",
    )

    candidates_df = lookup_join(
        intersection_df, rarest_terms_df, ["term", "partner", "distance"], "inner"
    ).withColumn("gap", gap)
    spans_df = candidates_df.select(
        "doc_hash",
        "window",
        (col("position") - col("offset") - col("gap")).alias("start"),
        (col("size") + slop).alias("length"),
    )
    excerpts_df = lookup_join(
        fetch_excerpts(docs_df, spans_df.filter("start >= 0")),
        windows_df,
        "window",
        "inner",
    )
    gaps = _match_span(col("excerpt"), col("words")) - size("words")
    return (
        excerpts_df.select("doc", "words", "start", eval_once(gaps).alias("gaps"))
        .filter("gaps IS NOT NULL")
        .distinct()
    )


def _rarest_terms(index_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    """Return each window's `size`, rarest `term` and its `offset`, and second rarest (`partner`) and its `distance`."""
    words_df = windows_df.select("window", posexplode("words").alias("offset", "word"))
    terms_df = words_df.select("window", "offset", F.hash("word").alias("term"))
    vocabulary_df = _materialise_for_join(terms_df.select("term").distinct())
    frequencies_df = (
        lookup_join(index_df, vocabulary_df, "term", "semi").groupBy("term").count()
    )
    sortable_term = struct(coalesce("count", lit(0)), "offset", "term")
    terms_by_window = lookup_join(terms_df, frequencies_df, "term").groupBy("window")
    sorted_terms_df = terms_by_window.agg(
        array_sort(collect_list(sortable_term)).alias("terms")
    )
    rarest = get("terms", 0)
    second_rarest = coalesce(get("terms", 1), get("terms", 0))
    return sorted_terms_df.select(
        "window",
        size("terms").alias("size"),
        rarest["term"].alias("term"),
        rarest["offset"].alias("offset"),
        second_rarest["term"].alias("partner"),
        (second_rarest["offset"] - rarest["offset"]).alias("distance"),
    )


def _match_span(excerpt: Column, window: Column) -> Column:
    """Return the length of the shortest prefix of `excerpt` that contains the window's words in order.

    Returns null if there is no such prefix or the excerpt does not start with the window's first word.
    """

    def match_word(acc: Column, word: Column) -> Column:
        n_matched = acc["found"] + (word == get(window, acc["found"])).cast("int")
        updated_acc = struct(n_matched.alias("found"), (acc["read"] + 1).alias("read"))
        return when(acc["found"] < size(window), updated_acc).otherwise(acc)

    def get_span_length(acc: Column) -> Column:
        return when(
            (acc["found"] == size(window)) & (get(excerpt, 0) == window[0]), acc["read"]
        )

    return aggregate(
        excerpt,
        struct(lit(0).alias("found"), lit(0).alias("read")),
        match_word,
        get_span_length,
    )


def _count_matched_words(matches_df: DataFrame) -> DataFrame:
    exact_matches_df = matches_df.filter("gaps = 0").select(
        "doc", "start", size("words").alias("size")
    )
    positions_df = exact_matches_df.select(
        "doc",
        explode(sequence("start", col("start") + col("size") - 1)).alias("position"),
    )
    return positions_df.groupBy("doc").agg(count_distinct("position").alias("n_hit"))


def _collect_matched_items(matches_df: DataFrame, windows_df: DataFrame) -> DataFrame:
    window_gaps_df = matches_df.groupBy("doc", "words").agg(F.min("gaps").alias("gaps"))
    item_gaps_df = (
        lookup_join(window_gaps_df, windows_df, "words", "inner")
        .groupBy("doc", "item_id")
        .agg(F.min("gaps").alias("gaps"))
    )

    def collect_item_ids(condition: Column) -> Column:
        return sort_array(collect_list(when(condition, struct("item_id")))["item_id"])

    is_exact = col("gaps") == 0
    return item_gaps_df.groupBy("doc").agg(
        collect_item_ids(is_exact).alias("item_ids"),
        collect_item_ids(~is_exact).alias("near_item_ids"),
    )


def _materialise_for_join(df: DataFrame) -> DataFrame:
    """Materialise a benchmark-side DataFrame and broadcast it if small. Otherwise the join shuffles the index."""
    return broadcast_if_small(*materialise_and_measure(df, count("*")))
