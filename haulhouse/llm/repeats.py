"""Exact substring deduplication using suffix arrays built by bucket-pointer refinement.

A corpus-wide suffix array does not fit on one machine, but two suffixes only need comparing if they
start with the same window. Suffixes are therefore partitioned by a key that equal windows share:

1. Split texts into segments (runs of windows with the same minimizer), keeping only keys and positions.
2. Count the keys. A segment whose key occurs nowhere else has no repeats, so its bytes are never shuffled.
3. Hash-partition the remaining segments by key into bounded-size cells. Each cell builds a suffix array
   of its segments and finds repeated windows by comparing adjacent suffixes.
4. Salt keys that are too large for one cell across several. Those cells forward one copy of each distinct
   window, re-segmented with longer anchors, until no key is oversized. Hashes are only used for
   partitioning; matches are decided by comparing bytes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    bool_or,
    ceil,
    col,
    collect_set,
    count,
    desc,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from haulhouse.llm.cluster import freeing_shuffles
from haulhouse.llm.documents import (
    document_key,
    text_bytes,
    with_struct_fields,
    join_findings,
)
from haulhouse.llm.kernels.buffers import (
    chunks,
    flatten_texts,
    sizes_to_offsets,
    concat_ranges,
    release_free_memory,
    substrings,
    true_runs,
)
from haulhouse.llm.kernels.segments import Segments, split_into_segments
from haulhouse.llm.kernels.suffixes import group_equal_windows
from haulhouse.operators.joins import lookup_join, union_all
from haulhouse.operators.lineage import discard, materialise, materialise_and_measure

MIN_REPEAT_BYTES = 200
CELL_BYTES = 1 << 19

# Limits for salting the most frequent keys when joining segments to their key counts.
_HOT_SEGMENTS, _MAX_HOT_KEYS = 20_000, 2_000

_SEGMENTS_PER_BATCH = 4_096
_SEGMENT_COLUMNS = "start int, size int, key bigint, echoes boolean, bytes binary"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "size": pa.int32()}))
_REMOVAL_RESULT_TYPE = pa.struct(
    {
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": _SPANS_TYPE,
        "kept_bytes": pa.binary(),
        "kept_text": pa.string(),
    }
)


@dataclass(frozen=True)
class _Cut:
    """Segmentation parameters for one pass; see `split_into_segments`."""

    length: int
    choices: int
    seed: int = 0

    def finer(self) -> "_Cut":
        return _Cut(self.length, max(1, self.choices // 8), self.seed + 1)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Segments]:
        return split_into_segments(data, offsets, self.length, self.choices, self.seed)


def remove_repeated_substrings(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, cell_bytes: int = CELL_BYTES
) -> DataFrame:
    """Remove every UTF-8 byte covered by a `length`-byte substring that occurs more than once.

    All occurrences are removed, including the first. Occurrences may be in the same document and may
    overlap, but never span documents. Returns every row of `docs` with the following columns, replacing
    any existing columns of the same name:

    n_bytes, n_removed: the text size and the number of bytes removed.
    removed_spans: the maximal removed ranges as (start, size), sorted by start.
    kept_bytes: the remaining bytes. kept_text: those bytes decoded, with partial characters dropped.

    Null text is treated as empty. Duplicate rows count as repeats of each other. IDs, including nulls, do
    not affect the result. Texts of any length are hashed in bounded chunks. Empty input gives empty output.
    """
    spans = find_repeated_spans(docs, length, cell_bytes)
    with freeing_shuffles(docs.sparkSession):
        spans_by_doc = materialise(
            spans.groupBy("doc").agg(
                collect_set(struct("start", "size")).alias("removed_spans")
            )
        )
    docs_with_spans = join_findings(
        docs,
        spans_by_doc,
        {"removed_spans": array().cast(from_arrow_type(_SPANS_TYPE))},
    )
    remove_spans_udf = arrow_udf(
        _remove_spans_from_batches, from_arrow_type(_REMOVAL_RESULT_TYPE)
    )
    return with_struct_fields(
        docs_with_spans, remove_spans_udf(text_bytes(), array_sort("removed_spans"))
    )


def find_repeated_spans(
    docs: DataFrame, length: int = MIN_REPEAT_BYTES, cell_bytes: int = CELL_BYTES
) -> DataFrame:
    """Return byte ranges that exactly cover the repeated windows: `doc` (document key), `start`, `size`."""
    if not 1 <= length <= cell_bytes // 2:
        raise ValueError("length must be at least 1, and a cell must hold two windows.")
    cut = _Cut(length, choices=length - length // 5)
    texts = docs.select(document_key().alias("doc"), text_bytes().alias("bytes"))
    with freeing_shuffles(docs.sparkSession):
        positions = materialise(
            texts.mapInArrow(partial(_locate_segments, cut), _segment_schema(texts))
        )
        segments, spans_per_pass = positions, []
        while True:
            keys, n_cells = _count_keys(segments, cell_bytes)
            assigned = _assign_cells(segments, keys, n_cells)
            with_bytes = (
                _fetch_bytes(assigned, texts) if segments is positions else assigned
            )
            sorted_cells = with_bytes.groupBy("cell").applyInArrow(
                _make_cell_sorter(cut), _segment_schema(with_bytes)
            )
            pass_result, n_forwarded = materialise_and_measure(
                sorted_cells, count("key")
            )
            discard(keys)
            spans_per_pass.append(
                pass_result.where("key IS NULL").select("doc", "start", "size")
            )
            if not n_forwarded:
                discard(positions)
                return union_all(spans_per_pass)
            segments, cut = pass_result.where("key IS NOT NULL"), cut.finer()


def _segment_schema(rows: DataFrame) -> StructType:
    return StructType([rows.schema["doc"], *StructType.fromDDL(_SEGMENT_COLUMNS)])


def _count_keys(segments: DataFrame, cell_bytes: int) -> tuple[DataFrame, int]:
    """Return the keys that may contain repeats, each with its salt count (`salts`), and the total cell count."""
    counts = segments.groupBy("key").agg(
        count("*").alias("segments"),
        F.sum("size").alias("key_bytes"),
        bool_or("echoes").alias("echoes"),
    )
    candidates = counts.where("segments > 1 OR echoes").withColumn(
        "salts", ceil(col("key_bytes") / cell_bytes)
    )
    keys, total_bytes = materialise_and_measure(candidates, F.sum("key_bytes"))
    return keys, max(1, math.ceil((total_bytes or 0) / cell_bytes))


def _assign_cells(segments: DataFrame, keys: DataFrame, n_cells: int) -> DataFrame:
    hot_key_rows = (
        keys.where(col("segments") >= _HOT_SEGMENTS)
        .orderBy(desc("segments"))
        .take(_MAX_HOT_KEYS)
    )
    is_hot_key = (
        col("key").isin([row.key for row in hot_key_rows]) if hot_key_rows else None
    )
    salt = pmod(xxhash64("doc", "start"), col("salts"))
    return lookup_join(
        segments, keys.select("key", "salts"), "key", "inner", is_hot_key
    ).select(
        "doc",
        "start",
        "size",
        pmod(xxhash64("key", salt), lit(n_cells)).alias("cell"),
        (col("salts") > 1).alias("salted"),
        "bytes",
    )


def _fetch_bytes(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Attach each segment's bytes. Segments are grouped by document so that each text is joined only once."""
    segments_by_doc = segments.groupBy("doc").agg(
        collect_set(struct("start", "size", "cell", "salted")).alias("segments")
    )
    joined = lookup_join(texts, segments_by_doc, "doc", "inner")
    return joined.mapInArrow(
        _slice_segments, joined.select("doc", inline("segments"), "bytes").schema
    )


def _slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Spark's built-in substring would copy the whole text once per segment.
    for batch in batches:
        data, offsets = flatten_texts(batch["bytes"])
        segments = pa.RecordBatch.from_struct_array(batch["segments"].flatten())
        parent_rows = batch["segments"].value_parent_indices().to_numpy()
        for start in range(0, len(parent_rows), _SEGMENTS_PER_BATCH):
            chunk = segments.slice(start, _SEGMENTS_PER_BATCH)
            rows = parent_rows[start : start + _SEGMENTS_PER_BATCH]
            content = substrings(
                data,
                offsets[rows] + chunk["start"].to_numpy(),
                chunk["size"].to_numpy(),
            )
            yield chunk.add_column(0, "doc", batch["doc"].take(rows)).append_column(
                "bytes", content
            )


def _locate_segments(
    cut: _Cut, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = flatten_texts(batch["bytes"])
        for segments in cut(data, offsets):
            yield _rows(
                batch["doc"].take(segments.text),
                segments.position - offsets[segments.text],
                segments.size,
                segments,
            )


def _make_cell_sorter(cut: _Cut):
    return lambda cell: pa.Table.from_batches(list(_sort_cell(cut, cell)))


def _sort_cell(cut: _Cut, cell: pa.Table) -> Iterator[pa.RecordBatch]:
    """Yield a cell's repeated ranges (rows with a null key), then the segments forwarded to the next pass."""
    doc = cell["doc"].combine_chunks()
    start = cell["start"].to_numpy()
    # Deduplicate segments before building the suffix array, weighting each by its count.
    encoded = cell["bytes"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    counts = np.bincount(codes)
    rows_by_code = np.argsort(codes, kind="stable")
    code_offsets = sizes_to_offsets(counts)[:-1]
    data, offsets = flatten_texts(encoded.dictionary)
    code_at = np.repeat(np.arange(len(counts)), np.diff(offsets))
    order, group_starts = group_equal_windows(
        data, np.arange(len(data)) + cut.length <= offsets[code_at + 1], cut.length
    )

    occurrences = np.add.reduceat(counts[code_at[order]], group_starts)
    span_starts, sizes = _covered_ranges(
        order[np.repeat(occurrences > 1, np.diff(group_starts, append=len(order)))],
        cut.length,
    )
    span_codes = code_at[span_starts]
    rows = rows_by_code[concat_ranges(code_offsets[span_codes], counts[span_codes])]
    shifts = np.repeat(span_starts - offsets[span_codes], counts[span_codes])
    yield _rows(
        doc.take(rows), start[rows] + shifts, np.repeat(sizes, counts[span_codes])
    )

    # A salted key spans several cells, so the first window of each group must still be compared across cells.
    first_rows = rows_by_code[code_offsets]
    first_windows = np.minimum.reduceat(order, group_starts)
    span_starts, sizes = _covered_ranges(
        first_windows[cell["salted"].to_numpy()[first_rows[code_at[first_windows]]]],
        cut.length,
    )
    rows = first_rows[code_at[span_starts]]
    pending_data, pending_offsets = flatten_texts(substrings(data, span_starts, sizes))
    shifts = (
        start[rows] + span_starts - offsets[code_at[span_starts]] - pending_offsets[:-1]
    )
    for segments in cut.finer()(pending_data, pending_offsets):
        content = substrings(pending_data, segments.position, segments.size)
        yield _rows(
            doc.take(rows[segments.text]),
            segments.position + shifts[segments.text],
            segments.size,
            segments,
            content,
        )


def _covered_ranges(
    window_starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and size of the byte range covered by each run of consecutive windows."""
    starts, ends = true_runs(np.bincount(window_starts) > 0)
    return starts, ends - starts + length - 1


def _rows(
    doc: pa.Array,
    start: np.ndarray,
    size: np.ndarray,
    segments: Segments | None = None,
    content: pa.Array | None = None,
) -> pa.RecordBatch:
    nulls = pa.nulls(len(doc))
    return pa.record_batch(
        {
            "doc": doc,
            "start": pa.array(start, pa.int32()),
            "size": pa.array(size, pa.int32()),
            "key": (
                nulls.cast(pa.int64()) if segments is None else pa.array(segments.key)
            ),
            "echoes": (
                nulls.cast(pa.bool_())
                if segments is None
                else pa.array(segments.echoes)
            ),
            "bytes": (nulls if content is None else content).cast(pa.binary()),
        }
    )


def _remove_spans_from_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for texts, sorted_spans in batches:
        spans = (row.as_py() for row in sorted_spans)
        for chunk in chunks(texts):
            yield pa.array(
                [_remove_spans(text, next(spans)) for text in chunk.to_pylist()],
                _REMOVAL_RESULT_TYPE,
            )
    release_free_memory()


def _remove_spans(text: bytes, sorted_spans: list[dict]) -> tuple:
    merged_spans, kept_parts, end = [], [], 0
    for span in sorted_spans:
        if span["start"] > end or not merged_spans:
            kept_parts.append(text[end : span["start"]])
            merged_spans.append({"start": span["start"]})
        end = max(end, span["start"] + span["size"])
        merged_spans[-1]["size"] = end - merged_spans[-1]["start"]
    kept_parts.append(text[end:])
    kept_text = "".join(part.decode(errors="ignore") for part in kept_parts)
    return (
        len(text),
        sum(span["size"] for span in merged_spans),
        merged_spans,
        b"".join(kept_parts),
        kept_text,
    )
