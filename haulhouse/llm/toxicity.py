"""A toxicity classifier: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

Word stems are also used as features, to match inflected forms not seen in training. Features are binary
and are not normalised by text length, so an abusive passage is not diluted by the rest of a long document.
L1 regularisation keeps the weights sparse; they are broadcast, and scoring takes one pass over the
documents without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, struct, xxhash64

from haulhouse.llm.cluster import broadcast
from haulhouse.llm.documents import text_bytes
from haulhouse.llm.kernels.buffers import chunks, sizes_to_offsets
from haulhouse.llm.kernels.ftrl import (
    STEM_BYTES,
    WORD_PATTERNS,
    Ftrl,
    distinct_pairs,
    hashed_features,
    sigmoid,
)
from haulhouse.operators.joins import broadcast_if_small
from haulhouse.operators.lineage import discard, materialise_and_measure

THRESHOLD = 0.7

# The training sample must fit in one task, so cap its documents and total features (4 bytes each).
MAX_EXAMPLES = 20_000
MAX_SAMPLE_FEATURES = 24_000_000

# Maximum number of weights in a model (8 bytes each).
MAX_WEIGHTS = 1 << 20

# A bitmap over the low hash bits filters out most unweighted features before the binary search.
_BITMAP_SIZE = 1 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: sorted feature hashes (`features`), their `weights` and the `bias`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add a `score` from 0 to 1 for each full text, and `predicted`, which is 1 if `score >= threshold`.

        Existing columns with those names are replaced. Only the text is read, so duplicate rows and null IDs
        are scored normally. Null or empty text is scored by the bias alone. Empty input gives empty output.
        """
        model = broadcast(docs.sparkSession, self)

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate([[], *map(model.value.probabilities, chunks(texts))])
            )

        scored = docs.withColumn(
            "score", arrow_udf(score_batch, "double")(text_bytes())
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of `docs` that score below `threshold`, unchanged."""
        scored = self.score(docs.select("text", struct("*").alias("row")), threshold)
        return scored.filter("predicted = 0").select("row.*")

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        rows, features = hashed_features(texts, WORD_PATTERNS, STEM_BYTES)
        bitmap = np.zeros(_BITMAP_SIZE, bool)
        bitmap[self.features & (_BITMAP_SIZE - 1)] = True
        is_candidate = bitmap.take(features & (_BITMAP_SIZE - 1))
        rows, features = distinct_pairs(rows[is_candidate], features[is_candidate])
        has_weight, indices = _search_sorted(self.features, features)
        return sigmoid(
            self.bias + np.bincount(rows[has_weight], self.weights[indices], len(texts))
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    optimiser: Ftrl = Ftrl(),
    max_examples: int = MAX_EXAMPLES,
    max_sample_features: int = MAX_SAMPLE_FEATURES,
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Up to `max_examples` distinct examples are sampled in hash order, capped at `max_sample_features` total
    features, so the sample does not depend on partitioning. Features that occur in only one example get no
    weight. Null IDs and null labels are excluded, and an ID with both labels is treated as toxic.
    With no training examples, every text scores 0.5.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int")).alias("toxic"))
        .filter("toxic IN (0, 1)")
    )
    labelled = doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    sample, size = materialise_and_measure(
        labelled.orderBy(xxhash64("doc_id")).limit(max_examples), count("*")
    )
    texts = docs.select("doc_id", text_bytes().alias("text")).join(
        broadcast_if_small(sample, size), "doc_id"
    )
    features = arrow_udf(_extract_features, "array<int>")("text")
    examples = texts.select(
        xxhash64("doc_id", "text").alias("draw"), "toxic", features.alias("features")
    )
    sorted_examples = examples.distinct().repartition(1).sortWithinPartitions("draw")
    fit = partial(_fit, optimiser, max_examples, max_sample_features)
    weights = dict(
        sorted_examples.mapInArrow(fit, "feature bigint, weight float").collect()
    )
    discard(sample)
    bias = weights.pop(None, 0.0)
    return ToxicityModel(
        np.array(list(weights), np.uint32),
        np.array(list(weights.values()), np.float32),
        bias,
    )


def _extract_features(texts: pa.Array) -> pa.Array:
    feature_arrays = [pa.array([], pa.list_(pa.int32()))]
    for chunk in chunks(texts):
        rows, features = distinct_pairs(
            *hashed_features(chunk, WORD_PATTERNS, STEM_BYTES)
        )
        offsets = sizes_to_offsets(np.bincount(rows, minlength=len(chunk)))
        feature_arrays.append(
            pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), features.view(np.int32)
            )
        )
    return pa.concat_arrays(feature_arrays)


def _fit(
    optimiser: Ftrl, max_examples: int, room: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit the model and yield the bias (a row with a null feature), then the nonzero weights sorted by feature."""
    # A single large buffer is released to the OS when freed; the worker would retain thousands of small ones.
    sample = np.empty(room, np.uint32)
    offsets = [0]
    labels = []
    for batch in batches:
        for label, features in zip(batch["toxic"].to_pylist(), batch["features"]):
            if len(labels) < max_examples and offsets[-1] + len(features) <= room:
                offsets.append(offsets[-1] + len(features))
                sample[offsets[-2] : offsets[-1]] = features.values.to_numpy()
                labels.append(label)
    vocabulary = _duplicate_values(sample[: offsets[-1]])
    examples = []
    for start, end in pairwise(offsets):
        _, indices = _search_sorted(vocabulary, sample[start:end])
        sample[start : start + len(indices)] = indices
        examples.append(sample[start : start + len(indices)])
    weights = optimiser.fit(examples, np.array(labels), len(vocabulary))
    nonzero_indices = np.flatnonzero(weights[:-1])
    if len(nonzero_indices) > MAX_WEIGHTS:
        raise ValueError(
            f"The model has {len(nonzero_indices)} weights, too many to broadcast. Raise l1."
        )
    features = pa.array([None, *vocabulary[nonzero_indices].tolist()], pa.int64())
    yield pa.record_batch(
        {
            "feature": features,
            "weight": np.append(weights[-1], weights[nonzero_indices]),
        }
    )


def _duplicate_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_duplicate = values[1:] == values[:-1]
    is_duplicate[1:] &= ~is_duplicate[:-1]
    return values[1:][is_duplicate]


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `values` present in `sorted_array`, and their indices in it."""
    indices = np.searchsorted(sorted_array, values)
    found = indices < len(sorted_array)
    found[found] = sorted_array[indices[found]] == values[found]
    return found, indices[found]
