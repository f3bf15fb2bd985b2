"""Hashed word features and FTRL-proximal logistic regression (McMahan et al., 2013)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from haulhouse.llm.kernels.buffers import (
    SubstringHashes,
    flatten_texts,
    mix_bits,
    true_runs,
)

# Word offsets relative to a feature's first word: unigrams, bigrams, and skip-grams that skip one or two words.
WORD_PATTERNS = ((), (1,), (2,), (3,))

# Word prefixes of these byte lengths are also used as features, so that inflected forms share a weight.
STEM_BYTES = (5, 6)

# Byte lookup table that lowercases A to Z and maps ASCII control characters, whitespace and punctuation to 0.
_CASE_FOLD_TABLE = np.array(
    [
        bytes([b]).lower()[0] if b > 127 or bytes([b]).isalnum() else 0
        for b in range(256)
    ],
    np.uint8,
)


def hashed_features(
    texts: pa.Array, patterns: Sequence[Sequence[int]], stem_bytes: Sequence[int] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and 32-bit feature hash for each occurrence of a word pattern or stem."""
    data, offsets = flatten_texts(texts)
    normalised = np.insert(_CASE_FOLD_TABLE.take(data), offsets[1:], 0)
    starts, ends = true_runs(normalised > 0)
    hasher = SubstringHashes(normalised)
    word_hashes = mix_bits(hasher.between(starts, ends))
    words_per_text = np.diff(np.searchsorted(starts, offsets + np.arange(len(offsets))))
    text_indices = np.repeat(np.arange(len(texts), dtype=np.int32), words_per_text)
    features = []
    for pattern in patterns:
        max_offset = max(pattern, default=0)
        count = max(0, len(word_hashes) - max_offset)
        hashes = word_hashes[:count]
        for offset in pattern:
            hashes = mix_bits(
                hashes * np.uint64(2 * offset + 1)
                + word_hashes[offset : offset + count]
            )
        same_text = text_indices[:count] == text_indices[max_offset:]
        features.append(
            (text_indices[:count][same_text], hashes.astype(np.uint32)[same_text])
        )
    for length in stem_bytes:
        long_word_indices = np.flatnonzero(ends - starts >= length)
        stem_starts = starts[long_word_indices]
        stem_hashes = mix_bits(~hasher.between(stem_starts, stem_starts + length))
        features.append(
            (text_indices[long_word_indices], stem_hashes.astype(np.uint32))
        )
    return tuple(map(np.concatenate, zip(*features)))


def distinct_pairs(
    text_indices: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (text index, feature) pairs and sort them by text index."""
    pairs = np.sort(text_indices.astype(np.int64) << 32 | features)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs.astype(np.uint32)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-proximal optimiser with per-coordinate learning rate alpha / (beta + sqrt(sum of squared gradients)).

    l1: L1 regularisation strength. A weight is exactly 0 until its accumulated gradient exceeds this.
    dropout: the fraction of an example's features dropped in each update, so that each is predictive on its own.
    """

    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 40.0
    l2: float = 0.0
    dropout: float = 0.3
    steps: int = 100_000
    max_epochs: int = 40

    def fit(
        self, examples: Sequence[np.ndarray], labels: np.ndarray, n_features: int
    ) -> np.ndarray:
        """Train for about `steps` updates and return the feature weights followed by the bias.

        Each example is an array of distinct feature indices, each with an implicit value of 1.
        """
        z_sums = np.zeros(n_features + 1, np.float32)
        n_sums = np.zeros(n_features + 1, np.float32)
        rng = np.random.default_rng(0)
        for _ in range(
            min(self.max_epochs, math.ceil(self.steps / max(1, len(examples))))
        ):
            for index in rng.permutation(len(examples)):
                active = np.append(
                    examples[index][rng.random(len(examples[index])) >= self.dropout],
                    n_features,
                )
                z, n = z_sums[active], n_sums[active]
                weights = self._weights(z, n)
                gradient = float(sigmoid(weights.sum())) - float(labels[index])
                n_sums[active] = updated_n = n + gradient**2
                z_sums[active] = (
                    z
                    + gradient
                    - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
                )
        return self._weights(z_sums, n_sums)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
