"""Binary quantisation of randomly rotated unit vectors, based on Gao and Long, "RaBitQ" (2024).

The signs of a rotated unit vector x define a unit vector s. For any unit vector y, <s, y> / <s, x> is an
unbiased estimate of <x, y>, with an error bound derived from the stored correction factor <s, x>.
"""

import math
from typing import NamedTuple

import numpy as np

# The query vector is quantised to 2**_LEVEL_BITS levels. Stochastic rounding keeps the estimate unbiased.
_LEVEL_BITS = 4
_MIDDLE_LEVEL = (2**_LEVEL_BITS - 1) / 2

# Vectors are padded to a multiple of this many dimensions.
_WORD_BITS = 64


class QuantisedVectors(NamedTuple):
    """One row per vector: packed `signs`, their correction `factor`, packed `levels` and the quantisation `step`."""

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    step: np.ndarray


def random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Return a uniformly random isometry into the padded dimensions, as a matrix with orthonormal rows."""
    padded_dimensions = math.ceil(dimensions / _WORD_BITS) * _WORD_BITS
    q, r = np.linalg.qr(
        np.random.default_rng([seed, 0]).standard_normal(
            (padded_dimensions, dimensions)
        )
    )
    return (q * np.sign(np.diag(r))).T


def encode(rotated: np.ndarray, seed: int) -> QuantisedVectors:
    magnitudes = np.abs(rotated)
    step = magnitudes.max(axis=1) / _MIDDLE_LEVEL
    dither = np.random.default_rng([seed, 1]).random(rotated.shape[1])
    levels = (
        (rotated / step[:, None] + _MIDDLE_LEVEL + dither)
        .clip(0, 2 * _MIDDLE_LEVEL)
        .astype(np.uint8)
    )
    return QuantisedVectors(
        signs=np.packbits(rotated > 0, axis=1),
        factor=(magnitudes.sum(axis=1) / math.sqrt(rotated.shape[1])).astype(
            np.float32
        ),
        levels=levels[:, ::2] << _LEVEL_BITS | levels[:, 1::2],
        step=step.astype(np.float32),
    )


class InnerProductEstimator:
    """Estimates inner products between vectors using only their quantised codes."""

    def __init__(self, codes: QuantisedVectors):
        signs = np.unpackbits(codes.signs, axis=1).astype(np.float32) * 2 - 1
        levels = np.stack(np.divmod(codes.levels, 2**_LEVEL_BITS), axis=2).reshape(
            signs.shape
        )
        self._codes = codes
        self._dimensions = signs.shape[1]
        self._corrected = signs / (codes.factor[:, None] * math.sqrt(self._dimensions))
        self._rounded = (levels.astype(np.float32) - _MIDDLE_LEVEL) * codes.step[
            :, None
        ]

    def estimates(self, probes: np.ndarray, candidates: slice) -> np.ndarray:
        return self._rounded[probes] @ self._corrected[candidates].T

    def may_reach(
        self, probes: np.ndarray, candidates: slice, threshold: float, z_score: float
    ) -> np.ndarray:
        """Return a mask of the pairs whose upper confidence bound is at least `threshold`.

        For a pair at the threshold, the false negative probability is at most about exp(-z_score**2 / 2).
        """
        squared_factor = self._codes.factor[candidates] ** 2
        sign_variance = (1 - squared_factor).clip(0) * (
            (1 - max(threshold, 0) ** 2) / (self._dimensions - 1)
        )
        rounding_variance = self._codes.step[probes, None] ** 2 / 4
        std_error = np.sqrt((sign_variance + rounding_variance) / squared_factor)
        return self.estimates(probes, candidates) + z_score * std_error >= threshold
