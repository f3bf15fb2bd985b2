"""Split texts into overlapping segments so that identical windows fall into segments with the same key."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from haulhouse.llm.kernels.buffers import SubstringHashes, changes

# Number of windows hashed per batch. This also bounds the segment size.
_STRIDE = 1 << 16


class Segments(NamedTuple):
    """Runs of consecutive windows that share a minimizer.

    text: index of the source text. position: start offset in the flattened data. size: length in bytes.
    key: the minimizer, i.e. the smallest k-mer hash in each of the segment's windows.
    echoes: whether the minimizer repeats in the segment. If not, the segment has no duplicate windows.
    """

    text: np.ndarray
    position: np.ndarray
    size: np.ndarray
    key: np.ndarray
    echoes: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, n_kmers: int, seed: int
) -> Iterator[Segments]:
    """Assign every window of `length` bytes in each text to exactly one segment.

    A window contains `n_kmers` substrings (k-mers) of `length - n_kmers + 1` bytes, and its key is their
    minimizer (Roberts et al., 2004). Fewer k-mers per window give shorter segments and more selective keys.
    """
    start_limits = offsets[1:] - length + 1
    for base in range(0, len(data) - length + 1, _STRIDE):
        kmer_hashes = SubstringHashes(
            data[base : base + _STRIDE + length - 1], seed
        ).sliding(length - n_kmers + 1)
        keys = _sliding_minimum(kmer_hashes, n_kmers)
        is_start = changes(keys)
        for boundaries in (offsets, start_limits):
            is_start[
                boundaries[
                    slice(*np.searchsorted(boundaries, [base, base + len(keys)]))
                ]
                - base
            ] = True
        starts = np.flatnonzero(is_start)
        sizes = np.diff(starts, append=len(keys)) + length - 1
        is_repeat = (
            np.concatenate([[False], kmer_hashes[n_kmers:] == keys[:-1]]) & ~is_start
        )
        text_indices = np.searchsorted(offsets, base + starts, "right") - 1
        in_bounds = base + starts < start_limits[text_indices]
        fields = (
            text_indices,
            base + starts,
            sizes,
            keys[starts].view(np.int64),
            np.logical_or.reduceat(is_repeat, starts),
        )
        yield Segments(*(values[in_bounds] for values in fields))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
