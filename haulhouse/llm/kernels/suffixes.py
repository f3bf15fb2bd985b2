"""Depth-limited suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from haulhouse.llm.kernels.buffers import changes

# Suffixes are initially bucketed by their leading q-gram. This value of q fills one machine word.
Q = 8

# Approximate number of suffixes in each batch of buckets refined together.
_BATCH_SIZE = 1 << 14


class BucketPointers:
    """The suffixes of a text, grouped into buckets that are refined in place.

    order: the suffix positions, grouped by bucket, with buckets in lexicographic order.
    pointer: for each suffix, the index in `order` where its bucket starts, which serves as the bucket id.
    shared: for each suffix, the known common prefix length of its bucket, in bytes.

    The text is treated as if it were padded with infinitely many zero bytes.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.depth, self.end = depth, len(text)
        padded = np.concatenate([text, np.zeros(Q, np.uint8)])
        qgrams = np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64)
        self.order = np.argsort(qgrams)
        self.pointer = np.full(len(text) + 1, -1, np.int32)
        self.shared = np.full(len(text) + 1, depth, np.int32)
        self.open_slots = self._split(np.arange(len(text)), qgrams[self.order], Q)

    def refine(self, slots: np.ndarray) -> None:
        """Refine the complete buckets in `slots` until each has one suffix or a common prefix of `depth` bytes.

        Each bucket is sorted by the pointers of the suffixes that start right after its common prefix. Those
        pointers reflect all earlier updates, so each step extends the prefix by the depth they have reached.
        """
        while len(slots):
            suffixes = self.order[slots]
            prefix_lengths = self.shared[suffixes]
            next_suffixes = np.minimum(suffixes + prefix_lengths, self.end)
            keys = (self.pointer[suffixes].astype(np.int64) << 32) + self.pointer[
                next_suffixes
            ]
            sort_order = np.argsort(keys, kind="stable")
            self.order[slots] = suffixes[sort_order]
            slots = self._split(
                slots,
                keys[sort_order],
                (prefix_lengths + self.shared[next_suffixes])[sort_order],
            )

    def _split(
        self,
        slots: np.ndarray,
        sorted_keys: np.ndarray,
        prefix_lengths: np.ndarray | int,
    ) -> np.ndarray:
        """Create a bucket for each run of equal keys and return the slots that need further refinement."""
        bucket_starts = np.flatnonzero(changes(sorted_keys))
        sizes = np.diff(bucket_starts, append=len(slots))
        prefix_lengths = np.where(
            np.repeat(sizes == 1, sizes), self.depth, prefix_lengths
        )
        suffixes = self.order[slots]
        self.pointer[suffixes] = np.repeat(slots[bucket_starts], sizes)
        self.shared[suffixes] = prefix_lengths
        return slots[prefix_lengths < self.depth]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of `text`, sorted by at least the first `depth` bytes of each suffix."""
    buckets = BucketPointers(text, depth)
    slots = buckets.open_slots
    bucket_starts = np.flatnonzero(changes(buckets.pointer[buckets.order[slots]]))
    for batch in np.split(slots, bucket_starts[changes(bucket_starts // _BATCH_SIZE)]):
        buckets.refine(batch)
    return buckets.order


def group_equal_windows(
    text: np.ndarray, is_start: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Group identical windows of `length` bytes, considering only start positions where `is_start` is true.

    Returns the window positions in suffix order, and the start index of each group in that array.
    """
    order = suffix_array(text, length)
    order = order[is_start[order]]
    windows = sliding_window_view(text, length)
    is_group_start = np.ones(len(order), bool)
    candidates = np.flatnonzero(~changes(text[order + length - 1]))
    for batch in np.array_split(candidates, len(candidates) // _BATCH_SIZE + 1):
        is_group_start[batch] = (
            windows[order[batch]] != windows[order[batch - 1]]
        ).any(axis=1)
    return order, np.flatnonzero(is_group_start)
