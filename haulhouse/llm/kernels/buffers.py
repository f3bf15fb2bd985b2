"""Utilities for processing text columns as flat byte arrays and hashing their substrings."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Intermediate arrays use tens of bytes of memory per byte of text.
CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_FIRST = 0xBF58476D1CE4E5B9
_MIX_SECOND = 0x94D049BB133111EB


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their n + 1 boundary offsets. Texts must not be null."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying `data`. This is the inverse of `flatten_texts`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def substrings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    view = data.data
    bounds = zip(starts.tolist(), (starts + sizes).tolist())
    return pa.array([view[start:end] for start, end in bounds], pa.binary())


def chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts. A chunk exceeds `chunk_bytes` only if it is a single text."""
    _, offsets = flatten_texts(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1,
        )
        yield texts[start:end]
        start = end


def release_free_memory() -> None:
    """Release unused Arrow and C allocator memory, which an idle worker would otherwise withhold from the JVM."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end (exclusive) indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def changes(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first value and wherever a value differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values so that every input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_FIRST)
    values = (values ^ (values >> 27)) * np.uint64(_MIX_SECOND)
    return values ^ (values >> 31)


class SubstringHashes:
    """Polynomial rolling hashes modulo 2**64 for any substring of `data`, computed from prefix sums."""

    def __init__(self, data: np.ndarray, seed: int = 0):
        base = _GOLDEN * (2 * seed + 1) % 2**64
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            np.full(len(data), base, np.uint64).cumprod() * data, out=self._sums[1:]
        )
        self._unshift = np.full(len(data) + 1, pow(base, -1, 2**64), np.uint64)
        self._unshift[0] = 1
        np.cumprod(self._unshift, out=self._unshift)

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._unshift[starts]

    def sliding(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of `length` bytes."""
        return (self._sums[length:] - self._sums[:-length]) * self._unshift[:-length]
