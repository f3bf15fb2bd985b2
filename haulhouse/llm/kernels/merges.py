"""Encode pre-tokenized pieces as token ids, caching the result for each distinct piece."""

import heapq
from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from haulhouse.llm.kernels.buffers import (
    SubstringHashes,
    texts_from_buffers,
    flatten_texts,
    mix_bits,
)
from haulhouse.llm.kernels.pieces import PreTokenizer

# A full cache holds about two million pieces and uses about 100 MB per Python worker.
_CACHE_BYTES, _SLOT_BITS = 48 << 20, 22

_ID_BYTES = 4


def merge_pairs(ranks: Mapping[bytes, int], piece: bytes) -> list[int]:
    """Apply BPE merges until none remain and return the token ids. The lowest rank goes first, leftmost on ties."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    # Parts are indexed by start offset. A part's end is set to 0 once it is merged into the previous part.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size - 1))
    heap = [
        (ranks[pair], i, i + 1, i + 2)
        for i in range(size - 1)
        if (pair := piece[i : i + 2]) in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if start and (rank := ranks.get(piece[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < size:
            prev_starts[end] = start
            if (rank := ranks.get(piece[start : ends[end]])) is not None:
                heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(ends) if end]


class _BytesPool:
    """Byte strings stored contiguously in buffers that grow by doubling. Index 0 is the empty string."""

    def __init__(self):
        self._data = np.zeros(0, np.uint8)
        self._offsets = np.zeros(2, np.int64)
        self.count = 1

    @property
    def n_bytes(self) -> int:
        return self._offsets[self.count]

    def take(self, indices: np.ndarray) -> pa.Array:
        return texts_from_buffers(self._data, self._offsets[: self.count + 1]).take(
            indices
        )

    def extend(self, data: np.ndarray, offsets: np.ndarray) -> None:
        self._data = _write_to_buffer(self._data, self.n_bytes, data)
        self._offsets = _write_to_buffer(
            self._offsets, self.count, self.n_bytes + offsets
        )
        self.count += len(offsets) - 1


def _write_to_buffer(buffer: np.ndarray, offset: int, values: np.ndarray) -> np.ndarray:
    if offset + len(values) > len(buffer):
        existing = buffer[:offset]
        buffer = np.empty(2 * (offset + len(values)), buffer.dtype)
        buffer[:offset] = existing
    buffer[offset : offset + len(values)] = values
    return buffer


class _PieceCache:
    """Direct-mapped cache from pieces to packed token ids. It is cleared when full.

    Each piece hashes to one slot, which holds the pool index of the last piece written to it. Hits are
    verified by comparing bytes, so lookups are vectorised and need no Python object per piece.
    """

    def __init__(self, encode_piece: Callable[[bytes], Sequence[int]]):
        self._encode_piece = encode_piece
        self._slots = None

    def packed_ids(self, unique_pieces: pa.Array) -> pa.Array:
        if (
            self._slots is None
            or self._pieces.n_bytes + self._ids.n_bytes > _CACHE_BYTES
        ):
            self._slots, self._pieces, self._ids = (
                np.zeros(2**_SLOT_BITS, np.int32),
                _BytesPool(),
                _BytesPool(),
            )
        data, offsets = flatten_texts(unique_pieces)
        slots = (
            mix_bits(SubstringHashes(data).between(offsets[:-1], offsets[1:]))
            >> (64 - _SLOT_BITS)
        ).view(np.int64)
        pool_indices = self._slots[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._pieces.take(pool_indices), unique_pieces)
        ).to_numpy()
        self._slots[slots[misses]] = pool_indices[misses] = (
            self._pieces.count + np.arange(len(misses))
        )

        new_pieces = unique_pieces.take(misses)
        ids = []
        id_offsets = [0]
        for piece in new_pieces.to_numpy(zero_copy_only=False):
            ids += self._encode_piece(piece)
            id_offsets.append(len(ids))
        self._pieces.extend(*flatten_texts(new_pieces))
        self._ids.extend(
            np.array(ids, np.int32).view(np.uint8), _ID_BYTES * np.array(id_offsets)
        )
        return self._ids.take(pool_indices)


class PieceEncoder:
    """Encodes texts piece by piece. Broadcast the encoder so that each worker reuses its cache across tasks."""

    def __init__(self, encode_piece: Callable[[bytes], Sequence[int]]):
        self._splitter = PreTokenizer()
        self._cache = _PieceCache(encode_piece)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text in a chunk. Texts must be valid UTF-8 and not null."""
        data, offsets = flatten_texts(texts)
        boundaries = self._splitter.boundaries(data, offsets)
        pieces = texts_from_buffers(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_texts(
            self._cache.packed_ids(pieces.dictionary).take(pieces.indices)
        )
        text_offsets = id_offsets[np.searchsorted(boundaries, offsets)] // _ID_BYTES
        return pa.ListArray.from_arrays(
            pa.array(text_offsets, pa.int32()), ids.view(np.int32)
        )
