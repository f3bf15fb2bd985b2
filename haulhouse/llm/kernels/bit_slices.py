"""Bit-sliced Hamming distance search that compares a fingerprint with 64 others at a time."""

import numpy as np

BITS = 64
_ALL = np.uint64(2**64 - 1)

# Number of bit planes to process between early-termination checks.
_PLANES_PER_CHECK = 8


class BitSlices:
    """Fingerprints in bit-sliced layout: bit j of `planes[p, b]` is bit p of fingerprint 64 * b + j."""

    def __init__(self, fingerprints: np.ndarray):
        self.count = len(fingerprints)
        bits = _unpack_bits(fingerprints).T
        padded = np.ascontiguousarray(np.pad(bits, ((0, 0), (0, -self.count % BITS))))
        self.planes = np.packbits(padded, axis=1, bitorder="little").view("<u8")
        self._spread = np.ascontiguousarray(bits * _ALL)

    def within(
        self, probes: np.ndarray, candidate_starts: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (probe, candidate) index pairs with a Hamming distance of at most `radius`.

        Each probe is compared with the rows at or after its index in `candidate_starts`.

        Each lane has a bit-sliced counter, biased to overflow when the distance exceeds the radius.
        A carry-save adder accumulates two planes at a time. A block is pruned once all of its lanes
        have overflowed.
        """
        n_blocks = self.planes.shape[1]
        index, block = np.nonzero(
            np.arange(n_blocks) >= candidate_starts[:, None] // BITS
        )
        probe = probes[index]
        rejected = _low_bits_mask(
            candidate_starts[index] - BITS * block
        ) | ~_low_bits_mask(self.count - BITS * block)
        width = max(1, radius.bit_length())
        bias = 2**width - 1 - radius
        counter = [
            np.full(len(block), _ALL * np.uint64(bias >> bit & 1))
            for bit in range(width)
        ]
        for plane in range(0, BITS, 2):
            first, second = (
                self.planes[p][block] ^ self._spread[p][probe]
                for p in (plane, plane + 1)
            )
            partial_sum = first ^ second
            counter[0], carry = counter[0] ^ partial_sum, (first & second) | (
                counter[0] & partial_sum
            )
            for bit in range(1, width):
                counter[bit], carry = counter[bit] ^ carry, counter[bit] & carry
            rejected |= carry
            if (plane + 2) % _PLANES_PER_CHECK == 0:
                active = np.flatnonzero(rejected != _ALL)
                probe, block, rejected, *counter = (
                    values[active] for values in (probe, block, rejected, *counter)
                )
                if not len(active):
                    break
        pair, lane = np.nonzero(_unpack_bits(~rejected))
        return probe[pair], BITS * block[pair] + lane


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _low_bits_mask(counts: np.ndarray) -> np.ndarray:
    return np.where(
        counts >= BITS, _ALL, ~(_ALL << counts.clip(0, BITS - 1).astype(np.uint64))
    )
