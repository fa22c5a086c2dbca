"""Bit-sliced Hamming distance search over the 64-bit fingerprints in a batch of buckets.

Fingerprints are transposed into bit planes: each machine word holds the same bit of 64 fingerprints, a *block*. One XOR
compares that bit of a query with the whole block, and bitwise adders accumulate 64 distances in parallel.
"""

from __future__ import annotations

import numpy as np

from regiscale.llm import batches

FINGERPRINT_BITS = 64
LANES = 64

_ALL_LANES_MASK = np.uint64(2**LANES - 1)
_LOW_LANE_MASKS = np.array([2**count - 1 for count in range(LANES + 1)], np.uint64)
_PLANES_BETWEEN_CHECKS = 8


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose so that lane ``i`` of ``planes[bit, block]`` holds that bit of fingerprint ``block * LANES + i``."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    transposed = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(transposed, axis=1, bitorder="little").view(np.uint64)


def find_hamming_pairs(
    fingerprints: np.ndarray, bucket_sizes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs ``i < j`` of fingerprints in the same bucket within Hamming distance ``radius``."""
    planes = to_bit_planes(fingerprints)
    starts = np.arange(len(fingerprints)) + 1
    ends = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    block_counts = np.where(starts < ends, (ends - 1) // LANES - starts // LANES + 1, 0)
    queries, blocks = np.repeat(starts - 1, block_counts), batches.concat_ranges(
        starts // LANES, block_counts
    )

    def mask_lanes_before(positions: np.ndarray) -> np.ndarray:
        return _LOW_LANE_MASKS[np.clip(positions - blocks * LANES, 0, LANES)]

    rejected = mask_lanes_before(starts[queries]) | ~mask_lanes_before(ends[queries])
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    counter_bits = max(1, radius.bit_length())
    bias = 2**counter_bits - 1 - radius
    counters = [
        np.full(len(queries), _ALL_LANES_MASK * np.uint64(bias >> bit & 1))
        for bit in range(counter_bits)
    ]
    for first_plane in range(0, FINGERPRINT_BITS, _PLANES_BETWEEN_CHECKS):
        query_bits = fingerprints[queries].view(np.int64)
        for plane in range(first_plane, first_plane + _PLANES_BETWEEN_CHECKS, 2):
            a, b = (
                planes[p][blocks] ^ (-(query_bits >> p & 1)).view(np.uint64)
                for p in (plane, plane + 1)
            )
            counters[0], carry = _carry_save_add(counters[0], a, b)
            for bit in range(1, counter_bits):
                counters[bit], carry = counters[bit] ^ carry, counters[bit] & carry
            rejected |= carry
        active = np.flatnonzero(rejected != _ALL_LANES_MASK)
        queries, blocks, rejected = queries[active], blocks[active], rejected[active]
        counters = [counter[active] for counter in counters]
    pair_idx, lanes = np.nonzero(_unpack_bits(~rejected))
    return queries[pair_idx], blocks[pair_idx] * LANES + lanes


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add three bits in each lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, a & b | partial_sum & c


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )
