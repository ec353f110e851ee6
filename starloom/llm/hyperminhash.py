"""HyperMinHash sketches of sets of 64-bit hashes (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

A hash's high bits select its bucket. Each bucket's register stores its minimum hash as a 16-bit
floating-point number: the count of leading zeros, and the mantissa bits that follow the first set bit.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np

from starloom.llm.arrays import mix64

BUCKET_BITS, MANTISSA_BITS = 7, 10
BUCKETS = 1 << BUCKET_BITS
# Four registers form one 64-bit band. Sets of similarity 0.8 share no band with probability about 1 in 20 million.
NUM_BANDS = BUCKETS // 4
# Number of hash bits used after the bucket bits: as many as a double can represent exactly.
_VALUE_BITS = 53
_BUCKET_STARTS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
# Column b is the probe order for finding a register to copy when bucket b is empty.
_DENSIFICATION_ORDER = (
    mix64(np.arange(BUCKETS * BUCKETS, dtype=np.uint64))
    .reshape(BUCKETS, BUCKETS)
    .argsort(axis=0)
)


def sketch(hash_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one row of registers per sorted hash set. The register of an empty bucket is 0."""
    min_hashes = np.tile(~_BUCKET_STARTS, (len(hash_sets), 1))
    for row, hashes in zip(min_hashes, hash_sets):
        if len(hashes):
            hashes.take(hashes.searchsorted(_BUCKET_STARTS), out=row, mode="clip")
    values = (min_hashes ^ _BUCKET_STARTS) >> np.uint64(64 - BUCKET_BITS - _VALUE_BITS)
    fractions, exponents = np.frexp(np.maximum(values, 1).astype(np.float64))
    leading_zeros = _VALUE_BITS - exponents
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    is_filled = values < 1 << _VALUE_BITS
    return np.where(
        is_filled, (leading_zeros + 1) << MANTISSA_BITS | mantissas, 0
    ).astype(np.uint16)


def band_values(registers: np.ndarray) -> np.ndarray:
    """Return the LSH bands for sketches of non-empty sets.

    Empty buckets are first filled from another bucket's register (Shrivastava, "Optimal densification", 2017);
    otherwise all short texts would collide on their empty bands.
    """
    densified = registers.copy()
    rows, buckets = np.nonzero(registers == 0)
    for source_buckets in _DENSIFICATION_ORDER:
        densified[rows, buckets] = fill_values = registers[
            rows, source_buckets[buckets]
        ]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
    return densified.view(np.uint64)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """Return one LSH key per band. Two sketches share a key if they match in that band."""
    return (mix64(band_values(registers)) + np.arange(NUM_BANDS, dtype=np.uint64)).view(
        np.int64
    )


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity as the fraction of non-empty buckets that match, corrected for random collisions."""
    num_filled = np.count_nonzero(left | right, axis=1)
    num_matches = num_filled - np.count_nonzero(left != right, axis=1)
    return (num_matches - expected_collisions(left_sizes, right_sizes)) / np.maximum(
        num_filled, 1
    )


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of equal registers in the sketches of disjoint, non-empty sets.

    A bucket's minimum hash x is roughly exponentially distributed, with the set's size per bucket as its rate.
    Its register value covers a range of hashes whose average width is x / (2 ln 2 * 2**MANTISSA_BITS).
    """
    left_rate = left_sizes / BUCKETS
    right_rate = right_sizes / BUCKETS
    total_rate = left_rate + right_rate
    per_bucket = (
        left_rate
        * right_rate
        / total_rate**2
        * (1 - np.exp(-total_rate) * (1 + total_rate))
    )
    return BUCKETS * per_bucket / (2 * math.log(2) * (1 << MANTISSA_BITS))
