"""Dense clusters of unit vectors whose members are known to be similar without pairwise comparison.

Two vectors within half the threshold angle of the same centre are within the threshold angle of each
other. Any cluster large enough to skew a search can be detected, with its centre, from a small sample.
"""

from __future__ import annotations

import math

import numpy as np

# Minimum number of sampled vectors in a centre's neighbourhood.
MIN_SAMPLED = 8
MAX_CENTRES = 64
# Prevents rounding errors from matching a pair that is just below the threshold.
_MARGIN = 1e-9


def find_centres(sample: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the normalised centroids of the sample's densest neighbourhoods, one per row."""
    sample_f32 = sample.astype(np.float32)
    adjacency = np.vstack(
        [block @ sample_f32.T >= min_cosine for block in np.array_split(sample_f32, 16)]
    )
    centres = np.zeros((0, sample.shape[1]))
    while (
        len(centres) < MAX_CENTRES
        and (degrees := adjacency.sum(axis=1)).max() >= MIN_SAMPLED
    ):
        neighbours = adjacency[degrees.argmax()].copy()
        mean = sample[neighbours].mean(axis=0)
        centres = np.vstack([centres, mean / np.linalg.norm(mean)])
        adjacency[neighbours] = adjacency[:, neighbours] = False
    return centres


def assign_centres(
    unit_vectors: np.ndarray, centres: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return the 1-based index of each vector's nearest centre, or 0 if none is within half the threshold angle."""
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _MARGIN
    return np.column_stack(
        [np.full(len(unit_vectors), half_angle_cosine), unit_vectors @ centres.T]
    ).argmax(axis=1)
