"""Balanced binary codes for unit vectors, using iterative quantisation (Gong and Lazebnik, 2011)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

# Centring balances the bits but widens the angles between neighbours, without limit as the centre nears the vectors.
MAX_CENTRE_NORM = 0.5
# Hamming radius, in standard deviations above the mean distance of a pair at the similarity threshold.
RADIUS_DEVIATIONS = 5


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as ``tables`` substrings of ``bits`` bits. Pairs within Hamming ``radius`` are candidates."""

    centre: np.ndarray
    rotation: np.ndarray
    bits: int
    radius: int

    @property
    def tables(self) -> int:
        return self.rotation.shape[1] // self.bits

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        signs = (unit_vectors - self.centre) @ self.rotation > 0
        return signs.reshape(len(unit_vectors), self.tables, self.bits) @ (
            1 << np.arange(self.bits, dtype=np.int32)
        )

    def first_table(self, codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
        """Return the first hash table where each pair collides, or -1 if it never does or is outside the radius."""
        differences = codes ^ other_codes
        collisions = differences == 0
        is_candidate = collisions.any(axis=1) & (
            np.bitwise_count(differences).sum(axis=1) <= self.radius
        )
        return np.where(is_candidate, collisions.argmax(axis=1), -1)


def fit_quantiser(
    sample: np.ndarray,
    min_cosine: float,
    bits: int,
    recall: float,
    iterations: int = 16,
) -> Quantiser:
    """Fit a quantiser with enough hash tables to reach the target ``recall`` for pairs at exactly ``min_cosine``.

    Recall is higher for more similar pairs. In very low dimensions, iterating makes the bits correlated,
    so recall is measured on perturbed copies of the sample and the last rotation that maintains it is used.
    """
    rng = np.random.default_rng(0)
    mean = sample.mean(axis=0)
    centre = mean * MAX_CENTRE_NORM / max(np.linalg.norm(mean), MAX_CENTRE_NORM)
    centred = sample - centre
    half_chord = math.sqrt((1 - min_cosine) / 2) / np.quantile(
        np.linalg.norm(centred, axis=1), 0.1
    )
    flip_prob = float(np.clip(2 * math.asin(min(half_chord, 1)) / math.pi, 1e-3, 0.5))
    code_length = bits * math.ceil(
        math.log(1 - recall) / math.log(1 - (1 - flip_prob) ** bits)
    )
    radius = math.ceil(
        code_length * flip_prob
        + RADIUS_DEVIATIONS * math.sqrt(code_length * flip_prob * (1 - flip_prob))
    )

    perturbed = _perturb_to_cosine(sample, min_cosine, rng)
    fitted = Quantiser(
        centre,
        _nearest_rotation(rng.standard_normal((sample.shape[1], code_length))),
        bits,
        radius,
    )
    for _ in range(iterations):
        refined = Quantiser(
            centre,
            _nearest_rotation(centred.T @ np.sign(centred @ fitted.rotation)),
            bits,
            radius,
        )
        false_negatives = np.sum(
            refined.first_table(refined.encode(sample), refined.encode(perturbed)) < 0
        )
        if false_negatives > 3 * (1 - recall) * len(sample):
            break
        fitted = refined
    return fitted


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    """Solve the orthogonal Procrustes problem."""
    u, _, vt = np.linalg.svd(matrix, full_matrices=False)
    return u @ vt


def _perturb_to_cosine(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal
