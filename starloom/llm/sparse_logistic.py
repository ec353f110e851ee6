"""Logistic regression on sparse feature matrices."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import batch_slices, segment_sums

ENTRIES_AT_ONCE = 1 << 16
REMEMBERED_STEPS = 10
# Convergence threshold on the relative decrease in loss per step.
TOLERANCE = 1e-6


class SparseRows(NamedTuple):
    """A CSR matrix. Row i is the slice ``offsets[i]:offsets[i + 1]`` of ``features`` and ``values``."""

    features: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return segment_sums(weights[self.features] * self.values, self.offsets)

    def block(self, rows: slice) -> SparseRows:
        """Return a contiguous slice of rows without copying their entries."""
        offsets = self.offsets[rows.start : rows.stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return SparseRows(
            self.features[entries], self.values[entries], offsets - offsets[0]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    matrix: SparseRows,
    scales: np.ndarray,
    labels: np.ndarray,
    penalty: float,
    sample_weights: np.ndarray | float = 1.0,
) -> tuple[np.ndarray, float]:
    """Fit a model with an L2 ``penalty`` to the features multiplied by ``scales``, returning its weights and bias."""
    row_lengths = np.diff(matrix.offsets)
    blocks = [
        (rows, matrix.block(rows))
        for rows in batch_slices(row_lengths, ENTRIES_AT_ONCE)
    ]
    # Apply only a small penalty to the bias, enough to keep it finite if all labels are equal.
    penalties = np.append(np.full(len(scales), penalty), 0.01)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        scaled_weights = weights[:-1] * scales
        logits = np.zeros(len(row_lengths))
        feature_grad = np.zeros(len(scales))
        for rows, block in blocks:
            logits[rows] = block.dot(scaled_weights) + weights[-1]
        residuals = sample_weights * (sigmoid(logits) - labels)
        for rows, block in blocks:
            np.add.at(
                feature_grad,
                block.features,
                np.repeat(residuals[rows], row_lengths[rows]) * block.values,
            )
        grad = np.append(feature_grad * scales, residuals.sum())
        losses = sample_weights * (np.logaddexp(0, logits) - labels * logits)
        loss = np.sum(losses) + np.sum(penalties * weights**2) / 2
        return loss, grad + penalties * weights

    params = _minimise(loss_and_gradient, np.zeros(len(penalties)))
    return params[:-1], float(params[-1])


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex, non-negative objective using L-BFGS with backtracking line search."""
    loss, grad = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=REMEMBERED_STEPS)
    while True:
        step, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step -= alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step *= param_delta @ grad_delta / (grad_delta @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step += (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            ) * param_delta
        while (trial := objective(params + step))[0] > loss + 1e-4 * grad @ step:
            step /= 2
        if loss - trial[0] <= TOLERANCE * loss:
            return params + step
        history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
