"""Online logistic mixing of hashed-context bit predictors (Mahoney, "Adaptive weighing of context models", 2005).

Each byte is predicted bit by bit. For each context order, the preceding bytes and the current byte's
bit prefix hash to a slot whose zero and one counts give log-odds. The mixer takes their weighted sum,
with weights gated on the bit position and the frequency of the longest contexts. An adaptive
probability map (APM) then refines that sum based on the bit prefix.

Inputs are n-grams packed into 64-bit integers: the target is the lowest byte, with its context above it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starloom.llm.arrays import GOLDEN_RATIO_64, mix64

SHORT_ORDERS, LONG_ORDERS = (1, 2), (3, 4, 5)
ORDERS = SHORT_ORDERS + LONG_ORDERS
CONTEXT_BYTES = max(ORDERS)
# Marks the start and end of a text. This byte never occurs in UTF-8.
BOUNDARY = b"\xff"
NGRAM_BATCH_SIZE = 2048

_PRIOR_COUNT = 0.4
_CONFIDENCE_LEVELS = 6
_MAP_MAX_LOG_ODDS = 12
_MIXER_RATE, _MAP_RATE = 0.06, 0.04
# Fixed-point scale for parameter averaging. Integer sums do not depend on aggregation order.
_UNITS_PER_VOTE = 1 << 16
_BIT_SHIFTS = np.arange(7, -1, -1)[:, None]


def extract_ngrams(data: bytes) -> np.ndarray:
    """Return the n-gram for every byte preceded by at least ``CONTEXT_BYTES`` bytes."""
    padded = bytes(7 - CONTEXT_BYTES) + data
    windows = np.ndarray(max(len(data) - CONTEXT_BYTES, 0), ">u8", padded, strides=(1,))
    return last_bytes(windows, CONTEXT_BYTES + 1)


def last_bytes(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & np.uint64((1 << 8 * n_bytes) - 1)


class Predictors(NamedTuple):
    """Bit predictors for the given context ``orders``. ``counts`` interleaves each slot's zero and one counts."""

    orders: tuple[int, ...]
    counts: np.ndarray

    def add(self, ngrams: np.ndarray, frequencies: np.ndarray) -> None:
        """Add each n-gram's bits to the counts, weighted by its frequency."""
        for start in range(0, len(ngrams), NGRAM_BATCH_SIZE):
            batch = slice(start, start + NGRAM_BATCH_SIZE)
            indices = 2 * self._slots(ngrams[batch]) + _extract_bits(ngrams[batch])
            np.add.at(
                self.counts,
                indices.ravel(),
                np.tile(
                    frequencies[batch].astype(self.counts.dtype), 8 * len(self.orders)
                ),
            )

    def evidence(self, ngrams: np.ndarray, *, leave_out: bool = False) -> np.ndarray:
        """Return the log-odds and confidence of each prediction, stacked with shape (order, 2, bit, n-gram).

        ``leave_out`` gives leave-one-out predictions for already counted n-grams by excluding their own occurrence.
        """
        bit_counts = self.counts.reshape(-1, 2).take(self._slots(ngrams), axis=0)
        if leave_out:
            bit_counts = bit_counts - (_extract_bits(ngrams)[..., None] == np.arange(2))
        zeros = bit_counts[..., 0].astype(np.float32)
        ones = bit_counts[..., 1].astype(np.float32)
        confidence = np.minimum(
            np.ceil(np.log2(1 + zeros + ones) / 2), _CONFIDENCE_LEVELS - 1
        )
        return np.stack(
            [np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)), confidence], axis=1
        )

    def _slots(self, ngrams: np.ndarray) -> np.ndarray:
        """Return slot indices with shape (order, bit, n-gram). A nibble's bits share a hash for memory locality."""
        with_sentinel = _bytes_with_sentinel_bit(ngrams)
        nibbles = np.stack([with_sentinel >> 4, with_sentinel & 0xF | 0x10])
        previous_nibble = np.stack([np.zeros_like(with_sentinel), nibbles[0]]).view(
            np.uint64
        )
        contexts = mix64(
            np.stack(
                [
                    last_bytes(ngrams >> 8, order) | 1 << 8 * order
                    for order in self.orders
                ]
            )
        )
        slot_bits = (len(self.counts) // 2).bit_length() - 1
        base_slots = (
            (contexts[:, None] + previous_nibble) * GOLDEN_RATIO_64 >> 64 - slot_bits
        ).view(np.int64)
        prefixes = nibbles[:, None] >> np.arange(4, 0, -1)[:, None]
        return (base_slots[:, :, None] ^ prefixes).reshape(
            len(self.orders), 8, len(ngrams)
        )


class _Prediction(NamedTuple):
    """Forward-pass arrays with shape (bit, n-gram). ``inputs`` has an extra leading axis for the context order."""

    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    nearness: np.ndarray
    refined: np.ndarray


class BitMixer:
    """Gated logistic mixer with an adaptive probability map. An untrained mixer averages the log-odds."""

    def __init__(self) -> None:
        self._weights = np.full(
            (len(ORDERS), 8 * _CONFIDENCE_LEVELS**2), 1 / len(ORDERS), np.float32
        )
        self._map = np.zeros(256 * (2 * _MAP_MAX_LOG_ODDS + 2), np.float32)
        self._weight_squares, self._map_squares = np.ones_like(
            self._weights
        ), np.ones_like(self._map)

    def learn(
        self,
        ngrams: np.ndarray,
        evidence: np.ndarray,
        sample_weight: np.ndarray | float = 1.0,
    ) -> None:
        """Run one online gradient step on a batch of n-grams, using the evidence from all context orders."""
        pred = self._predict(ngrams, evidence)
        bits = _extract_bits(ngrams)
        error = sample_weight * (bits - _sigmoid(pred.mixed))
        for weights, sum_sq_grads, inputs in zip(
            self._weights, self._weight_squares, pred.inputs
        ):
            _adagrad_step(
                weights, sum_sq_grads, pred.gates, error * inputs, _MIXER_RATE
            )
        knot_grads = np.stack([1 - pred.nearness, pred.nearness]) * (
            sample_weight * (bits - _sigmoid(pred.refined))
        )
        _adagrad_step(
            self._map,
            self._map_squares,
            np.stack([pred.knots, pred.knots + 1]),
            knot_grads,
            _MAP_RATE,
        )

    def votes(self) -> np.ndarray:
        """Return the weighted parameters, then their averaging weights: the accumulated squared gate or knot gradients."""
        gate_sq_grads = np.tile((self._weight_squares - 1).mean(axis=0), len(ORDERS))
        merge_weights = np.rint(
            np.append(gate_sq_grads, self._map_squares - 1).astype(np.float64)
            * _UNITS_PER_VOTE
        )
        return np.rint(
            np.append(
                np.append(self._weights, self._map) * merge_weights, merge_weights
            )
        ).astype(np.int64)

    def adopt(self, summed_votes: np.ndarray) -> None:
        """Set parameters to the weighted average from several mixers' summed ``votes``. Untrained ones are unchanged."""
        weighted_sums, merge_weights = summed_votes.reshape(2, -1)
        means = np.divide(
            weighted_sums,
            merge_weights,
            out=np.append(self._weights, self._map),
            where=merge_weights > 0,
        )
        weights, self._map = np.split(means, [self._weights.size])
        self._weights = weights.reshape(self._weights.shape)

    def code_lengths(self, ngrams: np.ndarray, *predictors: Predictors) -> np.ndarray:
        """Return each target byte's code length in bits, given its context. ``predictors`` must cover ``ORDERS`` in order."""
        lengths = np.zeros(len(ngrams))
        for start in range(0, len(ngrams), NGRAM_BATCH_SIZE):
            batch = ngrams[start : start + NGRAM_BATCH_SIZE]
            evidence = np.concatenate(
                [predictor.evidence(batch) for predictor in predictors]
            )
            error_log_odds = self._predict(batch, evidence).refined * (
                1 - 2 * _extract_bits(batch).astype(np.float32)
            )
            lengths[start : start + len(batch)] = sum(
                np.log(1 + np.exp(np.minimum(error_log_odds, 80)))
            )
        return lengths / np.log(2)

    def _predict(self, ngrams: np.ndarray, evidence: np.ndarray) -> _Prediction:
        inputs, (second_longest_conf, longest_conf) = evidence[:, 0], evidence[
            -2:, 1
        ].astype(np.intp)
        gates = _BIT_SHIFTS * _CONFIDENCE_LEVELS**2 + (
            longest_conf * _CONFIDENCE_LEVELS + second_longest_conf
        )
        mixed = np.einsum("obg,obg->bg", self._weights.take(gates, axis=1), inputs)
        position = (
            np.clip(mixed, -_MAP_MAX_LOG_ODDS, _MAP_MAX_LOG_ODDS) + _MAP_MAX_LOG_ODDS
        )
        interp_weight = position - np.floor(position)
        knots = (_bytes_with_sentinel_bit(ngrams) >> _BIT_SHIFTS + 1) * (
            2 * _MAP_MAX_LOG_ODDS + 2
        ) + position.astype(np.intp)
        refined = (
            mixed
            + self._map.take(knots) * (1 - interp_weight)
            + self._map[1:].take(knots) * interp_weight
        )
        return _Prediction(inputs, gates, mixed, knots, interp_weight, refined)


def _adagrad_step(
    params: np.ndarray,
    sum_sq_grads: np.ndarray,
    indices: np.ndarray,
    grads: np.ndarray,
    lr: float,
) -> None:
    """Apply one AdaGrad update in place. Each parameter's step size shrinks as its squared gradients accumulate."""
    gradient = np.bincount(indices.ravel(), grads.ravel(), len(params))
    sum_sq_grads += gradient**2
    params += lr * gradient / np.sqrt(sum_sq_grads)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _bytes_with_sentinel_bit(ngrams: np.ndarray) -> np.ndarray:
    """Return each target byte with a leading 1 bit, so that every bit prefix maps to a unique integer."""
    return (ngrams.view(np.int64) & 0xFF) | 0x100


def _extract_bits(ngrams: np.ndarray) -> np.ndarray:
    return _bytes_with_sentinel_bit(ngrams) >> _BIT_SHIFTS & 1
