"""A bidirectional GRU for per-byte classification, trained by backpropagation through time.

Arrays are laid out as (step, direction, feature, window), so that a gate is a contiguous block
and one step of both directions is two matrix products over all windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Pads a text's last window. UTF-8 never uses this byte.
PAD = 0xFF


class Network(NamedTuple):
    """Weights or gradients. Rows of ``from_input`` and ``from_state`` are: reset gate, update gate, candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    readout: np.ndarray
    bias: np.ndarray


class _Step(NamedTuple):
    inputs: np.ndarray
    before: np.ndarray
    reset: np.ndarray
    update: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_network(
    num_classes: int, hidden_size: int, rng: np.random.Generator
) -> Network:
    def init_weights(*shape: int, scale: float = hidden_size**-0.5) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    dims = (2, 3 * hidden_size, hidden_size)
    embedding = init_weights(256, hidden_size, scale=0.1)
    bias = np.zeros((num_classes, 1), np.float32)
    return Network(
        embedding,
        init_weights(*dims),
        init_weights(*dims),
        init_weights(2, num_classes, hidden_size),
        bias,
    )


def position_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return probabilities of shape (position, class, window), given one byte window per row."""
    return _probabilities(network, _forward_steps(network, windows))


def loss_and_gradient(
    network: Network, windows: np.ndarray, labels: np.ndarray
) -> tuple[float, Network]:
    """Return the mean cross-entropy loss and its gradient, using each window's label as the target for its bytes."""
    steps = list(_forward_steps(network, windows))
    errors = _probabilities(network, steps)
    loss_weights = ((windows != PAD).T / np.sum(windows != PAD)).astype(errors.dtype)
    window_indices = np.arange(len(windows))
    loss = -np.sum(loss_weights * np.log(errors[:, labels, window_indices] + 1e-30))
    errors[:, labels, window_indices] -= 1
    errors *= loss_weights[:, None]

    d_embed, d_from_input, d_from_state, d_readout, _ = map(np.zeros_like, network)
    d_state = np.zeros_like(steps[0].state)
    d_inputs = []
    for step, d_logits in zip(reversed(steps), reversed(_stack_directions(errors))):
        d_readout += d_logits @ step.state.mT
        d_state += network.readout.mT @ d_logits
        d_candidate = d_state * (1 - step.update) * (1 - step.candidate**2)
        d_reset = d_candidate * step.recalled * step.reset * (1 - step.reset)
        d_update = (
            d_state * (step.before - step.candidate) * step.update * (1 - step.update)
        )
        d_input_proj = np.concatenate([d_reset, d_update, d_candidate], axis=1)
        d_state_proj = np.concatenate(
            [d_reset, d_update, d_candidate * step.reset], axis=1
        )
        d_from_input += d_input_proj @ step.inputs.mT
        d_from_state += d_state_proj @ step.before.mT
        d_inputs.append(d_input_proj.mT @ network.from_input)
        d_state = d_state * step.update + network.from_state.mT @ d_state_proj
    indices = _stack_directions(windows.T)[::-1, ..., None] * np.intp(
        d_embed.shape[1]
    ) + np.arange(d_embed.shape[1])
    np.add.at(d_embed.ravel(), indices.ravel(), np.ravel(d_inputs))
    return float(loss), Network(
        d_embed, d_from_input, d_from_state, d_readout, errors.sum(axis=(0, 2))[:, None]
    )


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    batch_size: int = 96,
) -> Network:
    """Train with Adam, linear learning rate decay and class-balanced sampling. Labels must be consecutive from 0."""
    rng = np.random.default_rng(0)
    counts = np.bincount(labels)
    network = init_network(len(counts), hidden_size, rng)
    first_moments = list(map(np.zeros_like, network))
    second_moments = list(map(np.zeros_like, network))
    seq_len = windows.shape[1]
    for step, rows in enumerate(
        rng.choice(len(labels), (steps, batch_size), p=1 / counts[labels] / len(counts))
    ):
        # Truncate a quarter of the windows so the model also learns short texts.
        batch = np.where(
            np.arange(seq_len) <= rng.integers(4 * seq_len, size=(batch_size, 1)),
            windows[rows],
            PAD,
        )
        learning_rate = (
            0.03
            * (1 - step / steps)
            * (1 - 0.99 ** (step + 1)) ** 0.5
            / (1 - 0.9 ** (step + 1))
        )
        _, grads = loss_and_gradient(network, batch, labels[rows])
        for weights, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            weights -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _stack_directions(sequence: np.ndarray) -> np.ndarray:
    """Stack a sequence with its reverse, giving leading axes (step, direction)."""
    return np.stack([sequence, sequence[::-1]], axis=1)


def _forward_steps(network: Network, windows: np.ndarray) -> Iterator[_Step]:
    hidden_size = network.from_state.shape[2]
    state = np.zeros((2, hidden_size, len(windows)), network.from_state.dtype)
    for tokens in _stack_directions(windows.T):
        inputs = network.embedding.take(tokens, axis=0).mT
        prev_state = state
        input_proj = network.from_input @ inputs
        state_proj = network.from_state @ prev_state
        gates = 0.5 + 0.5 * np.tanh(
            0.5 * (input_proj[:, : 2 * hidden_size] + state_proj[:, : 2 * hidden_size])
        )
        reset = gates[:, :hidden_size]
        update = gates[:, hidden_size:]
        recurrent_term = state_proj[:, 2 * hidden_size :]
        candidate = np.tanh(input_proj[:, 2 * hidden_size :] + reset * recurrent_term)
        state = candidate + update * (prev_state - candidate)
        yield _Step(inputs, prev_state, reset, update, recurrent_term, candidate, state)


def _probabilities(network: Network, steps: Iterable[_Step]) -> np.ndarray:
    direction_logits = np.stack([network.readout @ step.state for step in steps])
    logits = direction_logits[:, 0] + direction_logits[::-1, 1] + network.bias
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
