"""A small character-level bidirectional LSTM with a CRF layer (Huang, Xu and Yu, 2015).

Inputs are fixed-length windows in time-major arrays. Both directions are computed in the same
NumPy calls, with the backward direction reading reversed windows. Tag 0 means "outside any span".
"""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np

PADDING = ord("\n")

_OTHER_CHARACTER = 128
_DIRECTIONS, _GATES = 2, 4
_BATCH_WINDOWS = 48
_LEARNING_RATE = 0.04


def _symbol_features() -> np.ndarray:
    """Build character-class and one-hot features for each symbol.

    The one-hot features are down-weighted so that rare letters behave like common ones.
    """
    classes = [
        string.ascii_letters,
        string.ascii_uppercase,
        string.digits,
        string.whitespace,
    ]
    classes += string.punctuation
    characters = [*map(chr, range(_OTHER_CHARACTER)), "a"]
    class_features = [
        [character in members for members in classes] for character in characters
    ]
    return np.hstack([class_features, 0.1 * np.eye(len(characters))]).astype(np.float32)


_FEATURES = _symbol_features()


class Network(NamedTuple):
    """Model weights. The leading LSTM axes are gate (input, forget, output, cell) and direction."""

    inputs: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    outputs: np.ndarray
    tag_bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, n_tags: int, hidden_size: int, rng: np.random.Generator
    ) -> Network:
        def init_normal(scale: float, *shape: int) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        gate_bias = np.zeros((_GATES, _DIRECTIONS, 1, hidden_size), np.float32)
        gate_bias[1] = 0.7
        return cls(
            inputs=init_normal(
                0.3, _GATES, _DIRECTIONS, _FEATURES.shape[1], hidden_size
            ),
            recurrent=init_normal(0.1, _GATES, _DIRECTIONS, hidden_size, hidden_size),
            gate_bias=gate_bias,
            outputs=init_normal(0.05, _DIRECTIONS, n_tags, hidden_size),
            tag_bias=2 * np.eye(n_tags, 1, dtype=np.float32),
            transitions=np.eye(n_tags, dtype=np.float32),
        )


def to_symbols(text: str) -> np.ndarray:
    """Encode text as one symbol per code point. All non-ASCII characters map to the same symbol."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.minimum(code_points, _OTHER_CHARACTER).astype(np.uint8)


def predict_tags(network: Network, symbols: np.ndarray) -> np.ndarray:
    """Return the most likely tags for ``symbols[time, window]``.

    Viterbi decoding is skipped for windows where tag 0 leads at every position by more than any
    transition could offset, because the all-zero path is then optimal.
    """
    scores = compute_emissions(network, _run_lstm(network, symbols))
    max_gain = network.transitions.max() - network.transitions[0, 0]
    best_span_scores = scores[:, 1:].max(axis=1, initial=-np.inf)
    decode_indices = np.flatnonzero(
        (best_span_scores + max_gain >= scores[:, 0]).any(axis=0)
    )
    tags = np.zeros(symbols.shape, np.uint8)
    tags[:, decode_indices] = viterbi(scores[:, :, decode_indices], network.transitions)
    return tags


def compute_emissions(network: Network, states: np.ndarray) -> np.ndarray:
    """Return emission scores indexed by ``[time, tag, window]``."""
    scores = network.outputs[0] @ states[:, 0].swapaxes(1, 2)
    scores += network.outputs[1] @ states[::-1, 1].swapaxes(1, 2)
    scores += network.tag_bias
    return scores


def viterbi(scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    path_scores = scores.copy()
    for t in range(1, len(path_scores)):
        path_scores[t] += (path_scores[t - 1][:, None] + transitions[:, :, None]).max(
            axis=0
        )
    tags = np.zeros((len(path_scores), path_scores.shape[2]), np.uint8)
    tags[-1] = path_scores[-1].argmax(axis=0)
    for t in range(len(path_scores) - 2, -1, -1):
        tags[t] = (path_scores[t] + transitions[:, tags[t + 1]]).argmax(axis=0)
    return tags


def fit(
    symbols: np.ndarray, tags: np.ndarray, n_tags: int, hidden_size: int, steps: int
) -> Network:
    """Maximise the likelihood of ``tags[time, window]`` with Adam, using a fixed seed."""
    rng = np.random.default_rng(0)
    network = Network.untrained(n_tags, hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(symbols.shape[1], size=_BATCH_WINDOWS)
        _, grads = loss_and_gradient(network, symbols[:, batch], tags[:, batch])
        learning_rate = _LEARNING_RATE * min(1, 3 * (1 - step / steps) + 0.02)
        learning_rate *= (1 - 0.98**step) ** 0.5 / (1 - 0.9**step)
        norm = max(1.0, sum(float((grad**2).sum()) for grad in grads) ** 0.5)
        for weights, grad, m, v in zip(
            network, grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad / norm - m)
            v += 0.02 * ((grad / norm) ** 2 - v)
            weights -= learning_rate * m / (np.sqrt(v) + 1e-5)
    return network


def loss_and_gradient(
    network: Network, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Network]:
    """Return the negative log-likelihood of the tags and its gradient for every weight."""
    cache: list[tuple[np.ndarray, ...]] = []
    states = _run_lstm(network, symbols, cache)
    loss, d_scores, d_transitions = _crf_loss(
        compute_emissions(network, states), tags, network.transitions
    )
    d_directional_scores = np.stack([d_scores, d_scores[::-1]], axis=1).astype(
        states.dtype
    )
    d_states = d_directional_scores.swapaxes(2, 3) @ network.outputs

    d_gates = np.empty((len(states), _GATES, *states.shape[1:]), states.dtype)
    d_state_next = d_cell_next = 0
    for t in range(len(states) - 1, -1, -1):
        (
            (in_gate, forget_gate, out_gate, cell_gate),
            gate_norms,
            prev_cell,
            cell_act,
            cell_norms,
        ) = cache[t]
        d_state = d_states[t] + d_state_next
        d_cell = d_cell_next + d_state * out_gate / (cell_norms**2 * cell_norms)
        d_gates_t = d_gates[t]
        d_gates_t[:] = (
            d_cell * cell_gate,
            d_cell * prev_cell,
            d_state * cell_act,
            d_cell * in_gate,
        )
        d_gates_t[:3] *= 0.5
        d_gates_t /= gate_norms**2 * gate_norms
        d_state_next = (d_gates_t @ network.recurrent.swapaxes(2, 3)).sum(axis=0)
        d_cell_next = d_cell * forget_gate

    hidden_size = states.shape[-1]
    d_gates = np.moveaxis(d_gates, 0, 2).reshape(_GATES, _DIRECTIONS, -1, hidden_size)
    prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
    prev_states = np.moveaxis(prev_states, 0, 1).reshape(_DIRECTIONS, -1, hidden_size)
    features = _FEATURES[np.stack([symbols.ravel(), symbols[::-1].ravel()])]
    return loss, Network(
        inputs=features.swapaxes(1, 2) @ d_gates,
        recurrent=prev_states.swapaxes(1, 2) @ d_gates,
        gate_bias=d_gates.sum(axis=2, keepdims=True),
        outputs=(d_directional_scores @ states).sum(axis=0),
        tag_bias=d_scores.sum(axis=(0, 2))[:, None],
        transitions=d_transitions,
    )


def _run_lstm(
    network: Network,
    symbols: np.ndarray,
    cache: list[tuple[np.ndarray, ...]] | None = None,
) -> np.ndarray:
    """Return hidden states indexed by ``[step, direction, window, unit]``.

    If ``cache`` is given, the activations needed for backpropagation are appended to it.
    """
    hidden_size = network.recurrent.shape[-1]
    input_proj = (_FEATURES @ network.inputs + network.gate_bias).reshape(
        _GATES, -1, hidden_size
    )
    indices = np.stack(
        [symbols, symbols[::-1].astype(np.intp) + len(_FEATURES)], axis=1
    )
    states = np.empty((*indices.shape, hidden_size), input_proj.dtype)
    state = cell = np.zeros_like(states[0])
    for t, step_indices in enumerate(indices):
        gates = state @ network.recurrent
        gates += input_proj.take(step_indices, axis=1)
        gates, gate_norms = _isru_activation(gates)
        gates[:3] += 1
        gates[:3] *= 0.5
        in_gate, forget_gate, out_gate, cell_gate = gates
        prev_cell = cell
        cell = forget_gate * cell + in_gate * cell_gate
        cell_act, cell_norms = _isru_activation(cell)
        state = np.multiply(out_gate, cell_act, out=states[t])
        if cache is not None:
            cache.append((gates, gate_norms, prev_cell, cell_act, cell_norms))
    return states


def _isru_activation(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the inverse square root unit (ISRU), ``x / sqrt(1 + x * x)``, and its denominator.

    ISRU is shaped like tanh at a sixth of the cost. Its derivative is ``1 / denominator**3``.
    """
    norms = values * values
    norms += 1
    return values / np.sqrt(norms, out=norms), norms


def _crf_loss(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its emission and transition gradients using forward-backward."""
    scores = scores.astype(float) - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions.astype(float))
    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    scale = np.empty((len(exp_scores), 1, exp_scores.shape[2]))
    for t in range(len(exp_scores)):
        if t:
            forward[t] *= exp_transitions.T @ forward[t - 1]
        scale[t] = forward[t].sum(axis=0)
        forward[t] /= scale[t]
    exp_scores /= scale
    for t in range(len(exp_scores) - 1, 0, -1):
        backward[t - 1] = exp_transitions @ (exp_scores[t] * backward[t])

    one_hot_tags = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
        float
    )
    observed_counts = (one_hot_tags[:-1] @ one_hot_tags[1:].swapaxes(1, 2)).sum(axis=0)
    expected_counts = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    loss = (
        np.log(scale).sum()
        - (scores * one_hot_tags).sum()
        - (transitions * observed_counts).sum()
    )
    return (
        float(loss),
        forward * backward - one_hot_tags,
        expected_counts - observed_counts,
    )
