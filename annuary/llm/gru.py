"""A NumPy implementation of a bidirectional GRU for byte-level sequence labeling.

A batch of windows is an array of tokens with shape (position, window). A token is a byte or
``PADDING``, which leaves the hidden state unchanged.
"""

from typing import NamedTuple

import numpy as np

PADDING = 256
_DIRECTIONS = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """GRU weights. The three gates are update, reset and candidate, in that order."""

    inputs: np.ndarray  # direction, gate, token, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label, 1


def init_network(
    hidden_size: int, num_labels: int, rng: np.random.Generator
) -> Network:
    weights = (
        rng.normal(0, 0.1, (2, 3, PADDING + 1, hidden_size)),
        rng.normal(0, 0.5 / hidden_size**0.5, (2, 3, hidden_size, hidden_size)),
        rng.normal(0, 1 / hidden_size**0.5, (2, num_labels, hidden_size)),
        np.zeros((num_labels, 1)),
    )
    network = Network(*(param.astype(np.float32) for param in weights))
    # Bias the update gate toward 0 to retain long-range context. For padding it always stays at 0.
    network.inputs[:, 0] -= 1
    network.inputs[:, 0, PADDING] = -1e4
    return network


def predict_label_probabilities(network: Network, tokens: np.ndarray) -> np.ndarray:
    """Return the label probabilities at each position, with shape (position, label, window)."""
    # Rounding in a matrix product depends on the window's index in the batch. Multiply in double
    # precision and downcast afterwards so that this does not affect the result.
    network = network._replace(
        recurrent=network.recurrent.astype(float), outputs=network.outputs.astype(float)
    )
    logits = np.zeros(
        (len(tokens), len(network.bias), tokens.shape[1]), network.bias.dtype
    )
    for direction, order in enumerate(_DIRECTIONS):
        state = _initial_state(network, tokens)
        for step_tokens, step_logits in zip(tokens[order], logits[order]):
            state, _ = _forward_step(network, direction, step_tokens, state)
            step_logits += (network.outputs[direction] @ state.astype(float).T).astype(
                step_logits.dtype
            )
    return _softmax(logits + network.bias)


def compute_gradients(
    network: Network, tokens: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute gradients by backpropagation through time.

    The loss is the mean cross-entropy of each byte against its window's label.
    """
    traces = [
        _forward_pass(network, direction, tokens[order])
        for direction, order in enumerate(_DIRECTIONS)
    ]
    states = [trace[0][1:][order] for trace, order in zip(traces, _DIRECTIONS)]
    logits = sum(
        weights @ hidden.swapaxes(1, 2)
        for weights, hidden in zip(network.outputs, states)
    )
    grad_logits = _softmax(logits + network.bias)
    grad_logits[:, labels, np.arange(len(labels))] -= 1
    is_byte = tokens != PADDING
    grad_logits *= is_byte[:, None] / is_byte.sum()

    grads = Network(*map(np.zeros_like, network))
    grads.bias[:, 0] = grad_logits.sum(axis=(0, 2))
    for direction, order in enumerate(_DIRECTIONS):
        grads.outputs[direction] = (grad_logits @ states[direction]).sum(axis=0)
        grad_states = (grad_logits.swapaxes(1, 2) @ network.outputs[direction])[order]
        grad_inputs, grads.recurrent[direction] = _backward_pass(
            network.recurrent[direction], *traces[direction], grad_states
        )
        flat_tokens = tokens[order].ravel()
        for gate, unit in np.ndindex(3, grad_inputs.shape[-1]):
            token_grads = np.bincount(
                flat_tokens, grad_inputs[:, gate, :, unit].ravel(), PADDING + 1
            )
            grads.inputs[direction, gate, :, unit] = token_grads
    return grads


def train(
    tokens: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    batch_size: int = 96,
) -> Network:
    """Train a network with Adam, using class-balanced sampling over the labels 0, 1, ..."""
    rng = np.random.default_rng(0)
    label_counts = np.bincount(labels)
    sample_probs = 1 / (label_counts[labels] * len(label_counts))
    network = init_network(hidden_size, len(label_counts), rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, batch_indices in enumerate(
        rng.choice(len(labels), (steps, batch_size), p=sample_probs), 1
    ):
        learning_rate = (
            0.06 * (1 - step / (steps + 1)) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        grads = compute_gradients(
            network, tokens[:, batch_indices], labels[batch_indices]
        )
        for param, grad, first_moment, second_moment in zip(
            network, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network


def _initial_state(network: Network, tokens: np.ndarray) -> np.ndarray:
    return np.zeros((tokens.shape[1], network.inputs.shape[-1]), network.inputs.dtype)


def _forward_step(
    network: Network, direction: int, tokens: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Return the next hidden state and the activations needed for the backward pass."""
    input_proj = network.inputs[direction].take(tokens, axis=1)
    hidden_proj = (state @ network.recurrent[direction]).astype(state.dtype, copy=False)
    gates, candidate = input_proj[:2], input_proj[2]
    gates += hidden_proj[:2]
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    update, reset = gates
    candidate += reset * hidden_proj[2]
    np.tanh(candidate, out=candidate)
    return state + update * (candidate - state), (
        update,
        reset,
        candidate,
        hidden_proj[2],
    )


def _forward_pass(
    network: Network, direction: int, tokens: np.ndarray
) -> tuple[np.ndarray, list[tuple]]:
    """Return all hidden states, including the initial one, and each step's cached activations."""
    states = [_initial_state(network, tokens)]
    caches = []
    for step_tokens in tokens:
        state, cache = _forward_step(network, direction, step_tokens, states[-1])
        states.append(state)
        caches.append(cache)
    return np.stack(states), caches


def _backward_pass(
    recurrent: np.ndarray,
    states: np.ndarray,
    caches: list[tuple],
    grad_states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate hidden state gradients to each step's inputs and the ``recurrent`` weights."""
    grad_inputs = np.empty((len(caches), 3, *states.shape[1:]), states.dtype)
    grad_hidden_proj = np.empty_like(grad_inputs)
    grad_from_next = np.zeros_like(states[0])
    for t in reversed(range(len(caches))):
        update, reset, candidate, hidden_proj = caches[t]
        grad_state = grad_states[t] + grad_from_next
        grad_candidate = grad_state * update * (1 - candidate * candidate)
        grad_inputs[t, 0] = (
            grad_state * (candidate - states[t]) * 2 * update * (1 - update)
        )
        grad_inputs[t, 1] = grad_candidate * hidden_proj * 2 * reset * (1 - reset)
        grad_inputs[t, 2] = grad_candidate
        grad_hidden_proj[t] = grad_inputs[t]
        grad_hidden_proj[t, 2] *= reset
        grad_from_next = grad_state * (1 - update) + (
            grad_hidden_proj[t] @ recurrent.swapaxes(1, 2)
        ).sum(axis=0)
    return grad_inputs, (states[:-1, None].swapaxes(2, 3) @ grad_hidden_proj).sum(
        axis=0
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    # Sum one label at a time, since NumPy uses a different summation order for single-window batches.
    logits /= sum(logits.swapaxes(0, 1))[:, None]
    return logits
