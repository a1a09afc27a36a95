"""A bidirectional GRU (Cho et al., 2014) that classifies each byte of a sequence.

Inputs are byte matrices of shape (position, batch), with one column per sequence. Both directions and all
sequences are vectorized together, so each time step takes only a few array operations.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def init_weights(
    hidden_size: int, num_classes: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. Gate order is reset, update, candidate; the backward direction uses ids 256-511."""
    weights = {
        "input": rng.normal(0, 0.5, (3, 2 * 256, hidden_size)),
        "recurrent": rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size)),
        "output": rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size)),
        "bias": np.zeros((num_classes, 1, 1)),
    }
    # Bias the update gate toward keeping the previous state, so that gradients propagate over long spans.
    weights["input"][1] += 1
    return {name: value.astype(np.float32) for name, value in weights.items()}


def _encode_bidirectional(inputs: np.ndarray) -> np.ndarray:
    input_ids = inputs.astype(np.intp)
    return np.stack([input_ids, input_ids[::-1] + 256], axis=1)


def _softsign_inplace(values: np.ndarray, scratch: np.ndarray) -> None:
    """Apply softsign, ``x / (1 + |x|)``, in place. It is shaped like tanh but much cheaper to compute."""
    np.abs(values, out=scratch)
    scratch += 1
    values /= scratch


def _softsign_derivative(activation: np.ndarray) -> np.ndarray:
    return (1 - np.abs(activation)) ** 2


def _compute_hidden_states(
    weights: Weights, input_ids: np.ndarray, cache: list | None = None
) -> np.ndarray:
    """Return hidden states of shape (direction, step, batch, hidden), saving activations for backprop in ``cache``.

    Buffers are reused across steps, because allocating them would cost as much as the arithmetic.
    """
    num_steps, _, batch_size = input_ids.shape
    states = np.empty(
        (2, num_steps, batch_size, weights["input"].shape[-1]), weights["input"].dtype
    )
    state = np.zeros_like(states[:, 0])
    activations, hidden_proj, scratch = np.empty((3, 3, *state.shape), state.dtype)
    gates, (reset, update, candidate) = activations[:2], activations
    for step in range(num_steps):
        weights["input"].take(input_ids[step], axis=1, out=activations, mode="clip")
        np.matmul(state, weights["recurrent"], out=hidden_proj)
        gates += hidden_proj[:2]
        _softsign_inplace(gates, scratch[:2])
        gates *= 0.5
        gates += 0.5
        candidate += np.multiply(reset, hidden_proj[2], out=scratch[0])
        _softsign_inplace(candidate, scratch[0])
        if cache is not None:
            cache.append((state.copy(), *activations.copy(), hidden_proj[2].copy()))
        state -= candidate
        state *= update
        state += candidate
        states[:, step] = state
    return states


def _softmax(weights: Weights, states: np.ndarray) -> np.ndarray:
    _, num_steps, batch_size, hidden_size = states.shape
    forward, backward = (
        weights["output"] @ states.reshape(2, -1, hidden_size).swapaxes(1, 2)
    ).reshape(2, -1, num_steps, batch_size)
    logits = forward + backward[:, ::-1] + weights["bias"]
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def position_probabilities(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Return the class probabilities of each byte, with shape (class, position, batch)."""
    return _softmax(
        weights, _compute_hidden_states(weights, _encode_bidirectional(inputs))
    )


def gradients(
    weights: Weights, inputs: np.ndarray, loss_mask: np.ndarray, labels: np.ndarray
) -> Weights:
    """Backpropagate through time the mean cross-entropy over ``loss_mask`` positions, with one label per sequence."""
    input_ids = _encode_bidirectional(inputs)
    cache = []
    states = _compute_hidden_states(weights, input_ids, cache)
    hidden_size = states.shape[-1]
    d_logits = _softmax(weights, states)
    d_logits[labels, :, np.arange(len(labels))] -= 1
    d_logits *= loss_mask / loss_mask.sum()
    d_logits_by_direction = np.stack([d_logits, d_logits[:, ::-1]]).reshape(
        2, len(d_logits), -1
    )
    d_states = (d_logits_by_direction.swapaxes(1, 2) @ weights["output"]).reshape(
        states.shape
    )

    d_inputs = np.empty((3, *input_ids.shape, hidden_size), states.dtype)
    d_recurrent = np.zeros_like(weights["recurrent"])
    d_state = 0
    for step, (prev_state, reset, update, candidate, hidden_proj) in reversed(
        list(enumerate(cache))
    ):
        d_state = d_state + d_states[:, step]
        d_candidate = d_state * (1 - update) * _softsign_derivative(candidate)
        d_reset = d_candidate * hidden_proj * _softsign_derivative(2 * reset - 1) / 2
        d_update = (
            d_state
            * (prev_state - candidate)
            * _softsign_derivative(2 * update - 1)
            / 2
        )
        d_inputs[:, step] = d_hidden_proj = np.stack([d_reset, d_update, d_candidate])
        d_hidden_proj[2] *= reset
        d_recurrent += prev_state.swapaxes(1, 2) @ d_hidden_proj
        d_state = d_state * update + (
            d_hidden_proj @ weights["recurrent"].swapaxes(2, 3)
        ).sum(axis=0)

    flat_indices = (input_ids[..., None] * hidden_size + np.arange(hidden_size)).ravel()
    d_input_weights = np.stack(
        [
            np.bincount(flat_indices, d_gate.ravel(), weights["input"][0].size)
            for d_gate in d_inputs
        ]
    )
    return {
        "input": d_input_weights.reshape(weights["input"].shape),
        "recurrent": d_recurrent,
        "output": d_logits_by_direction @ states.reshape(2, -1, hidden_size),
        "bias": d_logits.sum(axis=(1, 2), keepdims=True),
    }
