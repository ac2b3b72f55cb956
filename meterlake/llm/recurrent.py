"""A GRU layer with backpropagation through time, and the Adam optimizer that trains it.

Sequences have the shape (steps, features, batch), so each gate is one contiguous block at every time step.
"""

import numpy as np

Weights = dict[str, np.ndarray]


def random_matrix(rng: np.random.Generator, rows: int, columns: int) -> np.ndarray:
    """Initialize a weight matrix that keeps a layer's outputs well inside the linear range of tanh."""
    return (rng.standard_normal((rows, columns)) * 0.5 / np.sqrt(columns)).astype(
        np.float32
    )


def init_gru_weights(
    rng: np.random.Generator, name: str, inputs: int, hidden_size: int
) -> Weights:
    """Initialize the weights of the reset gate, update gate and candidate state, stacked in that order."""
    return {
        f"{name}.input": random_matrix(rng, 3 * hidden_size, inputs),
        f"{name}.state": random_matrix(rng, 3 * hidden_size, hidden_size),
        f"{name}.bias": np.zeros((3 * hidden_size, 1), np.float32),
    }


class GruPass:
    """A forward pass of the layer `name` over a window; `states` holds the hidden state at every time step.

    `carry_mask` has a row per step: 0 where a batch element's state is reset before that step, and 1 elsewhere.
    """

    def __init__(
        self,
        weights: Weights,
        name: str,
        inputs: np.ndarray,
        carry_mask: np.ndarray,
        state: np.ndarray | None = None,
    ):
        self._name = name
        self._inputs = inputs
        self._carry = carry_mask
        self._from_input = weights[f"{name}.input"]
        self._from_state = weights[f"{name}.state"]
        hidden_size = self._from_state.shape[1]
        # Compute sigmoid and tanh from exp(-2 * x), which on some processors costs less than half as much as tanh.
        recurrent_weights = -2 * self._from_state
        self._gates = -2 * self._from_input @ inputs
        self._gates -= 2 * weights[f"{name}.bias"]
        self._history = np.empty(
            (len(inputs) + 1, hidden_size, inputs.shape[2]), inputs.dtype
        )
        self._history[0] = 0 if state is None else state
        self.states = self._history[1:]
        # Per-step overhead dominates at small batch sizes, so preallocate the buffers and constants.
        h_proj = np.empty_like(self._gates[0])
        one = np.array(1, inputs.dtype)
        two = np.array(2, inputs.dtype)
        gate_proj = h_proj[: 2 * hidden_size]
        candidate_proj = h_proj[2 * hidden_size :]
        gates = self._gates[:, : 2 * hidden_size], *np.split(self._gates, 3, axis=1)
        steps = zip(*gates, self._history, self.states, carry_mask)
        with np.errstate(
            over="ignore"
        ):  # Overflow is safe: an infinite denominator gives the correct limit.
            for sigmoid_gates, reset, update, candidate, h_prev, h_next, mask in steps:
                np.multiply(h_prev, mask, out=h_next)
                np.matmul(recurrent_weights, h_next, out=h_proj)
                sigmoid_gates += gate_proj
                np.exp(sigmoid_gates, out=sigmoid_gates)
                sigmoid_gates += one
                np.divide(one, sigmoid_gates, out=sigmoid_gates)
                candidate_proj *= reset
                candidate += candidate_proj
                np.exp(candidate, out=candidate)
                candidate += one
                np.divide(two, candidate, out=candidate)
                candidate -= one
                h_next -= candidate
                h_next *= update
                h_next += candidate

    def backward(self, output_grads: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Return the weight and input gradients, given those of `states`. BPTT is truncated at the window's start."""
        steps, hidden_size, batch_size = output_grads.shape
        reset, update, candidate = np.split(self._gates, 3, axis=1)
        h_prev = self._history[:-1] * self._carry[:, None]
        candidate_grads = (1 - update) * (1 - candidate * candidate)
        partials = np.empty((steps, 3, hidden_size, batch_size), output_grads.dtype)
        np.multiply(candidate_grads, reset, out=partials[:, 2])
        np.multiply(
            partials[:, 2] * (1 - reset),
            2 * self._from_state[2 * hidden_size :] @ h_prev,
            out=partials[:, 0],
        )
        np.multiply(self.states - candidate, 2 - 2 * update, out=partials[:, 1])

        gate_grads = partials.reshape(steps, 3 * hidden_size, batch_size)
        state_grad = np.zeros_like(output_grads[0])
        for step in reversed(range(steps)):
            state_grad += output_grads[step]
            partials[step] *= state_grad
            candidate_grads[step] *= state_grad
            state_grad *= update[step]
            state_grad += self._from_state.T @ gate_grads[step]
            state_grad *= self._carry[step]
        gradients = {f"{self._name}.state": weight_gradient(gate_grads, h_prev)}
        partials[:, 2] = candidate_grads
        gradients[f"{self._name}.input"] = weight_gradient(gate_grads, self._inputs)
        gradients[f"{self._name}.bias"] = gate_grads.sum(axis=0).sum(
            axis=1, keepdims=True
        )
        return gradients, self._from_input.T @ gate_grads


def weight_gradient(output_grads: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return the gradient of a weight matrix that was applied to `inputs` at every time step."""
    return (output_grads @ inputs.transpose(0, 2, 1)).sum(axis=0)


def embedding_gradient(
    indices: np.ndarray, output_grads: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return the gradient of an embedding table with `vocab_size` rows, looked up at `indices` (steps, batch)."""
    flat_indices = indices.ravel().astype(np.intp)
    sums = [
        np.bincount(flat_indices, feature.ravel(), vocab_size)
        for feature in output_grads.transpose(1, 0, 2)
    ]
    return np.array(sums, output_grads.dtype).T


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) with gradient clipping by global norm. Updates weights in place."""

    def __init__(self, weights: Weights, max_norm: float = 1.0):
        self._weights = weights
        self._max_norm = max_norm
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step to the weights."""
        self._steps += 1
        norm = (
            sum(float(np.square(gradient).sum()) for gradient in gradients.values())
            ** 0.5
        )
        clip_scale = self._max_norm / max(norm, self._max_norm)
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment *= 0.9
            first_moment += 0.1 * clip_scale * gradient
            second_moment *= 0.99
            second_moment += 0.01 * clip_scale**2 * np.square(gradient)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-5)
            )
