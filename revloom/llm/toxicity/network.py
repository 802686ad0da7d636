"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

A batch consists of `inputs`, one vector per distinct word, and `windows`, a (time, window) matrix of row indices into
`inputs`. Short windows are padded with `PADDING_INDEX`, which is masked out of the attention. Recurrent weights are
indexed by direction, then by gate: update, reset, candidate.
"""

import numpy as np

Weights = dict[str, np.ndarray]

PADDING_INDEX = 0
_DIRECTIONS = (slice(None), slice(None, None, -1))


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    shapes = {
        "input": (2, 3, input_size, hidden_size),
        "recurrent": (2, 3, hidden_size, hidden_size),
        "attention": (2, hidden_size, 1),
        "output": (2, hidden_size, 1),
    }
    weights = {
        name: rng.normal(0, 0.5 / np.sqrt(shape[-2]), shape)
        for name, shape in shapes.items()
    }
    weights |= {
        "gate_bias": np.zeros((2, 3, 1, hidden_size)),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def sigmoid(values: np.ndarray) -> np.ndarray:
    result = np.tanh(0.5 * values)
    result += 1
    result *= 0.5
    return result


class ForwardPass:
    """A forward pass that computes `logits`, one per window. Calling `gradients` requires `keep_gates=True`."""

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        windows: np.ndarray,
        keep_gates: bool = False,
    ):
        self._weights = weights
        self._inputs = inputs
        self._windows = windows
        self._gates = ([], []) if keep_gates else None
        self._states = np.empty(
            (2, *windows.shape, weights["output"].shape[1]), inputs.dtype
        )
        for direction in range(2):
            self._recur(direction)

        states = self._states.reshape(2, windows.size, -1)
        projections = (
            states @ np.concatenate([weights["attention"], weights["output"]], axis=2)
        ).sum(axis=0)
        attention_scores, self._votes = projections.T.reshape(2, *windows.shape)
        attention_scores = np.where(windows == PADDING_INDEX, -np.inf, attention_scores)
        self._attention = np.exp(attention_scores - attention_scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        # The output layer is linear, so pooling its values is the same as applying it to the pooled states.
        self._pooled = (self._attention * self._votes).sum(axis=0)
        self.logits = self._pooled + weights["output_bias"]

    def _recur(self, direction: int) -> None:
        order = _DIRECTIONS[direction]
        recurrent_weights = self._weights["recurrent"][direction]
        projected_inputs = (
            self._inputs @ self._weights["input"][direction]
            + self._weights["gate_bias"][direction]
        )
        state = np.zeros_like(self._states[direction, 0])
        for word_indices, new_state in zip(
            self._windows[order], self._states[direction, order]
        ):
            input_proj = projected_inputs.take(word_indices, axis=1)
            hidden_proj = state @ recurrent_weights
            update, reset = sigmoid(input_proj[:2] + hidden_proj[:2])
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            if self._gates:
                self._gates[direction].append(
                    (state, update, reset, candidate, hidden_proj[2])
                )
            state = np.add(candidate, update * (state - candidate), out=new_state)

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate `grad_logits` through time and return the loss gradients for the weights and inputs."""
        weights, size = self._weights, self._windows.size
        grad_values = self._attention * grad_logits
        grad_scores = (grad_values * (self._votes - self._pooled)).reshape(size, 1)
        grad_values = grad_values.reshape(size, 1)
        states = self._states.reshape(2, size, -1).swapaxes(1, 2)
        grad_states = grad_scores * weights["attention"].swapaxes(
            1, 2
        ) + grad_values * weights["output"].swapaxes(1, 2)

        grads = {
            name: np.empty_like(weights[name])
            for name in ("input", "recurrent", "gate_bias")
        }
        grads["attention"], grads["output"] = states @ grad_scores, states @ grad_values
        grads["output_bias"] = grad_logits.sum(keepdims=True)
        word_vectors = self._inputs[self._windows.ravel()]
        grad_words = 0
        for direction, grad_direction_states in enumerate(
            grad_states.reshape(self._states.shape)
        ):
            grad_input_proj, grad_hidden_proj, prev_states = self._unroll(
                direction, grad_direction_states
            )
            grads["input"][direction] = word_vectors.T @ grad_input_proj
            grads["gate_bias"][direction] = grad_input_proj.sum(axis=1, keepdims=True)
            grads["recurrent"][direction] = prev_states.T @ grad_hidden_proj
            grad_words = grad_words + (
                grad_input_proj @ weights["input"][direction].swapaxes(1, 2)
            ).sum(axis=0)
        return grads, scatter_add_rows(
            self._windows.ravel(), grad_words, len(self._inputs)
        )

    def _unroll(
        self, direction: int, grad_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each gate's input and hidden projection gradients, and the previous hidden state, per position."""
        transposed_weights = self._weights["recurrent"][direction].swapaxes(1, 2)
        grad_input_proj, grad_hidden_proj = np.empty(
            (2, 3, *grad_states.shape), grad_states.dtype
        )
        prev_states = np.empty_like(grad_states)
        grad_next = 0
        steps = zip(
            np.arange(len(grad_states))[_DIRECTIONS[direction]], self._gates[direction]
        )
        for t, (state, update, reset, candidate, hidden_proj) in reversed(list(steps)):
            grad_total = grad_states[t] + grad_next
            grad_candidate = grad_total * (1 - update) * (1 - candidate**2)
            grad_input_proj[0, t] = grad_hidden_proj[0, t] = (
                grad_total * (state - candidate) * update * (1 - update)
            )
            grad_input_proj[1, t] = grad_hidden_proj[1, t] = (
                grad_candidate * hidden_proj * reset * (1 - reset)
            )
            grad_input_proj[2, t], grad_hidden_proj[2, t] = (
                grad_candidate,
                grad_candidate * reset,
            )
            prev_states[t], grad_next = state, grad_total * update + (
                grad_hidden_proj[:, t] @ transposed_weights
            ).sum(axis=0)
        flat_shape = (-1, grad_states.shape[-1])
        return (
            grad_input_proj.reshape(3, *flat_shape),
            grad_hidden_proj.reshape(3, *flat_shape),
            prev_states.reshape(flat_shape),
        )


def scatter_add_rows(
    indices: np.ndarray, rows: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum `rows` by their target `indices` into a matrix with `num_rows` rows."""
    return np.stack(
        [np.bincount(indices, column, num_rows) for column in rows.T], axis=1
    ).astype(rows.dtype)


class Adam:
    """The Adam optimiser (Kingma and Ba 2015), updating weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        corrected_rate = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
