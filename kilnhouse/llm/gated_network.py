"""A gated recurrent network over symbols, with a class-factored softmax.

The cell is the gated recurrent unit (GRU) of Cho et al. (2014). A symbol's probability is
P(class) * P(symbol | class) (Goodman, 2001), so each step computes two small softmaxes instead
of one over the full vocabulary. Symbol 0 ends a text, and every text starts from the zero state.

Each gate of a batch is contiguous in memory. States are stored as columns in training, which suits its
matrix products, and as rows in scoring, where the batch shrinks as its texts end.
"""

import math
from dataclasses import dataclass
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from kilnhouse.llm.batches import lengths_to_offsets, positions_in_runs
from kilnhouse.llm.softmax import SCORE_UNIT, Softmax

END_SYMBOL = 0
# Small enough for a window's class and member logits to fit in the CPU cache.
SCORING_WINDOW_TOKENS = 4096
# Stored as an array, because NumPy would convert a Python scalar on every operation.
_HALF = np.array(0.5, np.float32)


@dataclass(frozen=True)
class NetworkShape:
    hidden: int = 16
    classes: int = 32
    members: int = 64

    @property
    def symbols(self) -> int:
        return self.classes * self.members

    def layers(self, flat: np.ndarray | None = None) -> SimpleNamespace:
        """Return per-layer views of `flat` (zeros by default). Output layers store their bias in the last column."""
        shapes = {
            "embedding": (self.symbols, self.hidden),
            "from_input": (3 * self.hidden, self.hidden),
            "from_state": (3 * self.hidden, self.hidden),
            "gate_bias": (3 * self.hidden, 1),
            "classes": (self.classes, self.hidden + 1),
            "members": (self.classes, self.members, self.hidden + 1),
        }
        offsets = lengths_to_offsets([math.prod(shape) for shape in shapes.values()])
        flat = np.zeros(offsets[-1], np.float32) if flat is None else flat
        parts = dict(zip(shapes, np.split(flat, offsets[1:-1]), strict=True))
        return SimpleNamespace(
            flat=flat,
            **{name: part.reshape(shapes[name]) for name, part in parts.items()}
        )


def initial_weights(shape: NetworkShape, masses: np.ndarray, seed: int) -> np.ndarray:
    """Return random weights with output biases set from `masses`, so training starts from the unigram distribution."""
    rng = np.random.default_rng(seed)
    layers = shape.layers()
    gate_scale = shape.hidden**-0.5
    for layer, scale in (
        (layers.embedding, 0.1),
        (layers.from_input, gate_scale),
        (layers.from_state, gate_scale / 2),
    ):
        layer[:] = rng.normal(0, scale, layer.shape)
    layers.classes[:] = rng.normal(0, 0.05, layers.classes.shape)
    # Initialize the update gate biases for memory timescales of one to about fifty steps.
    layers.gate_bias[: shape.hidden, 0] = np.linspace(-1, 4, shape.hidden)
    masses_by_class = masses.reshape(shape.classes, shape.members)
    layers.classes[:, -1] = np.log(masses_by_class.sum(axis=1) / masses.sum())
    layers.members[:, :, -1] = np.log(
        masses_by_class / masses_by_class.sum(axis=1, keepdims=True)
    )
    return layers.flat


class GatedNetwork:
    def __init__(self, shape: NetworkShape, weights: np.ndarray):
        self.shape = shape
        self.weights = shape.layers(weights.copy())

    def log_likelihoods(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log-likelihood of each text.

        Texts are batched longest first and processed in windows of bounded size. Hidden states carry over
        between windows, so every symbol is conditioned on all preceding symbols in its text.
        """
        lengths = np.diff(offsets)
        length_order = np.argsort(-lengths, kind="stable")
        starts = offsets[length_order]
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        window_ids = np.cumsum(active_counts) // SCORING_WINDOW_TOKENS
        hidden_size = self.shape.hidden
        outputs = _OutputLayers(self.weights)
        state = self.zero_state(len(lengths)).T
        totals = np.zeros(len(lengths))
        inputs_by_symbol, recurrent_weights = (
            layer.reshape(3, hidden_size, -1).transpose(0, 2, 1).copy()
            for layer in (
                self._inputs(self._embedding()),
                self._halved(self.weights.from_state),
            )
        )
        for first, end in pairwise(
            [0, *np.flatnonzero(np.diff(window_ids)) + 1, len(active_counts)]
        ):
            batch_sizes = active_counts[first:end]
            batch_idx = positions_in_runs(batch_sizes)
            window = symbols.take(
                starts.take(batch_idx) + np.repeat(np.arange(first, end), batch_sizes)
            )
            inputs = inputs_by_symbol.take(window, axis=1)
            features = self._features(len(window))
            for start, stop in pairwise(lengths_to_offsets(batch_sizes).tolist()):
                features[start:stop, :-1] = state = state[: stop - start]
                state = _recurrent_step(
                    state, state @ recurrent_weights, inputs[:, start:stop]
                )[0]
            prediction = _Prediction(outputs, features, window)
            totals[length_order[: batch_sizes[0]]] += np.bincount(
                batch_idx.take(prediction.order), prediction.log_probabilities
            )
        return totals

    def zero_state(self, batch_size: int) -> np.ndarray:
        return np.zeros((self.shape.hidden, batch_size), self.weights.flat.dtype)

    def backpropagate(
        self, window: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss, gradient and final hidden state for a window of shape (steps, batch size).

        Backpropagation is truncated at the window's first step. Pass the returned state to the next window.
        """
        hidden_size = self.shape.hidden
        weights = self.weights
        embedded = self._embedding().take(window, axis=0)
        ended_idx = [row.nonzero()[0] for row in window == END_SYMBOL]
        inputs = self._inputs(embedded)
        features = self._features(*window.shape)
        step_caches = []
        hidden_states = features[..., :-1]
        recurrent_weights = self._halved(weights.from_state)
        for t, step_input in enumerate(inputs.reshape(len(window), 3, hidden_size, -1)):
            hidden_states[t] = state.T
            state, *cache = _recurrent_step(
                state, (recurrent_weights @ state).reshape(step_input.shape), step_input
            )
            if len(ended_idx[t]):
                state[:, ended_idx[t]] = 0
            step_caches.append(cache)

        gradient = self.shape.layers(np.zeros_like(weights.flat))
        prediction = _Prediction(
            _OutputLayers(weights),
            features.reshape(-1, hidden_size + 1),
            window.ravel(),
        )
        d_output = prediction.backpropagate(gradient).reshape(hidden_states.shape)

        # The recurrent and input terms share their update and reset gate gradients, so their views overlap there.
        d_gates = np.empty((len(window), 4 * hidden_size, window.shape[1]), state.dtype)
        d_state = np.zeros_like(state)
        d_recurrent = d_gates[:, : 3 * hidden_size]
        d_inputs = d_gates[:, hidden_size:]
        recurrent_row_order = np.arange(-hidden_size, 2 * hidden_size)
        transposed_weights = weights.from_state[recurrent_row_order].T.copy()
        for t in reversed(range(len(window))):
            update, reset, recurrent_term, candidate, gated_delta = step_caches[t]
            d_recurrent_term, d_update, d_reset, d_candidate = d_gates[t].reshape(
                4, hidden_size, -1
            )
            if len(ended_idx[t]):
                d_state[:, ended_idx[t]] = 0
            d_carry = d_state * update
            d_state -= d_carry
            np.multiply(d_state, gated_delta, out=d_update)
            candidate *= candidate
            candidate *= d_state
            np.subtract(d_state, candidate, out=d_candidate)
            np.multiply(d_candidate, reset, out=d_recurrent_term)
            np.subtract(d_candidate, d_recurrent_term, out=d_reset)
            d_reset *= recurrent_term
            d_state = transposed_weights @ d_recurrent[t]
            d_state += d_carry
            d_state += d_output[t].T

        gradient.from_state[recurrent_row_order] = (d_recurrent @ hidden_states).sum(
            axis=0
        )
        d_input_weights = (d_inputs @ embedded).sum(axis=0)
        gradient.from_input[:], gradient.gate_bias[:] = (
            d_input_weights[:, :-1],
            d_input_weights[:, -1:],
        )
        embedding_idx = hidden_size * window[:, None] + np.arange(hidden_size)[:, None]
        np.add.at(
            gradient.embedding.reshape(-1),
            embedding_idx.ravel(),
            (weights.from_input.T @ d_inputs).ravel(),
        )
        return -prediction.log_probabilities.sum(), gradient.flat, state

    def _features(self, *rows: int) -> np.ndarray:
        """Allocate rows of hidden units, each with a trailing 1 for the bias term."""
        return np.ones((*rows, self.shape.hidden + 1), self.weights.flat.dtype)

    def _embedding(self) -> np.ndarray:
        features = self._features(self.shape.symbols)
        features[:, :-1] = self.weights.embedding
        return features

    def _inputs(self, embedded: np.ndarray) -> np.ndarray:
        return self._halved(
            np.hstack([self.weights.from_input, self.weights.gate_bias])
        ) @ embedded.swapaxes(-1, -2)

    def _halved(self, layer: np.ndarray) -> np.ndarray:
        """Halve the update and reset gate weights, since `_recurrent_step` computes sigmoid(x) from tanh(x / 2)."""
        return np.concatenate(
            [layer[: 2 * self.shape.hidden] * _HALF, layer[2 * self.shape.hidden :]]
        )


def _recurrent_step(
    state: np.ndarray, recurrent: np.ndarray, inputs: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the next hidden state and the activations needed for backpropagation. Overwrites `recurrent`."""
    gates = recurrent[:2]
    update = recurrent[0]
    reset = recurrent[1]
    recurrent_term = recurrent[2]
    gates += inputs[:2]
    np.tanh(gates, out=gates)
    gates *= _HALF
    gates += _HALF
    recurrent_term *= reset
    candidate = np.tanh(recurrent_term + inputs[2])
    gated_delta = state - candidate
    gated_delta *= update
    return (
        candidate + gated_delta,
        update,
        reset,
        recurrent_term,
        candidate,
        gated_delta,
    )


class _OutputLayers:
    """Output layers rescaled to `SCORE_UNIT`. Features lie in [-1, 1], so the weights bound the logits."""

    def __init__(self, weights: SimpleNamespace):
        self.weights = weights
        layers = (weights.classes, weights.members)
        self.classes, self.members = (layer * (1 / SCORE_UNIT) for layer in layers)
        self.bound = max(np.abs(layer).max() * layer.shape[-1] for layer in layers)


class _Prediction:
    """The class and member softmaxes for a batch of features. `order` sorts the batch by target class."""

    def __init__(
        self, outputs: _OutputLayers, features: np.ndarray, targets: np.ndarray
    ):
        classes, members = np.divmod(targets, outputs.members.shape[1])
        self.order = np.argsort(classes.astype(np.int16), kind="stable")
        self._weights, self._features = outputs.weights, features.take(
            self.order, axis=0
        )
        offsets = lengths_to_offsets(np.bincount(classes)).tolist()
        self._runs = [
            (class_id, slice(*run))
            for class_id, run in enumerate(pairwise(offsets))
            if run[0] < run[1]
        ]

        self._classes = Softmax(
            self._features @ outputs.classes.T, classes.take(self.order), outputs.bound
        )
        member_logits = np.empty(
            (len(targets), outputs.members.shape[1]), features.dtype
        )
        for class_id, run in self._runs:
            np.dot(
                self._features[run], outputs.members[class_id].T, out=member_logits[run]
            )
        self._members = Softmax(member_logits, members.take(self.order), outputs.bound)
        self.log_probabilities = (
            self._classes.log_probabilities.astype(np.float64)
            + self._members.log_probabilities
        )

    def backpropagate(self, gradient: SimpleNamespace) -> np.ndarray:
        """Write the output layer gradients into `gradient` and return the hidden state gradients."""
        errors, factors = self._members.errors()
        features = self._features * factors
        d_states = np.empty_like(self._features[:, :-1])
        for class_id, run in self._runs:
            gradient.members[class_id] = np.dot(features[run].T, errors[run]).T
            np.matmul(
                errors[run], self._weights.members[class_id, :, :-1], out=d_states[run]
            )
        d_states *= factors
        errors, factors = self._classes.errors()
        errors *= factors
        gradient.classes[:] = (self._features.T @ errors).T
        d_states += errors @ self._weights.classes[:, :-1]
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        return d_states.take(inverse_order, axis=0)


class AdaGradTrainer:
    """Trains a network using truncated backpropagation through time and AdaGrad updates."""

    def __init__(
        self,
        network: GatedNetwork,
        window_size: int,
        batch_size: int,
        learning_rate: float,
    ):
        self.network, self.updates = network, 0
        self._window = window_size
        self._lanes = batch_size
        self._learning_rate = learning_rate
        # A nonzero initial accumulator keeps a rare symbol's first updates from taking a full-size step.
        self._squares = np.ones_like(network.weights.flat)

    def learn(self, symbols: np.ndarray) -> None:
        """Split concatenated texts into equal sequences, wrapping around to pad, and train one window at a time."""
        batch_size = min(self._lanes, math.ceil(len(symbols) / self._window))
        steps = np.resize(symbols, (batch_size, math.ceil(len(symbols) / batch_size))).T
        state = self.network.zero_state(batch_size)
        for start in range(0, len(steps), self._window):
            window = np.ascontiguousarray(steps[start : start + self._window], np.intp)
            _, gradient, state = self.network.backpropagate(window, state)
            scale = np.square(gradient)
            self._squares += scale
            gradient *= self._learning_rate
            gradient /= np.sqrt(self._squares, out=scale)
            self.network.weights.flat -= gradient
            self.updates += 1
