"""A GRU language model over token ids, with a class-factored softmax.

The next token's probability is P(class) * P(token | class), so a step costs about twice the square root of the
vocabulary size instead of the full size (Mikolov et al., 2011). Token 0 marks the end of a document; as an input,
it resets the hidden state and starts the next one.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from meterlake.llm.arrays import lengths_to_offsets, parent_indices
from meterlake.llm.recurrent import (
    Adam,
    GruPass,
    Weights,
    init_gru_weights,
    random_matrix,
    embedding_gradient,
)

END = 0
EMBEDDING_SIZE = 16
HIDDEN_SIZE = 16
WINDOW_STEPS = 24

_SCORED_LANES = 1024
_SCORED_SYMBOLS = 16_384


@dataclass(frozen=True)
class WordNetwork:
    """Model weights, the output layer row of each token, and the start row of each class."""

    weights: Weights
    rows: np.ndarray
    class_starts: np.ndarray

    @classmethod
    def untrained(cls, freqs: np.ndarray) -> "WordNetwork":
        """Initialize a network that predicts the unigram distribution given by `freqs`, regardless of context.

        Classes have about equal sums of square-root frequencies, so frequent tokens fall into small classes.
        """
        order = np.argsort(-freqs, kind="stable")
        sorted_freqs = freqs[order]
        cdf = np.cumsum(np.sqrt(sorted_freqs)) / np.sqrt(sorted_freqs).sum()
        class_sizes = np.unique(
            np.ceil(cdf * np.sqrt(len(freqs)) / 2), return_counts=True
        )[1]
        class_starts = lengths_to_offsets(class_sizes)
        rng = np.random.default_rng(0)
        weights = init_gru_weights(rng, "gru", EMBEDDING_SIZE, HIDDEN_SIZE) | {
            "embedding": random_matrix(rng, len(freqs), EMBEDDING_SIZE),
            "class": np.zeros((len(class_sizes), HIDDEN_SIZE + 1), np.float32),
            "symbol": np.zeros((len(freqs), HIDDEN_SIZE + 1), np.float32),
        }
        # The last column of an output layer is its bias.
        weights["class"][:, -1] = np.log(
            np.add.reduceat(sorted_freqs, class_starts[:-1]) / freqs.sum()
        )
        weights["symbol"][:, -1] = np.log(sorted_freqs / freqs.sum())
        return cls(weights, np.argsort(order), class_starts)

    def vector(self) -> np.ndarray:
        """Flatten all weights into one vector."""
        return np.concatenate([values.ravel() for values in self.weights.values()])

    def with_vector(self, vector: np.ndarray) -> "WordNetwork":
        """Return a network of the same shape with weights copied from a flat vector."""
        parts = np.split(
            vector.astype(np.float32),
            np.cumsum([values.size for values in self.weights.values()]),
        )
        weights = {
            name: part.reshape(values.shape)
            for (name, values), part in zip(self.weights.items(), parts)
        }
        return WordNetwork(weights, self.rows, self.class_starts)

    def log_likelihoods(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each document's natural log-likelihood; `tokens` concatenates the `END`-terminated documents.

        Documents are batched by length and processed one window at a time, carrying the hidden state across
        windows. The result matches a single full pass, with memory use independent of document length.
        """
        offsets = lengths_to_offsets(lengths)
        input_ids = np.roll(tokens, 1)
        totals = np.zeros(len(lengths))
        longest_first = np.argsort(-lengths, kind="stable")
        for start in range(0, len(lengths), _SCORED_LANES):
            doc_ids = longest_first[start : start + _SCORED_LANES]
            state = None
            cursor = 0
            while len(doc_ids):
                steps = np.arange(
                    cursor,
                    min(cursor + _SCORED_SYMBOLS // len(doc_ids), lengths[doc_ids[0]]),
                )[:, None]
                positions = np.minimum(offsets[doc_ids] + steps, len(tokens) - 1)
                gru_pass = self._read(input_ids[positions], state)
                log_probs, _, _ = self._predict(
                    gru_pass.states, tokens[positions], learn=False
                )
                totals[doc_ids] += log_probs.sum(
                    axis=0, where=steps < lengths[doc_ids], dtype=np.float64
                )
                cursor += len(steps)
                doc_ids = doc_ids[lengths[doc_ids] > cursor]
                state = gru_pass.states[-1][:, : len(doc_ids)]
        return totals

    def learn(self, streams: Iterable[np.ndarray], lanes: int, rate: float) -> int:
        """Train in place for one epoch of truncated backpropagation through time; return the number of tokens seen.

        Each stream is split into up to `lanes` parallel sequences. States carry across windows; gradients do not.
        """
        optimizer, num_tokens = Adam(self.weights), 0
        for tokens in streams:
            num_windows = -(-len(tokens) // WINDOW_STEPS)
            shape = min(lanes, num_windows), WINDOW_STEPS * -(-num_windows // lanes)
            input_ids, target_ids = (
                np.resize(stream, shape).T for stream in (np.roll(tokens, 1), tokens)
            )
            state = None
            for start in range(0, len(target_ids), WINDOW_STEPS):
                window = slice(start, start + WINDOW_STEPS)
                grads, state = self.gradients(
                    input_ids[window], target_ids[window], state
                )
                optimizer.step(grads, rate)
            num_tokens += len(tokens)
        return num_tokens

    def gradients(
        self, input_ids: np.ndarray, target_ids: np.ndarray, state: np.ndarray | None
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of a window's mean negative log-likelihood, and the final hidden state."""
        gru_pass = self._read(input_ids, state)
        _, output_grads, d_states = self._predict(
            gru_pass.states, target_ids, learn=True
        )
        grads, d_inputs = gru_pass.backward(d_states)
        grads |= output_grads | {
            "embedding": embedding_gradient(input_ids, d_inputs, len(self.rows))
        }
        return {
            name: grad / target_ids.size for name, grad in grads.items()
        }, gru_pass.states[-1]

    def _read(self, input_ids: np.ndarray, state: np.ndarray | None) -> GruPass:
        inputs = self.weights["embedding"].take(input_ids, axis=0).transpose(0, 2, 1)
        return GruPass(
            self.weights,
            "gru",
            inputs,
            (input_ids != END).astype(inputs.dtype, order="C"),
            state,
        )

    def _predict(
        self, states: np.ndarray, target_ids: np.ndarray, learn: bool
    ) -> tuple:
        """Return the target log probabilities and, if `learn` is set, the output layer and state gradients."""
        steps, dim, batch_size = states.shape
        rows = self.rows[target_ids.ravel()]
        classes = parent_indices(np.diff(self.class_starts)).astype(np.int16)[rows]
        order = np.argsort(classes, kind="stable")
        hidden = np.ones((steps, batch_size, dim + 1), states.dtype)
        hidden[..., :dim] = states.transpose(0, 2, 1)
        hidden = hidden.reshape(-1, dim + 1).take(order, axis=0)
        rows = rows[order]
        classes = classes[order]

        log_probs, class_grad, d_hidden = _softmax(
            self.weights["class"], hidden, classes, learn
        )
        token_grad = np.zeros_like(self.weights["symbol"]) if learn else None
        bounds = np.searchsorted(
            classes, np.arange(len(self.class_starts), dtype=np.int16)
        )
        for i in np.flatnonzero(np.diff(bounds)):
            samples = slice(*bounds[i : i + 2])
            class_rows = slice(*self.class_starts[i : i + 2])
            layer = self.weights["symbol"][class_rows]
            targets = rows[samples] - class_rows.start
            token_log_probs, layer_grad, d_samples = _softmax(
                layer, hidden[samples], targets, learn
            )
            log_probs[samples] += token_log_probs
            if learn:
                token_grad[class_rows] = layer_grad
                d_hidden[samples] += d_samples

        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        inverse_order = inverse_order.reshape(steps, batch_size)
        if learn:
            d_hidden = (
                d_hidden.take(inverse_order, axis=0)[..., :dim]
                .transpose(0, 2, 1)
                .copy()
            )
        return (
            log_probs[inverse_order],
            {"class": class_grad, "symbol": token_grad},
            d_hidden,
        )


def _softmax(
    layer: np.ndarray, hidden: np.ndarray, targets: np.ndarray, learn: bool
) -> tuple:
    """Return the target log probabilities and, if `learn` is set, the layer and input gradients."""
    logits = layer @ hidden.T
    logits -= logits.max(axis=0)
    target_indices = targets.astype(np.intp) * len(hidden) + np.arange(len(hidden))
    log_probs = logits.take(target_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    log_probs -= np.log(sum_exp)
    if not learn:
        return log_probs, None, None
    logits *= 1 / sum_exp
    logits.ravel()[target_indices] -= 1
    return log_probs, logits @ hidden, logits.T @ layer
