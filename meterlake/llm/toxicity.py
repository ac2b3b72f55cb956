"""Toxicity scoring with a bidirectional GRU and attention pooling.

Each word is represented by its hashed embedding concatenated with its pooled character n-gram embeddings, which
handles unseen inflections and misspellings. Texts are split into overlapping windows and take the maximum score over
all windows, so one abusive sentence is not averaged away in a long document.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_normalized_utf8_buffers,
    split_words,
    string_hashes,
    from_utf8_buffers,
    rebatch_texts,
    to_utf8_buffers,
)
from meterlake.llm.recurrent import (
    Adam,
    GruPass,
    Weights,
    init_gru_weights,
    weight_gradient,
    random_matrix,
    embedding_gradient,
)
from meterlake.llm.sampling import SampleBound, labelled_sample
from meterlake.llm.workers import Arrays, map_column
from meterlake.plans.sizing import repartition_if_small

SAMPLE = SampleBound(documents=4_000, text_bytes=12 << 20)

WINDOW_WORDS = 48
STRIDE_WORDS = 36
GRAM_LENGTHS = (3, 4, 5)
TABLE_BITS = 17
EMBEDDING_SIZE = 8
HIDDEN_SIZE = 12

_SCORED_WINDOWS = 256
_EMBEDDED_WORDS = 8192
_TOXIC_PER_STEP = 16
_CLEAN_PER_STEP = 48


class Windows:
    """Sliding word windows over a batch of texts, with embedding indices for each distinct word and its n-grams."""

    def __init__(self, texts: pa.Array):
        vocab, self.codes, counts = split_words(
            from_utf8_buffers(*to_normalized_utf8_buffers(texts, str.isalnum))
        )
        self.word_rows = (string_hashes(vocab) >> np.uint64(64 - TABLE_BITS)).astype(
            np.intp
        )
        self._gram_rows, self._gram_offsets = _gram_rows(vocab)
        self.word_offsets = lengths_to_offsets(counts)
        # Align the last window with the end of the text so it is as long as the others.
        last_start = np.maximum(counts - WINDOW_WORDS, 0)
        num_windows = np.where(counts > 0, 1 - (-last_start // STRIDE_WORDS), 0)
        self.text = parent_indices(num_windows)
        starts = np.minimum(
            concat_ranges(np.zeros_like(counts), num_windows) * STRIDE_WORDS,
            last_start[self.text],
        )
        self._starts, self._ends = (
            self.word_offsets[self.text] + starts,
            self.word_offsets[self.text + 1],
        )

    def words(self, window_ids: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' word ids, shaped (steps, batch), and a mask that is 1 for words and 0 for padding."""
        positions = self._starts[window_ids] + np.arange(WINDOW_WORDS)[:, None]
        ends = self._ends[window_ids]
        return self.codes[np.minimum(positions, ends - 1)], (positions < ends).astype(
            np.float32
        )

    def grams(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated n-gram embedding indices of the given words and the n-gram count per word."""
        counts = self._gram_offsets[word_ids + 1] - self._gram_offsets[word_ids]
        return (
            self._gram_rows[concat_ranges(self._gram_offsets[word_ids], counts)].astype(
                np.intp
            ),
            counts,
        )


def _gram_rows(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams starting at each byte of a word or its leading space, and per-word offsets."""
    data, offsets = to_utf8_buffers(words)
    padding = max(GRAM_LENGTHS)
    start_counts = np.diff(offsets) + 1
    data = np.insert(data, np.repeat(offsets, padding), ord(" "))
    starts = concat_ranges(
        offsets[:-1] + padding * np.arange(1, len(offsets)) - 1, start_counts
    )
    hashes = np.zeros(len(starts), np.uint32)
    buckets = []
    for length in range(1, padding + 1):
        hashes = (hashes + data[length - 1 :][starts]) * np.uint32(0x9E3779B1)
        if length in GRAM_LENGTHS:
            buckets.append(hashes >> np.uint32(32 - TABLE_BITS))
    return np.column_stack(buckets).ravel(), lengths_to_offsets(start_counts) * len(
        GRAM_LENGTHS
    )


def run_network(
    weights: Weights, inputs: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, Callable]:
    """Return per-window logits and a backward function that maps logit gradients to weight and input gradients."""
    fwd_gru = GruPass(weights, "ahead", inputs, mask)
    rev_gru = GruPass(weights, "back", inputs[::-1], np.roll(mask[::-1], 1, axis=0))
    states = np.concatenate([fwd_gru.states, rev_gru.states[::-1]], axis=1)
    attention_scores, token_logits = (weights["heads"] @ states).transpose(1, 0, 2)
    attention_scores = np.where(mask > 0, attention_scores, -np.inf)
    attention = np.exp(attention_scores - attention_scores.max(axis=0))
    attention /= attention.sum(axis=0)
    # The output layer is linear, so it can be applied to each state before pooling.
    pooled = (attention * token_logits).sum(axis=0)

    def backward(d_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        d_heads = np.stack(
            [d_logits * attention * (token_logits - pooled), d_logits * attention],
            axis=1,
        )
        d_fwd, d_rev = np.split(weights["heads"].T @ d_heads, 2, axis=1)
        (fwd_grads, d_fwd_inputs), (rev_grads, d_rev_inputs) = fwd_gru.backward(
            d_fwd
        ), rev_gru.backward(d_rev[::-1])
        output_grads = {
            "heads": weight_gradient(d_heads, states),
            "bias": d_logits.sum(keepdims=True),
        }
        return fwd_grads | rev_grads | output_grads, d_fwd_inputs + d_rev_inputs[::-1]

    return pooled + weights["bias"], backward


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityModel:
    """Network weights and two embedding tables shaped (features, rows). The size is fixed at about 8 MB."""

    weights: Weights
    word_table: np.ndarray
    gram_table: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, from 0 to 1: the maximum toxicity probability over all windows of the text.

        Texts without words, including null and empty ones, score 0. Rows are scored independently, so ids may
        be null or duplicated. Empty input returns an empty DataFrame.
        """

        def predict(arrays: Arrays) -> Arrays:
            return (pa.array(self.predict(texts)) for texts in rebatch_texts(arrays))

        return repartition_if_small(docs).withColumn(
            "score", map_column(docs, "text", predict, "double")
        )

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity score of each text in a batch."""
        windows = Windows(texts)
        scores = np.zeros(len(texts))
        np.maximum.at(scores, windows.text, _sigmoid(self.window_logits(windows)))
        return scores

    def window_logits(self, windows: Windows) -> np.ndarray:
        """Return the logit of each window."""
        vocab_ids = np.arange(len(windows.word_rows))
        chunks = np.array_split(vocab_ids, 1 + len(vocab_ids) // _EMBEDDED_WORDS)
        embeddings = np.concatenate(
            [self.embed(windows, word_ids) for word_ids in chunks]
        )
        logits = np.zeros(len(windows.text))
        for start in range(0, len(logits), _SCORED_WINDOWS):
            batch = slice(start, start + _SCORED_WINDOWS)
            word_ids, mask = windows.words(batch)
            logits[batch], _ = run_network(
                self.weights, embeddings.take(word_ids, axis=0).transpose(0, 2, 1), mask
            )
        return logits

    def embed(self, windows: Windows, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's embedding concatenated with its pooled n-gram embeddings."""
        gram_rows, counts = windows.grams(word_ids)
        starts = lengths_to_offsets(counts)[:-1]
        pooled_grams = [
            np.add.reduceat(feature[gram_rows], starts) / np.sqrt(counts)
            for feature in self.gram_table
        ]
        return np.column_stack(
            [*self.word_table[:, windows.word_rows[word_ids]], *pooled_grams]
        ).astype(np.float32)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample: SampleBound = SAMPLE
) -> ToxicityModel:
    """Train on a bounded sample of the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Other labels, including nulls, are ignored. If no toxic example has words, all texts score close to 0;
    if only toxic examples do, all score close to 1.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        F.col("toxic").isin(0, 1)
    )
    examples = labelled_sample(docs, valid_labels, sample)
    return train(examples["text"].combine_chunks(), examples["label"].to_numpy())


def train(
    texts: pa.Array,
    labels: np.ndarray,
    phases: int = 3,
    steps: int = 120,
    lr: float = 0.02,
) -> ToxicityModel:
    """Fit a model to labelled texts using multiple-instance learning.

    Labels apply to whole texts and do not identify the toxic window. In the first phase every window inherits its
    text's label; later phases train on each text's highest-scoring window under the current model.
    """
    rng = np.random.default_rng(0)
    windows = Windows(texts)
    weights = {
        "heads": random_matrix(rng, 2, 2 * HIDDEN_SIZE),
        "bias": np.zeros(1, np.float32),
    }
    for direction in ("ahead", "back"):
        weights |= init_gru_weights(rng, direction, 2 * EMBEDDING_SIZE, HIDDEN_SIZE)
    model = ToxicityModel(
        weights, *np.zeros((2, EMBEDDING_SIZE, 1 << TABLE_BITS), np.float32)
    )
    targets = labels[windows.text].astype(np.float32)
    if targets.all() or not targets.any():
        weights["bias"] += 10 if targets.any() else -10
        return model

    model.word_table[0], model.gram_table[0] = _log_count_ratios(windows, labels)
    optimizer = Adam(weights)
    train_ids = np.arange(len(targets))
    for phase in range(phases):
        if phase:
            ranked_ids = np.argsort(-model.window_logits(windows), kind="stable")
            train_ids = ranked_ids[
                np.unique(windows.text[ranked_ids], return_index=True)[1]
            ]
        toxic_ids = train_ids[targets[train_ids] == 1]
        clean_ids = train_ids[targets[train_ids] == 0]
        for _ in range(steps):
            batch = np.concatenate(
                [
                    rng.choice(toxic_ids, _TOXIC_PER_STEP),
                    rng.choice(clean_ids, _CLEAN_PER_STEP),
                ]
            )
            _train_step(
                model, optimizer, windows, batch, targets[batch], lr / (1 + phase)
            )
    return model


def _train_step(
    model: ToxicityModel,
    optimizer: Adam,
    windows: Windows,
    batch: np.ndarray,
    targets: np.ndarray,
    lr: float,
) -> None:
    """Run one optimization step on the cross-entropy loss of a batch of windows."""
    word_ids, mask = windows.words(batch)
    unique_ids, inverse = np.unique(word_ids, return_inverse=True)
    inputs = model.embed(windows, unique_ids)[
        inverse.reshape(word_ids.shape)
    ].transpose(0, 2, 1)
    logits, backward = run_network(model.weights, inputs, mask)
    grads, d_inputs = backward((_sigmoid(logits) - targets) / len(batch))
    optimizer.step(grads, lr)
    # Use plain SGD for embeddings: Adam would amplify the updates of rare words and overfit the sample.
    word_updates, gram_updates = np.split(
        -lr * len(batch) * embedding_gradient(inverse, d_inputs, len(unique_ids)).T, 2
    )
    gram_rows, counts = windows.grams(unique_ids)
    gram_updates /= np.sqrt(counts)
    for feature in range(EMBEDDING_SIZE):
        np.add.at(
            model.word_table[feature],
            windows.word_rows[unique_ids],
            word_updates[feature],
        )
        np.add.at(
            model.gram_table[feature],
            gram_rows,
            np.repeat(gram_updates[feature], counts),
        )


def _log_count_ratios(windows: Windows, labels: np.ndarray) -> np.ndarray:
    """Return initial word and n-gram embedding values: a lower confidence bound on the toxic-to-clean log ratio.

    This is the log-count ratio of Wang and Manning (2012) minus two standard errors. It highlights the few
    discriminative words from the first step, which matters when there are only dozens of toxic examples.
    """
    doc_freqs = np.zeros((2, 2, 1 << TABLE_BITS))
    for label, word_ids in zip(
        labels, np.split(windows.codes, windows.word_offsets[1:-1])
    ):
        doc_freqs[label, 0, windows.word_rows[word_ids]] += 1
        doc_freqs[label, 1, windows.grams(word_ids)[0]] += 1
    priors = np.bincount(labels) / len(labels)
    clean, toxic = doc_freqs + 2 * priors[:, None, None]
    return (
        np.log(toxic / clean * priors[0] / priors[1])
        - 2 * np.sqrt(1 / toxic + 1 / clean)
    ).clip(min=0)
