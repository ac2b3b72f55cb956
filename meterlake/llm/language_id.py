"""Language identification using string kernels.

The kernel counts the byte n-grams of lengths 1 to 5 shared by two passages, normalized to 1 for identical passages.
A few hundred landmark passages form a Nystroem approximation, on which a one-vs-rest ridge regression is fitted per
language. The landmarks are then folded into the coefficients, so scoring a batch only requires multiplying its
n-gram presence matrix by a small weight matrix.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_normalized_utf8_buffers,
    make_struct_array,
    rebatch_texts,
)
from meterlake.llm.documents import unique_column_name, with_fields
from meterlake.llm.sampling import SampleBound, labelled_sample
from meterlake.llm.workers import Arrays, map_column
from meterlake.plans.sizing import repartition_if_small

UNDETERMINED = "und"
SAMPLE = SampleBound(documents=2_000, text_bytes=8 << 20)

MAX_NGRAM_LENGTH = 5
GRAM_BITS = 15
# Presence features saturate on very long texts, so texts are scored in passages of at most this size.
PASSAGE_BYTES = 2048

_PASSAGES_PER_BLOCK = 32
_SNIPPET_CHARACTERS = 32


def iter_ngram_presence_blocks(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (source text indices, passage sizes, binary n-gram presence matrix) for each block of passages."""
    data, offsets = to_normalized_utf8_buffers(texts, str.isalpha)
    # Pad each text with spaces to mark its boundaries and prevent n-grams from spanning two texts.
    data = np.insert(data, np.repeat(offsets, MAX_NGRAM_LENGTH), ord(" "))
    lengths = np.diff(offsets) + MAX_NGRAM_LENGTH
    n_passages = -(-lengths // PASSAGE_BYTES)
    text_indices = parent_indices(n_passages)
    sizes = (
        lengths[text_indices] + concat_ranges(np.zeros_like(n_passages), n_passages)
    ) // n_passages[text_indices]
    starts = lengths_to_offsets(sizes)
    for block_start in range(0, len(text_indices), _PASSAGES_PER_BLOCK):
        block = slice(block_start, block_start + _PASSAGES_PER_BLOCK)
        row_offsets = parent_indices(sizes[block]) << GRAM_BITS
        presence = np.zeros(len(sizes[block]) << GRAM_BITS, bool)
        hashes = np.zeros(len(row_offsets), np.uint32)
        for start in range(starts[block_start], starts[block_start] + MAX_NGRAM_LENGTH):
            hashes = (hashes + data[start : start + len(row_offsets)]) * np.uint32(
                0x9E3779B1
            )
            presence[row_offsets + (hashes >> np.uint32(32 - GRAM_BITS))] = True
        yield text_indices[block], sizes[block], presence.reshape(
            -1, 1 << GRAM_BITS
        ).astype(np.float32)


def _normalize_rows(presence: np.ndarray) -> np.ndarray:
    return presence / np.sqrt(presence.sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class LanguageClassifier:
    """A linear classifier with one weight per hashed n-gram and learned language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict `lang_pred` and `score` for a batch of texts, weighting each text's passages by size."""
        # The extra column counts each passage's n-grams, which is needed to normalize the kernel.
        augmented_weights = np.column_stack(
            [self.weights, np.ones(len(self.weights), np.float32)]
        )
        scores = np.zeros((len(texts), len(self.languages) + 1))
        for text_indices, sizes, presence in iter_ngram_presence_blocks(texts):
            products = presence @ augmented_weights
            np.add.at(
                scores,
                text_indices,
                products * (sizes / np.sqrt(products[:, -1]))[:, None],
            )
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        positive_scores = scores[:, :-1].clip(min=0) * has_letter[:, None]
        scores[:, -1] = np.where(has_letter, -np.inf, np.inf)
        return make_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(
                scores.argmax(axis=1)
            ),
            score=positive_scores.max(axis=1, initial=0)
            / positive_scores.sum(axis=1).clip(min=1e-12),
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add `lang_pred` and `score`, the predicted language's fraction (0 to 1) of the positive regression outputs.

        Texts that are null or contain no letters get "und" with score 0, as do all texts if no language was learned.
        Ties go to the language that sorts first. Each row is scored on its own full text, so ids may be null
        or duplicated. Empty input returns no rows.
        """
        return with_fields(
            repartition_if_small(docs), self._prediction(docs), ["lang_pred", "score"]
        )

    def keep(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: tuple[str, ...] | None = None,
    ) -> DataFrame:
        """Filter to rows in one of `languages` (default: any learned) scoring at least `min_score`. Adds no columns.

        If no language was learned and `languages` is None, only texts without letters are dropped.
        """
        if not self.languages and languages is None:
            return docs.filter(F.col("text").rlike(r"\pL"))
        prediction_col = unique_column_name(docs, "prediction")
        is_target_language = F.col(prediction_col)["lang_pred"].isin(
            *(self.languages if languages is None else languages)
        )
        predictions = repartition_if_small(docs).withColumn(
            prediction_col, self._prediction(docs)
        )
        return predictions.filter(
            is_target_language & (F.col(prediction_col)["score"] >= min_score)
        ).drop(prediction_col)

    def _prediction(self, docs: DataFrame) -> Column:
        def predict_batches(arrays: Arrays) -> Arrays:
            return map(self.predict, rebatch_texts(arrays))

        return map_column(
            docs, "text", predict_batches, "lang_pred string, score double"
        )


def fit_language_classifier(
    docs: DataFrame,
    sample_bound: SampleBound = SAMPLE,
    n_landmarks: int = 256,
    reg_param: float = 0.05,
) -> LanguageClassifier:
    """Fit a classifier on a bounded sample of the rows with non-null `doc_id`, `text` and `lang`."""
    examples = labelled_sample(docs, docs.select("doc_id", "lang"), sample_bound)
    if not len(examples):
        return LanguageClassifier((), np.zeros((1 << GRAM_BITS, 0), np.float32))
    languages, labels = np.unique(examples["label"].to_pylist(), return_inverse=True)
    # Augment the sample with a short prefix of each text, so the model learns short texts as well as long ones.
    texts = examples["text"].combine_chunks()
    snippets = pc.utf8_slice_codeunits(texts, 0, _SNIPPET_CHARACTERS)
    texts = pa.concat_arrays([texts, snippets])
    labels = np.tile(labels, 2)

    basis = _sample_landmarks(texts, labels, max(n_landmarks, len(languages)))
    eigenvalues, eigenvectors = np.linalg.eigh((basis @ basis.T).astype(np.float64))
    above_tolerance = eigenvalues > 1e-4
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])

    gram = reg_param * np.eye(whitening.shape[1])
    moments = np.zeros((whitening.shape[1], len(languages)))
    for text_indices, _, presence in iter_ngram_presence_blocks(texts):
        features = _normalize_rows(presence) @ basis.T @ whitening
        gram += features.T @ features
        moments += features.T @ (
            labels[text_indices, None] == np.arange(len(languages))
        )
    coefficients = whitening @ np.linalg.solve(gram, moments)
    return LanguageClassifier(
        tuple(languages.tolist()), basis.T @ coefficients.astype(np.float32)
    )


def _sample_landmarks(
    texts: pa.Array, labels: np.ndarray, n_landmarks: int
) -> np.ndarray:
    """Sample texts round-robin across languages and return the normalized presence vector of each first passage."""
    rng = np.random.default_rng(0)
    rank_in_class = np.zeros(len(labels), np.int64)
    for label, class_size in enumerate(np.bincount(labels)):
        rank_in_class[labels == label] = rng.permutation(class_size)
    sampled_rows = np.argsort(rank_in_class, kind="stable")[:n_landmarks]
    return np.concatenate(
        [
            _normalize_rows(
                next(iter_ngram_presence_blocks(texts[row : row + 1]))[2][:1]
            )
            for row in sampled_rows
        ]
    )
