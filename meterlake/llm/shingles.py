"""Word shingles and one-permutation MinHash signatures for a batch of texts."""

from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm.arrays import (
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    split_words,
    string_hashes,
)

_EMPTY_BIN = np.iinfo(np.uint64).max


class Shingles:
    """Word n-grams of a batch of texts. A text shorter than `ngram_size` is one shingle, or none if it has no words."""

    def __init__(self, texts: pa.Array, ngram_size: int):
        self._words, codes, word_counts = split_words(texts)
        self._width = ngram_size
        pad_code = len(self._words)
        pad_counts = np.where(
            word_counts > 0, np.maximum(ngram_size - word_counts, 0), 0
        )
        self._codes = np.insert(
            codes, np.repeat(np.cumsum(word_counts), pad_counts), pad_code
        )
        self.counts = np.maximum(word_counts + pad_counts - ngram_size + 1, 0)
        self._starts = concat_ranges(
            lengths_to_offsets(word_counts + pad_counts)[:-1], self.counts
        )

    def _word_codes(self) -> Iterator[np.ndarray]:
        return (self._codes[self._starts + offset] for offset in range(self._width))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per shingle that is stable across batches."""
        word_hashes = np.append(string_hashes(self._words), np.uint64(0))
        hashes = np.zeros(len(self._starts), np.uint64)
        for codes in self._word_codes():
            hashes = mix64(hashes ^ word_hashes[codes])
        return hashes

    def numbers(self) -> np.ndarray:
        """Return an integer id per shingle that is collision-free within this batch."""
        shingle_ids = np.zeros(len(self._starts), np.int64)
        base = len(self._words) + 1
        for codes in self._word_codes():
            if (int(shingle_ids.max(initial=0)) + 1) * base >= 1 << 63:
                shingle_ids = (
                    pc.dictionary_encode(shingle_ids)
                    .indices.to_numpy()
                    .astype(np.int64)
                )
            shingle_ids = shingle_ids * base + codes
        return shingle_ids

    def sets(self, values: np.ndarray) -> list[np.ndarray]:
        """Return each text's sorted, deduplicated values, given the output of `hashes` or `numbers`."""
        sets = []
        for start, stop in pairwise(lengths_to_offsets(self.counts).tolist()):
            sorted_values = np.sort(values[start:stop])
            is_first = np.ones(len(sorted_values), bool)
            np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
            sets.append(sorted_values[is_first])
        return sets

    def signatures(self, bins: int) -> np.ndarray:
        """Return `bins` MinHash values per text; two texts match in a bin with probability equal to their Jaccard index.

        One hash sets each shingle's bin and its rank in that bin. An empty bin copies the first non-empty bin in its
        own fixed random probe order (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
        """
        hashes = self.hashes()
        minima = np.full((len(self.counts), bins), _EMPTY_BIN)
        flat_indices = parent_indices(self.counts) * bins + (
            (hashes >> np.uint64(32)).astype(np.int64) * bins >> 32
        )
        np.minimum.at(minima.ravel(), flat_indices, hashes)
        signatures = minima.copy()
        rows, empty_bins = np.nonzero(
            (minima == _EMPTY_BIN) & (self.counts > 0)[:, None]
        )
        for probe_bins in _densification_probe_orders(bins):
            signatures[rows, empty_bins] = probed_values = minima[
                rows, probe_bins[empty_bins]
            ]
            rows = rows[probed_values == _EMPTY_BIN]
            empty_bins = empty_bins[probed_values == _EMPTY_BIN]
        return signatures


@cache
def _densification_probe_orders(bins: int) -> np.ndarray:
    """Return a matrix whose entry (t, b) is the bin that bin b probes on attempt t."""
    return np.argsort(mix64(np.arange(bins * bins)).reshape(bins, bins), axis=0)
