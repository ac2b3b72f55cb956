"""Tokenization of full texts with a `tokenizers` vocabulary, calling the library only for uncached words."""

import os
import re
import zlib
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from tokenizers import Tokenizer

from meterlake.llm.arrays import make_list_array, from_utf8_buffers, to_utf8_buffers
from meterlake.llm.workers import Arrays, map_column

REMEMBERED_BYTES = 8 << 20
WORDS_PER_CALL = 2_000
WORDS_PER_LINE = 50
ENCODED_BYTES = 8 << 20

# Synthetic text covering every case where `_word_starts` must or must not split.
_PROBE = "It's  a test,\nof Café.\n\n 12.5, x...   y\tz  (end) .a ,b.\r\n"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, which is serialized to the executors, and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str | Path, end_id: int) -> "Vocabulary":
        """Load a `tokenizers` file, which only needs to exist on the driver."""
        return cls(Path(path).read_text("utf-8"), end_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids, with `end_id` after each text, and their offsets. Nulls are treated as empty."""
        ids, offsets = _get_encoder(self.definition).encode(texts)
        # Otherwise the allocator retains the large hash table's pages in every worker of the executor.
        pa.default_memory_pool().release_unused()
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of word boundaries: whitespace after a visible character, and a full stop or comma after a-z."""
    starts = np.zeros(len(data) + 1, bool)
    prev, curr = data[:-1], data[1:]
    starts[1:-1] = ((curr == 0x20) | (curr == 0x0A)) & (prev > 0x20)
    # In UTF-8, all non-ASCII whitespace begins with one of the bytes C2, E1, E2 and E3.
    starts[2:-1] &= data[:-2] != 0xC2
    starts[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    starts[1:-1] |= (
        ((curr == ord(".")) | (curr == ord(",")))
        & (prev >= ord("a"))
        & (prev <= ord("z"))
    )
    return starts


def _find_separator_token(tokenizer: Tokenizer) -> str | None:
    """Find a special token, such as <|end|>, that can neither overlap nor alter the adjacent text."""
    for token in tokenizer.get_added_tokens_decoder().values():
        is_plain = token.special and not (
            token.normalized or token.lstrip or token.rstrip or token.single_word
        )
        if is_plain and re.fullmatch("<[^<>]+>", token.content):
            return token.content
    return None


class _Encoder:
    """A tokenizer with a bounded cache of token ids per word.

    The library spends most of its time tracking character offsets, which a corpus job does not need.
    Falls back to encoding whole texts if word-by-word encoding would produce different ids.
    """

    def __init__(self, definition: str):
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark allocates one core per task.
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.separator = _find_separator_token(self.tokenizer)
        self.words, self.ids = pa.array([], pa.large_string()), self._ask([])
        probe_ids, _ = self._encode_by_word(pa.array([_PROBE]))
        self.splits_words = probe_ids.tolist() == self._ask([_PROBE])[0].as_py()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.splits_words:
            return self._encode_by_word(texts)
        ids = self._ask(texts.fill_null("").to_pylist())
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _ask(self, texts: list[str]) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))

    def _ask_together(self, words: list[str]) -> pa.ListArray:
        """Encode many short texts faster than `_ask` by joining them with a special token, which keeps them separate."""
        if self.separator:
            line_starts = range(0, len(words), WORDS_PER_LINE)
            lines = [
                self.separator.join([*words[i : i + WORDS_PER_LINE], ""])
                for i in line_starts
            ]
            ids = self._ask(lines).values.to_numpy()
            ends = np.flatnonzero(ids == self.tokenizer.token_to_id(self.separator))
            # There are more separators than words if a word contains the separator itself.
            if len(ends) == len(words):
                return make_list_array(
                    np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
                )
        return self._ask(words)

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_utf8_buffers(texts)
        if not len(data):
            return np.zeros(0, np.int32), offsets
        starts = _word_starts(data)
        starts[offsets] = True
        word_offsets = np.flatnonzero(starts)
        # Put the cached words first so that they keep their indices in the combined dictionary.
        encoded = pc.dictionary_encode(
            pa.chunked_array([self.words, from_utf8_buffers(data, word_offsets)])
        ).chunks[-1]
        uncached_starts = range(
            len(self.words), len(encoded.dictionary), WORDS_PER_CALL
        )
        new_ids = (
            self._ask_together(encoded.dictionary[i : i + WORDS_PER_CALL].to_pylist())
            for i in uncached_starts
        )
        ids_by_word = pa.concat_arrays([self.ids, *new_ids])
        # Words seen first tend to be the most frequent, so evict the newest entries.
        n_cached = (
            np.searchsorted(
                to_utf8_buffers(encoded.dictionary)[1], REMEMBERED_BYTES, "right"
            )
            - 1
        )
        self.words, self.ids = encoded.dictionary[:n_cached], ids_by_word[:n_cached]
        ids = ids_by_word.take(encoded.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )


_get_encoder = lru_cache(maxsize=2)(_Encoder)


def ids_crc32(rows: DataFrame) -> Column:
    """Compute the unsigned CRC-32 of each row's `ids`, encoded as little-endian 32-bit integers."""

    def compute_checksums(arrays: Arrays) -> Arrays:
        for ids in arrays:
            values = ids.values.to_numpy().astype("<i4", copy=False)
            bounds = pairwise(ids.offsets.to_pylist())
            yield pa.array(
                [zlib.crc32(values[start:stop]) for start, stop in bounds], pa.int64()
            )

    return map_column(rows, "ids", compute_checksums, "long").alias("ids_crc32")
