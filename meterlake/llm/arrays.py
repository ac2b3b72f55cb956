"""Vectorized helpers for the string and list arrays of an Arrow batch."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in chunks of about this size to bound task memory regardless of input batch size.
PART_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Group items into consecutive slices, each exceeding `target_size` by at most the size of its last item."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // target_size, prepend=-1)
    )
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for nulls."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def rebatch_texts(
    arrays: Iterable[pa.Array], target_bytes: int = PART_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts in order, in chunks of about `target_bytes`. Individual texts are never split."""
    for texts in arrays:
        yield from (
            texts[chunk] for chunk in slice_by_size(byte_lengths(texts), target_bytes)
        )


def rebatch_rows(
    batches: Iterable[pa.RecordBatch], target_bytes: int = PART_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the size of their `text` column, like `rebatch_texts`."""
    for batch in batches:
        yield from (
            batch[chunk]
            for chunk in slice_by_size(byte_lengths(batch["text"]), target_bytes)
        )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' UTF-8 bytes, and their offsets. Nulls are treated as empty strings."""
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_normalized_utf8_buffers(
    texts: pa.Array, keep_char: Callable[[str], bool]
) -> tuple[np.ndarray, np.ndarray]:
    """Like `to_utf8_buffers`, but lowercase the texts and replace ASCII characters failing `keep_char` with spaces."""
    lookup = np.array(
        [
            byte if byte > 127 or keep_char(chr(byte)) else ord(" ")
            for byte in range(256)
        ],
        np.uint8,
    )
    data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
    return lookup.take(data), offsets


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of `to_utf8_buffers`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def make_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flattened values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields) -> pa.StructArray:
    """Build a struct array from named field arrays."""
    return pa.record_batch(fields).to_struct_array()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def string_hashes(texts: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing `mix64` over its (position, byte) pairs."""
    data, offsets = to_utf8_buffers(texts)
    lengths = np.diff(offsets)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        mix64(concat_ranges(np.zeros_like(lengths), lengths) << 8 | data),
        out=prefix_sums[1:],
    )
    return np.diff(prefix_sums[offsets])


class Words(NamedTuple):
    """Dictionary-encoded words: `codes` index into `distinct`, and `counts` holds each text's word count."""

    distinct: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Lowercase A-Z and split on ASCII whitespace. Null texts yield no words."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = pc.dictionary_encode(tokens.flatten())
    codes = encoded.indices.to_numpy()
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    offsets = tokens.offsets.to_numpy().astype(np.int64)
    return Words(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        np.diff(offsets - np.searchsorted(empty_indices, offsets)),
    )
