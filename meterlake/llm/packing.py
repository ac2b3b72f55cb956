"""Sequence packing of tokenized training documents using Karmarkar-Karp multiway differencing.

Documents are encoded, split and packed in the task that reads them, a few hundred at a time, so tokens are never
shuffled and task memory is independent of partition size. Larger groups would not noticeably reduce padding.
"""

import math
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.llm.arrays import (
    rebatch_rows,
    make_list_array,
    lengths_to_offsets,
    parent_indices,
)
from meterlake.llm.tokenizing import ENCODED_BYTES, Vocabulary
from meterlake.llm.workers import Batches, map_batches
from meterlake.plans.sizing import repartition_if_small

DOCUMENTS_PER_GROUP = 500

_PIECE_SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids array<int>"


class Piece(NamedTuple):
    """A contiguous span of tokens from one document."""

    length: int
    document: int
    start: int


def partition_by_differencing(
    lengths: Sequence[int], n_windows: int
) -> list[tuple[int, list[int]]]:
    """Balance items across at most `n_windows` windows, and return each window's load and item indices.

    Each item starts as its own partial partition. The two partitions with the largest spread are repeatedly merged,
    pairing the heaviest window of one with the lightest of the other, until one remains. A partition is stored as a
    heap of its non-empty windows; empty ones are implicit, so a merge only pairs windows that must be combined.
    """
    partitions = [
        (-length, item, length, [(length, [item])])
        for item, length in enumerate(lengths)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        (_, tiebreaker, max_load, larger), (_, _, other_max_load, smaller) = heappop(
            partitions
        ), heappop(partitions)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        overlap = range(len(larger) + len(smaller) - n_windows)
        ascending = [heappop(larger) for _ in overlap]
        descending = [heappop(smaller) for _ in overlap][::-1]
        merged_max = max(max_load, other_max_load)
        for (load, items), (other_load, other_items) in zip(ascending, descending):
            heappush(larger, (load + other_load, items + other_items))
            merged_max = max(merged_max, load + other_load)
        for window in smaller:
            heappush(larger, window)
        merged_min = larger[0][0] if len(larger) == n_windows else 0
        heappush(partitions, (merged_min - merged_max, tiebreaker, merged_max, larger))
    return partitions[0][3] if partitions else []


def fill_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into windows and return the item indices in each.

    Every item must fit within `capacity`. The number of windows is increased until none overflows.
    """
    n_windows = math.ceil(sum(lengths) / capacity)
    while True:
        windows = partition_by_differencing(lengths, n_windows)
        overflow = sum(load - capacity for load, _ in windows if load > capacity)
        if not overflow:
            return [items for _, items in windows]
        n_windows += math.ceil(overflow / capacity)


def plan_sequences(
    documents: Sequence[Piece], capacity: int, max_padding: float
) -> list[list[Piece]]:
    """Split whole documents into pieces and pack the pieces into sequences."""
    full_sequences, pending = [], []
    for length, document, _ in documents:
        remainder = length % capacity
        full_sequences += (
            [Piece(capacity, document, start)]
            for start in range(0, length - remainder, capacity)
        )
        if remainder:
            pending.append(Piece(remainder, document, length - remainder))
    while True:
        windows = fill_windows([piece.length for piece in pending], capacity)
        padding = len(windows) * capacity - sum(piece.length for piece in pending)
        if padding < capacity * max(
            1.0, max_padding * (len(full_sequences) + len(windows))
        ):
            return full_sequences + [
                [pending[item] for item in items] for items in windows
            ]
        pending = _split_pieces(pending)


def _split_pieces(pieces: list[Piece]) -> list[Piece]:
    """Split the last third off every fourth piece, starting with the longest, to fill gaps of all sizes."""
    result = []
    for rank, (length, document, start) in enumerate(sorted(pieces, reverse=True)):
        tail_length = (length + 1) // 3 if rank % 4 == 0 else 0
        result.append(Piece(length - tail_length, document, start))
        if tail_length:
            result.append(Piece(tail_length, document, start + length - tail_length))
    return result


def pack(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, max_padding: float = 0.04
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    The result has one row per piece, with `doc_id`, `start`, `length`, `doc_tokens`, `sequence_id`, `offset` and `ids`.

    Every token belongs to exactly one piece, and the pieces in a sequence are contiguous. A document is split only
    where it exceeds `capacity`, unless its group's padding fraction would otherwise exceed `max_padding`.
    Sequence ids are unique but not consecutive. They depend on partition contents rather than row order, so a retried
    task produces the same pieces.

    A null or empty text is encoded as just the end token id. Every row is packed as a document, even if its id is null
    or duplicated. Other columns are not read, and empty input returns an empty result.
    """
    if capacity < 1:
        raise ValueError("A sequence holds at least one token")

    def pack_partition(batches: Batches) -> Batches:
        n_sequences = 0
        for batch in rebatch_rows(batches, ENCODED_BYTES):
            token_ids, offsets = vocabulary.encode(batch["text"])
            documents = [
                Piece(length, row, 0)
                for row, length in enumerate(np.diff(offsets).tolist())
            ]
            n_groups = math.ceil(len(documents) / DOCUMENTS_PER_GROUP)
            for group in range(n_groups):
                sequences = plan_sequences(
                    documents[group::n_groups], capacity, max_padding
                )
                first_sequence_id = (batch["partition"][0].as_py() << 32) + n_sequences
                yield _build_piece_batch(
                    sequences, first_sequence_id, batch["doc_id"], token_ids, offsets
                )
                n_sequences += len(sequences)

    sorted_docs = repartition_if_small(
        docs.select("doc_id", "text")
    ).sortWithinPartitions("doc_id", "text")
    schema = StructType([sorted_docs.schema[0], *StructType.fromDDL(_PIECE_SCHEMA)])
    return map_batches(
        sorted_docs.withColumn("partition", F.spark_partition_id()),
        pack_partition,
        schema,
    )


def _build_piece_batch(
    sequences: list[list[Piece]],
    first_sequence_id: int,
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
) -> pa.RecordBatch:
    length, document, start = np.array(
        [piece for pieces in sequences for piece in pieces]
    ).T
    piece_counts = np.array([len(pieces) for pieces in sequences])
    sequence_indices = parent_indices(piece_counts)
    piece_offsets = lengths_to_offsets(length)
    piece_tokens = [
        token_ids[pos : pos + count]
        for pos, count in zip((offsets[document] + start).tolist(), length.tolist())
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(document),
            "start": start,
            "length": length,
            "doc_tokens": np.diff(offsets)[document],
            "sequence_id": first_sequence_id + sequence_indices,
            "offset": piece_offsets[:-1]
            - piece_offsets[lengths_to_offsets(piece_counts)[sequence_indices]],
            "ids": make_list_array(np.concatenate(piece_tokens), piece_offsets),
        }
    )
