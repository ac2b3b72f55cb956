"""Tests that encoding, storage and packing preserve the reference tokenizer's token IDs."""

import json
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from meterlake.llm import queries, tokenizing
from meterlake.llm.packing import (
    Piece,
    partition_by_differencing,
    fill_windows,
    pack,
    plan_sequences,
)
from meterlake.llm.token_store import Layout, write_token_store
from meterlake.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    crc32,
    documents,
    reference_token_ids,
    edge_case_rows,
    generate_text,
    stored_rows,
    with_clashing_columns,
)
from tests.support.compare import collect_rows

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)
WHITE_SPACE = "  \n\n\t\r\x1c\x85\xa0   　"
FRAGMENTS = [*WHITE_SPACE, *".,'asZ09-éÉßΣİ漢😀́\x00", "'s", "the", "<|endoftext|>"]


def assert_matches_reference_tokenizer(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(["skipped", *texts], pa.string())[1:])
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(vocabulary, text) for text in texts]


@hypothesis_settings
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    byte_vocabulary, word_vocabulary, texts
):
    for vocabulary in (byte_vocabulary, word_vocabulary):
        assert_matches_reference_tokenizer(vocabulary, texts)


def test_word_cache_eviction_preserves_token_ids(byte_vocabulary, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 400)
    for seed in range(4):
        assert_matches_reference_tokenizer(byte_vocabulary, [generate_text(seed, 300)])


def test_falls_back_to_full_text_when_per_word_encoding_is_unsupported(byte_vocabulary):
    definition = json.loads(byte_vocabulary.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    assert_matches_reference_tokenizer(
        Vocabulary(json.dumps(definition), 0), ["one, two.\nthree", None]
    )


@pytest.mark.parametrize(
    "encoding, name",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_store_round_trips_edge_case_rows_in_order(
    spark, shuffled, word_vocabulary, tmp_path, encoding, name
):
    rows = [
        *edge_case_rows(),
        *((doc_id, generate_text(doc_id, 150)) for doc_id in range(-100, 200)),
    ]
    layout = Layout(encoding, row_group_bytes=20_000, page_bytes=4_000)
    store = write_token_store(
        with_clashing_columns(documents(spark, rows)),
        str(tmp_path),
        word_vocabulary,
        layout,
    )

    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1]))
    ids = [reference_token_ids(word_vocabulary, text) for _, text in rows]
    expected = list(
        zip(
            (row[0] for row in rows),
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            ids,
        )
    )
    actual = store.documents().orderBy("start").toArrow()
    assert collect_rows(actual, "doc_id", "start", "n_tokens", "ids") == expected
    assert actual["meta"][0].as_py() == dict.fromkeys(CLASHING_COLUMNS, "own")

    files = [
        pq.ParquetFile(path) for path in sorted(Path(tmp_path, "tokens").glob("part-*"))
    ]
    assert [
        doc for file in files for doc in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == [row[0] for row in rows]
    row_groups = [
        file.metadata.row_group(index)
        for file in files
        for index in range(file.num_row_groups)
    ]
    chunks = [group.column(group.num_columns - 1) for group in row_groups]
    assert len(row_groups) > len(files) and all(
        chunk.has_column_index and chunk.has_offset_index for chunk in chunks
    )
    assert name in chunks[0].encodings


def test_range_reads_filter_pushdown_and_column_pruning(
    spark, shuffled, configure, byte_vocabulary, tmp_path
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )
    rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(60)]
    store = write_token_store(documents(spark, rows), str(tmp_path), byte_vocabulary)
    corpus = [
        token
        for _, text in rows
        for token in reference_token_ids(byte_vocabulary, text)
    ]
    assert store.shards().count() == 3
    for start, stop in [(700, 2900), (len(corpus) - 5, len(corpus) + 5), (9, 9)]:
        pieces = sorted(collect_rows(store.token_range(start, stop), "start", "ids"))
        assert [token for _, ids in pieces for token in ids] == corpus[start:stop]
    plan = (
        store.documents()
        .filter("doc_id = 7")
        .select("start")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(doc_id,7)" in plan and "ids:array" not in plan


def test_empty_store_is_readable_and_cannot_be_overwritten(
    spark, byte_vocabulary, tmp_path
):
    assert (
        write_token_store(documents(spark, []), str(tmp_path), byte_vocabulary)
        .documents()
        .isEmpty()
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(documents(spark, []), str(tmp_path), byte_vocabulary)


def test_stored_tokens_match_reference_tokenizer(
    spark, scalable_plans, small_data, word_vocabulary
):
    rows = sorted(stored_rows(small_data, "documents", "doc_id", "text"))
    ids = [reference_token_ids(word_vocabulary, text) for _, text in rows]
    expected = zip(
        (row[0] for row in rows),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(crc32, ids),
    )
    assert sorted(collect_rows(queries.stored_tokens(spark, small_data))) == list(
        expected
    )


def test_differencing_matches_reference_karmarkar_karp():
    rng = Random(1)
    for num_bins in (1, 2, 5, 17):
        lengths = [rng.randrange(1, 10**12) for _ in range(60)]
        partitions = [[0] * (num_bins - 1) + [length] for length in lengths]
        while len(partitions) > 1:
            partitions.sort(key=lambda loads: loads[-1] - loads[0])
            partitions.append(
                sorted(map(sum, zip(partitions.pop(), reversed(partitions.pop()))))
            )
        assert (
            sorted(load for load, _ in partition_by_differencing(lengths, num_bins))
            == partitions[0]
        )


def test_window_count_increases_until_all_items_fit():
    assert sorted(fill_windows([6, 6, 6], 10)) == [[0], [1], [2]]
    assert fill_windows([], 10) == []


@hypothesis_settings
@given(
    st.lists(st.integers(1, 150), min_size=1, max_size=80) | st.just([33] * 200),
    st.sampled_from([1, 3, 64]),
)
def test_packing_plan_covers_all_tokens_within_padding_bound(lengths, capacity):
    sequences = plan_sequences(
        [Piece(length, row, 0) for row, length in enumerate(lengths)], capacity, 0.04
    )
    packed = [
        (row, start + i)
        for pieces in sequences
        for length, row, start in pieces
        for i in range(length)
    ]
    assert sorted(packed) == [
        (row, i) for row, length in enumerate(lengths) for i in range(length)
    ]
    assert all(
        sum(piece.length for piece in pieces) <= capacity for pieces in sequences
    )
    assert len(sequences) * capacity - sum(lengths) < capacity * max(
        1, 0.04 * len(sequences)
    )


def assert_contiguous_packing(pieces: pa.Table, capacity: int) -> int:
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        collect_rows(pieces, "sequence_id", "offset", "length")
    ):
        assert (
            offset == sequence_lengths[sequence_id] and 0 < length <= capacity - offset
        )
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def test_packing_preserves_all_tokens_of_edge_case_rows(
    spark, shuffled, byte_vocabulary
):
    pieces = (
        pack(
            with_clashing_columns(documents(spark, edge_case_rows())),
            byte_vocabulary,
            128,
        )
        .coalesce(1)
        .toArrow()
    )
    assert_contiguous_packing(pieces, 128)
    actual = collect_rows(pieces, "doc_id", "doc_tokens", "start", "ids")
    expected = [
        (doc, reference_token_ids(byte_vocabulary, text))
        for doc, text in edge_case_rows()
    ]
    packed = Counter(
        (doc, size, *token)
        for doc, size, start, ids in actual
        for token in enumerate(ids, start)
    )
    assert packed == Counter(
        (doc, len(ids), *token) for doc, ids in expected for token in enumerate(ids)
    )
    assert pack(documents(spark, []), byte_vocabulary, 128).isEmpty()


def test_packed_sequences_cover_dataset_within_padding_bound(
    spark, scalable_plans, medium_data, byte_vocabulary
):
    pieces = queries.packed_sequences(spark, medium_data).toArrow()
    rows = stored_rows(medium_data, "documents", "doc_id", "text")
    ids = {doc: reference_token_ids(byte_vocabulary, text) for doc, text in rows}
    token_counts = defaultdict(int)
    for doc, start, length, checksum, size in sorted(
        collect_rows(pieces, *pieces.column_names[:5])
    ):
        assert (start, checksum, size) == (
            token_counts[doc],
            crc32(ids[doc][start : start + length]),
            len(ids[doc]),
        )
        token_counts[doc] += length
    assert token_counts == {doc: len(token_ids) for doc, token_ids in ids.items()}
    assert sum(token_counts.values()) > 0.96 * 1024 * assert_contiguous_packing(
        pieces, 1024
    )
