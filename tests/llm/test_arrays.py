"""Property-based tests comparing vectorized text operations with pure-Python references."""

from itertools import islice

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlake.llm.arrays import split_words, rebatch_texts
from meterlake.llm.language_id import iter_ngram_presence_blocks
from meterlake.llm.shingles import Shingles
from meterlake.llm.toxicity import Windows
from tests.llm.corpus import shingle_set, words_of

hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
ALPHABET = "aAbÉé  \t\n\x0b\x0c\r\x1c\x85\xa0\x00!"
text_lists = st.lists(
    st.none() | st.text(ALPHABET, max_size=30), min_size=1, max_size=8
)


def make_sliced_array(texts: list) -> pa.Array:
    return pa.array(["left out", None, *texts, "left out"], pa.string())[2:-1]


@hypothesis_settings
@given(text_lists)
def test_split_words_matches_reference(texts):
    distinct_words, codes, counts = split_words(make_sliced_array(texts))
    words = iter(distinct_words.take(codes).to_pylist())
    assert [list(islice(words, count)) for count in counts] == list(
        map(words_of, texts)
    )


@hypothesis_settings
@given(text_lists, st.sampled_from([1, 2, 5, 30]))
def test_shingle_overlaps_match_reference(texts, width):
    shingles = Shingles(make_sliced_array(texts), width)
    reference_sets = [shingle_set(text, width) for text in texts]
    expected = [
        len(left & right) for left in reference_sets for right in reference_sets
    ]
    for actual_sets in (
        shingles.sets(shingles.numbers()),
        shingles.sets(shingles.hashes()),
    ):
        assert [
            len(np.intersect1d(left, right))
            for left in actual_sets
            for right in actual_sets
        ] == expected


@hypothesis_settings
@given(text_lists)
def test_model_features_are_independent_of_batching(texts):
    def extract_presence(batch):
        return [
            np.flatnonzero(row).tolist()
            for _, _, rows in iter_ngram_presence_blocks(batch)
            for row in rows
        ]

    def extract_ngrams(batch):
        windows = Windows(batch)
        return windows.grams(windows.codes)[0].tolist()

    for featurize in (extract_presence, extract_ngrams):
        assert featurize(make_sliced_array(texts)) == [
            features
            for batch in rebatch_texts([make_sliced_array(texts)], 1)
            for features in featurize(batch)
        ]
