"""Tests for classifier accuracy on held-out documents and for exact token counts in the language model."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meterlake.llm import queries, toxicity
from meterlake.llm.language_id import (
    fit_language_classifier,
    iter_ngram_presence_blocks,
)
from meterlake.llm.language_model import fit_language_model
from meterlake.llm.sampling import SampleBound, labelled_sample
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    stored_rows,
    with_clashing_columns,
    words_of,
)
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_records, collect_rows

# Syllables used to generate text in each synthetic language.
LANGUAGE_SYLLABLES = {
    "aa": "ka ta ma ri su no",
    "bb": "sch ein ung ber keit ü",
    "cc": "жи ла по ст ов ый",
}


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark, shuffled):
    docs_df = documents(
        spark, [(doc_id, f"text {doc_id:05}") for doc_id in range(2000)]
    )
    labels_df = docs_df.selectExpr(
        "doc_id",
        "CASE WHEN doc_id < 40 THEN 'rare' WHEN doc_id < 1900 THEN 'common' END",
    )
    sample = labelled_sample(docs_df, labels_df, SampleBound(200, 10**6))
    assert Counter(sample["label"].to_pylist()) == {"rare": 40, "common": 160}
    assert (
        labelled_sample(docs_df.repartition(5), labels_df, SampleBound(200, 505))
        == sample[:50]
    )


def test_toxicity_accuracy_on_held_out_documents(spark, scalable_plans, large_data):
    labels = dict(stored_rows(large_data, "labels", "doc_id", "toxic"))
    rows = collect_rows(queries.toxicity_scores(spark, large_data))
    assert sorted(row[:1] for row in rows) == sorted(
        stored_rows(large_data, "documents", "doc_id")
    )
    for doc_id, held_out, score, prediction in rows:
        assert (
            held_out == (assign_fold(doc_id, 5) == 0)
            and 0 <= score <= 1
            and prediction == (score >= 0.5)
        )
    confusion_matrix = Counter(
        (labels[doc_id], prediction)
        for doc_id, held_out, _, prediction in rows
        if held_out and doc_id in labels
    )
    assert (
        confusion_matrix[1, 1] > 6 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 50 * confusion_matrix[0, 1]
    )


@pytest.fixture(scope="module")
def toxicity_model():
    # 'grobnik' is a made-up insult that marks the toxic examples.
    texts = [
        f"{generate_text(doc_id, doc_id % 50)} {'grobnik' * (doc_id % 5 == 0)} {generate_text(-doc_id, 20)}"
        for doc_id in range(400)
    ]
    return toxicity.train(
        pa.array(texts),
        np.array([int(doc_id % 5 == 0) for doc_id in range(400)]),
        steps=40,
    )


def test_detects_single_insult_at_any_position_and_in_unseen_spellings(toxicity_model):
    words = generate_text("clean", 130).split()
    toxic_texts = [
        " ".join([*words[:position], "grobnik", *words[position:]])
        for position in range(131)
    ]
    variants = [
        f"{generate_text('long', 50_000)} grobnik",
        "ba de GROBNIK!!",
        f"{generate_text(1, 20)} grobniks",
    ]
    assert toxicity_model.predict(pa.array(toxic_texts + variants)).min() > 0.5


def test_toxicity_model_handles_edge_case_rows(spark, shuffled, toxicity_model):
    actual = toxicity_model.score(
        with_clashing_columns(documents(spark, edge_case_rows()))
    ).toArrow()
    assert_input_columns_preserved(actual, "score")
    assert_same_rows(collect_rows(actual, "doc_id", "text"), edge_case_rows())
    assert all(
        0 < score < 0.5 if words_of(text) else score == 0
        for text, score in collect_rows(actual, "text", "score")
    )
    assert list(toxicity_model.predict(pa.array([None], pa.string()))) == [0]
    assert toxicity_model.score(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "marks, score",
    [([], 0), ([(1, None), (2, 7), (None, 1)], 0), ([(1, 1), (1, 1)], 1)],
)
def test_toxicity_model_handles_fewer_than_two_classes(spark, marks, score):
    docs_df = documents(spark, [(1, "some words"), (2, "more words")])
    model = toxicity.fit_toxicity_model(
        docs_df,
        with_clashing_columns(make_df(spark, "doc_id bigint, toxic int", marks)),
    )
    assert model.predict(pa.array(["any words"])) == pytest.approx([score], abs=0.001)


def test_string_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        padded = f"     {text}    "
        return {
            padded[start : start + size]
            for start in range(len(text) + 5)
            for size in range(1, 6)
        }

    ((_, _, presence),) = iter_ngram_presence_blocks(
        pa.array(["Banana, band", "bandana"])
    )
    assert presence[0] @ presence[1] == len(
        extract_ngrams("banana  band") & extract_ngrams("bandana")
    )


def test_language_id_accuracy_on_held_out_documents(spark, scalable_plans, medium_data):
    languages = dict(stored_rows(medium_data, "documents", "doc_id", "lang"))
    rows = collect_rows(queries.predicted_languages(spark, medium_data))
    assert sorted(row[0] for row in rows) == sorted(languages)
    assert all(
        held_out == (assign_fold(doc_id, 4) == 2) and 0 <= score <= 1
        for doc_id, held_out, _, score in rows
    )
    assert (
        np.mean(
            [
                prediction == languages[doc_id]
                for doc_id, held_out, prediction, _ in rows
                if held_out
            ]
        )
        > 0.97
    )


def test_language_id_handles_edge_case_rows(spark, shuffled):
    training_rows = [
        (doc_id, generate_text(doc_id, 60, LANGUAGE_SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate([*LANGUAGE_SYLLABLES] * 8)
    ]
    training_rows += [(50, None, "dd"), (51, "ka ta", None)]
    training_df = make_df(
        spark, "doc_id bigint, text string, lang string", training_rows
    )
    classifier = fit_language_classifier(with_clashing_columns(training_df))
    expected = {
        generate_text("new", 4, syllables).upper(): lang
        for lang, syllables in LANGUAGE_SYLLABLES.items()
    }
    expected |= {
        f"{generate_text(1, 2_000, LANGUAGE_SYLLABLES['aa'])} {generate_text(2, 30_000, LANGUAGE_SYLLABLES['cc'])}": "cc"
    }
    expected |= dict.fromkeys([None, "", " \t\r\n ", "123 ... 😀"], "und")
    docs_df = with_clashing_columns(
        documents(spark, [*enumerate(expected), *edge_case_rows()])
    )
    actual = classifier.identify(docs_df).toArrow()
    assert_input_columns_preserved(actual, "score")
    assert len(actual) == len(expected) + len(edge_case_rows())
    for text, prediction, score in collect_rows(actual, "text", "lang_pred", "score"):
        assert (
            prediction == expected[text]
            if text in expected
            else prediction in LANGUAGE_SYLLABLES
        )
        assert score == 0 if prediction == "und" else 0 < score <= 1
    filtered_df = classifier.keep(docs_df, 0.8, ("cc",))
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df.select("text"),
        [(text,) for text, lang in expected.items() if lang == "cc"],
    )
    assert classifier.identify(documents(spark, [])).isEmpty()

    untrained = fit_language_classifier(training_df.limit(0))
    assert set(collect_rows(untrained.identify(docs_df), "lang_pred", "score")) == {
        ("und", 0)
    }
    assert untrained.keep(docs_df).count() == sum(
        prediction != "und" for prediction in actual["lang_pred"].to_pylist()
    )


def compute_expected_ngram_scores(
    training_texts: list, rows: list[tuple]
) -> list[tuple]:
    token_counts = Counter(
        token for text in training_texts for token in [*words_of(text), None]
    )
    smoothed_total = token_counts.total() + 0.1 * (len(token_counts) + 1)
    counts_per_doc = (
        (doc_id, [token_counts[token] for token in [*words_of(text), None]])
        for doc_id, text in rows
    )
    return [
        (
            doc_id,
            len(counts),
            sum(map(bool, counts)),
            token_counts.total(),
            sum(math.log10((count + 0.1) / smoothed_total) for count in counts),
        )
        for doc_id, counts in counts_per_doc
    ]


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, scalable_plans, medium_data
):
    rows = stored_rows(medium_data, "documents", "doc_id", "text")
    actual = queries.language_model_scores(spark, medium_data).toArrow()
    assert_same_rows(
        actual.drop(["held_out", "score"]),
        compute_expected_ngram_scores(
            [text for doc_id, text in rows if assign_fold(doc_id, 10)], rows
        ),
    )
    scored_rows = collect_records(actual)
    assert all(
        row["held_out"] == (assign_fold(row["doc_id"], 10) == 0) and row["score"] < 0
        for row in scored_rows
    )
    assert (
        np.mean(
            [row["score"] > row["base_score"] for row in scored_rows if row["held_out"]]
        )
        > 0.9
    )


@pytest.mark.parametrize(
    "training", [edge_case_rows()[:7], []], ids=["odd rows", "no rows"]
)
def test_token_counts_are_exact_for_edge_case_rows_with_small_broadcast_limit(
    spark, shuffled, training
):
    model = fit_language_model(
        with_clashing_columns(documents(spark, training)),
        network_words=20,
        broadcast_words=50,
    )
    actual = model.score(
        with_clashing_columns(documents(spark, edge_case_rows()))
    ).toArrow()
    assert_same_rows(
        actual.drop(["score"]),
        compute_expected_ngram_scores([text for _, text in training], edge_case_rows()),
    )
    assert all(-math.inf < score < 0 for score in actual["score"].to_pylist())
    assert model.score(documents(spark, [])).isEmpty()
