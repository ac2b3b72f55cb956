"""Tests comparing benchmark contamination detection and removal with a brute-force search."""

import re
from random import Random

import pytest

from meterlake.llm import queries
from meterlake.llm.decontamination import decontaminate, find_contamination
from tests.llm.corpus import (
    ascii_lower,
    assert_input_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    run_sql,
    with_clashing_columns,
)
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("shuffled")

QUESTION = generate_text("question", 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, "Écho two"),
    (2, "solo"),
    (5, "a b c d e f"),
]
BENCHMARK_ITEMS += [(None, "no id here"), (3, None), (4, "?!")]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_clashing_columns(make_df(spark, "item_id bigint, text string", items))


def compute_expected_contamination(text: str | None) -> tuple:
    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    doc_words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        for ngram in filter(
            None,
            (
                item_words[start : start + 13]
                for start in range(max(len(item_words) - 12, 1))
            ),
        ):
            starts = (start for start, word in enumerate(doc_words) if word == ngram[0])
            for start in (
                start
                for start in starts
                if doc_words[start : start + len(ngram)] == ngram
            ):
                hit_positions.update(range(start, start + len(ngram)))
                item_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, 2000], ids=["one broadcast", "several"]
)
def test_contamination_matches_brute_force_without_python_udfs(
    spark, scalable_plans, broadcast_bytes
):
    rng, question_words = Random(5), QUESTION.split()
    snippets = [
        "SOLO",
        "écho two",
        "Écho_TWO",
        "no id here",
        "a b c d e",
        "a b c d e f",
        QUESTION.upper(),
    ]
    snippets += [
        "-".join(question_words[3:16]),
        " ".join(question_words[:12]),
        generate_text("filler", 40),
    ]
    rows = [
        (doc_id, ", ".join(rng.choices(snippets, k=doc_id % 6))) for doc_id in range(60)
    ]
    rows += [
        (100 + offset, f"{generate_text(offset, offset)} {QUESTION}")
        for offset in (482, 499, 500, 511, 512, 570, 571, 20_000)
    ]
    actual = find_contamination(
        with_clashing_columns(documents(spark, rows + edge_case_rows())),
        make_benchmark_df(spark),
        broadcast_bytes=broadcast_bytes,
    ).toArrow()
    assert_input_columns_preserved(actual, "spans")
    expected = [
        (doc_id, *compute_expected_contamination(text))
        for doc_id, text in rows + edge_case_rows()
    ]
    assert_same_rows(
        collect_rows(actual, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )
    assert not any(
        re.search("Python|Pandas|Arrow", node["nodeName"]) for node in scalable_plans()
    )


def test_decontaminate_removes_spans_or_documents(spark):
    clean_prefix = generate_text("clean", 20)
    expected_text_by_row = {
        (
            1,
            f"  Before: {QUESTION.title()}!\nBetween, solo; After.",
        ): "  Before: Between, After.",
        (1, "Clean, under the same id."): "Clean, under the same id.",
        (None, "solo"): "",
        (2, f"{clean_prefix} solo"): f"{clean_prefix} ",
        (3, None): None,
    }
    docs_df = with_clashing_columns(documents(spark, expected_text_by_row))
    spans_removed_df, docs_removed_df = (
        decontaminate(docs_df, make_benchmark_df(spark), mode)
        for mode in ("spans", "documents")
    )
    assert spans_removed_df.columns == docs_removed_df.columns == docs_df.columns
    assert_same_rows(
        spans_removed_df.select("doc_id", "text"),
        [(doc_id, text) for (doc_id, _), text in expected_text_by_row.items()],
    )
    assert_same_rows(
        docs_removed_df.select("doc_id", "text"),
        [
            row
            for row in expected_text_by_row
            if not compute_expected_contamination(row[1])[3]
        ],
    )


def test_handles_empty_inputs(spark):
    no_benchmark_df = find_contamination(
        documents(spark, [(1, "solo")]), make_benchmark_df(spark, [])
    )
    assert collect_rows(no_benchmark_df, "n_words", "n_hit") == [(1, 0)]
    assert find_contamination(documents(spark, []), make_benchmark_df(spark)).isEmpty()


def test_contamination_query_matches_reference_sql(spark, medium_data):
    actual = queries.contamination(spark, medium_data).toArrow()
    assert any(actual["contaminated"].to_pylist())
    assert_same_rows(actual, run_sql(medium_data, queries.CONTAMINATION_SQL))
