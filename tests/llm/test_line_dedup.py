"""Tests that line deduplication removes repeated passages at any offset and keeps one copy of each."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from meterlake.llm import line_dedup, queries
from meterlake.llm.line_dedup import (
    ChunkingConfig,
    drop_repeated_chunks,
    remove_repeated_chunks,
)
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    stored_rows,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("shuffled")


def make_lines(seed, num_lines: int) -> list[str]:
    return [
        generate_text(f"{seed} {line_number}", 6) for line_number in range(num_lines)
    ]


def run_line_dedup(
    spark, texts: list[list[str]], config=ChunkingConfig()
) -> list[list[str]]:
    result_df = remove_repeated_chunks(
        documents(spark, enumerate(map("\n".join, texts))), config
    )
    return [
        text.split("\n")
        for _, text in sorted(collect_rows(result_df, "doc_id", "text"))
    ]


def test_removes_duplicate_passages_at_any_offset_without_python_udfs(
    spark, scalable_plans
):
    rng = Random(3)
    passages = [make_lines(f"shared {size}", size) for size in (2, 3, 4, 7, 12, 90)]
    texts, expected, seen = [], [], set()
    for doc_id in range(150):
        passage_index = 0 if doc_id % 3 == 0 else rng.randrange(len(passages))
        prefix = make_lines(f"above {doc_id}", rng.randrange(4))
        suffix = make_lines(f"below {doc_id}", rng.randint(1, 4))
        texts.append(prefix + passages[passage_index] + suffix)
        expected.append(prefix + suffix if passage_index in seen else texts[-1])
        seen.add(passage_index)
    assert run_line_dedup(spark, texts) == expected
    assert not any(
        re.search("Python|Pandas|Arrow", node["nodeName"]) for node in scalable_plans()
    )


def test_chunking_rules(spark):
    paragraph = generate_text("paragraph", 51)
    cases = [
        (["Home", "a", "", "b", "own 0", paragraph], None),
        (["Home", "own 1", "", "", "own 2", "b"], None),
        (["own 3", "a", "", "b", "", "own 4"], ["own 3", "", "own 4"]),
        (["own 5", "a", " ", "b"], None),
        (["own 6", paragraph, "own 7"], ["own 6", "own 7"]),
        (["x", "y", "own 8", "x", "y"], ["x", "y", "own 8"]),
        (["spam"] * 3200, ["spam"] * 32),
    ]
    assert run_line_dedup(spark, [lines for lines, _ in cases]) == [
        expected or lines for lines, expected in cases
    ]
    assert (
        run_line_dedup(spark, [[paragraph]] * 2, ChunkingConfig(long_line_words=None))
        == [[paragraph]] * 2
    )


def test_chunk_boundaries_are_independent_of_passage_start(spark):
    passage = make_lines("passage", 200)
    original, duplicate, excerpt = run_line_dedup(
        spark, [passage, passage, ["own", *passage[37:171]]]
    )
    assert (original, duplicate) == (passage, [""]) and len(excerpt) < 30


def test_fully_removes_long_passage_when_its_first_document_is_duplicated(spark):
    texts, expected = [], []
    for case in range(12):
        passage = [f"title {case}", "", *make_lines(f"passage {case}", 8), f"end{case}"]
        passage += [f"tail{case}"] * (case % 2)
        first_doc = [
            *make_lines(f"above {case}", 3),
            *passage,
            *make_lines(f"below {case}", 3),
        ]
        texts += [first_doc, first_doc, [f"own {case}", *passage, f"more {case}"]]
        expected += [first_doc, [""], [f"own {case}", f"more {case}"]]
    assert run_line_dedup(spark, texts) == expected


def test_fully_removes_long_passage_adjacent_to_other_duplicate_lines(spark):
    texts, expected = [], []
    for case, num_words in enumerate([50, 51] * 4):
        passage = [
            generate_text(f"upper {case}", 25),
            generate_text(f"lower {case}", num_words - 25),
        ]
        prefix, suffix = f"above {case}", f"below {case}"
        texts += [
            [prefix, *passage],
            [*passage, suffix],
            [prefix, passage[0]],
            [passage[1], suffix],
        ]
        expected += [texts[-4], [suffix] if num_words > 50 else texts[-3], *texts[-2:]]
    assert run_line_dedup(spark, texts) == expected


def test_hash_collisions_do_not_remove_distinct_text(spark, monkeypatch):
    original_links = line_dedup._links
    monkeypatch.setattr(
        line_dedup,
        "_links",
        lambda *args: original_links(*args).withColumn("hash", F.lit(1)),
    )
    assert run_line_dedup(
        spark, [make_lines("a", 3), make_lines("b", 3), make_lines("a", 3)]
    ) == [make_lines("a", 3), make_lines("b", 3), [""]]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(make_lines("many", 20_000))
    unchanged_rows = [(1, "p\nq"), (1, "p\nq"), (None, "r\ns"), (3, long_text)]
    expected_changes = {
        (2, "p\nq\n"): (2, "", 2),
        (0, "own\nr\ns"): (0, "own", 2),
        (4, f"top\n{long_text}"): (4, "top", 20_000),
    }
    docs_df = with_clashing_columns(
        documents(spark, [*edge_case_rows(), *unchanged_rows, *expected_changes])
    )
    expected = [
        *((*row, 0) for row in (*edge_case_rows(), *unchanged_rows)),
        *expected_changes.values(),
    ]
    actual = remove_repeated_chunks(docs_df).toArrow()
    assert_input_columns_preserved(actual)
    assert_same_rows(
        collect_rows(actual, "doc_id", "text", "n_removed_lines"), expected
    )
    deduped_df = drop_repeated_chunks(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [row[:2] for row in expected if row[0] != 2],
    )
    assert remove_repeated_chunks(documents(spark, [])).isEmpty()


def test_query_keeps_first_line_occurrences_and_empties_duplicate_texts(
    spark, medium_data
):
    deduped_texts = dict(
        collect_rows(
            queries.line_deduplicated_texts(spark, medium_data), "doc_id", "text"
        )
    )
    seen_lines, seen_texts = set(), set()
    for doc_id, text in sorted(stored_rows(medium_data, "documents", "doc_id", "text")):
        input_lines, output_lines = (
            set(content.split("\n")) - {""} for content in (text, deduped_texts[doc_id])
        )
        assert input_lines - seen_lines <= output_lines <= input_lines
        assert not (text in seen_texts and len(input_lines) > 1 and output_lines)
        seen_lines |= input_lines
        seen_texts.add(text)
