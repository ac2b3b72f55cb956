"""Tests that each pipeline stage drops the documents it targets and keeps the clean ones."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from meterlake.plans.scratch import materialize
from tests.llm.corpus import (
    reference_token_ids,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support.builders import make_arrow_table
from tests.support.compare import collect_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = generate_text("question", 30)
FOOTER = "All rights reserved.\nBack to the top."


def write_corpus(data_dir, docs) -> str:
    rows = [
        (doc_id, text, None if doc_id == 3 else "xx", None, text and len(text))
        for doc_id, text in docs
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, [(*row[:4], row[4] or 0) for row in rows]),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", [(1, QUESTION)]),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_produces_expected_output(
    spark, shuffled, tmp_path, byte_vocabulary
):
    clean_docs = [(doc_id, generate_text(doc_id, 120)) for doc_id in range(10)]
    injected_docs = {
        20: "12345 !!!",
        21: f"{generate_text(21, 40)}\n{FOOTER}",
        22: f"{generate_text(22, 40)}\n{FOOTER}",
        23: FOOTER,
        24: clean_docs[4][1] + " and a little more",
        25: f"{generate_text(25, 100)} {QUESTION}",
    }
    data_dir = write_corpus(
        tmp_path, [*clean_docs, *injected_docs.items(), *edge_case_rows()]
    )
    docs_df, dropped_ids_by_stage = (
        with_clashing_columns(spark.read.parquet(f"{data_dir}/documents.parquet")),
        {},
    )
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, data_dir))
        assert docs_df.dtypes == input_df.dtypes
        dropped_ids_by_stage[name] = {
            doc_id
            for (doc_id,) in set(collect_rows(input_df, "doc_id"))
            - set(collect_rows(docs_df, "doc_id"))
        }
    assert dropped_ids_by_stage == {
        "language_id": {20, 901, 902, 903},
        "line_dedup": {23},
        "near_dedup": {24},
        "decontamination": {25},
    }
    assert collect_rows(docs_df.filter("doc_id = 22"), "text", "n_chars") == [
        (generate_text(22, 40), len(generate_text(22, 40)))
    ]
    packed_tokens = sorted(
        token
        for (ids,) in collect_rows(packing_stage(spark, docs_df, data_dir), "ids")
        for token in ids
    )
    assert packed_tokens == sorted(
        token
        for (text,) in collect_rows(docs_df, "text")
        for token in reference_token_ids(byte_vocabulary, text)
    )


@pytest.mark.parametrize(
    "texts, kept", [([], []), ([(1, "a b c"), (2, "A b c"), (3, None)], [(1,)])]
)
def test_pipeline_end_to_end(spark, tmp_path, texts, kept):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, write_corpus(tmp_path, texts)), "doc_id"
        )
        == kept
    )
