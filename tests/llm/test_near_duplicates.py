"""Tests that near-duplicate clusters of texts and vectors match a brute-force pairwise comparison."""

from itertools import combinations
from math import inf, nan
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlake.llm import minhash, queries
from meterlake.llm.embedding_dedup import SignHashing, find_near_duplicate_vectors
from meterlake.llm.graph import connected_components
from meterlake.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from meterlake.llm.shingles import Shingles
from tests.llm.corpus import (
    assert_input_columns_preserved,
    documents,
    reference_component_roots,
    edge_case_rows,
    generate_text,
    run_sql,
    shingle_set,
    stored_rows,
    with_clashing_columns,
)
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows


def brute_force_text_dedup(rows, width: int) -> list[tuple]:
    doc_shingles = [(doc_id, shingle_set(text, width)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    pairs = combinations(valid_docs, 2)
    edges = [
        (a, b)
        for (a, shingles_a), (b, shingles_b) in pairs
        if 5 * len(shingles_a & shingles_b) >= 4 * len(shingles_a | shingles_b)
    ]
    roots = reference_component_roots([doc_id for doc_id, _ in valid_docs], edges)
    return [
        (
            doc_id,
            len(shingles),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in doc_shingles
    ]


def apply_random_edits(text: str, num_edits: int, seed) -> str:
    rng, words = Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_connected_components_across_multiple_tasks(spark, shuffled):
    rng = Random(2)
    chain = [(node, node + 1) for node in range(40)]
    star = [(1000, 2000 + leaf) for leaf in range(60)]
    edges = [*chain, *star, (7, 7), (-5, 1000)]
    rng.shuffle(edges)
    roots = reference_component_roots({node for edge in edges for node in edge}, edges)
    components_df = connected_components(
        make_df(spark, "one bigint, other bigint", edges).repartition(4),
        links_per_task=20,
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in roots.items() if node != root]
    )


@pytest.mark.parametrize(
    "size", [5, 40, 2000], ids=["nearly all bins empty", "most", "none"]
)
def test_minhash_signatures_estimate_jaccard_similarity(size):
    word_lists = [
        [f"w{pair_index}-{word_index}" for word_index in range(size)]
        for pair_index in range(60)
    ]
    texts = [
        " ".join(words[:num_words])
        for words in word_lists
        for num_words in (size, size * 3 // 5)
    ]
    signatures = Shingles(pa.array(texts), 1).signatures(280)
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(0.6, abs=0.02)
    assert not (signatures[0] == signatures[2]).any()
    assert (Shingles(pa.array(texts[7:8]), 1).signatures(280) == signatures[7]).all()


def test_text_clusters_match_brute_force(spark, shuffled):
    base_text = generate_text("base", 300)
    boilerplate = generate_text("boilerplate", 150)
    rows = [
        (doc_id, apply_random_edits(base_text, doc_id % 12, doc_id))
        for doc_id in range(60)
    ]
    rows += [(100 + i, f"{boilerplate} {generate_text(i, 8 + i)}") for i in range(60)]
    rows += [(200 + i, generate_text("copied", 30)) for i in range(100)]
    rows += [
        (300, "Two Words"),
        (301, "two\n words"),
        (302, "É"),
        (303, "é"),
        (304, ""),
        *edge_case_rows(),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    expected = brute_force_text_dedup(rows, 5)
    assert_same_rows(find_near_duplicates(docs_df), expected)
    deduped = drop_near_duplicates(docs_df).toArrow()
    assert_input_columns_preserved(deduped)
    assert_same_rows(
        collect_rows(deduped, "doc_id", "text"),
        [row for row, result in zip(rows, expected) if result[3]],
    )


def test_finds_edges_between_non_center_docs_without_comparing_all_bucket_pairs(
    spark, shuffled, monkeypatch
):
    original_sketches = minhash._sketches
    original_star_links = minhash._links_of_further_stars
    compared_ids = []

    def spy_on_star_links(neighbors_df, *args):
        compared_ids.extend(
            doc_id for (doc_id,) in collect_rows(neighbors_df, "doc_id")
        )
        return original_star_links(neighbors_df, *args)

    monkeypatch.setattr(
        minhash,
        "_sketches",
        lambda *args: original_sketches(*args).withColumn("buckets", F.lit([1])),
    )
    monkeypatch.setattr(minhash, "_links_of_further_stars", spy_on_star_links)
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", 300)
    rows = [
        (
            doc_id,
            generate_text("boilerplate", 60)
            + "".join(f" own{doc_id}-{word_index}" for word_index in range(20)),
        )
        for doc_id in range(200)
    ]
    rows += [
        (400 + i, apply_random_edits(generate_text("cloud", 60), 2 + i % 8, i))
        for i in range(80)
    ]
    # The first pair has a Jaccard similarity of exactly 0.8; the second shares one shingle fewer.
    rows += [
        (300, "a b c d"),
        (301, "a b c d e"),
        (302, "p q r"),
        (303, "p q r s"),
        (304, rows[150][1] + " more"),
    ]
    assert_same_rows(
        find_near_duplicates(documents(spark, rows), SimilarityConfig(1)),
        brute_force_text_dedup(rows, 1),
    )
    assert [doc_id for doc_id in compared_ids if doc_id < 200] == [150]


def test_text_duplicates_query_matches_reference_sql(
    spark, scalable_plans, medium_data
):
    assert_same_rows(
        queries.text_duplicates(spark, medium_data),
        run_sql(medium_data, queries.TEXT_DUPLICATES_SQL),
    )


def make_embeddings_df(spark, rows):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def brute_force_vector_dedup(rows) -> list[tuple]:
    normalized = {
        vec_id: (np.array(vector) / np.linalg.norm(vector), (label, len(vector)))
        for vec_id, vector, label in rows
    }
    candidate_pairs = (
        (a, b)
        for a, b in combinations(normalized, 2)
        if normalized[a][1] == normalized[b][1]
    )
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if normalized[a][0] @ normalized[b][0] >= 0.93
    ]
    roots = reference_component_roots(normalized, edges)
    endpoints = np.array(edges).ravel()
    return [
        (
            vec_id,
            int((endpoints == vec_id).sum()),
            roots[vec_id],
            roots[vec_id] == vec_id,
        )
        for vec_id, _, _ in rows
    ]


def test_vector_clusters_match_brute_force_with_small_tiles(spark, shuffled):
    rng = np.random.default_rng(4)
    centroids = rng.standard_normal((12, 24))
    # This noise level puts many within-cluster pairs just above or just below the similarity threshold.
    vectors = centroids[
        np.minimum(rng.integers(0, 18, 300), 11)
    ] + 0.3 * rng.standard_normal((300, 24))
    rows = [
        (vec_id, vector, vec_id % 2) for vec_id, vector in enumerate(vectors.tolist())
    ]
    rows += [(400 + i, *rows[5][1:]) for i in range(100)]
    rows += [
        rows[7],
        (600, [1.0, 2.0], 0),
        (601, [2.0, 4.0], 0),
        (602, [1.0, 2.0, 0.0], 0),
    ]
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [1.0, inf]] * 2
    invalid_rows = [(700 + i, vector, 0) for i, vector in enumerate(invalid_vectors)]
    invalid_rows += [(800, [1.0], None), (801, [1.0], None), (None, [1.0, 2.0], 0)]
    actual = find_near_duplicate_vectors(
        with_clashing_columns(make_embeddings_df(spark, rows + invalid_rows)),
        0.93,
        "label",
        1e-7,
        16,
    ).toArrow()
    assert_input_columns_preserved(actual, "kept")
    expected = brute_force_vector_dedup(rows) + [
        (vec_id, 0, vec_id, True) for vec_id, _, _ in invalid_rows
    ]
    assert_same_rows(
        collect_rows(actual, "vec_id", "n_links", "component_id", "kept"), expected
    )


def test_lsh_false_negative_rate_is_stable_across_dataset_sizes():
    for size in (10, 10**5, 10**10):
        lsh = SignHashing.for_size(size, 0.93, 1e-4)
        assert (
            1e-5 < (1 - (1 - np.arccos(0.93) / np.pi) ** lsh.bits) ** lsh.tables <= 1e-4
        )


def test_vector_duplicates_query_matches_brute_force(spark, scalable_plans, small_data):
    expected = brute_force_vector_dedup(
        stored_rows(small_data, "embeddings", "vec_id", "embedding", "label")
    )
    assert_same_rows(queries.vector_duplicates(spark, small_data), expected)


def test_handles_empty_inputs(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()
    assert find_near_duplicate_vectors(make_embeddings_df(spark, []), 0.93).isEmpty()
