"""Near-duplicate detection using one-permutation MinHash, LSH banding and star-graph candidate pairs.

1. Each text is sketched once. Exact duplicates are linked by digest, and only one of them is processed further.
2. The lowest document id in each bucket is the centre of a star graph, so a bucket of size n yields only n - 1
   candidate pairs. Pairs are verified on their full shingle sets, and the resulting edges form connected components.
3. A star misses the edge between two members that both differ from its centre. If a bucket still spans multiple
   components, the members that exact bounds cannot prune therefore become centres too. Their stars are evaluated
   within tasks, in tiles of bounded size, and only edges that merge components are emitted.

The resulting components are the same as those from an all-pairs comparison within every bucket.
"""

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import (
    PART_BYTES,
    rebatch_rows,
    slice_by_size,
    byte_lengths,
    make_list_array,
    mix64,
    lengths_to_offsets,
    parent_indices,
    to_utf8_buffers,
)
from meterlake.llm.documents import unique_column_name
from meterlake.llm.graph import connected_components
from meterlake.llm.shingles import Shingles
from meterlake.llm.workers import Batches, map_batches, map_tiles, split_tile
from meterlake.plans.joins import join_lookup, skew_join, join_summary
from meterlake.plans.scratch import materialize, materialize_result
from meterlake.plans.sizing import repartition_if_small

BLOCK_SHINGLES = 200_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters.

    Two texts match if the Jaccard similarity of their `shingle_words`-word shingle sets is at least `percent` percent.
    The number of bands, each with `band_rows` bins, is chosen so that a pair exactly at the threshold shares no bucket
    with probability `miss_rate`. This false negative rate drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 7
    miss_rate: float = 1e-4

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.bands * self.band_rows <= 2048
        ):
            raise ValueError(
                f"{self} is out of range; lower thresholds need fewer rows per band"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands. Each text is assigned to one bucket per band."""
        miss_per_band = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, miss_per_band)) if miss_per_band else 1
        )

    def reached(self, intersection_size, size, other_size):
        """Return whether sets with these sizes meet the Jaccard threshold. Accepts numbers or columns."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the lowest id in the row's connected component, and `kept` is true if the row has that id.

    The whole text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts
    as one shingle. A null or blank text has no shingles and matches nothing. A row with a null id also matches nothing
    and is kept. Rows that share an id count as one document, with the edges of all its texts. Other columns are not
    read, and empty input returns an empty result.
    """

    def assign_components() -> DataFrame:
        sketches = _sketches(docs, similarity)
        roots = _find_roots(docs, sketches, similarity).withColumnRenamed(
            "node", "doc_id"
        )
        return sketches.join(roots, "doc_id", "left").select(
            "doc_id",
            "n_shingles",
            F.coalesce("root", "doc_id").alias("component_id"),
            F.isnull("root").alias("kept"),
        )

    return materialize_result(docs.sparkSession, assign_components)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` marks as `kept`, with all their columns."""
    id_col = unique_column_name(docs, "duplicate_id")
    roots = materialize_result(
        docs.sparkSession,
        lambda: _find_roots(docs, _sketches(docs, similarity), similarity),
    )
    return docs.join(
        roots.select(F.col("node").alias(id_col)),
        F.col("doc_id") == F.col(id_col),
        "left_anti",
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), "text")


def _sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute a MinHash sketch for each row, returning `doc_id`, `digest`, `n_shingles` and `buckets`."""
    n_bands = similarity.bands
    n_bins = similarity.bands * similarity.band_rows

    def sketch_batches(batches: Batches) -> Batches:
        for batch in rebatch_rows(batches):
            shingles = Shingles(batch["text"], similarity.shingle_words)
            salted = mix64(shingles.signatures(n_bins) ^ mix64(np.arange(n_bins)))
            buckets = salted.reshape(-1, similarity.band_rows).sum(axis=1)
            data, offsets = to_utf8_buffers(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "digest": [
                        hashlib.blake2b(data[start:end], digest_size=24).digest()
                        for start, end in pairwise(offsets)
                    ],
                    "n_shingles": [
                        len(shingle_set)
                        for shingle_set in shingles.sets(shingles.numbers())
                    ],
                    "buckets": make_list_array(
                        buckets.view(np.int64), n_bands * np.arange(len(batch) + 1)
                    ),
                }
            )

    schema = "doc_id long, digest binary, n_shingles long, buckets array<long>"
    return materialize(
        map_batches(repartition_if_small(_select_texts(docs)), sketch_batches, schema)
    )


def _find_roots(
    docs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return `node` and `root` for every document except the one with the lowest id in each component.

    Exact duplicates, centres and candidates grow with the corpus, so they are never broadcast and the same plan works
    at any scale.
    """
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    exact_duplicates = _build_star_edges(
        valid_sketches.select("digest", "doc_id"), "digest"
    )
    unique_sketches = valid_sketches.join(
        exact_duplicates.hint("merge"), ["doc_id", "digest"], "left_anti"
    )
    members = _build_star_edges(
        unique_sketches.select(F.explode("buckets").alias("bucket"), "doc_id"), "bucket"
    )
    candidates = materialize(members.select("doc_id", "centre").distinct())

    # This is the only join against the full corpus; later steps read only the texts that share a bucket.
    candidate_ids = materialize(
        candidates.select(
            F.explode(F.array("doc_id", "centre")).alias("doc_id")
        ).distinct()
    )
    texts = materialize(
        _select_texts(docs)
        .join(candidate_ids.hint("shuffle_hash"), "doc_id", "left_semi")
        .distinct()
    )
    roots = connected_components(
        _verify_candidates(candidates, texts, similarity).unionByName(
            exact_duplicates.drop("digest")
        )
    )

    candidate_members = _find_candidate_members(
        members.drop("centre"), roots, texts, similarity
    )
    if candidate_members.isEmpty():
        return roots
    extra_edges = materialize(
        _links_of_further_stars(
            _merge_buckets(candidate_members, similarity), texts, similarity
        )
    )
    return (
        roots
        if extra_edges.isEmpty()
        else connected_components(roots.union(extra_edges))
    )


def _build_star_edges(members: DataFrame, key: str) -> DataFrame:
    """Add the lowest id for each key as `centre`, and drop the centre's own rows.

    A key's rows are never collected into a single task.
    """
    id_ranges = members.groupBy(key).agg(
        F.min("doc_id").alias("centre"), F.max("doc_id").alias("highest")
    )
    centres = (
        id_ranges.filter(F.col("centre") < F.col("highest"))
        .drop("highest")
        .hint("merge")
    )
    return materialize(
        skew_join(members, centres, [key]).filter(F.col("doc_id") != F.col("centre"))
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the candidate pairs whose full shingle sets meet the similarity threshold."""

    def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
        return similarity.reached(
            len(np.intersect1d(left, right, assume_unique=True)), len(left), len(right)
        )

    def verify_batches(batches: Batches) -> Batches:
        for batch in batches:
            for block in slice_by_size(
                byte_lengths(batch["text"]) + byte_lengths(batch["centre_text"]),
                PART_BYTES,
            ):
                pairs = batch[block]
                encoded_texts = pc.dictionary_encode(
                    pa.concat_arrays([pairs["text"], pairs["centre_text"]])
                )
                shingles = Shingles(encoded_texts.dictionary, similarity.shingle_words)
                shingle_sets = shingles.sets(shingles.numbers())
                index_pairs = zip(*encoded_texts.indices.to_numpy().reshape(2, -1))
                match_mask = [
                    is_similar(shingle_sets[left], shingle_sets[right])
                    for left, right in index_pairs
                ]
                yield pairs.select(["doc_id", "centre"]).filter(match_mask)

    pairs = join_lookup(
        join_lookup(candidates, texts, "doc_id"),
        texts.toDF("centre", "centre_text"),
        "centre",
    )
    return map_batches(pairs, verify_batches, "doc_id long, centre long")


def _filter_cross_component_rows(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in more than one component."""
    key_summary = rows.groupBy(key).agg(
        (F.min("component") < F.max("component")).alias("is_mixed")
    )
    return join_summary(
        rows, key_summary.filter("is_mixed").select(key), key, "left_semi"
    )


def _find_candidate_members(
    members: DataFrame, roots: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the bucket members that could still connect two components, with `component`, `size` and `shared`.

    `shared` counts a document's shingles that occur in any other component, an upper bound on its intersection with
    any document there. This prunes, in linear time, the documents that share only boilerplate.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in rebatch_rows(batches):
            shingles = Shingles(batch["text"], similarity.shingle_words)
            shingle_sets = shingles.sets(shingles.hashes().view(np.int64))
            sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
            rows = (
                batch.select(["doc_id", "component"])
                .append_column("size", pa.array(sizes))
                .take(parent_indices(sizes))
            )
            yield rows.append_column("shingle", pa.array(np.concatenate(shingle_sets)))

    labelled_members = members.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    labelled_members = labelled_members.select(
        "bucket", "doc_id", F.coalesce("root", "doc_id").alias("component")
    )
    unresolved = materialize(_filter_cross_component_rows(labelled_members, "bucket"))
    if unresolved.isEmpty():
        return unresolved
    unresolved_texts = texts.join(
        unresolved.select("doc_id", "component").distinct(), "doc_id"
    )
    schema = "doc_id long, component long, size long, shingle long"
    shingles = materialize(map_batches(unresolved_texts, explode_shingles, schema))
    bounds = (
        _filter_cross_component_rows(shingles, "shingle")
        .groupBy("doc_id", "size")
        .agg(F.count("*").alias("shared"))
    )
    shared = F.col("shared")
    return materialize(
        unresolved.join(
            bounds.filter(similarity.reached(shared, F.col("size"), shared)), "doc_id"
        )
    )


def _merge_buckets(
    candidate_members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge cross-component buckets by lowest component id, so members are compared once rather than once per band."""
    buckets = candidate_members.groupBy("bucket").agg(
        F.min("component").alias("neighbourhood"),
        F.max("component").alias("highest"),
        F.min("size").alias("least"),
    )
    members = join_summary(
        candidate_members,
        buckets.filter(F.col("neighbourhood") < F.col("highest")),
        "bucket",
    )
    can_match = similarity.reached(F.col("shared"), F.col("size"), F.col("least"))
    return materialize(
        members.filter(can_match)
        .select("neighbourhood", "doc_id", "component", "size")
        .distinct()
    )


def _links_of_further_stars(
    neighbours: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the remaining edges between components.

    The largest component in a neighbourhood needs no centres, so it is never compared with itself.
    """

    def merge_components(tile: pa.RecordBatch) -> pa.RecordBatch:
        shingles, (centres, members) = Shingles(
            tile["text"], similarity.shingle_words
        ), split_tile(tile)
        encoded_shingles = pc.dictionary_encode(shingles.numbers())
        shingle_sets = shingles.sets(
            encoded_shingles.indices.to_numpy().astype(np.intp)
        )
        sizes = np.array([len(shingle_sets[member]) for member in members])
        member_shingles = np.concatenate([shingle_sets[member] for member in members])
        starts = lengths_to_offsets(sizes)[:-1]
        ids, component = np.unique(tile["component"].to_numpy(), return_inverse=True)
        root = np.arange(len(ids))
        in_centre = np.zeros(len(encoded_shingles.dictionary), np.int32)
        for centre in centres:
            in_centre[shingle_sets[centre]] = 1
            intersection_sizes = np.add.reduceat(
                in_centre[member_shingles], starts, dtype=np.int64
            )
            in_centre[shingle_sets[centre]] = 0
            matched_roots = root[
                component[
                    [
                        centre,
                        *members[
                            similarity.reached(
                                intersection_sizes, sizes, len(shingle_sets[centre])
                            )
                        ],
                    ]
                ]
            ]
            root[np.isin(root, matched_roots)] = matched_roots.min()
        return pa.record_batch({"node": ids, "root": ids[root]}).filter(
            ids != ids[root]
        )

    weights = neighbours.groupBy("neighbourhood", "component").agg(
        F.sum("size").alias("weight")
    )
    block_counts = weights.groupBy("neighbourhood").agg(
        F.max(F.struct("weight", "component"))["component"].alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / BLOCK_SHINGLES).alias(
            "centre_blocks"
        ),
        F.ceil(F.max("weight") / BLOCK_SHINGLES).alias("other_blocks"),
    )
    centre_blocks = F.col("centre_blocks")
    other_blocks = F.col("other_blocks")
    id_hash = F.xxhash64("doc_id")
    is_centre = F.col("component") != F.col("largest")
    with_block_counts = join_summary(
        neighbours, block_counts.filter(centre_blocks > 0), "neighbourhood"
    )
    return map_tiles(
        join_lookup(with_block_counts, texts, "doc_id"),
        ["neighbourhood"],
        F.when(is_centre, F.pmod(id_hash, centre_blocks)).otherwise(
            centre_blocks + F.pmod(id_hash, other_blocks)
        ),
        F.when(is_centre, centre_blocks + other_blocks).otherwise(centre_blocks),
        merge_components,
        "node long, root long",
    )
