"""Near-duplicate vector detection using random-hyperplane LSH, exact cosine similarity and connected components.

1. Exact duplicates are merged, and each distinct vector is sketched as its projection signs on fixed hyperplanes.
2. Each hash table buckets the vectors by its own subset of sign bits. Only sketches are shuffled at this stage, and a
   vector remains a candidate only in buckets containing another sketch within a small Hamming distance.
3. Candidates are regrouped by bucket and verified by computing cosine similarities as double-precision matrix products.

A pair is evaluated only in the first table where it collides, so tasks can count and contract links locally without
materializing a global list of pairs. Large buckets are split into bounded-size tiles that cover every pair.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import make_list_array, make_struct_array
from meterlake.llm.documents import unique_column_name
from meterlake.llm.graph import connected_components, find_component_roots
from meterlake.llm.workers import Arrays, map_column, map_tiles, split_tile
from meterlake.plans.joins import join_lookup, join_summary
from meterlake.plans.scratch import materialize, materialize_result

BLOCK_VECTORS = 1024

# At this bucket size, comparing sketches costs about as much as shuffling them.
_BUCKET_VECTORS = 512
_TABLE_BITS = range(6, 28)
_FILTER_WORDS = 4
_FILTER_DEVIATIONS = 6


@dataclass(frozen=True)
class SignHashing:
    """LSH with `tables` hash tables of `bits` hyperplanes each, for pairs with cosine similarity >= `threshold`."""

    threshold: float
    bits: int
    tables: int

    @classmethod
    def for_size(
        cls, n_vectors: int, threshold: float, miss_rate: float
    ) -> "SignHashing":
        """Choose enough bits to keep buckets small, and enough tables to meet `miss_rate` at any input size."""
        bits = next(
            (bits for bits in _TABLE_BITS if n_vectors >> bits <= _BUCKET_VECTORS),
            _TABLE_BITS[-1],
        )
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(threshold, bits, math.ceil(math.log(miss_rate, 1 - collision_prob)))

    def sketch(self, vectors: pa.Array) -> pa.StructArray:
        """Compute each vector's bucket per table (`codes`) and extra sign bits packed into 64-bit words (`signs`)."""
        n_table_planes = self.bits * self.tables
        sign_bits = np.zeros((len(vectors), n_table_planes + 64 * _FILTER_WORDS), bool)
        dimensions = vectors.value_lengths().to_numpy()
        for dimension in np.unique(dimensions):
            rows = dimensions == dimension
            sign_bits[rows] = (
                _normalize_rows(vectors.filter(rows))
                @ _random_hyperplanes(dimension, sign_bits.shape[1])
                > 0
            )
        codes = sign_bits[:, :n_table_planes].reshape(-1, self.bits) @ (
            1 << np.arange(self.bits, dtype=np.int32)
        )
        signs = np.packbits(sign_bits[:, n_table_planes:]).view(np.int64)
        rows = np.arange(len(vectors) + 1)
        return make_struct_array(
            codes=make_list_array(codes, rows * self.tables),
            signs=make_list_array(signs, rows * _FILTER_WORDS),
        )

    def candidates(
        self, tile: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return left and right row indices, and a mask of pairs that first collide here and pass the Hamming filter."""
        left, right = split_tile(tile)
        hamming_distance = np.zeros((len(left), len(right)), np.uint16)
        for word in _to_matrix(tile["signs"]).view(np.uint64).T:
            hamming_distance += np.bitwise_count(word[left, None] ^ word[right])
        expected_distance = 64 * _FILTER_WORDS * math.acos(self.threshold) / math.pi
        is_candidate = (
            hamming_distance
            <= expected_distance + _FILTER_DEVIATIONS * math.sqrt(expected_distance + 1)
        )
        if left[0] == right[0]:
            is_candidate &= left[:, None] < right
        if is_candidate.any():
            for code in _to_matrix(tile["earlier_codes"]).T:
                is_candidate &= code[left, None] != code[right]
        return left, right, is_candidate


@lru_cache(maxsize=4)
def _random_hyperplanes(dimension: int, count: int) -> np.ndarray:
    return np.random.default_rng(dimension).standard_normal((dimension, count))


def _to_matrix(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy()
    return values.reshape(len(column), len(values) // len(column))


def _normalize_rows(vectors: pa.Array) -> np.ndarray:
    matrix = _to_matrix(vectors).astype(np.float64)
    matrix /= np.abs(matrix).max(
        axis=1, keepdims=True
    )  # Rescale to avoid overflow or underflow when squaring.
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float,
    within: str | None = None,
    miss_rate: float = 1e-4,
    block_size: int = BLOCK_VECTORS,
) -> DataFrame:
    """Add `n_links`, `component_id` (the component's minimum id) and `kept` to rows of `vec_id` and `embedding`.

    Vectors with the same dimension and the same value in column `within` are linked if their cosine similarity is at
    least `threshold`. There are no false positives; a pair at the threshold is missed with probability `miss_rate`.

    Rows are kept and never linked if their vector is null, empty or zero or has a null or non-finite element, or if
    their id or `within` value is null. Rows sharing an id are represented by their minimum valid vector and all
    receive its result. Empty input returns no rows.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = df.select(
        F.col("vec_id").cast("long").alias("id"),
        (F.col(within) if within else F.lit(0)).alias("group"),
        "embedding",
    ).filter(
        F.isnotnull("id")
        & F.isnotnull("group")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    vectors = (
        valid_df.groupBy("id")
        .agg(F.min(F.struct("group", "embedding")).alias("first"))
        .select("id", "first.*")
    )
    linked = materialize_result(
        df.sparkSession,
        lambda: _find_linked_vectors(vectors, threshold, miss_rate, block_size),
    )

    result_col = unique_column_name(df, "result")
    result = F.col(result_col)
    output_columns = {
        "n_links": F.coalesce(result["n_links"], F.lit(0)),
        "component_id": F.coalesce(result["root"], "vec_id"),
        "kept": result["root"].isNull(),
    }
    joined = df.join(
        linked.select(F.struct("*").alias(result_col)),
        F.col("vec_id") == result["id"],
        "left",
    )
    return joined.withColumns(output_columns).drop(result_col)


def _find_linked_vectors(
    vectors: DataFrame, threshold: float, miss_rate: float, block_size: int
) -> DataFrame:
    """Return `id`, `n_links` and `root` (null for a component's minimum id) for every linked vector."""
    vectors = materialize(vectors)
    by_embedding = vectors.groupBy("group", "embedding")
    distinct_vectors = materialize(
        by_embedding.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    max_group_size = (
        distinct_vectors.groupBy("group").count().agg(F.max("count")).first()[0]
    )
    lsh = SignHashing.for_size(max_group_size or 0, threshold, miss_rate)
    tile_links = materialize(_links(distinct_vectors, lsh, block_size))

    duplicate_groups = distinct_vectors.filter(F.col("copies") > 1).withColumnRenamed(
        "id", "original"
    )
    duplicates = join_summary(vectors, duplicate_groups, ["group", "embedding"]).filter(
        F.col("id") != F.col("original")
    )
    duplicates = materialize(duplicates.select("id", "original"))
    exact_match_counts = duplicate_groups.select("original", F.col("copies") - 1)
    partial_counts = tile_links.select("id", "n_links").union(exact_match_counts)
    link_counts = materialize(
        partial_counts.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    )
    duplicate_link_counts = join_lookup(
        duplicates, link_counts.withColumnRenamed("id", "original"), "original"
    ).drop("original")
    roots = connected_components(tile_links.select("id", "root").union(duplicates))
    return link_counts.unionByName(duplicate_link_counts).join(
        roots.withColumnRenamed("node", "id"), "id", "left"
    )


def _links(distinct_vectors: DataFrame, lsh: SignHashing, block_size: int) -> DataFrame:
    """Return `id`, a partial `n_links` count and the tile-local component `root` per linked vector and tile."""

    def compute_sketches(arrays: Arrays) -> Arrays:
        for vectors in arrays:
            for start in range(0, len(vectors), BLOCK_VECTORS):
                yield lsh.sketch(vectors.slice(start, BLOCK_VECTORS))

    def select_candidates(tile: pa.RecordBatch) -> pa.RecordBatch | None:
        left, right, is_candidate = lsh.candidates(tile)
        if not is_candidate.any():
            return None
        return tile.select(["id", "table"]).take(
            np.union1d(left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)])
        )

    def verify_candidates(tile: pa.RecordBatch) -> pa.RecordBatch:
        left, right, is_candidate = lsh.candidates(tile)
        unit_vectors = _normalize_rows(tile["embedding"])
        ids = tile["id"].to_numpy()
        n_copies = tile["copies"].to_numpy()
        is_linked = is_candidate & (
            unit_vectors[left] @ unit_vectors[right].T >= lsh.threshold
        )
        n_links = np.zeros(len(tile), np.int64)
        n_links[left] += is_linked @ n_copies[right]
        n_links[right] += n_copies[left] @ is_linked
        src, dst = np.nonzero(is_linked)
        roots = ids[find_component_roots(len(tile), left[src], right[dst])]
        return pa.record_batch({"id": ids, "n_links": n_links, "root": roots}).filter(
            n_links > 0
        )

    sketches = map_column(
        distinct_vectors,
        "embedding",
        compute_sketches,
        "codes array<int>, signs array<long>",
    )
    sketched = distinct_vectors.withColumn("sketch", sketches)
    sketched = materialize(
        sketched.select(
            *distinct_vectors.columns,
            "sketch.*",
            F.size("embedding").alias("dimension")
        )
    )
    table_entries = sketched.drop("embedding", "copies").withColumn(
        "table", F.explode(F.lit(list(range(lsh.tables))))
    )
    candidate_entries = _map_bucket_block_pairs(
        table_entries, select_candidates, "id long, table int", block_size
    )
    candidate_tables = candidate_entries.groupBy("id").agg(
        F.collect_set("table").alias("table")
    )
    candidates = materialize(sketched.join(candidate_tables, "id")).withColumn(
        "table", F.explode("table")
    )
    return _map_bucket_block_pairs(
        candidates, verify_candidates, "id long, n_links long, root long", block_size
    )


def _map_bucket_block_pairs(
    entries: DataFrame, func: Callable, schema: str, block_size: int
) -> DataFrame:
    """Split each bucket into blocks and apply `func` to every pair of blocks, and to each block on its own."""
    bucket_keys = ["group", "dimension", "table", "code"]
    entries = entries.withColumns(
        {"code": F.get("codes", "table"), "earlier_codes": F.slice("codes", 1, "table")}
    )
    block_counts = entries.groupBy(*bucket_keys).agg(
        F.ceil(F.count("*") / block_size).cast("int").alias("blocks")
    )
    n_blocks = F.coalesce("blocks", F.lit(1))
    joined = join_summary(
        entries.drop("codes"),
        block_counts.filter(F.col("blocks") > 1),
        bucket_keys,
        "left",
    )
    return map_tiles(
        joined, bucket_keys, F.pmod(F.hash("id"), n_blocks), n_blocks, func, schema
    )
