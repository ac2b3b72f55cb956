"""Connected components of the near-duplicate graph."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterlake.llm.workers import Batches, map_batches
from meterlake.plans.components import component_roots
from meterlake.plans.scratch import materialize

LINKS_PER_TASK = 1_000_000


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node of each node's connected component, for nodes 0 to `n_nodes` - 1."""
    parent = np.arange(n_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    return parent


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return `node` and `root` for every linked id except the minimum id of each component.

    Each task first contracts bounded chunks of links into star graphs, which avoids most of the distributed
    iterations needed to merge components across chunks.
    """

    def contract_to_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.array(
            [column.to_numpy() for column in pa.Table.from_batches(buffer)], np.int64
        )
        nodes, indices = np.unique(endpoints, return_inverse=True)
        return pa.record_batch(
            {
                "node": nodes,
                "root": nodes[
                    find_component_roots(len(nodes), *indices.reshape(2, -1))
                ],
            }
        )

    def contract_partition(batches: Batches) -> Batches:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield contract_to_stars(buffer)
                buffer = []
        if buffer:
            yield contract_to_stars(buffer)

    materialized = materialize(links)
    coalesced = materialized.coalesce(
        math.ceil(materialized.count() / links_per_task) or 1
    )
    return component_roots(
        map_batches(coalesced, contract_partition, "node long, root long")
    )
