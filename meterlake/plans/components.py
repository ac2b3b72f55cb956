"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows logarithmically with path length, and the edge count never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.plans.joins import join_lookup
from meterlake.plans.scratch import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return join_lookup(edges, min_neighbours, "root", "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return join_lookup(edges, min_neighbours, "node").select(
        source_node.alias("node"), F.col("smallest").alias("root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("end", "vertex")
    )
    degrees = endpoints.groupBy("vertex").agg(
        (F.min("end") == 0).alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter(F.col("points") & (F.col("degree") > 1)).isEmpty()


def component_roots(undirected_edges: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to its `root`, the minimum node of its connected component.

    Root nodes have no row of their own in the result.
    """
    directed_edges = undirected_edges.select(
        F.greatest(*undirected_edges.columns).alias("node"),
        F.least(*undirected_edges.columns).alias("root"),
    )
    edges = materialize(
        directed_edges.filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            edges = materialize(step(edges).distinct())
    return edges
