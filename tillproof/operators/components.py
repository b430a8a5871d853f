"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both steps
preserve connectivity and never increase the edge count. A chain of n nodes takes about log n iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillproof.operators.joins import join_lookup
from tillproof.storage.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to its component's minimum node, ``root``.

    Root nodes and isolated nodes are excluded.
    """
    edges = input_edges.filter(col("a") != col("b"))
    edges = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = materialize(edges.distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_lookup(edges, min_neighbours, "root").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_lookup(edges, _min_neighbours(edges), "node")
    return joined.select(
        source_node.alias("node"), col("least").alias("root")
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Return True if every source node has exactly one root and is not itself a root."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.sum("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter((col("points") > 0) & (col("edges") > 1)).count() == 0
