"""Connected components for large edge lists, contracted locally in size-bounded tasks before a distributed merge."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillproof.llm.batches import map_batches
from tillproof.operators.components import connected_components
from tillproof.storage.scratch import materialize

LINKS_PER_TASK = 1_000_000


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    Expects materialized edges ``(a, b)``. Each task contracts its edges into star graphs to shorten
    paths. If there is more than one task, distributed iterations merge the stars.
    """
    num_partitions = max(math.ceil(edges.count() / LINKS_PER_TASK), 1)
    star_edges = map_batches(
        edges.select("a", "b").repartition(num_partitions),
        _contract_to_stars,
        "a long, b long",
    )
    return (
        connected_components(star_edges)
        if num_partitions > 1
        else materialize(star_edges.toDF("node", "root"))
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.empty((2, 0), np.int64),
        *(np.array([batch["a"], batch["b"]]) for batch in batches),
    ]
    nodes, edges = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
    parents = np.arange(len(nodes))
    edges = edges.reshape(2, -1)
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_non_root = parents != np.arange(len(nodes))
    yield pa.record_batch({"a": nodes[is_non_root], "b": nodes[parents[is_non_root]]})
