"""Weighted k-means over histograms."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    col,
    expr,
    from_json,
    get,
    inline,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tillproof.storage.scratch import materialize

Centroid = tuple[float, ...]


def cluster_histograms(
    df: DataFrame, counts_col: str, bins: int, groups: int
) -> DataFrame:
    """Cluster rows by their normalized ``counts_col`` histogram, weighting each by its total count.

    Adds ``weight``, a zero-based ``cluster``, its centroid (``centre``) and the Euclidean ``distance``
    to it. Produces ``groups`` non-empty clusters, or one per distinct normalized histogram if fewer.

    Each new cluster is initialized at the row with the largest weighted squared distance. Centroids
    are ratios of integer sums, so the result is deterministic and independent of partitioning. Only
    per-cluster aggregates are collected to the driver.
    """
    weighted = df.withColumn(
        "weight", aggregate(counts_col, lit(0).cast("bigint"), lambda acc, x: acc + x)
    )
    points = materialize(
        weighted.withColumn(
            "_shares", transform(counts_col, lambda n: n / col("weight"))
        )
    )
    agg_exprs = [
        expr(
            f"array({', '.join(f'sum({counts_col}[{index}])' for index in range(bins))})"
        ).alias("sums"),
        F.max(struct((col("weight") * col("_squared")).alias("cost"), "_shares")).alias(
            "worst"
        ),
    ]

    centroids: tuple[Centroid, ...] = ((0.0,) * bins,)
    visited = set()
    while centroids and centroids not in visited:
        visited.add(centroids)
        clusters = (
            _assign_clusters(points, centroids)
            .groupBy("cluster")
            .agg(*agg_exprs)
            .collect()
        )
        means = sorted(
            tuple(bin_sum / sum(cluster.sums) for bin_sum in cluster.sums)
            for cluster in clusters
        )
        worst_fit = max((cluster.worst for cluster in clusters), default=None)
        if (
            len(means) < groups
            and worst_fit
            and worst_fit.cost > 0
            and tuple(worst_fit["_shares"]) not in means
        ):
            means.append(tuple(worst_fit["_shares"]))
        centroids = tuple(means)

    assigned = _assign_clusters(points, centroids)
    return assigned.withColumns(
        {
            "centre": get(_centroids_literal(centroids), col("cluster")),
            "distance": sqrt("_squared"),
        }
    ).drop("_shares", "_squared")


def _assign_clusters(points: DataFrame, centroids: tuple[Centroid, ...]) -> DataFrame:
    def score_centroid(centroid: Column, index: Column) -> Column:
        squared_diffs = zip_with("_shares", centroid, lambda x, y: (x - y) * (x - y))
        squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(squared_distance.alias("_squared"), index.alias("cluster"))

    return points.select(
        "*",
        inline(
            array(array_min(transform(_centroids_literal(centroids), score_centroid)))
        ),
    )


def _centroids_literal(centroids: tuple[Centroid, ...]) -> Column:
    return from_json(lit(json.dumps(centroids)), "array<array<double>>")
