"""Nearest-neighbour search by inner product, using multi-index hashing for candidates and exact re-ranking.

Vectors are partitioned into shards and queries into blocks. Both are bounded in size and hash-partitioned
by id, so duplicate vectors don't cause skew. Each task indexes one shard, searches it with one query
block and returns the top ``k`` per query.

Rows are excluded if the id or vector is null, or if the vector is all zeros or contains a null or
non-finite component. Duplicate ids keep the lexicographically greatest vector. Vectors with fewer
dimensions are zero-padded. The result is empty if there are no queries or no candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    hypot,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zip_with,
)

from tillproof.functions.text import named
from tillproof.llm.batches import prepare_workers
from tillproof.llm.groups import sample_by_hash
from tillproof.llm.multi_index import MultiIndex, Quantiser, l2_norms
from tillproof.storage.scratch import materialize

_CALIBRATION_QUERIES = 256
# Number of shard rows sampled to estimate each query's Hamming radius.
_PILOT_ROWS = 1024
_MIN_SHARD_ROWS = 2048
_TASK_BYTES = 16 * 2**20

# Ids in ascending order, and their vectors as rows of doubles.
_Matrix = tuple[np.ndarray, np.ndarray]
# Takes a task's queries and vectors, and yields the candidate row indices for each query.
_CandidateFinder = Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]


@dataclass(frozen=True)
class Vectors:
    """A table's valid rows as ``vec_id`` and ``vector``, materialized once for reuse across searches."""

    rows: DataFrame
    count: int
    dimensions: int

    @classmethod
    def of(
        cls,
        table: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> Vectors:
        df = table.select(
            named(id_column).cast("long").alias("vec_id"),
            named(vector_column).alias("vector"),
        )
        is_finite = forall(
            "vector", lambda value: F.abs(value.cast("double")) < math.inf
        )
        is_valid = (
            col("vec_id").isNotNull()
            & is_finite
            & exists("vector", lambda value: value != 0)
        )
        df = materialize(
            df.filter(is_valid).groupBy("vec_id").agg(F.max("vector").alias("vector"))
        )
        count, dimensions = df.agg(F.count("*"), F.max(size("vector"))).first()
        return cls(df, count, dimensions or 1)


def find_nearest_neighbours(
    queries: Vectors,
    vectors: Vectors,
    k: int,
    recall: float = 0.98,
    sample_rows: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    ``score`` is the exact inner product in double precision, with ties broken by the smaller id. A query
    never matches its own id. If there are ``k`` or fewer candidates, all are returned.

    Every vector is indexed. A sample of up to ``sample_rows`` is used to fit the rotation and to estimate,
    by brute force, the fraction of codes a Hamming radius must cover to reach the target ``recall``. The
    scaling norm is computed over all vectors, so this fraction applies to every shard. The estimate doesn't
    cover the few outliers whose centred norm exceeds the sample maximum, so they are always scored.
    """
    dimensions = max(queries.dimensions, vectors.dimensions)
    sample = _sample_vectors(vectors, sample_rows, dimensions)
    query_sample = _sample_vectors(queries, _CALIBRATION_QUERIES, dimensions)
    quantiser = Quantiser.fit(
        sample[1], seed, lambda centre: _max_distance(vectors, centre)
    )
    neighbours_in_sample = max(math.ceil(k * len(sample[0]) / max(vectors.count, 1)), 1)
    candidate_fraction = _estimate_candidate_fraction(
        quantiser, query_sample, sample, neighbours_in_sample, recall
    )
    max_sample_norm = l2_norms(sample[1] - quantiser.centre).max(initial=0)

    def find_candidates(block: np.ndarray, shard: np.ndarray) -> Iterator[np.ndarray]:
        index = MultiIndex(quantiser.codes(shard))
        pilot_rows = np.random.default_rng(seed).permutation(len(shard))[
            : max(_PILOT_ROWS, k + 1)
        ]
        # The radius covers at least k + 1 rows, since one of them may be the query itself.
        cutoff_index = (
            min(
                max(math.ceil(candidate_fraction * len(pilot_rows)), k + 1),
                len(pilot_rows),
            )
            - 1
        )
        is_outlier = l2_norms(shard - quantiser.centre) > max_sample_norm
        for code in quantiser.query_codes(block):
            radius = int(
                np.partition(index.distances(code, pilot_rows), cutoff_index)[
                    cutoff_index
                ]
            )
            is_candidate = is_outlier.copy()
            is_candidate[index.within(code, radius)] = True
            yield np.flatnonzero(is_candidate)

    return _search(queries, vectors, k, find_candidates)


def find_exact_neighbours(queries: Vectors, vectors: Vectors, k: int) -> DataFrame:
    """Like :func:`find_nearest_neighbours`, but score every vector. Used as ground truth for measuring recall."""
    return _search(
        queries, vectors, k, lambda block, shard: (np.arange(len(shard)) for _ in block)
    )


def compute_recall(retrieved: DataFrame, exact: DataFrame) -> float | None:
    """Return the fraction of exact neighbours that were retrieved, or None if ``exact`` is empty."""
    hits = retrieved.select("query_id", "vec_id", lit(1.0).alias("hit"))
    return (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(avg(coalesce("hit", lit(0.0))))
        .first()[0]
    )


def _search(
    queries: Vectors, vectors: Vectors, k: int, find_candidates: _CandidateFinder
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.rows.sparkSession
    dimensions = max(queries.dimensions, vectors.dimensions)
    rows_per_task = max(_TASK_BYTES // (8 * max(dimensions, 64)), 1)
    parallelism = min(
        spark.sparkContext.defaultParallelism, vectors.count // _MIN_SHARD_ROWS
    )
    num_shards = max(math.ceil(vectors.count / rows_per_task), parallelism, 1)
    num_blocks = max(math.ceil(queries.count / rows_per_task), 1)

    def partition_and_replicate(
        side: Vectors,
        partition_column: str,
        num_partitions: int,
        replica_column: str,
        num_replicas: int,
    ) -> DataFrame:
        df = side.rows.withColumn(
            partition_column, pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")
        )
        return df.withColumn(
            replica_column, explode(sequence(lit(0), lit(num_replicas - 1)))
        )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        (query_ids, block), (ids, shard) = _to_matrix(block, dimensions), _to_matrix(
            shard, dimensions
        )
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for query_id, query, candidates in zip(
            query_ids, block, find_candidates(block, shard) if len(shard) else ()
        ):
            candidates = candidates[ids[candidates] != query_id]
            # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
            scores = np.einsum("ij,j->i", shard.take(candidates, axis=0), query)
            top_k = _top_k_indices(scores, k)
            results.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    prepare_workers(spark)
    query_groups = partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("shard", "block")
    vector_groups = partition_and_replicate(
        vectors, "shard", num_shards, "block", num_blocks
    ).groupBy("shard", "block")
    shard_results = query_groups.cogroup(vector_groups).applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by the lower index."""
    candidates = (
        np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        if len(scores) > k
        else np.arange(len(scores))
    )
    return candidates[np.argsort(-scores[candidates], kind="stable")[:k]]


def _estimate_candidate_fraction(
    quantiser: Quantiser, query_sample: _Matrix, sample: _Matrix, k: int, recall: float
) -> float:
    """Estimate the fraction of sample codes to scan, nearest first, to reach ``recall`` on the sampled queries."""
    (query_ids, queries), (ids, vectors) = query_sample, sample
    index = MultiIndex(quantiser.codes(vectors))
    fractions = [1.0]
    for query_id, query, code in zip(
        query_ids, queries, quantiser.query_codes(queries)
    ):
        candidates = np.flatnonzero(ids != query_id)
        distances = index.distances(code, candidates)
        distance_cdf = np.cumsum(np.bincount(distances)) / max(len(candidates), 1)
        fractions.extend(
            distance_cdf[distances[_top_k_indices((vectors @ query)[candidates], k)]]
        )
    return float(np.quantile(fractions, recall, method="higher"))


def _max_distance(vectors: Vectors, centre: np.ndarray) -> float:
    """Return the maximum L2 distance from ``centre``. Uses ``hypot`` because a sum of squares could overflow."""
    centred = zip_with(
        "vector",
        lit(centre.tolist()),
        lambda value, mean: coalesce(value, lit(0.0)) - mean,
    )
    norm = aggregate(centred, lit(0.0), lambda acc, value: hypot(acc, value))
    return vectors.rows.agg(F.max(norm)).first()[0] or 0.0


def _sample_vectors(vectors: Vectors, max_rows: int, dimensions: int) -> _Matrix:
    return _to_matrix(
        sample_by_hash(vectors.rows, "vec_id", max_rows, vectors.count).toArrow(),
        dimensions,
    )


def _to_matrix(table: pa.Table, dimensions: int) -> _Matrix:
    table = table.sort_by("vec_id")
    matrix = np.zeros((len(table), dimensions))
    value_mask = (
        np.arange(dimensions)
        < pc.list_value_length(table["vector"]).to_numpy()[:, None]
    )
    matrix[value_mask] = pc.list_flatten(table["vector"]).to_numpy()
    return table["vec_id"].to_numpy(), matrix
