"""Test multi-index Hamming radius lookups and nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from tests.llm.corpus import create_df, with_conflicting_columns
from tillproof.llm import neighbours, queries
from tillproof.llm.groups import sample_by_hash
from tillproof.llm.multi_index import CODE_BITS, MultiIndex, Quantiser
from tillproof.llm.neighbours import (
    Vectors,
    find_exact_neighbours,
    compute_recall,
    find_nearest_neighbours,
)


def create_vectors(spark, rows) -> Vectors:
    return Vectors.of(
        with_conflicting_columns(
            create_df(spark, rows, "vec_id long, embedding array<float>")
        )
    )


@pytest.mark.parametrize("radius", [0, 1, 15, 16, 17, 40, 79, 96, CODE_BITS])
def test_index_returns_exactly_the_codes_within_hamming_radius(radius):
    points = np.random.default_rng(0).standard_normal((3000, 5))
    codes = Quantiser.fit(points).codes(points)
    index = MultiIndex(codes)
    for code in codes[:20]:
        distances = np.bitwise_count(codes ^ code).sum(axis=1)
        assert np.array_equal(
            index.within(code, radius), np.flatnonzero(distances <= radius)
        )


def test_recall_ranking_and_scores_on_sample_data(spark, test_data):
    table = (
        queries.read(spark, str(test_data / "sf0.1"), "embeddings")
        .orderBy("vec_id")
        .toArrow()
    )
    ids = table["vec_id"].to_numpy()
    matrix = np.array(table["embedding"].to_pylist())
    actual = sorted(
        queries.embedding_neighbours(spark, str(test_data / "sf0.1")).collect()
    )
    hits = []
    for query_id in ids[ids % 20 == 0]:
        dot_products = dict(
            zip(
                ids[ids != query_id],
                matrix[ids != query_id] @ matrix[ids == query_id][0],
            )
        )
        query_rows = [row for row in actual if row.query_id == query_id]
        assert [
            row.rank
            for row in sorted(query_rows, key=lambda row: (-row.score, row.vec_id))
        ] == list(range(1, 21))
        assert [row.score for row in query_rows] == pytest.approx(
            [dot_products[row.vec_id] for row in query_rows], abs=1e-12
        )
        hits.append(
            len(
                {row.vec_id for row in query_rows}
                & set(sorted(dot_products, key=dot_products.get)[-20:])
            )
        )
    assert len(actual) == 20 * len(hits) and np.mean(hits) / 20 >= 0.93


def test_recall_with_varying_norms_and_duplicate_skew_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_TASK_BYTES", 8 * 64 * 1000)
    rng = np.random.default_rng(1)
    points = (rng.standard_normal((3300, 24)) + 0.5) * rng.lognormal(0, 0.5, (3300, 1))
    points[::3] = 4 * points[0]
    rows = list(enumerate(points.tolist()))
    query_vectors = create_vectors(spark, rows[:1100])
    vectors = create_vectors(spark, rows)
    assert (
        compute_recall(
            find_nearest_neighbours(query_vectors, vectors, 10),
            find_exact_neighbours(query_vectors, vectors, 10),
        )
        >= 0.93
    )


def test_recall_with_high_norm_vectors_outside_sample(spark):
    points = np.random.default_rng(2).standard_normal((12_000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    sampled_ids = {
        row.id
        for row in sample_by_hash(
            spark.range(len(points)), "id", 10_000, len(points)
        ).collect()
    }
    points[sorted(set(range(len(points))) - sampled_ids)[:20]] *= 5
    rows = list(enumerate(points.tolist()))
    query_vectors = create_vectors(spark, rows[-200:])
    vectors = create_vectors(spark, rows)
    assert (
        compute_recall(
            find_nearest_neighbours(query_vectors, vectors, 20),
            find_exact_neighbours(query_vectors, vectors, 20),
        )
        >= 0.95
    )


def test_codes_are_independent_of_other_vectors_in_batch():
    points = np.random.default_rng(3).standard_normal((200, 8))
    points[-1] *= 5
    quantiser = Quantiser.fit(points)
    assert np.array_equal(quantiser.codes(points[:100]), quantiser.codes(points)[:100])


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (5, [1.0, 1.0]),
        (5, [1.0, 1.0]),
        (3, [1.0, 1.0]),
        (9, [-2.0]),
        (None, [9.0, 9.0]),
    ]
    rows += enumerate(invalid_vectors, start=20)
    neighbours_df = find_nearest_neighbours(
        create_vectors(spark, [rows[0], *rows[-6:]]), create_vectors(spark, rows), 20
    )
    assert sorted(map(tuple, neighbours_df.collect())) == [
        (0, 1, 3, 3.0),
        (0, 2, 5, 3.0),
        (0, 3, 9, -2.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    vectors = create_vectors(spark, rows)
    assert find_nearest_neighbours(vectors, vectors, 3).collect() == []
