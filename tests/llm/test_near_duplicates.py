"""Test the Jaccard similarity join against an all-pairs reference for different small/large set size boundaries."""

import random
import string
from collections import Counter
from functools import cache
from itertools import combinations, pairwise

import pytest

from tests.llm.corpus import (
    create_documents_df,
    create_df,
    min_id,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tillproof.llm import forests, near_duplicates
from tillproof.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicate_groups,
    similar_pairs,
)
from tillproof.llm.overlap_join import choose_size_boundary

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@cache
def shingles(text: str | None, width: int = 5) -> frozenset:
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def find_similar_pairs(shingle_sets: list[frozenset], min_percent: int):
    for (i, x), (j, y) in combinations(enumerate(shingle_sets), 2):
        overlap = len(x & y)
        if overlap and 100 * overlap >= min_percent * (len(x) + len(y) - overlap):
            yield i, j, overlap, len(x) + len(y) - overlap


def expected_groups(rows) -> Counter:
    shingle_sets, labels = [shingles(row[1]) for row in rows], list(range(len(rows)))
    for i, j, _, _ in find_similar_pairs(shingle_sets, 80):
        if labels[i] != labels[j]:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    component_ids = {
        label: min_id(
            row[0] for row, row_label in zip(rows, labels) if row_label == label
        )
        for label in set(labels)
    }
    return Counter(
        (row[0], len(shingle_set), component_ids[label])
        for row, shingle_set, label in zip(rows, shingle_sets, labels)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = generate_text(
            rng, rng.randrange(2), vocabulary=10**6
        ).split()
    return " ".join(words)


def make_near_threshold_rows() -> list[tuple]:
    """Generate clusters, chains and shared passages with many pairs just above and below the similarity threshold."""
    rng, texts = random.Random(4), []
    for length in (6, 9, 12, 14, 20, 30, 50, 80, 150, 400):
        base_text = generate_text(rng, length)
        texts += [
            apply_random_edits(rng, base_text, rng.randrange(2 + length // 30))
            for _ in range(8)
        ]
        texts += [
            " ".join(base_text.split()[: length - num_dropped])
            for num_dropped in range(1, 4)
        ]
    cluster_text = generate_text(rng, 100)
    shared_prefix = generate_text(rng, 60)
    chain_words = generate_text(rng, 200).split()
    texts += [
        apply_random_edits(rng, cluster_text, rng.randrange(1, 7)) for _ in range(80)
    ]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randrange(4, 30))}" for _ in range(60)
    ]
    texts += [" ".join(chain_words[start : start + 49]) for start in range(0, 150, 5)]
    texts += [cluster_text.upper()] * 30
    rng.shuffle(texts)
    return [(100 + i, text, None) for i, text in enumerate(texts)]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(crowd=2, boundary=64)]
)
def test_groups_match_all_pairs_reference(spark, similarity):
    rows = make_near_threshold_rows() + make_edge_case_rows()
    actual = find_near_duplicate_groups(
        create_documents_df(spark, rows).repartition(3), similarity
    ).collect()
    assert Counter(tuple(row[:3]) for row in actual) == expected_groups(rows)
    assert all(row.doc_id == row.component_id for row in actual if row.kept)
    assert sum(row.kept for row in actual if row.component_id == 4) == 1


@pytest.mark.parametrize(
    ("width", "min_percent", "boundary"), [(5, 80, 10**6), (1, 51, 8), (2, 70, 0)]
)
def test_returns_all_similar_pairs_of_distinct_shingle_sets(
    spark, width, min_percent, boundary
):
    rng = random.Random(5)
    rows = make_near_threshold_rows() + [
        (900 + n, generate_text(rng, rng.randrange(1, 14), vocabulary=12), None)
        for n in range(150)
    ]
    id_by_shingles = {
        shingles(text, width): doc_id for doc_id, text, _ in reversed(rows)
    }
    ids = list(id_by_shingles.values())
    expected = [
        (*sorted((ids[x], ids[y])), *sizes)
        for x, y, *sizes in find_similar_pairs(list(id_by_shingles), min_percent)
    ]
    pairs_df = similar_pairs(
        create_documents_df(spark, rows),
        SimilarityConfig(width, min_percent, boundary=boundary),
    )
    assert sorted(map(tuple, pairs_df.collect())) == sorted(expected)


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    rng = random.Random(6)
    pair_counts = []
    original_links = near_duplicates._links
    base_text = generate_text(rng, 200)
    rows = [(i, apply_random_edits(rng, base_text, 2)) for i in range(1500)]

    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    assert {
        row.component_id
        for row in find_near_duplicate_groups(
            create_documents_df(spark, rows)
        ).collect()
    } == {0}
    assert sum(pair_counts) < 3 * len(rows)


@pytest.mark.parametrize("links_per_task", [10**6, 30])
def test_finds_connected_components_within_and_across_tasks(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(forests, "LINKS_PER_TASK", links_per_task)
    nodes = random.Random(7).sample(range(1000), 60)
    chains = [nodes[:40], nodes[40:58], nodes[58:]]
    edges_df = create_df(
        spark, [edge for chain in chains for edge in pairwise(chain)], "a long, b long"
    )
    expected = {
        node: min(chain) for chain in chains for node in chain if node != min(chain)
    }
    assert dict(forests.find_component_roots(edges_df).collect()) == expected


def test_size_boundary_is_chosen_by_estimated_cost():
    subset_costs = {2: 10, 5: 1000, 9: 10**6}
    assert choose_size_boundary(subset_costs, {2: 5, 5: 50, 9: 500}) <= 4
    assert (
        64 <= choose_size_boundary(subset_costs, {2: 10**4, 5: 10**4, 9: 10**4}) <= 512
    )
    assert choose_size_boundary(subset_costs, {2: 10**7, 5: 10**7, 9: 10**7}) == 1024


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).collect() == []
