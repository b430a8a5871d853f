"""Test that mixing is deterministic and meets per-source targets with whole documents within the upsampling cap."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm.corpus import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    split_words,
)
from tests.support import session_options
from tillproof.llm.mixing import (
    MixConfig,
    assign_cyclic_weights,
    fit_budget,
    mix_documents,
    plan_mix,
)
from tillproof.operators import joins


def make_skewed_rows() -> list[tuple]:
    rng = random.Random(7)
    sources = (
        ["hot"] * 1500
        + ["b"] * 500
        + ["Z"] * 400
        + ["é"] * 300
        + ["tiny"] * 5
        + [None] * 150
    )
    return [
        (100 + i, "w " * rng.randrange(1, 200), source)
        for i, source in enumerate(sources)
    ]


def expected_targets(rows) -> dict:
    word_counts = Counter()
    for _, text, source in rows:
        word_counts[source] += len(split_words(text))
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        words_per_weight = Fraction(
            sum(word_counts.values()) - sum(targets.values()), sum(weights.values())
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if words_per_weight * weight > 3 * word_counts[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                words_per_weight * weights.pop(source), 3 * word_counts[source]
            )
    return {source: float(target) for source, target in targets.items()}


def collect_mix_plan(docs_df, config=MixConfig()) -> list:
    return plan_mix(
        docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)), config
    ).collect()


def test_sources_meet_word_targets_regardless_of_partitioning(spark):
    rows = make_skewed_rows()
    plan = collect_mix_plan(create_documents_df(spark, rows))
    targets = expected_targets(rows)
    sampled_words = Counter()
    for row in plan:
        assert row.taken == row.size * row.copies <= 3 * row.size
        assert abs(row.copies - row.target / row.source_size) < 1
        sampled_words[row.source] += row.taken
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert sampled_words == pytest.approx(targets, abs=0.5)
    with session_options(spark, {"spark.sql.shuffle.partitions": "9"}):
        assert sorted(
            collect_mix_plan(create_documents_df(spark, rows[::-1]).repartition(4))
        ) == sorted(plan)


def test_edge_case_rows_are_replicated_as_planned(spark):
    rows = make_edge_case_rows()
    docs_df = create_documents_df(spark, rows)
    plan = collect_mix_plan(docs_df)
    mixed_df = mix_documents(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)))
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    assert {row.source: row.target for row in plan} == pytest.approx(
        expected_targets(rows)
    )
    assert mixed_df.dtypes == docs_df.dtypes
    expected = Counter(
        (row.doc_id, row.source, row.size) for row in plan for _ in range(row.copies)
    )
    assert (
        Counter(
            (row.doc_id, row.source, len(split_words(row.text)))
            for row in mixed_df.collect()
        )
        == expected
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_cutoffs_produce_planned_copies_for_duplicate_rows(
    spark, monkeypatch, capsys, broadcast_rows
):
    rows = [(i, "w " * (1 + i % 3), "ab"[i % 2]) for i in range(600)]
    rows += [
        (doc_id, "w " * 7, source)
        for doc_id, source in ((None, "A"), (1, "A"), (2, "A"), (None, None))
    ] * 37
    docs_df = create_documents_df(spark, rows)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    expected = Counter(
        (row.doc_id, row.source, row.size)
        for row in collect_mix_plan(docs_df)
        for _ in range(row.copies)
    )
    assert {
        source
        for (_, source, size), copies in expected.items()
        if size == 7 and copies % 37
    } == {"A", None}
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_df = mix_documents(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)))
        mixed_df.explain()
        assert (
            Counter(
                (row.doc_id, row.source, len(split_words(row.text)))
                for row in mixed_df.collect()
            )
            == expected
        )
    assert ("SortMergeJoin" in capsys.readouterr().out) == (not broadcast_rows)


def test_sampling_depends_on_seed_and_excludes_unlisted_sources(spark):
    docs_df = create_documents_df(
        spark, [(i, "one two", "ab"[i % 2]) for i in range(200)]
    )
    weights_df = create_df(spark, [("a", 1.0)], "source string, weight double")
    plans = [
        plan_mix(docs_df, weights_df, MixConfig(share=0.25, seed=seed)).collect()
        for seed in (1, 2)
    ]
    samples = [{row.doc_id for row in plan if row.taken} for plan in plans]
    assert samples[0] != samples[1]
    assert all(
        len(sample) == 50 and all(doc_id % 2 == 0 for doc_id in sample)
        for sample in samples
    )


def test_large_budget_is_met_exactly_and_proportionally_across_lengths():
    histogram = {length: 10**9 // length for length in range(3, 3000, 7)}
    budget = sum(length * count for length, count in histogram.items()) * 2 // 5
    selected = fit_budget(histogram, budget, "seed")
    assert sum(length * count for length, count in selected.items()) == budget
    assert all(
        selected[length] / count == pytest.approx(0.4, abs=0.001)
        for length, count in histogram.items()
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_samples_nothing_from_corpus_without_words(spark, rows):
    assert [
        tuple(row[:5]) for row in collect_mix_plan(create_documents_df(spark, rows))
    ] == [(1, 0, 0, 0.0, 0)] * len(rows)
