"""Test that packing preserves all tokens, leaves no gaps, and minimises each sequence's slack given the remaining chunks."""

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    create_df,
    make_edge_case_rows,
    generate_text,
    encode_text,
)
from tillproof.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    plan_packing_patterns,
)
from tillproof.llm.queries import VOCABULARY
from tillproof.llm.subset_sum import closest_subset_sum
from tillproof.llm.tokens import DocumentEncoder

HISTOGRAMS = st.dictionaries(st.integers(1, 20), st.integers(1, 4), max_size=5)


def subset_sums(histogram) -> set[int]:
    choices = [
        [length * n for n in range(count + 1)] for length, count in histogram.items()
    ]
    return {sum(choice) for choice in product(*choices)}


def total(histogram) -> int:
    return sum(length * count for length, count in histogram.items())


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(0, 80), st.integers(0, 20))
def test_closest_subset_sum_matches_brute_force(histogram, target, max_overshoot):
    selected = closest_subset_sum(histogram.items(), target, target + max_overshoot)
    feasible_sums = [
        value for value in subset_sums(histogram) if value <= target + max_overshoot
    ]
    assert total(selected) == min(
        feasible_sums, key=lambda value: (abs(value - target), value)
    )
    assert all(count <= histogram[length] for length, count in selected.items())


@settings(deadline=None)
@given(HISTOGRAMS, st.integers(20, 40))
def test_patterns_minimise_slack_given_longest_remaining_chunk(histogram, capacity):
    remaining = Counter(histogram)
    for pattern, repeats in plan_packing_patterns(histogram, capacity):
        max_length = max(+remaining)
        remaining_sums = subset_sums(remaining - Counter({max_length: 1}))
        assert total(pattern) == max(
            max_length + value
            for value in remaining_sums
            if max_length + value <= capacity
        )
        remaining.subtract(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert not any(remaining.values())


def test_pattern_count_is_bounded_for_large_corpus():
    rng = random.Random(0)
    histogram = {
        length: rng.randrange(10**9, 10**12) // length for length in range(1, 513)
    }
    patterns = list(plan_packing_patterns(histogram, 512))
    assert len(patterns) < 4 * 512
    assert total(histogram) > 0.99 * 512 * sum(repeats for _, repeats in patterns)


def test_packs_every_token_of_edge_case_documents_exactly_once(spark):
    rng, capacity = random.Random(2), 96
    rows = make_edge_case_rows() + [
        (100 + i, generate_text(rng, rng.randrange(60)), None) for i in range(200)
    ]
    chunks_df = chunk_documents(
        create_documents_df(spark, rows),
        DocumentEncoder.from_file(spark, VOCABULARY, 1),
        capacity,
    )
    sequences = assemble_sequences(
        pack_chunks(chunks_df, capacity), capacity, pad_id=7
    ).collect()

    actual_chunks = Counter()
    for sequence in sequences:
        ids, position = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for chunk in sequence.pieces:
            assert chunk.offset == position
            actual_chunks[
                chunk.doc_id,
                chunk.start,
                tuple(ids[position : position + chunk.length]),
            ] += 1
            position += chunk.length
        assert position == sequence.tokens <= capacity
        assert ids[position:] == (
            [] if position.bit_count() == 1 else [7] * (capacity - position)
        )
    encoded = [(doc_id, encode_text(text, 1)) for doc_id, text, _ in rows]
    chunk_starts = (
        (doc_id, ids, start)
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    )
    expected_chunks = (
        (doc_id, start, tuple(ids[start : start + capacity]))
        for doc_id, ids, start in chunk_starts
    )
    assert actual_chunks == Counter(expected_chunks)
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )
    assert sum(sequence.tokens for sequence in sequences) > 0.99 * capacity * len(
        sequences
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    rows = [(i, 0, 3 if i % 3 else 1 + i % 10) for i in range(900)]
    chunks_df = create_df(spark, rows, "doc_id long, start long, length long")
    packed_chunks = pack_chunks(chunks_df, 10).collect()
    assert sorted(packed_chunks) == sorted(
        pack_chunks(chunks_df.repartition(5), 10).collect()
    )
    offsets_by_sequence = defaultdict(list)
    for chunk in packed_chunks:
        offsets_by_sequence[chunk.sequence_id] += range(
            chunk.offset, chunk.offset + chunk.length
        )
    assert all(
        sorted(offsets) == list(range(len(offsets))) and len(offsets) <= 10
        for offsets in offsets_by_sequence.values()
    )


def test_empty_input_returns_no_sequences(spark):
    chunks_df = chunk_documents(
        create_documents_df(spark, []),
        DocumentEncoder.from_file(spark, VOCABULARY, 1),
        8,
    )
    assert assemble_sequences(pack_chunks(chunks_df, 8), 8).collect() == []


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 to 8"):
        pack_chunks(
            create_df(spark, [(1, 0, 9)], "doc_id long, start long, length long"), 8
        )
