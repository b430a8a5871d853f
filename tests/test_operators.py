"""Compare the generic operators with brute-force implementations on inputs that exercise rare code paths."""

import math
import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from fractions import Fraction
from hashlib import sha256
from itertools import combinations, pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc_nulls_last, spark_partition_id, when

from tests.by_hand import edit_distance
from tests.expected_rows import clip, find_connected_components, one_edit_apart
from tests.support import (
    assert_same_rows,
    collect_sorted_column,
    collect_rows,
    session_options,
)
from tillproof.operators import joins
from tillproof.operators.clipping import sigma_clip
from tillproof.operators.clustering import cluster_histograms
from tillproof.operators.components import connected_components
from tillproof.operators.gaps import find_sequence_gaps
from tillproof.operators.intervals import summarize_arrivals, anti_join_arrivals
from tillproof.operators.key_tests import KeyTestFailed, require_primary_key
from tillproof.operators.ranking import exact_quantiles, number_rows
from tillproof.operators.spelling import fuzzy_match_names, find_single_edit_pairs


def create_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def words(seed, count, alphabet="ab😀", longest=7):
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(0, longest)))
            for _ in range(count)
        }
    )


@pytest.fixture
def unmerged_partitions(spark):
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_row_numbering_spreads_ties_across_partitions(spark, unmerged_partitions):
    df = spark.range(3000, numPartitions=12).select(
        when(col("id") % 10 == 0, col("id")).alias("value")
    )
    numbered_df = number_rows(df, [desc_nulls_last("value")], "position", "total")
    sorted_values = [*range(2990, -1, -10), *[None] * 2700]
    assert_same_rows(
        numbered_df,
        [
            {"position": n, "value": value, "total": 3000}
            for n, value in enumerate(sorted_values, 1)
        ],
    )
    row_counts = [
        pq.read_metadata(path.removeprefix("file:")).num_rows
        for path in numbered_df.inputFiles()
    ]
    assert max(row_counts) < 1500


def test_exact_quantiles_across_value_buckets(spark):
    rng = random.Random(1)
    values = [
        rng.randint(-(10**power), 10**power) for power in range(14) for _ in range(15)
    ] + [7] * 40
    fractions = {f"q{n}": Fraction(n, 8) for n in range(1, 9)}
    expected = {
        name: sorted(values)[math.ceil(fraction * len(values)) - 1]
        for name, fraction in fractions.items()
    }
    assert collect_rows(
        exact_quantiles(create_df(spark, value=[*values, None]), "value", fractions)
    ) == [expected]


def test_finds_sequence_gaps_within_and_between_buckets(spark):
    numbers = sorted(
        {
            2**power + offset
            for power in range(2, 40)
            for offset in (-3, -1, power % 2, 4)
        }
    )
    df = create_df(
        spark, key=["a"] * len(numbers) * 2 + ["alone"], number=[*numbers, *numbers, 6]
    )
    gaps = [(low + 1, high - 1) for low, high in pairwise(numbers) if high > low + 1]
    expected = [{"key": "a", "gap_start": start, "gap_end": end} for start, end in gaps]
    assert_same_rows(find_sequence_gaps(df, "key", "number"), expected)


def test_connected_components_handles_long_shuffled_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
        (9001, 9000),
    ]
    roots_df = connected_components(
        create_df(spark, a=[a for a, _ in edges], b=[b for _, b in edges])
    )
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        roots_df,
        [
            {"node": node, "root": min(members)}
            for node, members in components.items()
            if node != min(members)
        ],
    )


def test_single_edit_pairs_give_same_components_as_brute_force(spark):
    texts = words(3, 150, longest=9)
    edges = [
        (row["a"], row["b"])
        for row in collect_rows(
            find_single_edit_pairs(create_df(spark, text=texts), "text")
        )
    ]
    assert all(one_edit_apart(*edge) for edge in edges)
    assert find_connected_components(texts, edges) == find_connected_components(
        texts, (p for p in combinations(texts, 2) if edit_distance(*p) == 1)
    )


@pytest.mark.parametrize("length", [48, 49, 96, 97, 130])
def test_long_strings_match_with_one_edit_at_any_position_but_not_two(spark, length):
    text = "".join(random.Random(length).choices("abcdefg😀", k=length))
    edits = [("", 1), ("x", 1), ("y", 0)]
    variants = {
        text[:pos] + inserted + text[pos + num_deleted :]
        for pos in range(length + 1)
        for inserted, num_deleted in edits
    }
    texts = sorted({text, *variants, f"z{text[1:-1]}z", text[:47] + "zz" + text[49:]})
    text_by_id = {
        value if len(value.encode()) < 64 else sha256(value.encode()).hexdigest(): value
        for value in texts
    }
    edges = [
        (text_by_id[row["a"]], text_by_id[row["b"]])
        for row in collect_rows(
            find_single_edit_pairs(create_df(spark, text=texts), "text")
        )
    ]
    assert all(one_edit_apart(*edge) for edge in edges)
    assert find_connected_components(texts, edges)[text] == {text, *variants}


@pytest.mark.parametrize("limit", [0, 1, 3])
def test_fuzzy_match_names_agrees_with_brute_force(spark, limit):
    texts = words(4, 400, "abc😀", 12)
    names = words(5, 25, "abc😀", 12)
    matches_df = fuzzy_match_names(
        create_df(spark, text=texts),
        create_df(spark, id=list(range(len(names))), name=names),
        limit,
    )
    nearest = {
        text: min(
            (edit_distance(text, name), index) for index, name in enumerate(names)
        )
        for text in texts
    }
    expected = [
        {"text": text, "id": index, "distance": edits}
        for text, (edits, index) in nearest.items()
        if edits <= limit
    ]
    assert_same_rows(matches_df, expected)


@pytest.mark.parametrize("max_cells", [2**19, 8])
def test_sigma_clipping_is_exact_regardless_of_max_cells(spark, max_cells):
    rng = random.Random(6)
    groups = {
        "skewed": [round(rng.lognormvariate(6, 0.7)) for _ in range(400)],
        "many removals": [0] * 30 + [5**power for power in range(20)],
        "both ends": [-(10**14), *range(100), 10**14 - 1],
        "exactly three deviations out": [0] * 17 + [-3, 3],
        "single": [5],
        "constant": [9] * 20,
    }
    df = create_df(
        spark,
        key=[key for key, values in groups.items() for _ in values],
        value=sum(groups.values(), []),
    )
    expected = [
        {
            "key": key,
            "rounds": rounds,
            "kept": len(inliers),
            "removed": len(groups[key]) - len(inliers),
            "low": min(inliers),
            "high": max(inliers),
            "mean": float(mean),
            "stddev": math.sqrt(variance) if len(inliers) > 1 else None,
        }
        for key, (rounds, inliers, mean, variance) in zip(
            groups, map(clip, groups.values())
        )
    ]
    assert_same_rows(sigma_clip(df, "key", "value", max_cells=max_cells), expected)


@pytest.mark.parametrize(
    ("counts", "clusters"),
    [
        ([[1, 2], [2, 4], [30, 60]], 1),
        ([[1, 2], [2, 4], [5, 0]], 2),
        ([[1000, 1], [1000, 2], [1000, 3]], 3),
        ([[9, 1], [8, 2], [1, 9], [2, 8], [5, 5], [50, 50]], 3),
    ],
)
def test_creates_one_cluster_per_distinct_profile_up_to_the_limit(
    spark, counts, clusters
):
    clustered_df = cluster_histograms(
        create_df(spark, counts=counts), "counts", bins=2, groups=3
    )
    assert set(collect_sorted_column(clustered_df, "cluster")) == set(range(clusters))


def test_anti_join_on_arrival_summaries_matches_brute_force(spark):
    rng = random.Random(7)
    start = datetime(1969, 12, 31, 23, 59, tzinfo=UTC)

    def generate_events(count):
        return [
            (rng.choice("ab"), start + timedelta(seconds=rng.randrange(400) / 2))
            for _ in range(count)
        ]

    def to_df(rows):
        return create_df(
            spark,
            key=[key for key, _ in rows],
            moment=[timestamp for _, timestamp in rows],
        )

    arrivals = generate_events(40)
    probes = generate_events(600)
    summary_dfs = [
        summarize_arrivals(to_df(batch), "key", "moment", 8)
        for batch in (arrivals[:25], arrivals[25:])
    ]
    unmatched_df = anti_join_arrivals(
        to_df(probes), summary_dfs[0].union(summary_dfs[1]), "key", "moment", 2, 6
    )
    expected = [
        {"key": key, "moment": timestamp.replace(tzinfo=None)}
        for key, timestamp in probes
        if not any(
            key == arrival_key and -2 <= (arrived_at - timestamp).total_seconds() <= 6
            for arrival_key, arrived_at in arrivals
        )
    ]
    assert 0 < len(expected) < len(probes)
    assert_same_rows(unmatched_df, expected)


def test_primary_key_allows_empty_strings_but_rejects_nulls_and_duplicates(spark):
    require_primary_key(create_df(spark, a=["", "x", "x"], b=[1, 1, 2]), "a", "b")
    for values in (["x", None], ["x", "x"]):
        with pytest.raises(KeyTestFailed):
            require_primary_key(create_df(spark, a=values), "a")


def test_ids_are_not_broadcast_above_row_limit(spark, folders, monkeypatch):
    locations_df = spark.read.parquet(f"{folders['awkward']}/locations.parquet")
    assert joins.broadcast_if_small(locations_df) is not locations_df
    monkeypatch.setattr(joins, "MAX_BROADCAST_FILE_BYTES", 100)
    assert joins.broadcast_if_small(locations_df) is not locations_df
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    assert joins.broadcast_if_small(locations_df) is locations_df


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (100_000, False)])
def test_lookup_broadcast_depends_on_decoded_size(
    spark, tmp_path, capsys, width, is_broadcast
):
    path = tmp_path / "lookup.parquet"
    pq.write_table(
        pa.table({"key": range(400), "name": ["x" * width] * 400}),
        path,
        compression="zstd",
    )
    lookup_df = spark.read.parquet(str(path))
    assert joins.has_small_files(lookup_df)
    assert (joins.broadcast_if_small(lookup_df) is not lookup_df) == is_broadcast

    joined_df = joins.join_lookup(create_df(spark, key=[1, 1, 400]), lookup_df, "key")
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert collect_sorted_column(joined_df, "name") == ["x" * width, "x" * width, None]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_join_spreads_hot_keys_across_partitions(
    spark, nothing_is_small, unmerged_partitions, how
):
    keys = [
        [None, "hot", "hot", "hot", str(number % 700)][number % 5]
        for number in range(3000)
    ]
    names = {"hot": "Hot", "unused": "Unused"} | {
        str(number): f"No. {number}" for number in range(400)
    }
    skewed_df = create_df(spark, key=keys).repartition(30)
    lookup_df = create_df(spark, key=list(names), name=list(names.values()))

    joined_rows = collect_rows(
        joins.join_lookup(skewed_df, lookup_df, "key", how=how).withColumn(
            "task", spark_partition_id()
        )
    )
    expected = Counter(
        (key, names.get(key)) for key in keys if how == "left" or key in names
    )
    assert Counter((row["key"], row["name"]) for row in joined_rows) == expected
    hot_rows_per_partition = Counter(
        row["task"] for row in joined_rows if row["key"] == "hot"
    )
    assert len(hot_rows_per_partition) == int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
