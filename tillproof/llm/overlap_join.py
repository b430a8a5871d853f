"""Candidate pair generation for a Jaccard join, using a size-aware overlap join with threshold 2.

When all sets are sorted in one global order, two similar but unequal sets share two elements in
their prefixes. Small sets enumerate the 2-element subsets of their prefix and join on those. Large
sets, which would have too many subsets, probe the posting list of each prefix element and count the
matches. The size boundary between the two is chosen to minimize the estimated cost for the input.

The method is from Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018).
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillproof.llm.groups import with_group_aggregates
from tillproof.storage.scratch import materialize

SUBSET_SIZE = 2
_ENTRIES_PER_SALT = 256
_ENTRY_COLUMNS = ("key", "node", "size", "reach", "component", "scans", "length")


def find_candidate_pairs(
    sets: DataFrame, min_percent: int, size_boundary: int | None = None
) -> DataFrame:
    """Return candidate node pairs ``(a, b)``, including every similar pair from different components.

    ``sets`` has ``node``, ``size``, ``shared`` (the set's suffix in the global order; the remaining
    elements are unique to the set) and a nullable ``root``, which is the same for nodes already
    known to be connected. Sets smaller than ``size_boundary`` are treated as small.
    """
    entries = materialize(_build_inverted_index(sets, min_percent))
    if size_boundary is None:
        size_boundary = choose_size_boundary(*_estimate_costs_by_size(entries))
    small = entries.filter(col("size") < size_boundary)
    large = entries.filter(col("size") >= size_boundary)
    subsets = _enumerate_subsets(small)
    matches = _join_index_entries(
        (subsets, subsets, SUBSET_SIZE), (large, entries, 1), (small, large, 1)
    )
    overlaps = matches.groupBy("a", "b").agg(F.sum("elements").alias("elements"))
    return overlaps.filter(col("elements") >= SUBSET_SIZE).select("a", "b")


def choose_size_boundary(
    subset_costs: Mapping[int, float], scan_costs: Mapping[int, float]
) -> int:
    """Return the power of two below which sets should enumerate subsets. Costs are keyed by ``floor(log2(size))``."""

    def total_cost(boundary_class: int) -> float:
        subset_cost = sum(
            cost
            for size_class, cost in subset_costs.items()
            if size_class < boundary_class
        )
        return subset_cost + sum(
            cost
            for size_class, cost in scan_costs.items()
            if size_class >= boundary_class
        )

    return 2 ** min(range(max(scan_costs, default=0) + 2), key=total_cost)


def _build_inverted_index(sets: DataFrame, min_percent: int) -> DataFrame:
    """Build the inverted index, keeping only entries that could still link two components.

    ``reach`` is the maximum size of a matching set for which the element can be one of the first two
    in common: a later position leaves too few elements for the required overlap. Each posting list
    has a main component whose members skip scanning it, since every relevant pair has a node outside it.
    """
    size, position = col("size"), col("position")
    unshared_count = size - F.size("shared")
    prefix_length = size - ceil(size * min_percent / 100) + SUBSET_SIZE - unshared_count
    entries = sets.select(
        "node",
        "size",
        "root",
        unshared_count.alias("hidden"),
        posexplode(
            F.slice("shared", 1, greatest(prefix_length, lit(0)).cast("int"))
        ).alias("position", "key"),
    )
    max_overlap = size - col("hidden") - position + SUBSET_SIZE - 1
    entries = entries.select(
        "key",
        "node",
        "size",
        (floor(max_overlap * (100 + min_percent) / min_percent) - size).alias("reach"),
        coalesce("root", "node").alias("component"),
        col("root").isNotNull().alias("attached"),
    )
    # A random node with a known root most likely belongs to the posting list's largest component.
    random_priority = when(
        col("attached"), shiftrightunsigned(xxhash64("node"), 1)
    ).otherwise(-1 - col("node"))
    with_stats = with_group_aggregates(
        entries,
        ["key"],
        "node",
        length=F.count("*"),
        mixed=F.min("component") < F.max("component"),
        main=max_by("component", random_priority),
        least_size=F.min("size"),
        most_reach=F.max("reach"),
    )
    can_match = (
        col("mixed") & (col("reach") >= col("least_size")) & (size <= col("most_reach"))
    )
    return (
        with_stats.filter(can_match)
        .withColumn("scans", col("component") != col("main"))
        .select(*_ENTRY_COLUMNS)
    )


def _estimate_costs_by_size(
    entries: DataFrame,
) -> tuple[dict[int, float], dict[int, float]]:
    """Estimate the number of subsets enumerated and of index entries scanned for each size class."""
    entries = entries.withColumn("size_class", floor(log2("size")))
    count = col("count").cast("double")
    probe_count = col("scanning")
    per_set = entries.groupBy("size_class", "node").count()
    per_set = per_set.select(
        "size_class",
        (count * (count - 1) / 2).alias("subsets"),
        lit(0.0).alias("scanned"),
    )
    per_key = entries.groupBy("key", "size_class").agg(
        F.count("*").alias("count"), count_if("scans").alias("scanning")
    )
    key_window = Window.partitionBy("key")
    scan_cost = probe_count * F.sum(count).over(key_window) + (
        count - probe_count
    ) * F.sum(probe_count).over(key_window)
    per_key = per_key.select(
        "size_class", lit(0.0).alias("subsets"), scan_cost.alias("scanned")
    )
    costs = (
        per_set.union(per_key)
        .groupBy("size_class")
        .agg(F.sum("subsets"), F.sum("scanned"))
        .collect()
    )
    return {row[0]: row[1] for row in costs}, {row[0]: row[2] for row in costs}


def _enumerate_subsets(entries: DataFrame) -> DataFrame:
    """Return one entry per pair of entries in a set, inheriting ``scans`` from the one with the smaller key."""
    elements = sort_array(collect_list(struct("key", "reach", "scans", "length")))
    sets = entries.groupBy("node", "size", "component").agg(elements.alias("elements"))
    exploded = sets.select("*", posexplode("elements").alias("index", "first"))
    pairs = exploded.withColumn(
        "second", explode(F.slice("elements", col("index") + 2, F.size("elements")))
    )
    subset_columns = {
        "key": xxhash64("first.key", "second.key"),
        "reach": least("first.reach", "second.reach"),
        "scans": col("first.scans"),
        "length": least("first.length", "second.length"),
    }
    return pairs.withColumns(subset_columns).select(*_ENTRY_COLUMNS)


def _join_index_entries(*join_specs: tuple[DataFrame, DataFrame, int]) -> DataFrame:
    """Join probe entries to index entries. Each spec is ``(probe entries, index entries, elements per key)``.

    Long posting lists are salted to limit skew, and probe entries are replicated to every salt.
    """
    num_salts = ceil(col("length") / _ENTRIES_PER_SALT)
    probe_dfs, index_dfs = [], []
    for spec_id, (probe_df, index_df, elements_per_key) in enumerate(join_specs):
        probe_dfs.append(
            probe_df.filter("scans").withColumns(
                {"lane": lit(spec_id), "elements": lit(elements_per_key)}
            )
        )
        index_dfs.append(index_df.withColumn("lane", lit(spec_id)))
    left = reduce(DataFrame.union, probe_dfs).withColumn(
        "slice", explode(sequence(lit(0), num_salts - 1))
    )
    right = reduce(DataFrame.union, index_dfs).withColumn(
        "slice", pmod(xxhash64("node"), num_salts)
    )
    pairs = (
        left.alias("x")
        .join(right.alias("y"), ["lane", "key", "slice"])
        .filter(_is_candidate_pair("x", "y"))
    )
    return pairs.select(
        greatest("x.node", "y.node").alias("a"),
        least("x.node", "y.node").alias("b"),
        "elements",
    )


def _is_candidate_pair(probe_alias: str, index_alias: str) -> Column:
    x, y = (
        {name: col(f"{side}.{name}") for name in _ENTRY_COLUMNS[1:]}
        for side in (probe_alias, index_alias)
    )
    counted_once = ~y["scans"] | (x["node"] < y["node"])
    return (
        (x["component"] != y["component"])
        & counted_once
        & (x["size"] <= y["reach"])
        & (y["size"] <= x["reach"])
    )
