"""Mix sources to target weights using whole documents, treating each source's budget as a subset-sum problem.

Each source gets as many full passes as fit within its target. For the remaining budget, a single task
uses a histogram of the source's exact document lengths to decide how many extra documents of each
length to sample. The histogram of a source with n words has fewer than sqrt(2 n) entries. Documents
of each length are sampled by a seeded hash, so results are deterministic regardless of partitioning.
"""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from tillproof.functions.text import named
from tillproof.llm.batches import prepare_workers, text_or_empty
from tillproof.llm.groups import random_sort_key, with_random_rank
from tillproof.llm.selection import unwrap_documents, unwrap_deduplicated
from tillproof.llm.subset_sum import closest_subset_sum
from tillproof.llm.words import WORD_PATTERN
from tillproof.operators.joins import broadcast_if_small
from tillproof.operators.projection import repartition_if_small
from tillproof.operators.ranking import number_rows
from tillproof.storage.scratch import materialize

# Words of each budget reserved for the knapsack solver. The rest is allocated proportionally across lengths.
_KNAPSACK_WORDS = 2**15
_QUOTA_SCHEMA = "source_key string, size long, source_size long, target double, passes long, extra long"
_GROUP = ["source_key", "size"]
_IDENTITY = ["doc_id", "mark"]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus word count, with at most ``max_copies`` of each document."""

    share: float = 1.0
    max_copies: int = 3
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self) -> None:
        if self.share < 0 or self.max_copies < 1:
            raise ValueError(
                "share must not be negative, and max_copies must be positive"
            )


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``.

    ``size`` is the word count, and ``taken`` is ``size * copies``. ``weights`` has a ``weight`` per
    ``source``; sources without one get no budget. The budget is allocated by weight. Each target is
    capped at ``max_copies`` times the source size, and the excess is redistributed to other sources.

    A null source is treated as its own source. Null or empty texts have size 0 and are never sampled.
    Every row counts as a document, even with a null or duplicate id. Empty input returns no rows.
    """
    copies = col("passes") + col("drawn").cast("long")
    sampled_words = (col("size") * copies).alias("taken")
    plan = _sample_documents(docs, weights, config)
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        copies.alias("copies"),
        "source",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row, with all its columns, as many times as :func:`plan_mix` specifies.

    The plan is reduced to one cutoff per source and length, which is compared with each document's
    seeded sort key. As long as the cutoffs can be broadcast, no text is shuffled, regardless of the
    number of documents. Rows with the same id, source and text share a combined copy count.
    """
    cutoffs = materialize(
        _compute_cutoffs(_sample_documents(docs, weights, config), config)
    )
    docs_with_stats = repartition_if_small(docs).select(
        struct("*").alias("document"), *_document_stats_columns(config)
    )
    joined = docs_with_stats.join(broadcast_if_small(cutoffs), _GROUP, "left")
    sort_key = random_sort_key(_IDENTITY, config.seed)
    copies = coalesce("passes", lit(0)) + when(
        sort_key <= col("last_drawn"), 1
    ).otherwise(0)
    if cutoffs.filter(col("split").isNotNull()).isEmpty():
        return unwrap_documents(joined, copies)
    cutoff_ties = joined.filter(sort_key == col("split.order"))
    return unwrap_documents(joined, copies).union(
        unwrap_deduplicated(cutoff_ties, col("split.drawn"))
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(
        named(source_column).cast("string").alias("source")
    ).distinct()
    numbered = number_rows(sources, [asc_nulls_last("source")], "position", "sources")
    weight_index = (col("position") - 1) % len(cycle)
    weights = lit([float(weight) for weight in cycle])
    return numbered.select(
        "source", get(weights, weight_index.cast("int")).alias("weight")
    )


def fit_budget(histogram: Mapping[int, int], budget: int, seed: str) -> dict[int, int]:
    """Return how many documents of each positive length to sample so their total length approximates ``budget``."""
    total_words = sum(length * count for length, count in histogram.items())
    bulk_budget = max(budget - max([_KNAPSACK_WORDS, *histogram]), 0)
    quotas = {}
    cumulative_words = 0
    allocated_words = 0
    for length, count in sorted(histogram.items(), reverse=True):
        cumulative_words += length * count
        quotas[length] = min(
            count,
            (cumulative_words * bulk_budget // total_words - allocated_words) // length,
        )
        allocated_words += length * quotas[length]
    remaining = [
        (length, histogram[length] - count) for length, count in quotas.items()
    ]
    random.Random(seed).shuffle(remaining)
    for length, count in closest_subset_sum(
        remaining, budget - allocated_words, 2 * (budget - allocated_words)
    ).items():
        quotas[length] += count
    return quotas


def _document_stats_columns(config: MixConfig) -> list[Column]:
    source = named(config.source_column).cast("string")
    text = text_or_empty(config.text_column)
    return [
        named(config.id_column).cast("long").alias("doc_id"),
        xxhash64(_source_key(source), text).alias("mark"),
        source.alias("source"),
        _source_key(source),
        regexp_count(text, lit(WORD_PATTERN)).cast("long").alias("size"),
    ]


def _sample_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Return each document's stats, its source's full ``passes``, and a ``drawn`` flag marking an extra copy."""
    doc_stats = materialize(
        repartition_if_small(docs).select(*_document_stats_columns(config))
    )
    histogram = materialize(doc_stats.groupBy(*_GROUP).count())

    def compute_source_quotas(source_histogram: pa.Table) -> pa.Table:
        first_row = source_histogram.slice(0, 1).to_pylist()[0]
        sizes = source_histogram["size"].to_pylist()
        passes, budget = divmod(
            round(first_row["target"]), max(first_row["source_size"], 1)
        )
        counts = {
            size: count
            for size, count in zip(sizes, source_histogram["count"].to_pylist())
            if size
        }
        extra_counts = fit_budget(
            counts, budget, f"{config.seed} {first_row['source_key']}"
        )
        quotas = source_histogram.select(
            ["source_key", "size", "source_size", "target"]
        )
        quotas = quotas.append_column(
            "passes", pa.array(passes if size else 0 for size in sizes)
        )
        return quotas.append_column(
            "extra", pa.array(extra_counts.get(size, 0) for size in sizes)
        )

    prepare_workers(docs.sparkSession)
    histogram_with_targets = histogram.join(
        _compute_source_targets(histogram, weights, config), "source_key"
    )
    quotas = histogram_with_targets.groupBy("source_key").applyInArrow(
        compute_source_quotas, _QUOTA_SCHEMA
    )
    ranked = with_random_rank(
        doc_stats, _GROUP, _IDENTITY, config.seed, per_group=quotas
    )
    return ranked.withColumn("drawn", col("rank") < col("extra"))


def _compute_cutoffs(plan: DataFrame, config: MixConfig) -> DataFrame:
    """Return ``passes`` and the ``last_drawn`` sort key for each source and length included in the mix.

    Duplicate rows share a sort key. If only some are sampled, ``split`` holds that key and the sampled count.
    """
    key_counts = plan.groupBy(*_GROUP, "passes", *_IDENTITY).agg(
        F.count("*").alias("rows"), count_if("drawn").alias("drawn")
    )
    sort_key = random_sort_key(_IDENTITY, config.seed)
    sampled_count = col("drawn")
    row_count = col("rows")
    return (
        key_counts.filter(col("passes") + sampled_count > 0)
        .groupBy(*_GROUP, "passes")
        .agg(
            F.max(when(sampled_count == row_count, sort_key)).alias("last_drawn"),
            F.max(
                when(
                    sampled_count.between(1, row_count - 1),
                    struct(sort_key.alias("order"), "drawn"),
                )
            ).alias("split"),
        )
    )


def _compute_source_targets(
    histogram: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources fill the budget."""
    weights = weights.groupBy(_source_key(col("source").cast("string"))).agg(
        F.sum("weight").alias("weight")
    )
    sources = histogram.groupBy("source_key").agg(
        F.sum(col("size") * col("count")).alias("source_size")
    )
    sources = materialize(sources.join(weights, "source_key", "left"))
    weight = greatest(col("weight").cast("double"), lit(0.0))
    cap = col("source_size") * config.max_copies

    words_per_weight, previous = 0.0, -math.inf
    while words_per_weight > previous:
        is_capped = weight * words_per_weight > cap
        totals = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        corpus_words, capped_words, uncapped_weight = (value or 0 for value in totals)
        previous = words_per_weight
        if uncapped_weight:
            words_per_weight = max(
                words_per_weight,
                (corpus_words * config.share - capped_words) / uncapped_weight,
            )
    return sources.select(
        "source_key",
        "source_size",
        least(weight * words_per_weight, cap.cast("double")).alias("target"),
    )


def _source_key(source: Column) -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), source), lit("")).alias("source_key")
