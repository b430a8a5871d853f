"""Shared utilities for text classifiers: training data sampling and a scoring UDF."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, when

from tillproof.functions.text import named
from tillproof.llm.batches import (
    select_id_and_text,
    prepare_workers,
    release_freed_memory,
    text_or_empty,
    iter_text_slices,
)
from tillproof.llm.groups import sample_by_hash
from tillproof.llm.near_duplicates import find_near_duplicate_groups
from tillproof.operators.joins import broadcast_if_small
from tillproof.storage.scratch import materialize

# Maximum bytes of text per classifier batch. A longer text is processed in its own batch.
BATCH_BYTES = 2**19


def sample_training_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``doc_id``, ``text`` and ``label``.

    Labels other than 0 and 1 are ignored, as are ids that are null, have conflicting labels, or
    are duplicated in ``docs``.
    """
    valid_labels = _get_valid_labels(docs, labels, label_column, id_column)
    sample = materialize(
        sample_by_hash(
            valid_labels, "doc_id", max_rows, min(labels.count(), docs.count())
        )
    )
    return select_id_and_text(docs, id_column, text_column).join(
        broadcast(sample), "doc_id"
    )


def sample_deduplicated_training_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Like :func:`sample_training_texts`, but keep only the smallest id in each exact or near-duplicate group.

    All labelled documents are deduplicated before sampling, so duplicates don't dominate the sample.
    Texts without words form a single group. A group with both labels keeps one document per label,
    since the few words that differ may determine the label.
    """
    texts = select_id_and_text(docs, id_column, text_column)
    valid_labels = materialize(_get_valid_labels(docs, labels, label_column, id_column))
    groups = find_near_duplicate_groups(
        texts.join(broadcast_if_small(valid_labels.select("doc_id")), "doc_id")
    )
    group_key = when(col("n_shingles") > 0, col("component_id"))
    deduplicated = (
        groups.join(valid_labels, "doc_id")
        .groupBy(group_key, "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    deduplicated = materialize(deduplicated.select("doc_id", "label"))
    sample = materialize(
        sample_by_hash(deduplicated, "doc_id", max_rows, deduplicated.count())
    )
    return texts.join(broadcast(sample), "doc_id")


def score_column(
    spark: SparkSession, score_fn: Callable[[pa.Array], np.ndarray], text_column: str
) -> Column:
    """Apply ``score_fn`` to each full text, treating null as empty. The model is serialised in the task closure."""
    prepare_workers(spark)

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        scores = np.concatenate(
            [
                np.empty(0),
                *(
                    score_fn(texts[batch_slice])
                    for batch_slice in iter_text_slices(texts, BATCH_BYTES)
                ),
            ]
        )
        release_freed_memory()
        return pa.array(scores)

    return score_texts(text_or_empty(text_column))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _get_valid_labels(
    docs: DataFrame, labels: DataFrame, label_column: str, id_column: str
) -> DataFrame:
    doc_id = named(id_column).cast("long").alias("doc_id")
    label = named(label_column).cast("int")
    consistent_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy(doc_id)
        .agg(avg(label).alias("label"))
        .filter("label IN (0, 1)")
    )
    unique_ids = docs.groupBy(doc_id).count().filter("count = 1")
    return consistent_labels.join(unique_ids, "doc_id").select(
        "doc_id", col("label").cast("int")
    )
