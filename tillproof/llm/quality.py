"""An interpretable quality classifier whose predictions are explained by a few lookup tables.

Executors extract text features (:mod:`tillproof.llm.text_statistics`), an additive model is fitted on a
bounded sample of those features (:mod:`tillproof.llm.additive_model`), and scoring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from tillproof.llm.additive_model import AdditiveModel, BoostingConfig, Term
from tillproof.llm.batches import (
    to_binary_array,
    split_batches,
    map_batches,
    get_values_and_offsets,
)
from tillproof.llm.classifiers import BATCH_BYTES, score_column, sample_training_texts
from tillproof.llm.text_statistics import FEATURES, text_statistics


@dataclass(frozen=True)
class QualityModel:
    model: AdditiveModel

    def score(self, spark: SparkSession, text_column: str = "text") -> Column:
        """Return the probability that the full text is high quality. Null is treated as empty, with all features 0."""
        return score_column(spark, self.score_texts, text_column)

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        return self.model.probabilities(text_statistics(texts))

    def terms(self) -> dict[tuple[str, ...], Term]:
        """Return the model's lookup tables, keyed by feature names."""
        return {
            tuple(FEATURES[feature] for feature in term.features): term
            for term in self.model.terms
        }


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = 30_000,
    boosting: BoostingConfig = BoostingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Fit a model on at most ``max_rows`` labelled documents, using their full text as the only input.

    Unless both classes are present, every text scores the smoothed fraction of positive labels,
    which is 0.5 if there are no examples.
    """
    sample = sample_training_texts(
        docs, labels, label_column, max_rows, id_column, text_column
    )
    table = (
        map_batches(
            sample, _extract_features, "doc_id long, label int, measures binary"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features = get_values_and_offsets(table["measures"], "<f4")[0].reshape(
        -1, len(FEATURES)
    )
    return QualityModel(
        AdditiveModel.fit(features, table["label"].to_numpy(), boosting)
    )


def _extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BATCH_BYTES):
        features = to_binary_array(
            text_statistics(batch["text"]).ravel(),
            np.arange(len(batch) + 1) * len(FEATURES),
        )
        yield batch.drop_columns("text").append_column("measures", features)
