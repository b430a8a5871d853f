"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Spark computes each hashed n-gram's document frequency in the toxic and clean classes, and selects
every n-gram strongly associated with toxicity. Features only ever raise the score, so toxic content
isn't diluted by any amount of surrounding clean text.

The method is from Wang and Manning, "Baselines and Bigrams" (2012).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, sqrt

from tillproof.llm.batches import (
    to_binary_array,
    split_batches,
    map_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
    get_values_and_offsets,
)
from tillproof.llm.classifiers import (
    BATCH_BYTES,
    sample_deduplicated_training_texts,
    score_column,
    sigmoid,
)
from tillproof.storage.scratch import materialized

NGRAM_SIZES = (3, 4, 5, 6)
_HASH_BITS = 22
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Minimum z-score of an n-gram's toxic document count, relative to the count expected by chance.
_MIN_EVIDENCE = 3.0
# Minimum log-count ratio. Common, weakly associated n-grams would inflate the scores of long clean texts.
_MIN_RATIO = 1.5
_L2_PENALTY = 30.0
_STEPS, _TOLERANCE = 100, 1e-9


@dataclass(frozen=True)
class NgramFeaturizer:
    """Counts occurrences of a fixed set of hashed n-grams in each text."""

    grams: np.ndarray

    @cached_property
    def _numbers(self) -> np.ndarray:
        lookup = np.zeros(2**_HASH_BITS + 1, np.min_scalar_type(len(self.grams)))
        lookup[self.grams] = np.arange(1, len(self.grams) + 1)
        return lookup

    def find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse COO arrays (text indices, feature indices, counts), sorted by text and feature."""
        offsets, hashes_by_size = ngram_hashes(texts)
        hits = []
        for hashes in hashes_by_size:
            feature_ids = self._numbers.take(hashes)
            positions = np.flatnonzero(feature_ids > 0)
            hits.append(
                (np.searchsorted(offsets, positions, "right") - 1 << _HASH_BITS)
                + feature_ids[positions]
                - 1
            )
        packed_indices, counts = np.unique(np.concatenate(hits), return_counts=True)
        return (
            packed_indices >> _HASH_BITS,
            packed_indices & (2**_HASH_BITS - 1),
            counts,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Each feature's weight is its log-count ratio times its coefficient."""

    features: NgramFeaturizer
    weights: np.ndarray
    bias: float

    def score(self, spark: SparkSession, text_column: str = "text") -> Column:
        """Return the probability (0 to 1) that the full text is toxic. Null and empty texts get the lowest score."""
        return score_column(spark, self.score_texts, text_column)

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        rows, feature_indices, counts = self.features.find(texts)
        return sigmoid(
            self.bias
            + np.bincount(
                rows, self.weights[feature_indices] * _log_scale(counts), len(texts)
            )
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_rows: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` labelled documents, with features taken only from their full text.

    Exact and near duplicates count once; otherwise neutral n-grams in a heavily duplicated text would
    look predictive. The driver collects one entry per document and selected n-gram it contains. If
    either class is missing, every text scores the smoothed fraction of toxic labels, which is 0.5
    for an empty training set.
    """
    spark = docs.sparkSession
    labelled = sample_deduplicated_training_texts(
        docs, labels, label_column, max_rows, id_column, text_column
    )
    with materialized(spark, labelled) as sample:
        label_counts = dict(sample.groupBy("label").count().collect())
        num_toxic = label_counts.get(1, 0)
        num_clean = label_counts.get(0, 0)
        if not num_toxic or not num_clean:
            return ToxicityModel(
                NgramFeaturizer(np.empty(0, int)),
                np.empty(0),
                float(np.log((num_toxic + 1) / (num_clean + 1))),
            )
        toxic_ngrams = (
            _select_toxic_ngrams(sample, num_toxic, num_clean).toArrow().sort_by("gram")
        )
        featurizer = NgramFeaturizer(toxic_ngrams["gram"].to_numpy())
        ratios = toxic_ngrams["ratio"].to_numpy()

        def extract_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches, BATCH_BYTES):
                rows, feature_indices, counts = featurizer.find(batch["text"])
                offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
                packed = (
                    feature_indices.astype("<u4"),
                    _log_scale(counts).astype("<f4"),
                )
                columns = [
                    batch["doc_id"],
                    batch["label"],
                    *(to_binary_array(array, offsets) for array in packed),
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "label", "features", "values"]
                )

        doc_features = map_batches(
            sample,
            extract_features,
            "doc_id long, label int, features binary, values binary",
        )
        table = doc_features.toArrow().sort_by("doc_id")

    (feature_indices, offsets), (values, _) = get_values_and_offsets(
        table["features"], "<u4"
    ), get_values_and_offsets(table["values"], "<f4")
    rows = lengths_to_parent_indices(np.diff(offsets))
    targets = table["label"].to_numpy()
    # Fit on leave-one-out ratios to prevent target leakage through a document's own rare n-grams.
    loo_ratios = np.stack(
        [
            toxic_ngrams["without_clean"].to_numpy(),
            toxic_ngrams["without_toxic"].to_numpy(),
        ]
    )
    coefficients, bias = _fit_logistic(
        rows,
        feature_indices,
        values * loo_ratios[targets[rows], feature_indices],
        targets,
        len(ratios),
    )
    is_positive = coefficients > 0
    return ToxicityModel(
        NgramFeaturizer(featurizer.grams[is_positive]),
        (coefficients * ratios)[is_positive],
        bias,
    )


def ngram_hashes(texts: pa.Array) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the texts' character offsets and, for each n-gram size, the hash at every position.

    Texts are lower-cased and padded with a space on each side, and ASCII whitespace is normalised to
    spaces. N-grams that cross a text boundary get a sentinel value outside the hash range.
    """
    lowered = pc.utf8_lower(texts.cast(pa.string()))
    padded = pc.binary_join_element_wise(" ", lowered, " ", "")
    code_points = np.frombuffer(
        get_values_and_offsets(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    code_points, offsets = np.maximum(code_points, ord(" ")), lengths_to_offsets(
        pc.utf8_length(padded).to_numpy()
    )

    def iter_hashes_by_size() -> Iterator[np.ndarray]:
        state = code_points * _HASH_MULTIPLIER
        for size in range(2, max(NGRAM_SIZES) + 1):
            state = state[:-1]
            state += code_points[size - 1 :]
            state *= _HASH_MULTIPLIER
            if size in NGRAM_SIZES:
                hashes = state >> (32 - _HASH_BITS)
                cross_boundary = (offsets[1:-1, None] - np.arange(1, size)).ravel()
                hashes[
                    cross_boundary[
                        (cross_boundary >= 0) & (cross_boundary < len(hashes))
                    ]
                ] = (2**_HASH_BITS)
                yield hashes

    return offsets, iter_hashes_by_size()


def _log_scale(counts: np.ndarray) -> np.ndarray:
    return np.log1p(counts)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 2**_HASH_BITS + 1), np.int32)
    for batch in split_batches(batches, BATCH_BYTES):
        offsets, hashes_by_size = ngram_hashes(batch["text"])
        spans = list(
            zip(batch["label"].to_pylist(), offsets.tolist(), offsets[1:].tolist())
        )
        for hashes in hashes_by_size:
            for label, start, end in spans:
                # NumPy increments a repeated index only once, which gives document frequencies.
                counts[label][hashes[start:end]] += 1
    ngrams = np.flatnonzero(counts[:, :-1].any(axis=0))
    yield pa.record_batch(
        {"gram": ngrams, "clean": counts[0, ngrams], "toxic": counts[1, ngrams]}
    )


def _select_toxic_ngrams(
    sample: DataFrame, num_toxic: int, num_clean: int
) -> DataFrame:
    """Select the n-grams associated with toxic documents, with their log-count ``ratio``.

    ``without_clean`` and ``without_toxic`` are leave-one-out ratios: each excludes one document with
    that label from the n-gram's count.
    """

    def log_count_ratio(held_out_toxic: int = 0, held_out_clean: int = 0) -> Column:
        toxic_freq = col("toxic") - held_out_toxic
        clean_freq = greatest(col("clean") - held_out_clean, lit(0))
        return log((toxic_freq + toxic_prior) / num_toxic) - log(
            (clean_freq + 1 - toxic_prior) / num_clean
        )

    counts = map_batches(sample, _count_ngrams, "gram long, clean int, toxic int")
    counts = counts.groupBy("gram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    toxic_prior = num_toxic / (num_toxic + num_clean)
    doc_freq = col("toxic") + col("clean")
    z_score = (col("toxic") - toxic_prior * doc_freq) / sqrt(
        toxic_prior * (1 - toxic_prior) * doc_freq
    )
    return counts.filter(
        (z_score >= _MIN_EVIDENCE) & (log_count_ratio() >= _MIN_RATIO)
    ).select(
        "gram",
        log_count_ratio().alias("ratio"),
        log_count_ratio(held_out_clean=1).alias("without_clean"),
        log_count_ratio(held_out_toxic=1).alias("without_toxic"),
    )


def _fit_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    num_features: int,
) -> tuple[np.ndarray, float]:
    """Jointly fit non-negative coefficients and a bias on a sparse matrix using the projected Newton method.

    Class weights are balanced. The L2 penalty spreads weight across overlapping n-grams.
    """
    sample_weights = np.where(labels == 1, (1 - labels.mean()) / labels.mean(), 1.0)
    # The last parameter is the bias, which is unregularised and unbounded.
    penalties = np.append(np.full(num_features, _L2_PENALTY), 0.0)
    lower_bounds = np.append(np.zeros(num_features), -np.inf)

    def matvec(parameters: np.ndarray) -> np.ndarray:
        return (
            np.bincount(rows, values * parameters[columns], len(labels))
            + parameters[-1]
        )

    def rmatvec(vector: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(columns, values * vector[rows], num_features), vector.sum()
        )

    def compute_loss(parameters: np.ndarray) -> float:
        log_loss = sample_weights * np.logaddexp(
            0, (1 - 2 * labels) * matvec(parameters)
        )
        return log_loss.sum() + (penalties * parameters**2).sum() / 2

    def compute_newton_step(parameters: np.ndarray) -> np.ndarray:
        probs = sigmoid(matvec(parameters))
        gradient = rmatvec(sample_weights * (probs - labels)) + penalties * parameters
        is_free = (parameters > lower_bounds) | (gradient < 0)
        curvature = sample_weights * probs * (1 - probs)
        return _solve_conjugate_gradient(
            lambda step: is_free
            * (rmatvec(curvature * matvec(step)) + penalties * step),
            -gradient * is_free,
        )

    parameters = np.zeros(num_features + 1)
    for _ in range(_STEPS):
        step, prev_loss = compute_newton_step(parameters), compute_loss(parameters)
        while (
            new_loss := compute_loss(
                candidate := np.maximum(parameters + step, lower_bounds)
            )
        ) > prev_loss:
            step /= 2
        parameters = candidate
        if prev_loss - new_loss <= _TOLERANCE * prev_loss:
            break
    return parameters[:-1], float(parameters[-1])


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve the positive definite system ``matvec(x) = rhs`` by conjugate gradients, to a 1% relative residual."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    error = initial_error = (rhs**2).sum()
    while error > initial_error / 100**2:
        product = matvec(direction)
        step_size = error / (direction * product).sum()
        solution = solution + step_size * direction
        residual = residual - step_size * product
        error, prev_error = (residual**2).sum(), error
        direction = residual + error / prev_error * direction
    return solution
