"""A generalised additive model with pairwise interactions, stored as lookup tables over binned features.

Cyclic gradient boosting fits a shallow tree to one feature at a time and scales it by the learning
rate, so each feature's trees sum to one table. The feature pairs that best explain the residuals get
two-dimensional tables in the same way. A score is the sum of one entry from each table.

The method is from Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise
Interactions" (2013).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tillproof.llm.classifiers import sigmoid

# Added to each leaf's Hessian sum, so that leaves with few rows can't take extreme values.
_L2_REGULARIZATION = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    bins: int = 128
    cycles: int = 60
    pair_bins: int = 16
    pairs: int = 8
    pair_cycles: int = 25
    rate: float = 0.1


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds with one axis per feature. ``edges`` holds the bin edges of each axis."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, values: np.ndarray) -> np.ndarray:
        bin_indices = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bin_indices, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: Sequence[Term]

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> AdditiveModel:
        """Fit the model to a feature matrix and 0/1 labels. Fall back to the smoothed prior if a class is missing."""
        num_positives = int(labels.sum())
        intercept = float(
            np.log((num_positives + 1) / (len(labels) - num_positives + 1))
        )
        if num_positives in (0, len(labels)):
            return cls(intercept, [])
        logits = np.full(len(labels), intercept)
        main_effects = _init_main_effects(values, config.bins)
        _boost(main_effects, values, labels, logits, config.cycles, config.rate)
        interactions = _select_interactions(values, labels, logits, config)
        _boost(interactions, values, labels, logits, config.pair_cycles, config.rate)
        return cls(intercept, [*main_effects, *interactions])

    def probabilities(self, values: np.ndarray) -> np.ndarray:
        logits = np.full(len(values), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(values))
        return sigmoid(logits)


def _init_main_effects(values: np.ndarray, num_bins: int) -> list[Term]:
    """Create a zero-initialised term per feature, with quantile bin edges midway between observed values."""
    terms = []
    for feature, column in enumerate(values.T):
        distinct = np.unique(column).astype(float)
        quantiles = np.quantile(
            column, np.arange(1, num_bins) / num_bins, method="lower"
        )
        last_in_bin = np.unique(np.searchsorted(distinct, quantiles))
        last_in_bin = last_in_bin[last_in_bin < len(distinct) - 1]
        edges = (distinct[last_in_bin] + distinct[last_in_bin + 1]) / 2
        terms.append(Term((feature,), (edges,), np.zeros(len(edges) + 1)))
    return terms


def _select_interactions(
    values: np.ndarray, labels: np.ndarray, logits: np.ndarray, config: BoostingConfig
) -> list[Term]:
    """Return zero-initialised terms for the feature pairs with the highest gain from one shallow tree."""
    binned_features = [
        (term, term.cells(values))
        for term in _init_main_effects(values, config.pair_bins)
    ]
    derivatives = _compute_derivatives(labels, logits)
    candidates = []
    for (first, first_bins), (second, second_bins) in combinations(binned_features, 2):
        shape = (len(first.table), len(second.table))
        histograms = _build_histograms(
            first_bins * shape[1] + second_bins, derivatives, shape
        )
        pair = Term(
            first.features + second.features,
            first.edges + second.edges,
            np.zeros(shape),
        )
        candidates.append(((histograms[0] * _fit_tree(histograms)).sum(), pair))
    return [
        pair
        for _, pair in sorted(candidates, key=lambda entry: -entry[0])[: config.pairs]
    ]


def _boost(
    terms: Sequence[Term],
    values: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    num_rounds: int,
    learning_rate: float,
) -> None:
    """Run cyclic boosting, updating the term tables and ``logits`` in place."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(num_rounds):
        for term, cells in zip(terms, cells_by_term):
            update = learning_rate * _fit_tree(
                _build_histograms(
                    cells, _compute_derivatives(labels, logits), term.table.shape
                )
            )
            term.table[...] += update
            logits += update.take(cells)


def _compute_derivatives(
    labels: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative gradient and the Hessian of each row's log loss."""
    probabilities = sigmoid(logits)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histograms(
    cells: np.ndarray, derivatives: Sequence[np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    return np.array(
        [
            np.bincount(cells, weights, np.prod(shape)).reshape(shape)
            for weights in derivatives
        ]
    )


def _fit_tree(histograms: np.ndarray) -> np.ndarray:
    """Fit a four-leaf tree to the stacked (negative gradient, Hessian) histograms and return its value per cell."""
    return (
        _fit_1d_tree(histograms, depth=2)
        if histograms.ndim == 2
        else _fit_2d_tree(histograms)
    )


def _fit_1d_tree(histograms: np.ndarray, depth: int) -> np.ndarray:
    if depth == 0 or histograms.shape[1] == 1:
        return _fit_leaf(histograms)
    left_sums = histograms.cumsum(axis=1)
    split_index = (
        int((_gain(left_sums) + _gain(left_sums[:, -1:] - left_sums))[:-1].argmax()) + 1
    )
    return np.concatenate(
        [
            _fit_1d_tree(child, depth - 1)
            for child in np.split(histograms, [split_index], axis=1)
        ]
    )


def _fit_2d_tree(histograms: np.ndarray) -> np.ndarray:
    """Fit one split per axis jointly, since neither split has any gain alone in a pure interaction."""
    top_left = histograms.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    gains = (
        _gain(top_left)
        + _gain(top - top_left)
        + _gain(left - top_left)
        + _gain(total - top - left + top_left)
    )
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    halves = np.split(histograms, [row + 1], axis=1)
    return np.block(
        [
            [_fit_leaf(quadrant) for quadrant in np.split(half, [column + 1], axis=2)]
            for half in halves
        ]
    )


def _fit_leaf(histograms: np.ndarray) -> np.ndarray:
    return np.full(
        histograms.shape[1:],
        histograms[0].sum() / (histograms[1].sum() + _L2_REGULARIZATION),
    )


def _gain(derivative_sums: np.ndarray) -> np.ndarray:
    return derivative_sums[0] ** 2 / (derivative_sums[1] + _L2_REGULARIZATION)
