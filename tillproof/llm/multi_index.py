"""Learned binary codes for vectors, and an index for exact Hamming radius search.

Each code is split into m substrings, each with its own hash table. If two codes differ in at most r bits,
some substring differs in at most r / m bits, so probing every table to that radius finds all matches.

The rotation is from Gong and Lazebnik, "Iterative Quantization" (2011), and the index from Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np

from tillproof.llm.batches import concatenate_ranges, lengths_to_offsets

SUBSTRINGS, SUBSTRING_BITS = 16, 12
CODE_BITS = SUBSTRINGS * SUBSTRING_BITS
_TABLE_SIZE = 2**SUBSTRING_BITS
_ROTATION_STEPS = 12


@dataclass(frozen=True)
class Quantiser:
    """Binary encoder for which a small Hamming distance to a query indicates a large inner product.

    Indexed vectors are centred, which shifts all of a query's inner products by a constant, then augmented
    with an extra dimension (zero for queries) to equalise their norms. Ranking by inner product then matches
    ranking by angle. The common norm is ``longest``, so a code doesn't depend on the rest of its batch.
    """

    centre: np.ndarray
    longest: float
    rotation: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        seed: int = 0,
        max_distance_fn: Callable[[np.ndarray], float] | None = None,
    ) -> Quantiser:
        """Fit from a random rotation, alternating between binarising the sample and updating the rotation.

        To encode vectors outside the sample, ``max_distance_fn`` must return the maximum distance from a point over the full dataset.
        """
        centre = (sample / max(len(sample), 1)).sum(axis=0)
        max_norm = (
            max_distance_fn(centre)
            if max_distance_fn
            else float(l2_norms(sample - centre).max(initial=0))
        )
        points = _project_to_unit_sphere(sample - centre, max_norm)
        rotation = _nearest_rotation(
            np.random.default_rng(seed).standard_normal((points.shape[1], CODE_BITS))
        )
        for _ in range(_ROTATION_STEPS):
            # Adding the previous rotation constrains the directions in which the sample has no variance.
            rotation = _nearest_rotation(
                points.T @ np.sign(points @ rotation) + rotation
            )
        return cls(centre, max_norm, rotation)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        return _pack_substrings(
            _project_to_unit_sphere(vectors - self.centre, self.longest) @ self.rotation
        )

    def query_codes(self, queries: np.ndarray) -> np.ndarray:
        return _pack_substrings(queries @ self.rotation[:-1])


class MultiIndex:
    """One hash table per substring, stored as row indices sorted by substring value plus bucket offsets."""

    def __init__(self, codes: np.ndarray) -> None:
        self.words = np.ascontiguousarray(codes.view(np.uint64).T)
        buckets = (
            codes + np.arange(SUBSTRINGS, dtype=np.uint16) * np.uint16(_TABLE_SIZE)
        ).ravel()
        self.rows = np.argsort(buckets, kind="stable") // SUBSTRINGS
        self.counts = np.bincount(buckets, minlength=SUBSTRINGS * _TABLE_SIZE)
        self.starts = lengths_to_offsets(self.counts)

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the indices of rows within Hamming distance ``radius`` of ``code``, in ascending order."""
        probes_per_table, masks = _build_probes(radius)
        buckets = np.repeat(code.astype(np.int64), probes_per_table) ^ masks
        is_candidate = np.zeros(self.words.shape[1], bool)
        is_candidate[
            self.rows.take(
                concatenate_ranges(self.starts.take(buckets), self.counts.take(buckets))
            )
        ] = True
        candidates = np.flatnonzero(is_candidate)
        return candidates[self.distances(code, candidates) <= radius]

    def distances(self, code: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return sum(
            np.bitwise_count(words.take(rows) ^ word)
            for words, word in zip(self.words, code.view(np.uint64))
        )


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0)


@cache
def _build_probes(radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe count per table and each probe's XOR mask, with the table index in the high bits.

    With ``radius = SUBSTRINGS * a + b``, the first ``b + 1`` tables are probed to radius ``a`` and the
    rest to ``a - 1``. Any code missed by every table differs in more than ``radius`` bits.
    """
    table_radius, remainder = divmod(radius, SUBSTRINGS)
    popcounts = np.bitwise_count(np.arange(_TABLE_SIZE)).astype(int)
    masks = [
        np.flatnonzero(popcounts <= table_radius - (table > remainder))
        + table * _TABLE_SIZE
        for table in range(SUBSTRINGS)
    ]
    return np.array([len(table_masks) for table_masks in masks]), np.concatenate(masks)


def _project_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / (max_norm or 1)
    squared_norms = np.einsum("ij,ij->i", scaled, scaled)
    # Rounding error can push the largest squared norm slightly above 1.
    return np.column_stack([scaled, np.sqrt(np.maximum(1 - squared_norms, 0))])


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    left, _, right = np.linalg.svd(matrix, full_matrices=False)
    return left @ right


def _pack_substrings(projections: np.ndarray) -> np.ndarray:
    signs = (projections > 0).reshape(-1, SUBSTRINGS, SUBSTRING_BITS)
    return (
        np.packbits(signs, axis=2, bitorder="little")
        .view("<u2")
        .reshape(-1, SUBSTRINGS)
    )
