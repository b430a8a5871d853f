"""Sigma clipping per group: iteratively remove outliers far from the mean until convergence."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from fractions import Fraction
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tillproof.operators.joins import join_lookup
from tillproof.operators.summaries import union_all
from tillproof.storage.scratch import materialize

_STATE_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "total": pa.int64(),
        "rounds": pa.int32(),
        "low": pa.int64(),
        "high": pa.int64(),
        "settled": pa.bool_(),
        "kept": pa.int64(),
        "mean": pa.float64(),
        "stddev": pa.float64(),
    }
)


def sigma_clip(
    df: DataFrame,
    key_column: str,
    value_column: str,
    sigmas: int = 3,
    max_cells: int = 2**19,
) -> DataFrame:
    """Sigma-clip an integer column per string key, using exact arithmetic and no iteration limit.

    Returns the key, ``rounds`` (iterations that removed values), the ``kept`` and ``removed`` counts,
    and ``low``, ``high``, ``mean`` and sample ``stddev`` of the retained values.

    The input is scanned once and aggregated to counts per value. Each pass then aggregates a key's
    remaining range into at most ``max_cells`` bins and clips them in one task for as long as the
    thresholds fall between bins. A threshold inside a bin narrows the range for the next pass; most
    keys need only one pass.
    """
    values = df.select(
        col(key_column).alias("key"), col(value_column).alias("value")
    ).dropna()
    counts = materialize(values.groupBy("key", "value").count())
    unconverged = counts.groupBy("key").agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("count").alias("total"),
    )
    unconverged = unconverged.withColumn("rounds", lit(0))
    pass_results = []
    while not pass_results or not unconverged.isEmpty():
        bins = _aggregate_bins(counts, unconverged, max_cells)
        clipped = bins.groupBy("key").applyInArrow(
            _make_bin_clipper(sigmas), from_arrow_schema(_STATE_SCHEMA)
        )
        pass_results.append(materialize(clipped))
        unconverged = (
            pass_results[-1]
            .where(~col("settled"))
            .select("key", "low", "high", "total", "rounds")
        )
    return (
        union_all(pass_results)
        .where("settled")
        .select(
            col("key").alias(key_column),
            "rounds",
            "kept",
            (col("total") - col("kept")).alias("removed"),
            "low",
            "high",
            "mean",
            "stddev",
        )
    )


def _aggregate_bins(counts: DataFrame, bounds: DataFrame, max_cells: int) -> DataFrame:
    counts_with_bounds = join_lookup(counts, bounds, "key", how="inner")
    in_bounds = counts_with_bounds.where(col("value").between(col("low"), col("high")))
    bin_index = expr(f"(value - low) div ((high - low) div {max_cells} + 1)")
    value = col("value").cast("decimal(19,0)")
    return in_bounds.groupBy("key", "total", "rounds", bin_index.alias("cell")).agg(
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.sum("count").alias("size"),
        F.sum(value * col("count")).alias("sum"),
        F.sum(value * value * col("count")).alias("squares"),
    )


def _make_bin_clipper(sigmas: int) -> Callable[[pa.Table], pa.Table]:
    def clip_bins(group: pa.Table) -> pa.Table:
        bins = group.sort_by("cell")
        bin_mins = bins["least"].to_pylist()
        bin_maxes = bins["greatest"].to_pylist()
        prefix_sums = [
            [0, *accumulate(map(int, bins[name].to_pylist()))]
            for name in ("size", "sum", "squares")
        ]
        key, total, rounds = (
            bins[name][0].as_py() for name in ("key", "total", "rounds")
        )
        start, end = 0, group.num_rows
        while True:
            count, value_sum, sum_squares = (
                column[end] - column[start] for column in prefix_sums
            )
            variance_numerator = count * sum_squares - value_sum**2
            # A value x is retained if |count * x - value_sum| <= scaled_threshold.
            scaled_threshold = math.isqrt(
                sigmas**2 * count * variance_numerator // max(count - 1, 1)
            )
            low = max(bin_mins[start], -((scaled_threshold - value_sum) // count))
            high = min(bin_maxes[end - 1], (value_sum + scaled_threshold) // count)
            converged = (low, high) == (bin_mins[start], bin_maxes[end - 1])
            if not converged:
                rounds += 1
                start, end = bisect_left(bin_maxes, low), bisect_right(bin_mins, high)
            if converged or bin_mins[start] < low or bin_maxes[end - 1] > high:
                stddev = (
                    math.sqrt(Fraction(variance_numerator, count * (count - 1)))
                    if count > 1
                    else None
                )
                state = (
                    key,
                    total,
                    rounds,
                    low,
                    high,
                    converged,
                    count,
                    value_sum / count,
                    stddev,
                )
                return pa.table([[value] for value in state], schema=_STATE_SCHEMA)

    return clip_bins
