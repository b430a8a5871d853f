"""Check whether a key has an arrival within a time window, without a range join.

Time is bucketed into periods of the window's length, so a window starts in one period and ends in the
next. It contains an arrival if and only if it contains the first period's last arrival or the second
period's first arrival. Two timestamps per key and period therefore summarize any number of arrivals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from tillproof.functions.text import is_true
from tillproof.functions.times import time_bucket_index
from tillproof.operators.joins import join_lookup

_MICROS_PER_SECOND = 10**6


def summarize_arrivals(
    arrivals: DataFrame, key: str, timestamp_col: str, window_seconds: int
) -> DataFrame:
    """Return the ``first`` and ``last`` arrival per key and ``period``. Batch summaries can be unioned."""
    micros = unix_micros(timestamp_col)
    return arrivals.groupBy(
        key, _period_from_micros(micros, window_seconds).alias("period")
    ).agg(F.min(micros).alias("first"), F.max(micros).alias("last"))


def window_start_period(
    timestamp_col: str, seconds_before: int, seconds_after: int
) -> Column:
    """Return the period in which a timestamp's window starts. The window spans only this period and the next."""
    return _period_from_micros(
        unix_micros(timestamp_col) - seconds_before * _MICROS_PER_SECOND,
        seconds_before + seconds_after,
    )


def anti_join_arrivals(
    df: DataFrame,
    summary: DataFrame,
    key: str,
    timestamp_col: str,
    seconds_before: int,
    seconds_after: int,
) -> DataFrame:
    """Return the rows whose key has no arrival in the window around ``timestamp_col``, bounds inclusive."""
    window_start = unix_micros(timestamp_col) - seconds_before * _MICROS_PER_SECOND
    window_end = unix_micros(timestamp_col) + seconds_after * _MICROS_PER_SECOND
    with_period = df.withColumn(
        "period", window_start_period(timestamp_col, seconds_before, seconds_after)
    )

    null_micros = lit(None).cast("bigint")
    as_first_period = struct("period", "last", null_micros.alias("next_first"))
    as_second_period = struct(
        (col("period") - 1).alias("period"),
        null_micros.alias("last"),
        col("first").alias("next_first"),
    )
    bounds = summary.select(key, inline(array(as_first_period, as_second_period)))
    bounds = bounds.groupBy(key, "period").agg(
        F.max("last").alias("last"), F.min("next_first").alias("next_first")
    )

    has_arrival = is_true(
        (col("last") >= window_start) | (col("next_first") <= window_end)
    )
    return (
        join_lookup(with_period, bounds, key, "period")
        .filter(~has_arrival)
        .select(*df.columns)
    )


def _period_from_micros(micros: Column, window_seconds: int) -> Column:
    if window_seconds <= 0:
        raise ValueError("the window must be longer than 0 seconds")
    return time_bucket_index(timestamp_micros(micros), window_seconds)
