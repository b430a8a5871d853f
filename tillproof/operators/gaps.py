"""Gap detection for dates, timestamps and sequence numbers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    explode,
    floor,
    lag,
    lead,
    lit,
    sequence,
    shiftright,
    transform,
    unix_micros,
    when,
)

from tillproof.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    time_bucket_index,
)

_BLOCK_BITS = 18


def days_between(start: date, end: date) -> Column:
    """Return an array of all dates from ``start`` to ``end``, inclusive."""
    return transform(
        sequence(lit(0), lit((end - start).days)), lambda n: date_add(lit(start), n)
    )


def find_date_gaps(
    df: DataFrame, key: str, date_col: str, start: date, end: date
) -> DataFrame:
    """Find missing date ranges per key, from the key's first date in the range through ``end``.

    Returns the key, ``gap_start`` and ``gap_end``. Each window partition has at most one row per day.
    """
    key_dates = (
        df.filter(col(date_col).between(start, end)).select(key, date_col).distinct()
    )
    next_date = coalesce(
        lead(date_col).over(Window.partitionBy(key).orderBy(date_col)),
        lit(end + timedelta(days=1)),
    )
    gaps = key_dates.select(
        key,
        date_add(date_col, 1).alias("gap_start"),
        date_sub(next_date, 1).alias("gap_end"),
    )
    return gaps.filter(col("gap_start") <= col("gap_end"))


def find_sequence_gaps(df: DataFrame, key: str, seq_col: str) -> DataFrame:
    """Find missing ranges of sequence numbers between each key's minimum and maximum.

    Returns the key, ``gap_start`` and ``gap_end``. Gaps are detected within blocks of consecutive
    numbers and then between blocks, so no single task has to sort all of a key's numbers.
    """

    def compute_gaps(
        ranges: DataFrame, start_col: str, end_col: str, *partition_cols: str
    ) -> DataFrame:
        next_start = lead(start_col).over(
            Window.partitionBy(*partition_cols).orderBy(start_col)
        )
        return ranges.select(
            key,
            (col(end_col) + 1).alias("gap_start"),
            (next_start - 1).alias("gap_end"),
        )

    numbers = df.select(
        key, seq_col, shiftright(seq_col, _BLOCK_BITS).alias("block")
    ).distinct()
    blocks = numbers.groupBy(key, "block").agg(
        F.min(seq_col).alias("first"), F.max(seq_col).alias("last")
    )
    gaps = compute_gaps(numbers, seq_col, seq_col, key, "block").union(
        compute_gaps(blocks, "first", "last", key)
    )
    return gaps.filter(col("gap_start") <= col("gap_end"))


def find_inactivity_gaps(
    df: DataFrame, key: str, timestamp_col: str, hours: int
) -> DataFrame:
    """Find consecutive timestamps per key that are more than ``hours`` apart.

    Returns the key, ``last_before``, ``first_after`` and ``silent_hours``. Such a gap cannot fit inside
    a time bucket of that length, so only each bucket's first and last timestamps are shuffled.
    """
    buckets = df.groupBy(
        key, time_bucket_index(timestamp_col, hours * SECONDS_PER_HOUR).alias("period")
    ).agg(F.min(timestamp_col).alias("first_after"), F.max(timestamp_col).alias("last"))
    last_before = lag("last").over(Window.partitionBy(key).orderBy("period"))
    pairs = buckets.select(key, last_before.alias("last_before"), "first_after")
    gap_micros = unix_micros("first_after") - unix_micros("last_before")
    micros_per_hour = SECONDS_PER_HOUR * 10**6
    return pairs.filter(gap_micros > hours * micros_per_hour).withColumn(
        "silent_hours", gap_micros / micros_per_hour
    )


def with_seconds_since_previous(
    df: DataFrame, keys: Sequence[str], seconds_col: str, max_gap: int
) -> DataFrame:
    """Add ``seconds_since_previous``: the time since the key's previous row, or null if over ``max_gap``.

    Rows must be unique by ``keys`` and ``seconds_col``. They are sorted in daily buckets, with the end
    of each bucket replicated into the next, so window partitions stay bounded even for hot keys.
    """
    bucket_size = max(SECONDS_PER_DAY, max_gap)
    row_bucket = floor(col(seconds_col) / bucket_size)
    last_bucket = floor((col(seconds_col) + max_gap) / bucket_size)
    replicated = df.withColumn("_period", explode(sequence(row_bucket, last_bucket)))
    gap = col(seconds_col) - lag(seconds_col).over(
        Window.partitionBy(*keys, "_period").orderBy(seconds_col)
    )
    with_gaps = replicated.withColumn(
        "seconds_since_previous", when(gap <= max_gap, gap)
    )
    return with_gaps.filter(col("_period") == row_bucket).drop("_period")
