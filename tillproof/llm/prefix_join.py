"""A sort-merge range join of keys to all their prefixes, using only built-in Spark functions.

The keys that start with a prefix form an interval in byte order, and any two such intervals are
nested or disjoint. Keys and interval endpoints are sorted together and swept once: an interval is pushed
on a stack where it opens and popped where it closes, so the stack at a key holds exactly its prefixes.

The sweep is range-partitioned into roughly equal row counts. An interval is replicated to every range
it overlaps, and a hot key is spread over several ranges. Neither side is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    explode,
    get,
    inline,
    last,
    lit,
    lpad,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillproof.llm.groups import sample_by_hash, get_shuffle_partitions
from tillproof.storage.scratch import materialize

# Neither byte occurs in UTF-8, and both sort after any text.
_END_OF_KEY, _END_OF_INTERVAL = b"\xfe", b"\xff"
_SAMPLES_PER_RANGE = 32


def join_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``stack`` to each row: the ``value`` of every prefix of its ``key``, shortest first.

    ``df`` has a ``key`` and a unique ``row``; ``prefixes`` has distinct ``prefix`` strings and
    their ``value``. None of these may be null. Both inputs are read more than once.
    """
    start = col("prefix").cast("binary")
    end = concat(start, lit(_END_OF_INTERVAL))
    tie_break = unhex(lpad(F.hex(xxhash64("row")), 16, "0"))
    points = df.select(
        concat(col("key").cast("binary"), lit(_END_OF_KEY), tie_break).alias("at"),
        lit(0).alias("step"),
        struct("*").alias("point"),
    )
    bounds = _sample_range_bounds(points.select("at").union(prefixes.select(start)))

    overlapping_range = explode(
        sequence(_range_index(start, bounds), _range_index(end, bounds))
    ).alias("range")
    endpoints = array(
        *(
            struct(position.alias("at"), lit(step).alias("step"))
            for position, step in ((start, 1), (end, -1))
        )
    )
    sweep_window = (
        Window.partitionBy("range")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    stack_events = prefixes.select("*", overlapping_range).select(
        "range", "value", inline(endpoints)
    )
    stack_events = materialize(
        stack_events.withColumn("height", F.sum("step").over(sweep_window))
    )

    # Each stack level holds the value most recently pushed at that height.
    max_depth = stack_events.agg(F.max("height")).first()[0] or 1
    pushed_values = [
        when((col("step") == 1) & (col("height") == level + 1), col("value"))
        for level in range(max_depth)
    ]
    levels = array(
        *(last(value, ignorenulls=True).over(sweep_window) for value in pushed_values)
    )
    events = stack_events.unionByName(
        points.withColumn("range", _range_index(col("at"), bounds)),
        allowMissingColumns=True,
    )
    with_stack = events.withColumn(
        "stack", F.slice(levels, 1, F.sum("step").over(sweep_window).cast("int"))
    )
    return with_stack.filter(col("step") == 0).select("point.*", "stack")


def _sample_range_bounds(positions: DataFrame) -> list[bytes]:
    """Estimate range bounds from a bounded random sample. They affect only partitioning, never the result."""
    sample_size = _SAMPLES_PER_RANGE * get_shuffle_partitions(positions.sparkSession)
    sample = sorted(
        bytes(row.at)
        for row in sample_by_hash(
            positions, "at", sample_size, positions.count()
        ).collect()
    )
    return sample[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]


def _range_index(position: Column, bounds: list[bytes]) -> Column:
    """Count the bounds at or before ``position`` using binary search."""
    if not bounds:
        return lit(0)
    bounds_array = lit(bounds)
    strides = [2**bit for bit in reversed(range(len(bounds).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, index + stride - 1) <= position, index + stride
        ).otherwise(index)

    return aggregate(lit(strides), lit(0), advance)
