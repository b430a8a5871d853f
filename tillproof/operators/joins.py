"""Joins that broadcast a side only after checking its size, and otherwise salt hot keys."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from tillproof.functions.text import named
from tillproof.storage.filesystem import get_input_size_bytes

MAX_BROADCAST_FILE_BYTES = 8 * 2**20
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 32 * 2**20
_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)

# Keys with more rows than this are split across multiple salt buckets.
ROWS_PER_SLICE = 100_000
# Only the N largest keys are salted, so any other key has less than 1/N of the rows.
_MAX_SALTED_KEYS = 10_000
# A stream's hot keys aren't known in advance, so all its keys are salted.
_STREAM_SALT_BUCKETS = 16


def has_small_files(rows: DataFrame) -> bool:
    """Return True if the input comes from a few small files and is therefore cheap to rescan."""
    size_bytes = get_input_size_bytes(rows, max_files=64)
    return size_bytes is not None and size_bytes <= MAX_BROADCAST_FILE_BYTES


def fits_broadcast(rows: DataFrame) -> bool:
    """Check the broadcast row and byte limits. Runs a job, since compressed file sizes are unreliable."""
    variable_width_cols = (
        named(field.name)
        for field in rows.schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    )
    contents = concat_ws("", *(column.cast("string") for column in variable_width_cols))
    row_count, content_bytes = rows.agg(
        count("*"), F.sum(octet_length(contents))
    ).first()
    fixed_bytes = 8 * (len(rows.columns) + 1) * row_count
    return (
        row_count <= MAX_BROADCAST_ROWS
        and fixed_bytes + (content_bytes or 0) <= MAX_BROADCAST_BYTES
    )


def join_lookup(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table with one row per key.

    The lookup is broadcast if both its files and its decoded rows are small. Otherwise, a job detects
    hot keys and the join is salted: adaptive query execution can't split a hot key when the other side
    is an aggregate on the same key.
    """
    if has_small_files(lookup) and fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    if rows.isStreaming:
        salted_rows = rows.withColumn(
            "_slice", pmod(F.hash("*"), lit(_STREAM_SALT_BUCKETS))
        )
        salted_lookup = lookup.withColumn(
            "_slice", explode(sequence(lit(0), lit(_STREAM_SALT_BUCKETS - 1)))
        )
        return salted_rows.join(
            _with_shuffle_hint(salted_lookup), [*keys, "_slice"], how
        ).drop("_slice")
    return _salted_join(rows, lookup, keys, how)


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Broadcast a narrow DataFrame if it fits, regardless of source file size. Runs a job to check."""
    return broadcast(ids) if fits_broadcast(ids) else ids


def null_safe_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> Column:
    """Build a null-safe equality condition on all join keys."""
    conditions = (
        col(f"{left_alias}.{key}").eqNullSafe(col(f"{right_alias}.{key}"))
        for key in keys
    )
    return reduce(operator.and_, conditions)


def flag_matches(
    rows: DataFrame,
    column: str,
    master: DataFrame,
    master_col: str,
    flag_col: str,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``flag_col``, indicating whether ``column`` has an exact match in ``master``. Nulls never match.

    Duplicate master values don't cause join fan-out. Both sides must also match on ``extra_keys``.
    """
    lookup = (
        master.select(col(master_col).alias(column), *extra_keys)
        .distinct()
        .withColumn(flag_col, lit(True))
    )
    return join_lookup(rows, lookup, column, *extra_keys).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def check_against_master(
    rows: DataFrame, column: str, master: DataFrame, master_col: str
) -> DataFrame:
    """Return each distinct value of ``column`` with its count (``rows``) and a ``matched`` flag.

    Aggregating before the join reduces each hot key to one row, which avoids skew.
    """
    value_counts = rows.groupBy(column).agg(count("*").alias("rows"))
    return flag_matches(value_counts, column, master, master_col, "matched")


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join with hot keys salted by partition ID and their lookup rows replicated to each salt bucket."""
    key_hash = xxhash64(*(col(key).cast("string") for key in keys))
    bucket_counts = rows.groupBy(key_hash.alias("_digest")).agg(
        ceil(count("*") / ROWS_PER_SLICE).alias("_slices")
    )
    top_keys = (
        bucket_counts.filter(col("_slices") > 1)
        .orderBy(desc("_slices"))
        .limit(_MAX_SALTED_KEYS)
        .toArrow()
    )
    if not len(top_keys):
        return rows.join(_with_shuffle_hint(lookup), list(keys), how)
    hot_keys = rows.sparkSession.createDataFrame(top_keys)
    num_buckets = coalesce("_slices", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(broadcast(hot_keys), key_hash == col("_digest"), "left")
        return joined.withColumn("_slice", salt).drop("_digest", "_slices")

    salted_rows = add_salt(rows, spark_partition_id() % num_buckets)
    salted_lookup = add_salt(lookup, explode(sequence(lit(0), num_buckets - 1)))
    return salted_rows.join(
        _with_shuffle_hint(salted_lookup), [*keys, "_slice"], how
    ).drop("_slice")


def _with_shuffle_hint(lookup: DataFrame) -> DataFrame:
    """Hint a sort-merge join so the planner doesn't broadcast an oversized lookup based on its file size."""
    return lookup.hint("merge") if has_small_files(lookup) else lookup
