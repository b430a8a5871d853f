"""Skew-tolerant per-group aggregates and ranks.

A window partitioned by group would send all of a group's rows to one task. Instead, groups are reduced
with partial aggregation and joined back on a salted key, using as many salts as shuffle partitions.
Group keys must not be null. The input is read twice, so it should be materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

SALT_COLUMN = "slice"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    """Add a salt column by hashing ``salt_by``, which should vary within a group."""
    return df.withColumn(
        SALT_COLUMN,
        pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df.sparkSession))),
    )


def collect_salts() -> Column:
    """Collect each group's distinct salts, as required by :func:`join_summary`."""
    return collect_set(SALT_COLUMN).alias(SALT_COLUMN)


def join_summary(
    salted: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join salted rows to their group's summary row, replicating it for each salt the group uses."""
    return salted.join(
        summary.withColumn(SALT_COLUMN, explode(SALT_COLUMN)), [*keys, SALT_COLUMN]
    ).drop(SALT_COLUMN)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row using a salted join."""
    salted = with_salt(df, salt_by)
    summary = salted.groupBy(*keys).agg(
        collect_salts(), *(expr.alias(name) for name, expr in aggregates.items())
    )
    return join_summary(salted, summary, keys)


def random_sort_key(id_columns: Sequence[str], seed: int) -> Column:
    """Return a sort key that matches the ordering used by :func:`with_random_rank`."""
    return struct(_seeded_hash(id_columns, seed).alias("lot"), *id_columns)


def with_random_rank(
    df: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    seed: int,
    per_group: DataFrame | None = None,
) -> DataFrame:
    """Add a zero-based ``rank`` within each group, ordered by a seeded hash of ``id_columns``.

    Each salt bucket is a contiguous hash range, so the rank doesn't depend on the number of buckets.
    If ``per_group`` is given, it must have one row per group, and its columns are also added.
    """
    row_hash = _seeded_hash(id_columns, seed)
    salt_bits = get_shuffle_partitions(df.sparkSession).bit_length()
    salted = df.withColumn(SALT_COLUMN, shiftright(row_hash, 64 - salt_bits))
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy(SALT_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = salted.groupBy(*keys, SALT_COLUMN).count()
    offsets = counts.select(
        *keys,
        SALT_COLUMN,
        coalesce(F.sum("count").over(preceding_buckets), lit(0)).alias("rank"),
    )
    if per_group is not None:
        offsets = offsets.join(per_group, list(keys))
    local_rank = (
        row_number().over(
            Window.partitionBy(*keys, SALT_COLUMN).orderBy(row_hash, *id_columns)
        )
        - 1
    )
    return (
        salted.join(offsets, [*keys, SALT_COLUMN])
        .withColumn("rank", col("rank") + local_rank)
        .drop(SALT_COLUMN)
    )


def sample_by_hash(
    df: DataFrame, id_column: str, max_rows: int, estimated_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows by id hash from an input of roughly ``estimated_rows`` rows.

    Rows are pre-filtered map-side. Otherwise every task would send ``max_rows`` rows to a single task.
    """
    row_hash = xxhash64(lit("sample"), id_column)
    return (
        df.filter(pmod(row_hash, lit(max(estimated_rows // (2 * max_rows), 1))) == 0)
        .orderBy(row_hash)
        .limit(max_rows)
    )


def _seeded_hash(id_columns: Sequence[str], seed: int) -> Column:
    return xxhash64(lit(seed), *id_columns)
