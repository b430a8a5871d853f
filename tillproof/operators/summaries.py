"""Helpers for data profiling: counts, percentages and summary statistics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tillproof.functions.numbers import rounded_percent
from tillproof.functions.text import ColumnOrName, as_column


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's name as a leading ``label_col`` column."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def combine_summaries(*summaries: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge summaries that each have one row, or one row per key. They are computed concurrently."""
    combined = union_all(summaries)
    return combined.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in combined.columns if name not in keys)
    )


def values_to_df(spark: SparkSession, values: Column, name: str) -> DataFrame:
    """Explode a literal array into rows, for results that must include values absent from the data."""
    return spark.range(1, numPartitions=1).select(explode(values).alias(name))


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.range(0).limit(0).drop("id").to(schema.toNullable())


def distinct_counts(rows: DataFrame, **columns: str) -> DataFrame:
    """Return one row with the exact count of distinct non-null values in each column.

    Compute these separately from other aggregates, whose buffers would otherwise be shuffled with
    every distinct value.
    """
    return rows.agg(
        *(count_distinct(column).alias(name) for name, column in columns.items())
    )


def key_totals(id_counts: DataFrame, rows: str, keys: str) -> DataFrame:
    """Aggregate a ``count`` per ``id`` into a row count (``rows``) and a distinct non-null key count (``keys``)."""
    return id_counts.agg(sum_or_zero("count").alias(rows), count("id").alias(keys))


def number_statistics(value: ColumnOrName, suffix: str) -> list[Column]:
    """Return the ``min_``, ``max_``, ``avg_`` and sample ``stddev_`` aggregates of a numeric column."""
    agg_funcs = {"min": F.min, "max": F.max, "avg": avg, "stddev": stddev_samp}
    return [
        agg_func(value).alias(f"{name}_{suffix}")
        for name, agg_func in agg_funcs.items()
    ]


def sum_or_zero(value: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum the values that match the condition, returning 0 if there are none."""
    value = as_column(value)
    return coalesce(
        F.sum(value if condition is None else when(condition, value)), lit(0)
    )


def row_count(rows: DataFrame) -> Column:
    """Return the row count as a scalar subquery. On Parquet, this reads no column data."""
    return rows.agg(count("*")).scalar()


def value_distribution(
    rows: DataFrame, value: ColumnOrName, count_col: str
) -> DataFrame:
    """Return each distinct value with its count and ``pct_of_total``.

    The total comes from a subquery because a window would move all distinct values into one task.
    """
    counts = rows.groupBy(value).agg(count("*").alias(count_col))
    return counts.withColumn(
        "pct_of_total", rounded_percent(count_col, row_count(rows))
    )


def unpivot_structs(
    rows: DataFrame,
    label_col: str,
    cases: Mapping[str, Mapping[str, Column]],
    *id_cols: str,
) -> DataFrame:
    """Unpivot to one row per input row and case, with the case's columns and its name in ``label_col``."""
    structs = [
        struct(
            lit(case).alias(label_col),
            *(column.alias(name) for name, column in columns.items()),
        )
        for case, columns in cases.items()
    ]
    return rows.select(*id_cols, inline(array(*structs)))
