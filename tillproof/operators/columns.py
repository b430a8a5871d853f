"""Column-level data profiling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    length,
    lit,
    struct,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, TimestampType

from tillproof.functions.numbers import (
    number,
    percent,
    rounded_percent,
    whole_number,
    strip_currency_formatting,
)
from tillproof.functions.text import (
    fingerprint,
    is_blank,
    is_filled,
    named,
    value_pattern,
)
from tillproof.functions.times import instant, mixed_format_day
from tillproof.operators.summaries import row_count, sum_or_zero, unpivot_structs

# 2^14 buckets give a standard error of 0.8% in at most 16 KB.
SKETCH_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate non-null values of any type, including empty strings, into a HyperLogLog sketch."""
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), SKETCH_BITS)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return each column's position, type, null, empty and exact distinct counts, and string lengths.

    All columns are profiled in a single scan. Long strings are fingerprinted before the shuffle.
    """
    fields = {field.name: field for field in rows.schema}
    unpivoted = unpivot_structs(
        rows,
        "column_name",
        {name: _value_and_length(field) for name, field in fields.items()},
    )
    value_counts = unpivoted.groupBy("column_name", "value", "length").count()
    column_metadata = unpivot_structs(
        rows.sparkSession.range(1, numPartitions=1),
        "column_name",
        {
            name: {
                "ordinal_position": lit(position),
                "data_type": lit(field.dataType.simpleString()),
            }
            for position, (name, field) in enumerate(fields.items(), start=1)
        },
    )
    total_rows = sum_or_zero("count")
    null_count = sum_or_zero("count", col("value").isNull())
    profile = value_counts.groupBy("column_name").agg(
        total_rows.alias("total_rows"),
        null_count.alias("null_count"),
        rounded_percent(null_count, total_rows).alias("pct_null"),
        sum_or_zero("count", col("length") == 0).alias("empty_count"),
        count("value").alias("distinct_count"),
        F.min("length").alias("min_length"),
        F.max("length").alias("max_length"),
    )
    count_cols = ["total_rows", "null_count", "empty_count", "distinct_count"]
    return column_metadata.join(profile, "column_name", "left").fillna(0, count_cols)


def estimate_cardinalities(rows: DataFrame) -> DataFrame:
    """Return each column's exact ``filled_count`` and its ``approx_distinct``. Only sketches are shuffled."""

    def estimate_cardinality(name: str) -> Column:
        value = named(name)
        distinct = least(hll_sketch_estimate(distinct_sketch(value)), count(value))
        return struct(
            lit(name).alias("column_name"),
            count(value).alias("filled_count"),
            distinct.alias("approx_distinct"),
        )

    return rows.agg(
        array(*map(estimate_cardinality, rows.columns)).alias("columns")
    ).select(inline("columns"))


def profile_shapes(
    rows: DataFrame, varied: Sequence[str], repetitive: Sequence[str]
) -> DataFrame:
    """Return the frequency of each value pattern per string column, with the minimum value as an example.

    Finding the minimum string requires a sort, so low-cardinality (``repetitive``) columns are
    pre-aggregated. For high-cardinality (``varied``) columns, such as IDs, that would only add a shuffle.
    """

    def unpivot_columns(columns: Sequence[str]) -> DataFrame:
        return rows.unpivot([], list(columns), "column_name", "value")

    value_counts = unpivot_columns(repetitive).groupBy("column_name", "value").count()
    values = unpivot_columns(varied).withColumn("count", lit(1)).union(value_counts)
    patterns = values.groupBy("column_name", value_pattern("value").alias("shape")).agg(
        F.sum("count").alias("row_count"), F.min("value").alias("example")
    )
    pct_of_rows = percent("row_count", row_count(rows)).alias("pct_of_rows")
    return patterns.select("column_name", "shape", "row_count", pct_of_rows, "example")


def blank_patterns(rows: DataFrame) -> DataFrame:
    """Return each observed combination of ``blank_columns`` with its row count and percentage."""

    def is_missing(field: StructField) -> Column:
        value = named(field.name)
        return (
            is_blank(value)
            if isinstance(field.dataType, StringType)
            else value.isNull()
        )

    missing_flags = [
        is_missing(field).alias(f"_{position}")
        for position, field in enumerate(rows.schema)
    ]
    missing_names = [
        when(col(f"_{position}"), name) for position, name in enumerate(rows.columns)
    ]
    return (
        rows.groupBy(*missing_flags)
        .count()
        .select(
            array_compact(array(*missing_names)).alias("blank_columns"),
            col("count").alias("row_count"),
            percent("count", row_count(rows)).alias("pct_of_rows"),
        )
    )


def infer_types(rows: DataFrame, min_fit_pct: float = 95) -> DataFrame:
    """Infer the narrowest type that parses at least ``min_fit_pct`` percent of each string column's values.

    Checks every non-blank value without sampling, and omits columns that have none. ``misfits``
    counts the values that would become null if the column were converted.
    """
    string_cols = {
        name: {"value": named(name)}
        for name, data_type in rows.dtypes
        if data_type == "string"
    }
    value_type = (
        when(~col("value").rlike("^[-+ $,.0-9]"), "string")
        .when(whole_number("value").isNotNull(), "bigint")
        .when(instant("value").isNotNull(), "timestamp")
        .when(mixed_format_day("value").isNotNull(), "date")
        .when(number(strip_currency_formatting("value")).isNotNull(), "decimal")
    )
    unpivoted = unpivot_structs(rows, "column_name", string_cols).filter(
        is_filled("value")
    )
    type_counts = unpivoted.groupBy("column_name", value_type.alias("type")).count()

    compatible_types = {
        "bigint": ["bigint"],
        "decimal": ["bigint", "decimal"],
        "date": ["date"],
        "timestamp": ["timestamp"],
    }
    filled_count = F.sum("count")

    def build_candidate(name: str, match_count: Column) -> Column:
        candidate = struct(
            lit(name).alias("inferred_type"),
            (filled_count - match_count).alias("misfits"),
        )
        return when(match_count * 100 >= filled_count * min_fit_pct, candidate)

    candidates = [
        build_candidate(name, sum_or_zero("count", col("type").isin(types)))
        for name, types in compatible_types.items()
    ]
    best_type = coalesce(*candidates, build_candidate("string", filled_count)).alias(
        "best"
    )
    inferred = type_counts.groupBy("column_name").agg(
        filled_count.alias("filled_count"), best_type
    )
    return inferred.select("column_name", "filled_count", "best.*")


def _value_and_length(field: StructField) -> dict[str, Column]:
    value = named(field.name)
    if isinstance(field.dataType, StringType):
        return {"value": fingerprint(value), "length": length(value)}
    exact_value = (
        unix_micros(value) if isinstance(field.dataType, TimestampType) else value
    )
    return {"value": exact_value.cast("string"), "length": lit(None).cast("int")}
