"""Table-level and column-level data profiles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillproof.feeds import KIOSK, ORDERS, SWIPES, payment_amount_cents, read_payments
from tillproof.functions.numbers import percent
from tillproof.functions.text import is_filled
from tillproof.functions.times import instant
from tillproof.operators.columns import (
    blank_patterns,
    estimate_cardinalities,
    infer_types,
    profile_columns,
    profile_shapes,
)
from tillproof.operators.joins import join_lookup
from tillproof.operators.summaries import union_with_label, union_all, unpivot_structs
from tillproof.sources.schemas import RAW_TABLES, TABLES
from tillproof.sources.tables import (
    Data,
    MissingInput,
    has_table,
    read_as_stored,
    read_table,
)
from tillproof.storage.scratch import materialize

FORMATTED_COLUMNS = {
    "order_rows": {"varied": ["order_id"], "repetitive": ["order_date", "total"]},
    "kiosk_txns": {"varied": ["txn_time"], "repetitive": ["kiosk_id", "total"]},
}


def table_row_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count rows and columns in every raw and master table. Raises ``MissingInput`` listing any missing tables."""
    if missing := [name for name in TABLES if not has_table(spark, data, name)]:
        raise MissingInput(f"missing tables: {', '.join(missing)}")

    def count_rows_and_columns(df: DataFrame) -> DataFrame:
        return df.agg(
            count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
        )

    return union_with_label(
        {
            name: count_rows_and_columns(read_as_stored(spark, data, name))
            for name in TABLES
        },
        "table_name",
    )


def column_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Profile every raw column: type, null and empty counts, exact distinct count and value lengths."""
    return _profile_raw_tables(spark, data, profile_columns)


def approx_column_cardinality(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the cardinality of every raw column and flag nearly unique columns as candidate keys."""
    non_blank_count = col("filled_count")
    distinct_count = col("approx_distinct")
    estimates = _profile_raw_tables(spark, data, estimate_cardinalities)
    return estimates.withColumn(
        "is_candidate_key",
        (non_blank_count > 0) & (distinct_count * 10 >= non_blank_count * 9),
    )


def missing_value_patterns(spark: SparkSession, data: Data) -> DataFrame:
    """Report which raw columns are blank together, to distinguish optional fields from mostly empty records."""
    return _profile_raw_tables(spark, data, blank_patterns)


def inferred_column_types(spark: SparkSession, data: Data) -> DataFrame:
    """Infer a type for each raw string column and count the values that would fail the cast."""
    return _profile_raw_tables(spark, data, infer_types)


def value_format_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Report the frequency of each value format in the id, date and money columns."""
    format_profiles = {
        table: profile_shapes(read_table(spark, data, table), **columns)
        for table, columns in FORMATTED_COLUMNS.items()
    }
    return union_with_label(format_profiles, "table_name")


def unreadable_value_audit(spark: SparkSession, data: Data) -> DataFrame:
    """Report non-blank values that fail to parse and would otherwise silently become null."""
    parse_results = union_all(
        [
            _parse_failures(
                ORDERS.read(spark, data),
                {
                    "orders.total": ("total", ORDERS.value()),
                    "orders.order_date": ("order_date", ORDERS.day()),
                },
            ),
            _parse_failures(
                KIOSK.read(spark, data),
                {
                    "kiosk.total": ("total", KIOSK.value()),
                    "kiosk.txn_time": ("txn_time", instant("txn_time")),
                },
            ),
            _parse_failures(
                read_payments(spark, data, "amount_text"),
                {"payments.amount": ("amount_text", payment_amount_cents())},
            ),
            _parse_failures(
                SWIPES.read(spark, data),
                {
                    "swipes.swipes": ("swipes", SWIPES.value()),
                    "swipes.report_date": ("report_date", SWIPES.day()),
                },
            ),
        ]
    )
    value_counts = materialize(
        parse_results.groupBy("field", "raw_value").agg(count("*").alias("occurrences"))
    )
    non_blank_counts = value_counts.groupBy("field").agg(
        F.sum("occurrences").alias("filled")
    )
    failures = join_lookup(
        value_counts.dropna(subset="raw_value"), non_blank_counts, "field"
    )
    return failures.withColumn("pct_of_filled", percent("occurrences", "filled")).drop(
        "filled"
    )


def _profile_raw_tables(
    spark: SparkSession, data: Data, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_with_label(
        {name: profile_fn(read_table(spark, data, name)) for name in RAW_TABLES},
        "table_name",
    )


def _parse_failures(df: DataFrame, fields: dict[str, tuple[str, Column]]) -> DataFrame:
    """Return one row per non-blank value. Values that parse get a null ``raw_value``, so they group together."""
    field_structs = {
        field: {
            "is_filled": is_filled(column),
            "raw_value": when(parsed_value.isNull(), col(column)),
        }
        for field, (column, parsed_value) in fields.items()
    }
    return (
        unpivot_structs(df, "field", field_structs)
        .filter("is_filled")
        .drop("is_filled")
    )
