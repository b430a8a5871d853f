"""Not-null and uniqueness tests for key columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, greatest, lit, xxhash64

from tillproof.operators.hashes import find_duplicate_hashes
from tillproof.operators.joins import has_small_files
from tillproof.operators.summaries import sum_or_zero

TESTS = ("not_null", "unique")


class KeyTestFailed(Exception):
    """Raised when a table that must have one row per key has null keys, duplicate keys or missing rows."""


def count_key_failures(
    df: DataFrame, *keys: str, expect_unique: bool = False
) -> DataFrame:
    """Return a single row with the total number of ``rows`` and the failure count of each test.

    ``not_null`` counts rows with a null in any key column; empty strings are not null. ``unique``
    counts the non-null keys that occur more than once.

    With ``expect_unique``, a job first checks large tables for duplicate key hashes. Distinct hashes
    prove that the keys are unique. If any hash is duplicated, this falls back to grouping by key.
    """
    if (
        expect_unique
        and not has_small_files(df)
        and not find_duplicate_hashes(df, xxhash64(*keys)).count()
    ):
        key_counts = df.select(*keys, lit(1).alias("_rows"))
    else:
        key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    has_null = greatest(lit(False), *(col(name).isNull() for name in keys))
    return key_counts.agg(
        sum_or_zero("_rows").alias("rows"),
        sum_or_zero("_rows", has_null).alias("not_null"),
        count_if(~has_null & (col("_rows") > 1)).alias("unique"),
    )


def require_primary_key(df: DataFrame, *keys: str) -> None:
    """Raise :class:`KeyTestFailed` unless the columns form a unique, non-null key."""
    failures = count_key_failures(df, *keys, expect_unique=True).first()
    if failures["not_null"] or failures["unique"]:
        raise KeyTestFailed(
            f"{keys}: {failures['not_null']} null rows, {failures['unique']} repeated keys"
        )
