"""Locate and read input tables by name."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillproof.sources import schemas
from tillproof.storage.filesystem import Location
from tillproof.storage.stored_table import StoredTable

# Either a directory of tables (``<name>.parquet`` or a stored table ``<name>``) or a mapping of names to DataFrames.
Data = str | Mapping[str, DataFrame]


class MissingInput(FileNotFoundError):
    """Raised when a required input table or file does not exist."""


def parquet_path(spark: SparkSession, data: Data, name: str) -> str | None:
    """Return the table's path if it is a plain Parquet file or directory, otherwise None."""
    if isinstance(data, Mapping):
        return None
    location = Location(spark, f"{data}/{name}.parquet")
    return location.path if location.exists() else None


def has_table(spark: SparkSession, data: Data, name: str) -> bool:
    if isinstance(data, Mapping):
        return name in data
    return (
        parquet_path(spark, data, name) is not None
        or StoredTable(spark, f"{data}/{name}").exists()
    )


def read_table(spark: SparkSession, data: Data, name: str) -> DataFrame:
    """Read a raw or master table. Plain Parquet uses the declared schema to avoid a schema inference job."""
    if path := parquet_path(spark, data, name):
        return spark.read.schema(schemas.TABLES[name]).parquet(path)
    return read_as_stored(spark, data, name)


def read_as_stored(spark: SparkSession, data: Data, name: str) -> DataFrame:
    """Read a table with its actual schema rather than the declared one."""
    if not has_table(spark, data, name):
        raise MissingInput(f"table {name} is missing")
    if isinstance(data, Mapping):
        return data[name]
    path = parquet_path(spark, data, name)
    return (
        spark.read.parquet(path)
        if path
        else StoredTable(spark, f"{data}/{name}").read()
    )


def file_scans(spark: SparkSession, data: Data, name: str) -> list[DataFrame] | None:
    """Return direct file scans of a raw table, or None if it was supplied as a DataFrame."""
    if not has_table(spark, data, name):
        raise MissingInput(f"table {name} is missing")
    if isinstance(data, Mapping):
        return None
    is_plain_parquet = parquet_path(spark, data, name) is not None
    return (
        [read_table(spark, data, name)]
        if is_plain_parquet
        else StoredTable(spark, f"{data}/{name}").scans()
    )
