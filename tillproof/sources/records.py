"""Parse landed files into rows for any feed format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    posexplode_outer,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tillproof.functions import csv_text
from tillproof.functions.text import is_filled
from tillproof.functions.times import file_day
from tillproof.operators.joins import broadcast_if_small, has_small_files
from tillproof.operators.projection import evaluate_once
from tillproof.settings import FileFeed
from tillproof.sources.csv_files import with_csv_records
from tillproof.sources.json_files import with_json_keys, with_json_records


def with_records(files_df: DataFrame, feed: FileFeed) -> DataFrame:
    """Add each file's ``records``, parsed using the feed's settings, or null for a malformed file."""
    if feed.format == "json":
        return with_json_records(files_df, feed)
    parsed_df = with_csv_records(files_df, feed.columns, feed.header_line).drop(
        "header"
    )
    return parsed_df.withColumn("records", when(is_filled("content"), col("records")))


def with_field_names(files_df: DataFrame, feed: FileFeed) -> DataFrame:
    """Add ``field_names`` from each file's CSV header or JSON keys, including undeclared fields."""
    if feed.format == "json":
        return with_json_keys(files_df)
    return evaluate_once(
        files_df, field_names=csv_text.parse_header("content", feed.header_line)
    )


def record_rows(files_df: DataFrame) -> DataFrame:
    """Return one row per record, with lineage columns.

    ``record_no`` is the 1-based position within the file. Records that were numbered before
    filtering keep their existing numbers.
    """
    return flatten_records(explode_records(files_df))


def explode_records(files_df: DataFrame) -> DataFrame:
    """Explode ``records`` into ``position`` and ``record`` (null if there are none), keeping the file columns."""
    return files_df.select(
        "*", posexplode_outer("records").alias("position", "record")
    ).drop("records")


def flatten_records(exploded_df: DataFrame) -> DataFrame:
    """Flatten the output of :func:`explode_records` into the rows described in :func:`record_rows`."""
    lineage_cols = ["site_id", col("arrived_at").alias("loaded_at"), "file_id"]
    records_df = exploded_df.dropna(subset="position").select(
        "record.*", *lineage_cols, "position"
    )
    if "record_no" not in records_df.columns:
        records_df = records_df.withColumn("record_no", col("position") + 1)
    return records_df.drop("position")


def get_latest_files(files_df: DataFrame) -> DataFrame:
    """Return the latest dated file for each site, breaking ties by highest file ID.

    Dates come from the file names, so ranking the files does not shuffle their content.
    """
    dated_df = files_df.select(
        "site_id", "file_id", file_day("file_name").alias("day")
    ).dropna(subset="day")
    latest_df = (
        dated_df.groupBy("site_id")
        .agg(F.max(struct("day", "file_id")).alias("newest"))
        .select("newest.file_id")
    )
    return with_arrival_pushdown(
        files_df.join(broadcast_if_small(latest_df), "file_id", "left_semi")
    )


def with_arrival_pushdown(files_df: DataFrame) -> DataFrame:
    """Return the same files with a lower bound on ``arrived_at`` that can be pushed down to the scan.

    A join filters files only after their content has been read. Predicate pushdown lets a load
    read only recent files, even if the landing area retains its full history.
    """
    if has_small_files(files_df):
        return files_df
    (min_arrival_micros,) = files_df.agg(F.min(unix_micros("arrived_at"))).first()
    return files_df.filter(
        col("arrived_at") >= timestamp_micros(lit(min_arrival_micros).cast("bigint"))
    )
