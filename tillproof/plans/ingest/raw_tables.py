"""Write landed files to raw tables idempotently, so interruptions and reruns never lose or duplicate a file.

Each load commits its rows together with a ledger that records the status of each file. Append
loads skip files that are already in the ledger.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, when

from tillproof.functions.times import file_day
from tillproof.operators.joins import broadcast_if_small
from tillproof.operators.projection import repartition_if_small
from tillproof.operators.summaries import empty_df
from tillproof.plans.ingest.audits import report_missing_files
from tillproof.settings import FileFeed, Settings
from tillproof.sources.records import (
    explode_records,
    flatten_records,
    get_latest_files,
    with_arrival_pushdown,
    with_records,
)
from tillproof.sources.schemas import LANDED_FILES_SCHEMA, schema_with_lineage
from tillproof.sources.tables import (
    Data,
    MissingInput,
    has_table,
    parquet_path,
    read_table,
)
from tillproof.storage.scratch import materialized
from tillproof.storage.stored_table import StoredTable
from tillproof.storage.warehouse import QUARANTINE, RAW, Warehouse

log = logging.getLogger(__name__)

# Files with these statuses are unreadable and are quarantined with their content.
EXCLUDED_STATUSES = ("rejected", "skipped")

_LEDGER_SCHEMA = "file_id bigint, site_id bigint, file_name string, status string, rows_loaded bigint"


def raw_table(
    spark: SparkSession, data: Data, warehouse: Warehouse, name: str
) -> StoredTable:
    """Return a raw table from the warehouse, initializing it from ``data`` if it does not exist."""
    table = warehouse.table(RAW, name)
    schema = schema_with_lineage(name)
    if not table.exists():
        if path := parquet_path(spark, data, name):
            table.adopt(path, schema)
        else:
            df = (
                read_table(spark, data, name)
                if has_table(spark, data, name)
                else empty_df(spark, schema)
            )
            table.replace(df.to(schema))
    return table


def master_table(
    spark: SparkSession, data: Data, warehouse: Warehouse, name: str
) -> StoredTable:
    """Return a master table from the warehouse, copying it from ``data`` if it does not exist."""
    table = warehouse.table(RAW, name)
    if not table.exists():
        table.replace(read_table(spark, data, name))
    return table


def files_to_load(files: DataFrame, feed: FileFeed) -> DataFrame:
    """Return each site's latest file for a cumulative feed, or all files for any other feed.

    Raises ``MissingInput`` if a required feed has no file to load.
    """
    candidates = (
        files.filter(file_day("file_name").isNotNull()) if feed.cumulative else files
    )
    if feed.required and candidates.isEmpty():
        raise MissingInput(f"no file of the {feed.name} feed to load from {feed.files}")
    return get_latest_files(files) if feed.cumulative else files


def load_feed(warehouse: Warehouse, feed: FileFeed, files: DataFrame) -> DataFrame:
    """Overwrite the raw table if the feed is cumulative, otherwise append to it, and return the ledger."""
    if not feed.cumulative:
        files = find_unloaded_files(warehouse, feed, files)
    parsed_files = with_records(repartition_if_small(files), feed)
    return store_files(
        warehouse,
        feed,
        parsed_files.withColumn("status", load_status()),
        replace=feed.cumulative,
    )


def read_ledger(warehouse: Warehouse, feed: FileFeed) -> DataFrame | None:
    """Return the status and row count per file for the feed's raw table, or None before its first load."""
    return warehouse.table(RAW, feed.table).ledger(_LEDGER_SCHEMA)


def find_unloaded_files(
    warehouse: Warehouse, feed: FileFeed, files: DataFrame
) -> DataFrame:
    """Return the files that are not yet in the raw table's ledger."""
    ledger = read_ledger(warehouse, feed)
    if ledger is None:
        return files
    return with_arrival_pushdown(
        files.join(broadcast_if_small(ledger.select("file_id")), "file_id", "left_anti")
    )


def store_files(
    warehouse: Warehouse, feed: FileFeed, parsed_files: DataFrame, replace: bool
) -> DataFrame:
    """Write parsed files, which have ``records`` and ``status`` columns, and return the table's ledger.

    The files are parsed once and materialized to shared scratch storage, so rows, ledger and quarantine
    stay consistent if an executor is lost or more files land mid-load. An empty batch overwrites nothing.
    """
    warehouse.create_datasets(RAW)
    table = warehouse.table(RAW, feed.table)
    is_quarantined = col("status").isin(*EXCLUDED_STATUSES)
    rows_loaded = when(is_quarantined, 0).otherwise(size("records")).cast("bigint")
    files = parsed_files.withColumns(
        {"content": when(is_quarantined, col("content")), "rows_loaded": rows_loaded}
    )
    with materialized(warehouse.spark, explode_records(files)) as records:
        batch_files = records.filter(col("position").isNull() | (col("position") == 0))
        ledger = batch_files.select(
            "file_id", "site_id", "file_name", "status", "rows_loaded"
        )
        status_counts = (
            ledger.groupBy("status").agg(count("*"), F.sum("rows_loaded")).collect()
        )
        for status, file_count, row_count in sorted(status_counts):
            level = logging.WARNING if status in EXCLUDED_STATUSES else logging.INFO
            log.log(
                level,
                "%s: %d files %s, %d rows",
                feed.table,
                file_count,
                status,
                row_count,
            )
        if any(status in EXCLUDED_STATUSES for status, _, _ in status_counts):
            quarantined_files = batch_files.filter(is_quarantined).select(
                *LANDED_FILES_SCHEMA.names, "status"
            )
            append_new_rows(
                warehouse.table(QUARANTINE, feed.files), quarantined_files, "file_id"
            )
        if status_counts or read_ledger(warehouse, feed) is None:
            write = table.replace if replace and status_counts else table.append
            write(flatten_records(records).to(schema_with_lineage(feed.table)), ledger)
    return read_ledger(warehouse, feed)


def append_new_rows(table: StoredTable, df: DataFrame, *keys: str) -> None:
    """Append only the rows whose keys are not already in the table, so reruns are idempotent."""
    if table.exists():
        df = df.join(
            broadcast_if_small(table.read().select(*keys)), list(keys), "left_anti"
        )
    table.append(df)


def build_ledger(files: DataFrame, loaded_rows: DataFrame, status: Column) -> DataFrame:
    """Build the ledger entries for a write, with each file's status and loaded row count."""
    row_counts = loaded_rows.groupBy("file_id").agg(count("*").alias("rows_loaded"))
    file_statuses = files.select(
        "file_id", "site_id", "file_name", status.alias("status")
    )
    return file_statuses.join(row_counts, "file_id", "left").fillna(0, "rows_loaded")


def load_status() -> Column:
    """Return a parsed file's status: 'rejected' if ``records`` is null, otherwise 'loaded'."""
    return when(col("records").isNull(), "rejected").otherwise("loaded")


def warn_of_missing_days(files: Mapping[str, DataFrame], settings: Settings) -> None:
    """Log the number of sites missing a file for each feed and day in the load window.

    Cumulative feeds are only checked for the last day.
    """
    daily_feeds = [name for name in files if not settings.feeds[name].cumulative]
    is_expected = col("feed").isin(daily_feeds) | (
        col("file_day") == settings.yesterday
    )
    gaps = (
        report_missing_files(files, settings)
        .filter(is_expected)
        .groupBy("feed", "file_day")
        .count()
    )
    for feed, day, site_count in sorted(gaps.collect()):
        log.warning("%s: no file for %s from %d sites", feed, day, site_count)
