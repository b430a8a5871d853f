"""Pre-load validation of landed files. A malformed file fails its checks without failing the job.

Each file is validated in the task that scans it, so file contents and records are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    least,
    lit,
    map_from_arrays,
    size,
    sort_array,
    transform,
    when,
)

from tillproof.functions import csv_text, json_text
from tillproof.functions.numbers import percent
from tillproof.functions.text import is_true
from tillproof.functions.times import mixed_format_day
from tillproof.operators.projection import evaluate_once
from tillproof.operators.summaries import values_to_df, union_with_label, union_all
from tillproof.settings import DEFAULTS, FileFeed, Settings
from tillproof.sources.csv_files import with_csv_records
from tillproof.sources.json_files import with_json_elements
from tillproof.sources.landing import read_for_parsing
from tillproof.sources.tables import Data

# A file is valid if it passes every check for its feed.
CHECKS = {
    "orders": ("has_rows", "has_order_id", "ids_unique", "has_total"),
    "kiosk": (
        "is_list",
        "has_records",
        "first_has_id",
        "first_has_time",
        "first_is_utc",
    ),
    "payments": (
        "is_list",
        "has_records",
        "first_has_id",
        "first_has_type",
        "first_in_cents",
    ),
    "swipes": ("has_content", "title_ok", "header_ok", "has_data_rows"),
}

# Amounts at or below this threshold are more likely dollars than cents.
_MAX_DOLLARS = 100


def validate_order_files(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that each order export has rows, the id and total columns, and unique order ids."""
    return _inspect_files(spark, data, settings.feeds["orders"]).select(
        "file_id",
        "row_count",
        "column_count",
        "has_order_id",
        "has_total",
        "distinct_ids",
        "ids_unique",
        "unreadable_dates",
        "passed",
    )


def validate_kiosk_files(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each kiosk file's structure and first record, and count issues across all its records."""
    return _inspect_files(spark, data, settings.feeds["kiosk"]).select(
        "file_id",
        "is_list",
        "records",
        "first_has_id",
        "first_has_time",
        "first_is_utc",
        "passed",
        "no_id_records",
        "not_utc_records",
        "empty_venues",
        percent("empty_venues", "records").alias("empty_venue_pct"),
    )


def validate_payment_files(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate each payment file's structure and first event, and count its events by type."""
    files = _inspect_files(spark, data, settings.feeds["payments"])
    # Run-length encode the sorted types: each run ends where the next one starts.
    types = col("types")
    files = evaluate_once(files, types=sort_array(types))
    indices = transform(types, lambda _, index: index)
    files = evaluate_once(
        files,
        starts=F.filter(indices, lambda i: ~get(types, i - 1).eqNullSafe(types[i])),
    )

    def format_type_count(start: Column, run_index: Column) -> Column:
        end = coalesce(get("starts", run_index + 1), size(types))
        return concat(types[start], lit("="), end - start)

    return files.select(
        "file_id",
        "is_list",
        col("records").alias("events"),
        "first_has_id",
        "first_has_type",
        "first_in_cents",
        "passed",
        "not_in_cents",
        transform("starts", format_type_count).alias("type_counts"),
    )


def validate_hall_reports(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that each dining hall report has a title, a header on the expected line and data rows."""
    return _inspect_files(spark, data, settings.feeds["swipes"]).select(
        "file_id", "line_count", *CHECKS["swipes"], "passed"
    )


def validate_all_feeds(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count failed files per site and feed, and flag whether all of the site's files passed."""
    feed_summary = (
        file_verdicts(spark, data, settings)
        .groupBy("site_id", "feed")
        .agg(
            count("*").alias("files"),
            count_if(~col("passed")).alias("failed_files"),
            bool_and("passed").alias("passed"),
        )
    )
    return feed_summary.withColumn(
        "site_passed", bool_and("passed").over(Window.partitionBy("site_id"))
    )


def landed_file_checks(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per landed file and check, for diagnosing validation failures."""
    return explode_checks(file_verdicts(spark, data, settings))


def landed_feed_verdicts(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one validation result per feed that has files, plus an overall 'all' row."""
    return summarize_validation(file_verdicts(spark, data, settings))


def file_verdicts(spark: SparkSession, data: Data, settings: Settings) -> DataFrame:
    """Return one row per landed file across all feeds, with a ``checks`` map and a ``passed`` flag."""

    def validate_feed(feed: FileFeed) -> DataFrame:
        checks = map_from_arrays(
            lit(list(CHECKS[feed.name])), array(*CHECKS[feed.name])
        )
        files = _inspect_files(spark, data, feed, only_checks=True)
        return files.select(
            "site_id", "file_id", "file_name", checks.alias("checks"), "passed"
        )

    return union_with_label(
        {name: validate_feed(settings.feeds[name]) for name in CHECKS}, "feed"
    )


def explode_checks(results: DataFrame) -> DataFrame:
    """Explode the output of :func:`file_verdicts` into one row per file and check."""
    return results.select(
        "feed",
        "site_id",
        "file_id",
        "file_name",
        explode("checks").alias("check", "passed"),
    )


def summarize_validation(results: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`file_verdicts` per feed and overall."""
    feed_results = results.select(
        explode(array("feed", lit("all"))).alias("feed"), "passed"
    )
    overall_row = values_to_df(results.sparkSession, lit(["all"]), "feed")
    failed_count = count_if(~col("passed"))
    return (
        union_all([feed_results, overall_row])
        .groupBy("feed")
        .agg(
            count("passed").alias("files"),
            failed_count.alias("failed_files"),
            (failed_count == 0).alias("passed"),
        )
    )


def _inspect_files(
    spark: SparkSession, data: Data, feed: FileFeed, only_checks: bool = False
) -> DataFrame:
    """Return check results and counts per file. JSON checks read only the first record's keys."""
    check_fn = {
        "orders": _check_order_files,
        "kiosk": _check_kiosk_files,
        "payments": _check_payment_files,
        "swipes": _check_swipe_files,
    }[feed.name]
    landed = read_for_parsing(spark, data, feed.files)
    files = check_fn(
        (
            _parse_json_arrays(landed, only_checks)
            if check_fn in (_check_kiosk_files, _check_payment_files)
            else landed
        ),
        feed,
    )
    if only_checks:
        files = files.select("site_id", "file_id", "file_name", *CHECKS[feed.name])
    return files.withColumn("passed", least(*CHECKS[feed.name]))


def _check_order_files(files: DataFrame, feed: FileFeed) -> DataFrame:
    columns = {name: feed.columns[name] for name in ("order_id", "order_date")}
    invalid_date_records = F.filter(
        "records", lambda record: mixed_format_day(record.order_date).isNull()
    )
    file_metrics = with_csv_records(files, columns, feed.header_line).withColumns(
        {
            "row_count": size("records").cast("bigint"),
            "column_count": size("header"),
            "has_order_id": array_contains("header", feed.columns["order_id"]),
            "has_total": array_contains("header", feed.columns["total"]),
            "distinct_ids": size(
                array_distinct(array_compact("records.order_id"))
            ).cast("bigint"),
            "unreadable_dates": size(invalid_date_records).cast("bigint"),
        }
    )
    return file_metrics.withColumns(
        {
            "has_rows": col("row_count") > 0,
            "ids_unique": col("has_order_id")
            & (col("distinct_ids") == col("row_count")),
        }
    )


def _check_kiosk_files(files: DataFrame, feed: FileFeed) -> DataFrame:
    id_key, time_key, venue_key = (
        feed.columns[name] for name in ("transaction_id", "txn_time", "venue_name")
    )

    def is_utc(element: Column) -> Column:
        timestamp = json_text.get_field(element, time_key)
        return json_text.is_string(timestamp) & timestamp.endswith("Z")

    first_record = get("elements", 0)
    return files.withColumns(
        {
            "first_has_id": json_text.has_key(first_record, id_key),
            "first_has_time": json_text.has_key(first_record, time_key),
            "first_is_utc": is_utc(first_record),
            "no_id_records": _count_elements(
                lambda element: json_text.is_blank(json_text.get_field(element, id_key))
            ),
            "not_utc_records": _count_elements(lambda element: ~is_utc(element)),
            "empty_venues": _count_elements(
                lambda element: json_text.is_blank(
                    json_text.get_field(element, venue_key)
                )
            ),
        }
    )


def _check_payment_files(files: DataFrame, feed: FileFeed) -> DataFrame:
    id_key = feed.columns["event_id"]
    type_key = feed.columns["event_type"]

    def is_in_cents(element: Column) -> Column:
        amount = json_text.get_field(
            element, feed.columns["payload"], "object", "amount"
        )
        return is_true(json_text.as_number(amount) > _MAX_DOLLARS)

    def get_event_type(element: Column) -> Column:
        value = json_text.get_field(element, type_key)
        is_scalar = json_text.json_type(value).isin("string", "number", "boolean")
        return when(is_scalar, json_text.as_text(value)).otherwise("unknown")

    first_event = get("elements", 0)
    return files.withColumns(
        {
            "first_has_id": json_text.has_key(first_event, id_key),
            "first_has_type": json_text.has_key(first_event, type_key),
            "first_in_cents": is_in_cents(first_event),
            "not_in_cents": _count_elements(lambda element: ~is_in_cents(element)),
            "types": transform("elements", get_event_type),
        }
    )


def _check_swipe_files(files: DataFrame, feed: FileFeed) -> DataFrame:
    # A report with data has at least three lines after the header: a plan line, a spacer and a total line.
    return files.withColumn("line_count", csv_text.line_count("content")).withColumns(
        {
            "has_content": col("line_count") > 0,
            "title_ok": is_true(csv_text.get_line("content", 1).contains("Report")),
            "header_ok": is_true(
                csv_text.get_line("content", feed.header_line).contains(
                    feed.columns["plan_id"]
                )
            ),
            "has_data_rows": col("line_count") >= feed.header_line + 3,
        }
    )


def _parse_json_arrays(files: DataFrame, only_first: bool) -> DataFrame:
    """Parse each file's JSON array into ``elements``, which is empty if the file is not an array."""
    elements_or_empty = when(col("is_list"), col("elements")).otherwise(array())
    parsed = with_json_elements(files, only_first).withColumn(
        "elements", elements_or_empty
    )
    return parsed.withColumns(
        {
            "records": size("elements").cast("bigint"),
            "has_records": size("elements") > 0,
        }
    )


def _count_elements(predicate: Callable[[Column], Column]) -> Column:
    return size(F.filter("elements", predicate)).cast("bigint")
