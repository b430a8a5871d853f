"""Audits of landed files: missing deliveries, control totals and changes between snapshots."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_except,
    col,
    collect_set,
    explode,
    lag,
    lead,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from tillproof.functions import csv_text
from tillproof.functions.numbers import whole_number
from tillproof.functions.text import mentions_total
from tillproof.functions.times import file_day
from tillproof.operators.gaps import days_between
from tillproof.operators.joins import broadcast_if_small
from tillproof.operators.projection import evaluate_once, repartition_if_small
from tillproof.operators.summaries import union_with_label, unpivot_structs
from tillproof.settings import DEFAULTS, Settings
from tillproof.sources.csv_files import with_csv_records
from tillproof.sources.hall_reports import is_plan_line, with_report_records
from tillproof.sources.landing import read_for_parsing, read_landed_files
from tillproof.sources.tables import Data
from tillproof.storage.scratch import materialize


def missing_file_report(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each site's missing daily files in the load window. Only file names are read.

    A gap is an 'error' if the load needs that file: the last one of a required, cumulative feed.
    """
    files = {
        name: read_landed_files(spark, data, feed.files)
        for name, feed in settings.feeds.items()
    }
    return report_missing_files(files, settings)


def report_missing_files(
    files: Mapping[str, DataFrame], settings: Settings
) -> DataFrame:
    """Build the :func:`missing_file_report` for the given feeds' files and the sites that appear in them."""
    file_names = union_with_label(
        {feed: df.select("site_id", "file_name") for feed, df in files.items()}, "feed"
    )
    day = col("day")
    in_window = day.between(*settings.load_window)
    # The size of each collected set is bounded by the number of days in the load window.
    site_days = (
        file_names.withColumn("day", file_day("file_name"))
        .groupBy("site_id")
        .agg(
            *(
                collect_set(when(in_window & (col("feed") == feed), day)).alias(feed)
                for feed in files
            )
        )
    )
    expected_days = days_between(*settings.load_window)
    gaps = unpivot_structs(
        site_days,
        "feed",
        {feed: {"days": array_except(expected_days, feed)} for feed in files},
        "site_id",
    )
    required_feeds = [feed for feed in files if settings.feeds[feed].required]
    is_required = col("feed").isin(required_feeds) & (
        col("file_day") == settings.yesterday
    )
    return gaps.select("*", explode("days").alias("file_day")).select(
        "site_id",
        "feed",
        "file_day",
        when(is_required, "error").otherwise("warning").alias("severity"),
        size("days").alias("feed_days_missing"),
    )


def hall_report_total_check(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the sum of each dining hall report's plan lines against its total line."""
    feed = settings.feeds["swipes"]
    reports = with_report_records(read_for_parsing(spark, data, feed.files), feed)
    lines = F.filter(
        "records", lambda _: array_contains("header", feed.columns["swipes"])
    )

    def parse_swipes(line: Column) -> Column:
        return whole_number(line.swipes)

    total_lines = F.filter(lines, lambda line: mentions_total(line.plan_id))
    reports = evaluate_once(
        reports,
        counts=transform(F.filter(lines, is_plan_line), parse_swipes),
        stated_total=try_element_at(transform(total_lines, parse_swipes), lit(-1)),
    )
    valid_counts = array_compact("counts")
    totals = reports.select(
        "file_id",
        size("counts").alias("plan_lines"),
        aggregate(
            valid_counts, lit(0).cast("bigint"), lambda total, swipes: total + swipes
        ).alias("line_sum"),
        (size("counts") - size(valid_counts)).alias("unreadable_lines"),
        "stated_total",
    )
    stated_total = col("stated_total")
    line_sum = col("line_sum")
    return totals.withColumn(
        "status",
        when(stated_total.isNull(), "no_total")
        .when(stated_total == line_sum, "balanced")
        .otherwise("differs"),
    )


def order_snapshot_changes(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find orders that were added, restated or silently removed between a site's consecutive exports.

    Each record is emitted twice, as the new side for its own export and the old side for the next,
    so a single aggregation finds all changes.
    """
    feed = settings.feeds["orders"]
    columns = {name: feed.columns[name] for name in ("order_id", "total")}
    files = read_landed_files(spark, data, feed.files)
    header = csv_text.parse_header("content", feed.header_line)
    has_columns = size(array_except(lit(list(columns.values())), header)) == 0
    valid_files = files.withColumn("day", file_day("file_name")).filter(
        col("day").isNotNull() & has_columns
    )
    exports = valid_files.groupBy("site_id", "day").agg(
        F.max("file_id").alias("file_id")
    )
    site_window = Window.partitionBy("site_id").orderBy("day")
    adjacent_days = {
        "before": lag("day").over(site_window),
        "after": lead("day").over(site_window),
    }
    export_days = materialize(exports.withColumns(adjacent_days).drop("site_id"))

    export_files = repartition_if_small(files).join(
        broadcast_if_small(export_days), "file_id"
    )
    records = with_csv_records(export_files, columns, feed.header_line).select(
        "site_id",
        "before",
        "day",
        "after",
        posexplode("records").alias("position", "record"),
    )
    roles = {
        "new": {"previous_day": col("before"), "file_day": col("day")},
        "old": {"previous_day": col("day"), "file_day": col("after")},
    }
    unpivoted = unpivot_structs(
        records.select("*", "record.*"), "role", roles, "site_id", "position", *columns
    )

    def get_last_record(role: str) -> Column:
        return F.max(when(col("role") == role, struct("position", "total"))).alias(role)

    keys = ["site_id", "file_day", "order_id", "previous_day"]
    record_pairs = (
        unpivoted.dropna(subset=keys)
        .groupBy(*keys)
        .agg(get_last_record("old"), get_last_record("new"))
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~old.total.eqNullSafe(new.total), "restated")
    )
    return record_pairs.select(
        "site_id",
        "file_day",
        "order_id",
        change_type.alias("change_type"),
        "previous_day",
        old.total.alias("old_total"),
        new.total.alias("new_total"),
    ).dropna(subset="change_type")
