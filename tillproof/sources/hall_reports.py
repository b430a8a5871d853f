"""Parse dining hall reports: a title on line 1, a CSV header on a later line, then plan and total lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    btrim,
    coalesce,
    col,
    exists,
    get,
    lit,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from tillproof.functions import csv_text
from tillproof.functions.text import is_filled, is_true, mentions_total
from tillproof.functions.times import file_day, spelled_out_day
from tillproof.operators.projection import evaluate_once
from tillproof.settings import FileFeed
from tillproof.sources.csv_files import with_csv_records


def with_report_records(
    files_df: DataFrame, feed: FileFeed, marks_as_null: bool = False
) -> DataFrame:
    """Add each report's ``header`` and numbered ``records``, which is empty if the plan ID column is missing."""
    parsed_df = with_csv_records(
        files_df, feed.columns, feed.header_line, marks_as_null
    )
    has_plan_id_column = array_contains("header", feed.columns["plan_id"])
    numbered_records = transform(
        "records", lambda record, index: record.withField("record_no", index + 1)
    )
    return parsed_df.withColumn(
        "records", F.filter(numbered_records, lambda _: has_plan_id_column)
    )


def is_plan_line(record: Column) -> Column:
    """Return whether a record has a plan ID and is not the report's total line."""
    return is_filled(trim(record.plan_id)) & ~mentions_total(record.plan_id)


def parse_with_title_date(files_df: DataFrame, feed: FileFeed) -> DataFrame:
    """Parse each report's plan lines into ``records``, using the title date with the file name as a fallback.

    ``status`` is 'loaded', 'name_dated', 'no_lines' or, if no date is found, 'skipped'.
    """
    title = btrim(
        regexp_replace(csv_text.get_line("content", 1), r"(?U)^\s+|\s+\z", ""), lit('"')
    )
    title_day = spelled_out_day(get(split(title, " - "), 1))
    reports_df = evaluate_once(with_report_records(files_df, feed), title_day=title_day)
    reports_df = evaluate_once(
        reports_df, day=coalesce("title_day", file_day("file_name"))
    )

    def is_valid_record(record: Column) -> Column:
        has_plan_id = record.plan_id.rlike(r"(?U)\S") & ~record.plan_id.contains(
            "Total"
        )
        return is_true(has_plan_id) & col("day").isNotNull()

    def with_report_date(record: Column) -> Column:
        return record.withField("report_date", col("day").cast("string"))

    reports_df = evaluate_once(
        reports_df,
        records=transform(F.filter("records", is_valid_record), with_report_date),
    )
    status = (
        when(col("day").isNull(), "skipped")
        .when(size("records") == 0, "no_lines")
        .when(col("title_day").isNull(), "name_dated")
        .otherwise("loaded")
    )
    return reports_df.withColumn("status", status).drop("header", "title_day", "day")


def parse_with_filename_date(files_df: DataFrame, feed: FileFeed) -> DataFrame:
    """Parse each report into ``records``, dropping total lines but keeping blank ones.

    A report with any value in its date column keeps that column as is. Otherwise the date is built
    from the last three underscore-separated parts of the file name, without validation.
    ``status`` is 'loaded' or 'no_lines'.
    """
    reports_df = with_report_records(files_df, feed, marks_as_null=True)
    reports_df = evaluate_once(
        reports_df,
        records=F.filter("records", lambda record: ~mentions_total(record.plan_id)),
    )
    stem = regexp_replace("file_name", r"(?<=.)\.[^.]+\z", "")
    has_report_dates = exists("records", lambda record: record.report_date.isNotNull())
    filename_date = when(
        ~has_report_dates, translate(substring_index(stem, "_", -3), "_", "-")
    )
    reports_df = evaluate_once(reports_df, name_date=filename_date)

    def with_report_date(record: Column) -> Column:
        return record.withField(
            "report_date", coalesce("name_date", record.report_date)
        )

    status = when(size("records") == 0, "no_lines").otherwise("loaded")
    return reports_df.withColumns(
        {"records": transform("records", with_report_date), "status": status}
    ).drop("header", "name_date")
