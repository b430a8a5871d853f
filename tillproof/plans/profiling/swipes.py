"""Profiling of raw dining hall swipes. Duplicates and embedded total rows are not filtered out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    lit,
    when,
)

from tillproof.feeds import SWIPES
from tillproof.functions.numbers import percent, ratio
from tillproof.functions.text import is_blank
from tillproof.operators.gaps import days_between, find_date_gaps
from tillproof.operators.joins import check_against_master
from tillproof.operators.summaries import (
    distinct_counts,
    values_to_df,
    combine_summaries,
)
from tillproof.settings import DEFAULTS, Settings
from tillproof.sources.tables import Data, read_table


def profile_swipes(spark: SparkSession, data: Data) -> DataFrame:
    """Return a one-row swipe feed profile: row and plan counts, date range, total swipes and blank counts."""
    swipes = SWIPES.read(spark, data)
    statistics = swipes.withColumn("day", SWIPES.day()).agg(
        F.min("report_date").alias("min_date_text"),
        F.max("report_date").alias("max_date_text"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum(SWIPES.value()).alias("total_swipes"),
        count_if(is_blank("report_date")).alias("blank_dates"),
        count_if(is_blank("plan_id")).alias("blank_plan_ids"),
        count_if(is_blank("swipes")).alias("blank_swipes"),
    )
    total_rows = swipes.agg(count("*").alias("total_rows"))
    return combine_summaries(
        total_rows, distinct_counts(swipes, unique_plans="plan_id"), statistics
    )


def swipes_by_plan(spark: SparkSession, data: Data) -> DataFrame:
    """Return total and average swipes, grouped by the raw plan ID and name."""
    swipes = SWIPES.read(spark, data).withColumn("count", SWIPES.value())
    return swipes.groupBy("plan_id", "plan_name").agg(
        F.sum("count").alias("total_swipes"),
        count("*").alias("days_recorded"),
        F.round(ratio(F.sum("count"), count("count")), 2).alias("avg_swipes_per_day"),
    )


def swipes_by_date(spark: SparkSession, data: Data) -> DataFrame:
    """Return record counts and total swipes per raw report date, so malformed dates stay visible."""
    by_date = SWIPES.read(spark, data).groupBy("report_date")
    return by_date.agg(
        count("*").alias("records"), F.sum(SWIPES.value()).alias("total_swipes")
    )


def plan_master_check(spark: SparkSession, data: Data) -> DataFrame:
    """Count records per reported plan ID and flag whether the ID has an exact match in the meal plan master."""
    match_results = check_against_master(
        SWIPES.read(spark, data),
        "plan_id",
        read_table(spark, data, "meal_plans"),
        "plan_id",
    )
    in_master = when(col("matched"), "IN MASTER").otherwise("NOT IN MASTER")
    return match_results.select(
        "plan_id", col("rows").alias("records"), in_master.alias("in_master")
    )


def swipe_date_completeness(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report whether each day in the load window has swipe data, and from how many sites."""
    start_date, end_date = settings.load_window
    # ISO dates sort lexicographically, so filter on the raw string to allow predicate pushdown.
    swipes = SWIPES.read(spark, data).filter(
        col("report_date").between(start_date.isoformat(), end_date.isoformat())
    )
    site_counts = swipes.groupBy(SWIPES.day().alias("expected_day")).agg(
        count_distinct("site_id").alias("sites")
    )
    daily_coverage = values_to_df(
        spark, days_between(start_date, end_date), "expected_day"
    ).join(site_counts, "expected_day", "left")
    # An unpartitioned window is safe here: there is only one row per expected day.
    global_window = Window.partitionBy()
    return daily_coverage.select(
        "expected_day",
        when(col("sites").isNull(), "MISSING").otherwise("PRESENT").alias("status"),
        coalesce("sites", lit(0)).alias("sites_reporting"),
        percent(
            count("sites").over(global_window), count("*").over(global_window)
        ).alias("completeness_pct"),
    )


def site_report_gaps(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each site's missing date ranges since its first report of the season, for backfill requests."""
    reports = SWIPES.read(spark, data).select("site_id", SWIPES.day().alias("day"))
    gaps = find_date_gaps(reports, "site_id", "day", *settings.season)
    return gaps.withColumns(
        {
            "missing_days": date_diff("gap_end", "gap_start") + 1,
            "still_open": col("gap_end") == settings.yesterday,
        }
    )
