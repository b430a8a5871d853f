"""Data quality scorecard, issue register and dashboard table, computed uniformly for all four feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    desc,
    greatest,
    lit,
    row_number,
    size,
    unix_date,
    when,
)

from tillproof.feeds import FEEDS, Feed, passes_business_rules, summarize_feeds
from tillproof.functions.numbers import percent, ratio
from tillproof.operators.summaries import combine_summaries, union_all, unpivot_structs
from tillproof.settings import DEFAULTS, Settings
from tillproof.sources.tables import Data
from tillproof.storage.warehouse import MARTS, Warehouse, export_csv

SEVERITIES = {
    "Critical": ("blank_id", "repeated_id"),
    "High": ("unreadable_day", "unreadable_value"),
    "Medium": ("not_in_master",),
    "Low": ("negative_value", "implausible_day"),
}


def quality_scorecard(
    spark: SparkSession,
    data: Data,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score each feed from 0 to 100 on six data quality dimensions, and publish the scorecard."""
    scorecard = score_feeds(count_faults(spark, data, settings), settings)
    return Warehouse(spark, warehouse).publish(MARTS, "quality_scorecard", scorecard)


def issue_register(
    spark: SparkSession,
    data: Data,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List each feed's data quality issues by priority, and publish the register."""
    register = list_issues(count_faults(spark, data, settings))
    return Warehouse(spark, warehouse).publish(MARTS, "issue_register", register)


def quality_dashboard_daily(
    spark: SparkSession, data: Data, warehouse: str | None = None
) -> DataFrame:
    """Publish volume, fault counts and week-over-week change per feed and day, and export them as CSV."""
    has_id = ~col("blank_id")
    has_value = col("value").isNotNull()
    total_rows = count("*")
    daily_metrics = (
        _read_parsed_feeds(spark, data)
        .groupBy("feed", col("day").alias("data_day"))
        .agg(
            total_rows.alias("row_count"),
            count_if(~has_id).alias("blank_ids"),
            (count_if(has_id) - count_distinct(when(has_id, col("id")))).alias(
                "surplus_rows"
            ),
            count_if(~has_value).alias("unreadable_values"),
            count_if(~col("in_master")).alias("not_in_master"),
            percent(count_if(has_id & has_value & col("in_master")), total_rows).alias(
                "clean_pct"
            ),
        )
    )
    prior_week_window = (
        Window.partitionBy("feed").orderBy(unix_date("data_day")).rangeBetween(-7, -7)
    )
    prior_count = when(
        col("data_day").isNotNull(), F.max("row_count").over(prior_week_window)
    )
    dashboard = daily_metrics.withColumn(
        "week_change_pct", percent(col("row_count") - prior_count, prior_count)
    )

    store = Warehouse(spark, warehouse)
    published = store.publish(MARTS, "quality_dashboard_daily", dashboard)
    export_csv(published, store.new_export_folder("quality_dashboard_daily"))
    return published


def count_faults(spark: SparkSession, data: Data, settings: Settings) -> DataFrame:
    """Return one row per feed with the counts used by the scorecard and the issue register.

    One scan reads and shuffles only the ids. Another reads the dates, values and foreign keys, and
    aggregates them map-side.
    """
    day, value = col("day"), col("value")
    is_plausible_day = day.between(settings.earliest_day, settings.today)
    is_count_feed = col("feed").isin([feed.name for feed in FEEDS if not feed.is_money])
    is_plausible_count = is_count_feed & is_plausible_day & (value >= 0)
    fault_counts = (
        _read_parsed_feeds(spark, data)
        .groupBy("feed")
        .agg(
            count("*").alias("rows"),
            count_if(day.isNull()).alias("unreadable_day"),
            count_if(value.isNull()).alias("unreadable_value"),
            count_if(~col("in_master")).alias("not_in_master"),
            count_if(value < 0).alias("negative_value"),
            count_if(~is_plausible_day).alias("implausible_day"),
            count_if(day.isNotNull() & value.isNotNull()).alias("readable"),
            count_if(
                passes_business_rules(day, value, settings) | is_plausible_count
            ).alias("plausible"),
            F.max(when(day <= settings.today, day)).alias("latest_day"),
        )
    )

    def count_ids(feed: Feed) -> DataFrame:
        return feed.id_counts(spark, data).agg(
            count("id").alias("distinct_ids"),
            count_if(~col("blank_id")).alias("distinct_filled_ids"),
            F.sum(when(col("blank_id"), col("count"))).alias("blank_id"),
        )

    counts = combine_summaries(
        fault_counts, summarize_feeds(FEEDS, count_ids), keys=["feed"]
    ).fillna(0)
    return counts.withColumn(
        "repeated_id", col("rows") - col("blank_id") - col("distinct_filled_ids")
    )


def score_feeds(fault_counts: DataFrame, settings: Settings) -> DataFrame:
    """Build the scorecard with one row per dimension and one column per feed, plus an overall row and column."""
    total_rows = col("rows")
    days_behind = date_diff(lit(settings.today), "latest_day")
    scores = {
        "completeness": percent(total_rows - col("blank_id"), total_rows),
        "uniqueness": percent("distinct_ids", total_rows),
        "validity": percent("readable", total_rows),
        "consistency": percent(total_rows - col("not_in_master"), total_rows),
        "accuracy": percent("plausible", total_rows),
        "timeliness": greatest(
            100.0 - days_behind * float(settings.timeliness_penalty_per_day), lit(0.0)
        ),
    }
    feed_scores = fault_counts.select(
        "feed", *(score.alias(name) for name, score in scores.items())
    )
    unpivoted = feed_scores.withColumn("overall", _mean_of_non_null(*scores)).unpivot(
        "feed", None, "dimension", "score"
    )
    feed_names = [feed.name for feed in FEEDS]
    pivoted = (
        unpivoted.groupBy("dimension")
        .pivot("feed", feed_names)
        .max("score")
        .withColumn("overall", _mean_of_non_null(*feed_names))
    )
    # Round to 9 places first so floating-point error doesn't make an exact half round down.
    return pivoted.select(
        "dimension",
        *(
            F.round(F.round(name, 9), 2).alias(name)
            for name in [*feed_names, "overall"]
        ),
    )


def list_issues(fault_counts: DataFrame) -> DataFrame:
    """Return the issues that affect at least one row, ranked by severity and then by affected row count."""
    fields_by_issue = {
        issue: {
            "severity": lit(severity),
            "level": lit(level),
            "affected_rows": col(issue),
        }
        for level, (severity, issues) in enumerate(SEVERITIES.items())
        for issue in issues
    }
    detected_issues = unpivot_structs(
        fault_counts, "issue", fields_by_issue, "feed", "rows"
    ).filter(col("affected_rows") > 0)
    # The unpartitioned window is safe: it has at most one row per feed and issue.
    priority = row_number().over(
        Window.orderBy("level", desc("affected_rows"), "feed", "issue")
    )
    return detected_issues.select(
        "feed",
        "issue",
        "severity",
        "affected_rows",
        percent("affected_rows", "rows").alias("affected_pct"),
        priority.alias("priority"),
    )


def _read_parsed_feeds(spark: SparkSession, data: Data) -> DataFrame:
    return union_all(feed.readings(spark, data) for feed in FEEDS)


def _mean_of_non_null(*columns: str) -> Column:
    """Return the row-wise mean of the columns, ignoring nulls."""
    non_null = array_compact(array(*columns))
    return ratio(
        aggregate(non_null, lit(0.0), lambda acc, score: acc + score), size(non_null)
    )
