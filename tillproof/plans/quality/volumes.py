"""Daily volume, freshness and arrival lag metrics for each feed."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_diff,
    explode,
    lit,
    regr_r2,
    regr_slope,
    stddev_samp,
    unix_date,
    when,
)

from tillproof.feeds import (
    FEEDS,
    KIOSK,
    ORDERS,
    SWIPES,
    Feed,
    create_feed_names_df,
    summarize_feeds,
)
from tillproof.functions.numbers import percent, ratio
from tillproof.functions.text import is_true
from tillproof.functions.times import utc_date
from tillproof.operators.gaps import days_between
from tillproof.settings import DEFAULTS, Settings
from tillproof.sources.tables import Data


def feed_freshness(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the number of days between each feed's latest date and today.

    A single future date would make a stale feed look fresh, so the latest non-future date is also reported.
    """

    def get_latest_dates(feed: Feed) -> DataFrame:
        day = col("day")
        day_counts = feed.day_counts(spark, data)
        return day_counts.agg(
            F.max(day).alias("latest"),
            F.max(when(day <= settings.today, day)).alias("past"),
        )

    return summarize_feeds(FEEDS, get_latest_dates).select(
        "feed",
        col("latest").alias("latest_date"),
        date_diff(lit(settings.today), "latest").alias("days_behind"),
        col("past").alias("latest_past_date"),
        date_diff(lit(settings.today), "past").alias("past_days_behind"),
    )


def daily_volume_by_feed(spark: SparkSession, data: Data) -> DataFrame:
    """Count order and kiosk rows per day. Rows with an unparseable date are grouped under null."""
    return _daily_counts(spark, data, (ORDERS, KIOSK))


def daily_volume_anomalies(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the volume z-score for each feed and day of the season, and flag outliers."""
    season_days = explode(days_between(*settings.season)).alias("volume_day")
    date_spine = create_feed_names_df(spark).select("feed", season_days)
    counts = date_spine.join(
        _daily_counts(spark, data, FEEDS), ["feed", "volume_day"], "left"
    ).fillna(0)
    count = col("daily_count")
    feed_window = Window.partitionBy("feed")
    scored = counts.withColumn(
        "z_score",
        ratio(
            count - avg(count).over(feed_window), stddev_samp(count).over(feed_window)
        ),
    )
    return scored.withColumn(
        "is_anomaly", is_true(F.abs("z_score") > settings.anomaly_z_score)
    )


def daily_volume_trend(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each feed's daily volume over the season as 'rising', 'falling' or 'level' by linear regression.

    The slope is significant only if its magnitude exceeds twice its standard error.
    """
    count = col("daily_count")
    day = unix_date("volume_day")
    regressions = (
        daily_volume_anomalies(spark, data, settings)
        .groupBy("feed")
        .agg(
            avg(count).alias("mean_daily_rows"),
            (7 * regr_slope(count, day)).alias("change_per_week"),
            regr_r2(count, day).alias("explained"),
            F.count("*").alias("days"),
        )
    )
    weekly_change = col("change_per_week")
    r_squared = col("explained")
    is_significant = (weekly_change != 0) & (
        r_squared * (col("days") - 2) > 4 * (1 - r_squared)
    )
    return regressions.select(
        "feed",
        "mean_daily_rows",
        "change_per_week",
        percent(weekly_change, "mean_daily_rows").alias("change_per_week_pct"),
        when(~is_true(is_significant), "level")
        .when(weekly_change > 0, "rising")
        .otherwise("falling")
        .alias("trend"),
    )


def arrival_lag_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Profile the lag in days between event date and load date, to show how long to wait for late-arriving data."""

    def compute_lags(feed: Feed) -> DataFrame:
        return feed.read(spark, data).select(
            date_diff(utc_date("loaded_at"), feed.day()).alias("lag_days")
        )

    counts = (
        summarize_feeds((ORDERS, KIOSK, SWIPES), compute_lags)
        .groupBy("feed", "lag_days")
        .agg(F.count("*").alias("row_count"))
    )
    # Each window partition has one row per distinct lag. Null lags are dropped last so dates are parsed only once.
    feed_window = Window.partitionBy("feed")
    valid_count = F.sum(when(col("lag_days").isNotNull(), col("row_count")))
    cumulative_pct = percent(
        valid_count.over(feed_window.orderBy("lag_days")), valid_count.over(feed_window)
    )
    return counts.withColumn("cumulative_pct", cumulative_pct).dropna(subset="lag_days")


def _daily_counts(spark: SparkSession, data: Data, feeds: Iterable[Feed]) -> DataFrame:
    return summarize_feeds(feeds, lambda feed: feed.day_counts(spark, data)).toDF(
        "feed", "volume_day", "daily_count"
    )
