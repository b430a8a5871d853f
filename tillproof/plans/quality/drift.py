"""Detect drift in amount distributions that row-level checks miss, such as cents sent as dollars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    log,
    try_divide,
    zip_with,
)

from tillproof.feeds import FEEDS, Feed, summarize_feeds
from tillproof.functions.text import is_true
from tillproof.functions.times import week_start
from tillproof.operators.projection import evaluate_once
from tillproof.settings import DEFAULTS, Settings
from tillproof.sources.tables import Data

# Lower edges of the histogram bins, in dollars. Negative amounts go in an additional bin.
BIN_EDGES = (0, 2, 4, 6, 8, 10, 15, 20, 50, 200)
_BINS = range(len(BIN_EDGES) + 1)

# Additive smoothing applied to every bin count, to keep the logarithm finite for empty bins.
_SMOOTHING = 0.5
# Sampling noise alone gives a PSI of about (bins - 1) * (1/n + 1/m), and rarely three times that.
_SAMPLING_NOISE_FACTOR = 3 * len(BIN_EDGES)


def weekly_amount_drift(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each fiscal week's amount distribution with the season's prior weeks, per monetary feed.

    ``stability_index`` is the population stability index (PSI) of the two distributions.
    ``has_drifted`` is true if it exceeds the threshold plus a margin for sampling noise.
    """

    def read_season_amounts(feed: Feed) -> DataFrame:
        df = evaluate_once(
            feed.prepare(feed.read(spark, data)), day=feed.day(), amount=feed.value()
        )
        return (
            df.filter(col("day").between(*settings.season))
            .dropna(subset="amount")
            .select("day", "amount")
        )

    bin_index = sum((col("amount") >= edge).cast("int") for edge in BIN_EDGES)
    week = week_start("day", settings.week_start_day).alias("week_start")
    binned = summarize_feeds(
        (feed for feed in FEEDS if feed.is_money), read_season_amounts
    ).withColumn("band", bin_index)
    weekly_histograms = (
        binned.groupBy("feed", week).pivot("band", list(_BINS)).count().fillna(0)
    )

    # Window partitions stay small: each feed has one row per week of the season.
    baseline_window = (
        Window.partitionBy("feed")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bin_counts = [col(str(index)) for index in _BINS]
    weeks_with_baseline = weekly_histograms.select(
        "feed",
        "week_start",
        sum(bin_counts).alias("amounts"),
        coalesce(F.sum(sum(bin_counts)).over(baseline_window), lit(0)).alias(
            "earlier_amounts"
        ),
        array(*bin_counts).alias("bands"),
        array(*(F.sum(count).over(baseline_window) for count in bin_counts)).alias(
            "earlier_bands"
        ),
    )

    def compute_psi_term(count: Column, baseline_count: Column) -> Column:
        current_share = _smoothed_share(count, "amounts")
        baseline_share = _smoothed_share(baseline_count, "earlier_amounts")
        return (current_share - baseline_share) * log(current_share / baseline_share)

    psi = aggregate(
        zip_with("bands", "earlier_bands", compute_psi_term),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    noise_margin = _SAMPLING_NOISE_FACTOR * (
        1 / col("amounts") + try_divide(lit(1), "earlier_amounts")
    )
    return weeks_with_baseline.withColumns(
        {
            "stability_index": psi,
            "has_drifted": is_true(psi > settings.drift_index + noise_margin),
        }
    ).drop("bands", "earlier_bands")


def _smoothed_share(count: Column, total_column: str) -> Column:
    return (count + _SMOOTHING) / (col(total_column) + _SMOOTHING * len(_BINS))
