"""Per-kiosk baselines derived from each kiosk's sales history. Rows are not deduplicated."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, coalesce, col, lit, sqrt

from tillproof.feeds import KIOSK
from tillproof.functions.numbers import from_cents, money, to_cents
from tillproof.functions.text import is_filled
from tillproof.operators.clipping import sigma_clip
from tillproof.operators.clustering import cluster_histograms
from tillproof.operators.forecasting import forecast_counts
from tillproof.operators.projection import evaluate_once
from tillproof.plans.profiling.kiosk import sales_by_local_hour
from tillproof.settings import DEFAULTS, Settings
from tillproof.sources.tables import Data
from tillproof.storage.scratch import materialize

# A count is anomalous beyond this many Poisson standard deviations from its forecast.
ANOMALY_DEVIATIONS = 4


def kiosk_normal_amount_ranges(spark: SparkSession, data: Data) -> DataFrame:
    """Compute each kiosk's normal amount range by iteratively removing 3-sigma outliers until none remain."""
    sales = evaluate_once(
        KIOSK.read(spark, data).filter(is_filled("kiosk_id")),
        cents=to_cents(money("total")),
    )
    return sigma_clip(sales, "kiosk_id", "cents").select(
        "kiosk_id",
        "rounds",
        "kept",
        "removed",
        from_cents("low").alias("min_kept"),
        from_cents("high").alias("max_kept"),
        (col("mean") / 100).alias("mean_kept"),
        (col("stddev") / 100).alias("stddev_kept"),
    )


def kiosk_volume_forecast(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each kiosk's daily count in the load window from earlier in the season, and flag anomalies."""
    sales = evaluate_once(
        KIOSK.read(spark, data).filter(is_filled("kiosk_id")), day=KIOSK.day()
    )
    season_sales = sales.filter(col("day").between(*settings.season))
    daily_counts = materialize(season_sales.groupBy("kiosk_id", "day").count())
    training_period = (
        settings.season_start,
        settings.load_window.first - timedelta(days=1),
    )
    forecast = forecast_counts(
        daily_counts, "kiosk_id", training_period, predict=settings.load_window
    )

    actual = coalesce("count", lit(0))
    expected = col("expected")
    observed_counts = daily_counts.filter(col("day") >= settings.load_window.first)
    return forecast.join(observed_counts, ["kiosk_id", "day"], "left").select(
        "kiosk_id",
        col("day").alias("forecast_day"),
        actual.alias("actual"),
        expected,
        (F.abs(actual - expected) > ANOMALY_DEVIATIONS * sqrt(expected + 1)).alias(
            "is_anomaly"
        ),
    )


def kiosk_trade_patterns(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS, patterns: int = 3
) -> DataFrame:
    """Cluster kiosks by their sales distribution over local hours, so each can be compared with its peers."""
    hourly_histograms = sales_by_local_hour(KIOSK.read(spark, data), settings.time_zone)
    return cluster_histograms(
        hourly_histograms, "by_hour", bins=24, groups=patterns
    ).select(
        "kiosk_id",
        "transactions",
        col("cluster").alias("pattern"),
        "distance",
        (array_position("centre", array_max("centre")) - 1)
        .cast("int")
        .alias("pattern_peak_hour"),
    )
