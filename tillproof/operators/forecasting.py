"""A weekday-seasonal forecast of daily counts for many series at once."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date, timedelta
from statistics import fmean, median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, get, lit, when

from tillproof.operators.gaps import days_between

# A day is normal if its total is within this fraction of its weekday's median, plus a noise allowance.
_NORMAL_DAY_RATIO = 0.25
_RECENT_DAYS = 28
# Smoothing pseudo-count: the row count at which an observed ratio weighs as much as the no-change prior.
_PRIOR_ROWS = 200


def forecast_counts(
    history: DataFrame, key: str, train: tuple[date, date], predict: tuple[date, date]
) -> DataFrame:
    """Forecast the ``expected`` count per key and ``day`` in ``predict`` from ``(key, day, count)`` rows.

    The forecast is the weekday's baseline total times the key's share of that weekday. Holidays and
    outages affect all keys equally, so they are excluded from the baseline and cancel out in the shares.
    A key's weekday share is shrunk towards its overall share when its data is sparse.
    """
    if train[0] > train[1]:
        raise ValueError("there is no day to learn from")
    training_data = history.filter(col("day").between(*train))
    # Only one total per training day is collected to the driver.
    daily_totals = dict(training_data.groupBy("day").agg(F.sum("count")).collect())
    training_days = [
        train[0] + timedelta(days=offset)
        for offset in range((train[1] - train[0]).days + 1)
    ]
    baselines = _baseline_weekday_totals(
        {day: daily_totals.get(day, 0) for day in training_days}
    )
    weekday_totals = [
        sum(total for day, total in daily_totals.items() if day.weekday() == n)
        for n in range(7)
    ]

    by_weekday = array(
        *(
            F.sum(when(F.weekday("day") == n, col("count")).otherwise(0))
            for n in range(7)
        )
    )
    key_stats = training_data.groupBy(key).agg(
        (F.sum("count") / max(sum(weekday_totals), 1)).alias("share"),
        by_weekday.alias("by_weekday"),
    )
    weekday = F.weekday("day")
    proportional_count = col("share") * get(
        lit([float(total) for total in weekday_totals]), weekday
    )
    seasonal_factor = (get("by_weekday", weekday) + _PRIOR_ROWS) / (
        proportional_count + _PRIOR_ROWS
    )
    expected = get(lit(baselines), weekday) * col("share") * seasonal_factor
    return key_stats.select("*", explode(days_between(*predict)).alias("day")).select(
        key, "day", expected.alias("expected")
    )


def _baseline_weekday_totals(daily_totals: Mapping[date, int]) -> list[float]:
    """Return the mean total per weekday, excluding outliers and scaled to recent volume."""
    baselines, normal_totals = [], {}
    for weekday in range(7):
        weekday_totals = {
            day: total
            for day, total in daily_totals.items()
            if day.weekday() == weekday
        }
        median_total = median(weekday_totals.values() or daily_totals.values())
        tolerance = _NORMAL_DAY_RATIO * median_total + 2 * math.sqrt(median_total + 1)
        inliers = {
            day: total
            for day, total in weekday_totals.items()
            if abs(total - median_total) <= tolerance
        }
        baselines.append(fmean(inliers.values() or [median_total]))
        normal_totals.update(inliers)
    recent_days = [
        day for day in normal_totals if (max(daily_totals) - day).days < _RECENT_DAYS
    ]
    actual = sum(normal_totals[day] for day in recent_days)
    expected = sum(baselines[day.weekday()] for day in recent_days)
    return [
        total * (actual + _PRIOR_ROWS) / (expected + _PRIOR_ROWS) for total in baselines
    ]
