"""Profiling of raw kiosk transactions. Rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    col,
    count_if,
    expr,
    get,
    percentile_approx,
    row_number,
    when,
)

from tillproof.feeds import KIOSK, with_sale_time
from tillproof.functions.numbers import money, number, percent, rounded_percent
from tillproof.functions.text import is_blank, is_filled, is_true
from tillproof.functions.times import (
    fiscal_week_start,
    instant,
    local_hour,
    utc_date,
    utc_hour,
)
from tillproof.operators.gaps import find_inactivity_gaps
from tillproof.operators.joins import check_against_master
from tillproof.operators.projection import evaluate_once
from tillproof.operators.summaries import (
    distinct_counts,
    key_totals,
    number_statistics,
    combine_summaries,
    value_distribution,
)
from tillproof.plans.profiling.orders import PERCENTILES
from tillproof.settings import DEFAULTS, Settings
from tillproof.sources.tables import Data, read_table


def profile_kiosk(spark: SparkSession, data: Data) -> DataFrame:
    """Return a one-row kiosk feed profile: row and key counts, time range, amount statistics and null rates."""
    sales = KIOSK.read(spark, data)
    missing_counts = {
        "blank_venues": count_if(is_blank("venue_name")),
        "null_methods": count_if(col("payment_method").isNull()),
        "null_customers": count_if(col("customer_id").isNull()),
    }
    statistics = sales.withColumns(
        {"sold_at": instant("txn_time"), "amount": number("total")}
    ).agg(
        F.min("txn_time").alias("min_time_text"),
        F.max("txn_time").alias("max_time_text"),
        F.min("sold_at").alias("first_time"),
        F.max("sold_at").alias("last_time"),
        *number_statistics("amount", "amount"),
        *(count.alias(name) for name, count in missing_counts.items()),
        *(
            rounded_percent(count, F.count("*")).alias(f"pct_{name}")
            for name, count in missing_counts.items()
        ),
    )
    key_counts = key_totals(
        KIOSK.id_counts(spark, data), rows="total_rows", keys="unique_transactions"
    )
    return combine_summaries(
        key_counts,
        distinct_counts(sales, unique_kiosks="kiosk_id", unique_venues="venue_name"),
        statistics,
    )


def kiosk_daily_activity(spark: SparkSession, data: Data) -> DataFrame:
    """Count transactions per UTC day, with first and last timestamps. Unparseable times group under a null day."""
    sales = KIOSK.read(spark, data).withColumn("sold_at", instant("txn_time"))
    return sales.groupBy(utc_date("sold_at").alias("txn_day")).agg(
        F.count("*").alias("transactions"),
        F.min("sold_at").alias("first_time"),
        F.max("sold_at").alias("last_time"),
        count_if(~is_true(col("txn_time").endswith("Z"))).alias("not_marked_utc"),
    )


def kiosk_venue_share(spark: SparkSession, data: Data) -> DataFrame:
    """Return the count and percentage of kiosk transactions per venue name."""
    return value_distribution(
        KIOSK.read(spark, data), "venue_name", "transaction_count"
    )


def kiosk_hourly_share(spark: SparkSession, data: Data) -> DataFrame:
    """Return the transaction distribution by UTC hour, flagging the busiest and quietest observed hours."""
    hour = col("hour_of_day")
    count = col("transaction_count")
    hourly_counts = value_distribution(
        KIOSK.read(spark, data),
        utc_hour(instant("txn_time")).alias("hour_of_day"),
        "transaction_count",
    )
    # Unpartitioned windows are safe here: the input has at most 25 rows.
    peak_window, low_window = (
        Window.orderBy(hour.isNull(), count_order, hour)
        for count_order in (count.desc(), count.asc())
    )
    return hourly_counts.withColumns(
        {
            "is_peak": hour.isNotNull() & (row_number().over(peak_window) == 1),
            "is_low": hour.isNotNull() & (row_number().over(low_window) == 1),
        }
    )


def kiosk_location_mapping(spark: SparkSession, data: Data) -> DataFrame:
    """Count transactions per kiosk ID and flag whether the ID exactly matches a location ID."""
    match_results = check_against_master(
        KIOSK.read(spark, data),
        "kiosk_id",
        read_table(spark, data, "locations"),
        "location_id",
    )
    status = when(col("matched"), "MAPPED").otherwise("UNMAPPED")
    return match_results.select(
        "kiosk_id",
        col("rows").alias("transaction_count"),
        status.alias("mapping_status"),
    )


def sales_by_local_hour(sales: DataFrame, time_zone: str) -> DataFrame:
    """Return each kiosk's total ``transactions`` and a 24-element ``by_hour`` array of counts per local hour."""
    sales_with_time = with_sale_time(sales.filter(is_filled("kiosk_id")))
    sales_with_hour = evaluate_once(
        sales_with_time, hour=local_hour("sold_at", time_zone)
    )
    by_hour = expr(
        f"array({', '.join(f'count_if(hour = {hour})' for hour in range(24))})"
    )
    return sales_with_hour.groupBy("kiosk_id").agg(
        F.count("*").alias("transactions"), by_hour.alias("by_hour")
    )


def kiosk_local_peak_hours(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each kiosk's busiest and quietest hour in local time. Ties go to the earlier hour."""
    max_count = array_max("by_hour")
    min_count = array_min("by_hour")
    return sales_by_local_hour(KIOSK.read(spark, data), settings.time_zone).select(
        "kiosk_id",
        "transactions",
        (array_position("by_hour", max_count) - 1).cast("int").alias("peak_hour"),
        max_count.alias("peak_transactions"),
        (array_position("by_hour", min_count) - 1).cast("int").alias("low_hour"),
        min_count.alias("low_transactions"),
        percent(max_count, "transactions").alias("peak_pct"),
    )


def kiosk_fiscal_weeks(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate transactions and revenue by kiosk and fiscal week. Week boundaries use local time."""
    week = fiscal_week_start(
        "sold_at", settings.time_zone, settings.week_start_day, settings.week_start_hour
    )
    sales = with_sale_time(KIOSK.read(spark, data))
    return sales.groupBy(week.alias("week_start"), "kiosk_id").agg(
        F.count("*").alias("transactions"), F.sum(money("total")).alias("revenue")
    )


def kiosk_silent_periods(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find long in-season gaps between a kiosk's consecutive sales, which suggest outages or missing files."""
    sales = with_sale_time(KIOSK.read(spark, data).filter(is_filled("kiosk_id")))
    season_sales = sales.filter(utc_date("sold_at").between(*settings.season))
    return find_inactivity_gaps(
        season_sales, "kiosk_id", "sold_at", settings.silence_hours
    )


def approx_amount_quantiles_by_kiosk(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate amount percentiles per kiosk using mergeable sketches with at most 0.1% rank error."""
    sales = evaluate_once(KIOSK.read(spark, data), amount=number("total")).dropna(
        subset="amount"
    )
    kiosk_stats = sales.groupBy("kiosk_id").agg(
        F.count("*").alias("amount_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        percentile_approx(
            "amount", [percentile / 100 for percentile in PERCENTILES], 1000
        ).alias("amounts"),
    )
    percentile_columns = {
        f"p{percentile}": get("amounts", index)
        for index, percentile in enumerate(PERCENTILES)
    }
    return kiosk_stats.withColumns(percentile_columns).drop("amounts")
