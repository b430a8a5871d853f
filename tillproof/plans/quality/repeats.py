"""Duplicate analysis beyond id counts: reloads that change a value, and double charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    expm1,
    floor,
    greatest,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from tillproof.feeds import (
    KIOSK,
    ORDERS,
    SWIPES,
    Feed,
    latest_sales,
    dedup_order_columns,
    summarize_feeds,
    with_sale_time,
)
from tillproof.functions.numbers import money
from tillproof.functions.text import is_filled
from tillproof.functions.times import SECONDS_PER_HOUR, utc_date
from tillproof.operators.gaps import with_seconds_since_previous
from tillproof.operators.joins import join_lookup
from tillproof.operators.projection import evaluate_once
from tillproof.settings import DEFAULTS, Settings
from tillproof.sources.tables import Data
from tillproof.storage.scratch import materialize


def reload_corrections(spark: SparkSession, data: Data) -> DataFrame:
    """Measure the frequency, delay and size of reload corrections to show when totals stabilize.

    Compares the first and latest row of each duplicate id, grouped by the days between their loads
    (``days_later``). ``net_change`` is in dollars or swipes and treats unparseable values as 0.
    """

    def compare_versions(feed: Feed) -> DataFrame:
        df = feed.read(spark, data).filter(~feed.has_blank_id())
        version = struct(*dedup_order_columns(feed.table), feed.value().alias("value"))
        versions_by_id = (
            df.withColumn("version", version)
            .groupBy(feed.id())
            .agg(
                F.min("version").alias("first"),
                F.max("version").alias("latest"),
                count("*").alias("copies"),
            )
        )
        return versions_by_id.filter(col("copies") > 1).select(
            date_diff(utc_date("latest.loaded_at"), utc_date("first.loaded_at")).alias(
                "days_later"
            ),
            col("first.value").alias("old"),
            col("latest.value").alias("new"),
        )

    change = coalesce("new", lit(0.0)) - coalesce("old", lit(0.0))
    return (
        summarize_feeds((ORDERS, KIOSK, SWIPES), compare_versions)
        .groupBy("feed", "days_later")
        .agg(
            count("*").alias("repeated_ids"),
            count_if(~col("old").eqNullSafe(col("new"))).alias("corrected_ids"),
            F.sum(change).alias("net_change"),
        )
    )


def kiosk_double_charges(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find possible payment retries: sales close in time with the same kiosk and amount but different ids.

    Returns one row per kiosk, amount and second with such ``repeats``, along with the maximum id.
    A busy kiosk can also repeat an amount by coincidence. ``chance`` estimates that probability for the
    observed gap, from the kiosk's other sales in that hour and the amount's share of all its sales. All
    candidates are returned, but only improbable ones are ``suspected``, which bounds the false positive
    rate at any volume. Unflagged candidates may still be retries masked by high volume.
    """
    sales = with_sale_time(
        latest_sales(KIOSK.read(spark, data)).filter(is_filled("kiosk_id"))
    )
    charges = evaluate_once(sales, amount=money("total")).filter(col("amount") > 0)
    sales_by_second = charges.groupBy(
        "kiosk_id", "amount", unix_seconds("sold_at").alias("second")
    ).agg(count("*").alias("sales"), F.max("transaction_id").alias("transaction_id"))
    sales_by_second = materialize(
        sales_by_second.withColumn("hour", floor(col("second") / SECONDS_PER_HOUR))
    )
    with_gaps = with_seconds_since_previous(
        sales_by_second,
        ["kiosk_id", "amount"],
        "second",
        settings.double_charge_seconds,
    )
    repeats = col("repeats")
    gap_seconds = coalesce("seconds_since_previous", lit(0))
    candidates = with_gaps.withColumn(
        "repeats", col("sales") - col("seconds_since_previous").isNull().cast("int")
    )
    candidates = materialize(candidates.filter(repeats > 0))
    for name, keys in {
        "in_hour": ["hour"],
        "of_amount": ["amount"],
        "in_all": [],
    }.items():
        totals = sales_by_second.groupBy("kiosk_id", *keys).agg(
            F.sum("sales").alias(name)
        )
        candidates = join_lookup(candidates, totals, "kiosk_id", *keys)

    def count_other_sales(total_col: str) -> Column:
        return greatest(col(total_col) - repeats, lit(1))

    rate_per_second = (
        count_other_sales("in_hour")
        / SECONDS_PER_HOUR
        * count_other_sales("of_amount")
        / count_other_sales("in_all")
    )
    probability = -expm1(-rate_per_second * (gap_seconds + 1)) * F.pow(
        -expm1(-rate_per_second), repeats - 1
    )
    return candidates.select(
        "kiosk_id",
        "amount",
        timestamp_seconds("second").alias("sold_at"),
        "transaction_id",
        "repeats",
        gap_seconds.alias("seconds_after"),
        probability.alias("chance"),
        (probability <= settings.double_charge_chance).alias("suspected"),
    )
