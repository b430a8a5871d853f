"""Profiling of raw orders. Rows are not deduplicated."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    get,
    greatest,
    length,
    lit,
    percentile_approx,
    posexplode,
    regexp_extract,
    row_number,
    when,
)

from tillproof.feeds import ORDERS, order_amount, order_money
from tillproof.functions.numbers import rounded_percent, to_cents
from tillproof.functions.text import is_blank
from tillproof.functions.times import detect_date_format
from tillproof.operators.gaps import find_sequence_gaps
from tillproof.operators.projection import evaluate_once
from tillproof.operators.ranking import exact_quantiles, number_rows
from tillproof.operators.summaries import (
    distinct_counts,
    key_totals,
    number_statistics,
    combine_summaries,
    value_distribution,
)
from tillproof.settings import DEFAULTS, Settings
from tillproof.sources.schemas import RAW_TABLES
from tillproof.sources.tables import Data

PERCENTILES = (25, 50, 75, 95, 99)


def profile_orders(spark: SparkSession, data: Data) -> DataFrame:
    """Return a one-row orders profile: row and key counts, date range, amount statistics and blank rates.

    Dates arrive in mixed formats, so the range is reported for both raw strings and parsed dates.
    """
    orders = ORDERS.read(spark, data)
    blank_customers = count_if(is_blank("customer_id"))
    blank_plans = count_if(is_blank("meal_plan_id"))
    statistics = orders.withColumns(
        {"day": ORDERS.day(), "amount": order_amount()}
    ).agg(
        F.min("order_date").alias("min_date_text"),
        F.max("order_date").alias("max_date_text"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        *number_statistics("amount", "amount"),
        blank_customers.alias("blank_customers"),
        blank_plans.alias("blank_plans"),
        rounded_percent(blank_customers, count("*")).alias("pct_blank_customers"),
        rounded_percent(blank_plans, count("*")).alias("pct_blank_plans"),
    )
    key_counts = key_totals(
        ORDERS.id_counts(spark, data), rows="total_rows", keys="unique_orders"
    )
    return combine_summaries(
        key_counts, distinct_counts(orders, unique_venues="venue"), statistics
    )


def order_date_formats(spark: SparkSession, data: Data, top: int = 10) -> DataFrame:
    """Return the most frequent raw order date strings with their heuristic and actual formats.

    ``quick_format`` checks only separators and length, so it misclassifies '2026-02-03' as MM-DD-YYYY.
    """
    raw_date = col("order_date")
    sort_order = [desc("frequency"), raw_date.asc_nulls_first()]
    date_counts = (
        ORDERS.read(spark, data).groupBy(raw_date).agg(count("*").alias("frequency"))
    )
    quick_format = (
        when(raw_date.contains("/"), "MM/DD/YYYY")
        .when(raw_date.contains("-") & (length(raw_date) == 10), "MM-DD-YYYY")
        .otherwise("YYYY-MM-DD")
    )
    most_frequent = date_counts.orderBy(*sort_order).limit(top)
    return most_frequent.select(
        row_number().over(Window.orderBy(*sort_order)).alias("position"),
        raw_date,
        "frequency",
        quick_format.alias("quick_format"),
        coalesce(detect_date_format(raw_date), lit("UNREADABLE")).alias("true_format"),
    )


def order_date_format_shares(spark: SparkSession, data: Data) -> DataFrame:
    """Return the count and percentage of orders per date format."""
    date_format = coalesce(detect_date_format("order_date"), lit("UNREADABLE")).alias(
        "date_format"
    )
    return value_distribution(ORDERS.read(spark, data), date_format, "order_count")


def order_amount_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate percentiles of parseable order amounts in one pass, with at most 0.01% rank error."""
    amounts = ORDERS.read(spark, data).select(order_amount().alias("amount"))
    summary = amounts.agg(
        percentile_approx(
            "amount", [percentile / 100 for percentile in PERCENTILES], 10_000
        ).alias("amounts"),
        count("amount").alias("amount_count"),
    )
    exploded = summary.select(
        "*", posexplode(lit(list(PERCENTILES))).alias("index", "percentile")
    )
    return exploded.select(
        "percentile", get("amounts", col("index")).alias("amount"), "amount_count"
    )


def duplicate_orders(spark: SparkSession, data: Data) -> DataFrame:
    """Find duplicate order IDs and count the distinct ``versions`` of each.

    A single version means the duplicates are identical except for ``loaded_at``.
    """
    content_columns = [
        name for name in RAW_TABLES[ORDERS.table].names if name != "loaded_at"
    ]
    versions = ORDERS.read(spark, data).groupBy(*content_columns).count()
    order_counts = versions.groupBy("order_id").agg(
        F.sum("count").alias("duplicate_count"), count("*").alias("versions")
    )
    return order_counts.filter(col("duplicate_count") > 1)


def order_number_gaps(spark: SparkSession, data: Data) -> DataFrame:
    """Find gaps in order sequence numbers, which suggest rows were lost before ingestion.

    An ID such as 'ORD-0042' parses as number 42 in ``series`` 'ORD-'. IDs in other formats are ignored.
    """
    id_pattern = r"^(\D*+)(\d{1,12})\z"
    parsed_ids = (
        ORDERS.read(spark, data)
        .filter(col("order_id").rlike(id_pattern))
        .select(
            regexp_extract("order_id", id_pattern, 1).alias("series"),
            regexp_extract("order_id", id_pattern, 2)
            .try_cast("bigint")
            .alias("number"),
        )
    )
    gaps = find_sequence_gaps(parsed_ids, "series", "number")
    return gaps.withColumn("missing_orders", col("gap_end") - col("gap_start") + 1)


def order_business_rules(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count orders that violate each amount and date rule. Unparseable values are counted separately."""
    amount, day = col("amount"), col("day")
    violations = {
        "negative_amounts": amount < 0,
        "very_large_amounts": amount > settings.max_amount,
        "future_dates": day > settings.today,
        "very_old_dates": day < settings.earliest_day,
    }
    orders = ORDERS.read(spark, data).select(
        order_amount().alias("amount"), ORDERS.day().alias("day")
    )
    return orders.agg(
        *(
            count_if(is_violated).alias(rule)
            for rule, is_violated in violations.items()
        ),
        count_if(amount.isNull()).alias("unreadable_amounts"),
        count_if(day.isNull()).alias("unreadable_dates"),
        count_if(greatest(*violations.values())).alias("rows_breaking_any"),
        count("*").alias("total_rows"),
    )


def order_amount_rank(spark: SparkSession, data: Data) -> DataFrame:
    """Rank order rows by amount descending, then by ID, and include the total row count."""
    orders = ORDERS.read(spark, data).select("order_id", order_amount().alias("amount"))
    sort_order = [desc_nulls_last("amount"), asc_nulls_last("order_id")]
    return number_rows(orders, sort_order, position="amount_rank", total="total_rows")


def order_amount_outliers(spark: SparkSession, data: Data) -> DataFrame:
    """Return order rows with an amount more than 1.5 * IQR below Q1 or above Q3, using exact quartiles."""
    orders = evaluate_once(ORDERS.read(spark, data), amount=order_money())
    cents = orders.select(to_cents("amount").alias("cents"))
    quartiles = exact_quantiles(
        cents, "cents", {"first": Fraction(1, 4), "third": Fraction(3, 4)}
    ).first()
    q1, q3 = (Decimal(value or 0) / 100 for value in quartiles)
    iqr_margin = Decimal("1.5") * (q3 - q1)
    lower, upper = (
        lit(fence).cast("decimal(19,3)") for fence in (q1 - iqr_margin, q3 + iqr_margin)
    )
    return orders.filter(~col("amount").between(lower, upper)).select(
        "order_id",
        "venue",
        "amount",
        when(col("amount") < lower, "low").otherwise("high").alias("side"),
        lower.alias("lower_fence"),
        upper.alias("upper_fence"),
    )


def trial_sample(spark: SparkSession, data: Data, rows: int = 100) -> DataFrame:
    """Return up to ``rows`` raw order rows for testing a query before running it on the full table."""
    return ORDERS.read(spark, data).select(*RAW_TABLES[ORDERS.table].names).limit(rows)
