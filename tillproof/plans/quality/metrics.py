"""Column-level completeness, uniqueness and consistency metrics, as percentages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from tillproof.feeds import (
    KIOSK,
    ORDERS,
    PAYMENTS,
    SWIPES,
    Feed,
    passes_business_rules,
    summarize_feeds,
    read_payments,
)
from tillproof.functions.numbers import percent, rounded_percent
from tillproof.functions.text import is_blank, is_filled, venue_key
from tillproof.functions.times import DATE_FORMATS, detect_date_format
from tillproof.operators.joins import flag_matches, check_against_master
from tillproof.operators.summaries import union_with_label, sum_or_zero, unpivot_structs
from tillproof.plans.quality.reconciliation import payment_reconciliation_rate
from tillproof.settings import DEFAULTS, Settings
from tillproof.sources.tables import Data, read_table

CRITICAL_ORDER_FIELDS = ("order_id", "order_date", "venue", "total")
OPTIONAL_ORDER_FIELDS = ("customer_id", "meal_plan_id")


def key_scores(spark: SparkSession, data: Data) -> DataFrame:
    """Compute completeness, uniqueness and duplicate rate for each transaction feed's ID column."""

    def score_feed(feed: Feed) -> DataFrame:
        id_counts = feed.id_counts(spark, data)
        total_rows = sum_or_zero("count")
        distinct_keys = F.count("id")
        non_null_rows = sum_or_zero("count", col("id").isNotNull())
        return id_counts.agg(
            total_rows.alias("total_rows"),
            distinct_keys.alias("distinct_keys"),
            rounded_percent(sum_or_zero("count", is_filled("id")), total_rows).alias(
                "completeness_score"
            ),
            rounded_percent(distinct_keys, total_rows).alias("uniqueness_score"),
            (non_null_rows - distinct_keys).alias("surplus_rows"),
            rounded_percent(non_null_rows - distinct_keys, non_null_rows).alias(
                "duplicate_pct"
            ),
        )

    return summarize_feeds((ORDERS, KIOSK, PAYMENTS), score_feed)


def master_match_rates(spark: SparkSession, data: Data) -> DataFrame:
    """Measure referential integrity for each feed-to-master foreign key, by rows and by distinct values."""
    orders = ORDERS.read(spark, data)
    locations = read_table(spark, data, "locations")
    plans = read_table(spark, data, "meal_plans")
    foreign_keys = {
        "order_venue": (orders, "venue", locations, "location_name"),
        "order_plan": (orders, "meal_plan_id", plans, "plan_id"),
        "kiosk_location": (
            KIOSK.read(spark, data),
            "kiosk_id",
            locations,
            "location_id",
        ),
        "payment_location": (
            read_payments(spark, data, "location_id"),
            "location_id",
            locations,
            "location_id",
        ),
        "swipe_plan": (SWIPES.read(spark, data), "plan_id", plans, "plan_id"),
    }

    def compute_match_rate(
        df: DataFrame, column: str, master_df: DataFrame, master_column: str
    ) -> DataFrame:
        total_rows = sum_or_zero("rows")
        matched_rows = sum_or_zero("rows", is_filled(column) & col("matched"))
        return check_against_master(df, column, master_df, master_column).agg(
            total_rows.alias("total_rows"),
            sum_or_zero("rows", is_blank(column)).alias("blank_rows"),
            matched_rows.alias("matched_rows"),
            count_if(is_filled(column) & ~col("matched")).alias("unmatched_values"),
            percent(matched_rows, total_rows).alias("match_pct"),
        )

    return union_with_label(
        {
            name: compute_match_rate(*foreign_key)
            for name, foreign_key in foreign_keys.items()
        },
        "link",
    )


def null_rate_expectations(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that each configured column's null or blank rate is within tolerance of its expected rate."""

    def compute_null_rates(table: str) -> DataFrame:
        expected_blank_pct = settings.expected_blank_pct.get(table, {})
        expected = {**expected_blank_pct, **settings.expected_null_pct.get(table, {})}
        missing_conditions = {
            name: is_blank(name) if name in expected_blank_pct else col(name).isNull()
            for name in expected
        }
        counts = read_table(spark, data, table).agg(
            F.count("*").alias("rows"),
            *(
                count_if(is_missing).alias(name)
                for name, is_missing in missing_conditions.items()
            ),
        )
        column_metrics = {
            name: {
                "expected_pct": lit(float(pct)),
                "missing_rows": col(name),
                "actual_pct": rounded_percent(name, "rows"),
            }
            for name, pct in expected.items()
        }
        return unpivot_structs(counts, "column_name", column_metrics)

    tables = {**settings.expected_blank_pct, **settings.expected_null_pct}
    rates = union_with_label(
        {table: compute_null_rates(table) for table in tables}, "table_name"
    )
    deviation = F.round(F.abs(col("actual_pct") - col("expected_pct")), 2)
    return rates.withColumn(
        "status",
        when(deviation <= settings.null_rate_tolerance_pct, "PASS").otherwise("FAIL"),
    )


def quality_metrics_summary(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return nine percentage metrics for the order feed's completeness, validity and consistency.

    Orders are scanned once and aggregated by raw venue name, then by venue key, then overall.
    """
    orders = ORDERS.read(spark, data).withColumns(
        {
            "day": ORDERS.day(),
            "amount": ORDERS.value(),
            "format": detect_date_format("order_date"),
        }
    )
    orders = flag_matches(
        orders,
        "venue",
        read_table(spark, data, "locations"),
        "location_name",
        "known_venue",
    )
    orders = flag_matches(
        orders,
        "meal_plan_id",
        read_table(spark, data, "meal_plans"),
        "plan_id",
        "known_plan",
    )

    def count_non_blank(fields: tuple[str, ...]) -> Column:
        return F.sum(sum(is_filled(field).cast("int") for field in fields))

    count_exprs = {
        "rows": F.count("*"),
        "critical": count_non_blank(CRITICAL_ORDER_FIELDS),
        "optional": count_non_blank(OPTIONAL_ORDER_FIELDS),
        "readable": count_if(col("day").isNotNull() & col("amount").isNotNull()),
        "plausible": count_if(
            passes_business_rules(col("day"), col("amount"), settings)
        ),
        "linked": count_if(
            col("known_venue") & (is_blank("meal_plan_id") | col("known_plan"))
        ),
        **{name: count_if(col("format") == name) for name in DATE_FORMATS},
    }
    sum_exprs = [F.sum(name).alias(name) for name in count_exprs]
    venue_counts = orders.groupBy("venue").agg(
        *(count.alias(name) for name, count in count_exprs.items())
    )
    top_variant_count = F.max(when(is_filled("venue"), col("rows"))).alias("standard")
    venue_key_counts = venue_counts.groupBy(venue_key("venue")).agg(
        *sum_exprs, top_variant_count
    )
    totals = venue_key_counts.agg(*sum_exprs, sum_or_zero("standard").alias("standard"))

    total_rows = col("rows")
    num_critical = len(CRITICAL_ORDER_FIELDS)
    num_optional = len(OPTIONAL_ORDER_FIELDS)
    metrics = {
        "critical_complete": percent("critical", total_rows * num_critical),
        "optional_complete": percent("optional", total_rows * num_optional),
        "overall_complete": percent(
            col("critical") + col("optional"),
            total_rows * (num_critical + num_optional),
        ),
        "format_compliance": percent("readable", total_rows),
        "rule_compliance": percent("plausible", total_rows),
        "referential_integrity": percent("linked", total_rows),
        "format_consistency": percent(greatest(*DATE_FORMATS), total_rows),
        "naming_consistency": percent("standard", total_rows),
    }
    order_metrics = unpivot_structs(
        totals, "metric", {name: {"pct": pct} for name, pct in metrics.items()}
    )
    reconciliation_rate = payment_reconciliation_rate(spark, data)
    return order_metrics.union(
        reconciliation_rate.select(
            lit("cross_source_consistency"), "reconciliation_pct"
        )
    )
