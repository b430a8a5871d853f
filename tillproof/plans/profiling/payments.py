"""Profiling of raw payment events. Redelivered events are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    avg,
    col,
    collect_set,
    count,
    desc,
    size,
    when,
)

from tillproof.feeds import (
    PAYLOAD_FIELDS,
    PAYMENTS,
    payment_amount_cents,
    read_payments,
)
from tillproof.functions.numbers import percent
from tillproof.operators.json_fields import field_inventory
from tillproof.operators.summaries import (
    distinct_counts,
    key_totals,
    number_statistics,
    row_count,
    combine_summaries,
    value_distribution,
)
from tillproof.sources.tables import Data


def profile_payments(spark: SparkSession, data: Data) -> DataFrame:
    """Return a one-row payments profile: key counts, time range, amount statistics and metadata presence."""
    events = read_payments(spark, data, *PAYLOAD_FIELDS).withColumn(
        "cents", payment_amount_cents()
    )
    statistics = events.agg(
        F.min("created").alias("min_created"),
        F.max("created").alias("max_created"),
        *number_statistics("cents", "cents"),
        (F.min("cents") / 100).alias("min_dollars"),
        (F.max("cents") / 100).alias("max_dollars"),
        (avg("cents") / 100).alias("avg_dollars"),
        *(
            count(field).alias(f"has_{field}")
            for field in ("order_id", "location_id", "customer_id")
        ),
    )
    key_counts = key_totals(
        PAYMENTS.id_counts(spark, data), rows="total_events", keys="unique_event_ids"
    )
    return combine_summaries(
        key_counts,
        distinct_counts(PAYMENTS.read(spark, data), unique_event_types="event_type"),
        statistics,
    )


def payment_type_share(spark: SparkSession, data: Data) -> DataFrame:
    """Return the count and percentage of events per event type."""
    return value_distribution(PAYMENTS.read(spark, data), "event_type", "event_count")


def orders_with_many_events(
    spark: SparkSession, data: Data, top: int = 20
) -> DataFrame:
    """Return the orders with the most payment events (at least two), with their distinct event types."""
    events = read_payments(spark, data, "order_id").dropna(subset="order_id")
    # collect_set deduplicates before the shuffle, so the set stays small even for orders with many events.
    event_types = array_sort(collect_set("event_type"))
    order_stats = events.groupBy("order_id").agg(
        count("*").alias("event_count"),
        when(size(event_types) > 0, array_join(event_types, ", ")).alias("event_types"),
    )
    return (
        order_stats.filter(col("event_count") > 1)
        .orderBy(desc("event_count"), "order_id")
        .limit(top)
    )


def payload_field_inventory(spark: SparkSession, data: Data) -> DataFrame:
    """List every payload field with its JSON type and first and last seen dates, to detect schema drift."""
    events = PAYMENTS.read(spark, data)
    return field_inventory(events, "payload", seen=PAYMENTS.day()).select(
        "field_path",
        "json_type",
        col("documents").alias("events"),
        percent("documents", row_count(events)).alias("pct_of_events"),
        "first_seen",
        "last_seen",
    )
