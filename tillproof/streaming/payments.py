"""Streaming jobs for payment events."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    explode,
    floor,
    get,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from tillproof.feeds import (
    ORDERS,
    PAYMENT_FAILED,
    PAYMENT_STAGES,
    PAYMENT_SUCCEEDED,
    PAYMENTS,
    payment_amount_cents,
    with_payload_fields,
)
from tillproof.functions.text import is_filled
from tillproof.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_to_timestamp,
)
from tillproof.operators.intervals import (
    window_start_period,
    summarize_arrivals,
    anti_join_arrivals,
)
from tillproof.operators.summaries import union_all
from tillproof.settings import DEFAULTS, Settings
from tillproof.storage.layouts import PartitionSpec, partition_by_id_range
from tillproof.storage.scratch import materialized
from tillproof.storage.warehouse import MARTS, STAGING, Warehouse
from tillproof.streaming.runtime import (
    upsert_stream,
    read_or_empty,
    run_stream,
    aggregate_with_new_key_flag,
    stream_raw_table,
)


def stream_payment_status(
    spark: SparkSession,
    data: str,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track each order's current payment status, handling late, out-of-order and duplicate events.

    If two events occur in the same second, the later payment stage takes precedence. Streaming state
    is keyed by event rather than held as a list per order, so a placeholder order ID with millions
    of events doesn't cause skew.
    """
    events_df = _stream_valid_events(spark, data, settings, PAYMENT_STAGES)
    # A failed payment increments both counters, each deduplicated by event ID.
    counter_names = ["events", "failed_attempts"]
    counters = when(col("event_type") == PAYMENT_FAILED, lit(counter_names)).otherwise(
        lit(counter_names[:1])
    )
    state_df = aggregate_with_new_key_flag(
        events_df.withColumn("counter", explode(counters)),
        ["order_id", "event_id", "counter"],
        F.min("event_time").alias("first_event_at"),
        F.max(_encode_event_progress("event_time", "event_type")).alias("progress"),
        bool_or(col("event_type") == PAYMENT_SUCCEEDED).alias("was_paid"),
    )
    increments_df = state_df.select(
        "order_id",
        *_decode_event_progress(col("progress")),
        "first_event_at",
        *(
            (col("is_new") & (col("counter") == name)).cast("int").alias(name)
            for name in counter_names
        ),
        "was_paid",
    )

    def aggregate_status(status_df: DataFrame) -> DataFrame:
        current_type, last_event_at = _decode_event_progress(
            F.max(_encode_event_progress("last_event_at", "current_type"))
        )
        return status_df.groupBy("order_id").agg(
            current_type,
            F.min("first_event_at").alias("first_event_at"),
            last_event_at,
            F.sum("events").alias("events"),
            F.sum("failed_attempts").alias("failed_attempts"),
            bool_or("was_paid").alias("was_paid"),
        )

    table = Warehouse(spark, warehouse).table(MARTS, "payment_status")
    partition_spec = partition_by_id_range("order_id", settings.partition_ids)
    return upsert_stream(
        table,
        increments_df,
        ["order_id"],
        partition_spec,
        settings,
        combine=aggregate_status,
    )


def stream_unmatched_payments(
    spark: SparkSession,
    data: str,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain a table of successful payments whose order was not loaded within the matching window.

    A stream-stream outer join requires a watermark and would drop late rows. Instead, each micro-batch
    merges its orders into a stored arrivals summary, deletes the unmatched payments that they match,
    and inserts its own payments that match no arrival. A payment is therefore reported immediately,
    and may be removed later if its order arrives within the window. Batch replay is idempotent. Both
    tables are partitioned by time, and a batch reads only the partitions that its rows could match.
    """
    store = Warehouse(spark, warehouse)
    arrivals_table = store.table(STAGING, "order_arrivals")
    unmatched_table = store.table(MARTS, "unmatched_payments")
    seconds_before, seconds_after = (
        hours * SECONDS_PER_HOUR
        for hours in (
            settings.order_hours_before_payment,
            settings.order_hours_after_payment,
        )
    )
    payments_df = _stream_valid_events(
        spark, data, settings, [PAYMENT_SUCCEEDED], "amount_text"
    ).select(
        "event_id",
        "order_id",
        col("event_time").alias("paid_at"),
        payment_amount_cents().alias("amount_cents"),
    )
    orders_df = stream_raw_table(spark, data, ORDERS.table, settings).filter(
        is_filled("order_id")
    )

    def filter_unmatched(candidates_df: DataFrame, arrivals_df: DataFrame) -> DataFrame:
        return anti_join_arrivals(
            candidates_df,
            arrivals_df,
            "order_id",
            "paid_at",
            seconds_before,
            seconds_after,
        )

    periods_per_partition = math.ceil(
        settings.partition_days * SECONDS_PER_DAY / (seconds_before + seconds_after)
    )

    def partition_by_period(period: Column) -> PartitionSpec:
        return PartitionSpec(
            f"{periods_per_partition} periods of {seconds_before}+{seconds_after} s",
            floor(period / periods_per_partition),
        )

    def get_window_partitions(df: DataFrame, first_period: Column) -> set[str]:
        periods_df = df.select(
            explode(array(first_period, first_period + 1)).alias("period")
        )
        return partition_by_period(col("period")).labels(periods_df)

    arrival_period = col("period")
    payment_period = window_start_period("paid_at", seconds_before, seconds_after)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        with materialized(spark, batch_df) as df:
            new_arrivals_df = summarize_arrivals(
                df.dropna(subset="loaded_at"),
                "order_id",
                "loaded_at",
                seconds_before + seconds_after,
            )
            if arrivals_table.tag() != tag:
                arrivals_table.merge(
                    new_arrivals_df,
                    partition_by_period(arrival_period),
                    DataFrame.union,
                    tag=tag,
                )
            new_payments_df = (
                df.dropna(subset="event_id").select(*payments_df.columns).distinct()
            )
            # Filter to this batch's order IDs, so the candidate partitions are scanned but not aggregated in full.
            candidate_arrivals_df = arrivals_table.read(
                get_window_partitions(new_payments_df, payment_period)
            )
            unmatched_df, affected_partitions = (
                filter_unmatched(
                    new_payments_df,
                    candidate_arrivals_df.join(
                        new_payments_df.select("order_id").distinct(), "order_id"
                    ),
                ),
                set(),
            )
            if unmatched_table.exists():
                affected_partitions = get_window_partitions(
                    new_arrivals_df, arrival_period - 1
                ) | partition_by_period(payment_period).labels(new_payments_df)
                unmatched_df = unmatched_df.union(
                    filter_unmatched(
                        unmatched_table.read(affected_partitions), new_arrivals_df
                    )
                ).distinct()
            unmatched_table.replace_partitions(
                unmatched_df, partition_by_period(payment_period), affected_partitions
            )

    stored_spec_names = {
        table.manifest().layout
        for table in (arrivals_table, unmatched_table)
        if table.exists()
    }
    if stored_spec_names - {partition_by_period(arrival_period).name}:
        raise ValueError(
            "the matching window and partition_days can't change once this stream has started"
        )
    run_stream(
        unmatched_table,
        union_all([payments_df, orders_df.select("order_id", "loaded_at")]),
        process_batch,
        settings,
    )
    return read_or_empty(unmatched_table, payments_df.schema)


def _stream_valid_events(
    spark: SparkSession,
    data: str,
    settings: Settings,
    event_types: Sequence[str],
    *payload_fields: str,
) -> DataFrame:
    """Stream events of the given types, extracting ``order_id`` and the requested payload fields.

    Events without an event ID, a valid ``event_time`` or an order ID are dropped.
    """
    events_df = stream_raw_table(spark, data, PAYMENTS.table, settings).withColumn(
        "event_time", epoch_to_timestamp("created")
    )
    valid_df = events_df.filter(
        col("event_type").isin(*event_types)
        & is_filled("event_id")
        & col("event_time").isNotNull()
    )
    return with_payload_fields(valid_df, "order_id", *payload_fields).filter(
        is_filled("order_id")
    )


def _encode_event_progress(timestamp_col: str, event_type_col: str) -> Column:
    """Encode an event's epoch second and stage as one sortable integer, so ``max`` can use a cheap hash aggregate."""
    stage = array_position(lit(list(PAYMENT_STAGES)), col(event_type_col)) - 1
    return unix_seconds(timestamp_col) * len(PAYMENT_STAGES) + stage


def _decode_event_progress(progress: Column) -> tuple[Column, Column]:
    stage = (progress % len(PAYMENT_STAGES)).cast("int")
    return (
        get(lit(list(PAYMENT_STAGES)), stage).alias("current_type"),
        timestamp_seconds(floor(progress / len(PAYMENT_STAGES))).alias("last_event_at"),
    )
