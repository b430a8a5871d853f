"""Check that an order's payment events are consistent with each other and with the order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    struct,
    when,
)

from tillproof.feeds import (
    ORDERS,
    PAYMENT_CREATED,
    PAYMENT_REFUNDED,
    PAYMENT_SUCCEEDED,
    latest_orders,
    payment_amount_cents,
    read_payments,
    read_successful_payments,
    with_location_id,
)
from tillproof.functions.text import blank_to_null, is_filled
from tillproof.functions.times import epoch_to_timestamp
from tillproof.operators.joins import join_lookup
from tillproof.operators.summaries import unpivot_structs
from tillproof.sources.tables import Data, read_table
from tillproof.storage.scratch import materialize

# Fields present in both an order and its payment metadata.
SHARED_FIELDS = ("location_id", "customer_id")


def payment_sequence_faults(spark: SparkSession, data: Data) -> DataFrame:
    """Find orders with an invalid payment event sequence, returning one row per order and ``fault``.

    A payment must not succeed before it is created. A refund requires a payment and must not
    precede or exceed it. Redelivered events are deduplicated.
    """
    event_types = (PAYMENT_CREATED, PAYMENT_SUCCEEDED, PAYMENT_REFUNDED)
    events = (
        read_payments(spark, data, "order_id", "amount_text", types=event_types)
        .filter(is_filled("order_id"))
        .select(
            "order_id",
            "event_id",
            "event_type",
            epoch_to_timestamp("created").alias("time"),
            payment_amount_cents().alias("cents"),
        )
    )

    def when_event_type(event_type: str, column: str) -> Column:
        return when(col("event_type") == event_type, col(column))

    order_stats = (
        events.distinct()
        .groupBy("order_id")
        .agg(
            count(when_event_type(PAYMENT_SUCCEEDED, "order_id")).alias("payments"),
            count(when_event_type(PAYMENT_REFUNDED, "order_id")).alias("refunds"),
            F.min(when_event_type(PAYMENT_CREATED, "time")).alias("created_at"),
            F.min(when_event_type(PAYMENT_SUCCEEDED, "time")).alias("paid_at"),
            F.min(when_event_type(PAYMENT_REFUNDED, "time")).alias("refunded_at"),
            F.sum(when_event_type(PAYMENT_SUCCEEDED, "cents")).alias("paid_cents"),
            F.sum(when_event_type(PAYMENT_REFUNDED, "cents")).alias("refunded_cents"),
        )
    )
    fault_conditions = {
        "paid_before_creation": col("paid_at") < col("created_at"),
        "refund_before_payment": col("refunded_at") < col("paid_at"),
        "refund_without_payment": (col("refunds") > 0) & (col("payments") == 0),
        "refund_above_payment": col("refunded_cents") > col("paid_cents"),
    }
    detected_faults = array_compact(
        array(
            *(when(condition, fault) for fault, condition in fault_conditions.items())
        )
    )
    return order_stats.select(
        "order_id",
        explode(detected_faults).alias("fault"),
        "paid_at",
        "refunded_at",
        "paid_cents",
        "refunded_cents",
    )


def order_payment_conflicts(spark: SparkSession, data: Data) -> DataFrame:
    """Find successful payments whose location or customer differs from their order's.

    Uses the latest record for each order, with the venue resolved to a location ID. A field that
    is blank on either side is not a conflict.
    """
    shared_columns = [blank_to_null(field).alias(field) for field in SHARED_FIELDS]
    payments = read_successful_payments(spark, data, "order_id", *SHARED_FIELDS).filter(
        is_filled("order_id")
    )
    payment_counts = materialize(payments.groupBy("order_id", *shared_columns).count())
    orders = with_location_id(
        latest_orders(ORDERS.read(spark, data)), read_table(spark, data, "locations")
    )
    joined = join_lookup(
        payment_counts,
        orders.select("order_id", struct(*shared_columns).alias("ordered")),
        "order_id",
        how="inner",
    )

    value_pairs = {
        field: {"order_value": col("ordered")[field], "payment_value": col(field)}
        for field in SHARED_FIELDS
    }
    unpivoted = unpivot_structs(joined, "field", value_pairs, "order_id", "count")
    conflicts = unpivoted.filter(col("order_value") != col("payment_value"))
    return conflicts.groupBy("order_id", "field", "order_value", "payment_value").agg(
        F.sum("count").alias("events")
    )
