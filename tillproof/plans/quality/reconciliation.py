"""Reconciliation checks across orders, kiosk sales and card payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, when

from tillproof.feeds import (
    KIOSK,
    ORDERS,
    PAYMENTS,
    Feed,
    latest_orders,
    order_money,
    payment_amount_cents,
    read_payments,
    read_successful_payments,
)
from tillproof.functions.numbers import (
    MONEY_SUM_TYPE,
    from_cents,
    percent,
    ratio,
    to_cents,
)
from tillproof.functions.text import fingerprint, is_filled
from tillproof.operators.projection import evaluate_once
from tillproof.operators.summaries import (
    combine_summaries,
    union_with_label,
    sum_or_zero,
    union_all,
)
from tillproof.sources.tables import Data


def cross_feed_totals(spark: SparkSession, data: Data) -> DataFrame:
    """Return distinct transaction counts and revenue for orders, kiosk sales and successful payments."""

    def aggregate_totals(feed: Feed) -> DataFrame:
        id_count = feed.id_counts(spark, data).agg(
            count("id").alias("unique_transactions")
        )
        return combine_summaries(
            id_count,
            feed.read(spark, data).agg(F.sum(feed.value()).alias("total_revenue")),
        )

    payments = read_successful_payments(spark, data, "order_id", "amount_text").agg(
        count_distinct("order_id").alias("unique_transactions"),
        (F.sum(payment_amount_cents()) / 100).alias("total_revenue"),
    )
    return union_with_label(
        {
            ORDERS.name: aggregate_totals(ORDERS),
            KIOSK.name: aggregate_totals(KIOSK),
            PAYMENTS.name: payments,
        },
        "feed",
    )


def payments_without_order(spark: SparkSession, data: Data) -> DataFrame:
    """Return order ids referenced by payments but missing from the order feed, with distinct event counts."""
    events = read_payments(spark, data, "order_id").dropna(subset="order_id")
    event_counts = events.groupBy("order_id").agg(
        count_distinct("event_id").alias("payment_events")
    )
    return (
        _flag_known_orders(event_counts, ORDERS.id_counts(spark, data))
        .filter(col("known").isNull())
        .drop("known")
    )


def payment_reconciliation_rate(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the match rate of payment order ids against the order feed, and the events per order."""
    event_counts = (
        read_payments(spark, data, "order_id")
        .dropna(subset="order_id")
        .groupBy("order_id")
        .count()
    )
    order_count = count("*")
    matched_count = count("known")
    return _flag_known_orders(event_counts, ORDERS.id_counts(spark, data)).agg(
        order_count.alias("named_orders"),
        matched_count.alias("matched_orders"),
        (order_count - matched_count).alias("unmatched_orders"),
        percent(matched_count, order_count).alias("reconciliation_pct"),
        count_if(col("count") > 1).alias("multi_event_orders"),
        ratio(F.sum("count"), order_count).alias("avg_events_per_order"),
    )


def order_payment_reconciliation(spark: SparkSession, data: Data) -> DataFrame:
    """Reconcile orders with successful card payments, flagging unpaid, missing, repeatedly paid or mismatched orders.

    Redelivered events are deduplicated, and refunds are not subtracted. Both sides are reduced to
    one row per order before joining, so a placeholder id can't skew the join.
    """
    orders = latest_orders(ORDERS.read(spark, data)).select(
        "order_id",
        to_cents(order_money()).alias("order_cents"),
        lit(True).alias("ordered"),
    )
    events = read_successful_payments(spark, data, "order_id", "amount_text").filter(
        is_filled("order_id")
    )
    events = events.select(
        "order_id",
        "event_id",
        "created",
        fingerprint("payload"),
        payment_amount_cents().alias("cents"),
    )
    payments = (
        events.distinct()
        .groupBy("order_id")
        .agg(count("*").alias("payments"), F.sum("cents").alias("paid_cents"))
    )
    status = (
        when(col("ordered").isNull(), "no_order")
        .when(col("payments") == 0, "no_payment")
        .when(col("payments") > 1, "paid_repeatedly")
        .when(col("order_cents") == col("paid_cents"), "matched")
        .when(col("order_cents") != col("paid_cents"), "amount_differs")
        .otherwise("unreadable")
    )
    joined = orders.join(payments, "order_id", "full").fillna(0, "payments")
    return joined.select(
        "order_id", "order_cents", "payments", "paid_cents", status.alias("status")
    )


def daily_revenue_gap(spark: SparkSession, data: Data) -> DataFrame:
    """Compare daily order revenue with successful payment revenue to locate discrepancies."""
    orders = evaluate_once(ORDERS.read(spark, data), ordered=order_money()).dropna(
        subset="ordered"
    )
    payments = evaluate_once(
        read_successful_payments(spark, data, "amount_text"),
        paid=from_cents(payment_amount_cents()),
    )
    amounts = union_all(
        [
            orders.select(ORDERS.day().alias("revenue_day"), "ordered"),
            payments.dropna(subset="paid").select(
                PAYMENTS.day().alias("revenue_day"), "paid"
            ),
        ]
    )
    daily_revenue = amounts.groupBy("revenue_day").agg(
        sum_or_zero("ordered").cast(MONEY_SUM_TYPE).alias("order_revenue"),
        sum_or_zero("paid").cast(MONEY_SUM_TYPE).alias("payment_revenue"),
    )
    gap = (col("order_revenue") - col("payment_revenue")).cast(MONEY_SUM_TYPE)
    return daily_revenue.withColumns(
        {"gap": gap, "gap_pct": percent(gap, "order_revenue")}
    )


def _flag_known_orders(df: DataFrame, order_ids: DataFrame) -> DataFrame:
    """Add a ``known`` flag that is true if the order id is in ``order_ids`` and null otherwise.

    Uses a left join because with an anti join the optimizer removes the aggregation and shuffles
    every row of a hot key to a single task.
    """
    return df.join(
        order_ids.select(col("id").alias("order_id"), lit(True).alias("known")),
        "order_id",
        "left",
    )
