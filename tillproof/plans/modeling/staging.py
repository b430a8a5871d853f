"""Typed, deduplicated staging tables.

Each job follows write-audit-publish: it writes its table, validates the primary key and only then
replaces the previous version. Rejected rows go to a quarantine table named after the raw table, with
the rejection reason. Every file is sorted by time, so narrow date filters can skip most of its pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, trim, when

from tillproof.feeds import (
    KIOSK,
    ORDERS,
    PAYLOAD_FIELDS,
    PAYMENTS,
    SWIPES,
    Feed,
    passes_business_rules,
    latest_orders,
    latest_sales,
    dedup_order_columns,
    order_money,
    payment_amount_cents,
    with_location_id,
    with_payload_fields,
)
from tillproof.functions.numbers import from_cents, money
from tillproof.functions.text import blank_to_null, is_blank, is_filled, mentions_total
from tillproof.functions.times import (
    epoch_to_timestamp,
    instant,
    local_date,
    local_hour,
    week_start,
)
from tillproof.operators.deduplicate import get_latest_rows
from tillproof.operators.joins import join_lookup
from tillproof.operators.key_tests import require_primary_key
from tillproof.session import run_actions_concurrently
from tillproof.settings import DEFAULTS, Settings
from tillproof.sources.editions import version_join_key, read_master_versions
from tillproof.sources.tables import Data
from tillproof.storage.warehouse import QUARANTINE, STAGING, Warehouse

STAGING_KEYS = {
    "orders": ["order_id"],
    "kiosk": ["transaction_id"],
    "payments": ["event_id"],
    "swipes": ["site_id", "swipe_day", "plan_id"],
}


def stage_orders(
    spark: SparkSession,
    data: Data,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage the latest row per order, with typed columns, its fiscal week and its venue's location id."""
    raw = ORDERS.read(spark, data)
    orders = with_location_id(
        latest_orders(raw), read_master_versions(spark, data, "locations")
    )
    staged = orders.withColumns(
        {"order_day": ORDERS.day(), "amount": order_money()}
    ).select(
        "order_id",
        "order_day",
        week_start("order_day", settings.week_start_day).alias("week_start"),
        "amount",
        "location_id",
        blank_to_null("customer_id").alias("customer_id"),
        blank_to_null("meal_plan_id").alias("meal_plan_id"),
        "copies",
        passes_business_rules(col("order_day"), col("amount"), settings).alias(
            "is_valid"
        ),
    )
    return _publish(
        Warehouse(spark, warehouse),
        ORDERS,
        staged,
        "order_day",
        raw,
        _blank_id_reason(ORDERS),
    )


def stage_kiosk(
    spark: SparkSession,
    data: Data,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Stage the latest row per kiosk sale, with typed columns, local time and blank venue names filled in."""
    raw = KIOSK.read(spark, data)
    locations = read_master_versions(spark, data, "locations")
    version_key = version_join_key(raw, KIOSK.day(), locations)
    kiosks = locations.select(
        col("location_id").alias("kiosk_id"),
        "location_id",
        "location_name",
        *version_key,
    )
    sales = join_lookup(
        latest_sales(raw).withColumns(version_key), kiosks, "kiosk_id", *version_key
    )
    staged = sales.withColumn("sold_at", instant("txn_time")).select(
        "transaction_id",
        "sold_at",
        local_date("sold_at", settings.time_zone).alias("local_day"),
        local_hour("sold_at", settings.time_zone).alias("local_hour"),
        money("total").alias("amount"),
        blank_to_null("kiosk_id").alias("kiosk_id"),
        col("location_id").isNotNull().alias("is_mapped"),
        coalesce(blank_to_null("venue_name"), "location_name").alias("venue_name"),
        "copies",
    )
    return _publish(
        Warehouse(spark, warehouse),
        KIOSK,
        staged,
        "sold_at",
        raw,
        _blank_id_reason(KIOSK),
    )


def stage_payments(
    spark: SparkSession, data: Data, warehouse: str | None = None
) -> DataFrame:
    """Stage one flattened, typed row per payment event, deduplicating before parsing payloads.

    Parsing is skipped if the input already has the payload fields.
    """
    raw = PAYMENTS.read(spark, data)
    parsed_cols = (
        list(PAYLOAD_FIELDS) if set(PAYLOAD_FIELDS) <= set(raw.columns) else []
    )
    order_by = [*dedup_order_columns(PAYMENTS.table), *parsed_cols]
    events = get_latest_rows(
        raw.filter(is_filled("event_id")), ["event_id"], order_by, stored=True
    )
    staged = (
        with_payload_fields(events, *PAYLOAD_FIELDS)
        .withColumn("amount_cents", payment_amount_cents())
        .select(
            "event_id",
            coalesce("event_type", lit("unknown")).alias("event_type"),
            epoch_to_timestamp("created").alias("event_time"),
            "amount_cents",
            from_cents("amount_cents").alias("amount"),
            *(
                blank_to_null(field).alias(field)
                for field in ("order_id", "location_id", "customer_id")
            ),
            "copies",
        )
    )
    return _publish(
        Warehouse(spark, warehouse),
        PAYMENTS,
        staged,
        "event_time",
        raw.drop(*parsed_cols),
        _blank_id_reason(PAYMENTS),
    )


def stage_swipes(
    spark: SparkSession, data: Data, warehouse: str | None = None
) -> DataFrame:
    """Stage the latest swipe count per site, day and plan, using the master table's plan name when matched."""
    raw = SWIPES.read(spark, data)
    reject_reason = (
        when(is_blank(trim("plan_id")), "blank_plan_id")
        .when(mentions_total("plan_id"), "total_line")
        .when(SWIPES.day().isNull(), "unreadable_day")
    )
    valid_rows = raw.filter(reject_reason.isNull()).withColumn("plan", trim("plan_id"))
    latest_rows = get_latest_rows(
        valid_rows,
        ["site_id", "report_date", "plan"],
        dedup_order_columns(SWIPES.table),
        stored=True,
    )
    master = read_master_versions(spark, data, "meal_plans")
    version_key = version_join_key(raw, SWIPES.day(), master)
    plans = master.select(
        col("plan_id").alias("plan"),
        struct("plan_name", "plan_type").alias("listed"),
        *version_key,
    )
    in_master = col("listed").isNotNull()
    staged = join_lookup(
        latest_rows.withColumns(version_key), plans, "plan", *version_key
    ).select(
        "site_id",
        SWIPES.day().alias("swipe_day"),
        col("plan").alias("plan_id"),
        SWIPES.value().alias("swipes"),
        when(in_master, col("listed.plan_name"))
        .otherwise(col("plan_name"))
        .alias("plan_name"),
        "listed.plan_type",
        in_master.alias("in_master"),
        "copies",
    )
    return _publish(
        Warehouse(spark, warehouse), SWIPES, staged, "swipe_day", raw, reject_reason
    )


def _blank_id_reason(feed: Feed) -> Column:
    return when(feed.has_blank_id(), "blank_id")


def _publish(
    warehouse: Warehouse,
    feed: Feed,
    staged: DataFrame,
    time_col: str,
    raw: DataFrame,
    reject_reason: Column,
) -> DataFrame:
    table = warehouse.table(STAGING, feed.name)
    sorted_rows = staged.sortWithinPartitions(time_col)
    rejected_rows = raw.filter(reject_reason.isNotNull()).withColumn(
        "reason", reject_reason
    )
    run_actions_concurrently(
        warehouse.spark,
        lambda: table.replace_if(
            sorted_rows,
            lambda written: require_primary_key(written, *STAGING_KEYS[feed.name]),
        ),
        lambda: warehouse.table(QUARANTINE, feed.table).replace(rejected_rows),
    )
    return table.read()
