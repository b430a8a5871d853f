"""Column mappings and parsing helpers for the four raw feeds.

Every feed has an ID, a date, a value and a foreign key to a master table. Checks shared by all feeds
are implemented once against these four fields.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, length, lit

from tillproof.functions.numbers import (
    money,
    number,
    whole_number,
    strip_currency_formatting,
)
from tillproof.functions.text import is_blank, is_filled, is_true, venue_key
from tillproof.functions.times import (
    epoch_to_timestamp,
    instant,
    instant_day,
    parse_iso_date,
    mixed_format_day,
    utc_date,
)
from tillproof.operators.deduplicate import get_latest_rows
from tillproof.operators.joins import flag_matches, join_lookup
from tillproof.operators.json_fields import with_json_scalars
from tillproof.operators.projection import evaluate_once, repartition_if_small
from tillproof.operators.summaries import values_to_df, union_with_label
from tillproof.settings import Settings
from tillproof.sources.editions import version_join_key, read_master_versions
from tillproof.sources.schemas import RAW_TABLES
from tillproof.sources.tables import Data, read_table

# Card payment event types, in lifecycle order.
PAYMENT_CREATED = "payment_intent.created"
PAYMENT_FAILED = "payment_intent.payment_failed"
PAYMENT_SUCCEEDED = "payment_intent.succeeded"
PAYMENT_CHARGED = "charge.succeeded"
PAYMENT_REFUNDED = "charge.refunded"
PAYMENT_STAGES = (
    PAYMENT_CREATED,
    PAYMENT_FAILED,
    PAYMENT_SUCCEEDED,
    PAYMENT_CHARGED,
    PAYMENT_REFUNDED,
)

PAYLOAD_FIELDS = {
    "amount_text": "$.object.amount",
    "order_id": "$.object.metadata.order_id",
    "location_id": "$.object.metadata.location_id",
    "customer_id": "$.object.metadata.customer_id",
}


def order_amount() -> Column:
    """Parse the order total as a double, stripping the '$' and ',' that exports include."""
    return number(strip_currency_formatting("total"))


def order_money() -> Column:
    """Parse the order total, rounded to the cent."""
    return money(strip_currency_formatting("total"))


def payment_amount_cents() -> Column:
    """Parse the event amount in cents from the ``amount_text`` payload field."""
    return whole_number("amount_text")


def passes_business_rules(day: Column, amount: Column, settings: Settings) -> Column:
    """Return true if both the date and the amount are non-null and within the configured bounds."""
    return is_true(
        day.between(settings.earliest_day, settings.today)
        & amount.between(0, settings.max_amount)
    )


def with_payload_fields(events: DataFrame, *fields: str) -> DataFrame:
    """Add the requested :data:`PAYLOAD_FIELDS` as string columns, parsing each payload once.

    A field is null if it is absent, JSON null or nested, or if the payload is not valid JSON.
    The input is returned unchanged if it already has all the requested columns.
    """
    if set(fields) <= set(events.columns):
        return events
    return with_json_scalars(
        repartition_if_small(events),
        "payload",
        {name: PAYLOAD_FIELDS[name] for name in fields},
    )


def read_payments(
    spark: SparkSession, data: Data, *fields: str, types: Sequence[str] = ()
) -> DataFrame:
    """Read payment events with the requested payload fields, optionally filtered by event ``types``."""
    events = read_table(spark, data, "payment_events")
    return with_payload_fields(
        events.filter(col("event_type").isin(*types)) if types else events, *fields
    )


def read_successful_payments(
    spark: SparkSession, data: Data, *fields: str
) -> DataFrame:
    """Read successful payment events with the requested payload fields."""
    return read_payments(spark, data, *fields, types=[PAYMENT_SUCCEEDED])


def with_sale_time(sales: DataFrame) -> DataFrame:
    """Parse ``txn_time`` into ``sold_at`` and drop kiosk sales whose timestamp cannot be parsed."""
    return evaluate_once(sales, sold_at=instant("txn_time")).filter(
        col("sold_at").isNotNull()
    )


def dedup_order_columns(table: str) -> list[str]:
    """Return the sort columns for deduplication: ``loaded_at`` first, then the rest as tiebreakers."""
    columns = RAW_TABLES[table].names
    return sorted(columns, key=lambda name: name != "loaded_at")


def latest_orders(orders: DataFrame) -> DataFrame:
    """Return the latest row for each non-blank order ID, with the ID's row count in ``copies``."""
    return get_latest_rows(
        orders.filter(is_filled("order_id")),
        ["order_id"],
        dedup_order_columns("order_rows"),
        stored=True,
    )


def latest_sales(sales: DataFrame) -> DataFrame:
    """Return the latest row for each non-blank kiosk transaction ID, with the ID's row count in ``copies``."""
    sales_with_id = sales.filter(is_filled("transaction_id"))
    return get_latest_rows(
        sales_with_id,
        ["transaction_id"],
        dedup_order_columns("kiosk_txns"),
        stored=True,
    )


def with_location_id(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the lowest ``location_id`` whose normalized name or ID matches the order's normalized venue."""
    venue_keys = explode(
        array(venue_key("location_name"), venue_key("location_id"))
    ).alias("_venue_key")
    version_key = version_join_key(orders, ORDERS.day(), locations)
    grouped_locations = locations.select(
        "location_id", venue_keys, *version_key
    ).groupBy("_venue_key", *version_key)
    lookup_df = grouped_locations.agg(F.min("location_id").alias("location_id"))
    keyed_orders = orders.withColumns({"_venue_key": venue_key("venue"), **version_key})
    return join_lookup(keyed_orders, lookup_df, "_venue_key", *version_key).drop(
        "_venue_key", *version_key
    )


def _swipe_line_id() -> Column:
    report_date = col("report_date")
    return concat(
        col("site_id").cast("string"),
        lit(":"),
        length(report_date),
        lit(":"),
        report_date,
        "plan_id",
    )


@dataclass(frozen=True)
class Feed:
    """Definition of a raw feed. ``value`` and ``link`` are evaluated on the output of ``prepare``."""

    name: str
    table: str
    id: Callable[[], Column]
    has_blank_id: Callable[[], Column]
    day: Callable[[], Column]
    value: Callable[[], Column]
    link: str
    master: str
    master_key: str
    is_money: bool = True
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self, spark: SparkSession, data: Data) -> DataFrame:
        return read_table(spark, data, self.table)

    def readings(self, spark: SparkSession, data: Data) -> DataFrame:
        """Normalize rows to ``feed``, ``id``, ``blank_id``, ``day``, ``value`` and ``in_master`` (as of the row's date)."""
        prepared_df = self.prepare(self.read(spark, data))
        master_df = read_master_versions(spark, data, self.master)
        version_key = version_join_key(prepared_df, self.day(), master_df)
        normalized_df = prepared_df.withColumns(version_key).select(
            lit(self.name).alias("feed"),
            self.id().alias("id"),
            self.has_blank_id().alias("blank_id"),
            self.day().alias("day"),
            self.value().cast("double").alias("value"),
            col(self.link).alias("link"),
            *version_key,
        )
        return flag_matches(
            normalized_df,
            "link",
            master_df,
            self.master_key,
            "in_master",
            list(version_key),
        ).drop("link", *version_key)

    def id_counts(self, spark: SparkSession, data: Data) -> DataFrame:
        """Return the row ``count`` and ``blank_id`` flag for each distinct ``id``, including null."""
        return self._counts(
            spark,
            data,
            "id_counts",
            self.id().alias("id"),
            self.has_blank_id().alias("blank_id"),
        )

    def day_counts(self, spark: SparkSession, data: Data) -> DataFrame:
        """Return the row ``count`` per ``day``, with unparseable dates grouped under null."""
        return self._counts(spark, data, "day_counts", self.day().alias("day"))

    def shared_counts(self, spark: SparkSession, data: Data) -> dict[str, DataFrame]:
        """Return the ID and day counts by name. Jobs reuse any found in ``data`` instead of recomputing them."""
        counts = {
            "id_counts": self.id_counts(spark, data),
            "day_counts": self.day_counts(spark, data),
        }
        return {f"{self.table}.{count_type}": df for count_type, df in counts.items()}

    def _counts(
        self, spark: SparkSession, data: Data, count_type: str, *group_keys: Column
    ) -> DataFrame:
        name = f"{self.table}.{count_type}"
        is_precomputed = isinstance(data, Mapping) and name in data
        return (
            data[name]
            if is_precomputed
            else self.read(spark, data).groupBy(*group_keys).count()
        )


ORDERS = Feed(
    name="orders",
    table="order_rows",
    id=lambda: col("order_id"),
    has_blank_id=lambda: is_blank("order_id"),
    day=lambda: mixed_format_day("order_date"),
    value=order_amount,
    link="venue",
    master="locations",
    master_key="location_name",
)
KIOSK = Feed(
    name="kiosk",
    table="kiosk_txns",
    id=lambda: col("transaction_id"),
    has_blank_id=lambda: is_blank("transaction_id"),
    day=lambda: instant_day("txn_time"),
    value=lambda: number("total"),
    link="kiosk_id",
    master="locations",
    master_key="location_id",
)
PAYMENTS = Feed(
    name="payments",
    table="payment_events",
    id=lambda: col("event_id"),
    has_blank_id=lambda: is_blank("event_id"),
    day=lambda: utc_date(epoch_to_timestamp("created")),
    value=lambda: payment_amount_cents() / 100,
    link="location_id",
    master="locations",
    master_key="location_id",
    prepare=lambda events: with_payload_fields(events, "amount_text", "location_id"),
)
SWIPES = Feed(
    name="swipes",
    table="hall_swipes",
    id=_swipe_line_id,
    has_blank_id=lambda: col("site_id").isNull()
    | is_blank("report_date")
    | is_blank("plan_id"),
    day=lambda: parse_iso_date("report_date"),
    value=lambda: whole_number("swipes"),
    link="plan_id",
    master="meal_plans",
    master_key="plan_id",
    is_money=False,
)
FEEDS = (ORDERS, KIOSK, PAYMENTS, SWIPES)


def summarize_feeds(
    feeds: Iterable[Feed], summarize: Callable[[Feed], DataFrame]
) -> DataFrame:
    """Union the per-feed summaries into one DataFrame, labeled by a leading ``feed`` column."""
    return union_with_label({feed.name: summarize(feed) for feed in feeds}, "feed")


def create_feed_names_df(spark: SparkSession) -> DataFrame:
    """Return one row per feed, for results that must include empty feeds."""
    return values_to_df(spark, lit([feed.name for feed in FEEDS]), "feed")
