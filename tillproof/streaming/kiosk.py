"""Streaming jobs for the kiosk feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    greatest,
    lit,
    struct,
)

from tillproof.feeds import KIOSK, with_sale_time
from tillproof.functions.numbers import MONEY_SUM_TYPE, money, number
from tillproof.functions.text import is_blank, is_filled
from tillproof.functions.times import instant, utc_date, utc_hour_start
from tillproof.operators.joins import flag_matches
from tillproof.settings import DEFAULTS, Settings
from tillproof.sources.records import record_rows, with_records
from tillproof.sources.tables import read_table
from tillproof.storage.layouts import partition_by_days
from tillproof.storage.warehouse import MARTS, STAGING, Warehouse
from tillproof.streaming.runtime import (
    upsert_stream,
    aggregate_with_new_key_flag,
    stream_landed_files,
    stream_raw_table,
)

# The monitor table has one row per hour regardless of feed volume.
_MONITOR_PARTITION_DAYS = 364


def stream_kiosk_landing(
    spark: SparkSession,
    data: str,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest kiosk files as they land and deduplicate by transaction ID, keeping the first record.

    The first record is the one with the lowest file ID, so a late-arriving file can still replace it.
    Malformed files yield no records and don't fail the stream. The date a transaction was first seen
    is kept in streaming state, so its row stays in that date's partition.
    """
    store = Warehouse(spark, warehouse)
    feed = settings.feeds["kiosk"]
    records_df = record_rows(
        with_records(stream_landed_files(spark, data, feed.files, settings), feed)
    )
    sales_df = records_df.filter(is_filled("transaction_id")).withColumns(
        {"sold_at": instant("txn_time"), "amount": money("total")}
    )
    state_df = (
        sales_df.withColumn("batch", current_timestamp())
        .groupBy("transaction_id")
        .agg(
            F.min(
                struct("file_id", "record_no", "sold_at", "kiosk_id", "amount")
            ).alias("first"),
            F.min(struct("batch", "loaded_at")).alias("sighting"),
        )
    )
    deduped_df = state_df.select(
        "transaction_id", "first.*", utc_date("sighting.loaded_at").alias("first_seen")
    )
    partition_spec = partition_by_days(
        "first_seen", col("first_seen"), settings.partition_days
    )
    table = store.table(STAGING, "kiosk_landing")
    return upsert_stream(
        table,
        deduped_df.drop("record_no"),
        ["transaction_id"],
        partition_spec,
        settings,
    ).drop("first_seen")


def stream_kiosk_hourly_sales(
    spark: SparkSession,
    data: str,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally aggregate sales by kiosk and UTC hour.

    Reloaded duplicates are counted once, but a corrected row counts as an additional sale.
    """
    txns_df = stream_raw_table(spark, data, KIOSK.table, settings).filter(
        is_filled("transaction_id")
    )
    new_sales_df = aggregate_with_new_key_flag(
        txns_df, ["transaction_id", "txn_time", "kiosk_id", "total"]
    ).filter("is_new")
    increments_df = with_sale_time(new_sales_df).select(
        utc_hour_start("sold_at").alias("hour_start"),
        "kiosk_id",
        lit(1).alias("transactions"),
        money("total").alias("revenue"),
    )
    keys = ["hour_start", "kiosk_id"]

    def aggregate_sales(sales_df: DataFrame) -> DataFrame:
        return sales_df.groupBy(*keys).agg(
            F.sum("transactions").alias("transactions"),
            F.sum("revenue").cast(MONEY_SUM_TYPE).alias("revenue"),
        )

    table = Warehouse(spark, warehouse).table(MARTS, "kiosk_hourly_sales")
    partition_spec = partition_by_days(
        "hour_start", utc_date("hour_start"), settings.partition_days
    )
    return upsert_stream(
        table, increments_df, keys, partition_spec, settings, combine=aggregate_sales
    )


def stream_quality_monitor(
    spark: SparkSession,
    data: str,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count data quality failures per hourly kiosk load and set ``alert`` if the failure rate exceeds the threshold.

    Blank venues are counted but expected, so they don't invalidate a row. Each micro-batch reports its
    ``alerts`` count in the observed metric 'kiosk_load_quality', which a streaming query listener can forward.
    """
    txns_df = stream_raw_table(spark, data, KIOSK.table, settings)
    txns_df = flag_matches(
        txns_df,
        "kiosk_id",
        read_table(spark, data, "locations"),
        "location_id",
        "is_mapped",
    )
    failure_conditions = {
        "blank_ids": is_blank("transaction_id"),
        "blank_venues": is_blank("venue_name"),
        "unreadable_times": instant("txn_time").isNull(),
        "unreadable_amounts": number("total").isNull(),
        "unmapped": ~col("is_mapped"),
    }
    is_invalid = greatest(
        *(name for name in failure_conditions if name != "blank_venues")
    )
    metrics_df = (
        txns_df.withColumns(failure_conditions)
        .groupBy(utc_hour_start("loaded_at").alias("load_hour"))
        .agg(
            count("*").alias("row_count"),
            *(count_if(name).alias(name) for name in failure_conditions),
            count_if(is_invalid).alias("faulty_rows"),
        )
    )
    flagged_df = metrics_df.withColumn(
        "alert", col("faulty_rows") * 100 > col("row_count") * settings.alert_fault_pct
    )
    observed_df = flagged_df.observe(
        "kiosk_load_quality", count_if("alert").alias("alerts")
    )
    table = Warehouse(spark, warehouse).table(MARTS, "kiosk_load_quality")
    partition_spec = partition_by_days(
        "load_hour", utc_date("load_hour"), _MONITOR_PARTITION_DAYS
    )
    return upsert_stream(table, observed_df, ["load_hour"], partition_spec, settings)
