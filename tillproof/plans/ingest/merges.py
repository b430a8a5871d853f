"""Merge landed files into history tables. Only changed partitions are written, in one atomic commit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, transform, when

from tillproof.feeds import ORDERS, SWIPES, latest_orders
from tillproof.functions.text import is_filled
from tillproof.functions.times import file_day
from tillproof.operators.deduplicate import get_earliest_rows, get_latest_rows
from tillproof.operators.projection import evaluate_once, repartition_if_small
from tillproof.operators.summaries import combine_summaries
from tillproof.plans.ingest.raw_tables import (
    build_ledger,
    load_status,
    find_unloaded_files,
    raw_table,
)
from tillproof.settings import DEFAULTS, FileFeed, Settings
from tillproof.sources.hall_reports import is_plan_line, with_report_records
from tillproof.sources.landing import read_for_parsing, read_landed_files
from tillproof.sources.records import get_latest_files, record_rows, with_records
from tillproof.sources.tables import Data
from tillproof.storage.layouts import (
    PartitionSpec,
    partition_by_days,
    partition_by_id_range,
)
from tillproof.storage.scratch import materialize, materialized
from tillproof.storage.warehouse import RAW, Warehouse

SITE_DAY_KEYS = ["site_id", "report_date"]


def upsert_order_snapshot(
    spark: SparkSession,
    data: Data,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert each site's latest export into the order history, which has one row per order.

    New orders are 'inserted', restated ones 'replaced' and all others 'kept'. Nothing is deleted.
    The history is initialized from the latest row of each raw order.
    """
    feed = settings.feeds["orders"]
    columns = list(feed.columns)
    history_table = Warehouse(spark, warehouse).table(RAW, "order_history")
    partition_spec = partition_by_id_range("order_id", settings.partition_ids)
    if not history_table.exists():
        history_table.replace_partitions(
            latest_orders(ORDERS.read(spark, data)).select(*columns), partition_spec, ()
        )

    exports = repartition_if_small(
        get_latest_files(read_landed_files(spark, data, feed.files))
    )
    records = record_rows(with_records(exports, feed)).dropna(subset="order_id")
    incoming = materialize(
        get_latest_rows(
            records, ["order_id"], ["file_id", "record_no", *columns]
        ).select(*columns)
    )
    matched_orders = history_table.read().join(incoming, "order_id", "left_semi")
    history_table.upsert(incoming, ["order_id"], partition_spec)

    merge_flags = combine_summaries(
        incoming.select("order_id", lit(True).alias("sent")),
        matched_orders.select("order_id", lit(True).alias("known")),
        keys=["order_id"],
    )
    action = (
        when(col("known"), "replaced").when(col("sent"), "inserted").otherwise("kept")
    )
    return (
        history_table.read()
        .join(merge_flags, "order_id", "left")
        .select(*columns, action.alias("action"))
    )


def merge_payment_files(
    spark: SparkSession,
    data: Data,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Insert the first record of each new event into the raw payment table and report every incoming event.

    An event is either 'known' or 'inserted', so resends and reruns create no duplicates. The files
    are recorded in the table's ledger, so later loads skip them.
    """
    store = Warehouse(spark, warehouse)
    feed = settings.feeds["payments"]
    table = raw_table(spark, data, store, feed.table)
    with materialized(
        spark,
        with_records(read_for_parsing(spark, data, feed.files), feed).drop("content"),
    ) as files:
        order_by = ["file_id", "record_no", "site_id", "loaded_at", *feed.columns]
        events = materialize(
            get_earliest_rows(
                record_rows(files).filter(is_filled("event_id")), ["event_id"], order_by
            )
        )

        # The optimizer pushes the join below the distinct if the batch is small enough to broadcast.
        existing_ids = (
            table.read()
            .select("event_id")
            .distinct()
            .join(events, "event_id", "left_semi")
        )
        existing_ids = materialize(existing_ids.withColumn("known", lit(True)))
        new_events = events.join(existing_ids, "event_id", "left_anti")
        table.append(
            new_events,
            build_ledger(
                find_unloaded_files(store, feed, files), new_events, load_status()
            ),
        )
    return events.join(existing_ids, "event_id", "left").select(
        "event_id",
        "file_id",
        "event_type",
        "created",
        col("copies").alias("deliveries"),
        when(col("known"), "known").otherwise("inserted").alias("action"),
    )


def replace_hall_days(
    spark: SparkSession,
    data: Data,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite each site's daily swipes with its latest report for that day and summarize every site and day.

    A day is 'replaced', 'added' or 'kept'. The first run partitions the table by date; later runs
    rewrite only the partitions that contain the reported days.
    """
    feed = settings.feeds["swipes"]
    table = raw_table(spark, data, Warehouse(spark, warehouse), feed.table)
    previous_snapshot = table.read()
    lines = get_latest_report_lines(read_for_parsing(spark, data, feed.files), feed)
    table.upsert(lines, SITE_DAY_KEYS, swipe_layout(settings))

    keys = ["site_id", "swipe_day"]

    def aggregate_by_site_day(df: DataFrame, **metrics: Column) -> DataFrame:
        dated_rows = df.withColumn("swipe_day", SWIPES.day())
        return dated_rows.groupBy(*keys).agg(
            *(metric.alias(name) for name, metric in metrics.items())
        )

    daily_stats = combine_summaries(
        aggregate_by_site_day(previous_snapshot, old_records=count("*")),
        aggregate_by_site_day(lines, file_id=F.max("file_id")),
        aggregate_by_site_day(
            table.read(), records=count("*"), total_swipes=F.sum(SWIPES.value())
        ),
        keys=keys,
    )
    action = (
        when(col("file_id").isNull(), "kept")
        .when(col("old_records") > 0, "replaced")
        .otherwise("added")
    )
    return daily_stats.select(
        *keys, action.alias("action"), "file_id", "records", "total_swipes"
    )


def swipe_layout(settings: Settings) -> PartitionSpec:
    return partition_by_days("report_date", SWIPES.day(), settings.partition_days)


def get_latest_report_lines(files: DataFrame, feed: FileFeed) -> DataFrame:
    """Return the plan lines of the latest report per site and file date, ignoring reports without plan lines."""
    dated_files = evaluate_once(files, day=file_day("file_name")).dropna(subset="day")
    reports = with_report_records(dated_files, feed)

    def with_report_date(line: Column) -> Column:
        return line.withField("report_date", col("day").cast("string"))

    lines = materialize(
        record_rows(
            reports.withColumn(
                "records",
                transform(F.filter("records", is_plan_line), with_report_date),
            )
        )
    )
    latest_file_ids = (
        lines.groupBy(*SITE_DAY_KEYS)
        .agg(F.max("file_id").alias("file_id"))
        .select("file_id")
    )
    return lines.join(latest_file_ids, "file_id", "left_semi")
