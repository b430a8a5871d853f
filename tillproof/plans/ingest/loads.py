"""Load landed files into the warehouse's raw dataset.

Every load is safe to interrupt and rerun. Each file's load status is recorded in the raw table's
ledger (:func:`load_report`), and unreadable files are stored in the quarantine dataset.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tillproof.feeds import payment_amount_cents, with_payload_fields
from tillproof.functions.times import file_day
from tillproof.operators.projection import repartition_if_small
from tillproof.operators.summaries import union_with_label, union_all
from tillproof.plans.ingest.audits import report_missing_files
from tillproof.plans.ingest.raw_tables import (
    files_to_load,
    load_feed,
    find_unloaded_files,
    read_ledger,
    store_files,
    warn_of_missing_days,
)
from tillproof.session import run_concurrently
from tillproof.settings import DEFAULTS, FileFeed, Settings
from tillproof.sources.editions import (
    editions_table,
    as_initial_version,
    add_master_version,
)
from tillproof.sources.hall_reports import (
    parse_with_filename_date,
    parse_with_title_date,
)
from tillproof.sources.landing import read_landed_files
from tillproof.sources.masters import MASTER_FILE_NAMES, parse_master, read_master_files
from tillproof.sources.tables import Data, MissingInput
from tillproof.storage.scratch import materialize
from tillproof.storage.warehouse import RAW, Warehouse

STANDARD_FEEDS = ("orders", "kiosk", "payments")


def load_standard_feeds(
    spark: SparkSession,
    data: Data,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load the order, kiosk and payment files in the load window and return every file's status.

    A file is 'ignored' outside the load window, 'superseded' by a newer cumulative export,
    'rejected' if it is empty or malformed, and otherwise 'loaded'. Nothing is written without an
    order export; missing days in the other feeds only log a warning.
    """
    store = Warehouse(spark, warehouse)
    feeds = [settings.feeds[name] for name in STANDARD_FEEDS]
    in_window = file_day("file_name").between(*settings.load_window)
    landed_files = {
        feed.name: read_landed_files(spark, data, feed.files) for feed in feeds
    }
    selected_files = {
        feed.name: files_to_load(landed_files[feed.name].filter(in_window), feed)
        for feed in feeds
    }
    warn_of_missing_days(landed_files, settings)

    def load(feed: FileFeed) -> DataFrame:
        ledger = load_feed(store, feed, selected_files[feed.name]).select(
            "file_id", "status", "rows_loaded"
        )
        return (
            landed_files[feed.name]
            .join(ledger, "file_id", "left")
            .select(
                "file_id",
                "file_name",
                when(in_window, coalesce("status", lit("superseded")))
                .otherwise("ignored")
                .alias("status"),
                coalesce(when(in_window, col("rows_loaded")), lit(0)).alias(
                    "rows_loaded"
                ),
            )
        )

    return union_with_label(
        dict(zip(STANDARD_FEEDS, run_concurrently(spark, load, feeds))), "feed"
    )


def load_order_snapshot(
    spark: SparkSession,
    data: Data,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the raw orders with each site's latest cumulative export, keeping all columns as strings."""
    feed = settings.feeds["orders"]
    orders = _load_feed_rows(spark, data, Warehouse(spark, warehouse), feed)
    return orders.select("site_id", "file_id", "record_no", *feed.columns)


def load_kiosk_files(
    spark: SparkSession,
    data: Data,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append the kiosk JSON files to the raw kiosk table, preserving values verbatim."""
    feed = settings.feeds["kiosk"]
    return _load_feed_rows(spark, data, Warehouse(spark, warehouse), feed).select(
        "file_id", "record_no", *feed.columns
    )


def load_payment_files(
    spark: SparkSession,
    data: Data,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Append the payment event files to the raw payment table, keeping nested data as JSON strings.

    The result includes the order id and amount extracted from the stored payloads.
    """
    feed = settings.feeds["payments"]
    raw_events = _load_feed_rows(spark, data, Warehouse(spark, warehouse), feed)
    events = with_payload_fields(raw_events, "order_id", "amount_text")
    return events.select(
        "file_id",
        "record_no",
        *feed.columns,
        "order_id",
        payment_amount_cents().alias("amount_cents"),
    )


def load_hall_reports(
    spark: SparkSession,
    data: Data,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the raw swipes with the plan lines of all dining hall reports.

    The report date comes from the title, falling back to the file name. Undated reports are skipped.
    """
    store = Warehouse(spark, warehouse)
    feed = settings.feeds["swipes"]
    files = read_landed_files(spark, data, feed.files)
    warn_of_missing_days({feed.name: files}, settings)
    store_files(
        store,
        feed,
        parse_with_title_date(repartition_if_small(files), feed),
        replace=True,
    )
    swipes = store.table(RAW, feed.table).read()
    return swipes.select(
        "file_id",
        "site_id",
        "record_no",
        "plan_id",
        "plan_name",
        "swipes",
        col("report_date").cast("date"),
    )


def load_hall_reports_by_name(
    spark: SparkSession,
    data: Data,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
    replace: bool = False,
) -> DataFrame:
    """Append dining hall reports, or ``replace`` the table, ignoring titles and keeping blank lines.

    A line's date comes from the file name unless the report's own date column is populated.
    """
    store = Warehouse(spark, warehouse)
    feed = settings.feeds["swipes"]
    files = read_landed_files(spark, data, feed.files)
    files = files if replace else find_unloaded_files(store, feed, files)
    store_files(
        store,
        feed,
        parse_with_filename_date(repartition_if_small(files), feed),
        replace,
    )
    return _read_loaded_rows(store, feed).select("file_id", "record_no", *feed.columns)


def load_master_files(
    spark: SparkSession,
    data: Data,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite the location, product and meal plan master tables with typed records from their files.

    A table whose file is missing is left unchanged. Returns the main fields of all parsed records.
    """
    masters = store_masters(spark, data, Warehouse(spark, warehouse), settings.today)
    main_fields = {
        "locations": [
            "location_id",
            "location_name",
            "accepts_meal_plan",
            "seating_capacity",
        ],
        "products": [
            "product_id",
            "product_name",
            "base_price AS price",
            "dietary_tags",
            "calories",
        ],
        "meal_plans": [
            "plan_id",
            "plan_name",
            "price_per_semester AS price",
            "meals_per_week",
            "weekly_reset_time",
        ],
    }
    records = {
        MASTER_FILE_NAMES[master]: masters[master].selectExpr(
            "record_no",
            f"{id_col} AS record_id",
            f"{name_col} AS record_name",
            *other_cols,
        )
        for master, (id_col, name_col, *other_cols) in main_fields.items()
    }
    return union_with_label(records, "file_name").select(
        "file_name",
        "record_no",
        "record_id",
        "record_name",
        "price",
        "accepts_meal_plan",
        "seating_capacity",
        "dietary_tags",
        "calories",
        "meals_per_week",
        "weekly_reset_time",
    )


def store_masters(
    spark: SparkSession, data: Data, warehouse: Warehouse, valid_from: date
) -> dict[str, DataFrame]:
    """Overwrite each master table that has a file and return the parsed records for every master.

    All files are parsed first, so nothing is overwritten if one is malformed. A changed master keeps
    its version history, which is still used to validate rows dated before ``valid_from``.
    """
    files = read_master_files(spark, data)
    file_counts_df = (
        files.filter(col("file_name").isin(*MASTER_FILE_NAMES.values()))
        .groupBy("file_name")
        .count()
    )
    file_counts = dict(file_counts_df.collect())
    if duplicate_names := sorted(
        name for name, count in file_counts.items() if count > 1
    ):
        raise ValueError(f"several editions of {', '.join(duplicate_names)}")

    parsed = run_concurrently(
        spark,
        lambda master: materialize(parse_master(files, master)),
        MASTER_FILE_NAMES,
    )
    records = dict(zip(MASTER_FILE_NAMES, parsed))

    def write_master(master: str) -> None:
        current_table = warehouse.table(RAW, master)
        history_table = warehouse.table(RAW, editions_table(master))
        if current_table.exists():
            history = (
                history_table.read()
                if history_table.exists()
                else as_initial_version(current_table.read())
            )
            updated_history = add_master_version(
                history, records[master].drop("record_no"), valid_from
            )
            if updated_history is not None:
                history_table.replace(updated_history)
        current_table.replace(records[master])

    run_concurrently(
        spark,
        write_master,
        [master for master, name in MASTER_FILE_NAMES.items() if name in file_counts],
    )
    return records


def load_report(
    spark: SparkSession, warehouse: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the load status and row count of every file in the raw tables' ledgers."""
    store = Warehouse(spark, warehouse)
    ledgers = {name: read_ledger(store, feed) for name, feed in settings.feeds.items()}
    ledgers = {name: ledger for name, ledger in ledgers.items() if ledger is not None}
    if not ledgers:
        raise MissingInput(f"nothing has been loaded into {warehouse}")
    return union_with_label(ledgers, "feed")


def hall_load_report(
    spark: SparkSession, data: Data, warehouse: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the :func:`load_report` for dining halls, plus a 'missing' row for each undelivered report."""
    feed = settings.feeds["swipes"]
    ledger = load_report(spark, warehouse, settings).filter(col("feed") == feed.name)
    gaps = report_missing_files(
        {feed.name: read_landed_files(spark, data, feed.files)}, settings
    )
    missing_files = gaps.select(
        "feed", "site_id", "file_day", lit("missing").alias("status")
    )
    return union_all(
        [ledger.withColumn("file_day", file_day("file_name")), missing_files]
    )


def _load_feed_rows(
    spark: SparkSession, data: Data, warehouse: Warehouse, feed: FileFeed
) -> DataFrame:
    load_feed(
        warehouse, feed, files_to_load(read_landed_files(spark, data, feed.files), feed)
    )
    return _read_loaded_rows(warehouse, feed)


def _read_loaded_rows(warehouse: Warehouse, feed: FileFeed) -> DataFrame:
    return warehouse.table(RAW, feed.table).read().dropna(subset="file_id")
