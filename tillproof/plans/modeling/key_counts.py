"""Approximate distinct order and customer counts for any fiscal week range, using weekly HLL sketches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
    xxhash64,
)

from tillproof.feeds import ORDERS
from tillproof.functions.text import blank_to_null
from tillproof.functions.times import week_start
from tillproof.operators.columns import distinct_sketch
from tillproof.operators.projection import evaluate_once
from tillproof.operators.summaries import union_all
from tillproof.settings import DEFAULTS, Settings
from tillproof.sources.tables import Data, file_scans
from tillproof.storage.scratch import materialize
from tillproof.storage.stored_table import StoredTable
from tillproof.storage.warehouse import MARTS, STAGING, Warehouse

WEEKLY_SKETCHES = "weekly_key_sketches"
FILE_SKETCHES = "file_key_sketches"
COUNTED_KEYS = {"orders": "order_id", "customers": "customer_id"}


def approx_weekly_key_counts(
    spark: SparkSession,
    data: Data,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate distinct orders and customers per fiscal week and cumulatively, from stored sketches.

    Sketches are stored per input file and week. Incremental runs read only new or modified files and
    drop the sketches of deleted files, so the result matches a full refresh however the table changed.
    Orders passed as a DataFrame are fully reprocessed on every run.
    """
    store = Warehouse(spark, warehouse)
    file_table = store.table(STAGING, FILE_SKETCHES)
    weekly_table = store.table(MARTS, WEEKLY_SKETCHES)
    _update_file_sketches(file_table, data, settings)
    past_sketches = file_table.read().filter(
        col("week_start").isNotNull() & col("pending_day").isNull()
    )
    weekly_table.replace(_merge_sketches(past_sketches, "week_start"))

    # An unpartitioned window is safe here because there is only one row per week.
    cumulative_window = Window.orderBy("week_start")
    return weekly_table.read().select(
        "week_start",
        "row_count",
        *(hll_sketch_estimate(name).alias(name) for name in COUNTED_KEYS),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in COUNTED_KEYS
        ),
    )


def estimate_key_counts(
    spark: SparkSession, warehouse: str, first_week: date, last_week: date
) -> DataFrame:
    """Estimate distinct orders and customers for a range of weeks, using only the stored sketches."""
    weekly_sketches = Warehouse(spark, warehouse).table(MARTS, WEEKLY_SKETCHES).read()
    return weekly_sketches.filter(col("week_start").between(first_week, last_week)).agg(
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in COUNTED_KEYS)
    )


def _update_file_sketches(table: StoredTable, data: Data, settings: Settings) -> None:
    """Refresh the per-file sketches, incrementally where possible.

    The table's tag records the calendar settings used to build them. Any change to those settings
    other than ``today`` advancing forces a full rebuild.
    """
    calendar = f"{settings.season_start} {settings.week_start_day}"
    today = str(settings.today)
    stored_calendar, _, last_run_date = (table.tag() or "").rpartition(" ")
    file_fingerprint = xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    if scans := file_scans(table.spark, data, ORDERS.table):
        orders = union_all(scan.withColumn("file", file_fingerprint) for scan in scans)
    else:
        orders = ORDERS.read(table.spark, data).withColumn(
            "file", lit(None).cast("bigint")
        )

    sketches = _build_sketches(orders, settings)
    if scans and stored_calendar == calendar and last_run_date <= today:
        current_files = materialize(orders.select("file").distinct())
        new_files = [
            file
            for (file,) in current_files.join(
                table.read(), "file", "left_anti"
            ).collect()
        ]
        unchanged_sketches = table.read().join(current_files, "file", "left_semi")
        combined = unchanged_sketches.unionByName(
            _build_sketches(orders.filter(col("file").isin(new_files)), settings)
        )
        sketches = _merge_sketches(
            combined, "file", "week_start", _pending_day("pending_day", settings)
        )
    table.replace(sketches, tag=f"{calendar} {today}")


def _build_sketches(orders: DataFrame, settings: Settings) -> DataFrame:
    """Build sketches per file and week. Pre-season and undated orders get a null week, so every file has a row."""
    dated_orders = evaluate_once(orders, day=ORDERS.day())
    with_season_day = dated_orders.withColumn(
        "day", when(col("day") >= settings.season_start, col("day"))
    )
    week = week_start("day", settings.week_start_day).alias("week_start")
    return with_season_day.groupBy("file", week, _pending_day("day", settings)).agg(
        count("*").alias("row_count"),
        *(
            distinct_sketch(blank_to_null(key)).alias(name)
            for name, key in COUNTED_KEYS.items()
        ),
    )


def _merge_sketches(sketches: DataFrame, *keys: Column | str) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.sum("row_count").alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in COUNTED_KEYS),
    )


def _pending_day(date_col: str, settings: Settings) -> Column:
    """Return the date if it is today or later, otherwise null.

    Orders are read only once, so these dates need separate daily sketches until they can be counted.
    """
    return when(col(date_col) >= settings.today, col(date_col)).alias("pending_day")
