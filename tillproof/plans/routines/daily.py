"""Daily load and test job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, when

from tillproof.operators.key_tests import TESTS, count_key_failures
from tillproof.operators.summaries import union_with_label
from tillproof.plans.ingest.loads import STANDARD_FEEDS
from tillproof.plans.ingest.raw_tables import files_to_load, load_feed, raw_table
from tillproof.plans.modeling.models import Model, run_models
from tillproof.plans.modeling.staging import STAGING_KEYS
from tillproof.plans.routines.steps import run_once
from tillproof.session import run_concurrently
from tillproof.settings import DEFAULTS, Settings
from tillproof.sources.landing import read_landed_files
from tillproof.sources.tables import Data
from tillproof.storage.warehouse import RAW, STAGING, Warehouse


def daily_load_and_test(
    spark: SparkSession,
    data: Data,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load landed files into the raw tables, rebuild their models and run the key tests.

    The latest exports overwrite the orders, and new kiosk and payment files are appended. Pre-load row
    counts are checkpointed per day, so a restart reports the same results as an uninterrupted run.
    """
    store = Warehouse(spark, warehouse)
    feeds = [settings.feeds[name] for name in STANDARD_FEEDS]
    files = {
        feed.name: files_to_load(read_landed_files(spark, data, feed.files), feed)
        for feed in feeds
    }
    store.create_datasets(RAW, STAGING)
    tables = {feed.name: raw_table(spark, data, store, feed.table) for feed in feeds}

    def count_rows() -> DataFrame:
        counts = {
            name: table.read().agg(count("*").alias("rows_before"))
            for name, table in tables.items()
        }
        return union_with_label(counts, "feed")

    pre_load_counts = run_once(
        store, f"daily-{settings.today}", "rows_before", count_rows
    )
    run_concurrently(
        spark, lambda feed: load_feed(store, feed, files[feed.name]), feeds
    )

    models = {
        feed.name: Model(f"current_{feed.name}", f"SELECT * FROM {{{feed.table}}}")
        for feed in feeds
    }
    model_outputs = run_models(spark, store.folder(RAW), store, list(models.values()))
    failures = {
        name: count_key_failures(model_outputs[model.name], *STAGING_KEYS[name])
        for name, model in models.items()
    }
    test_results = union_with_label(failures, "feed")
    is_overwritten = col("feed").isin([feed.name for feed in feeds if feed.cumulative])
    return test_results.join(pre_load_counts, "feed").select(
        "feed",
        "rows_before",
        (col("rows") - when(is_overwritten, 0).otherwise(col("rows_before"))).alias(
            "rows_loaded"
        ),
        col("rows").alias("rows_after"),
        col("not_null").alias("null_ids"),
        col("unique").alias("repeated_ids"),
        (greatest(*TESTS) == 0).alias("passed"),
    )
