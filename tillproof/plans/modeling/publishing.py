"""Publish raw tables, master tables and models under names that persist across processes."""

from __future__ import annotations

from dataclasses import replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from tillproof.operators.summaries import combine_summaries, union_with_label
from tillproof.plans.ingest.loads import load_kiosk_files
from tillproof.plans.ingest.raw_tables import master_table, raw_table
from tillproof.plans.modeling.models import Model, read_project, run_models
from tillproof.plans.routines.steps import run_once
from tillproof.session import run_concurrently, run_actions_concurrently
from tillproof.settings import DEFAULTS, Settings
from tillproof.sources.schemas import RAW_TABLES, TABLES
from tillproof.sources.tables import Data
from tillproof.storage.warehouse import RAW, STAGING, Warehouse
from tillproof.streaming.runtime import stream_stored_table, read_or_empty, run_stream

KEYED_KIOSK = Model(
    "keyed_kiosk", "SELECT * FROM {kiosk_txns} WHERE transaction_id IS NOT NULL"
)
ID_COLUMNS = {
    **{f"{RAW}.{name}": schema.names[0] for name, schema in TABLES.items()},
    f"{STAGING}.base_orders": "order_id",
    f"{STAGING}.keyed_orders": "order_id",
    f"{STAGING}.keyed_kiosk": "transaction_id",
}
# Only one warehouse can be attached to a Spark application's catalog at a time.
_CATALOG_LOCK = Lock()


def publish_warehouse(
    spark: SparkSession,
    data: Data,
    warehouse: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish raw tables, master tables and models, load the kiosk files, and check visibility to readers.

    Returns one row per table or view, with its row count before the daily load and the row and distinct
    id counts queried by name from a new session afterwards. ``streamed_rows`` counts the rows received by a
    stream that reads the raw kiosk table from the beginning, stops before the load and resumes after it.
    """
    store = Warehouse(spark, warehouse)
    store.create_datasets(RAW, STAGING)
    initializers = {
        name: raw_table if name in RAW_TABLES else master_table for name in TABLES
    }
    run_concurrently(
        spark, lambda name: initializers[name](spark, data, store, name), TABLES
    )
    model_dfs = run_models(
        spark, store.folder(RAW), store, [*read_project(), KEYED_KIOSK]
    )

    def count_rows() -> DataFrame:
        relations = {f"{RAW}.{name}": store.table(RAW, name).read() for name in TABLES}
        relations |= {f"{STAGING}.{name}": df for name, df in model_dfs.items()}
        counts = {
            name: df.agg(count("*").alias("rows_before"))
            for name, df in relations.items()
        }
        return union_with_label(counts, "object_name")

    def get_baseline_counts() -> DataFrame:
        return run_once(store, f"publish-{settings.today}", "rows_before", count_rows)

    run_actions_concurrently(
        spark, get_baseline_counts, lambda: _drain_kiosk_stream(store, settings)
    )
    load_kiosk_files(spark, data, store.root, settings)
    streamed_rows = _drain_kiosk_stream(store, settings)
    streamed_counts = streamed_rows.agg(
        lit(f"{RAW}.kiosk_txns").alias("object_name"), count("*").alias("streamed_rows")
    )
    summary = combine_summaries(
        get_baseline_counts(),
        _count_in_new_session(store),
        streamed_counts,
        keys=["object_name"],
    )
    return summary.select(
        "object_name",
        "kind",
        "rows_before",
        "rows_after",
        "distinct_ids",
        "streamed_rows",
    )


def _drain_kiosk_stream(store: Warehouse, settings: Settings) -> DataFrame:
    """Stream the raw kiosk table until caught up, and return all rows written to the sink so far."""
    sink = store.table("followers", "kiosk_txns")
    sales_stream = stream_stored_table(store.table(RAW, "kiosk_txns"), settings).select(
        "transaction_id", "file_id", "record_no"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if sink.tag() != f"batch-{batch_id}":
            sink.append(batch, tag=f"batch-{batch_id}")

    run_stream(sink, sales_stream, write_batch, replace(settings, poll_seconds=0))
    return read_or_empty(sink, sales_stream.schema)


def _count_in_new_session(store: Warehouse) -> DataFrame:
    session = store.spark.newSession()
    with _CATALOG_LOCK:
        relation_types = Warehouse(session, store.root).attach()
        counts = {
            name: session.table(name).agg(
                lit(relation_types[name]).alias("kind"),
                count("*").alias("rows_after"),
                count_distinct(key).alias("distinct_ids"),
            )
            for name, key in ID_COLUMNS.items()
        }
    return store.spark.createDataFrame(
        union_with_label(counts, "object_name").toArrow()
    )
