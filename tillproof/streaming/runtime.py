"""Shared streaming utilities: file sources, checkpointed queries, and exactly-once table updates."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import StructType

from tillproof.operators.summaries import empty_df, union_all
from tillproof.session import is_local
from tillproof.settings import Settings
from tillproof.sources.landing import BINARY_FILE_SCHEMA, describe_files
from tillproof.sources.schemas import LANDED_FILES_SCHEMA, RAW_TABLES
from tillproof.sources.tables import MissingInput, parquet_path
from tillproof.storage.filesystem import Location
from tillproof.storage.layouts import PartitionSpec
from tillproof.storage.stored_table import StoredTable

# State grows with the number of keys, so store it on disk in RocksDB with changelog checkpointing.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count adds a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_MIN_CLUSTER_PARTITIONS = 200
_STREAM_START_LOCK = threading.Lock()


def stream_raw_table(
    spark: SparkSession, data_dir: str, table_name: str, settings: Settings
) -> DataFrame:
    """Stream a raw table from the beginning, picking up new Parquet files or appended loads."""
    if path := parquet_path(spark, data_dir, table_name):
        return _stream_parquet(spark, path, RAW_TABLES[table_name], settings)
    table = StoredTable(spark, f"{data_dir}/{table_name}")
    if not table.exists():
        raise MissingInput(f"table {table_name} is missing")
    return stream_stored_table(table, settings).select(*RAW_TABLES[table_name].names)


def stream_stored_table(table: StoredTable, settings: Settings) -> DataFrame:
    """Stream a stored table and all committed appends. Overwriting the table requires a new stream."""
    manifest = table.manifest()
    if manifest.layout:
        raise ValueError(
            f"{table.folder.path} takes updates, which a stream can't follow"
        )
    data_dir = table.folder / manifest.home
    data_dir.make_folder()
    paths = [path for path in (manifest.adopted, data_dir.path) if path]
    return union_all(
        _stream_parquet(table.spark, path, manifest.columns, settings) for path in paths
    )


def stream_landed_files(
    spark: SparkSession, data_dir: str, source_name: str, settings: Settings
) -> DataFrame:
    """Stream landed files from the directory or Parquet table ``source_name``."""
    if path := parquet_path(spark, data_dir, source_name):
        return _stream_parquet(spark, path, LANDED_FILES_SCHEMA, settings)
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    recursive_reader = reader.options(
        recursiveFileLookup=True, maxFilesPerTrigger=settings.max_files_per_batch
    )
    return describe_files(
        recursive_reader.load(f"{data_dir}/{source_name}"), source_name
    )


def aggregate_with_new_key_flag(
    stream_df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute running aggregates per key, setting ``is_new`` for keys first seen in the current micro-batch.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a hot
    key can't overload a task. A micro-batch keeps its timestamp when it is replayed.
    """
    timestamped_df = stream_df.withColumn("_batch", current_timestamp())
    return timestamped_df.groupBy(*keys).agg(
        (F.min("_batch") == F.max("_batch")).alias("is_new"), *aggregates
    )


def upsert_stream(
    table: StoredTable,
    updates_df: DataFrame,
    keys: Sequence[str],
    spec: PartitionSpec,
    settings: Settings,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Upsert each micro-batch of ``updates_df`` into the table, and return the table when the stream ends.

    Each batch reads and rewrites only the affected partitions. If ``combine`` is given, updates are
    treated as increments, which it aggregates with the existing rows into one row per key. The table
    records its last batch ID, so replays are idempotent.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if table.tag() == tag:
            # The state store commits only once the batch has been consumed.
            batch_df.write.format("noop").mode("append").save()
        elif combine is None:
            table.upsert(batch_df, keys, spec, tag=tag)
        else:
            table.merge(
                combine(batch_df),
                spec,
                lambda old_df, new_df: combine(old_df.unionByName(new_df)),
                tag=tag,
            )

    run_stream(table, updates_df, upsert_batch, settings)
    return read_or_empty(table, updates_df.schema, combine)


def run_stream(
    table: StoredTable,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    settings: Settings,
) -> None:
    """Run ``process_batch`` on each micro-batch, resuming from the checkpoint in the table's directory."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", (table.folder / "_checkpoint").path)
    if settings.poll_seconds:
        writer = writer.trigger(processingTime=f"{settings.poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    shuffle_options = {
        "spark.sql.shuffle.partitions": str(_get_state_partition_count(table.spark))
    }
    with _temporary_conf_defaults(table.spark, STATE_STORE_OPTIONS | shuffle_options):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def read_or_empty(
    table: StoredTable,
    schema: StructType,
    transform_empty: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read the table, or return an empty DataFrame if it doesn't exist yet."""
    if table.exists():
        return table.read()
    fallback_df = empty_df(table.spark, schema)
    return transform_empty(fallback_df) if transform_empty else fallback_df


def _stream_parquet(
    spark: SparkSession, path: str, schema: StructType, settings: Settings
) -> DataFrame:
    reader = spark.readStream.option("maxFilesPerTrigger", settings.max_files_per_batch)
    root = Location(spark, path)
    if not root.is_folder():
        # The streaming file source treats a plain path as a directory, so use a glob to match a single file.
        parent, _, filename = path.rpartition("/")
        return reader.schema(schema).parquet(f"{parent}/{{{filename}}}")
    if set(_discover_partition_columns(root)).isdisjoint(schema.names):
        return reader.schema(schema).option("recursiveFileLookup", True).parquet(path)
    partitioned_schema = spark.read.schema(schema).parquet(path).schema
    return reader.schema(partitioned_schema).parquet(path).select(*schema.names)


def _discover_partition_columns(folder: Location) -> Iterator[str]:
    while subfolder := next(
        (
            name
            for name in folder.names()
            if "=" in name and (folder / name).is_folder()
        ),
        None,
    ):
        yield subfolder.partition("=")[0]
        folder = folder / subfolder


def _get_state_partition_count(spark: SparkSession) -> int:
    """Return the state partition count: one per core, with a minimum on clusters.

    The checkpoint fixes this count permanently, and a cluster that is still starting may report too few cores.
    """
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, _MIN_CLUSTER_PARTITIONS)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``options`` that aren't already set on the session.

    A streaming query copies the session config when it starts, so they can be unset afterwards.
    """
    with _STREAM_START_LOCK:
        unset_keys = [key for key in options if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, options[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
