"""Read landed files into a DataFrame with one row per file: IDs, name, arrival time and full content.

Files are the unit of parallelism. They are read from a folder, or from a Parquet table that compacts
many small files. In a folder, the IDs come from ``site_id=<n>`` and ``file_id=<n>`` partition directories::

    kiosk_files/site_id=12/file_id=9041/kiosk_2026_02_03.json

Without them, the site ID is 0 and the file ID is derived from the path so that IDs increase with the file date.
Landed files are immutable: a correction arrives as a new file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract,
    shiftleft,
    substring_index,
    unix_date,
    xxhash64,
)

from tillproof.functions.times import file_day
from tillproof.operators.projection import repartition_if_small
from tillproof.operators.summaries import empty_df
from tillproof.session import is_local
from tillproof.sources.schemas import LANDED_FILES_SCHEMA
from tillproof.sources.tables import Data, parquet_path
from tillproof.storage.filesystem import Location, to_arrow_uri

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_PATH_HASH_BITS = 46
_HIDDEN_PATH_PATTERN = re.compile(r"/(\.|_[^/=]*(/|$))")
# Metadata and temporary files that file systems and writers create alongside the data files.
_METADATA_FILE_PATTERN = re.compile(
    r"/(_SUCCESS|_(common_)?metadata|_(started|committed)_[0-9]+|\.DS_Store|\.[^/]*\.crc|[^/]*\._COPYING_)$"
    r"|/(_temporary|_spark_metadata)/"
)


def read_landed_files(spark: SparkSession, data: Data, name: str) -> DataFrame:
    """Read the files in the folder or table ``name``, or return an empty DataFrame if it does not exist."""
    if isinstance(data, Mapping):
        return data[name] if name in data else empty_df(spark, LANDED_FILES_SCHEMA)
    if path := parquet_path(spark, data, name):
        return spark.read.schema(LANDED_FILES_SCHEMA).parquet(path)
    folder = Location(spark, f"{data}/{name}")
    if not folder.exists():
        return empty_df(spark, LANDED_FILES_SCHEMA)
    binary_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder.path)
    )
    return describe_files(
        binary_df.unionByName(
            _read_hidden_and_empty_files(folder), allowMissingColumns=True
        ),
        name,
    )


def read_for_parsing(spark: SparkSession, data: Data, name: str) -> DataFrame:
    """Call :func:`read_landed_files` and repartition small inputs, for jobs that parse every file."""
    return repartition_if_small(read_landed_files(spark, data, name))


def describe_files(binary_df: DataFrame, folder_name: str) -> DataFrame:
    """Convert a batch or streaming ``binaryFile`` scan to the landed files schema."""
    path = substring_index("path", f"/{folder_name}/", -1)
    file_name = substring_index("path", "/", -1)
    epoch_day = coalesce(unix_date(file_day(file_name)), lit(0)).cast("bigint")
    derived_id = shiftleft(epoch_day, _PATH_HASH_BITS) + pmod(
        xxhash64(path), lit(2**_PATH_HASH_BITS)
    )
    return binary_df.select(
        coalesce(_partition_value(path, "file_id"), derived_id).alias("file_id"),
        coalesce(_partition_value(path, "site_id"), lit(0)).alias("site_id"),
        file_name.alias("file_name"),
        col("modificationTime").alias("arrived_at"),
        make_valid_utf8(col("content").cast("string")).alias("content"),
    )


def _partition_value(path: Column, name: str) -> Column:
    return regexp_extract(path, f"(?:^|/){name}=([0-9]+)/", 1).try_cast("bigint")


def _read_hidden_and_empty_files(folder: Location) -> DataFrame:
    """Read the files that Spark's scan skips: empty files and those whose name starts with '_' or '.'.

    One task lists the folder, and its subfolders are then listed in parallel.
    """
    root = folder.uri()
    metadata_re = _METADATA_FILE_PATTERN
    hidden_re = _HIDDEN_PATH_PATTERN
    uri = to_arrow_uri(root)

    def list_folders(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = fs.FileSystem.from_uri(uri)
        subfolders = [
            entry.path
            for entry in filesystem.get_file_info(fs.FileSelector(base))
            if not entry.is_file
        ]
        yield pa.record_batch({"folder": [base, *subfolders]})

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = fs.FileSystem.from_uri(uri)
        for dir_path in (
            path for batch in batches for path in batch["folder"].to_pylist()
        ):
            for entry in filesystem.get_file_info(
                fs.FileSelector(
                    dir_path, allow_not_found=True, recursive=dir_path != base
                )
            ):
                path = entry.path.removeprefix(base)
                if (
                    entry.is_file
                    and (not entry.size or hidden_re.search(path))
                    and not metadata_re.search(path)
                ):
                    with filesystem.open_input_file(entry.path) as source:
                        content = source.read()
                    arrived_at = pa.array(
                        [entry.mtime_ns // 10**6 * 1000], pa.timestamp("us", "UTC")
                    )
                    yield pa.record_batch(
                        {
                            "path": [root + path],
                            "modificationTime": arrived_at,
                            "content": [content],
                        }
                    )

    spark = folder.spark
    folders_df = spark.range(1, numPartitions=1).mapInArrow(
        list_folders, "folder string"
    )
    repartitioned_df = folders_df.repartition(
        1 if is_local(spark) else spark.sparkContext.defaultParallelism
    )
    return repartitioned_df.mapInArrow(
        read_files, "path string, modificationTime timestamp, content binary"
    )
