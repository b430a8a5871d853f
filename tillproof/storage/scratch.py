"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillproof.session import is_local
from tillproof.storage.filesystem import TempDirectory


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillproof-"))
    return sc.getCheckpointDir()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory and read it back. The files are kept until application exit.

    This truncates the lineage and gives the optimizer an accurate size for choosing a join strategy.
    """
    spark = rows.sparkSession
    return _round_trip_parquet(
        spark, rows, TempDirectory(spark, get_checkpoint_dir(spark))
    )


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read the data back in ``spark`` and delete it when the context exits."""
    temp_dir = TempDirectory(spark, get_checkpoint_dir(spark))
    try:
        yield _round_trip_parquet(spark, rows, temp_dir)
    finally:
        temp_dir.remove()


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection on the driver so that executors can delete unreferenced shuffle files."""
    spark._jvm.System.gc()


def _round_trip_parquet(
    spark: SparkSession, rows: DataFrame, temp_dir: TempDirectory
) -> DataFrame:
    path = f"{temp_dir.path}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
