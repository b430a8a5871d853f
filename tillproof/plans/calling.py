"""Invoke a job with only the arguments its signature accepts."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillproof.settings import Settings
from tillproof.sources.tables import Data

Job = Callable[..., DataFrame]


def writes_to_warehouse(job: Job) -> bool:
    return "warehouse" in inspect.signature(job).parameters


def call_job(
    job: Job, spark: SparkSession, data: Data, warehouse: str | None, settings: Settings
) -> DataFrame:
    optional_args = {"warehouse": warehouse, "settings": settings}
    job_params = inspect.signature(job).parameters
    return job(
        spark,
        data,
        **{name: value for name, value in optional_args.items() if name in job_params},
    )
