"""Checkpoint a routine's completed steps so that a run can resume."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillproof.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def is_done(warehouse: Warehouse, run: str, step: str) -> bool:
    return warehouse.table(f"runs/{run}", step).exists()


def run_once(
    warehouse: Warehouse, run: str, step: str, action: Callable[[], DataFrame]
) -> DataFrame:
    """Execute a step unless this run has already completed it, and return its stored result.

    An interrupted step is rerun from the start, so it must be idempotent.
    """
    result_table = warehouse.table(f"runs/{run}", step)
    if result_table.exists():
        log.info("%s: %s is already done", run, step)
    else:
        log.info("%s: %s", run, step)
        result_table.replace(action())
    return result_table.read()
