"""Helpers that control the evaluation and parallelism of expensive per-row parsing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, struct

from tillproof.functions.text import named
from tillproof.storage.filesystem import get_input_size_bytes

_SMALL_INPUT_BYTES = 16 * 2**20
_TINY_INPUT_BYTES = 256 * 2**10


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Like ``withColumns``, but evaluate each expression exactly once per row.

    The optimizer inlines a projected expression into every filter and lambda that references it,
    which repeats the parsing. A generator acts as an optimization barrier, while filters on the
    other columns are still pushed down to the scan.
    """
    temp_cols = {f"_draft_{name}": column for name, column in columns.items()}
    output_struct = struct(
        *(col(temp_name).alias(name) for temp_name, name in zip(temp_cols, columns))
    )
    passthrough_cols = [named(name) for name in rows.columns if name not in columns]
    return rows.withColumns(temp_cols).select(
        *passthrough_cols, inline(array(output_struct))
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition an input of a few compressed megabytes across cores to parallelize parsing.

    Such input is often a single row group, and so a single task. Larger input keeps its scan partitioning.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = get_input_size_bytes(rows, max_files=1)
    if size_bytes is None or not _TINY_INPUT_BYTES < size_bytes <= _SMALL_INPUT_BYTES:
        return rows
    return rows.repartition(min(parallelism, size_bytes // _TINY_INPUT_BYTES + 1))
