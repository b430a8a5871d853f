"""Duplicate detection for large sets of mostly unique hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

# Approximate number of hashes a task buffers before emitting them as a sorted run.
RUN_LENGTH = 2**20
_MIN_RANGES = 256


def find_duplicate_hashes(rows: DataFrame, digest: Column) -> DataFrame:
    """Return each ``digest`` that occurs in more than one row. It must be a non-null 64-bit hash.

    Grouping by nearly unique values gains nothing from partial aggregation, yet passes each value
    through two hash tables and shuffles it as a separate row. Instead, hashes are shuffled in sorted
    blocks, one per hash range. Each run emits at most two copies of a hash, so hot keys cause no skew.
    """
    run_length = RUN_LENGTH
    num_ranges = max(
        _MIN_RANGES, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    bounds = [2**64 * index // num_ranges - 2**63 for index in range(1, num_ranges)]

    def build_sorted_blocks(buffer: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.sort(np.concatenate(buffer))
        hashes = np.concatenate([hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]]])
        blocks = [
            block.tobytes()
            for block in np.split(hashes, np.searchsorted(hashes, bounds))
        ]
        return pa.record_batch(
            {"range": np.arange(num_ranges), "block": blocks}
        ).filter(list(map(bool, blocks)))

    def partition_by_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_count = [], 0
        for batch in batches:
            buffer.append(batch["digest"].to_numpy())
            buffered_count += len(batch)
            if buffered_count >= run_length:
                yield build_sorted_blocks(buffer)
                buffer, buffered_count = [], 0
        if buffered_count:
            yield build_sorted_blocks(buffer)

    def find_duplicates(group: pa.Table) -> pa.Table:
        hashes = np.sort(np.frombuffer(b"".join(group["block"].to_pylist()), np.int64))
        return pa.table({"digest": np.unique(hashes[1:][hashes[1:] == hashes[:-1]])})

    range_blocks = rows.select(digest.alias("digest")).mapInArrow(
        partition_by_range, "range bigint, block binary"
    )
    return range_blocks.groupBy("range").applyInArrow(find_duplicates, "digest bigint")
