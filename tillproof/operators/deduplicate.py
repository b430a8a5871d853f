"""Deduplication by key, using an aggregate so that duplicates are combined before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tillproof.functions.text import is_true
from tillproof.operators.hashes import find_duplicate_hashes
from tillproof.operators.joins import has_small_files
from tillproof.storage.scratch import materialize

# Maximum number of 64-bit words in the duplicate-key bitmap, which keeps it small enough to broadcast.
MARK_WORDS = 2**20


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], stored: bool = False
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls lowest), with the key's row count as ``copies``.

    Only the keys and ``order_by`` columns are retained, so the result never depends on input order.

    Set ``stored`` if the input is cheap to rescan. For large inputs, an extra job then finds potential
    duplicate keys first, and all other rows skip the sort and shuffle.
    """
    if not stored or rows.isStreaming or has_small_files(rows):
        return _deduplicate_by(F.max, rows, keys, order_by)
    unique_rows, duplicate_candidates = _split_duplicate_candidates(rows, keys)
    deduplicated = _deduplicate_by(F.max, duplicate_candidates, keys, order_by)
    return (
        unique_rows.withColumn("copies", lit(1).cast("bigint"))
        .select(*deduplicated.columns)
        .union(deduplicated)
    )


def get_earliest_rows(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like :func:`get_latest_rows`, but return the earliest row per key."""
    return _deduplicate_by(F.min, rows, keys, order_by)


def _deduplicate_by(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    row_struct = struct(*(name for name in order_by if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(row_struct).alias("_row"), count("*").alias("copies")
    )
    return deduplicated.select(*keys, "_row.*", "copies")


def _split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the input into rows with a guaranteed unique key and potential duplicates.

    Each duplicate hash sets a bit in a bitmap. A unique key that collides with a set bit is a false
    positive, which costs time but does not affect the result.
    """
    key_hash = col("_digest")
    word_index = pmod(shiftright(key_hash, 6), lit(MARK_WORDS))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    hashed = rows.withColumn("_digest", xxhash64(*keys))
    duplicate_hashes = find_duplicate_hashes(hashed, key_hash).toDF("_digest")
    bitmap = materialize(
        duplicate_hashes.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_marks")
        )
    )
    joined = hashed.join(broadcast(bitmap), word_index == col("_word"), "left")
    is_candidate = is_true(col("_marks").bitwiseAND(bit_mask) != 0)
    return joined.filter(~is_candidate), joined.filter(is_candidate)
