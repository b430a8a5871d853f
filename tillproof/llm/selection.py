"""Apply selection decisions computed on a narrow projection back to the full document rows.

The join key is ``doc_id`` plus ``mark``, a hash of the columns that the decision depends on, so a
decision matches the right row even when ids are null or duplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    min_by,
    struct,
    xxhash64,
)

from tillproof.functions.text import named
from tillproof.operators.joins import broadcast_if_small
from tillproof.storage.scratch import materialize


def dedup_sort_key() -> Column:
    """Return a total-order sort key over ``doc_id``, ``mark`` and a unique ``row``: ids ascending, nulls last."""
    return struct(col("doc_id").isNull().alias("nameless"), "doc_id", "mark", "row")


def replicate_documents(
    docs: DataFrame,
    id_column: str,
    content_hash: Column,
    decisions: DataFrame,
    num_copies: Column,
) -> DataFrame:
    """Repeat each document, with all its columns, ``num_copies`` times as evaluated on its row of ``decisions``.

    Only decisions that change the row count are joined, so the texts aren't shuffled while that set is
    small enough to broadcast. Rows with the same id and content hash split their total copies.
    """
    totals = decisions.groupBy("doc_id", "mark").agg(
        count("*").alias("rows"), F.sum(num_copies).alias("copies")
    )
    changes = materialize(totals.filter(col("rows") != col("copies")))
    wrapped = docs.select(
        struct("*").alias("document"),
        named(id_column).cast("long").alias("own_id"),
        content_hash.alias("own_mark"),
    )
    join_condition = col("own_id").eqNullSafe(col("doc_id")) & (
        col("own_mark") == col("mark")
    )
    copies_per_row = coalesce(expr("copies div rows"), lit(1))
    replicated = unwrap_documents(
        wrapped.join(broadcast_if_small(changes), join_condition, "left"),
        copies_per_row,
    )

    remainders = changes.withColumn("rest", col("copies") % col("rows")).filter(
        col("rest") > 0
    )
    if remainders.isEmpty():
        return replicated
    return replicated.union(
        unwrap_deduplicated(
            wrapped.join(broadcast_if_small(remainders), join_condition), col("rest")
        )
    )


def unwrap_deduplicated(wrapped: DataFrame, num_copies: Column) -> DataFrame:
    """Deduplicate deterministically on ``doc_id`` and ``mark``, then apply :func:`unwrap_documents`."""
    grouped = wrapped.groupBy("doc_id", "mark", num_copies.alias("times"))
    deduplicated = grouped.agg(
        min_by("document", xxhash64(col("document").cast("string"))).alias("document")
    )
    return unwrap_documents(deduplicated, col("times"))


def unwrap_documents(wrapped: DataFrame, num_copies: Column) -> DataFrame:
    """Expand the ``document`` struct into columns, repeating each row ``num_copies`` times."""
    return wrapped.select(
        "document", explode(array_repeat(lit(0), num_copies.cast("int")))
    ).select("document.*")
