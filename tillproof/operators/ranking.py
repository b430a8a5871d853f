"""Global row numbers and exact quantiles without a single-partition sort."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    when,
)

from tillproof.storage.scratch import materialize

# monotonically_increasing_id stores the row index in this many low bits, with the partition ID above them.
_POSITION_BITS = 33
# For absolute values below 2^47, there are at most 2^24 blocks of at most 2^24 distinct values each.
_BLOCK_BITS = 24


def number_rows(
    df: DataFrame, order_by: Sequence[Column], position: str, total: str
) -> DataFrame:
    """Add a 1-based global row number (``position``) by ``order_by``, and the row count (``total``).

    Rows are range-partitioned, numbered within each partition and materialized to fix the
    partition bounds. The input partition ID breaks ties, which spreads skewed sort keys over
    many tasks and stays deterministic across task retries.
    """
    ordered = (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    indexed = materialize(ordered.withColumn("_place", monotonically_increasing_id()))
    indexed = indexed.withColumn("_partition", shiftright("_place", _POSITION_BITS))
    partition_sizes = indexed.groupBy("_partition").count()
    offsets = partition_sizes.select(
        "_partition",
        (F.sum("count").over(Window.orderBy("_partition")) - col("count")).alias(
            "_rows_before"
        ),
        F.sum("count").over(Window.partitionBy()).alias(total),
    )
    index_in_partition = col("_place").bitwiseAND(2**_POSITION_BITS - 1)
    # The offsets have one row per partition, so they are safe to broadcast.
    return indexed.join(broadcast(offsets), "_partition").select(
        (col("_rows_before") + index_in_partition + 1).alias(position),
        *df.columns,
        total,
    )


def exact_quantiles(
    df: DataFrame, column: str, fractions: Mapping[str, Fraction]
) -> DataFrame:
    """Return one row of exact quantiles of an integer column, each the value at rank ceil(fraction * n).

    Cumulative value counts are computed first across blocks of consecutive values and then within
    each block. Both windows are bounded by the value range rather than the row count.
    """
    value_counts = (
        df.groupBy(column).count().withColumn("block", shiftright(column, _BLOCK_BITS))
    )
    value_counts = value_counts.filter(col(column).isNotNull())
    blocks = value_counts.groupBy("block").agg(F.sum("count").alias("size"))
    blocks = blocks.select(
        "block",
        (F.sum("size").over(Window.orderBy("block")) - col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy()).alias("total"),
    )
    running_count = col("before") + F.sum("count").over(
        Window.partitionBy("block").orderBy(column)
    )
    cumulative_counts = value_counts.join(blocks, "block").withColumn(
        "reached", running_count
    )

    def compute_quantile(fraction: Fraction) -> Column:
        reaches_rank = (
            col("reached") * fraction.denominator >= col("total") * fraction.numerator
        )
        return F.min(when(reaches_rank, col(column)))

    return cumulative_counts.agg(
        *(
            compute_quantile(fraction).alias(name)
            for name, fraction in fractions.items()
        )
    )
