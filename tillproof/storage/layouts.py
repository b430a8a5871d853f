"""Partition specs for stored tables that receive updates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    coalesce,
    floor,
    lit,
    regexp_extract,
    unix_date,
)

_MAX_ID_RANGES = 10_000


@dataclass(frozen=True)
class PartitionSpec:
    """A named partitioning scheme.

    ``number`` computes a row's partition number and may be null. A table written under a different
    spec ``name`` is repartitioned on the next merge.
    """

    name: str
    number: Column

    @property
    def label(self) -> Column:
        return coalesce(self.number.cast("bigint").cast("string"), lit("none"))

    def labels(self, df: DataFrame) -> set[str]:
        """Return the distinct partition labels of the rows in ``df``."""
        return {label for (label,) in df.select(self.label).distinct().collect()}


def partition_by_days(
    name: str, date_col: Column, days_per_partition: int
) -> PartitionSpec:
    """Partition by date ranges of ``days_per_partition`` days."""
    return PartitionSpec(
        f"{name} by {days_per_partition} days",
        floor(unix_date(date_col) / days_per_partition),
    )


def partition_by_id_range(id_col: str, range_size: int) -> PartitionSpec:
    """Partition by ranges of an ID's numeric suffix, so that recent IDs are co-located."""
    id_suffix = regexp_extract(id_col, r"([0-9]{1,18})\z", 1).try_cast("bigint")
    return PartitionSpec(
        f"{id_col} by {range_size} ids",
        call_function("div", id_suffix, lit(range_size)) % _MAX_ID_RANGES,
    )
