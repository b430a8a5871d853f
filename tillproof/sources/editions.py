"""Version master data, which changes from year to year, so rows are checked against the version valid on their date.

The ``<master>_editions`` table stores a full snapshot of each version with its effective date. It
exists only after the master has changed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillproof.functions.times import utc_date
from tillproof.sources.tables import Data, has_table, read_as_stored, read_table

VALID_FROM = "valid_from"
_MIN_VALID_FROM = date(1900, 1, 1)


def editions_table(master: str) -> str:
    return f"{master}_editions"


def read_master_versions(spark: SparkSession, data: Data, master: str) -> DataFrame:
    """Read all versions of a master table, or the table itself if it has no version history."""
    name = editions_table(master)
    return (
        read_as_stored(spark, data, name)
        if has_table(spark, data, name)
        else read_table(spark, data, master)
    )


def as_initial_version(master: DataFrame) -> DataFrame:
    return master.withColumn(VALID_FROM, lit(_MIN_VALID_FROM))


def add_master_version(
    versions_df: DataFrame, snapshot_df: DataFrame, valid_from: date
) -> DataFrame | None:
    """Return the history with the snapshot effective from ``valid_from`` on, or None if it equals the latest version."""
    (latest_valid_from,) = versions_df.agg(F.max(VALID_FROM)).first()
    current_df = versions_df.filter(col(VALID_FROM) == lit(latest_valid_from)).select(
        *snapshot_df.columns
    )
    if (
        current_df.exceptAll(snapshot_df)
        .union(snapshot_df.exceptAll(current_df))
        .isEmpty()
    ):
        return None
    earlier_df = versions_df.filter(col(VALID_FROM) < valid_from).select(
        *snapshot_df.columns, VALID_FROM
    )
    return earlier_df.union(snapshot_df.withColumn(VALID_FROM, lit(valid_from)))


def version_join_key(
    df: DataFrame, event_date: Column, master: DataFrame
) -> dict[str, Column]:
    """Return the extra join key that matches rows to their master version, or an empty dict if unversioned.

    A row is treated as at least one day older than its load date, regardless of its event date.
    Rows without a load time are assigned to the initial version.
    """
    if VALID_FROM not in master.columns:
        return {}
    first, *later = sorted(
        day for (day,) in master.select(VALID_FROM).distinct().collect()
    ) or [_MIN_VALID_FROM]
    effective_date = lit(first)
    if "loaded_at" in df.columns:
        for valid_from in later:
            is_effective = (utc_date("loaded_at") > valid_from) & coalesce(
                event_date >= valid_from, lit(True)
            )
            effective_date = when(is_effective, lit(valid_from)).otherwise(
                effective_date
            )
    return {VALID_FROM: effective_date}
