"""Preview the changes from loading a new version of the master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat_ws,
    lit,
    size,
    struct,
    when,
)

from tillproof.feeds import KIOSK, ORDERS, SWIPES, with_location_id
from tillproof.operators.joins import join_lookup
from tillproof.operators.summaries import row_count, union_with_label, union_all
from tillproof.sources.masters import parse_master, read_master_files
from tillproof.sources.schemas import MASTER_TABLES
from tillproof.sources.tables import Data, read_table


def master_edition_changes(spark: SparkSession, data: Data) -> DataFrame:
    """Report the records that loading the master files would add, remove or change.

    ``feed_rows`` counts the order, kiosk and swipe rows that currently reference the record and would
    be orphaned or reinterpreted. Duplicate ids resolve to the row that sorts highest. A master table
    is skipped if its file is missing or has no records.
    """
    files = read_master_files(spark, data)
    diffs = {
        master: _diff_versions(
            read_table(spark, data, master), parse_master(files, master), *schema.names
        )
        for master, schema in MASTER_TABLES.items()
    }
    changes = join_lookup(
        union_with_label(diffs, "table_name"),
        _count_feed_references(spark, data),
        "table_name",
        "record_id",
    )
    return changes.fillna(0, "feed_rows")


def _diff_versions(
    current: DataFrame, incoming: DataFrame, key: str, *fields: str
) -> DataFrame:
    combined = union_all(
        df.select(col(key).alias("record_id"), struct(*fields).alias(side))
        for side, df in (("old", current), ("new", incoming))
    )
    record_pairs = combined.groupBy("record_id").agg(
        F.max("old").alias("old"), F.max("new").alias("new")
    )
    old, new = col("old"), col("new")
    # Treat '' and null as equal because CSV cannot distinguish them.
    field_diffs = [
        when(
            concat_ws("", old[field].cast("string"))
            != concat_ws("", new[field].cast("string")),
            field,
        )
        for field in fields
    ]
    in_both = old.isNotNull() & new.isNotNull()
    diffs = record_pairs.withColumn(
        "changed_fields", when(in_both, array_compact(array(*field_diffs)))
    )
    change_type = (
        when(old.isNull(), "added")
        .when(new.isNull() & (row_count(incoming) > 0), "removed")
        .when(size("changed_fields") > 0, "changed")
    )
    return diffs.select(
        "record_id", change_type.alias("change"), "changed_fields"
    ).dropna(subset="change")


def _count_feed_references(spark: SparkSession, data: Data) -> DataFrame:
    """Count the feed rows that reference each location and meal plan."""
    orders = ORDERS.read(spark, data)
    venue_counts = with_location_id(
        orders.groupBy("venue").count(), read_table(spark, data, "locations")
    )
    counts = [
        ("locations", venue_counts.select("location_id", "count")),
        ("locations", KIOSK.read(spark, data).groupBy("kiosk_id").count()),
        ("meal_plans", orders.groupBy("meal_plan_id").count()),
        ("meal_plans", SWIPES.read(spark, data).groupBy("plan_id").count()),
    ]
    combined = union_all(
        df.toDF("record_id", "rows").withColumn("table_name", lit(name))
        for name, df in counts
    )
    return combined.groupBy("table_name", "record_id").agg(
        F.sum("rows").alias("feed_rows")
    )
