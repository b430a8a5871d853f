"""Profiling of the manually maintained master tables, which don't grow with transaction volume."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    split,
    trim,
)

from tillproof.functions.numbers import percent, whole_number
from tillproof.functions.text import is_blank, is_filled, is_true
from tillproof.operators.joins import null_safe_join_condition
from tillproof.operators.summaries import union_with_label, unpivot_structs
from tillproof.sources.tables import Data, read_table

TENDERS = ("meal_plan", "dining_points", "convenience_points", "cash", "credit")


def tender_acceptance(spark: SparkSession, data: Data) -> DataFrame:
    """Return one row per location and tender type, with the acceptance rate for the location's category."""
    flags = {tender: {"accepted": col(f"accepts_{tender}")} for tender in TENDERS}
    tenders = unpivot_structs(
        read_table(spark, data, "locations"), "tender", flags, "location_id", "category"
    )
    category_window = Window.partitionBy("category", "tender")
    accept_pct = percent(
        count_if("accepted").over(category_window), count("*").over(category_window)
    )
    return tenders.select(
        "location_id",
        "tender",
        "category",
        "accepted",
        accept_pct.alias("category_accept_pct"),
    )


def allergen_and_diet_counts(spark: SparkSession, data: Data) -> DataFrame:
    """Count distinct products per location type and allergen or dietary tag."""
    products = read_table(spark, data, "products")
    tag_columns = {
        "allergen": {"tags": col("allergens")},
        "diet": {"tags": col("dietary_tags")},
    }
    tag_lists = unpivot_structs(
        products, "kind", tag_columns, "location_type", "product_id"
    )
    tags = tag_lists.select(
        "*", explode(split("tags", r"\|")).alias("piece")
    ).withColumn("tag", trim("piece"))
    by_tag = tags.filter(is_filled("tag")).groupBy("location_type", "kind", "tag")
    tag_counts = by_tag.agg(count_distinct("product_id").alias("product_count")).alias(
        "counts"
    )
    outlet_totals = (
        products.groupBy("location_type")
        .agg(count_distinct("product_id").alias("range"))
        .alias("outlets")
    )
    return tag_counts.join(
        outlet_totals, null_safe_join_condition("counts", "outlets", ["location_type"])
    ).select("counts.*", percent("product_count", "range").alias("pct_of_outlet"))


def master_data_defects(spark: SparkSession, data: Data) -> DataFrame:
    """Find defects in the product and location master tables that would distort joins and aggregates."""

    def is_duplicate(column: str) -> Column:
        return is_filled(column) & (count("*").over(Window.partitionBy(column)) > 1)

    product_checks = {
        "repeated_id": count("*").over(Window.partitionBy("product_id")) > 1,
        "blank_name": is_blank("product_name"),
        "bad_price": ~is_true(col("base_price") >= 0),
        "bad_calories": is_filled("calories") & ~is_true(whole_number("calories") >= 0),
    }
    location_checks = {
        "blank_name": is_blank("location_name"),
        "repeated_name": is_duplicate("location_name"),
        "unknown_tender": greatest(
            *(col(f"accepts_{tender}").isNull() for tender in TENDERS)
        ),
    }
    defects = {
        "products": _count_defects(
            read_table(spark, data, "products"), "product_id", product_checks
        ),
        "locations": _count_defects(
            read_table(spark, data, "locations"), "location_id", location_checks
        ),
    }
    return union_with_label(defects, "table_name")


def _count_defects(
    master_df: DataFrame, key: str, checks: Mapping[str, Column]
) -> DataFrame:
    flagged = master_df.select(
        col(key).alias("record_id"),
        *(condition.alias(name) for name, condition in checks.items()),
    )
    defects = flagged.unpivot("record_id", list(checks), "defect", "applies").filter(
        "applies"
    )
    return defects.groupBy("record_id", "defect").agg(count("*").alias("affected_rows"))
