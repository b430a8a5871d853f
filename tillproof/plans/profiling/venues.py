"""Profiling of venue name variants in orders and their mapping to locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, struct, when

from tillproof.feeds import ORDERS
from tillproof.functions.text import fingerprint, is_filled, venue_key
from tillproof.operators.components import connected_components
from tillproof.operators.joins import flag_matches, join_lookup, check_against_master
from tillproof.operators.spelling import fuzzy_match_names, find_single_edit_pairs
from tillproof.sources.tables import Data, read_table
from tillproof.storage.scratch import materialize
from tillproof.storage.warehouse import MARTS, Warehouse


def venue_master_check(spark: SparkSession, data: Data) -> DataFrame:
    """Count orders per raw venue name and flag whether the name exactly matches a location name."""
    match_results = check_against_master(
        ORDERS.read(spark, data),
        "venue",
        read_table(spark, data, "locations"),
        "location_name",
    )
    in_master = when(col("matched"), "IN MASTER").otherwise("NOT IN MASTER")
    return match_results.select(
        "venue", col("rows").alias("order_count"), in_master.alias("in_master")
    )


def venue_name_variants(spark: SparkSession, data: Data) -> DataFrame:
    """Return each raw venue name with its normalised key and the number of ``variants`` sharing that key."""
    venue_counts = _count_orders_by_spelling(spark, data)
    variant_counts = venue_counts.groupBy("venue_key").agg(count("*").alias("variants"))
    return join_lookup(venue_counts, variant_counts, "venue_key").select(
        "venue",
        "venue_key",
        "order_count",
        coalesce("variants", lit(1)).alias("variants"),
    )


def venue_alias_suggestions(
    spark: SparkSession, data: Data, warehouse: str | None = None, max_distance: int = 3
) -> DataFrame:
    """Suggest a location for each venue name missing from the master, and publish the alias table.

    ``method`` is 'code' if the name matches a location ID, 'name' if its normalised key is within
    ``max_distance`` edits of a location name's key, and 'none' otherwise.
    """
    locations = read_table(spark, data, "locations")
    venue_counts = _count_orders_by_spelling(spark, data).filter(is_filled("venue"))
    unmatched = flag_matches(
        venue_counts, "venue", locations, "location_name", "known"
    ).filter(~col("known"))

    location_codes = locations.groupBy(venue_key("location_id").alias("venue_key")).agg(
        F.min("location_id").alias("code")
    )
    location_names = locations.filter(is_filled("location_name")).select(
        col("location_id").alias("id"), venue_key("location_name").alias("name")
    )
    fuzzy_matches = fuzzy_match_names(
        unmatched.select(col("venue_key").alias("text")), location_names, max_distance
    )
    venues_with_code = join_lookup(unmatched, location_codes, "venue_key")
    match_results = join_lookup(
        venues_with_code,
        fuzzy_matches.withColumnRenamed("text", "venue_key"),
        "venue_key",
    )
    is_code_match = col("code").isNotNull()
    suggestions = match_results.select(
        "venue",
        "order_count",
        coalesce("code", "id").alias("location_id"),
        when(is_code_match, "code")
        .when(col("id").isNotNull(), "name")
        .otherwise("none")
        .alias("method"),
        when(is_code_match, 0).otherwise(col("distance")).alias("distance"),
    )
    return Warehouse(spark, warehouse).publish(MARTS, "venue_aliases", suggestions)


def venue_spelling_clusters(
    spark: SparkSession, data: Data, min_length: int = 10
) -> DataFrame:
    """Cluster venue names into connected components, linking keys that are one edit apart.

    Each cluster's most frequent spelling is its canonical name. Keys shorter than ``min_length``
    must match exactly; otherwise all location IDs would merge into one cluster.
    """
    venue_counts = (
        _count_orders_by_spelling(spark, data)
        .filter(is_filled("venue"))
        .withColumn("node", fingerprint("venue_key"))
    )
    long_keys = (
        venue_counts.filter(length("venue_key") >= min_length)
        .select("venue_key")
        .distinct()
    )
    components = connected_components(find_single_edit_pairs(long_keys, "venue_key"))
    cluster_members = join_lookup(venue_counts, components, "node").withColumn(
        "family", coalesce("root", "node")
    )
    clusters = cluster_members.groupBy("family").agg(
        F.min(struct(-col("order_count"), "venue")).venue.alias("standard_venue"),
        count("*").alias("family_size"),
        F.sum("order_count").alias("family_orders"),
    )
    return join_lookup(cluster_members, clusters, "family").select(
        "venue", "order_count", "standard_venue", "family_size", "family_orders"
    )


def _count_orders_by_spelling(spark: SparkSession, data: Data) -> DataFrame:
    """Count orders per raw venue name, materializing the result so the table is scanned only once."""
    counts = (
        ORDERS.read(spark, data).groupBy("venue").agg(count("*").alias("order_count"))
    )
    return materialize(counts.withColumn("venue_key", venue_key("venue")))
