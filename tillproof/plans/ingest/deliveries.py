"""File delivery monitoring: arrival delays, duplicate deliveries and schema drift."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    arrays_overlap,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    lit,
    size,
    unix_seconds,
    when,
)

from tillproof.functions.numbers import percent
from tillproof.functions.text import fingerprint
from tillproof.functions.times import SECONDS_PER_HOUR, file_day, local_midnight
from tillproof.operators.projection import evaluate_once, repartition_if_small
from tillproof.operators.summaries import union_with_label, unpivot_structs
from tillproof.settings import DEFAULTS, FileFeed, Settings
from tillproof.sources.landing import read_landed_files
from tillproof.sources.records import with_field_names
from tillproof.sources.tables import Data


def file_arrival_delays(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report delivery timeliness per site and feed. Only file names and arrival times are read.

    A day's delay is measured from local midnight at the end of that day to its first file's arrival.
    """
    files = _read_per_feed(
        spark,
        data,
        settings,
        lambda df, _: df.select("site_id", "file_name", "arrived_at"),
    )
    dated_files = evaluate_once(files, day=file_day("file_name")).dropna(subset="day")
    first_arrivals = dated_files.groupBy("feed", "site_id", "day").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    day_end = local_midnight(date_add("day", 1), settings.time_zone)
    delay_hours = (
        unix_seconds("arrived_at") - unix_seconds(day_end)
    ) / SECONDS_PER_HOUR
    is_late = delay_hours > settings.file_deadline_hours
    return first_arrivals.groupBy("feed", "site_id").agg(
        count("*").alias("days_sent"),
        count_if(is_late).alias("late_days"),
        percent(count_if(~is_late), count("*")).alias("on_time_pct"),
        F.max(delay_hours).alias("max_delay_hours"),
    )


def resent_files(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find file names that a site sent more than once, which an append load would double-count.

    ``versions`` is 1 for identical resends and higher for corrections. Content is hashed before the shuffle.
    """

    def hash_content(df: DataFrame, _: FileFeed) -> DataFrame:
        return df.select(
            "site_id", "file_name", "arrived_at", fingerprint("content").alias("digest")
        )

    file_keys = ["feed", "site_id", "file_name"]
    versions = (
        _read_per_feed(spark, data, settings, hash_content)
        .groupBy(*file_keys, "digest")
        .agg(
            count("*").alias("deliveries"),
            F.min("arrived_at").alias("first"),
            F.max("arrived_at").alias("last"),
        )
    )
    delivery_stats = versions.groupBy(*file_keys).agg(
        F.sum("deliveries").alias("deliveries"),
        count("*").alias("versions"),
        F.min("first").alias("first_arrived_at"),
        F.max("last").alias("last_arrived_at"),
    )
    return delivery_stats.filter(col("deliveries") > 1)


def landed_schema_drift(
    spark: SparkSession, data: Data, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report CSV columns and JSON keys that differ between landed files and their feed's declared schema.

    A load silently drops 'unexpected' fields and fills 'absent' ones with nulls. A file with only
    undeclared fields counts once as 'unrecognized'. Malformed files have no fields and are excluded.
    """

    def detect_drift(df: DataFrame, feed: FileFeed) -> DataFrame:
        expected_fields = lit(list(feed.columns.values()))
        is_recognized = arrays_overlap("field_names", expected_fields)

        def if_recognized(fields: Column) -> dict[str, Column]:
            return {"fields": when(is_recognized, fields)}

        cases = {
            "unexpected": if_recognized(array_except("field_names", expected_fields)),
            "absent": if_recognized(array_except(expected_fields, "field_names")),
            "unrecognized": {
                "fields": when(~is_recognized, array(lit(None).cast("string")))
            },
        }
        files = with_field_names(repartition_if_small(df), feed).filter(
            size("field_names") > 0
        )
        return unpivot_structs(files, "drift", cases, "site_id", "file_name")

    drifted_fields = _read_per_feed(spark, data, settings, detect_drift).withColumn(
        "field", explode("fields")
    )
    return (
        drifted_fields.withColumn("day", file_day("file_name"))
        .groupBy("feed", "drift", "field")
        .agg(
            count("*").alias("files"),
            count_distinct("site_id").alias("sites"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )


def _read_per_feed(
    spark: SparkSession,
    data: Data,
    settings: Settings,
    transform: Callable[[DataFrame, FileFeed], DataFrame],
) -> DataFrame:
    feeds = settings.feeds.values()
    return union_with_label(
        {
            feed.name: transform(read_landed_files(spark, data, feed.files), feed)
            for feed in feeds
        },
        "feed",
    )
