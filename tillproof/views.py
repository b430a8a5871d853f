"""Register tables as views for ad hoc Spark SQL queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillproof.feeds import FEEDS
from tillproof.operators.summaries import union_all
from tillproof.sources.schemas import TABLES
from tillproof.sources.tables import Data, has_table, read_table
from tillproof.storage.warehouse import Warehouse


def register_views(
    spark: SparkSession, data: Data, warehouse_path: str | None = None
) -> list[str]:
    """Register a view for each existing table and return the view names.

    Input tables keep their names, and warehouse tables are named ``<dataset>.<table>``.
    ``feed_readings`` is the union of all feeds, with each row's ID, day and value already parsed.
    """
    views: dict[str, DataFrame] = {
        name: read_table(spark, data, name)
        for name in TABLES
        if has_table(spark, data, name)
    }
    if feeds := [
        feed for feed in FEEDS if feed.table in views and feed.master in views
    ]:
        views["feed_readings"] = union_all(feed.readings(spark, data) for feed in feeds)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return [
        *views,
        *(Warehouse(spark, warehouse_path).attach() if warehouse_path else ()),
    ]
