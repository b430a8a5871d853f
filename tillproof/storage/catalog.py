"""Register stored tables and views in Spark's session catalog, which needs no external metastore.

A stored table is registered as a view over its current data directories. Dropping the view never deletes data.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

from tillproof.storage.stored_table import StoredTable

log = logging.getLogger(__name__)

_DATASET_OWNER_MARKER = "dataset of a tillproof warehouse"


def claim_datasets(
    spark: SparkSession, datasets: Iterable[str], catalog_dir: str
) -> None:
    """Ensure each dataset has a catalog schema, and drop any views already in it.

    If a schema exists but was not created by tillproof, leave it untouched and raise ValueError.
    """
    for dataset in datasets:
        if not spark.catalog.databaseExists(dataset):
            location = _quote_literal(f"{catalog_dir}/{dataset}")
            spark.sql(
                f"CREATE SCHEMA {_quote_identifier(dataset)} COMMENT {_quote_literal(_DATASET_OWNER_MARKER)} LOCATION {location}"
            )
        elif spark.catalog.getDatabase(dataset).description != _DATASET_OWNER_MARKER:
            raise ValueError(
                f"the catalog already has a schema {dataset} that is no warehouse's"
            )
        for view in (
            spark.sql(f"SHOW VIEWS IN {_quote_identifier(dataset)}")
            .filter("NOT isTemporary")
            .collect()
        ):
            spark.sql(f"DROP VIEW {_quote_identifier(dataset, view.viewName)}")


def register_table(
    spark: SparkSession, dataset: str, name: str, table: StoredTable
) -> None:
    manifest = table.manifest()
    managed_paths = [*manifest.folders, *manifest.partitions.values()]
    paths = [
        manifest.adopted,
        managed_paths and f"{table.folder.uri()}/{{{','.join(managed_paths)}}}",
    ]

    def build_select(stored_columns: Iterable[str]) -> str:
        return "SELECT " + ", ".join(
            _cast_column_sql(field, field.name in stored_columns)
            for field in manifest.columns
        )

    scans = [
        f"{build_select(spark.read.parquet(path).columns)} FROM parquet.{_quote_identifier(path)}"
        for path in paths
        if path
    ]
    _create_view(
        spark, dataset, name, " UNION ALL ".join(scans) or f"{build_select(())} LIMIT 0"
    )


def create_views(
    spark: SparkSession, queries: Mapping[tuple[str, str], str]
) -> list[tuple[str, str]]:
    """Create views that may depend on each other and return their keys. Log and skip any that fail analysis."""
    created, errors = [], {}
    while len(created) + len(errors) < len(queries):
        key = next(key for key in queries if key not in created and key not in errors)
        try:
            _create_view(spark, *key, queries[key])
        except AnalysisException as error:
            errors[key] = error
        else:
            created.append(key)
            errors.clear()
    for (dataset, name), error in errors.items():
        log.warning("view %s.%s is left out: %s", dataset, name, error)
    return created


def _create_view(spark: SparkSession, dataset: str, name: str, query: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {_quote_identifier(dataset, name)} AS {query}")


def _cast_column_sql(field: StructField, is_stored: bool) -> str:
    name = _quote_identifier(field.name)
    if is_stored and field.dataType.typeName() in ("struct", "array", "map"):
        return name
    if is_stored and field.dataType.typeName() == "timestamp":
        # Timezone-naive Parquet timestamps hold UTC, but a cast would interpret them in the session time zone.
        utc_expr = f"timestamp_micros(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', {name}))"
        return f"if(typeof({name}) = 'timestamp', CAST({name} AS timestamp), {utc_expr}) AS {name}"
    return f"CAST({name if is_stored else 'NULL'} AS {field.dataType.simpleString()}) AS {name}"


def _quote_identifier(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
