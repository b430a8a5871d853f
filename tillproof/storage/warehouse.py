"""The warehouse directory, which holds all job output."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillproof.session import run_concurrently
from tillproof.storage import catalog
from tillproof.storage.filesystem import Location
from tillproof.storage.scratch import get_checkpoint_dir
from tillproof.storage.stored_table import StoredTable

RAW = "raw"
STAGING = "staging"
QUARANTINE = "quarantine"
MARTS = "marts"
DATASETS = (RAW, STAGING, QUARANTINE, MARTS)

_attached_roots = WeakKeyDictionary()


class Warehouse:
    """Datasets of tables under one root, plus exports and streaming checkpoints.

    If no root is given, a new warehouse is created in the session's checkpoint directory, which suits ad hoc runs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(
            root or f"{get_checkpoint_dir(spark)}/warehouse-{uuid.uuid4().hex}"
        ).rstrip("/")

    def create_datasets(self, *names: str) -> None:
        """Create the dataset directories if they don't exist."""
        for name in names:
            Location(self.spark, self.folder(name)).make_folder()

    def folder(self, name: str) -> str:
        """Return a dataset's directory. The raw dataset's directory can be passed to jobs as ``data``."""
        return f"{self.root}/{name}"

    def table(self, dataset: str, name: str) -> StoredTable:
        def refresh_catalog_entry() -> None:
            if dataset in DATASETS and self._is_attached():
                catalog.register_table(self.spark, dataset, name, table)

        table = StoredTable(
            self.spark, f"{self.root}/{dataset}/{name}", on_change=refresh_catalog_entry
        )
        return table

    def tables(self) -> dict[tuple[str, str], StoredTable]:
        """Return all committed tables, keyed by ``(dataset, name)``."""
        table_names = {
            dataset: Location(self.spark, self.folder(dataset)).names()
            for dataset in DATASETS
        }
        candidates = {
            (dataset, name): self.table(dataset, name)
            for dataset in DATASETS
            for name in table_names[dataset]
        }
        return {key: table for key, table in candidates.items() if table.exists()}

    def publish(self, dataset: str, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and return the committed data."""
        table = self.table(dataset, name)
        table.replace(df)
        return table.read()

    def define_view(self, dataset: str, name: str, query: str) -> None:
        """Create or replace a persistent view from a Spark SQL query over ``dataset.table`` names."""
        view_dir = Location(self.spark, f"{self.root}/views/{dataset}/{name}")
        if _read_latest_definition(view_dir) != query:
            (view_dir / f"{len(view_dir.names()):010d}.sql").publish_text(query)
        if self._is_attached():
            catalog.create_views(self.spark, {(dataset, name): query})

    def views(self) -> dict[tuple[str, str], str]:
        """Return the SQL definition of every view, keyed by ``(dataset, name)``."""
        dataset_dirs = {
            dataset: Location(self.spark, f"{self.root}/views/{dataset}")
            for dataset in DATASETS
        }
        view_keys = [
            (dataset, name)
            for dataset, dataset_dir in dataset_dirs.items()
            for name in dataset_dir.names()
        ]
        return {
            key: query
            for key in view_keys
            if (query := _read_latest_definition(dataset_dirs[key[0]] / key[1]))
        }

    def attach(self) -> dict[str, str]:
        """Register all tables and views in the catalog as ``dataset.name``, and return each name's object type.

        The catalog entries are shared by all sessions in the application and replace those of any previously
        attached warehouse. They are refreshed by this application's writes; reattach to see other processes' writes.
        """
        tables = self.tables()
        catalog.claim_datasets(self.spark, DATASETS, f"{self.root}/catalog")
        _attached_roots[self.spark.sparkContext] = Location(self.spark, self.root).uri()
        run_concurrently(
            self.spark,
            lambda key: catalog.register_table(self.spark, *key, tables[key]),
            tables,
        )
        views = catalog.create_views(
            self.spark,
            {key: sql for key, sql in self.views().items() if key not in tables},
        )
        return {
            ".".join(key): "table" if key in tables else "view"
            for key in (*tables, *views)
        }

    def new_export_folder(self, name: str) -> str:
        """Return a unique directory path for an export. Paths for the same export name sort chronologically."""
        return f"{self.root}/exports/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"

    def _is_attached(self) -> bool:
        root = _attached_roots.get(self.spark.sparkContext)
        return root is not None and root == Location(self.spark, self.root).uri()


def _read_latest_definition(view_dir: Location) -> str | None:
    versions = [name for name in view_dir.names() if name.endswith(".sql")]
    return (view_dir / max(versions)).read_text() if versions else None


def export_csv(df: DataFrame, output_dir: str) -> None:
    """Write ``df`` to a new directory as CSV with a header, quotes escaped by doubling, and UTC timestamps."""
    df.write.options(
        header=True,
        escape='"',
        timeZone="UTC",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(output_dir)
