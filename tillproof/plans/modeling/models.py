"""Build SQL models in dependency order and run the tests declared on their columns."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from graphlib import TopologicalSorter
from importlib import resources
from pathlib import Path
from string import Formatter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillproof.operators.key_tests import TESTS, count_key_failures
from tillproof.operators.summaries import union_all
from tillproof.sources.tables import Data, read_as_stored
from tillproof.storage.warehouse import RAW, STAGING, Warehouse


@dataclass(frozen=True)
class Model:
    """A Spark SQL query with ``{name}`` placeholders for its inputs, materialized as a view (default) or table.

    ``tests`` maps a column to the tests it should pass: 'not_null', 'unique' or both.
    """

    name: str
    sql: str
    materialized: str = "view"
    tests: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.materialized not in ("view", "table"):
            raise ValueError(
                f"model {self.name} must be a view or a table, not {self.materialized!r}"
            )
        if unknown := {test for tests in self.tests.values() for test in tests} - set(
            TESTS
        ):
            raise ValueError(
                f"model {self.name} declares unknown tests: {sorted(unknown)}"
            )

    @property
    def inputs(self) -> set[str]:
        return {name for _, name, _, _ in Formatter().parse(self.sql) if name}


def read_project(path: str | None = None) -> list[Model]:
    """Load models from a TOML file, defaulting to the bundled order models."""
    file = (
        Path(path)
        if path
        else resources.files(__package__).joinpath("order_models.toml")
    )
    return [
        Model(name, **options)
        for name, options in tomllib.loads(file.read_text("utf-8"))["models"].items()
    ]


def run_models(
    spark: SparkSession,
    data: Data,
    warehouse: Warehouse,
    models: Sequence[Model],
    rebuild: bool = True,
) -> dict[str, DataFrame]:
    """Build the models in dependency order and register each as a temporary view under its name.

    Tables are overwritten in the staging dataset, or read from the last build if ``rebuild`` is false.
    View definitions are also saved in the warehouse, with inputs resolved to the raw and staging datasets.
    """
    models_by_name = {model.name: model for model in models}
    build_order = TopologicalSorter(
        {model.name: model.inputs for model in models}
    ).static_order()
    dataframes: dict[str, DataFrame] = {}
    for name in build_order:
        if name not in models_by_name:
            dataframes[name] = read_as_stored(spark, data, name)
            continue
        model = models_by_name[name]
        df = spark.sql(
            model.sql, **{source: dataframes[source] for source in model.inputs}
        )
        if model.materialized == "table":
            df = (
                warehouse.publish(STAGING, name, df)
                if rebuild
                else warehouse.table(STAGING, name).read()
            )
        elif rebuild:
            qualified_names = {
                source: f"{STAGING if source in models_by_name else RAW}.`{source}`"
                for source in model.inputs
            }
            warehouse.define_view(STAGING, name, model.sql.format(**qualified_names))
        df.createOrReplaceTempView(name)
        dataframes[name] = df
    return {name: dataframes[name] for name in models_by_name}


def check_models(
    models: Sequence[Model], model_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per model, column and declared test. Test failures are reported, not raised."""
    results = [
        count_key_failures(model_dfs[model.name], column)
        .unpivot("rows", list(tests), "test", "failures")
        .select(
            lit(model.name).alias("model"),
            lit(column).alias("column_name"),
            "test",
            lit(model.materialized).alias("materialized"),
            col("rows").alias("model_rows"),
            "failures",
            (col("failures") == 0).alias("passed"),
        )
        for model in models
        for column, tests in model.tests.items()
        if tests
    ]
    if not results:
        raise ValueError("no model declares a test")
    return union_all(results)


def build_and_test_models(
    spark: SparkSession, data: Data, warehouse: str | None = None
) -> DataFrame:
    """Build the bundled order models (a table and a dependent view) and test their order ids."""
    models = read_project()
    return check_models(
        models, run_models(spark, data, Warehouse(spark, warehouse), models)
    ).drop("column_name")
