"""Ad hoc loads for files outside the declared feeds, with the schema inferred from the files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, posexplode

from tillproof.functions import csv_text
from tillproof.functions.text import missing_to_null, named
from tillproof.sources.csv_files import with_csv_records
from tillproof.sources.tables import MissingInput
from tillproof.storage.warehouse import RAW, Warehouse


def read_csv(spark: SparkSession, path: str, skip_lines: int = 0) -> DataFrame:
    """Read CSV files with all columns as strings, converting missing-value markers to null.

    Spark's reader requires the same header in all files. It can't skip lines above the header, so
    with ``skip_lines`` each file is read whole, in which case the headers may differ.
    """
    if not skip_lines:
        df = spark.read.csv(
            path, header=True, multiLine=True, escape='"', enforceSchema=False
        )
        return df.select(
            *(missing_to_null(named(column)).alias(column) for column in df.columns)
        )
    files = spark.read.text(path, wholetext=True).select(col("value").alias("content"))
    headers = files.select(
        posexplode(csv_text.parse_header("content", skip_lines + 1)).alias(
            "position", "name"
        )
    )
    column_names = [
        name
        for name, _ in headers.groupBy("name").min("position").orderBy(2, 1).collect()
    ]
    if not column_names:
        raise MissingInput(f"no header on line {skip_lines + 1} in {path}")
    return with_csv_records(
        files, dict(zip(column_names, column_names)), skip_lines + 1
    ).select(inline("records"))


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON files that each hold an object or an array of objects, inferring types. Fails on malformed input."""
    return spark.read.json(
        path, multiLine=True, mode="FAILFAST", allowSingleQuotes=False
    )


def load_table(
    df: DataFrame, warehouse: str, name: str, replace: bool = False
) -> DataFrame:
    """Append a DataFrame to a raw table, or ``replace`` the table, and return its contents.

    Unlike a feed load, this does not track loaded files: appending a file twice duplicates its rows.
    """
    table = Warehouse(df.sparkSession, warehouse).table(RAW, name)
    if replace or not table.exists():
        table.replace(df)
    elif new_columns := sorted(set(df.columns) - set(table.read().columns)):
        raise ValueError(f"table {name} lacks the columns {new_columns}")
    else:
        table.append(df)
    return table.read()
