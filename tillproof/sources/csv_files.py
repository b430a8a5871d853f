"""Parse landed CSV files, resolving columns by name from each file's header."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, get, size, struct, transform

from tillproof.functions import csv_text
from tillproof.functions.text import missing_to_null
from tillproof.operators.projection import evaluate_once


def with_csv_records(
    files_df: DataFrame,
    columns: Mapping[str, str],
    header_line: int = 1,
    marks_as_null: bool = True,
) -> DataFrame:
    """Add each file's ``header`` and its ``records``, an array of structs in file order.

    ``columns`` maps struct fields to header names. Values remain strings. Columns missing from the
    file and fields missing from a short record are null. If ``marks_as_null`` is set, missing-value
    markers are also converted to null.
    """
    split_df = files_df.withColumns(
        {
            "header": csv_text.parse_header("content", header_line),
            "_records": csv_text.split_records("content", header_line),
        }
    )
    positions = [
        array_position("header", name).cast("int") - 1 for name in columns.values()
    ]
    split_df = evaluate_once(split_df, _positions=array(*positions))

    def select_fields(fields: Column) -> Column:
        return transform(
            "_positions", lambda position: normalize_null(get(fields, position))
        )

    def normalize_null(value: Column) -> Column:
        return missing_to_null(value) if marks_as_null else value

    def to_struct(values: Column) -> Column:
        return struct(
            *(values[index].alias(column) for index, column in enumerate(columns))
        )

    body = F.slice("_records", 2, size("_records"))
    records = transform(
        transform(transform(body, csv_text.fields), select_fields), to_struct
    )
    return evaluate_once(split_df, records=records).drop("_records", "_positions")
