"""Value extraction and field discovery for JSON string columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    inline,
    lit,
    ltrim,
    map_entries,
    sha2,
    size,
    struct,
    transform,
    when,
)

from tillproof.functions import json_text, json_values
from tillproof.operators.projection import evaluate_once, repartition_if_small
from tillproof.storage.scratch import materialize

_SHAPE_COLUMNS = ["shape", "documents", "first_seen", "last_seen"]
_LEVELS_PER_PASS = 5


def with_json_scalars(
    df: DataFrame, json_col: str, paths: Mapping[str, str]
) -> DataFrame:
    """Add the scalar at each JSON path as a string column, with one parse per row and one lookup per path."""
    parsed = df.withColumn("_document", json_values.parse_with_sentinel(json_col))
    extracted = parsed.withColumns(
        {name: json_values.member("_document", path) for name, path in paths.items()}
    )
    scalars = {
        name: json_values.scalar(name, json_col, path) for name, path in paths.items()
    }
    return evaluate_once(extracted.drop("_document"), **scalars)


def field_inventory(df: DataFrame, json_col: str, seen: Column) -> DataFrame:
    """List each ``field_path`` and ``json_type`` in the JSON objects, at any depth but not inside arrays.

    Returns the number of ``documents`` containing each field, and their minimum and maximum ``seen`` values.
    Documents are first reduced to their keys and types, so only distinct structures are traversed.
    """
    values = json_text.elements(concat(lit("["), json_col, lit("]")))
    is_object = json_text.starts_with_bracket(json_col, "{") & (size(values) == 1)
    parsed = evaluate_once(
        repartition_if_small(df),
        _skeleton=when(is_object, json_text.mask_scalars(json_col)),
    )
    shapes = (
        parsed.dropna(subset="_skeleton")
        .groupBy("_skeleton")
        .agg(
            count("*").alias("documents"),
            F.min(seen).alias("first_seen"),
            F.max(seen).alias("last_seen"),
        )
    )
    root_cols = {
        "shape": sha2("_skeleton", 256),
        "object": json_text.add_type_markers(ltrim("_skeleton", lit(" \t\r\n"))),
    }
    null_field_cols = dict.fromkeys(
        ["field_path", "json_type"], lit(None).cast("string")
    )
    fields = _expand_nested_fields(shapes.withColumns(root_cols | null_field_cols))
    while not fields.dropna(subset="object").isEmpty():
        fields = _expand_nested_fields(fields)

    # Keys containing dots can produce duplicate paths within a document.
    return (
        fields.dropna(subset="field_path")
        .distinct()
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("documents").alias("documents"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def _expand_nested_fields(fields: DataFrame) -> DataFrame:
    """Add a row for each field of every unexpanded ``object``, up to ``_LEVELS_PER_PASS`` levels deep."""

    def build_field(entry: Column) -> Column:
        return struct(
            concat_ws(".", "field_path", entry.key).alias("field_path"),
            json_text.json_type(entry.value).alias("json_type"),
            when(entry.value.startswith("{"), entry.value).alias("object"),
        )

    parent = struct("field_path", "json_type", lit(None).cast("string").alias("object"))
    children = transform(map_entries(json_text.members(col("object"))), build_field)
    for _ in range(_LEVELS_PER_PASS):
        fields = fields.select(
            *_SHAPE_COLUMNS, inline(concat(array(parent), coalesce(children, array())))
        )
    return materialize(fields)
