"""Parse landed JSON files of any size into records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    flatten,
    forall,
    map_keys,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import LongType

from tillproof.functions import json_text
from tillproof.operators.projection import evaluate_once
from tillproof.settings import FileFeed
from tillproof.sources.schemas import RAW_TABLES


def with_json_elements(files_df: DataFrame, only_first: bool = False) -> DataFrame:
    """Add each file's ``elements`` and ``is_list``, which is true if the whole file is one valid JSON array.

    Each element is a map of an object's members, or null for a non-object value. A file containing
    a single non-array value has one element. ``elements`` is null for a malformed file.

    With ``only_first``, the whole array is still parsed, but only its first element is converted to a map.
    """
    is_array = json_text.starts_with_bracket("content", "[")
    text = json_text.add_type_markers("content")
    array_json = concat(
        when(is_array, "").otherwise("["), text, when(is_array, "").otherwise("]")
    )
    raw_elements = json_text.elements(array_json)
    if only_first:
        raw_elements = transform(
            raw_elements, lambda element, index: when(index == 0, element)
        )
    elements = transform(raw_elements, json_text.members)
    parsed_df = evaluate_once(files_df, elements=elements, is_list=is_array)
    is_list = col("is_list")
    has_single_root = is_list | (size("elements") == 1)
    return parsed_df.withColumns(
        {
            "elements": when(has_single_root, col("elements")),
            "is_list": is_list & col("elements").isNotNull(),
        }
    )


def with_json_keys(files_df: DataFrame) -> DataFrame:
    """Add ``field_names``: the distinct keys across a file's records, or null for a malformed file."""
    keys = when(
        _is_loadable(), array_distinct(flatten(transform("elements", map_keys)))
    )
    return evaluate_once(with_json_elements(files_df), field_names=keys).drop(
        "elements", "is_list"
    )


def with_json_records(files_df: DataFrame, feed: FileFeed) -> DataFrame:
    """Add each file's ``records``, an array of structs matching the raw table's declared schema.

    A file must contain an array of objects or a single object. Anything else is malformed and gets
    null ``records``. Truncated files are not partially loaded.
    """
    schema = RAW_TABLES[feed.table]

    def extract_field(element: Column, column: str) -> Column:
        raw_value = json_text.get_field(element, feed.columns[column])
        if column in feed.nested_columns:
            return json_text.as_json(raw_value)
        is_integer = isinstance(schema[column].dataType, LongType)
        return (
            json_text.as_integer(raw_value)
            if is_integer
            else json_text.as_text(raw_value)
        )

    def to_struct(element: Column) -> Column:
        return struct(
            *(extract_field(element, column).alias(column) for column in feed.columns)
        )

    records = when(_is_loadable(), transform("elements", to_struct))
    return evaluate_once(with_json_elements(files_df), records=records).drop(
        "elements", "is_list"
    )


def _is_loadable() -> Column:
    return forall("elements", lambda element: element.isNotNull())
