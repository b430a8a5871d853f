"""Strict, lossless path lookups in small JSON documents, such as event payloads.

Spark's JSON functions ignore trailing content after the first value and reformat numbers ('12.0'
becomes '12'), which would hide the defects that profiling looks for. To avoid this, a sentinel is
appended before parsing, and affected numbers are re-read from the source text.

The variant type provides validation and type detection. Non-ASCII values are never read from it,
because it decodes strings in the JVM's default charset, which may not be UTF-8. For whole files and
unknown keys, use :mod:`tillproof.functions.json_text`.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get_json_object,
    length,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

from tillproof.functions.text import ColumnOrName, as_column

END_SENTINEL = "\0end\0"

EXACT_INTEGER_PATTERN = r"(?:0|-?[1-9][0-9]{0,17})(?![0-9.eE])"
NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_INEXACT_NUMBER_PATTERN = rf'\G((?:[^"0-9-]++|{STRING_PATTERN}|{EXACT_INTEGER_PATTERN})*+)({NUMBER_PATTERN})(?=\s*+[,\]}}])'


def parse_with_sentinel(text: ColumnOrName) -> Column:
    """Parse the text as the first element of a variant array that ends with a sentinel."""
    return try_parse_json(
        concat(lit("["), as_column(text), lit(f",{json.dumps(END_SENTINEL)}]"))
    )


def is_valid(parsed: ColumnOrName) -> Column:
    """Return true if the entire input to :func:`parse_with_sentinel` was valid JSON."""
    return try_variant_get(parsed, "$[1]", "string").eqNullSafe(END_SENTINEL)


def member(parsed: ColumnOrName, path: str) -> Column:
    """Return the variant at ``path`` in a valid document. A missing path yields SQL null; a JSON null does not."""
    return when(
        is_valid(parsed),
        try_variant_get(parsed, path.replace("$", "$[0]", 1), "variant"),
    )


def scalar(variant: ColumnOrName, source: ColumnOrName, path: str) -> Column:
    """Return a string's contents or the original text of a number or boolean. Other types return null.

    In the rare case that the variant may have altered the value, it is re-read from ``source`` at ``path``.
    """
    text = as_column(variant).try_cast("string")
    data_type = schema_of_variant(variant)
    # Zero is the only integer with a second representation (-0).
    is_lossless = (
        (octet_length(text) == length(text))
        & (text != "0")
        & data_type.isin("STRING", "BOOLEAN", "BIGINT")
    )
    is_string_or_number = data_type.isin(
        "STRING", "BIGINT", "DOUBLE"
    ) | data_type.startswith("DECIMAL")
    source_value = get_json_object(
        regexp_replace(source, _NEXT_INEXACT_NUMBER_PATTERN, '$1"$2"'), path
    )
    return when(is_lossless, text).when(is_string_or_number, source_value)
