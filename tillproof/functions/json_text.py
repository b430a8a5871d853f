"""Text-based parsing of JSON of any size, preserving each value's type and original formatting.

Spark's variant type has a size limit, rejects duplicate keys and decodes keys in the JVM's charset.
``from_json`` has none of these limitations, but when reading values as strings it can't distinguish
``"12"`` from ``12``, and it reformats ``12.0``. A preprocessing pass therefore adds type markers:
strings get a marker prefix, and numbers that would be reformatted become strings with a marker
suffix. The functions in this module accept and return these marked values.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    left,
    lit,
    map_contains_key,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    rtrim,
    size,
    substr,
    to_json,
    transform,
    try_element_at,
    when,
)

from tillproof.functions.json_values import (
    NUMBER_PATTERN,
    END_SENTINEL,
    EXACT_INTEGER_PATTERN,
    STRING_PATTERN,
)
from tillproof.functions.text import ColumnOrName, as_column, is_true

# A Unicode noncharacter, reserved for internal use by applications.
_MARKER = "\ufdd0"
_KEY_PATTERN = rf"{STRING_PATTERN}\s*+:"
_NEXT_TO_MARK_PATTERN = rf'\G((?:[^"0-9-]++|{_KEY_PATTERN}|{EXACT_INTEGER_PATTERN})*+)(?:"((?:[^"\\]++|\\.)*+)"|({NUMBER_PATTERN})(?=\s*+[,\]}}]))'
_NEXT_SCALAR_PATTERN = (
    rf'\G((?:[^"0-9-]++|{_KEY_PATTERN})*+)(?:(?=(")){STRING_PATTERN}|{NUMBER_PATTERN})'
)
_MARKED_VALUE_PATTERN = rf'(?:^|")([-+.0-9eE]++){_MARKER}"?|("){_MARKER}'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}
_TYPE_BY_FIRST_CHARACTER = {
    _MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def add_type_markers(text: ColumnOrName) -> Column:
    """Add type markers to JSON text. The result is valid JSON if and only if the input is."""
    return regexp_replace(text, _NEXT_TO_MARK_PATTERN, f'$1"$3{_MARKER}$2"')


def mask_scalars(text: ColumnOrName) -> Column:
    """Replace every string in valid JSON with "0" and every number with 0, leaving keys unchanged."""
    return regexp_replace(text, _NEXT_SCALAR_PATTERN, r"$1$2\0$2")


def starts_with_bracket(text: ColumnOrName, bracket: str) -> Column:
    return is_true(as_column(text).rlike(rf"\A[ \t\r\n]*+\{bracket}"))


def elements(json_array: Column) -> Column:
    """Return a JSON array's elements as strings, or null unless the entire input is one valid array."""
    with_sentinel = concat(lit("["), json_array, lit(f",[{json.dumps(END_SENTINEL)}]]"))

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(
            (size(parsed) == 2) & (get(parsed, 1) == array(lit(END_SENTINEL))),
            get(parsed, 0),
        )

    return transform(
        array(from_json(with_sentinel, "array<array<string>>", _STRICT_JSON_OPTIONS)),
        unwrap_if_valid,
    )[0]


def members(value: Column) -> Column:
    """Parse a JSON object into a map; other types return null. Duplicate keys resolve to the first value."""
    return when(
        value.startswith("{"),
        from_json(value, "map<string, string>", _STRICT_JSON_OPTIONS),
    )


def get_field(object_map: Column, *keys: str) -> Column:
    """Return the value at a nested key path, or null if it is missing or JSON null."""
    value = try_element_at(object_map, lit(keys[0]))
    return get_field(members(value), *keys[1:]) if keys[1:] else value


def has_key(object_map: Column, key: str) -> Column:
    return is_true(map_contains_key(object_map, key))


def is_string(value: Column) -> Column:
    return is_true(value.startswith(_MARKER))


def is_blank(value: Column) -> Column:
    """Return true if the value is missing, JSON null or an empty string."""
    return coalesce(value == _MARKER, lit(True))


def json_type(value: Column) -> Column:
    """Return the JSON type name: 'object', 'array', 'string', 'number', 'boolean' or 'null'."""
    type_lookup = map_from_arrays(
        lit(list(_TYPE_BY_FIRST_CHARACTER)),
        lit(list(_TYPE_BY_FIRST_CHARACTER.values())),
    )
    type_name = try_element_at(type_lookup, left(value, lit(1)))
    return when(value.isNull(), "null").otherwise(coalesce(type_name, lit("number")))


def as_text(value: Column) -> Column:
    """Strip type markers, returning a string's contents or the original text of any other value."""
    unmarked = when(
        value.contains(_MARKER), regexp_replace(value, _MARKED_VALUE_PATTERN, "$1$2")
    ).otherwise(value)
    return when(value.startswith(_MARKER), substr(value, lit(2))).otherwise(unmarked)


def as_json(value: Column) -> Column:
    """Strip type markers like :func:`as_text`, but return strings JSON-quoted."""
    quoted = regexp_extract(to_json(array(as_text(value))), r"(?s)\[(.*)\]", 1)
    return when(value.startswith(_MARKER), quoted).otherwise(as_text(value))


def as_integer(value: Column) -> Column:
    """Cast a JSON number with no decimal point or exponent to bigint."""
    return rtrim(value, lit(_MARKER)).try_cast("bigint")


def as_number(value: Column) -> Column:
    """Cast a JSON number to double. Other types, including numeric strings, return null."""
    return rtrim(value, lit(_MARKER)).try_cast("double")
