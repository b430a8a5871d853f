"""Column functions that split the full text of a CSV file into lines, records and fields.

Spark's CSV reader applies one header to all files and can't skip title rows, whereas each export
here has its own column order. A quote is special only at the start of a field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    flatten,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from tillproof.functions.text import ColumnOrName, as_column, is_filled

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def get_line(text: ColumnOrName, line_number: int) -> Column:
    """Return the line at the 1-based ``line_number``, ignoring CSV quoting, or '' if out of range."""
    return regexp_extract(
        text, rf"\A(?:[^\n]*+\n){{{line_number - 1}}}((?:[^\r\n]++|\r(?!\n))*+)", 1
    )


def line_count(text: ColumnOrName) -> Column:
    """Count lines, including empty ones. A trailing newline does not add a line."""
    return coalesce(regexp_count(text, lit(r"[^\n]++\n?|\n")), lit(0))


def split_records(text: ColumnOrName, header_line: int = 1) -> Column:
    """Split the text into raw records, starting at the header and skipping empty lines and any BOM.

    A header that follows title rows must be exactly on ``header_line``, or no records are returned.
    """
    if header_line == 1:
        body = regexp_replace(text, "\\A\ufeff", "")
    else:
        body = regexp_extract(
            text, rf"(?s)\A(?:[^\n]*+\n){{{header_line - 1}}}(?!\r?\n)(.*+)", 1
        )
    return regexp_extract_all(coalesce(body, lit("")), lit(_RECORD_PATTERN), 0)


def parse_header(text: ColumnOrName, header_line: int = 1) -> Column:
    """Return the fields of the first record (see :func:`split_records`) without parsing the rest."""
    preamble_pattern = (
        "\ufeff?(?:\r?\n)*+"
        if header_line == 1
        else rf"(?:[^\n]*+\n){{{header_line - 1}}}"
    )
    header = regexp_extract(text, rf"\A(?>{preamble_pattern})({_RECORD_PATTERN})", 1)
    return flatten(transform(F.filter(array(header), is_filled), fields))


def fields(record: ColumnOrName) -> Column:
    """Split a record into unquoted fields without trimming whitespace."""
    record = as_column(record)
    quoted_fields = regexp_extract_all(
        concat(record, lit(",")), lit(rf"((?:{_QUOTED_PATTERN})?+[^,]*+),"), 1
    )
    return when(record.contains('"'), transform(quoted_fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(
        regexp_replace(field, r'\A"((?:[^"]++|"")*+)"', "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(field)
