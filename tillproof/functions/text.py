"""Column functions for blank strings, missing-value placeholders and text normalisation."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    octet_length,
    replace,
    sha2,
    translate,
    when,
)

ColumnOrName = Column | str

# Placeholders that spreadsheets and export tools write for missing CSV values.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_DIGEST_LENGTH = 64


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col(f"`{name.replace('`', '``')}`")


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return condition.eqNullSafe(True)


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null or empty strings. Whitespace is not considered blank."""
    text = as_column(text)
    return text.isNull() | (text == "")


def is_filled(text: ColumnOrName) -> Column:
    """Return the negation of :func:`is_blank`, in a form that supports predicate pushdown."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return when(text != "", text)


def missing_to_null(text: ColumnOrName) -> Column:
    """Replace the missing-value placeholders in ``NA_VALUES`` with null."""
    text = as_column(text)
    return when(~text.isin(*NA_VALUES), text)


def mentions_total(text: ColumnOrName) -> Column:
    """Return true if the text contains 'total' (case-insensitive), as in a report's summary row."""
    return is_true(as_column(text).rlike("(?i)total"))


def venue_key(name: ColumnOrName) -> Column:
    """Normalise a venue name: remove '@' and spaces, replace 'é' with 'e', then lowercase.

    The accent is stripped before lowercasing, so 'É' becomes 'é'.
    """
    stripped = replace(replace(name, lit("@")), lit(" "))
    return lower(replace(stripped, lit("é"), lit("e")))


def value_pattern(text: ColumnOrName) -> Column:
    """Mask ASCII digits as '9' and letters as 'A' or 'a', so '$12.50' becomes '$99.99'."""
    return translate(
        text,
        string.digits + string.ascii_uppercase + string.ascii_lowercase,
        "9" * 10 + "A" * 26 + "a" * 26,
    )


def fingerprint(text: ColumnOrName) -> Column:
    """Return an equality key of at most 64 bytes, to reduce shuffle size.

    Short strings are returned unchanged and longer ones are replaced by their SHA-256 digest.
    """
    text = as_column(text)
    return when(octet_length(text) < _DIGEST_LENGTH, text).otherwise(sha2(text, 256))
