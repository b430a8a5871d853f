"""Strict parsing of numbers and monetary amounts, and percentages that handle division by zero.

Spark's built-in casts accept '12d' and 'NaN', so text is validated against a regex before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, try_divide, when

from tillproof.functions.text import ColumnOrName, as_column

MONEY_TYPE = "decimal(18,2)"
MONEY_SUM_TYPE = "decimal(28,2)"

_NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_INTEGER_PATTERN = r"^ *+[+-]?+0*[0-9]{1,12} *+\z"
_MAGNITUDE_LIMIT = 1e12
# Fast path: nearly all amounts match this pattern and need no further validation.
_PLAIN_NUMBER_PATTERN = r"^[0-9]{1,11}+(?:\.[0-9]{0,4}+)?+\z"


def number(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a double of magnitude below 10^12. Surrounding spaces are allowed."""
    text = as_column(text)
    value = _parse_unbounded_number(text)
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), text.try_cast("double")).when(
        F.abs(value) < _MAGNITUDE_LIMIT, value
    )


def whole_number(text: ColumnOrName) -> Column:
    """Parse a :func:`number` with no decimal point or exponent as a bigint."""
    text = as_column(text)
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def money(text: ColumnOrName) -> Column:
    """Parse a :func:`number` directly to decimal, rounding half away from zero to the nearest cent."""
    text = as_column(text)
    magnitude = F.abs(_parse_unbounded_number(text))
    # Rescaling '1e-999999999' would stall the task, so tiny values that round to zero are replaced with '0'.
    validated_text = (
        when(text.rlike(_PLAIN_NUMBER_PATTERN), text)
        .when(magnitude < 0.001, "0")
        .when(magnitude < _MAGNITUDE_LIMIT, text)
    )
    return validated_text.try_cast(MONEY_TYPE)


def strip_currency_formatting(text: ColumnOrName) -> Column:
    """Remove dollar signs and thousands separators."""
    return replace(replace(text, lit("$")), lit(","))


def to_cents(amount: ColumnOrName) -> Column:
    """Convert decimal dollars to bigint cents."""
    return (as_column(amount) * 100).cast("bigint")


def from_cents(cents: ColumnOrName) -> Column:
    """Convert bigint cents to decimal dollars."""
    return (as_column(cents).cast("decimal(18,0)") / 100).cast(MONEY_TYPE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return ratio(as_column(numerator) * 100, denominator)


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return :func:`percent` rounded half up to two decimal places."""
    return F.round(percent(numerator, denominator), 2)


def _parse_unbounded_number(text: Column) -> Column:
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
