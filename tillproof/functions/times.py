"""Strict date and timestamp parsing, and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    concat_ws,
    date_from_unix_date,
    date_sub,
    floor,
    from_utc_timestamp,
    lit,
    lower,
    next_day,
    pmod,
    regexp_extract,
    timestamp_seconds,
    to_utc_timestamp,
    translate,
    unix_date,
    unix_seconds,
    when,
)

from tillproof.functions.text import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
DATE_FORMATS = ("MM/DD/YYYY", "MM-DD-YYYY", "YYYY-MM-DD")

# English month names, as used in report titles.
_MONTHS = (
    "january february march april may june july august september october november december"
).split()

# The patterns validate only the format; the cast rejects nonexistent dates and times. They run on
# every row, and repeating \d matches faster than using a {n} quantifier.
_YEAR_PATTERN = r"(?!0000)\d\d\d\d"
_ISO_DATE_PATTERN = rf"^{_YEAR_PATTERN}-\d\d-\d\d"
_MONTH_FIRST_DATE_PATTERN = rf"^\d\d(?:/\d\d/|-\d\d-){_YEAR_PATTERN}\z"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6}+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_UTC_TIMESTAMP_PATTERN = rf"{_ISO_DATE_PATTERN}T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"
_MAX_EPOCH_SECONDS = 253_402_300_799


def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a date in strict YYYY-MM-DD format, returning null if invalid."""
    text = as_column(text)
    return when(text.rlike(rf"{_ISO_DATE_PATTERN}\z"), text.try_cast("date"))


def mixed_format_day(text: ColumnOrName) -> Column:
    """Parse a date in strict MM/DD/YYYY, MM-DD-YYYY or YYYY-MM-DD format, returning null if invalid."""
    text = as_column(text)
    iso_text = concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return when(
        text.rlike(_MONTH_FIRST_DATE_PATTERN), iso_text.try_cast("date")
    ).otherwise(parse_iso_date(text))


def detect_date_format(text: ColumnOrName) -> Column:
    """Return the format :func:`mixed_format_day` uses to parse the text, or null if parsing fails."""
    slash_format, dash_format, iso_format = DATE_FORMATS
    separator = as_column(text).substr(3, 1)
    format_name = (
        when(separator == "/", slash_format)
        .when(separator == "-", dash_format)
        .otherwise(iso_format)
    )
    return when(mixed_format_day(text).isNotNull(), format_name)


def spelled_out_day(text: ColumnOrName) -> Column:
    """A real date written like 'February 03, 2026', with the month in any case."""
    pattern = rf"^([A-Za-z]+)\s+([0-9]{{1,2}}),\s+({_YEAR_PATTERN})\z"
    month, day, year = (regexp_extract(text, pattern, group) for group in (1, 2, 3))
    month_number = array_position(lit(_MONTHS), lower(month))
    return when(
        month_number > 0,
        concat_ws("-", year, month_number.cast("string"), day).try_cast("date"),
    )


def file_day(file_name: ColumnOrName) -> Column:
    """Extract the date from a file name ending in _YYYY_MM_DD and an extension."""
    date_text = regexp_extract(file_name, r"_([0-9]{4}_[0-9]{2}_[0-9]{2})\.[^.]+\z", 1)
    return parse_iso_date(translate(date_text, "_", "-"))


def instant(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 timestamp with optional fractional seconds and offset. Defaults to UTC."""
    text = as_column(text)
    with_offset = when(
        text.rlike(rf"{_ISO_DATE_PATTERN}{_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_ISO_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z")))
    # Fast path for the common UTC format, avoiding the timestamp cast's per-row time zone lookup.
    hour, minute, second = (
        text.substr(start, 2).try_cast("int") for start in (12, 15, 18)
    )
    midnight_seconds = unix_date(text.try_cast("date")).cast("bigint") * SECONDS_PER_DAY
    utc_timestamp = timestamp_seconds(
        midnight_seconds + hour * SECONDS_PER_HOUR + minute * 60 + second
    )
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), utc_timestamp).otherwise(
        with_offset.try_cast("timestamp")
    )


def instant_day(text: ColumnOrName) -> Column:
    """Return the UTC date of an :func:`instant`. The common UTC format is cast directly, at half the cost."""
    text = as_column(text)
    return when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("date")).otherwise(
        utc_date(instant(text))
    )


def epoch_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp. Values outside 1970-9999, such as epoch milliseconds, return null."""
    seconds = as_column(seconds)
    return timestamp_seconds(when(seconds.between(0, _MAX_EPOCH_SECONDS), seconds))


def time_bucket_index(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the number of whole ``bucket_seconds`` intervals between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        time_bucket_index(timestamp, SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour (0-23) of a timestamp."""
    return pmod(time_bucket_index(timestamp, SECONDS_PER_HOUR), lit(24)).cast("int")


def utc_hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        time_bucket_index(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def local_date(timestamp: ColumnOrName, timezone: str) -> Column:
    """Return the date of a timestamp in ``timezone``."""
    return utc_date(from_utc_timestamp(timestamp, timezone))


def local_hour(timestamp: ColumnOrName, timezone: str) -> Column:
    """Return the hour (0-23) of a timestamp in ``timezone``."""
    return utc_hour(from_utc_timestamp(timestamp, timezone))


def local_midnight(date: ColumnOrName, timezone: str) -> Column:
    """Return the timestamp at which a date starts in ``timezone``."""
    return to_utc_timestamp(
        timestamp_seconds(unix_date(date).cast("bigint") * SECONDS_PER_DAY), timezone
    )


def week_start(date: ColumnOrName, first_weekday: str) -> Column:
    """Return the latest ``first_weekday`` on or before a date."""
    return next_day(date_sub(date, 7), first_weekday)


def fiscal_week_start(
    timestamp: ColumnOrName, timezone: str, first_weekday: str, first_hour: int
) -> Column:
    """Return the start date of a timestamp's fiscal week. Weeks begin at ``first_hour`` local time."""
    local_seconds = unix_seconds(from_utc_timestamp(timestamp, timezone))
    business_date = utc_date(
        timestamp_seconds(local_seconds - first_hour * SECONDS_PER_HOUR)
    )
    return week_start(business_date, first_weekday)
