"""Parse invoice timestamps and derive date attributes, independently of time zone."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

DateParser = Callable[[Column], Column]

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WEEKDAY_WIDTH = 9

# Spark's lenient parser returns zoned timestamps and its cast accepts many formats, so a
# regex enforces the format and the cast validates the date and time values.
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_US_TIMESTAMP_PATTERN = r"^(\d\d?)/(\d\d?)/((?!0000)\d{4}) (\d\d?):(\d\d)\z"


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``, returning null for any other text."""
    return _parse_iso_variant(r" \d\d:\d\d:\d\d", text)


def parse_us_timestamp(text: Column) -> Column:
    """Parse ``M/d/yyyy H:mm`` as ``timestamp_ntz``, returning null for any other text."""
    reordered = F.regexp_replace(text, _US_TIMESTAMP_PATTERN, "$3-$1-$2 $4:$5:00")
    return F.when(
        text.rlike(_US_TIMESTAMP_PATTERN), reordered.try_cast("timestamp_ntz")
    )


def _parse_iso_variant(time_pattern: str, text: Column) -> Column:
    return F.when(
        text.rlike(rf"{_ISO_DATE_PATTERN}{time_pattern}\z"),
        text.try_cast("timestamp_ntz"),
    )


# Formats that jobs can be configured to accept. A date without a time is parsed as midnight.
DATE_PARSERS: Mapping[str, DateParser] = {
    "iso": parse_iso_timestamp,
    "slashed": parse_us_timestamp,
    "iso-t": partial(_parse_iso_variant, r"T\d\d:\d\d:\d\d"),
    "iso-minutes": partial(_parse_iso_variant, r" \d\d:\d\d"),
    "iso-day": partial(_parse_iso_variant, ""),
}
ALL_DATE_PARSERS = tuple(DATE_PARSERS.values())
ISO_DATE_PARSERS = (parse_iso_timestamp,)
ISO_OR_US_DATE_PARSERS = (parse_iso_timestamp, parse_us_timestamp)


def parse_timestamp(
    column: str, parsers: Sequence[DateParser] = ISO_DATE_PARSERS
) -> Column:
    """Parse ``column`` with the first of ``parsers`` that succeeds, or return null."""
    return F.coalesce(*(parser(F.col(column)) for parser in parsers))


def is_unparseable_date(
    column: str, parsers: Sequence[DateParser] = ISO_DATE_PARSERS
) -> Column:
    """Check whether all ``parsers`` fail on the value in ``column``. False for null."""
    return F.isnotnull(column) & F.isnull(parse_timestamp(column, parsers))


def date_of(column: str) -> Column:
    """Return the calendar date of a timestamp."""
    return F.col(column).cast("date")


def month_start(column: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_of(column), "month")


def hour_bucket(column: str) -> Column:
    """Return an hourly bucket number that sorts chronologically."""
    return F.unix_date(date_of(column)).cast("bigint") * 24 + F.hour(column)


def month_label(year: Column | str, month: Column | str) -> Column:
    """Format a year and month as ``yyyy-MM``."""
    return F.format_string("%04d-%02d", year, month)


def calendar_attributes(column: str) -> dict[str, Column]:
    """Return a date's year, month, quarter and English weekday name (padded to a fixed width)."""
    weekday_names = F.lit([name.ljust(WEEKDAY_WIDTH) for name in WEEKDAYS])
    return {
        "year": F.year(column),
        "month": F.month(column),
        "quarter": F.quarter(column),
        "day_of_week": F.get(weekday_names, F.weekday(column)),
    }
