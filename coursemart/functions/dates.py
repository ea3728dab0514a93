"""Parse dates, months and timestamps from text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    regexp_replace,
    timestamp_micros,
    try_to_date,
    unix_micros,
    unix_seconds,
    when,
)

from coursemart.functions.text import UNICODE_SPACES, trim_spaces, anchor_pattern

# Spark datetime patterns for sale dates, in priority order.
# Ambiguous dates are parsed day-first, and two-digit years fall in the current century.
STRICT_FORMATS = ("yyyy-M-d", "d/M/yyyy", "yyyy/M/d", "d-M-yyyy")
LENIENT_FORMATS = (
    "d/M/yyyy H:mm[:ss]",
    "yyyy-M-d H:mm[:ss]",
    "yyyy-M-d'T'H:mm[:ss]",
    "d.M.yyyy",
    "yyyyMMdd",
    "d/M/yy",
    "M/d/yyyy",
    "d MMM yyyy",
)

# The regex for each format token; any other character is matched literally.
_FORMAT_TOKEN_PATTERNS = {
    "yyyy": "[1-9][0-9]{3}",
    "yy": "[0-9]{2}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
    "HH": "(?:[01][0-9]|2[0-3])",
    "H": "(?:[01]?[0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    "[": "(?:",
    "]": ")?",
    "'": "",
}

_ISO_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_INSTANT = anchor_pattern(
    rf"({_ISO_DATE}T{_HOUR_MINUTE}:[0-5][0-9](?:\.[0-9]{{1,6}})?)(?:Z|[+-]{_HOUR_MINUTE})"
)
_MICROS_PER_MINUTE = 60_000_000
_SECONDS_PER_DAY = 86_400


def parse_date(text: Column, loose_formats: Sequence[str] = LENIENT_FORMATS) -> Column:
    """Parse a sale date using `STRICT_FORMATS`, then ``loose_formats``; null if both fail."""
    return coalesce(parse_strict_date(text), parse_by_formats(text, loose_formats))


def parse_strict_date(text: Column) -> Column:
    """Parse a date in one of the `STRICT_FORMATS`, or return null.

    Nearly all dates are zero-padded, so a fast path casts those at half the cost of a formatter.
    """
    reordered = concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))
    iso_text = when(text.rlike(_format_to_regex("dd/MM/yyyy")), reordered).when(
        text.rlike(_format_to_regex("yyyy-MM-dd")), text
    )
    return coalesce(iso_text.try_cast("date"), parse_by_formats(text, STRICT_FORMATS))


def parse_by_formats(text: Column, formats: Sequence[str]) -> Column:
    """Parse the trimmed text with the first format that yields a valid date, or return null.

    Each failed parse incurs a Java exception, so a format is tried only if its regex matches.
    """
    trimmed = trim_spaces(text)
    candidates = (
        when(
            text.rlike(_format_to_regex(fmt, UNICODE_SPACES)), try_to_date(trimmed, fmt)
        )
        for fmt in formats
    )
    return coalesce(*candidates, lit(None))


def _format_to_regex(date_format: str, padding: str = "") -> str:
    tokens = (match[0] for match in re.finditer(r"([A-Za-z])\1*|.", date_format))
    return anchor_pattern(
        "".join(
            _FORMAT_TOKEN_PATTERNS.get(token, re.escape(token)) for token in tokens
        ),
        padding,
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a date formatted exactly as ``YYYY-MM-DD``, or return null."""
    return when(text.rlike(anchor_pattern(_ISO_DATE)), text.try_cast("date"))


def parse_iso_instant(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.ffffff]`` followed by ``Z`` or a UTC offset, or return null."""
    local_as_utc = regexp_replace(text, _ISO_INSTANT, "$1Z").try_cast("timestamp")
    sign = when(text.substr(-6, 1) == "-", -1).otherwise(1)
    minutes = text.substr(-5, 2).try_cast("long") * 60 + text.substr(-2, 2).try_cast(
        "long"
    )
    offset = when(text.endswith("Z"), 0).otherwise(sign * minutes * _MICROS_PER_MINUTE)
    return when(
        text.rlike(_ISO_INSTANT), timestamp_micros(unix_micros(local_as_utc) - offset)
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def to_year_month(date_or_text: Column) -> Column:
    """Format a date as ``YYYY-MM``. Strings are truncated to seven characters, unvalidated."""
    return date_or_text.cast("string").substr(1, 7)


def is_valid_month(text: Column) -> Column:
    """Check whether ``text`` is ``YYYY-MM`` with a month from 01 to 12."""
    return text.rlike(anchor_pattern("[0-9]{4}-(?:0[1-9]|1[0-2])"))


def to_month_index(month: Column) -> Column:
    """Convert a valid ``YYYY-MM`` to an index in which consecutive months differ by one."""
    return (
        month.substr(1, 4).try_cast("int") * 12 + month.substr(6, 2).try_cast("int") - 1
    )
