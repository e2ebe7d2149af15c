"""Parse settlement dates and terminal times, which both arrive as free text."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    substring,
    translate,
    try_to_date,
    when,
)

from tieout.functions.text import is_full_match
from tieout.functions.timestamps import parse_timestamp

REPORT_DATE_FORMAT = "M/d/yy"
ANY_FORMAT = "any"

# Regex for each date format field. On its own, Spark's parser also accepts signs and extra digits.
_FIELD_PATTERNS = {
    "yyyy": "[1-9][0-9]{3}",
    "yy": "[0-9]{2}",
    "MMMM": "[A-Za-z]{3,9}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
    "HH": "(?:[01][0-9]|2[0-3])",
    "H": "(?:[01]?[0-9]|2[0-3])",
    "hh": "(?:0[1-9]|1[0-2])",
    "h": "(?:0?[1-9]|1[0-2])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    **{"S" * digits: f"[0-9]{{1,{digits}}}" for digits in range(1, 10)},
    "a": "[AaPp][Mm]",
}


def date_range(first_day: date, last_day: date) -> list[date]:
    """Return every calendar date from ``first_day`` to ``last_day``, inclusive."""
    return [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]


def _format_to_regex(pattern: str) -> str:
    tokens = re.findall(r"'[^']+'|y+|M+|d+|H+|h+|m+|s+|S+|.", pattern)
    unsupported = [
        token for token in tokens if token.isalpha() and token not in _FIELD_PATTERNS
    ]
    if unsupported:
        raise ValueError(
            f"Date format {pattern!r} uses {unsupported}; only {list(_FIELD_PATTERNS)} are supported."
        )
    return "".join(
        _FIELD_PATTERNS.get(token, re.escape(token.strip("'"))) for token in tokens
    )


def parse_settlement_date(text: Column | str, formats: Sequence[str]) -> Column:
    """Parse a date using the first format that fully matches, treating ``-`` as ``/``; return null if none does."""
    normalized = translate(text, "-", "/")

    def parse_with_format(fmt: str) -> Column:
        if fmt == ANY_FORMAT:
            return parse_timestamp(text)["parsed_date"]
        return when(
            is_full_match(normalized, _format_to_regex(fmt)),
            try_to_date(normalized, fmt),
        )

    return coalesce(*(parse_with_format(fmt.replace("-", "/")) for fmt in formats))


def format_settlement_date(text: Column | str, formats: Sequence[str]) -> Column:
    """Format a settlement date for reports, e.g. ``3/5/19``; return null if it can't be parsed."""
    return date_format(parse_settlement_date(text, formats), REPORT_DATE_FORMAT)


def is_valid_time(text: Column | str) -> Column:
    """Check whether the text is a valid 24-hour ``HH:mm:ss`` time."""
    return is_full_match(text, _format_to_regex("HH:mm:ss"))


def seconds_since_midnight(text: Column | str) -> Column:
    """Convert an ``HH:mm:ss`` time to seconds since midnight; return null if it is invalid."""
    hours, minutes, seconds = (
        substring(text, start, 2).try_cast("int") for start in (1, 4, 7)
    )
    return when(is_valid_time(text), hours * 3600 + minutes * 60 + seconds)
