"""Parse the date and time formats used in ledgers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat_ws,
    format_string,
    get,
    left,
    lit,
    lower,
    lpad,
    regexp_replace,
    rlike,
    rpad,
    split,
    struct,
    transform,
    translate,
    trim,
    when,
)

_MONTHS = "january february march april may june july august september october november december".split()
_SHORT_MONTHS = [name[:3] for name in _MONTHS]

_FULL_YEAR = "(?<year>[1-9][0-9]{3})"
_YEAR = "(?<year>[1-9][0-9]{3}|[0-9]{2})"
_MONTH = "(?<month>[0-9]{1,2})"
_MONTH_NAME = f"(?<month>{'|'.join((*_MONTHS, *_SHORT_MONTHS))})"
_DAY = "(?<day>[0-9]{1,2})"
_DATE_PATTERNS = (
    f"{_FULL_YEAR}/{_MONTH}/{_DAY}",
    f"{_MONTH}/{_DAY}/{_YEAR}",
    _FULL_YEAR + "(?<month>[0-9]{2})(?<day>[0-9]{2})",
    f"{_DAY}/{_MONTH_NAME}/{_YEAR}",
    f"{_DAY} {_MONTH_NAME} {_YEAR}",
    f"{_MONTH_NAME} {_DAY},? {_YEAR}",
)
_TIME = (
    "(?<hour>[0-9]{1,2}):(?<minute>[0-5][0-9])"
    r"(?::(?<second>[0-5][0-9])(?:\.(?<fraction>[0-9]{1,9}))?)?(?: (?<half>[AP])M)?"
)
_PARTS = ("year", "month", "day", "hour", "minute", "second", "fraction", "half")


def parse_timestamp(text: Column | str) -> Column:
    """Parse a string into a struct of ``parsed_date`` and ``parsed_time``, or null if unrecognized or invalid.

    Dates are either numeric (year first or month first) or use an English month name. An optional 24-hour or AM/PM
    time may follow a space or ``T``. Parsing ignores case and surrounding spaces, and treats ``-`` as ``/``.
    ``parsed_time`` is formatted as ``HH:mm:ss.SSSSSS``, and is null if the input has no time.
    """
    cleaned = trim(translate(text, "-", "/"))
    replacement = lit(";".join(f"${{{part}}}" for part in _PARTS))
    patterns = (
        lit(rf"(?i)\A{date_pattern}(?:[ T]{_TIME})?\z")
        for date_pattern in _DATE_PATTERNS
    )
    parts = coalesce(
        *(
            when(rlike(cleaned, p), regexp_replace(cleaned, p, replacement))
            for p in patterns
        )
    )
    # Transform a single-element array so the regexes are evaluated once, not once per reference to a part.
    return transform(array(split(lower(parts), ";")), _build_from_parts)[0]


def _build_from_parts(parts: Column) -> Column:
    year, month, day, hour, minute, second, fraction, am_pm = (
        get(parts, index) for index in range(len(_PARTS))
    )
    month = coalesce(
        month.try_cast("bigint"),
        array_position(lit(_SHORT_MONTHS), left(month, lit(3))),
    )
    date = concat_ws("-", lpad(year, 4, "20"), month, day).try_cast("date")

    raw_hour = hour.try_cast("int")
    converted_hour = when(
        raw_hour.between(1, 12), raw_hour % 12 + when(am_pm == "p", 12).otherwise(0)
    )
    hour_of_day = (
        when(am_pm != "", converted_hour).when(raw_hour < 24, raw_hour).cast("string")
    )
    padded = (
        lpad(hour_of_day, 2, "0"),
        minute,
        lpad(second, 2, "0"),
        rpad(fraction, 6, "0"),
    )
    time = when(hour_of_day.isNotNull(), format_string("%s:%s:%s.%s", *padded))
    is_valid = date.isNotNull() & ((hour == "") | hour_of_day.isNotNull())
    return when(is_valid, struct(date.alias("parsed_date"), time.alias("parsed_time")))
