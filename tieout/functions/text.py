"""String column helpers. Whitespace and case are preserved unless a function states otherwise."""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lit,
    regexp_replace,
    replace,
    right,
    rlike,
    translate,
    when,
)


def alias_substring(name: Column, aliases: Mapping[str, str]) -> Column:
    """Replace every occurrence of each alias, in the order given."""
    for alias, replacement in aliases.items():
        name = replace(name, lit(alias), lit(replacement))
    return name


def alias_exact(name: Column, aliases: Mapping[str, str]) -> Column:
    """Replace a name only if it exactly matches an alias."""
    return coalesce(
        *(when(name == alias, replacement) for alias, replacement in aliases.items()),
        name,
    )


def suffix_normalize(text: Column | str, length: int) -> Column:
    """Return the last ``length`` characters. Shorter strings are unchanged."""
    return right(text, lit(length))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Unlike ``$``, this does not ignore a trailing newline."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def clean_merchant_name(name: Column | str) -> Column:
    """Uppercase ASCII letters and remove non-alphanumeric ASCII characters. Non-ASCII characters are unchanged."""
    stripped = regexp_replace(name, r"[\p{ASCII}&&[^A-Za-z0-9]]", "")
    return translate(stripped, string.ascii_lowercase, string.ascii_uppercase)


def get_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )
