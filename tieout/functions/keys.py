"""Match keys, defined as tuples of normalized column names. Matching compares the typed columns directly."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, isnull, xxhash64

DAY_KEY = ("business_date",)
CARD_KEY = ("program", "last_four")
RELAXED_KEY = (*CARD_KEY, "stan")
REVERSAL_KEY = (*RELAXED_KEY, "local_time")
EXACT_KEY = (*REVERSAL_KEY, "total")
BASE_KEY = ("last_four", "base_amount", "local_time")
MERCHANT_KEY = (*BASE_KEY, "merchant")


@dataclass(frozen=True)
class MatchKeys:
    """The normalized key columns for each matching pass.

    Attributes:
        relaxed: Columns that identify a payment. The relaxed pass and the duplicate flag use only these.
        moment: Columns added to ``relaxed`` for reversal removal. The exact pass adds these and the total.
        base: Match key for the base amount pass.
        merchant: Columns added to ``base`` for the merchant pass.
        nullable: Columns of ``relaxed`` and ``moment`` compared with null-safe equality. A null in any
            of the others excludes the row from matching.
    """

    relaxed: tuple[str, ...] = RELAXED_KEY
    moment: tuple[str, ...] = ("local_time",)
    base: tuple[str, ...] = BASE_KEY
    merchant: tuple[str, ...] = ("merchant",)
    nullable: tuple[str, ...] = ("last_four",)

    @property
    def exact(self) -> tuple[str, ...]:
        return (*self.relaxed, *self.moment, "total")

    @property
    def keyed(self) -> str:
        """SQL predicate that checks all required key columns are non-null."""
        conditions = (
            f"{name} IS NOT NULL"
            for name in (*self.relaxed, *self.moment)
            if name not in self.nullable
        )
        return f"({' AND '.join(conditions) or 'true'})"

    @property
    def matchable(self) -> str:
        """SQL predicate that checks all required key columns and the total are non-null."""
        return f"({self.keyed} AND total IS NOT NULL)"


STANDARD_KEYS = MatchKeys()
KEYED = STANDARD_KEYS.keyed
MATCHABLE = STANDARD_KEYS.matchable

# Nulls in these fields become a placeholder in the key string. A null in any other field makes the whole key null.
_NULL_PLACEHOLDER_FIELDS = ("last_four", "total", "base_amount")
_NULL_PLACEHOLDER = "nan"


def exact_key_hash() -> Column:
    """Return a 64-bit hash of the exact key. Spark's hash skips nulls, so a null flag for the card is included."""
    return xxhash64(*EXACT_KEY, isnull("last_four"))


def composite_match_key(*fields: str) -> Column:
    """Concatenate ``fields`` with ``-`` into a readable key for looking up a payment in both feeds."""
    parts = (
        (
            f"coalesce(string({name}), '{_NULL_PLACEHOLDER}')"
            if name in _NULL_PLACEHOLDER_FIELDS
            else f"string({name})"
        )
        for name in fields
    )
    return expr(" || '-' || ".join(parts))
