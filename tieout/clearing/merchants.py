"""Fuzzy match merchant names to distinguish spelling variants and truncations from different merchants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tieout.functions.text import clean_merchant_name
from tieout.operators.cascade import get_uncleared_rows
from tieout.operators.frames import choose_partition_count
from tieout.operators.matcher import Matcher
from tieout.operators.pairs import with_match_counts, join_different_kind_pairs
from tieout.schemas import SIDES
from tieout.workspace import checkpoint

_EITHER_CONTAINS_OTHER = (
    "(contains(network_name, ledger_name) OR contains(ledger_name, network_name))"
)
# If one name contains the other, use the length difference and skip Levenshtein, which is slow on names with long notes.
_DISTANCE = f"""if({_EITHER_CONTAINS_OTHER},
                   abs(length(network_name) - length(ledger_name)),
                   levenshtein(network_name, ledger_name))"""


def match_similar_merchants(
    matcher: Matcher, characters_per_edit: int = 5
) -> DataFrame:
    """Return equal-amount pairs whose merchant names differ, with the edit ``distance`` between the cleaned names.

    ``same_merchant`` is true if both names are non-empty and either one contains the other or the longer one
    has at least ``characters_per_edit`` characters per edit.
    """
    grouping = matcher.by_base_amount
    merchant_rows = (
        get_uncleared_rows(matcher.trace())
        .filter("base_amount IS NOT NULL AND merchant IS NOT NULL")
        .select("side", "row_id", *grouping.keys, "total", "merchant")
    )
    candidates = checkpoint(
        with_match_counts(merchant_rows, grouping, "total", kind="merchant").filter(
            "partners > alike_partners"
        )
    )
    return (
        join_different_kind_pairs(candidates, (*grouping.keys, "total"), "merchant")
        .select(
            *(col(f"{side}.row_id").alias(f"{side}_row_id") for side in SIDES),
            *(
                clean_merchant_name(f"{side}.merchant").alias(f"{side}_name")
                for side in SIDES
            ),
        )
        .repartition(
            choose_partition_count(candidates), "network_row_id", "ledger_row_id"
        )
        .selectExpr("*", f"{_DISTANCE} AS distance")
        .selectExpr(
            "*",
            f"""network_name <> '' AND ledger_name <> '' AND (
                    {_EITHER_CONTAINS_OTHER}
                    OR {characters_per_edit} * distance <= greatest(length(network_name), length(ledger_name))
                ) AS same_merchant""",
        )
    )
