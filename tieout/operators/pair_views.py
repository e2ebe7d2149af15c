"""Materialize the row pairs of the base amount and merchant passes.

Verdicts and totals are computed from counts and don't need these views. Each function here generates only the
pairs it returns. ``counts_df`` is the output of the base amount pass, and ``keys`` are that pass's grouping
keys. Checkpoint ``counts_df`` first, as it is read more than once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tieout.functions.keys import BASE_KEY, RELAXED_KEY
from tieout.operators.cascade import get_uncleared_rows
from tieout.operators.frames import repeat_rows, union_by_name
from tieout.operators.matcher import Matcher
from tieout.operators.pairs import (
    MATCH_COUNT_COLUMNS,
    join_same_kind_pairs,
    lone_rows,
    join_all_pairs,
    with_match_counts,
    join_different_kind_pairs,
)
from tieout.schemas import SIDES
from tieout.workspace import checkpoint


def _get_pairing_columns(matcher: Matcher, *extra_columns: str) -> list[str]:
    return list(
        dict.fromkeys(
            (
                "side",
                "row_id",
                *matcher.by_base_amount.keys,
                *BASE_KEY,
                "total",
                *extra_columns,
            )
        )
    )


def checkpoint_match_counts(matcher: Matcher, *extra_columns: str) -> DataFrame:
    """Checkpoint the base amount pass with only the columns needed to identify and pair rows, plus ``extra_columns``."""
    return checkpoint(
        matcher.base_amount_pass().select(
            _get_pairing_columns(matcher, *MATCH_COUNT_COLUMNS, *extra_columns)
        )
    )


def pair_by_base_amount(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all matched pairs and unmatched rows, as in a full outer join."""
    return union_by_name(lone_rows(counts_df), join_all_pairs(counts_df, keys))


def classify_network_only(counts_df: DataFrame) -> DataFrame:
    """Return settlements with no matching posting."""
    return lone_rows(counts_df.filter("side = 'network'"))


def classify_ledger_only(counts_df: DataFrame) -> DataFrame:
    """Return postings with no matching settlement."""
    return lone_rows(counts_df.filter("side = 'ledger'"))


def classify_equal_total(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return pairs with equal totals."""
    return join_same_kind_pairs(counts_df, keys, "total")


def classify_fee_mismatch(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return pairs with different totals, including totals of opposite sign."""
    return join_different_kind_pairs(counts_df, keys, "total")


def flatten_base_amount_pairs(pairs_df: DataFrame) -> DataFrame:
    """Flatten the pairs of the base amount pass into top-level columns and classify each in ``kind``."""
    return pairs_df.selectExpr(
        *(f"{side}.row_id AS {side}_row_id" for side in SIDES),
        "coalesce(network, ledger).business_date AS business_date",
        """CASE WHEN ledger IS NULL THEN 'network_only'
                WHEN network IS NULL THEN 'ledger_only'
                WHEN network.total = ledger.total THEN 'equal'
                ELSE 'fee_mismatch' END AS kind""",
        *(f"coalesce(network, ledger).{name} AS {name}" for name in BASE_KEY),
        *(f"{side}.total AS {side}_total" for side in SIDES),
    )


def pair_by_merchant(matcher: Matcher) -> DataFrame:
    """Return the merchant pass exceptions: unmatched rows, and new pairs with different totals."""
    merchant_keys = matcher.keys.merchant
    base_counts_df = checkpoint_match_counts(matcher, "tranlog_id", *merchant_keys)
    merchant_counts_df = checkpoint(
        matcher.merchant_pass(base_counts_df, weight="int(halves > 0)").filter(
            "halves > 0"
        )
    )
    exceptions_df = union_by_name(
        lone_rows(merchant_counts_df),
        join_different_kind_pairs(
            merchant_counts_df, (*matcher.by_base_amount.keys, *merchant_keys), "total"
        ),
    )
    return repeat_rows(
        exceptions_df.selectExpr("*", "coalesce(network.halves, 1) AS copies"), "copies"
    )


def pair_duplicates(matcher: Matcher) -> DataFrame:
    """Pair each flagged duplicate on either side with each of its equal-total matches."""
    # Every row is a match candidate for the other side's duplicates. A duplicate is also emitted for its own side.
    flagged_sides_sql = "if(is_duplicate, array('network', 'ledger'), array_remove(array('network', 'ledger'), side))"
    candidates_df = (
        get_uncleared_rows(matcher.trace())
        .filter("base_amount IS NOT NULL")
        .selectExpr(
            *_get_pairing_columns(matcher, *RELAXED_KEY),
            f"explode({flagged_sides_sql}) AS flagged_side",
        )
    )
    matched_df = with_match_counts(
        candidates_df, matcher.by_base_amount, "flagged_side", kind="total"
    ).filter("alike_partners > 0")
    return (
        join_same_kind_pairs(
            checkpoint(matched_df),
            (*matcher.by_base_amount.keys, "flagged_side"),
            "total",
        )
        .selectExpr(
            "if(network.flagged_side = 'network', network, ledger) AS flagged",
            "if(network.flagged_side = 'network', ledger.row_id, network.row_id) AS partner_row_id",
        )
        .select(
            "flagged.side",
            "flagged.row_id",
            "partner_row_id",
            *(f"flagged.{name}" for name in (*matcher.scope, *RELAXED_KEY, "total")),
        )
    )
