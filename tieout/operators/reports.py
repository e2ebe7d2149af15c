"""Build the three exception reports from the matcher's verdicts.

Source columns not needed for matching are passed through in one struct per row, which avoids joining
back to the full feed. All reports restore the ledger's sign convention, in which purchases are negative.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tieout.feeds import Feeds
from tieout.functions.dates import format_settlement_date
from tieout.functions.keys import DAY_KEY
from tieout.functions.money import flip_sign
from tieout.operators.filters import fill_null_defaults
from tieout.operators.frames import repeat_rows, union_by_name
from tieout.operators.matcher import REASON_COUNTS
from tieout.operators.normalize import normalize_feeds
from tieout.operators.pair_views import classify_fee_mismatch
from tieout.operators.pairs import pack_side
from tieout.schemas import (
    FEES_REPORT,
    LEDGER,
    NETWORK,
    NETWORK_ONLY_REPORT,
    OVERPOSTS_REPORT,
    SIDES,
    SOURCE,
)
from tieout.settings import DEFAULTS, Settings

# Maps each source column that is reported in normalized form to its normalized column name.
_NORMALIZED_REPORT_COLUMNS = {
    NETWORK: {
        "bin": "bin",
        "lastfour": "last_four",
        "program": "program",
        "amount": "base_amount",
        "stan": "stan",
        "fee": "fee",
        "locdatetime": "local_time",
        "caname": "merchant",
    },
    LEDGER: {
        "bank": "bank",
        "program": "program",
        "tranlog_id": "tranlog_id",
        "last_four": "last_four",
        "merchant": "merchant",
        "stan": "stan",
        "localtransactiondate": "local_time",
        "total": "total",
    },
}

# Columns present on both sides; the fee report prefixes them with the side name.
_SHARED_COLUMNS = ("row_id", "program", "stan", "total")


def build_report_input(
    feeds: Feeds,
    settings: Settings = DEFAULTS,
    scope: Sequence[str] = DAY_KEY,
    sides: Sequence[str] = SIDES,
) -> DataFrame:
    """Normalize and union both feeds, passing through the remaining source columns for each of ``sides``."""

    def get_passthrough_columns(side: str) -> list:
        remaining_columns = [
            name
            for name in SOURCE[side]
            if name not in _NORMALIZED_REPORT_COLUMNS[side]
        ]
        source_exprs = (
            [expr(f"struct({', '.join(remaining_columns)}) AS {side}_source")]
            if side in sides
            else []
        )
        return [*(name for name in scope if name not in DAY_KEY), *source_exprs]

    return normalize_feeds(
        feeds,
        settings,
        get_passthrough_columns(NETWORK),
        get_passthrough_columns(LEDGER),
    )


def explode_exception_reasons(verdicts_df: DataFrame) -> DataFrame:
    """Unpivot to one row per exception and ``reason``, with its number of report lines in ``copies``."""
    stack_args = ", ".join(
        f"'{reason}', {count_col}" for reason, count_col in REASON_COUNTS.items()
    )
    exceptions_df = verdicts_df.filter("times_listed > 0")
    return exceptions_df.selectExpr(
        "*", f"stack({len(REASON_COUNTS)}, {stack_args}) AS (reason, copies)"
    ).filter("copies > 0")


def expand_exception_lines(verdicts_df: DataFrame) -> DataFrame:
    """Expand exceptions to one row per report line. Only matched rows can repeat, so only they are shuffled."""
    unmatched_df = verdicts_df.filter("partners = 0").withColumn(
        "reason", lit("unmatched")
    )
    return union_by_name(
        unmatched_df,
        repeat_rows(
            explode_exception_reasons(verdicts_df.filter("partners > 0")), "copies"
        ),
    )


def report_columns(
    df: DataFrame, columns: Iterable[str], scope: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Select the scope and report columns in their published order, dropping intermediate columns."""
    return df.selectExpr(*dict.fromkeys((*scope, *columns)))


def report_network_only(
    verdicts_df: DataFrame, scope: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Report settlements with no posting or a merchant mismatch. A duplicate flag alone doesn't qualify a row."""
    return report_columns(
        _build_side_report(verdicts_df, NETWORK, scope), NETWORK_ONLY_REPORT, scope
    )


def report_overposts(
    verdicts_df: DataFrame,
    settings: Settings = DEFAULTS,
    scope: Sequence[str] = DAY_KEY,
) -> DataFrame:
    """Report postings with no settlement or a merchant mismatch, and duplicate postings."""
    formatted_df = _format_ledger_columns(
        _build_side_report(verdicts_df, LEDGER, scope), settings
    )
    return report_columns(formatted_df, OVERPOSTS_REPORT, scope)


def report_fees(
    counts_df: DataFrame, settings: Settings = DEFAULTS, scope: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Report settlement and posting pairs that match on card, base amount and local time but differ in total.

    ``counts_df`` is the base amount pass output or the verdicts. It is read three times, so checkpoint it.
    """
    mismatches_df = classify_fee_mismatch(
        counts_df, (*scope, *settings.keys.base)
    ).selectExpr(
        *(f"network.{name}" for name in scope),
        *(
            f"{side}.{name} AS {side}_{name}"
            for side in SIDES
            for name in _SHARED_COLUMNS
        ),
        *(
            column
            for side in SIDES
            for column in _unpack_source_columns(side, without=_SHARED_COLUMNS)
        ),
    )
    return report_columns(
        _format_ledger_columns(mismatches_df, settings), FEES_REPORT, scope
    )


def _unpack_source_columns(side: str, without: Sequence[str] = ()) -> list[str]:
    """Build SQL expressions that extract a side's source columns from the struct named after the side."""
    return [
        f"{side}.{_NORMALIZED_REPORT_COLUMNS[side].get(name, f'{side}_source.{name}')} AS {name}"
        for name in SOURCE[side]
        if name not in without
    ]


def _build_side_report(
    verdicts_df: DataFrame, side: str, scope: Sequence[str]
) -> DataFrame:
    common_columns = (*scope, "row_id", "reason", "base_amount")
    return pack_side(
        expand_exception_lines(verdicts_df), side, *common_columns
    ).selectExpr(
        *common_columns, f"{side}.total AS {side}_total", *_unpack_source_columns(side)
    )


def _format_ledger_columns(df: DataFrame, settings: Settings) -> DataFrame:
    return fill_null_defaults(df, ["batchnumber"]).withColumns(
        {
            "ledger_total": flip_sign("ledger_total"),
            "settlementdate": format_settlement_date(
                "settlementdate", settings.date_formats
            ),
        }
    )
