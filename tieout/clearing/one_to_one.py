"""Link each settlement to exactly one posting, and compare the two."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tieout.feeds import Feeds
from tieout.functions.dates import parse_settlement_date
from tieout.functions.keys import DAY_KEY, EXACT_KEY, MATCHABLE
from tieout.operators.drawdown import with_bin_owner
from tieout.operators.normalize import normalize_feeds
from tieout.operators.pairs import pair_in_order
from tieout.settings import DEFAULTS, Settings

_COMPARED_FIELDS = ("bank", "merchant", "base_amount", "settlement_date")


def _pair_by_exact_key(rows: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    return pair_in_order(
        rows.filter(MATCHABLE), (*DAY_KEY, *EXACT_KEY), ["row_id"], ["row_id", *columns]
    )


def match_one_to_one(rows: DataFrame) -> DataFrame:
    """Pair normalized rows by exact key in file order, so that only surplus duplicates stay open."""
    return _pair_by_exact_key(rows).selectExpr(
        "network.row_id AS network_row_id",
        "ledger.row_id AS ledger_row_id",
        "business_date",
        """CASE WHEN ledger IS NULL THEN 'network_only'
                WHEN network IS NULL THEN 'ledger_only'
                ELSE 'matched' END AS status""",
        "total",
    )


def compare_matched_fields(feeds: Feeds, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per field that differs within a matched pair, such as a posting booked to the wrong bank."""
    rows = normalize_feeds(
        feeds.replacing(network=with_bin_owner(feeds.network, feeds.bank_bins)),
        settings,
        network_carry=[
            expr("bin_owner AS bank"),
            expr("business_date AS settlement_date"),
        ],
        ledger_carry=[
            parse_settlement_date("settlementdate", settings.date_formats).alias(
                "settlement_date"
            )
        ],
    )
    stack_args = ", ".join(
        f"'{name}', string(network.{name}), string(ledger.{name})"
        for name in _COMPARED_FIELDS
    )
    return (
        _pair_by_exact_key(rows, _COMPARED_FIELDS)
        .filter("network IS NOT NULL AND ledger IS NOT NULL")
        .selectExpr(
            "*",
            f"stack({len(_COMPARED_FIELDS)}, {stack_args}) AS (field, network_value, ledger_value)",
        )
        .filter("NOT network_value <=> ledger_value")
        .selectExpr(
            "network.row_id AS network_row_id",
            "field",
            "ledger.row_id AS ledger_row_id",
            "business_date",
            "network_value",
            "ledger_value",
        )
    )
