"""Drawdown calculation: the amount a bank owes per card program in each feed, and the variance between them.

It is computed from the raw feeds, independently of matching. The ledger keeps its original sign here, so the
two totals of a balanced program sum to 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tieout.feeds import Feeds
from tieout.functions.keys import DAY_KEY
from tieout.functions.money import round_money, sum_money
from tieout.functions.text import alias_exact
from tieout.operators.filters import filter_bank_scope, filter_nonzero, filter_unbatched
from tieout.operators.frames import null_safe_join
from tieout.operators.normalize import union_sides, with_settled_value
from tieout.schemas import SIDES, SOURCE_MONEY_SUM
from tieout.settings import DEFAULTS, Settings

UNKNOWN = "(unknown)"
DAY_AND_ISSUER = (*DAY_KEY, "issuer")


def filter_feeds_by_bank(feeds: Feeds, settings: Settings = DEFAULTS) -> Feeds:
    """Filter both feeds to the configured bank: settlements by BIN, postings by bank name."""
    bins = settings.bins
    if bins is None:
        bins = filter_bank_scope(feeds.bank_bins, "bank", [settings.bank]).select("bin")
    return feeds.replacing(
        network=filter_bank_scope(feeds.network, "bin", bins),
        ledger=filter_bank_scope(feeds.ledger, "bank", [settings.bank]),
    )


def with_bin_owner(network: DataFrame, bank_bins: DataFrame) -> DataFrame:
    """Add ``bin_owner``, the bank that owns each settlement's BIN, or null if the BIN isn't listed."""
    owners = (
        bank_bins.dropna(subset="bin")
        .groupBy("bin")
        .agg(F.min("bank").alias("bin_owner"))
    )
    return null_safe_join(network, owners, ["bin"], "left")


def with_issuers(feeds: Feeds) -> Feeds:
    """Add ``issuer`` to both feeds: each row's bank, or '(unknown)'."""
    network = with_bin_owner(feeds.network, feeds.bank_bins)
    return feeds.replacing(
        network=network.selectExpr(
            "* EXCEPT (bin_owner)", f"coalesce(bin_owner, '{UNKNOWN}') AS issuer"
        ),
        ledger=feeds.ledger.selectExpr("*", f"coalesce(bank, '{UNKNOWN}') AS issuer"),
    )


def drawdown_by_program(
    feeds: Feeds, settings: Settings = DEFAULTS, scope: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Compute each feed's row count and unrounded sum per program.

    A null value adds nothing to the sum, but its program still appears in the output. Supports streaming input.
    """
    program = alias_exact(col("program"), settings.drawdown_aliases).alias("program")
    amounts = union_sides(
        with_settled_value(feeds.network).select(*scope, program, "value"),
        filter_unbatched(feeds.ledger).selectExpr(*scope, "program", "total AS value"),
    )
    return (
        filter_nonzero(amounts, "value")
        .filter("program IS NOT NULL")
        .groupBy(*scope, "program")
        .agg(
            *(expr(f"count_if(side = '{side}') AS {side}_rows") for side in SIDES),
            *(
                sum_money(f"if(side = '{s}', value, NULL)", SOURCE_MONEY_SUM).alias(
                    f"{s}_sum"
                )
                for s in SIDES
            ),
        )
    )


def drawdown_variance(program_sums: DataFrame) -> DataFrame:
    """Derive ``network_total``, ``ledger_total`` and ``net`` from the two sums, rounding only at the end."""
    return program_sums.withColumns(
        {
            "network_total": round_money("network_sum"),
            "ledger_total": round_money("ledger_sum"),
            "net": round_money(expr("network_sum + ledger_sum")),
        }
    ).drop("network_sum", "ledger_sum")


def compute_bank_drawdown(feeds: Feeds, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the configured bank's drawdown, including the row count for each total."""
    return drawdown_variance(
        drawdown_by_program(filter_feeds_by_bank(feeds, settings), settings)
    )


def report_drawdown(feeds: Feeds, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the configured bank's daily drawdown report."""
    return compute_bank_drawdown(feeds, settings).drop("network_rows", "ledger_rows")


def drawdown_all_banks(feeds: Feeds, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the drawdown for every ``issuer``, including the row count for each total."""
    return drawdown_variance(
        drawdown_by_program(with_issuers(feeds), settings, DAY_AND_ISSUER)
    )
