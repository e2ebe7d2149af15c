"""Break down reconciliation exceptions by cause and merchant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, desc, expr, row_number

from tieout.feeds import Feeds
from tieout.functions.money import sum_money
from tieout.operators.drawdown import UNKNOWN
from tieout.operators.matcher import Matcher
from tieout.operators.pairs import join_different_kind_representatives
from tieout.settings import DEFAULTS, Settings
from tieout.workspace import checkpoint

# Both totals use the network's sign convention here.
_FEE_CAUSE = """CASE WHEN sign(network.total) * sign(ledger.total) < 0 THEN 'opposite_sign'
                     WHEN network.fee = 0 THEN 'no_network_fee'
                     WHEN abs(ledger.total) = bround(network.base_amount, 2) THEN 'fee_not_posted'
                     ELSE 'fee_differs' END"""


def fee_mismatch_causes(feeds: Feeds, settings: Settings = DEFAULTS) -> DataFrame:
    """Aggregate fee mismatches by program, acquirer and cause to identify recoverable fees."""
    acquirer = expr(f"coalesce(acquirernetworkid, '{UNKNOWN}') AS acquirer")
    matcher = Matcher.of(feeds, settings, network_carry=[acquirer])
    unused_columns = {"tranlog_id", "merchant"} - set(settings.keys.base)
    mismatches = checkpoint(
        matcher.base_amount_pass()
        .filter("partners > alike_partners")
        .drop(*unused_columns)
    )
    return (
        join_different_kind_representatives(
            mismatches, matcher.by_base_amount.keys, "total"
        )
        .selectExpr(
            "*",
            "network.program AS network_program",
            "network.acquirer",
            f"{_FEE_CAUSE} AS cause",
        )
        .groupBy("network_program", "acquirer", "cause")
        .agg(
            F.sum("ledger.alike_peers").alias("pair_count"),
            count_distinct("network.business_date", "network.row_id").alias(
                "settlements"
            ),
            sum_money("(network.total - ledger.total) * ledger.alike_peers").alias(
                "difference"
            ),
        )
    )


def top_exception_merchants(exceptions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top merchants by gross exception value in each report, given the output of ``count_exceptions``."""
    # Spark pushes the rank limit down to each task, which avoids sorting a whole report in one partition.
    rank_window = Window.partitionBy("report").orderBy(desc("gross"), "merchant")
    return (
        exceptions.filter("merchant IS NOT NULL")
        .groupBy("report", "merchant")
        .agg(
            F.sum("copies").alias("exception_rows"),
            count_distinct("business_date").alias("day_count"),
            sum_money("abs(amount) * copies").alias("gross"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .select("report", "place", "merchant", "exception_rows", "day_count", "gross")
    )
