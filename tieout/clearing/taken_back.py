"""Find settlements that appear unposted because their posting was reversed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tieout.functions.keys import DAY_KEY, STANDARD_KEYS, MatchKeys
from tieout.operators.groups import detect_key_skew, skew_aware_join
from tieout.workspace import checkpoint


def find_reversed_postings(
    trace: DataFrame, keys: MatchKeys = STANDARD_KEYS
) -> DataFrame:
    """Return the originals in each reversal group of a materialized ``trace``: rows with the first row's sign."""
    cancelled = trace.filter("cleared_by = 'reversal'")
    by_reversal_key = detect_key_skew(
        cancelled, (*DAY_KEY, *keys.relaxed, *keys.moment)
    )
    return by_reversal_key.attach(cancelled, original="min_by(total, row_id)").filter(
        "sign(total) = sign(original)"
    )


def match_reversed_postings(
    open_items: DataFrame, trace: DataFrame, keys: MatchKeys = STANDARD_KEYS
) -> DataFrame:
    """Join open settlements to the reversed postings in ``trace`` on date, card, trace number and local time.

    Returns the posting count, and the first posting with its ``posted_total``. ``fee_only`` is true when that
    posting matches the settlement's base amount but not its total: a fee mismatch hidden by the reversal.
    """
    reversal_key = (*DAY_KEY, *keys.relaxed, *keys.moment)
    reversed_postings = (
        trace.filter("cleared_by = 'reversal'")
        .groupBy(*reversal_key)
        .agg(
            count("*").alias("postings"),
            expr("min(struct(row_id, total, base_amount)) AS original"),
        )
    )
    settlements = checkpoint(open_items.filter("side = 'network'"))
    return skew_aware_join(settlements, reversed_postings, reversal_key).selectExpr(
        "row_id AS network_row_id",
        "original.row_id AS ledger_row_id",
        "business_date",
        "total",
        "original.total AS posted_total",
        "postings",
        "coalesce(base_amount = original.base_amount AND total <> original.total, false) AS fee_only",
    )
