"""Run all matching passes over normalized rows and produce a match result (verdict) per row.

After the netting cascade, the *base amount pass* matches rows on card, base amount and local time.
Matches with different totals are fee mismatches. Matches with equal totals continue to the *merchant pass*,
where they must also have the same merchant.

Both passes are defined as many-to-many joins, where m rows against n produce m * n pairs. The number of
times a row is reported can be derived from its match counts, so the pairs are never materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tieout.feeds import Feeds
from tieout.functions.keys import DAY_KEY, STANDARD_KEYS, MatchKeys
from tieout.operators.cascade import get_uncleared_rows, trace_cascade
from tieout.operators.frames import union_by_name
from tieout.operators.groups import Grouping, detect_skew
from tieout.operators.normalize import PassthroughColumns, normalize_feeds
from tieout.operators.pairs import MATCH_COUNT_COLUMNS, with_match_counts
from tieout.settings import DEFAULTS, Settings
from tieout.workspace import checkpoint

# Maps each exception reason to the column that counts how often a row is reported for that reason.
REASON_COUNTS = {
    "unmatched": "times_unmatched",
    "merchant_mismatch": "times_merchant_mismatch",
    "duplicate": "times_duplicate",
}


class Matcher:
    """Matches the unioned, normalized rows of both feeds. Extra columns are passed through.

    Rows only match when all ``scope`` columns agree. Creating a matcher runs one Spark job over a narrow
    projection to detect skew in the grouping keys of the cascade and the base amount pass.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: MatchKeys = STANDARD_KEYS,
        scope: Sequence[str] = DAY_KEY,
    ):
        self.rows = df
        self.keys = keys
        self.scope = tuple(scope)
        self._by_trace_number, self.by_base_amount = detect_skew(
            df.filter(keys.matchable), (*scope, *keys.relaxed), (*scope, *keys.base)
        )

    @classmethod
    def of(
        cls,
        feeds: Feeds,
        settings: Settings = DEFAULTS,
        network_carry: PassthroughColumns = (),
    ) -> Matcher:
        """Create a matcher from raw feeds that matches per business date across all banks."""
        return cls(
            normalize_feeds(feeds, settings, network_carry).drop("bin", "bank"),
            settings.keys,
        )

    def trace(self) -> DataFrame:
        """Return the rows remaining after the exact pass, annotated by ``trace_cascade``."""
        return trace_cascade(self.rows, self.keys, self._by_trace_number)

    def base_amount_pass(self, trace_df: DataFrame | None = None) -> DataFrame:
        """Return the cascade's uncleared rows with match counts, where ``alike_*`` counts equal totals.

        A row with a null base amount never matches. Pass ``trace_df`` to reuse a stored ``trace()`` result.
        """
        uncleared_df = get_uncleared_rows(
            self.trace() if trace_df is None else trace_df
        )
        return with_match_counts(
            uncleared_df,
            self.by_base_amount,
            kind="total",
            weight="int(base_amount IS NOT NULL)",
        )

    def open_items(self, trace_df: DataFrame | None = None) -> DataFrame:
        """Return the rows that are still unmatched at the end of the day."""
        uncleared_df = get_uncleared_rows(
            self.trace() if trace_df is None else trace_df
        )
        return (
            self.by_base_amount.attach(
                uncleared_df, _rows="count(*)", _postings="count_if(side = 'ledger')"
            )
            .filter("base_amount IS NULL OR _postings IN (0, _rows)")
            .drop("_rows", "_postings")
        )

    def merchant_pass(self, counts_df: DataFrame, weight: str = "halves") -> DataFrame:
        """Recompute match counts by merchant for the matched rows of a checkpointed base amount pass.

        Adds ``halves``, the number of times a row enters this pass, which is also its default ``weight`` in
        the new counts. The previous counts move into the ``by_base_amount`` struct.
        """
        count_columns_sql = ", ".join(MATCH_COUNT_COLUMNS)
        # Settlements have no posting id, so _own_id puts each in its own group when grouping by that id.
        matched_df = counts_df.filter("partners > 0").selectExpr(
            "*", "if(side = 'network', row_id, NULL) AS _own_id"
        )
        posting_grouping, base_amount_grouping = detect_skew(
            matched_df, (*self.scope, "tranlog_id", "_own_id"), self.by_base_amount.keys
        )
        weighted_df = _with_merchant_pass_weight(
            matched_df, posting_grouping
        ).selectExpr(
            f"* EXCEPT ({count_columns_sql}, _own_id)",
            f"struct({count_columns_sql}) AS by_base_amount",
        )
        return with_match_counts(
            weighted_df,
            base_amount_grouping,
            *self.keys.merchant,
            kind="total",
            weight=weight,
        )

    def verdicts(self, trace_df: DataFrame | None = None) -> DataFrame:
        """Return the checkpointed base amount pass with each row's line count in each report.

        ``times_listed`` counts the row's lines in its own side's report, and the ``REASON_COUNTS`` columns
        break that down by reason. ``times_fee_mismatch`` counts its lines in the fee report.
        """
        counts_df = checkpoint(self.base_amount_pass(trace_df))
        matched_df = self.merchant_pass(counts_df).selectExpr(
            f"* EXCEPT ({', '.join(MATCH_COUNT_COLUMNS)}, by_base_amount, halves)",
            "by_base_amount.*",
            "halves * if(partners = 0, 1, partners - alike_partners) AS times_merchant_mismatch",
        )
        # Literal zeros let the optimizer prune the unmatched branch when a query only needs matched rows.
        zero_counts = dict.fromkeys(
            ("partners", "alike_partners", "times_merchant_mismatch"), lit(0)
        )
        return (
            union_by_name(
                counts_df.filter("partners = 0").withColumns(zero_counts),
                checkpoint(matched_df),
            )
            .selectExpr(
                "*",
                "bigint(partners = 0) AS times_unmatched",
                "if(side = 'ledger' AND is_duplicate, alike_partners, 0) AS times_duplicate",
                "partners - alike_partners AS times_fee_mismatch",
            )
            .selectExpr("*", f"{' + '.join(REASON_COUNTS.values())} AS times_listed")
        )

    def reported(self, trace_df: DataFrame | None = None) -> DataFrame:
        """Return the verdicts for rows that appear in at least one report."""
        return self.verdicts(trace_df).filter("times_listed + times_fee_mismatch > 0")


def _with_merchant_pass_weight(
    counts_df: DataFrame, posting_grouping: Grouping
) -> DataFrame:
    """Add ``halves``, the number of times a row of the base amount pass enters the merchant pass.

    A settlement counts once per equal-total match. Among postings with an equal-total match, only the latest
    version of each posting id counts, with weight 1. All null ids are treated as the same id.
    """
    return posting_grouping.attach(
        counts_df, _last_version="max(if(alike_partners > 0, row_id, NULL))"
    ).selectExpr(
        "* EXCEPT (_last_version)",
        "if(side = 'network', alike_partners, int(row_id <=> _last_version)) AS halves",
    )
