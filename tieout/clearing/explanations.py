"""Assign one explanation to each open item, so that analysts can start with the unexplained ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tieout.clearing.batched import get_batched_postings
from tieout.clearing.bundles import assign_bundles
from tieout.clearing.closest import assign_closest_matches
from tieout.clearing.late import match_late_postings
from tieout.clearing.taken_back import find_reversed_postings
from tieout.feeds import Feeds
from tieout.functions.keys import DAY_KEY, EXACT_KEY
from tieout.operators.frames import union_by_name
from tieout.operators.matcher import Matcher
from tieout.operators.normalize import union_sides
from tieout.operators.pairs import pair_in_order
from tieout.schemas import SIDES
from tieout.settings import DEFAULTS, Settings
from tieout.workspace import checkpoint, scratch_table

_ITEM_KEY = ["side", "row_id", "business_date"]


def explain_open_items(
    feeds: Feeds, settings: Settings = DEFAULTS, trace: DataFrame | None = None
) -> DataFrame:
    """Return every open item with its ``explanation`` and the first supporting row from the other feed.

    The matching rules run in descending order of confidence, each on the items that are still unexplained:

    * 'late': the same payment is open in the other feed on another day
    * 'batched': the settlement's posting was excluded because it was batched
    * 'reversed': its posting was booked and then reversed
    * 'near': it appears in the other feed with a slightly different time or total
    * 'bundled': one posting combines two or three settlements

    A row supports only one explanation, so surplus duplicates remain 'unexplained', like any other unmatched item.
    Pass ``trace`` to reuse a stored ``Matcher.trace()`` of these feeds.
    """
    matcher = Matcher.of(feeds, settings)
    trace = checkpoint(matcher.trace()) if trace is None else trace
    reversal_key = (*settings.keys.relaxed, *settings.keys.moment)
    match_rules = {
        "late": match_late_postings,
        "batched": lambda items: _link_one_to_one(
            items, get_batched_postings(feeds.ledger, settings), EXACT_KEY
        ),
        "reversed": lambda items: _link_one_to_one(
            items, find_reversed_postings(trace, settings.keys), reversal_key
        ),
        "near": lambda items: _with_side_dates(assign_closest_matches(items)),
        "bundled": lambda items: _with_side_dates(assign_bundles(items)),
    }
    unexplained = scratch_table(matcher.open_items(trace))
    explained = []
    for explanation, find_links in match_rules.items():
        with_partners = scratch_table(
            unexplained.join(
                _get_first_partners(find_links(unexplained)), _ITEM_KEY, "left"
            )
        )
        explained.append(
            with_partners.filter("partner IS NOT NULL").withColumn(
                "explanation", lit(explanation)
            )
        )
        unexplained = with_partners.filter("partner IS NULL").drop("partner")
    return union_by_name(
        *explained, unexplained.withColumn("explanation", lit("unexplained"))
    ).select(*_ITEM_KEY, "program", "total", "explanation", "partner.*")


def _link_one_to_one(
    items: DataFrame, postings: DataFrame, match_key: Sequence[str]
) -> DataFrame:
    """Link open settlements one-to-one to postings with the same day and key, in file order."""
    match_key = (*DAY_KEY, *match_key)
    rows = union_sides(
        *(
            df.select("row_id", *match_key)
            for df in (items.filter("side = 'network'"), postings)
        )
    )
    pairs = pair_in_order(checkpoint(rows), match_key, ["row_id"], ["row_id"]).dropna(
        subset=list(SIDES)
    )
    return _with_side_dates(
        pairs.selectExpr(
            *DAY_KEY, *(f"{side}.row_id AS {side}_row_id" for side in SIDES)
        )
    )


def _with_side_dates(links: DataFrame) -> DataFrame:
    return links.withColumns({f"{side}_date": col("business_date") for side in SIDES})


def _get_first_partners(links: DataFrame) -> DataFrame:
    """Unpivot the links into one row per item, with the first ``partner`` that it is linked to."""
    unpivot_expr = """stack(2,
        'network', network_row_id, network_date, ledger_row_id, ledger_date,
        'ledger', ledger_row_id, ledger_date, network_row_id, network_date
    ) AS (side, row_id, business_date, partner_row_id, partner_date)"""
    first_partner = F.min(struct("partner_row_id", "partner_date")).alias("partner")
    return links.selectExpr(unpivot_expr).groupBy(*_ITEM_KEY).agg(first_partner)
