"""Find postings that combine two or three settlements into one entry.

Bundles are counted without being enumerated. Rows are bucketed into *slots* by card, merchant and time. Within a
slot, the sums of all settlement pairs are aggregated once into a timeline of when each sum enters and leaves the
matching window. For each candidate settlement of a posting, the timeline gives the number of pairs that sum to the
remainder. The cost of a slot is therefore quadratic rather than cubic in its distinct totals and times, and is
distributed by a tiled join.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, xxhash64

from tieout.functions.dates import seconds_since_midnight
from tieout.functions.keys import CARD_KEY, DAY_KEY
from tieout.functions.money import cents
from tieout.operators.frames import union_by_name
from tieout.operators.groups import GroupOperations, detect_key_skew, skew_aware_join
from tieout.operators.pairs import pair_in_order, tiled_join
from tieout.workspace import checkpoint, scratch_table

_CARD_MERCHANT_DAY_KEY = (*DAY_KEY, *CARD_KEY, "merchant")
_SLOT_KEY = (*DAY_KEY, "slot_id")
_TARGET_KEY = (*_SLOT_KEY, "seconds", "cents")
_PART_ID_COLUMNS = ("first_row_id", "second_row_id", "third_row_id")
_MAX_BUNDLE_SIZE = len(_PART_ID_COLUMNS)


def match_bundled_postings(
    open_items: DataFrame, within_seconds: int = 600, *, scatter: bool = False
) -> DataFrame:
    """Find open postings equal to the sum of two or three open settlements with the same card, merchant and time window.

    Returns the number of matching ``bundles`` and the best one: fewest parts first, then lowest ids.
    Postings are evaluated independently, so two may claim the same settlement. With ``scatter``, each posting
    ranks the ids in its own hash-based order, which makes such conflicts less likely.
    """
    slotted_items = checkpoint(_assign_time_slots(open_items, within_seconds))
    prepare = partial(_prepare_slots, within_seconds=within_seconds)
    slot_rows = checkpoint(
        detect_key_skew(slotted_items, (*_CARD_MERCHANT_DAY_KEY, "slot"))
        .rescanning()
        .apply(slotted_items, prepare)
    )
    postings = slot_rows.filter("side = 'ledger'")
    settlements = slot_rows.filter("side = 'network'")
    # An id's rank is the id XOR the posting's mask, so a second XOR recovers the id.
    targets = postings.filter("copy_no = 1").withColumn(
        "mask", xxhash64("row_id") if scatter else lit(0)
    )

    targets_with_counts = checkpoint(
        targets.join(_count_bundles(settlements, targets), [*_SLOT_KEY, "row_id"])
    )
    return skew_aware_join(
        postings, _select_best_bundles(settlements, targets_with_counts), _TARGET_KEY
    ).selectExpr(
        "row_id AS ledger_row_id",
        "business_date",
        "total",
        "bundles",
        *(
            f"get(ids, {index}) AS {name}"
            for index, name in enumerate(_PART_ID_COLUMNS)
        ),
    )


def assign_bundles(open_items: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Assign disjoint bundles until no remaining posting has one, returning one row per bundled settlement.

    Identical settlements are interchangeable, so claims on them are fulfilled in posting id order. A posting
    with an unfulfilled claim is retried against the remaining settlements.
    """
    duplicate_key = (*_CARD_MERCHANT_DAY_KEY, "local_time", "total")
    assignments = []
    items = checkpoint(open_items.select("side", "row_id", *duplicate_key))
    while True:
        settlements = items.filter("side = 'network'")
        requested_parts = checkpoint(
            match_bundled_postings(items, within_seconds, scatter=True).selectExpr(
                *DAY_KEY,
                "ledger_row_id",
                f"explode(array_compact(array({', '.join(_PART_ID_COLUMNS)}))) AS row_id",
            )
        )
        claims = skew_aware_join(requested_parts, settlements, (*DAY_KEY, "row_id"))
        claims = checkpoint(
            claims.selectExpr(
                "'ledger' AS side", "ledger_row_id AS row_id", *duplicate_key
            )
        )
        outcomes = checkpoint(
            pair_in_order(
                union_by_name(claims, settlements),
                duplicate_key,
                ["row_id"],
                ["row_id"],
            )
            .filter("ledger IS NOT NULL")
            .groupBy(*DAY_KEY, col("ledger.row_id").alias("row_id"))
            .agg(
                collect_list("network.row_id").alias("parts"),
                expr("bool_and(network IS NOT NULL) AS served"),
            )
        )
        fulfilled = outcomes.filter("served")
        unfulfilled = outcomes.filter("NOT served")
        assignments.append(
            fulfilled.selectExpr(
                *DAY_KEY, "explode(parts) AS network_row_id", "row_id AS ledger_row_id"
            )
        )
        if unfulfilled.isEmpty():
            return union_by_name(*assignments)
        unused_settlements = settlements.join(
            fulfilled.selectExpr(*DAY_KEY, "explode(parts) AS row_id"),
            [*DAY_KEY, "row_id"],
            "left_anti",
        )
        pending_postings = items.filter("side = 'ledger'").join(
            unfulfilled, [*DAY_KEY, "row_id"], "left_semi"
        )
        items = scratch_table(union_by_name(unused_settlements, pending_postings))


def _assign_time_slots(open_items: DataFrame, within_seconds: int) -> DataFrame:
    """Assign each posting to its time slot, and each settlement to every slot that its time window overlaps."""
    measures = seconds_since_midnight("local_time").alias("seconds"), cents(
        "total"
    ).alias("cents")
    margin_expr = f"if(side = 'network', {within_seconds}, 0)"
    slot_width = within_seconds + 1
    return (
        open_items.select("side", "row_id", *_CARD_MERCHANT_DAY_KEY, "total", *measures)
        .dropna()
        .selectExpr(
            "*",
            f"explode(sequence((seconds - {margin_expr}) div {slot_width}, (seconds + {margin_expr}) div {slot_width})) AS slot",
        )
    )


def _prepare_slots(
    rows: DataFrame, groups: GroupOperations, within_seconds: int
) -> DataFrame:
    """Keep the slots that can contain a bundle, and add each row's matching window as ``since`` and ``until``.

    Only the first three of a set of identical settlements can be in a best bundle, so the third is weighted to
    represent the remaining duplicates.
    """
    rows = groups.attach(
        rows,
        slot_id="min(if(side = 'ledger', row_id, NULL))",
        earliest="min(if(side = 'ledger', seconds, NULL))",
        latest="max(if(side = 'ledger', seconds, NULL))",
        lowest="min(if(side = 'network', cents, NULL))",
        highest="max(if(side = 'network', cents, NULL))",
        settlements="count_if(side = 'network')",
    ).filter("slot_id IS NOT NULL AND settlements >= 2")
    rows = groups.attach(rows, "side", "seconds", "cents", copies="count(*)")
    rows = groups.number(
        rows, "side", "seconds", "cents", order=["row_id"], name="copy_no"
    )
    return groups.attach(
        rows.filter(f"side = 'ledger' OR copy_no <= {_MAX_BUNDLE_SIZE}"),
        parts="count_if(side = 'network')",
        targets="count_if(side = 'ledger' AND copy_no = 1)",
    ).selectExpr(
        f"* EXCEPT ({', '.join(CARD_KEY)}, merchant, slot, settlements, copies)",
        f"if(copy_no = {_MAX_BUNDLE_SIZE}, copies - copy_no + 1, 1) AS stands_for",
        f"greatest(seconds - {within_seconds}, earliest) AS since",
        f"least(seconds + {within_seconds}, latest) AS until",
    )


def _cross_join_within_slots(
    settlements: DataFrame, other_rows: DataFrame, size_column: str, name: str
) -> DataFrame:
    """Cross join each slot's settlements with its ``other_rows``, as structs. ``size_column`` counts the latter."""
    common_columns = (
        *_SLOT_KEY,
        "parts AS network_size",
        f"{size_column} AS ledger_size",
    )
    sides = settlements.selectExpr(
        *common_columns, "struct(*) AS network"
    ), other_rows.selectExpr(*common_columns, "struct(*) AS ledger")
    return tiled_join(*sides, _SLOT_KEY).selectExpr(
        *_SLOT_KEY, "network AS part", f"ledger AS {name}"
    )


def _find_candidates(settlements: DataFrame, targets: DataFrame) -> DataFrame:
    return _cross_join_within_slots(settlements, targets, "targets", "target").filter(
        "target.seconds BETWEEN part.since AND part.until"
    )


def _build_timeline(settlements: DataFrame) -> DataFrame:
    """Compute the ``change`` over time in the number of one- and two-settlement sets, by ``size`` and ``amount``."""
    single_row_sets = settlements.selectExpr(
        *_SLOT_KEY,
        "since",
        "until",
        "latest",
        "stack(2, 1, cents, stands_for, 2, 2 * cents, stands_for * (stands_for - 1) div 2) AS (size, amount, sets)",
    )
    cross_row_sets = (
        _cross_join_within_slots(settlements, settlements, "parts", "other")
        .filter("part.row_id < other.row_id")
        .selectExpr(
            *_SLOT_KEY,
            "greatest(part.since, other.since) AS since",
            "least(part.until, other.until) AS until",
            "part.latest",
            "2 AS size",
            "part.cents + other.cents AS amount",
            "part.stands_for * other.stands_for AS sets",
        )
    )
    return (
        union_by_name(single_row_sets, cross_row_sets)
        .filter("since <= until AND sets > 0")
        .selectExpr("*", "stack(2, since, sets, until + 1, -sets) AS (seconds, change)")
        .filter("seconds <= latest")
        .groupBy(*_SLOT_KEY, "size", "amount", "seconds")
        .agg(F.sum("change").alias("change"))
    )


def _count_bundles(settlements: DataFrame, targets: DataFrame) -> DataFrame:
    """Count each posting's ``bundles``. If they all have three parts, ``anchor`` is the first part of the best one.

    The number of three-part bundles containing a settlement is the number of pairs that sum to the remainder,
    excluding pairs that contain the settlement itself. This counts each bundle once per part.
    """
    remainder_lookups = (
        _find_candidates(settlements, targets)
        .selectExpr(
            "*",
            "stack(2, 2, target.cents - part.cents, 1, target.cents - 2 * part.cents) AS (size, amount)",
        )
        .filter("amount BETWEEN size * part.lowest AND size * part.highest")
        .selectExpr(
            *_SLOT_KEY,
            "size",
            "amount",
            "target.seconds",
            "target.row_id",
            "part.row_id ^ target.mask AS rank",
            "part.cents",
            "part.stands_for",
        )
    )
    pair_lookups = targets.selectExpr(
        *_SLOT_KEY, "2 AS size", "cents AS amount", "seconds", "row_id"
    )
    anchor_expr = "struct(min(rank) AS rank, min_by(cents, rank) AS cents)"
    running_set_count = F.sum("change").over(
        Window.partitionBy("amount", "size", *_SLOT_KEY).orderBy("seconds")
    )
    return (
        union_by_name(_build_timeline(settlements), remainder_lookups, pair_lookups)
        .withColumn("sets", running_set_count)
        .filter("row_id IS NOT NULL AND sets > 0")
        .groupBy(*_SLOT_KEY, "row_id", "rank", "cents", "stands_for")
        .agg(expr("sum(if(size = 2, sets, int(amount = cents) - sets)) AS ways"))
        .filter("ways > 0")
        .groupBy(*_SLOT_KEY, "row_id")
        .agg(
            expr("sum(if(rank IS NULL, 3 * ways, stands_for * ways)) div 3 AS bundles"),
            expr(f"if(bool_or(rank IS NULL), NULL, {anchor_expr}) AS anchor"),
        )
    )


def _select_best_bundles(
    settlements: DataFrame, targets_with_counts: DataFrame
) -> DataFrame:
    """Return the ``ids`` of each posting's anchor, if any, and of the best pair that sums to the remainder."""
    equal_pair_expr = (
        "slice(sort_array(collect_list(if(part.cents = missing, rank, NULL))), 1, 2)"
    )
    unequal_pair_expr = "array(min(if(part.cents < missing, rank, NULL)), min(if(part.cents > missing, rank, NULL)))"
    target_columns = (
        "target.seconds",
        "target.cents",
        "target.bundles",
        "target.mask",
        "target.anchor",
    )
    return (
        _find_candidates(settlements, targets_with_counts)
        .selectExpr(
            *_SLOT_KEY, *target_columns, "part", "part.row_id ^ target.mask AS rank"
        )
        .selectExpr("*", "cents - coalesce(anchor.cents, 0) - part.cents AS missing")
        .filter(
            "NOT rank <=> anchor.rank AND missing BETWEEN part.lowest AND part.highest"
        )
        .groupBy(
            expr("least(part.cents, missing)"),
            *_TARGET_KEY,
            "bundles",
            "mask",
            "anchor",
        )
        .agg(
            expr(
                f"sort_array(array_compact({equal_pair_expr} || {unequal_pair_expr})) AS pair"
            )
        )
        .filter("size(pair) = 2")
        .groupBy(*_TARGET_KEY, "bundles", "mask", "anchor")
        .agg(F.min("pair").alias("pair"))
        .selectExpr(
            *_TARGET_KEY,
            "bundles",
            "transform(array_compact(array(anchor.rank) || pair), r -> r ^ mask) AS ids",
        )
    )
