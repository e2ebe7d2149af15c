"""Turn competing near matches into a one-to-one assignment, closest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    rank,
    row_number,
    sort_array,
    struct,
    when,
)

from tieout.clearing.tolerance import (
    CARD_DAY_KEY,
    DEFAULT_TOLERANCE,
    DISTANCE_COLUMNS,
    PROPOSAL_COLUMNS,
    Tolerance,
    join_items_to_point_pairs,
    assign_points,
    find_nearby_points,
    build_proposals,
)
from tieout.operators.components import connected_components
from tieout.operators.frames import null_safe_join, union_by_name
from tieout.operators.groups import detect_key_skew, skew_aware_join
from tieout.operators.pairs import pair_in_order
from tieout.schemas import LEDGER, NETWORK, SIDES
from tieout.workspace import checkpoint, scratch_table

_COMPONENT_KEY = (*CARD_DAY_KEY, "contest")
# Greedy matching is quadratic in the number of proposals, so their per-task limit is lower than a window's row limit.
_ROWS_PER_PROPOSAL = 10
# Limits on how much of an oversized component is matched greedily in each iteration.
_LEADING_POINT_PAIRS = 1000
_LEADING_PROPOSALS = 10_000


def assign_closest_matches(
    open_items: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Greedily accept proposals by distance, then by row ids, skipping any with a row that is already matched.

    Proposals are split into independent *components* (the ``contest`` column): one per card and day or, for a
    skewed card and day, one per connected set of proposals. A component that fits in a task is matched there in
    a single pass, however long its chains of competing proposals are. Larger ones are reduced iteratively: each
    iteration accepts the uncontested pairs in bulk and greedily matches the top-ranked proposals.
    """
    items, accepted = checkpoint(assign_points(open_items)), []

    def match_small_and_get_oversized(near: DataFrame) -> DataFrame | None:
        near = checkpoint(near)
        small, oversized = detect_key_skew(
            near, _COMPONENT_KEY, f"network_size * ledger_size * {_ROWS_PER_PROPOSAL}"
        ).split(near)
        if oversized is None or not small.isEmpty():
            accepted.append(_match_greedily(build_proposals(items, small, "contest")))
        return oversized

    while (
        skewed := match_small_and_get_oversized(
            find_nearby_points(items, tolerance).withColumn("contest", lit(0))
        )
    ) is not None:
        if (
            oversized := match_small_and_get_oversized(_split_into_components(skewed))
        ) is None:
            break
        confirmed_matches = (
            pairs.select(*PROPOSAL_COLUMNS)
            for pairs in (
                _match_uncontested_pairs(items, oversized),
                _match_leading_pairs(items, oversized),
            )
        )
        accepted.append(checkpoint(union_by_name(*confirmed_matches).distinct()))
        items = scratch_table(_still_free(items, oversized, accepted[-1]))
    return union_by_name(*accepted)


def _split_into_components(near: DataFrame) -> DataFrame:
    """Label each point pair with its connected component. A point is identified by its first row."""
    network_node, ledger_node = (
        f"struct(business_date, {index} AS side, {side}_first AS first)"
        for index, side in enumerate(SIDES)
    )
    edges = near.drop("contest").selectExpr(
        "*", f"{network_node} AS node", f"{ledger_node} AS other"
    )
    edges_with_roots = null_safe_join(
        edges, connected_components(edges, "node", "other"), ["node"], "left"
    )
    return edges_with_roots.selectExpr(
        "* EXCEPT (node, other, root)", "coalesce(root, node) AS contest"
    )


def _match_greedily(proposals: DataFrame) -> DataFrame:
    sorted_proposals = sort_array(
        collect_list(struct(*DISTANCE_COLUMNS, "network_row_id", "ledger_row_id"))
    )
    is_used = " OR ".join(
        f"array_contains(taken.{side}_row_id, pair.{side}_row_id)" for side in SIDES
    )
    greedy_match_expr = f"aggregate(pairs, slice(pairs, 1, 0), (taken, pair) -> if({is_used}, taken, array_append(taken, pair)))"
    components = proposals.groupBy(*_COMPONENT_KEY).agg(sorted_proposals.alias("pairs"))
    return components.selectExpr(
        "business_date", f"inline({greedy_match_expr})"
    ).select(*PROPOSAL_COLUMNS)


def _match_leading_pairs(items: DataFrame, near: DataFrame) -> DataFrame:
    """Greedily match each component's top-ranked proposals, stopping before the first from a deferred point pair."""
    first_proposal = struct(
        *DISTANCE_COLUMNS,
        *(col(f"{side}_first").alias(f"{side}_row_id") for side in SIDES),
    )
    component_window = Window.partitionBy(*_COMPONENT_KEY)
    ordered_window = component_window.orderBy(first_proposal)
    leading_pairs = checkpoint(
        near.withColumn("place", row_number().over(ordered_window))
        .filter(f"place <= {_LEADING_POINT_PAIRS}")
        .withColumn(
            "so_far", F.sum(expr("network_size * ledger_size")).over(ordered_window)
        )
        .withColumn(
            "is_later",
            expr(f"place = {_LEADING_POINT_PAIRS} OR so_far > {_LEADING_PROPOSALS}"),
        )
        .withColumn(
            "stop", F.min(when(col("is_later"), first_proposal)).over(component_window)
        )
        .filter("NOT is_later")
    )
    is_before_cutoff = f"stop IS NULL OR struct({', '.join(DISTANCE_COLUMNS)}, network_row_id, ledger_row_id) < stop"
    return _match_greedily(
        build_proposals(items, leading_pairs, "contest", "stop").filter(
            is_before_cutoff
        )
    )


def _match_uncontested_pairs(items: DataFrame, near: DataFrame) -> DataFrame:
    """Return pairs guaranteed to be accepted: each block's rows, paired in id order up to the first competing row."""
    blocks = checkpoint(_find_mutual_nearest_blocks(near))
    block_key = (*CARD_DAY_KEY, "block", *DISTANCE_COLUMNS)

    def get_eligible_rows(side: str) -> DataFrame:
        points = blocks.selectExpr(
            *block_key, f"{side}_point", f"{side}_rival AS rival"
        ).distinct()
        return (
            join_items_to_point_pairs(items, points, side)
            .filter("rival IS NULL OR row_id < rival")
            .select(*block_key, "side", "row_id")
        )

    return (
        pair_in_order(
            checkpoint(union_by_name(*map(get_eligible_rows, SIDES))),
            block_key,
            ["row_id"],
            ["row_id"],
        )
        .filter("network IS NOT NULL AND ledger IS NOT NULL")
        .selectExpr(
            "business_date",
            *DISTANCE_COLUMNS,
            *(f"{side}.row_id AS {side}_row_id" for side in SIDES),
        )
    )


def _find_mutual_nearest_blocks(near: DataFrame) -> DataFrame:
    """Return the point pairs that form a ``block`` of mutual nearest neighbours.

    Points whose only nearest neighbours are each other form one block with no competitors. Otherwise, a block is
    two points that rank each other first, and a side's ``_rival`` is the first row of another point at the same
    distance. Each point has a bounded number of neighbours, so the window partitions are small.
    """
    for side, other_side in ((NETWORK, LEDGER), (LEDGER, NETWORK)):
        point_key = (*CARD_DAY_KEY, f"{side}_point")
        distance_window = Window.partitionBy(*point_key).orderBy(*DISTANCE_COLUMNS)
        tie_window = Window.partitionBy(*point_key, *DISTANCE_COLUMNS)
        near = near.withColumns(
            {
                f"{other_side}_is_nearest": rank().over(distance_window) == 1,
                f"{other_side}_ties": sort_array(
                    collect_list(f"{other_side}_first").over(tie_window)
                ),
            }
        )
    tied_pair_count = count("*").over(
        Window.partitionBy(*CARD_DAY_KEY, "network_ties", "ledger_ties")
    )
    return (
        near.filter("network_is_nearest AND ledger_is_nearest")
        .withColumn(
            "closed", tied_pair_count == expr("size(network_ties) * size(ledger_ties)")
        )
        .filter(
            "closed OR (network_first = network_ties[0] AND ledger_first = ledger_ties[0])"
        )
        .selectExpr(
            "*",
            "network_ties[0] AS block",
            *(
                f"if(closed, NULL, get({side}_ties, 1)) AS {side}_rival"
                for side in SIDES
            ),
        )
    )


def _still_free(items: DataFrame, near: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the items at the points in ``near`` that are not part of an accepted pair."""

    def unpivot_sides(pairs: DataFrame, column: str, *keys: str) -> DataFrame:
        return pairs.selectExpr(
            *keys,
            f"stack(2, 'network', network_{column}, 'ledger', ledger_{column}) AS (side, {column})",
        )

    contested_points = unpivot_sides(near, "point", *CARD_DAY_KEY).distinct()
    matched_rows = unpivot_sides(accepted, "row_id", "business_date")
    return skew_aware_join(
        items, contested_points, contested_points.columns, "left_semi"
    ).join(matched_rows, matched_rows.columns, "left_anti")
