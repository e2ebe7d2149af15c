"""Join the rows of two sides into pairs, at a cost proportional to the output size.

A pair is a row with two structs, ``network`` and ``ledger``. For an unmatched row, the other struct is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tieout.operators.frames import null_safe_join
from tieout.operators.groups import Grouping, GroupOperations, detect_key_skew
from tieout.schemas import LEDGER, NETWORK, SIDES

MATCH_COUNT_COLUMNS = (
    "partners",
    "alike_partners",
    "peers",
    "alike_peers",
    "leads_kind",
    "ledger_kinds",
)

_TILE_ROWS = 256


def with_match_counts(
    df: DataFrame, grouping: Grouping, *extra_keys: str, kind: str, weight: str = "1"
) -> DataFrame:
    """Add match counts to each row without materializing the pairs.

    ``kind`` names the column to compare within a group. Each row counts ``weight`` times. Adds:

    * ``partners``, ``alike_partners``: the other side's row count in the group, overall and with the same ``kind``
    * ``peers``, ``alike_peers``: the same counts for the row's own side, including the row itself
    * ``leads_kind``: whether this is the first ledger row with its ``kind`` value; ``ledger_kinds`` counts these
    """
    count_sql_by_side = {
        side: f"sum(if(side = '{side}', {weight}, 0))" for side in SIDES
    }

    def add_counts(subset_df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        subset_df = group_ops.attach(
            subset_df,
            *extra_keys,
            kind,
            _network_alike=count_sql_by_side[NETWORK],
            _ledger_alike=count_sql_by_side[LEDGER],
            _leader=f"min(if(side = 'ledger' AND {weight} > 0, row_id, NULL))",
        ).selectExpr("*", "side = 'ledger' AND row_id <=> _leader AS leads_kind")
        subset_df = group_ops.attach(
            subset_df,
            *extra_keys,
            _network=count_sql_by_side[NETWORK],
            _ledger=count_sql_by_side[LEDGER],
            ledger_kinds="count_if(leads_kind)",
        )
        return subset_df.selectExpr(
            "* EXCEPT (_network, _ledger, _network_alike, _ledger_alike, _leader)",
            "if(side = 'network', _ledger, _network) AS partners",
            "if(side = 'network', _ledger_alike, _network_alike) AS alike_partners",
            "if(side = 'network', _network, _ledger) AS peers",
            "if(side = 'network', _network_alike, _ledger_alike) AS alike_peers",
        )

    return grouping.apply(df, add_counts)


def pack_side(df: DataFrame, side: str, *exprs: str) -> DataFrame:
    """Filter to one side and select the SQL ``exprs``, plus the full row as a struct named after the side."""
    return df.filter(f"side = '{side}'").selectExpr(*exprs, f"struct(*) AS {side}")


def tiled_join(
    network_df: DataFrame, ledger_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join two ``pack_side`` results many-to-many, salting both sides to spread large groups across tasks.

    Both inputs must have ``network_size`` and ``ledger_size``, each side's row count for the key. A group's
    cross product is split into tiles: each row is hashed to one bucket on its own side and replicated across
    the other side's buckets. A small group fits in a single tile, so its rows aren't replicated.
    """

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        own_tile_count, other_tile_count = (
            f"(({name}_size - 1) div {_TILE_ROWS} + 1)" for name in (side, other_side)
        )
        return df.selectExpr(
            "* EXCEPT (network_size, ledger_size)",
            f"pmod(xxhash64({side}.row_id), {own_tile_count}) AS {side}_tile",
            f"explode(sequence(0L, {other_tile_count} - 1)) AS {other_side}_tile",
        )

    tile_keys = ("network_tile", "ledger_tile")
    # Force a sort-merge join: a broadcast join would skip the shuffle that distributes the tiles.
    left_df = assign_tiles(network_df, NETWORK, LEDGER)
    right_df = assign_tiles(ledger_df, LEDGER, NETWORK).hint("merge")
    return null_safe_join(left_df, right_df, (*keys, *tile_keys)).drop(*tile_keys)


def lone_rows(counts_df: DataFrame) -> DataFrame:
    """Return the unmatched rows of a ``with_match_counts`` result as pairs whose other side is null."""
    unmatched_df = counts_df.filter("partners = 0").selectExpr("struct(*) AS lone")
    return unmatched_df.selectExpr(
        *(f"if(lone.side = '{side}', lone, NULL) AS {side}" for side in SIDES)
    )


def join_all_pairs(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all matching pairs. The match counts must have been computed on ``keys``."""
    return _cross_join_within_groups(counts_df, keys, "peers", "partners")


def join_same_kind_pairs(
    counts_df: DataFrame, keys: Sequence[str], kind: str
) -> DataFrame:
    """Return the pairs in each group with equal values in the ``kind`` column."""
    return _cross_join_within_groups(
        counts_df, (*keys, kind), "alike_peers", "alike_partners"
    )


def _cross_join_within_groups(
    counts_df: DataFrame, keys: Sequence[str], own_count_col: str, other_count_col: str
) -> DataFrame:
    matched_df = counts_df.filter(f"{other_count_col} > 0")
    network_df = pack_side(
        matched_df,
        NETWORK,
        *keys,
        f"{own_count_col} AS network_size",
        f"{other_count_col} AS ledger_size",
    )
    ledger_df = pack_side(
        matched_df,
        LEDGER,
        *keys,
        f"{other_count_col} AS network_size",
        f"{own_count_col} AS ledger_size",
    )
    return tiled_join(network_df, ledger_df, keys).select(*SIDES)


def join_different_kind_representatives(
    counts_df: DataFrame, keys: Sequence[str], kind: str
) -> DataFrame:
    """Pair each network row with the first ledger row of every other ``kind`` value in its group.

    Each result represents ``ledger.alike_peers`` pairs, which is enough to compute counts and totals.
    """
    mismatched_df = counts_df.filter("partners > alike_partners")
    network_df = pack_side(
        mismatched_df,
        NETWORK,
        *keys,
        "peers AS network_size",
        "ledger_kinds AS ledger_size",
    )
    representatives_df = pack_side(
        mismatched_df.filter("leads_kind"),
        LEDGER,
        *keys,
        "partners AS network_size",
        "ledger_kinds AS ledger_size",
    )
    return (
        tiled_join(network_df, representatives_df, keys)
        .filter(f"NOT network.{kind} <=> ledger.{kind}")
        .select(*SIDES)
    )


def join_different_kind_pairs(
    counts_df: DataFrame, keys: Sequence[str], kind: str
) -> DataFrame:
    """Return the pairs in each group that differ in ``kind``, without cross joining rows with equal values."""
    network_df = join_different_kind_representatives(counts_df, keys, kind).selectExpr(
        *(f"ledger.{key}" for key in (*keys, kind)),
        "ledger.partners - ledger.alike_partners AS network_size",
        "ledger.alike_peers AS ledger_size",
        NETWORK,
    )
    ledger_df = pack_side(
        counts_df.filter("partners > alike_partners"),
        LEDGER,
        *keys,
        kind,
        "partners - alike_partners AS network_size",
        "alike_peers AS ledger_size",
    )
    return tiled_join(network_df, ledger_df, (*keys, kind)).select(*SIDES)


def pair_in_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Within each group, pair the k-th network row with the k-th ledger row. Surplus rows remain unmatched.

    Returns the keys and one struct of ``columns`` per side. ``df`` is read more than once.
    """

    def zip_sides(subset_df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        struct_sql = f"struct({', '.join(columns)})"
        return (
            group_ops.number(subset_df, "side", order=order_by, name="_turn")
            .groupBy(*group_ops.keys, "_turn")
            .agg(
                *(
                    expr(
                        f"any_value(if(side = '{side}', {struct_sql}, NULL), true) AS {side}"
                    )
                    for side in SIDES
                )
            )
            .drop("_turn")
        )

    projected_df = df.select(*dict.fromkeys(("side", *keys, *order_by, *columns)))
    return (
        detect_key_skew(projected_df, keys).rescanning().apply(projected_df, zip_sides)
    )


def split_pair_sides(pairs_df: DataFrame, side: str) -> DataFrame:
    """Flatten one side's non-null structs into top-level columns. A row in three pairs appears three times."""
    return pairs_df.filter(f"{side} IS NOT NULL").select(f"{side}.*")
