"""Propose matches for open items whose times and totals are within a tolerance.

Items with the same card, date, time and total form a *point*. Points are matched with a binned range join,
on a grid whose cells span the tolerance range. The number of points per cell is bounded even for high-volume
cards, and rows are paired only for points already known to be within tolerance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from tieout.functions.dates import seconds_since_midnight
from tieout.functions.money import cents
from tieout.operators.groups import detect_key_skew, skew_aware_join
from tieout.operators.pairs import pack_side, tiled_join
from tieout.schemas import LEDGER, MONEY, NETWORK, SIDES
from tieout.workspace import checkpoint

CARD_DAY_KEY = ("business_date", "last_four")
DISTANCE_COLUMNS = ("seconds_apart", "amount_apart")
POINT_PAIR_KEY = (*CARD_DAY_KEY, "network_point", "ledger_point")
PROPOSAL_COLUMNS = (
    "network_row_id",
    "ledger_row_id",
    "business_date",
    *DISTANCE_COLUMNS,
)


@dataclass(frozen=True)
class Tolerance:
    """Maximum time and amount differences between two items, inclusive. Times don't wrap at midnight."""

    seconds: int = 120
    cents: int = 5


DEFAULT_TOLERANCE = Tolerance()


def match_within_tolerance(
    open_items: DataFrame, tolerance: Tolerance = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return all open settlement-posting pairs that share a card and date and are within the tolerance.

    ``choice`` ranks each settlement's proposals, closest first.
    """
    items = checkpoint(assign_points(open_items))
    point_pairs = checkpoint(find_nearby_points(items, tolerance))
    by_point = detect_key_skew(
        point_pairs,
        (*CARD_DAY_KEY, "network_point"),
        weight="network_size * ledger_size",
    )
    ranked = by_point.number(
        build_proposals(items, point_pairs),
        "network_row_id",
        order=(*DISTANCE_COLUMNS, "ledger_row_id"),
        name="choice",
    )
    return ranked.selectExpr(*PROPOSAL_COLUMNS, "int(choice) AS choice")


def assign_points(open_items: DataFrame) -> DataFrame:
    """Add a ``point`` (seconds, cents) to each open item, dropping items that lack a card or a valid time."""
    point = struct(
        seconds_since_midnight("local_time").alias("seconds"),
        cents("total").alias("cents"),
    )
    with_points = open_items.select(
        "side", "row_id", *CARD_DAY_KEY, point.alias("point")
    )
    return with_points.filter("last_four IS NOT NULL AND point.seconds IS NOT NULL")


def find_nearby_points(items: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Return point pairs within the tolerance, with their distance and each side's ``_size`` and ``_first`` row ID."""
    points = items.groupBy("side", *CARD_DAY_KEY, "point").agg(
        count("*").alias("size"), F.min("row_id").alias("first")
    )
    network, ledger = (
        points.filter(f"side = '{side}'").selectExpr(
            *CARD_DAY_KEY,
            *(f"`{name}` AS {side}_{name}" for name in ("point", "size", "first")),
        )
        for side in SIDES
    )
    for axis, radius in (("seconds", tolerance.seconds), ("cents", tolerance.cents)):
        # A posting falls in one cell, and a settlement's tolerance range overlaps at most two per axis.
        low, high = (
            f"(network_point.{axis} + {offset}) div {2 * radius + 1}"
            for offset in (-radius, radius)
        )
        network = network.selectExpr(
            "*", f"explode(sequence({low}, {high})) AS {axis}_cell"
        )
        ledger = ledger.selectExpr(
            "*", f"ledger_point.{axis} div {2 * radius + 1} AS {axis}_cell"
        )
    return (
        network.join(ledger, [*CARD_DAY_KEY, "seconds_cell", "cents_cell"])
        .selectExpr(
            "* EXCEPT (seconds_cell, cents_cell)",
            "abs(network_point.seconds - ledger_point.seconds) AS seconds_apart",
            f"CAST(abs(network_point.cents - ledger_point.cents) * 0.01 AS {MONEY}) AS amount_apart",
        )
        .filter(
            f"seconds_apart <= {tolerance.seconds} AND amount_apart <= {tolerance.cents} * 0.01"
        )
    )


def join_items_to_point_pairs(
    items: DataFrame, point_pairs: DataFrame, side: str
) -> DataFrame:
    """Join one side's items to every point pair they belong to."""
    side_items = items.filter(f"side = '{side}'").withColumnRenamed(
        "point", f"{side}_point"
    )
    return skew_aware_join(side_items, point_pairs, (*CARD_DAY_KEY, f"{side}_point"))


def build_proposals(
    items: DataFrame, point_pairs: DataFrame, *extra_columns: str
) -> DataFrame:
    """Expand point pairs into row pairs, with their distance and any ``extra_columns`` from ``point_pairs``."""
    network, ledger = (
        pack_side(
            join_items_to_point_pairs(items, point_pairs, side),
            side,
            *POINT_PAIR_KEY,
            "network_size",
            "ledger_size",
        )
        for side in (NETWORK, LEDGER)
    )
    return tiled_join(network, ledger, POINT_PAIR_KEY).selectExpr(
        *POINT_PAIR_KEY,
        *(f"{side}.row_id AS {side}_row_id" for side in SIDES),
        *(f"network.{name}" for name in (*DISTANCE_COLUMNS, *extra_columns)),
    )
