"""Evaluate match key quality and suggest improvements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tieout.functions.keys import DAY_KEY, EXACT_KEY, MATCHABLE
from tieout.operators.frames import create_small_df, union_by_name
from tieout.operators.netting import count_by_match_key
from tieout.schemas import SIDES
from tieout.workspace import checkpoint

_IS_ONE_TO_ONE = "network_rows = 1 AND ledger_rows = 1"


def suggest_program_aliases(df: DataFrame, min_links: int = 2) -> DataFrame:
    """Find pairs of program names that the two feeds appear to use for the same payments.

    A *link* is a one-to-one match of a settlement and a posting on every key field except program. An alias is
    ``suggested`` if it has at least ``min_links`` links and a majority of its network program's links.
    """
    link_counts = (
        df.filter(f"{MATCHABLE} AND last_four IS NOT NULL")
        .groupBy(*DAY_KEY, *(field for field in EXACT_KEY if field != "program"))
        .agg(
            *(expr(f"count_if(side = '{side}') AS {side}_rows") for side in SIDES),
            *(
                expr(f"max(if(side = '{side}', program, NULL)) AS {side}_program")
                for side in SIDES
            ),
        )
        .filter(_IS_ONE_TO_ONE)
        .groupBy("network_program", "ledger_program")
        .agg(count("*").alias("links"))
    )
    # There is one row per name pair, so each window partition is bounded by the number of ledger programs.
    return (
        link_counts.withColumn(
            "all_links", F.sum("links").over(Window.partitionBy("network_program"))
        )
        .filter("network_program <> ledger_program")
        .selectExpr(
            *link_counts.columns,
            "links / all_links AS link_share",
            f"links >= {min_links} AND 2 * links > all_links AS suggested",
        )
    )


def compare_match_keys(df: DataFrame) -> DataFrame:
    """Measure how excluding each field from the exact key affects unique matches and ambiguous pairs."""
    variants = ("none", *EXACT_KEY)
    # Most exact keys have one row per side, so pre-aggregating halves the input to each variant.
    key_counts = checkpoint(
        count_by_match_key(df.filter(MATCHABLE), (*DAY_KEY, *EXACT_KEY))
    )
    variant_counts = (_group_by_partial_key(field, key_counts) for field in variants)
    return (
        union_by_name(
            *variant_counts,
            create_small_df(df.sparkSession, zip(variants), "left_out string"),
        )
        .groupBy("left_out")
        .agg(
            expr("count_if(pairs = 1) AS unique_matches"),
            expr("sum(if(pairs > 1, row_count, 0)) AS ambiguous_rows"),
            expr("sum(if(pairs = 0, row_count, 0)) AS lone_rows"),
            expr("coalesce(sum(pairs), 0) AS pair_count"),
            expr("coalesce(max(pairs), 0) AS largest_pairing"),
        )
    )


def _group_by_partial_key(excluded_field: str, key_counts: DataFrame) -> DataFrame:
    """Aggregate one key variant separately, so that no task holds a copy of each key for every variant."""
    grouped = key_counts
    if excluded_field in EXACT_KEY:
        sums = (F.sum(f"{side}_rows").alias(f"{side}_rows") for side in SIDES)
        grouped = key_counts.groupBy(
            *DAY_KEY, *(field for field in EXACT_KEY if field != excluded_field)
        ).agg(*sums)
    return grouped.selectExpr(
        f"'{excluded_field}' AS left_out",
        "network_rows + ledger_rows AS row_count",
        "network_rows * ledger_rows AS pairs",
    )
