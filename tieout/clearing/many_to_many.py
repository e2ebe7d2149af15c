"""Clear a card's open items in groups of any size that net to zero.

A union of disjoint zero-sum groups also nets to zero. Clearing the most rows therefore means leaving open the
fewest rows that sum to the card's net, which depends only on the card's row count per amount. Spark aggregates
each card to those counts, an exact search chooses which rows to leave open and how to group the rest, and Spark
maps the result back to groups of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, pandas_udf

from tieout.clearing.subset_sums import RUNS_SCHEMA, plan_groups
from tieout.functions.keys import CARD_KEY
from tieout.functions.money import cents
from tieout.operators.frames import (
    null_safe_join,
    union_by_name,
    choose_partition_count,
)
from tieout.operators.groups import detect_key_skew
from tieout.operators.normalize import NET_CONTRIBUTION
from tieout.workspace import checkpoint

_AMOUNT_KEY = (*CARD_KEY, "share")
_RANKS_PER_BLOCK = 256


def match_many_to_many(open_items: DataFrame) -> DataFrame:
    """Return every open item that has a card, across all dates, with the group that clears it, if any.

    The grouping maximizes the number of cleared rows. Where possible, a greedy split keeps groups small enough
    to review manually. ``group_side`` and ``group_row_id`` identify each group by its first row. Among rows with
    the same amount, the oldest clear first.

    This is a subset-sum problem. The search cost for a card grows with the number and range of its distinct
    amounts, not with its row count, and the search always runs to completion.
    """
    output_columns = ("side", "row_id", "business_date", *CARD_KEY, "total")
    items = checkpoint(
        open_items.where("last_four IS NOT NULL").select(
            *output_columns, cents(NET_CONTRIBUTION).alias("share")
        )
    )
    ranked_items = (
        detect_key_skew(items, _AMOUNT_KEY)
        .number(items, order=("business_date", "side", "row_id"), name="age_rank")
        .selectExpr(
            "*",
            "age_rank - 1 AS turn",
            f"(age_rank - 1) div {_RANKS_PER_BLOCK} AS block",
        )
    )
    matching_run_expr = "get(filter(runs, run -> turn - run.first_turn BETWEEN 0 AND run.per_group * run.groups - 1), 0)"
    assignments = checkpoint(
        null_safe_join(
            ranked_items, _plan_runs_by_block(items), (*_AMOUNT_KEY, "block"), "left"
        )
        .selectExpr("*", f"{matching_run_expr} AS run")
        .selectExpr(
            *output_columns,
            "run.pattern",
            "(turn - run.first_turn) div run.per_group AS repeat_no",
        )
    )
    cleared = assignments.where("pattern IS NOT NULL")
    with_group_ids = detect_key_skew(
        cleared, (*CARD_KEY, "pattern", "repeat_no")
    ).attach(
        cleared,
        head="min(struct(side = 'ledger', row_id, side))",
        group_rows="count(*)",
    )
    return union_by_name(
        with_group_ids, assignments.where("pattern IS NULL")
    ).selectExpr(
        *output_columns,
        "head.side AS group_side",
        "head.row_id AS group_row_id",
        "group_rows",
    )


def _plan_runs_by_block(items: DataFrame) -> DataFrame:
    """Build each card's grouping plan, keyed by amount and rank block to avoid skew on either side of the join."""
    plan_udf = pandas_udf(plan_groups, RUNS_SCHEMA).asNondeterministic()
    first_rank = "run.first_turn"
    last_rank = "(run.first_turn + run.per_group * run.groups - 1)"
    return (
        items.groupBy(*_AMOUNT_KEY)
        .count()
        .repartition(choose_partition_count(items), *CARD_KEY)
        .groupBy(*CARD_KEY)
        .agg(expr("sort_array(collect_list(struct(share, count))) AS amounts"))
        .where("amounts[0].share <= 0 AND element_at(amounts, -1).share >= 0")
        .select(*CARD_KEY, plan_udf("amounts.share", "amounts.count").alias("runs"))
        .selectExpr(*CARD_KEY, "explode(runs) AS run")
        .selectExpr(
            "*",
            f"explode(sequence({first_rank} div {_RANKS_PER_BLOCK}, {last_rank} div {_RANKS_PER_BLOCK})) AS block",
        )
        .groupBy(*CARD_KEY, "run.share", "block")
        .agg(collect_list("run").alias("runs"))
    )
