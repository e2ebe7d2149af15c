"""Trace reversal chains to their root postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tieout.operators.dedup import dedup_keep_last
from tieout.operators.frames import union_by_name
from tieout.operators.groups import skew_aware_join
from tieout.schemas import SOURCE_MONEY_SUM
from tieout.workspace import checkpoint, scratch_table

_POSTING_COLUMNS = ("tranlog_id", "row_id", "total")


def trace_reversal_chains(ledger: DataFrame) -> DataFrame:
    """Resolve the reversal chain of each posting that references another through ``reversalid``.

    ``status`` is 'rooted' if the chain reaches an original posting, 'orphan' if it references a missing id and
    'loop' if it enters a cycle. Rooted rows also get ``root_id``, ``depth`` and ``chain_total``, the sum over
    the root and all its descendants. Postings are deduplicated by id, keeping the last row.
    """
    versions = ledger.filter("tranlog_id IS NOT NULL").select(
        *_POSTING_COLUMNS, "reversalid"
    )
    postings = checkpoint(dedup_keep_last(versions, ["tranlog_id"], ["row_id"]))
    chains = _resolve_chains(_init_chains(postings))

    rooted = chains.filter("status = 'rooted'").withColumnRenamed("target", "root_id")
    chain_total_sql = f"CAST(coalesce(sum(total), 0) + coalesce(max(root_total), 0) AS {SOURCE_MONEY_SUM})"
    totals = rooted.groupBy("root_id").agg(expr(chain_total_sql).alias("chain_total"))
    unrooted = chains.filter("status <> 'rooted'").select(
        "tranlog_id", "row_id", "status"
    )
    with_totals = skew_aware_join(rooted, totals, ["root_id"])
    return union_by_name(
        with_totals.select(*unrooted.columns, "root_id", "depth", "chain_total"),
        unrooted,
    )


def _init_chains(postings: DataFrame) -> DataFrame:
    """Join each reversal to the ``target`` it references. A chain has status 'loop' until it is resolved."""
    reversals = postings.filter("reversalid IS NOT NULL").selectExpr(
        *_POSTING_COLUMNS, "reversalid AS target", "1 AS depth"
    )
    targets = postings.selectExpr(
        "tranlog_id AS target",
        "if(reversalid IS NULL, 'rooted', 'loop') AS status",
        "total AS root_total",
    )
    return skew_aware_join(reversals, targets, ["target"], "left").fillna(
        "orphan", subset=["status"]
    )


def _resolve_chains(chains: DataFrame) -> DataFrame:
    """Resolve chains by pointer jumping, so that a chain of length n takes O(log n) joins.

    Each iteration resolves at least the shortest remaining acyclic chain, so no progress means only cycles
    remain. Resolved chains are still used for lookups but are never rewritten.
    """
    resolved, unresolved_count = [], None
    while True:
        chains = scratch_table(chains)
        all_chains = union_by_name(chains, *resolved)
        resolved.append(chains.filter("status <> 'loop'"))
        chains = chains.filter("status = 'loop'")
        previous_count = unresolved_count
        unresolved_count = chains.count()
        if unresolved_count in (0, previous_count):
            return all_chains
        all_chains = all_chains.selectExpr(
            "tranlog_id AS target",
            "struct(target, depth, status, root_total) AS onward",
        )
        chains = skew_aware_join(chains, all_chains, ["target"]).selectExpr(
            *_POSTING_COLUMNS,
            "depth + onward.depth AS depth",
            "onward.target",
            "onward.status",
            "onward.root_total",
        )
