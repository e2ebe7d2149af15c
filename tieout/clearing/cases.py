"""Group related uncleared rows into cases, so that one analyst can review them together."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tieout.functions.keys import BASE_KEY, DAY_KEY, RELAXED_KEY
from tieout.operators.components import connected_components
from tieout.operators.groups import (
    GroupOperations,
    detect_key_skew,
    skew_aware_join,
    detect_skew,
)
from tieout.operators.normalize import NET_CONTRIBUTION
from tieout.schemas import MONEY
from tieout.workspace import checkpoint

# Sort key that puts settlements first. A set of rows is identified by its minimum.
_NODE = "struct(side = 'ledger' AS is_posting, row_id)"


def group_exception_cases(residual: DataFrame, within_days: int = 3) -> DataFrame:
    """Assign each uncleared row to a case, identified by its first row, and add the case's size and net amount.

    Two rows at most ``within_days`` apart are linked if they share card and trace number, or card, local time
    and base amount. A case is a connected component of these links. The links are never materialized: rows are
    sessionized by date under each key, and each row becomes a single edge between its two sessions.
    """
    rows = checkpoint(
        residual.select(
            "side",
            "row_id",
            *DAY_KEY,
            *dict.fromkeys((*RELAXED_KEY, *BASE_KEY)),
            "total",
        )
    )
    for grouping, name in zip(
        detect_skew(rows, RELAXED_KEY, BASE_KEY),
        ("trace_run", "amount_run"),
        strict=True,
    ):
        rows = grouping.apply(
            rows, partial(_with_session_start, within_days=within_days, name=name)
        )
    amount_session_expr = "if(base_amount IS NULL, NULL, amount_run) AS amount_run"
    rows = checkpoint(
        rows.selectExpr("side", "row_id", "total", "trace_run", amount_session_expr)
    )

    roots = connected_components(rows, "trace_run", "amount_run").withColumnRenamed(
        "node", "trace_run"
    )
    case_members = skew_aware_join(rows, roots, ["trace_run"], "left")
    case_members = checkpoint(
        case_members.selectExpr(
            "side", "row_id", "total", "coalesce(root, trace_run) AS head"
        )
    )
    return (
        detect_key_skew(case_members, ["head"])
        .rescanning()
        .attach(case_members, case_rows="count(*)", case_net=f"sum({NET_CONTRIBUTION})")
        .selectExpr(
            "side",
            "row_id",
            "if(head.is_posting, 'ledger', 'network') AS case_side",
            "head.row_id AS case_row_id",
            "case_rows",
            f"CAST(case_net AS {MONEY}) AS case_net",
        )
    )


def _with_session_start(
    rows: DataFrame, groups: GroupOperations, within_days: int, name: str
) -> DataFrame:
    """Add the first row of each row's session. A gap of more than ``within_days`` in a key's dates starts a new one."""
    is_session_start = (
        f"day <= business_date AND datediff(day, get(_days, i - 1)) > {within_days}"
    )
    sessionized = (
        groups.attach(rows, _dates="collect_set(business_date)")
        .selectExpr("* EXCEPT (_dates)", "sort_array(_dates) AS _days")
        .selectExpr(
            "* EXCEPT (_days)",
            f"size(filter(_days, (day, i) -> {is_session_start})) AS _run",
        )
    )
    return groups.attach(sessionized, "_run", **{name: f"min({_NODE})"}).drop("_run")
