"""The netting passes that clear most rows: exact key, relaxed key, then ledger reversals.

Every pass groups by card and trace number or by a finer key, so all passes share one shuffle and one
sort. Passes clear whole groups: one settlement against two identical postings leaves all three rows open.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tieout.functions.keys import DAY_KEY, STANDARD_KEYS, MatchKeys
from tieout.operators.bloom import screen
from tieout.operators.filters import filter_unbalanced_keys
from tieout.operators.groups import Grouping, GroupOperations, detect_key_skew
from tieout.operators.normalize import NET_CONTRIBUTION
from tieout.schemas import MONEY
from tieout.workspace import checkpoint

_TRACE_COLUMNS = ("first_row_id", "group_rows", "group_total", "cleared_by")


def trace_cascade(
    rows: DataFrame, keys: MatchKeys = STANDARD_KEYS, grouping: Grouping | None = None
) -> DataFrame:
    """Run the netting passes over normalized rows and record the outcome of each.

    Days are matched independently, unless a precomputed ``grouping`` gives the relaxed key within another scope.
    Returns the rows remaining after the exact pass, with these columns computed over them:

    * ``cleared_by``: 'relaxed' or 'reversal'; null for an uncleared row
    * ``first_row_id``, ``is_duplicate``: the lowest row id with the same side, card and trace number, and
      whether this row is a later one
    * ``group_rows``, ``group_total``: the count and sum of postings with the same card, trace number and time
    """

    def apply_passes(df: DataFrame, group_ops: GroupOperations) -> DataFrame:
        return _apply_later_passes(
            _apply_exact_pass(df, group_ops, keys), group_ops, keys
        )

    matchable = rows.filter(keys.matchable)
    grouping = grouping or detect_key_skew(matchable, (*DAY_KEY, *keys.relaxed))
    return grouping.rescanning().apply(matchable, apply_passes)


def _apply_exact_pass(
    rows: DataFrame, group_ops: GroupOperations, keys: MatchKeys
) -> DataFrame:
    """Drop exact keys that net to 0. A key's rows share one total, so comparing row counts per side is enough."""
    counted = group_ops.attach(
        rows, *keys.moment, "total", _surplus="sum(if(side = 'network', 1, -1))"
    )
    return counted.filter("total <> 0 AND _surplus <> 0").drop("_surplus")


def _apply_later_passes(
    rows: DataFrame, group_ops: GroupOperations, keys: MatchKeys
) -> DataFrame:
    rows = group_ops.attach(
        rows,
        *keys.moment,
        group_rows="count_if(side = 'ledger')",
        group_total="sum(if(side = 'ledger', total, NULL))",
    )
    rows = group_ops.attach(
        rows,
        _relaxed_net=f"sum({NET_CONTRIBUTION})",
        _first_network="min(if(side = 'network', row_id, NULL))",
        _first_ledger="min(if(side = 'ledger', row_id, NULL))",
    )
    first_row_id = "if(side = 'network', _first_network, _first_ledger)"
    return rows.selectExpr(
        "* EXCEPT (_relaxed_net, _first_network, _first_ledger)",
        f"{first_row_id} AS first_row_id",
        f"row_id <> {first_row_id} AS is_duplicate",
        """CASE WHEN _relaxed_net = 0 THEN 'relaxed'
                WHEN side = 'ledger' AND group_total = 0 THEN 'reversal' END AS cleared_by""",
    )


def net_by_payment(
    rows: DataFrame, keys: MatchKeys = STANDARD_KEYS, scope: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Compute and checkpoint ``net`` and ``row_count`` per card and trace number within ``scope``.

    Balanced groups of at most two rows are omitted, since they always clear and cannot cause skew.
    """
    payments = rows.filter(keys.matchable).groupBy(*scope, *keys.relaxed)
    nets = payments.agg(
        expr(f"sum({NET_CONTRIBUTION}) AS net"), expr("count(*) AS row_count")
    )
    return checkpoint(nets.filter("net <> 0 OR row_count > 2"))


def prefilter_uncleared_rows(
    rows: DataFrame,
    keys: MatchKeys = STANDARD_KEYS,
    scope: Sequence[str] = DAY_KEY,
    nets: DataFrame | None = None,
) -> DataFrame:
    """Prefilter ``rows`` to a subset that yields the same uncleared rows, shuffling only aggregated nets.

    A card and trace number that nets to 0 within its ``scope`` always clears. All other groups are kept in full.
    ``rows`` is read twice and should come from a table. Pass ``nets`` to reuse its ``net_by_payment`` result.
    """
    nets = net_by_payment(rows, keys, scope) if nets is None else nets
    return screen(
        rows.filter(keys.matchable),
        filter_unbalanced_keys(nets),
        (*scope, *keys.relaxed),
    )


def get_uncleared_rows(trace_df: DataFrame) -> DataFrame:
    """Return the ``trace_cascade`` rows that no pass cleared, keeping ``is_duplicate``."""
    return trace_df.filter("cleared_by IS NULL").drop(*_TRACE_COLUMNS)


def match_cascade(rows: DataFrame, keys: MatchKeys = STANDARD_KEYS) -> DataFrame:
    """Return the normalized rows left uncleared after all passes. Each day's net is preserved."""
    return get_uncleared_rows(trace_cascade(rows, keys))


def flag_duplicates(rows: DataFrame, keys: MatchKeys = STANDARD_KEYS) -> DataFrame:
    """Return the rows of unbalanced exact keys, flagging all but the first per side, card and trace number."""
    return trace_cascade(rows, keys).drop("group_rows", "group_total", "cleared_by")


def eliminate_reversals(rows: DataFrame, keys: MatchKeys = STANDARD_KEYS) -> DataFrame:
    """Return postings left after the first two passes, marking offsetting ones with the same time ``eliminated``.

    Reversals are identified by amount only, so one whose original has already matched stays open.
    """
    return (
        trace_cascade(rows, keys)
        .filter("side = 'ledger' AND NOT cleared_by <=> 'relaxed'")
        .selectExpr(
            "* EXCEPT (group_total, cleared_by)",
            f"CAST(group_total AS {MONEY}) AS group_total",
            "cleared_by <=> 'reversal' AS eliminated",
        )
    )
