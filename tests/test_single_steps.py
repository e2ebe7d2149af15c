"""Test each reconciliation step on a small input against manually calculated results."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest

from tests.builders import posting, settlement, write_tables
from tests.expected import count_rows
from tieout.operators import step_queries

EDGE_CASE_TABLES = {
    "network_feed": [
        settlement(5, fee="0.125", program="Beta V2 Gold"),
        settlement(3, impact="Credit", program="Gamma Demo"),
        settlement(2, impact="None", program="Gamma Demo 2", bin=999999),
        settlement(1, impact=None, program=None, bin=None),
    ],
    "ledger_feed": [
        posting("-0.125", stan="99000007", clock="2019-03-05 11:22:33", refunds="0.5"),
        posting(0, batchnumber=0, stan="42", bank="banka"),
        posting(None, batchnumber=7, stan=None, clock=None),
    ],
}
ROW_STEPS = [
    ("filter_no_impact", "row_id", [(1,), (2,), (4,)]),
    ("filter_nonzero", "row_id", [(1,), (3,)]),
    ("filter_unbatched", "row_id", [(1,), (2,)]),
    (
        "filter_bank_scope",
        "side row_id",
        [("network", 1), ("network", 2), ("ledger", 1), ("ledger", 3)],
    ),
    ("fill_null_defaults", "batchnumber total", [(0, -0.125), (0, 0), (7, 0)]),
    ("impact_sign", "row_id sign", [(1, 1), (2, -1), (3, 0), (4, None)]),
    ("signed_total", "row_id signed_total", [(1, 5.125), (2, -3), (3, 0), (4, None)]),
    (
        "alias_substring",
        "matching_program",
        [("Beta2 Gold",), ("Gamma Demo",), ("Gamma Demo 2",), (None,)],
    ),
    (
        "alias_exact",
        "drawdown_program",
        [("Beta V2 Gold",), ("GammaDemo",), ("Gamma Demo 2",), (None,)],
    ),
    (
        "suffix_normalize",
        "stan local_time",
        [("000007", "11:22:33"), ("42", "10:00:00"), (None, None)],
    ),
    ("round_money", "row_id rounded_total", [(1, Decimal("-0.12")), (2, 0), (3, None)]),
    ("flip_sign", "row_id in_network_sign", [(1, 0.125), (2, 0), (3, None)]),
    ("base_amount", "row_id base_amount", [(1, 0.375), (2, 0), (3, None)]),
]

# One card for each path through the matching passes. The bank settled 21 and posted 27.
ALL_OUTCOME_TABLES = {
    "network_feed": [
        settlement(2, "exact"),
        settlement(3, "split"),
        settlement(4, "other stan", stan="000009"),
        settlement(5, "unposted"),
        settlement(6, "fee", fee=1),
    ],
    "ledger_feed": [
        posting(-2, "exact"),
        posting(-1, "split"),
        posting(-2, "split"),
        posting(-4, "other stan"),
        posting(-6, "fee"),
        posting(-12, "unsettled"),
    ],
}
OPEN_NETS = [("other stan", 4), ("other stan", -4), ("unposted", 5), ("unsettled", -12)]
OTHER_EXACT_NETS = [
    ("exact", 0),
    ("split", 3),
    ("split", -1),
    ("split", -2),
    ("fee", 7),
    ("fee", -6),
]
PAIR_COLUMNS = "network_row_id ledger_row_id"
MATCHING_STEPS = [
    ("sum_by_match_key", "last_four net", OPEN_NETS + OTHER_EXACT_NETS),
    (
        "residual_rows",
        "side row_id",
        [("network", n) for n in range(2, 6)] + [("ledger", n) for n in range(2, 7)],
    ),
    ("filter_unbalanced_keys", "last_four net", [*OPEN_NETS, ("fee", 1)]),
    ("classify_network_only", PAIR_COLUMNS, [(4, None)]),
    ("classify_ledger_only", PAIR_COLUMNS, [(None, 6)]),
    (
        "classify_fee_mismatch",
        f"{PAIR_COLUMNS} network_total ledger_total",
        [(5, 5, 7, 6)],
    ),
    ("classify_equal_total", PAIR_COLUMNS, [(3, 4)]),
    ("split_pair_sides", "side row_id total", [("network", 3, 4), ("ledger", 4, 4)]),
    ("report_columns", "tranlog_id bank ledger_total", [("6", "BankA", -12)]),
    ("drawdown_by_program", "program network_sum ledger_sum", [("Alpha", 21, -27)]),
    ("drawdown_variance", "network_rows ledger_rows net", [(5, 6, -6)]),
    ("total_difference", "total_difference", [(5 - 12 + 7 - 6,)]),
]


@pytest.mark.parametrize(
    ("tables", "step", "columns", "expected"),
    [
        pytest.param(tables, *case, id=case[0])
        for tables, cases in (
            (EDGE_CASE_TABLES, ROW_STEPS),
            (ALL_OUTCOME_TABLES, MATCHING_STEPS),
        )
        for case in cases
    ],
)
def test_step_returns_expected_rows(spark, tmp_path, tables, step, columns, expected):
    result_df = getattr(step_queries, step)(spark, write_tables(tmp_path, **tables))
    assert count_rows(result_df, *columns.split()) == Counter(expected)
