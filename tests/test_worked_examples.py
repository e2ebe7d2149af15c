"""Test the analyses on small inputs against hand-calculated results."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from tests.builders import day, posting, settlement, write_tables
from tests.expected import count_rows
from tieout.cli import library_queries

QUERIES = library_queries()

# One card per reconciliation outcome.
ALL_OUTCOME_FEEDS = {
    "network": [
        settlement(1, "declined", impact="None"),
        settlement(2, "exact"),
        settlement(3, "split"),
        settlement(4, "other stan", stan="000009"),
        settlement(5, "unposted"),
        settlement(6, "no stan", stan=None),
        settlement(7, "other bank", bin=999999),
    ],
    "ledger": [
        posting(-2, "exact"),
        posting(-1, "split"),
        posting(-2, "split"),
        posting(-4, "other stan"),
        posting(-8, "batched", batchnumber=3),
    ],
}


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that asserts a query returns exactly the expected rows, optionally on a subset of columns."""

    def assert_query_result(
        name: str,
        expected: list[tuple],
        network=(),
        ledger=(),
        columns: str = "",
        **tables,
    ) -> None:
        data_dir = write_tables(
            tmp_path, network_feed=network, ledger_feed=ledger, **tables
        )
        assert count_rows(QUERIES[name](spark, data_dir), *columns.split()) == Counter(
            expected
        )

    return assert_query_result


def test_row_disposition(check):
    network = [
        "no_impact",
        "exact",
        "relaxed",
        "paired",
        "reported",
        "unkeyed",
        "reported",
    ]
    ledger = ["exact", "relaxed", "relaxed", "paired", "batched"]
    expected = [("network", *row) for row in enumerate(network, 1)] + [
        ("ledger", *row) for row in enumerate(ledger, 1)
    ]
    check(
        "row_disposition",
        expected,
        columns="side row_id disposition",
        **ALL_OUTCOME_FEEDS,
    )


def test_match_rate_by_program(check):
    expected = [
        (day(0), "network", "Alpha", 6, 1, 1, 0, 1, 2, 1, 12, 0.5),
        (day(0), "ledger", "Alpha", 4, 1, 2, 0, 1, 0, 0, 0, 1.0),
    ]
    check("match_rate_by_program", expected, **ALL_OUTCOME_FEEDS)


def test_explain_difference_check(check):
    # The bank settled 20 and posted 9. The exceptions are its 5 and another bank's 7; its unkeyed 6 is not reported.
    check(
        "explain_difference_check", [(day(0), -1, -7, 6, 0, 0, 0)], **ALL_OUTCOME_FEEDS
    )


def test_stage_control_totals(check):
    stages = [
        ("normalized", 6, 4, 27, 9, 18),
        ("unkeyed", 1, 0, 6, 0, 6),
        ("after_exact", 4, 3, 19, 7, 12),
        ("after_relaxed", 3, 1, 16, 4, 12),
        ("after_reversals", 3, 1, 16, 4, 12),
    ]
    check(
        "stage_control_totals",
        [(day(0), *stage) for stage in stages],
        **ALL_OUTCOME_FEEDS,
    )


def test_drawdown_all_banks(check):
    expected = [
        (day(0), "BankA", "Alpha", 20, -9, 11),
        (day(0), "BankB", "Alpha", 7, 0, 7),
    ]
    check("drawdown_all_banks", expected, **ALL_OUTCOME_FEEDS)


def test_sample_for_audit(check):
    # Absolute totals sum to 400, so the sampling points are the odd numbers. None falls in posting b's interval.
    ledger = [
        posting(395, "d", business_date=day(1)),
        posting(-1, "a"),
        posting("-1.5", "b"),
        posting("-2.5", "c"),
    ]
    expected = [
        (2, day(0), 1, 1, 1, "exact"),
        (4, day(0), 2.5, 5, 2, "reported"),
        (1, day(1), -395, 400, 197, "reported"),
    ]
    check("sample_for_audit", expected, [settlement(1, "a")], ledger)


def test_flag_unusual_drawdown(check):
    # The median is 4.5. The absolute deviations (.5 .5 1.5 1.5 2.5 3.5 10 10.5) have a median of 2.
    nets = [1, 2, 3, 4, 5, 6, 14.5, 15]
    network = [settlement(net, business_date=day(n)) for n, net in enumerate(nets)]
    network += [
        settlement(net, program="Young", business_date=day(n))
        for n, net in enumerate((1, 1, 99))
    ]
    expected = [(net, 4.5, 2, net == 15) for net in nets] + [
        (net, 1, 0, False) for net in (1, 1, 99)
    ]
    check(
        "flag_unusual_drawdown",
        expected,
        network,
        columns="net median_net spread is_unusual",
    )


def test_drawdown_running_balance(check):
    network = [settlement(5), settlement(2, business_date=day(3))]
    ledger = [posting(-5, business_date=day(2))]
    balances = [(5, 5, 5, 1), (0, 5, 5, 2), (-5, 0, 0, 0), (2, 2, 2, 1)]
    check(
        "drawdown_running_balance",
        [("Alpha", day(n), *row) for n, row in enumerate(balances)],
        network,
        ledger,
    )


def test_fee_mismatch_causes(check):
    network = [
        settlement(10, "a"),
        settlement(10, "b"),
        settlement(10, "c", fee=2),
        settlement(10, "d", fee=2),
    ]
    totals = [("a", 10), ("b", -11), ("c", -10), ("d", -15), ("d", -16)]
    ledger = [posting(total, card, purchases=-10) for card, total in totals]
    causes = [
        ("opposite_sign", 1, 1, 20),
        ("no_network_fee", 1, 1, -1),
        ("fee_not_posted", 1, 1, 2),
        ("fee_differs", 2, 1, -7),
    ]
    check(
        "fee_mismatch_causes",
        [("Alpha", "(unknown)", *cause) for cause in causes],
        network,
        ledger,
    )


def test_top_exception_merchants(check):
    network = [
        settlement(4, "a", caname="B"),
        settlement(3, "b", caname="B", impact="Credit", business_date=day(1)),
        settlement(7, "c", caname="A"),
        settlement(99, "d", caname=None),
    ]
    expected = [
        ("network_only", 1, "A", 1, 1, 7),
        ("network_only", 2, "B", 2, 2, 7),
        ("overposts", 1, "SHOP", 1, 1, 2),
    ]
    check("top_exception_merchants", expected, network, [posting(-2, "e")])


def test_compare_match_keys(check):
    network = [settlement(5), settlement(6, stan="000002")]
    ledger = [posting(-5), posting(-5, clock="11:00:00"), posting(-7, stan="000002")]
    expected = [
        (field, 1, 0, 3, 1, 1) for field in ("none", "program", "last_four", "stan")
    ]
    check(
        "compare_match_keys",
        [*expected, ("local_time", 0, 3, 2, 2, 2), ("total", 2, 0, 1, 2, 1)],
        network,
        ledger,
    )


def test_suggest_program_aliases(check):
    network = [settlement(amount, program="Old") for amount in range(1, 7)]
    programs = [
        (1, "New"),
        (2, "New"),
        (3, "New"),
        (4, "Old"),
        (5, "Typo"),
        (6, "Twice"),
        (6, "Twice"),
    ]
    expected = [("Old", "New", 3, 0.6, True), ("Old", "Typo", 1, 0.2, False)]
    check(
        "suggest_program_aliases",
        expected,
        network,
        [posting(-amount, program=name) for amount, name in programs],
    )


def test_match_late_postings_and_age_open_items(check):
    network = [
        settlement(5, business_date=day(-days_ago)) for days_ago in (20, 15, 14, 1)
    ]
    network.append(settlement(2, "b", impact="Credit", business_date=day(-8)))
    ledger = [posting(-5, business_date=day(-3)), posting(0)]
    check(
        "match_late_postings",
        [(1, 1, day(-20), day(-3), 17, "Alpha", 5)],
        network,
        ledger,
    )
    age_buckets = [
        ("15+", 1, 5, 5, day(-15)),
        ("8-14", 2, 3, 7, day(-14)),
        ("0-1", 1, 5, 5, day(-1)),
    ]
    check(
        "age_open_items",
        [("network", "Alpha", *bucket) for bucket in age_buckets],
        network,
        ledger,
    )


def test_match_one_to_one_and_compare_matched_fields(check):
    network = [settlement(5)]
    ledger = [posting(-5, bank="BankB", settlementdate="3/6/19"), posting(-5)]
    check(
        "match_one_to_one",
        [(1, 1, day(0), "matched", 5), (None, 2, day(0), "ledger_only", 5)],
        network,
        ledger,
    )
    differences = [
        ("bank", "BankA", "BankB"),
        ("settlement_date", "2019-03-05", "2019-03-06"),
    ]
    check(
        "compare_matched_fields",
        differences,
        network,
        ledger,
        columns="field network_value ledger_value",
    )


def test_match_batched_postings(check):
    ledger = [
        posting(-5, batchnumber=8),
        posting(-5, batchnumber=7),
        posting(-6, batchnumber=7, business_date=day(1)),
    ]
    expected = [(row_id, 1, day(0), 8, 5, 2) for row_id in (1, 2)]
    check(
        "match_batched_postings",
        expected,
        [settlement(5), settlement(5), settlement(6)],
        ledger,
    )


def test_diff_reissued_ledger(check):
    ledger = [
        posting(-1, tranlog_id=tranlog_id)
        for tranlog_id in ("same", "edited", "lost", None)
    ]
    reissues = [
        posting(-1, tranlog_id="lost", issue_no=1),
        posting(-9, tranlog_id="same", issue_no=2),
        posting(-1, tranlog_id="same", issue_no=2),
        posting(-3, tranlog_id="edited", merchant=None, issue_no=2),
        posting(-4, tranlog_id="new", issue_no=2),
    ]
    changes = [
        ("edited", "changed", "merchant,purchases,total", -2),
        ("lost", "removed", None, 1),
        ("new", "added", None, -4),
    ]
    check(
        "diff_reissued_ledger",
        [(day(0), *change) for change in changes],
        ledger=ledger,
        ledger_reissues=reissues,
    )


def test_cross_day_duplicates(check):
    network = [
        settlement(5),
        settlement(5),
        settlement(5, business_date=day(2)),
        settlement(6, business_date=day(2)),
    ]
    ledger = [
        posting(-1, tranlog_id="a", business_date=day(1)),
        posting(-2, tranlog_id="a"),
    ]
    expected = [
        ("network", 3, day(2), 1, day(0), 5),
        ("ledger", 1, day(1), 2, day(0), -1),
    ]
    check("cross_day_duplicates", expected, network, ledger)


def test_trace_reversal_chains(check):
    edges = [
        ("a", None, -5),
        ("b", "a", 5),
        ("c", "b", -4),
        ("d", "gone", 1),
        ("e", "e", 1),
        ("f", "e", 1),
    ]
    ledger = [
        posting(total, tranlog_id=tranlog_id, reversalid=target_id)
        for tranlog_id, target_id, total in edges
    ]
    unrooted = [
        (*row, None, None, None)
        for row in (("d", 4, "orphan"), ("e", 5, "loop"), ("f", 6, "loop"))
    ]
    expected = [
        ("b", 2, "rooted", "a", 1, -4),
        ("c", 3, "rooted", "a", 2, -4),
        *unrooted,
    ]
    check("trace_reversal_chains", expected, ledger=ledger)


def test_validate_feed_rows(check):
    network = [settlement(5), settlement(None, "42", "24:00:00", bin=5)]
    ledger = [posting(-5, stan="99000001"), posting(-5, stan=None, bank="banka")]
    expected = [
        ("network", 2, problem)
        for problem in ("null_amount", "bad_last_four", "bad_time", "unknown_bin")
    ]
    expected += [("ledger", 2, "unkeyed"), ("ledger", 2, "unknown_bank")]
    check(
        "validate_feed_rows", expected, network, ledger, columns="side row_id problem"
    )


def test_month_end_summary(check):
    ledger = [
        posting("-0.125", interchange="0.5"),
        posting("-0.125", program=None, interchange="tbd"),
        posting(-9, batchnumber=1),
    ]
    programs = [
        ("program", "Alpha", 1, 1, 0.5, Decimal("-0.12")),
        ("program", "(unknown)", 1, 1, 0, Decimal("-0.12")),
    ]
    expected = [
        *programs,
        *((grain, None, 2, 2, 0.5, -0.25) for grain in ("bank", "month")),
    ]
    columns = "month_start grain program postings cards interchange total"
    check(
        "month_end_summary",
        [(date(2019, 3, 1), *row) for row in expected],
        ledger=ledger,
        columns=columns,
    )


def test_reconcile_any_two_tables(check):
    orders = [
        {"o_orderkey": key, "o_totalprice": price}
        for key, price in ((1, 3.0), (2, 2.675), (3, 1.0))
    ]
    lines = [
        {"l_orderkey": key, "l_extendedprice": price}
        for key, price in ((1, 1.0), (1, 2.0), (2, 2.18), (4, 1.0))
    ]
    expected = [(2, "amount_differs", 0.5), (3, "left_only", 1), (4, "right_only", -1)]
    check(
        "reconcile_any_two_tables",
        expected,
        columns="match_key status net",
        orders=orders,
        lineitem=lines,
    )
