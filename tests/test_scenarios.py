"""One small scenario per business rule, with manually calculated expected results."""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

import pytest

from tests.builders import BASE_DATE, day, make_feeds, posting, settlement
from tests.expected import collect_rows, count_rows
from tieout import FeedError, Settings, reconcile


@dataclass(frozen=True)
class Scenario:
    """Input rows and expected results. Each exception report is given as (row count, total)."""

    network: list[dict] = field(default_factory=list)
    ledger: list[dict] = field(default_factory=list)
    network_only: tuple = (0, 0)
    overposts: tuple = (0, 0)
    fees: tuple = (0, 0)
    drawdown: float = 0
    check: float = 0


# Some postings use a different merchant so the final matching pass can't mask a failure in an earlier pass.
SCENARIOS = {
    "exact match on the ends of trace number and time": Scenario(
        [settlement(10, clock="03/05/2019 10:00:00")],
        [posting(-10, clock="2019-03-05 10:00:00", stan="9900000001", merchant="CAFE")],
    ),
    "matched credit": Scenario(
        [settlement(5, impact="Credit")],
        [posting(5, purchases=0, refunds=5, batchnumber=0, merchant="CAFE")],
    ),
    "declined, zero, null and batched rows drop out": Scenario(
        [settlement(9, impact="None"), settlement(0, stan="000002")],
        [
            posting(-9, stan="000003", batchnumber=7),
            posting(0, stan="000004"),
            posting(None, stan="000005"),
        ],
    ),
    "split posting": Scenario(
        [settlement(30)], [posting(-10), posting(-20, clock="10:00:05")]
    ),
    "never posted": Scenario([settlement(40)], network_only=(1, 40), drawdown=40),
    "never settled": Scenario(ledger=[posting(-15)], overposts=(1, -15), drawdown=-15),
    "fee not posted": Scenario(
        [settlement(20, fee=1.5)], [posting(-20)], fees=(1, 1.5), drawdown=1.5
    ),
    "reversal of a matched posting stays": Scenario(
        [settlement(25)], [posting(-25), posting(25)], overposts=(1, 25), drawdown=25
    ),
    "posting and reversal cancel": Scenario(
        [settlement(25, fee=1)],
        [posting(-25), posting(25)],
        network_only=(1, 26),
        drawdown=26,
    ),
    "posted twice": Scenario(
        [settlement(12)], [posting(-12)] * 2, overposts=(1, -12), drawdown=-12
    ),
    "settled twice is in no report": Scenario(
        [settlement(12)] * 2, [posting(-12)], drawdown=12, check=12
    ),
    "posted twice for another merchant": Scenario(
        [settlement(12)],
        [posting(-12, merchant="CAFE")] * 2,
        network_only=(2, 24),
        overposts=(3, -36),
        drawdown=-12,
    ),
    "another trace number": Scenario([settlement(8)], [posting(-8, stan="000002")]),
    "another trace number and merchant": Scenario(
        [settlement(8)],
        [posting(-8, stan="000002", merchant="CAFE")],
        network_only=(1, 8),
        overposts=(1, -8),
    ),
    "exception at another bank": Scenario(
        [settlement(50, bin=999999)], network_only=(1, 50), check=-50
    ),
    "no trace number, no matching": Scenario(
        [settlement(7, stan=None)], drawdown=7, check=7
    ),
    "alias for matching": Scenario(
        [settlement(6, program="Beta V2")],
        [posting(-6, program="Beta2", merchant="CAFE")],
    ),
    "alias for the drawdown": Scenario(
        [settlement(3, program="Gamma Demo")], [posting(-3, program="GammaDemo")]
    ),
    "opposite signs": Scenario(
        [settlement(9, impact="Credit")], [posting(-9)], fees=(1, -18), drawdown=-18
    ),
    "fee mismatch with two partners": Scenario(
        [settlement(20, fee=1)],
        [posting(-20)] * 2,
        fees=(2, 2),
        drawdown=-19,
        check=-21,
    ),
    "null card matches null card": Scenario(
        [settlement(2, card=None)], [posting(-2, card=None, merchant="CAFE")]
    ),
    "no base amount, no partner": Scenario(
        [settlement(20, fee=1)],
        [posting(-20, refunds=None)],
        network_only=(1, 21),
        overposts=(1, -20),
        drawdown=1,
    ),
    "postings cancel across clocks": Scenario(
        ledger=[posting(-4), posting(4, clock="10:00:09")]
    ),
}


def get_report_totals(controls: dict) -> tuple:
    return (
        (controls["network_only_rows"], controls["network_only_total"]),
        (controls["overpost_rows"], controls["overpost_total"]),
        (controls["fee_rows"], controls["fee_total"]),
        controls["drawdown_net"],
        controls["difference_check"],
    )


@pytest.fixture(scope="module")
def outcome_by_scenario(spark) -> dict:
    """Reconcile all scenarios in one run and return the control totals for each.

    Each scenario has its own business date. They share match keys, so rows must not match across dates.
    """
    dates = {name: day(offset) for offset, name in enumerate(SCENARIOS)}
    network, ledger = (
        [
            {**row, "business_date": dates[name]}
            for name in SCENARIOS
            for row in getattr(SCENARIOS[name], side)
        ]
        for side in ("network", "ledger")
    )
    controls = {
        row["business_date"]: row
        for row in collect_rows(reconcile(make_feeds(spark, network, ledger)).controls)
    }
    return {name: controls[business_date] for name, business_date in dates.items()}


@pytest.mark.parametrize("name", SCENARIOS)
def test_scenario(outcome_by_scenario, name):
    expected = SCENARIOS[name]
    assert get_report_totals(outcome_by_scenario[name]) == (
        expected.network_only,
        expected.overposts,
        expected.fees,
        expected.drawdown,
        expected.check,
    )


def test_all_scenarios_on_same_date_with_distinct_cards(spark):
    network, ledger = (
        [
            {**row, card_column: row[card_column] and f"{index:04}"}
            for index, scenario in enumerate(SCENARIOS.values())
            for row in getattr(scenario, side)
        ]
        for side, card_column in (("network", "lastfour"), ("ledger", "last_four"))
    )
    result = reconcile(make_feeds(spark, network, ledger))
    (controls,) = collect_rows(result.controls)
    assert get_report_totals(controls) == ((7, 169), (8, -66), (4, -14.5), 36.5, -52)
    assert controls["total_difference"] == Decimal("88.50")
    expected_nets = {("Alpha", 36.5), ("Beta V2", 6), ("Beta2", -6), ("GammaDemo", 0)}
    assert set(count_rows(result.drawdown, "program", "net")) == expected_nets


def test_null_bin_bank_or_merchant_does_not_prevent_match(spark):
    network = [settlement(20, fee=1, bin=None), settlement(8, card="0002", caname=None)]
    ledger = [
        posting(-20, bank=None),
        posting(-8, card="0002", stan="000002", merchant=None),
    ]
    result = reconcile(make_feeds(spark, network, ledger))
    fee_rows = count_rows(
        result.fees,
        "bin",
        "bank",
        "network_total",
        "ledger_total",
        "settlementdate",
        "batchnumber",
    )
    assert fee_rows == {(None, None, 21, -20, "3/5/19", 0): 1}
    assert count_rows(result.controls, "network_only_rows", "overpost_rows") == {
        (0, 0): 1
    }


def test_bank_bins_and_aliases_are_configurable(spark):
    aliases = {"Old": "New"}
    settings = Settings(
        bank="BankZ",
        bins=(5, 5),
        matching_aliases=aliases,
        drawdown_aliases=aliases,
        stan_length=4,
    )
    network = [
        settlement(10, bin=5, program="Old", stan="0001"),
        settlement(3, card="0002"),
    ]
    feeds = make_feeds(
        spark, network, [posting(-10, bank="BankZ", program="New", merchant="CAFE")]
    )
    result = reconcile(feeds.replacing(bin_table=None), settings)
    assert count_rows(result.drawdown) == {(BASE_DATE, "New", 10, -10, 0): 1}
    assert count_rows(result.network_only, "network_total") == {(3,): 1}


def test_requested_dates_are_reported_even_without_rows(spark):
    feeds = make_feeds(spark, [settlement(1), settlement(2, business_date=day(1))])
    controls_df = reconcile(feeds, days=[day(1), day(2)]).controls
    assert count_rows(controls_df, "business_date", "total_difference") == {
        (day(1), 2): 1,
        (day(2), 0): 1,
    }


def test_feed_error_lists_missing_columns(spark):
    feeds = make_feeds(spark)
    with pytest.raises(
        FeedError, match="ledger feed lacks these columns: merchant, stan"
    ):
        reconcile(feeds.replacing(ledger=feeds.ledger.drop("stan", "merchant")))
