"""Property-based tests for invariants that must hold for any input feeds."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tests.builders import day, make_feeds, posting, settlement
from tests.expected import collect_rows, count_rows
from tieout import reconcile
from tieout.analytics.audit import explain_difference_check
from tieout.analytics.reversal_chains import trace_reversal_chains
from tieout.operators.cascade import match_cascade
from tieout.operators.controls import stage_control_totals
from tieout.operators.normalize import normalize_feeds

# Each example runs a Spark job, so generate only a few examples with many rows each.
few_large_examples = settings(
    max_examples=4,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=[HealthCheck.large_base_example, HealthCheck.too_slow],
)

amounts = st.sampled_from(
    ["5", "-5", "10", "0", "0.005", "2.345", "999999999999.99"]
).map(Decimal)
keys = {
    "card": st.sampled_from(["0001", None]),
    "clock": st.sampled_from(["10:00:00", "10:00:01", None]),
    "stan": st.sampled_from(["000001", "000002", "", None]),
    "business_date": st.sampled_from([day(0), day(1)]),
}
settlements = st.lists(
    st.builds(settlement, amounts, bin=st.sampled_from([111111, 5]), **keys),
    min_size=60,
)
postings = st.lists(
    st.builds(posting, amounts, bank=st.sampled_from(["BankA", None]), **keys),
    min_size=60,
)


@few_large_examples
@given(network=settlements, ledger=postings)
def test_matching_passes_preserve_net_total(spark, network, ledger):
    feeds = make_feeds(spark, network, ledger)
    totals_df = stage_control_totals(
        normalize_feeds(feeds), feeds.distinct("business_date")
    )
    net_totals = {
        (row["business_date"], row["stage"]): row["net"]
        for row in collect_rows(totals_df)
    }
    for (business_date, stage), net in net_totals.items():
        if stage.startswith("after"):
            assert (
                net
                == net_totals[business_date, "normalized"]
                - net_totals[business_date, "unkeyed"]
            )


@few_large_examples
@given(network=settlements)
def test_offsetting_ledger_leaves_no_unmatched_rows(spark, network):
    offsetting_postings = [
        posting(
            -row["amount"],
            row["lastfour"],
            row["locdatetime"],
            **{k: row[k] for k in ("stan", "business_date")},
        )
        for row in reversed(network)
    ]
    assert (
        collect_rows(
            match_cascade(
                normalize_feeds(make_feeds(spark, network, offsetting_postings))
            )
        )
        == []
    )


@few_large_examples
@given(network=settlements, ledger=postings)
def test_cause_amounts_sum_to_difference_check(spark, network, ledger):
    for _, difference_check, *cause_amounts in count_rows(
        explain_difference_check(make_feeds(spark, network, ledger))
    ):
        assert sum(cause_amounts) == difference_check


def test_distinguishes_long_reversal_chain_from_cycle(spark):
    chain = [
        posting(-1, tranlog_id=f"c{n}", reversalid=f"c{n - 1}" if n else None)
        for n in range(5000)
    ]
    cycle = [
        posting(-1, tranlog_id=f"l{n}", reversalid=f"l{(n + 1) % 700}")
        for n in range(900)
    ]
    traced_df = trace_reversal_chains(make_feeds(spark, ledger=chain + cycle).ledger)
    assert count_rows(traced_df, "status", "root_id", "depth", "chain_total") == {
        ("loop", None, None, None): 900,
        **{("rooted", "c0", depth, -5000): 1 for depth in range(1, 5000)},
    }
