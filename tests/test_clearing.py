"""Tests that compare follow-up matching with brute-force reference implementations."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations, product
from unittest.mock import Mock, patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.builders import BASE_DATE, day, make_feeds, posting, settlement
from tests.expected import run_sql_definition, collect_rows, count_rows
from tieout.clearing import closest, queries, subset_sums
from tieout.clearing.bundles import assign_bundles, match_bundled_postings
from tieout.clearing.carry_forward import OpenItemStore, carry_forward_open_items
from tieout.clearing.cases import group_exception_cases
from tieout.clearing.closest import assign_closest_matches
from tieout.clearing.explanations import explain_open_items
from tieout.clearing.many_to_many import match_many_to_many
from tieout.clearing.roll_forward import roll_forward_open_items
from tieout.clearing.subset_sums import minimize_open_rows, split_zero_sum_groups
from tieout.functions.dates import date_range
from tieout.functions.keys import (
    BASE_KEY,
    CARD_KEY,
    EXACT_KEY,
    RELAXED_KEY,
    REVERSAL_KEY,
)
from tieout.operators.frames import create_small_df
from tieout.operators.groups import MAX_GROUP_ROWS_SETTING
from tieout.schemas import MONEY, SIDES, SOURCE_MONEY, to_ddl

ITEM_SCHEMA = {
    "side": "string",
    "row_id": "bigint",
    "business_date": "date",
    **dict.fromkeys((*REVERSAL_KEY, "merchant"), "string"),
    "base_amount": SOURCE_MONEY,
    "total": MONEY,
}


def item(
    side: str, row_id: int, cents: int, seconds: int = 0, **columns: object
) -> dict:
    """Build a normalized row with a local time ``seconds`` after 10:00:00."""
    total = Decimal(cents) / 100
    defaults = {
        "business_date": BASE_DATE,
        "program": "Alpha",
        "last_four": "0042",
        "stan": "1",
        "merchant": "SHOP",
    }
    time_fields = {
        "seconds": seconds,
        "local_time": str(timedelta(hours=10, seconds=seconds)),
    }
    return {
        "side": side,
        "row_id": row_id,
        "total": total,
        "base_amount": abs(total),
        **defaults,
        **time_fields,
        **columns,
    }


def make_items_df(spark, items: list[dict]):
    return create_small_df(
        spark,
        ([row[name] for name in ITEM_SCHEMA] for row in items),
        to_ddl(ITEM_SCHEMA),
    )


def group_rows(rows: list[dict], key: tuple[str, ...]) -> list[list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key)].append(row)
    return list(groups.values())


def net(rows) -> Decimal:
    return sum(
        row["total"] if row["side"] == "network" else -row["total"] for row in rows
    )


def filter_by_side(rows: list[dict], side: str) -> list[dict]:
    return [row for row in rows if row["side"] == side]


def greedy_assignment(items: list[dict]) -> Counter:
    candidates = sorted(
        (
            abs(n["seconds"] - p["seconds"]),
            abs(n["total"] - p["total"]),
            n["row_id"],
            p["row_id"],
        )
        for card_rows in group_rows(items, ("business_date", "last_four"))
        for n, p in product(
            filter_by_side(card_rows, "network"), filter_by_side(card_rows, "ledger")
        )
        if None not in (n["last_four"], n["seconds"], p["seconds"])
    )
    matches = {}
    for time_diff, amount_diff, network_id, ledger_id in candidates:
        if (
            time_diff <= 120
            and amount_diff <= Decimal("0.05")
            and ledger_id not in matches.values()
        ):
            matches.setdefault(network_id, ledger_id)
    return Counter(matches.items())


def assigned(spark, items: list[dict]) -> Counter:
    return count_rows(
        assign_closest_matches(make_items_df(spark, items)),
        "network_row_id",
        "ledger_row_id",
    )


def test_closest_matches_on_ambiguous_feeds(spark, tangled_dir):
    result = queries.assign_closest_matches(spark, tangled_dir)
    assert count_rows(result, "network_row_id", "ledger_row_id") == greedy_assignment(
        run_sql_definition("open_items", tangled_dir)
    )


@pytest.mark.parametrize("proposals_per_task", [1000, 4], ids=["calm", "hot"])
def test_closest_matches_with_many_ties(
    spark, set_conf, monkeypatch, proposals_per_task
):
    set_conf(MAX_GROUP_ROWS_SETTING, proposals_per_task * closest._ROWS_PER_PROPOSAL)
    monkeypatch.setattr(closest, "_LEADING_PROPOSALS", 60)
    rng = random.Random(3)
    items = [
        item(
            side,
            row_id,
            rng.choice([-1, 1]) * offset,
            100 * rng.randrange(2) + 50 * offset,
        )
        for offset, side in enumerate(SIDES)
        for row_id in range(12)
    ]
    assert assigned(spark, items) == greedy_assignment(items)


def test_closest_matches_with_chain_of_competing_candidates(
    spark, either_route, monkeypatch
):
    monkeypatch.setattr(
        closest, "_still_free", round_spy := Mock(wraps=closest._still_free)
    )
    items = [
        item(SIDES[position % 2], position, 500, 60 * position)
        for position in range(601)
    ]
    assert assigned(spark, items) == Counter(
        (position, position + 1) for position in range(0, 600, 2)
    )
    assert round_spy.call_count <= 1


def test_closest_matches_split_hot_key_into_independent_groups(
    spark, set_conf, monkeypatch
):
    set_conf(MAX_GROUP_ROWS_SETTING, 2000)
    monkeypatch.setattr(closest, "_still_free", None)
    rng = random.Random(5)
    items = [
        item(SIDES[n % 2], n, 100 * (n // 20) + rng.randrange(9), rng.randrange(300))
        for n in range(400)
    ]
    assert assigned(spark, items) == greedy_assignment(items)


def test_closest_matches_pair_duplicates_in_bulk(spark):
    # Pairing these duplicates individually would produce 400 million candidates, tied across two ledger timestamps.
    network = [item("network", row_id, 500, 1) for row_id in range(20_000)]
    ledger = [item("ledger", row_id, 500, row_id % 2 * 2) for row_id in range(20_001)]
    assert assigned(spark, network + ledger) == Counter(
        (row_id, row_id) for row_id in range(20_000)
    )


def test_bundles_with_duplicate_negative_and_wide_ranging_totals(spark, either_route):
    rng = random.Random(4)
    totals = [0, 1, 4095, 4095, 4096, 8191, -1, -4096, -4097, 20_000]
    network = [
        item("network", row_id, rng.choice(totals), rng.choice([0, 0, 600, 1201]))
        for row_id in range(45)
    ]
    ledger = [
        item(
            "ledger",
            row_id,
            sum(rng.choices(totals, k=3)),
            rng.choice([0, 600, 601, 1802]),
        )
        for row_id in range(40)
    ]
    expected = Counter()
    for ledger_row in ledger:
        in_window = [
            row for row in network if abs(row["seconds"] - ledger_row["seconds"]) <= 600
        ]
        bundles = [
            subset
            for size in (2, 3)
            for subset in combinations(in_window, size)
            if net(subset) == ledger_row["total"]
        ]
        if bundles:
            expected[
                ledger_row["row_id"],
                len(bundles),
                *([row["row_id"] for row in bundles[0]] + [None])[:3],
            ] = 1
    actual = match_bundled_postings(make_items_df(spark, network + ledger))
    assert len(expected) > 20
    assert count_rows(actual.drop("business_date", "total")) == expected


def test_bundles_with_thousands_of_rows_in_one_time_window(spark):
    totals = np.random.default_rng(4).choice(50_000, 2000, replace=False)
    network = [
        item("network", row_id, int(total), row_id % 300)
        for row_id, total in enumerate(totals)
    ]
    ledger = [
        item("ledger", row_id, 150 * row_id, row_id % 200) for row_id in range(1000)
    ]
    fft_size = 1 << 18
    fft_1x, fft_2x, fft_3x = (
        np.fft.rfft(np.bincount(factor * totals, minlength=fft_size))
        for factor in (1, 2, 3)
    )
    bundle_counts = np.fft.irfft(
        (fft_1x**2 - fft_2x) / 2 + (fft_1x**3 - 3 * fft_1x * fft_2x + 2 * fft_3x) / 6
    ).round()
    expected = {
        (row_id, bundle_counts[150 * row_id]): 1
        for row_id in range(1000)
        if bundle_counts[150 * row_id]
    }
    assert (
        count_rows(
            match_bundled_postings(make_items_df(spark, network + ledger)),
            "ledger_row_id",
            "bundles",
        )
        == expected
    )


def test_assigned_bundles_are_disjoint_and_maximal(spark):
    network = [item("network", n, 500 + n % 2 * 100, n // 2 % 2) for n in range(40)]
    ledger = [item("ledger", n, 1100, n % 2) for n in range(25)]
    links = collect_rows(assign_bundles(make_items_df(spark, network + ledger)))
    assert count_rows(links, "network_row_id") == count_rows(network, "row_id")
    for bundle in group_rows(links, ("ledger_row_id",)):
        assert net(network[link["network_row_id"]] for link in bundle) == 11


def test_row_explains_only_one_of_two_duplicates(spark):
    network = [
        *(settlement(amount, "bundled", stan=f"00000{amount}") for amount in (5, 6)),
        *[settlement(9, "batched"), settlement(3, "reversed", fee=1)] * 2,
    ]
    ledger = [
        *[posting(-11, "bundled")] * 2,
        posting(-9, "batched", batchnumber=9),
        *(posting(total, "reversed") for total in (-3, 1, 2)),
    ]
    explained = explain_open_items(make_feeds(spark, network, ledger))
    assert count_rows(explained, "side", "total", "explanation") == Counter(
        [
            *[
                ("network", 5, "bundled"),
                ("network", 6, "bundled"),
                ("ledger", 11, "bundled"),
            ],
            *[("network", 9, "batched"), ("network", 4, "reversed")],
            *[
                ("ledger", 11, "unexplained"),
                ("network", 9, "unexplained"),
                ("network", 4, "unexplained"),
            ],
        ]
    )


def test_each_open_item_gets_highest_confidence_explanation(spark):
    network = [
        settlement(1, "late"),
        settlement(2, "batched"),
        settlement(3, "reversed", fee=1),
        settlement(4, "near"),
        settlement(5, "bundled", stan="000005"),
        settlement(6, "bundled", stan="000006"),
        settlement(7, None, "junk"),
    ]
    ledger = [
        posting("-1.01", "late"),
        posting(-2, "batched", batchnumber=9),
        posting(-3, "reversed"),
        posting(3, "reversed"),
        posting("-4.02", "near", "10:01:00"),
        posting(-11, "bundled"),
        posting(-1, "late", business_date=day(2), row_id=1),
    ]
    assert set(
        count_rows(
            explain_open_items(make_feeds(spark, network, ledger)).drop(
                "program", "total"
            )
        )
    ) == {
        ("network", 1, day(0), "late", 1, day(2)),
        ("ledger", 1, day(2), "late", 1, day(0)),
        ("ledger", 1, day(0), "unexplained", None, None),
        ("network", 2, day(0), "batched", 2, day(0)),
        ("network", 3, day(0), "reversed", 3, day(0)),
        ("network", 4, day(0), "near", 5, day(0)),
        ("ledger", 5, day(0), "near", 4, day(0)),
        ("network", 5, day(0), "bundled", 6, day(0)),
        ("network", 6, day(0), "bundled", 6, day(0)),
        ("ledger", 6, day(0), "bundled", 5, day(0)),
        ("network", 7, day(0), "unexplained", None, None),
    }


def test_explanations_cover_every_open_item_once(spark, tangled_dir):
    explained = collect_rows(queries.explain_open_items(spark, tangled_dir))
    assert count_rows(explained, "side", "row_id") == count_rows(
        run_sql_definition("open_items", tangled_dir), "side", "row_id"
    )
    late = [
        row
        for row in filter_by_side(explained, "network")
        if row["explanation"] == "late"
    ]
    expected = count_rows(
        run_sql_definition("match_late_postings", tangled_dir),
        "network_row_id",
        "ledger_row_id",
    )
    assert count_rows(late, "row_id", "partner_row_id") == expected


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(-30, 30), st.integers(1, 5), min_size=1, max_size=6),
    st.sampled_from([1, 2, 1024]),
)
def test_minimize_open_rows_is_optimal_for_any_initial_width(counts_by_amount, width):
    amounts, counts = (
        np.array(column) for column in zip(*counts_by_amount.items(), strict=True)
    )
    subsets = np.indices(counts + 1).reshape(len(counts), -1).T
    with patch.object(subset_sums, "_FIRST_WIDTH", width):
        open_counts = minimize_open_rows(amounts, counts)
    assert (0 <= open_counts).all() and (open_counts <= counts).all()
    assert open_counts @ amounts == counts @ amounts
    assert (
        open_counts.sum()
        == subsets[subsets @ amounts == counts @ amounts].sum(axis=1).min()
    )


@given(st.lists(st.integers(-40, 40), max_size=30))
def test_zero_sum_groups_balance_and_use_every_row_once(amounts):
    counts_by_amount = Counter([*amounts, -sum(amounts)])
    groups = [
        list(members.elements())
        for members, repeats in split_zero_sum_groups(counts_by_amount)
        for _ in range(repeats)
    ]
    assert not any(map(sum, groups))
    assert Counter(amount for group in groups for amount in group) == counts_by_amount


def test_minimize_open_rows_reaches_lower_bound_on_high_volume_card():
    amounts = np.unique(np.random.default_rng(5).integers(-9000, 10_000, 1500))
    open_counts = minimize_open_rows(amounts, np.ones_like(amounts))
    assert open_counts @ amounts == amounts.sum()
    assert (
        open_counts.sum()
        == np.searchsorted(np.cumsum(amounts[amounts > 0][::-1]), amounts.sum()) + 1
    )


@pytest.mark.parametrize(
    ("planted", "strays", "limit"),
    [(1000, 4, 10**7), (3000, 3, 10**7), (3000, 3, 10**6)],
)
def test_many_to_many_clears_thousands_of_synthetic_groups(
    spark, planted, strays, limit
):
    amounts = (
        np.random.default_rng(planted).integers(1, limit, 2 * planted + strays).tolist()
    )
    items = [item("network", row_id, total) for row_id, total in enumerate(amounts)]
    items += [
        item("ledger", n, amounts[2 * n] + amounts[2 * n + 1]) for n in range(planted)
    ]
    result = collect_rows(match_many_to_many(make_items_df(spark, items)))
    cleared = [row for row in result if row["group_side"]]
    assert len(result) == len(items) <= len(cleared) + strays
    assert not any(map(net, group_rows(cleared, ("group_side", "group_row_id"))))
    assert sum(row["group_rows"] <= 6 for row in cleared) > 0.9 * len(cleared)


def test_many_to_many_groups_balance_and_maximize_cleared_rows(spark, either_route):
    rng = random.Random(6)
    items = [
        item(
            side,
            row_id,
            100 * rng.randint(-2, 9),
            last_four=rng.choice([None, *"abcdefghijklmnopqrst"]),
        )
        for side in SIDES
        for row_id in range(70)
    ]
    result = collect_rows(match_many_to_many(make_items_df(spark, items)))
    assert count_rows(result, "side", "row_id") == count_rows(
        [row for row in items if row["last_four"]], "side", "row_id"
    )
    for group in group_rows(
        [row for row in result if row["group_side"]], ("group_side", "group_row_id")
    ):
        assert (
            net(group) == 0
            and len(group) == group[0]["group_rows"]
            and len(group_rows(group, CARD_KEY)) == 1
        )
    for card_rows in group_rows(result, CARD_KEY):
        max_cleared = max(
            size
            for size in range(len(card_rows) + 1)
            for rows in combinations(card_rows, size)
            if net(rows) == 0
        )
        assert sum(row["group_side"] is not None for row in card_rows) == max_cleared


def test_many_to_many_clears_balanced_card_with_many_distinct_amounts(spark):
    totals = random.Random(7).sample(range(1, 2000), 400)
    items = [
        item(SIDES[row_id % 2], row_id, total) for row_id, total in enumerate(totals)
    ]
    items.append(item("ledger", len(items), int(100 * net(items))))
    result = collect_rows(match_many_to_many(make_items_df(spark, items)))
    assert len(result) == len(items) and all(row["group_side"] for row in result)


def test_many_to_many_leaves_one_large_row_open_instead_of_many_small_rows(spark):
    small = [item("network", total, total) for total in range(1, 101)]
    offsetting = [item("ledger", total, total) for total in range(21, 101)]
    large = [item("network", 0, 210), item("ledger", 0, 210)]
    result = match_many_to_many(make_items_df(spark, small + offsetting + large))
    assert count_rows(result.filter("group_side IS NULL"), "side", "row_id") == {
        ("network", 0): 1
    }


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        current = [row]
        for column, right_char in enumerate(right, 1):
            current.append(
                min(
                    previous[column] + 1,
                    current[-1] + 1,
                    previous[column - 1] + (left_char != right_char),
                )
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize("folder", ["tangled_dir", "sample_dir"])
def test_similar_merchants(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    merchants = {
        (row["side"], row["row_id"]): row["merchant"]
        for row in run_sql_definition("match_cascade", data_dir)
    }
    expected = Counter()
    for ids in count_rows(
        run_sql_definition("classify_equal_total", data_dir),
        "network_row_id",
        "ledger_row_id",
    ):
        names = [merchants[row_key] for row_key in zip(SIDES, ids, strict=True)]
        if None not in names and names[0] != names[1]:
            left, right = (
                re.sub(rb"[^A-Z0-9\x80-\xff]", b"", name.encode().upper()).decode()
                for name in names
            )
            distance = edit_distance(left, right)
            is_similar = (
                left in right
                or right in left
                or 5 * distance <= max(len(left), len(right))
            )
            expected[
                *ids, left, right, distance, bool(left and right and is_similar)
            ] = 1
    assert count_rows(queries.match_similar_merchants(spark, data_dir)) == expected


def find_cases_by_flood_fill(rows: list[dict]) -> Counter:
    def are_linked(left: dict, right: dict) -> bool:
        keys = [RELAXED_KEY] if left["base_amount"] is None else [RELAXED_KEY, BASE_KEY]
        in_window = abs((left["business_date"] - right["business_date"]).days) <= 3
        return in_window and any(
            all(left[name] == right[name] for name in key) for key in keys
        )

    unvisited, expected = (
        sorted(rows, key=lambda row: (SIDES.index(row["side"]), row["row_id"])),
        Counter(),
    )
    while unvisited:
        case = [unvisited.pop(0)]
        for member in case:
            case += [row for row in unvisited if are_linked(member, row)]
            unvisited = [row for row in unvisited if not are_linked(member, row)]
        summary = (case[0]["side"], case[0]["row_id"], len(case), net(case))
        expected.update((row["side"], row["row_id"], *summary) for row in case)
    return expected


def test_cases_on_ambiguous_feeds(spark, tangled_dir, either_route):
    expected = find_cases_by_flood_fill(
        run_sql_definition("match_cascade", tangled_dir)
    )
    assert count_rows(queries.group_exception_cases(spark, tangled_dir)) == expected


def test_cases_link_transitively_and_split_at_date_gaps(spark):
    randrange = random.Random(8).randrange
    rows = [
        item(
            side,
            row_id,
            randrange(30),
            stan=str(randrange(30)),
            business_date=day(randrange(60)),
        )
        for side in SIDES
        for row_id in range(200)
    ]
    assert count_rows(
        group_exception_cases(make_items_df(spark, rows))
    ) == find_cases_by_flood_fill(rows)


def simulate_daily_carry_forward(rows: list[dict], days: list) -> Counter:
    rows = [{**row, "cleared_on": None} for row in rows]
    for run_date in days:
        for key, sides in (
            (EXACT_KEY, SIDES),
            (RELAXED_KEY, SIDES),
            (REVERSAL_KEY, ["ledger"]),
        ):
            in_window = (
                row for row in rows if 0 <= (run_date - row["business_date"]).days <= 5
            )
            for group in group_rows(
                [
                    row
                    for row in in_window
                    if not row["cleared_on"] and row["side"] in sides
                ],
                key,
            ):
                for row in group if net(group) == 0 else ():
                    row["cleared_on"] = run_date
    for row in rows:
        uncleared_status = (
            "expired" if (days[-1] - row["business_date"]).days >= 5 else "open"
        )
        row["status"] = "cleared" if row["cleared_on"] else uncleared_status
    return count_outcomes(rows)


def count_outcomes(rows) -> Counter:
    return count_rows(rows, "side", "row_id", "status", "cleared_on")


@pytest.fixture(scope="module")
def leftovers() -> list[dict]:
    rng = random.Random(9)

    def make_random_keys() -> dict:
        last_four = rng.choice([None, "0042"])
        return {
            "last_four": last_four,
            "stan": str(rng.randrange(25)),
            "business_date": day(rng.randrange(8)),
        }

    return [
        item(
            side,
            row_id,
            rng.choice([100, -100, 200]),
            rng.randrange(2),
            **make_random_keys(),
        )
        for side in SIDES
        for row_id in range(150)
    ]


def test_carry_forward_on_ambiguous_feeds(spark, tangled_dir):
    days = sorted(
        row["business_date"] for row in run_sql_definition("feed_days", tangled_dir)
    )
    expected = simulate_daily_carry_forward(
        run_sql_definition("match_cascade", tangled_dir), date_range(days[0], days[-1])
    )
    assert (
        count_outcomes(queries.carry_forward_open_items(spark, tangled_dir)) == expected
    )


def test_carry_forward_matches_daily_simulation(spark, leftovers, either_route):
    outcome = carry_forward_open_items(make_items_df(spark, leftovers), day(0), day(7))
    assert count_outcomes(outcome) == simulate_daily_carry_forward(
        leftovers, date_range(day(0), day(7))
    )


def test_carry_forward_skips_empty_days_before_sentinel_date(spark):
    rows = [item("network", 1, 100), item("ledger", 2, 100, business_date=date.max)]
    outcome = carry_forward_open_items(make_items_df(spark, rows), BASE_DATE, date.max)
    assert count_outcomes(outcome) == {
        ("network", 1, "expired", None): 1,
        ("ledger", 2, "open", None): 1,
    }


def test_incremental_run_resumes_from_stored_open_items(spark, leftovers, tmp_path):
    days, latest = date_range(day(0), day(7)), {}
    for batch_days in (days[:4], days[4:], days[4:]):
        batch_df = make_items_df(spark, leftovers).filter(
            col("business_date").isin(batch_days)
        )
        outcome = OpenItemStore(spark, str(tmp_path)).carry(
            batch_df, batch_days[0], batch_days[-1]
        )
        latest.update(
            {(row["side"], row["row_id"]): row for row in collect_rows(outcome)}
        )
    assert count_outcomes(list(latest.values())) == simulate_daily_carry_forward(
        leftovers, days
    )


def test_roll_forward_tracks_end_of_day_open_items(spark, leftovers, tmp_path):
    days = date_range(day(0), day(9))
    cleared_on = {
        (side, row_id): cleared_date
        for side, row_id, _, cleared_date in simulate_daily_carry_forward(
            leftovers, days
        )
    }
    expected = Counter()
    for side in SIDES:
        closing = []
        for run_date in days:
            opening, arrived = closing, [
                row
                for row in filter_by_side(leftovers, side)
                if row["business_date"] == run_date
            ]
            cleared = [
                row
                for row in opening + arrived
                if cleared_on[side, row["row_id"]] == run_date
            ]
            uncleared = [row for row in opening + arrived if row not in cleared]
            expired = [
                row for row in uncleared if (run_date - row["business_date"]).days == 5
            ]
            closing = [row for row in uncleared if row not in expired]
            totals = (
                sum(row["total"] for row in rows)
                for rows in (opening, arrived, cleared, expired, closing)
            )
            expected[run_date, side, *totals, len(closing)] = 1

    actual = Counter()
    for batch_days in (days[:4], days[4:]):
        batch_df = make_items_df(spark, leftovers).filter(
            col("business_date").isin(batch_days)
        )
        outcome = OpenItemStore(spark, str(tmp_path)).carry(
            batch_df, batch_days[0], batch_days[-1]
        )
        actual += count_rows(
            roll_forward_open_items(outcome, batch_days[0], batch_days[-1])
        )
    assert actual == expected
