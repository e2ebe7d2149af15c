"""Compare sketch-based approximate queries with exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from tests.expected import run_sql_definition, collect_rows, count_rows
from tieout.functions.keys import EXACT_KEY, REVERSAL_KEY
from tieout.schemas import SIDES
from tieout.sketches import queries
from tieout.sketches.key_overlap import approx_key_overlap
from tieout.sketches.posted_filter import PostedBloomFilter


def make_numbered_payments(spark, side: str, start: int, end: int):
    """Build normalized rows with a distinct match key for each ID in [start, end)."""
    return spark.range(start, end).selectExpr(
        f"'{side}' AS side",
        "id AS row_id",
        "DATE '2019-03-05' AS business_date",
        "'Alpha' AS program",
        "if(id % 9 = 0, NULL, '0042') AS last_four",
        "string(id) AS stan",
        "'10:00:00' AS local_time",
        "CAST(5 AS decimal(18,2)) AS total",
    )


def test_key_overlap_is_exact_at_low_cardinality(spark, tangled_dir):
    keys = defaultdict(set)
    for business_date, side, *key in count_rows(
        run_sql_definition("matchable_rows", tangled_dir),
        "business_date",
        "side",
        *EXACT_KEY,
    ):
        keys[business_date, side].add(tuple(key))
    expected = Counter()
    for business_date in {business_date for business_date, _ in keys}:
        network, ledger = (keys[business_date, side] for side in SIDES)
        expected[
            business_date,
            len(network),
            len(ledger),
            len(network | ledger),
            len(network & ledger),
        ] = 1
    assert count_rows(queries.approx_key_overlap(spark, tangled_dir)) == expected


def test_key_overlap_at_high_cardinality_is_within_tolerance_and_ignores_duplicates(
    spark,
):
    df = make_numbered_payments(spark, "network", 0, 600_000).union(
        make_numbered_payments(spark, "ledger", 100_000, 800_000)
    )
    (estimate,) = collect_rows(approx_key_overlap(df))
    for column, exact_count in (
        ("network_keys", 600_000),
        ("ledger_keys", 700_000),
        ("all_keys", 800_000),
    ):
        assert abs(estimate[column] - exact_count) <= 0.02 * exact_count
    assert collect_rows(approx_key_overlap(df.union(df).repartition(3))) == [estimate]
    assert collect_rows(approx_key_overlap(df.coalesce(1))) == [estimate]


def test_unposted_screen_returns_only_unposted_settlements(spark, tangled_dir):
    rows = count_rows(
        run_sql_definition("matchable_rows", tangled_dir), "side", "row_id", *EXACT_KEY
    )
    posted_keys = {row[2:] for row in rows if row[0] == "ledger"}
    unposted_ids = Counter(
        (row[1],) for row in rows if row[0] == "network" and row[2:] not in posted_keys
    )
    flagged_ids = count_rows(
        queries.approx_unposted_screen(spark, tangled_dir), "row_id"
    )
    assert flagged_ids <= unposted_ids and len(flagged_ids) >= len(unposted_ids) - 2


def test_saved_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    PostedBloomFilter.build(make_numbered_payments(spark, "ledger", 0, 300_000)).save(
        str(tmp_path / "filter")
    )
    assert (
        sum(file.stat().st_size for file in (tmp_path / "filter").glob("part-*"))
        < 4 * 300_000
    )
    bloom_filter = PostedBloomFilter.load(spark, str(tmp_path / "filter"))
    unposted_df = bloom_filter.never_posted(
        make_numbered_payments(spark, "network", 0, 600_000)
    )
    assert unposted_df.filter("row_id < 300000").isEmpty()
    assert unposted_df.count() >= 0.999 * 300_000


def test_hot_keys(spark, tangled_dir):
    rows = run_sql_definition("normalized_rows", tangled_dir)
    counts_by_side = count_rows(rows, "side")
    assert count_rows(queries.approx_hot_keys(spark, tangled_dir)) == {
        (side, field, value, count): 1
        for field in REVERSAL_KEY
        for (side, value), count in count_rows(rows, "side", field).items()
        if value is not None and 500 * count >= counts_by_side[side,]
    }
