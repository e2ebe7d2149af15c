"""Tests for the skew-handling operators that distribute large groups across tasks."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.expected import count_rows
from tieout.operators import frames
from tieout.operators.components import connected_components
from tieout.operators.frames import null_safe_join, repeat_rows, create_small_df
from tieout.operators.groups import (
    MAX_GROUP_ROWS_SETTING,
    detect_key_skew,
    skew_aware_join,
    running_sum,
)
from tieout.operators.pairs import (
    join_all_pairs,
    with_match_counts,
    join_different_kind_pairs,
)
from tieout.workspace import checkpoint


@pytest.fixture
def skewed(spark, set_conf):
    """Return 30,000 rows: one third with a null key, the rest in groups of at most two."""
    set_conf(MAX_GROUP_ROWS_SETTING, 1000)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return spark.range(30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, NULL, id div 3) AS key"
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_split_isolates_only_the_hot_key(skewed):
    regular_df, hot_df = detect_key_skew(skewed, ["key"]).split(skewed)
    assert regular_df.filter("key IS NULL").isEmpty()
    assert hot_df.count() == 10_000


def test_no_skew_detected_in_large_uniform_table(spark, set_conf):
    set_conf(MAX_GROUP_ROWS_SETTING, 200)
    assert detect_key_skew(spark.range(4_000_000), ["id"]).is_hot is None


@pytest.mark.parametrize("planted", [0, 1])
def test_hash_collisions_do_not_produce_false_hot_keys(spark, planted):
    groups_df = spark.range(2_000_000).selectExpr(
        "id", f"if(id < {planted}, 50000000, 20000) AS rows"
    )
    _, hot_df = detect_key_skew(groups_df, ["id"], weight="rows").split(groups_df)
    assert (hot_df and count_rows(hot_df, "id")) == ({(0,): 1} if planted else None)


def test_split_isolates_many_hot_keys(spark, monkeypatch):
    monkeypatch.setattr("tieout.operators.groups._BUCKETS", 256)
    groups_df = spark.range(1000).selectExpr("id", "if(id < 120, 1000000, 1) AS rows")
    regular_df, _ = detect_key_skew(groups_df, ["id"], weight="rows").split(groups_df)
    assert (
        set(count_rows(regular_df, "rows")) == {(1,)} and 800 < regular_df.count() < 880
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "salted"])
def test_attach_adds_group_aggregates_without_partition_skew(
    skewed, set_conf, monkeypatch, broadcast_bytes
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(frames, "_BROADCAST_BYTES", broadcast_bytes)
    result_df = checkpoint(
        detect_key_skew(skewed, ["key"]).attach(
            skewed, size="count(*)", lowest="min(id)"
        )
    )
    assert count_rows(result_df) == Counter(
        (i, None, 10_000, 0) if i % 3 == 0 else (i, i // 3, 2, i // 3 * 3 + 1)
        for i in range(30_000)
    )
    assert largest_task_share(result_df) < 0.15


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "salted"])
def test_skew_aware_join_distributes_hot_key_across_partitions(
    skewed, set_conf, monkeypatch, broadcast_bytes
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(frames, "_BROADCAST_BYTES", broadcast_bytes)
    key_counts_df = skewed.filter("NOT key <=> 7").groupBy("key").count()
    joined_df = checkpoint(skew_aware_join(skewed, key_counts_df, ["key"], "left"))
    assert count_rows(joined_df, "count") == {
        (10_000,): 10_000,
        (2,): 19_998,
        (None,): 2,
    }
    assert largest_task_share(joined_df) < 0.15


def test_row_numbers_follow_sort_order_within_hot_key(skewed):
    sparse_df = skewed.selectExpr(
        "key", "id", "(id - 15000) * 123456789012 AS position"
    )
    numbered_df = detect_key_skew(sparse_df, ["key"]).number(
        sparse_df, order=["position"], name="n"
    )
    assert count_rows(numbered_df, "id", "n") == Counter(
        (i, i % 3 or i // 3 + 1) for i in range(30_000)
    )


def test_running_sum_handles_full_bigint_id_range(spark):
    rng = random.Random(1)
    ids = sorted(
        {
            -(2**63),
            2**63 - 1,
            *(rng.randrange(-(2**bits), 2**bits) for bits in range(1, 63)),
        }
    )
    rows = [("k", part, row_id, rng.randrange(9)) for part in (1, 2) for row_id in ids]
    df = create_small_df(spark, rows, "key string, part int, id bigint, value bigint")
    result_df = running_sum(df, ["key"], ["part", "id"], "value", "so_far").orderBy(
        "part", "id"
    )
    assert [row.so_far for row in result_df.collect()] == list(
        accumulate(row[3] for row in rows)
    )


def test_aqe_splits_skewed_join_to_aggregate(skewed, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    joined_df = null_safe_join(skewed, skewed.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def make_skewed_group(spark, rows_per_side: int, kind_expr: str):
    df = spark.range(2 * rows_per_side).selectExpr(
        "id AS row_id",
        "if(id % 2 = 0, 'network', 'ledger') AS side",
        "'k' AS key",
        f"{kind_expr} AS kind",
    )
    return checkpoint(with_match_counts(df, detect_key_skew(df, ["key"]), kind="kind"))


def test_join_all_pairs_distributes_one_group_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pairs_df = join_all_pairs(make_skewed_group(spark, 2000, "0"), ["key"]).select(
        "network.row_id", "ledger.row_id"
    )
    assert pairs_df.count() == pairs_df.toDF("n", "l").distinct().count() == 2000 * 2000
    assert largest_task_share(pairs_df) < 0.3


def test_join_different_kind_pairs_skips_same_kind_comparisons(spark):
    # Comparing all 40 billion pairs would take hours.
    group_df = make_skewed_group(spark, 200_000, "int(id < 2)")
    assert join_different_kind_pairs(group_df, ["key"], "kind").count() == 2 * 199_999


def test_repeat_rows(spark):
    counts = (0, 1, 256, 257, 4096, 4097, 10_000)
    repeated_df = repeat_rows(
        create_small_df(
            spark, zip(counts, counts, strict=True), "id int, times bigint"
        ),
        "times",
    )
    assert count_rows(repeated_df) == {(count,): count for count in counts[1:]}


def test_connected_components_with_high_degree_nodes(spark, hot_groups):
    edges = [
        (hub, spoke) for hub in (50, 500) for spoke in range(hub - 40, hub + 40)
    ] + [(89, 539)]
    roots_df = connected_components(
        create_small_df(spark, edges, "a int, b int"), "a", "b"
    )
    assert dict(roots_df.collect()) == dict.fromkeys(
        (*range(11, 90), *range(460, 540)), 10
    )


def test_connected_components_with_long_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(100), 100) + list(range(100, 10_000))
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((-1, leaf) for leaf in range(-20, -1)),
        (-90, -90),
    ]
    roots_df = connected_components(
        create_small_df(spark, edges, "a int, b int"), "a", "b"
    )
    assert dict(roots_df.collect()) == {
        **dict.fromkeys(range(1, 10_000), 0),
        **dict.fromkeys(range(-19, 0), -20),
    }
