"""Estimate key overlap before a full run to check that a day's two files cover the same transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tieout.functions.keys import DAY_KEY, MATCHABLE, exact_key_hash
from tieout.schemas import SIDES

# A theta sketch of 2^16 entries is exact up to that many keys, with a standard error of 0.4% above that.
_LOG2_ENTRIES = 16


def approx_key_overlap(normalized_df: DataFrame) -> DataFrame:
    """Estimate the daily count of distinct exact keys in each feed, their union and their intersection.

    Only sketches are shuffled. They keep the smallest hashes, so row order and duplicates don't affect them.
    """
    sketch_aggs = (
        expr(
            f"theta_sketch_agg(if(side = '{side}', key, NULL), {_LOG2_ENTRIES}) AS {side}"
        )
        for side in SIDES
    )
    return (
        normalized_df.filter(MATCHABLE)
        .withColumn("key", exact_key_hash())
        .groupBy(*DAY_KEY)
        .agg(*sketch_aggs)
        .selectExpr(
            *DAY_KEY,
            *(f"theta_sketch_estimate({side}) AS {side}_keys" for side in SIDES),
            f"theta_sketch_estimate(theta_union(network, ledger, {_LOG2_ENTRIES})) AS all_keys",
        )
        .selectExpr(
            "*", "greatest(network_keys + ledger_keys - all_keys, 0) AS shared_keys"
        )
    )
