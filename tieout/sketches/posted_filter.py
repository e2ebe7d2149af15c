"""A Bloom filter over all ledger postings, used to find settlements that were definitely never posted.

The filter is a table with one row per block of eight 64-bit words. Each key sets one bit in each word of one
block, so the filter is built with an aggregation, probed with a join, and never has to fit on a single node.
At 24 bits per key, the false positive rate is about 1 in 10,000 unposted settlements.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tieout.functions.keys import MATCHABLE, exact_key_hash
from tieout.operators import frames
from tieout.operators.bloom import (
    ALL_BITS_SET,
    required_block_count,
    build_bloom_filter,
    with_bloom_bits,
)
from tieout.operators.groups import skew_aware_join


@dataclass(frozen=True)
class PostedBloomFilter:
    """A Bloom filter of ``block_count`` blocks. Only blocks with at least one bit set are stored."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, postings_df: DataFrame) -> PostedBloomFilter:
        """Build the filter from normalized ledger rows."""
        postings_df = postings_df.filter(MATCHABLE)
        block_count = required_block_count(postings_df.count())
        return cls(
            build_bloom_filter(postings_df, exact_key_hash(), block_count), block_count
        )

    def save(self, path: str) -> None:
        """Write the filter to a new folder as Parquet."""
        self.blocks.selectExpr(
            "*", f"{self.block_count}L AS block_count"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PostedBloomFilter:
        blocks_df = spark.read.parquet(path)
        first_row = blocks_df.select("block_count").first()
        return cls(
            blocks_df.drop("block_count"), first_row.block_count if first_row else 1
        )

    def never_posted(self, settlements_df: DataFrame) -> DataFrame:
        """Return the normalized network rows whose exact key is definitely not in the ledger on any date."""
        probes_df = with_bloom_bits(
            settlements_df.filter(MATCHABLE), exact_key_hash(), self.block_count
        )
        if self.block_count <= frames.BROADCAST_ROWS:
            joined_df = probes_df.join(broadcast(self.blocks), "block", "left")
        else:
            joined_df = skew_aware_join(probes_df, self.blocks, ["block"], "left")
        return joined_df.filter(f"NOT coalesce({ALL_BITS_SET}, false)").select(
            *settlements_df.columns
        )
