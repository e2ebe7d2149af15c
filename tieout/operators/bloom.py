"""Split-block Bloom filters stored as DataFrames, with one row per block of eight 64-bit words.

Each key sets one bit in each word of a single block, so a filter can be built with a standard aggregation and
probed with a standard join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, xxhash64

from tieout.workspace import checkpoint

_WORDS = range(8)
_BITS_PER_KEY = 24
_BROADCAST_BLOCKS = 250_000

# SQL membership test: true when all bits of a ``with_bloom_bits`` row are set in the joined block.
ALL_BITS_SET = " AND ".join(f"(word_{word} & bit_{word}) <> 0" for word in _WORDS)


def required_block_count(key_count: int) -> int:
    """Return the number of blocks needed for a false positive rate of about 1 in 10,000."""
    return key_count * _BITS_PER_KEY // (64 * len(_WORDS)) + 1


def with_bloom_bits(df: DataFrame, key_hash: Column, block_count: int) -> DataFrame:
    """Add each row's ``block`` index and one bit mask per word, each derived from six bits of a second hash."""
    return (
        df.withColumn("key", key_hash)
        .selectExpr(
            "*", f"pmod(key, {block_count}) AS block", "xxhash64(key) AS choices"
        )
        .selectExpr(
            "*",
            *(
                f"shiftleft(1L, int((choices >> {6 * word}) & 63)) AS bit_{word}"
                for word in _WORDS
            ),
        )
    )


def build_bloom_filter(df: DataFrame, key_hash: Column, block_count: int) -> DataFrame:
    """Build a Bloom filter over the keys in ``df``, returning only the non-empty blocks."""
    word_aggs = (bit_or(f"bit_{word}").alias(f"word_{word}") for word in _WORDS)
    return with_bloom_bits(df, key_hash, block_count).groupBy("block").agg(*word_aggs)


def screen(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefilter ``df`` to the keys in ``keys_df`` with a null-safe Bloom filter, without shuffling ``df``.

    All rows are kept for each key that passes, including false positives. The broadcast filter is capped at
    16 MB of bits, beyond which the false positive rate rises. ``keys_df`` is read twice, so checkpoint it.
    """
    block_count = min(required_block_count(keys_df.count()), _BROADCAST_BLOCKS)
    bloom_filter = checkpoint(build_bloom_filter(keys_df, xxhash64(*keys), block_count))
    probe_df = with_bloom_bits(df, xxhash64(*keys), block_count)
    return (
        probe_df.join(broadcast(bloom_filter), "block")
        .filter(ALL_BITS_SET)
        .select(*df.columns)
    )
