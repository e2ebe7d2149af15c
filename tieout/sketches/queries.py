"""Entry points for approximate queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.normalize import normalize_ledger, normalize_network
from tieout.operators.worklist import count_exceptions
from tieout.settings import DEFAULTS, Settings
from tieout.sketches import hot_keys, key_overlap, quantiles
from tieout.sketches.posted_filter import PostedBloomFilter
from tieout.sources.tables import read_feeds, read_matcher, read_normalized
from tieout.workspace import new_scratch_path


def approx_key_overlap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the daily count of distinct match keys per feed, and how many the feeds share."""
    return key_overlap.approx_key_overlap(read_normalized(spark, data_dir, settings))


def approx_unposted_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Save a Bloom filter of the ledger and return the settlements that were definitely never posted."""
    feeds = read_feeds(spark, data_dir)
    path = new_scratch_path(spark, "posted-filter")
    PostedBloomFilter.build(normalize_ledger(feeds.ledger, settings)).save(path)
    unposted_df = PostedBloomFilter.load(spark, path).never_posted(
        normalize_network(feeds.network, settings)
    )
    return unposted_df.select("row_id", "business_date", "program", "total")


def approx_hot_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the values of each match field that occur in at least 1 in 500 rows."""
    return hot_keys.approx_hot_keys(read_normalized(spark, data_dir, settings))


def approx_exception_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the p50, p90, p99 and maximum exception amounts per report and program."""
    match_results = read_matcher(spark, data_dir, settings).verdicts()
    return quantiles.approx_exception_quantiles(
        count_exceptions(match_results, settings.keys)
    )
