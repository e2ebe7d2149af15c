"""Follow-up matching queries that run on a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tieout.clearing import (
    batched,
    bundles,
    cases,
    closest,
    explanations,
    late,
    many_to_many,
    merchants,
    one_to_one,
    roll_forward,
    taken_back,
    tolerance,
)
from tieout.clearing.carry_forward import OpenItemStore
from tieout.operators.cascade import match_cascade
from tieout.operators.matcher import Matcher
from tieout.settings import DEFAULTS, Settings
from tieout.sources.tables import read_feeds, read_matcher, read_normalized
from tieout.workspace import checkpoint, new_scratch_path


def match_one_to_one(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match settlements to postings one-to-one on the exact key, returning the pairs and the surplus rows."""
    return one_to_one.match_one_to_one(read_normalized(spark, data_dir, settings))


def compare_matched_fields(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return matched pairs that differ on bank, merchant, base amount or settlement date."""
    return one_to_one.compare_matched_fields(read_feeds(spark, data_dir), settings)


def match_late_postings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find exceptions caused only by a settlement and its posting having different business dates."""
    return late.match_late_postings(
        read_matcher(spark, data_dir, settings).open_items()
    )


def age_open_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report unmatched rows that were not cleared on another date, by program and age."""
    feeds = read_feeds(spark, data_dir)
    return late.age_open_items(
        Matcher.of(feeds, settings).open_items(), feeds.latest_day()
    )


def match_batched_postings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find unmatched settlements whose posting exists but was excluded because it was batched."""
    feeds = read_feeds(spark, data_dir)
    return batched.match_batched_postings(
        Matcher.of(feeds, settings).open_items(), feeds.ledger, settings
    )


def match_reversed_postings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find unmatched settlements whose posting was reversed, which can hide a fee mismatch."""
    matcher = read_matcher(spark, data_dir, settings)
    trace = checkpoint(matcher.trace())
    return taken_back.match_reversed_postings(
        matcher.open_items(trace), trace, settings.keys
    )


def match_within_tolerance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propose matches between unmatched rows at most two minutes and five cents apart."""
    return tolerance.match_within_tolerance(
        read_matcher(spark, data_dir, settings).open_items()
    )


def assign_closest_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve the proposed tolerance matches into a one-to-one assignment, closest first."""
    return closest.assign_closest_matches(
        read_matcher(spark, data_dir, settings).open_items()
    )


def match_bundled_postings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find unmatched postings that equal the sum of two or three unmatched settlements."""
    return bundles.match_bundled_postings(
        read_matcher(spark, data_dir, settings).open_items()
    )


def explain_open_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each unmatched row with the highest-confidence explanation from follow-up matching, if any."""
    return explanations.explain_open_items(read_feeds(spark, data_dir), settings)


def match_many_to_many(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clear as many of each card's unmatched rows as possible in zero-sum groups."""
    return many_to_many.match_many_to_many(
        read_matcher(spark, data_dir, settings).open_items()
    )


def match_similar_merchants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify merchant mismatches as spelling or truncation variants, or as different merchants."""
    return merchants.match_similar_merchants(read_matcher(spark, data_dir, settings))


def group_exception_cases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group related unmatched rows from both feeds into exception cases."""
    return cases.group_exception_cases(
        match_cascade(read_normalized(spark, data_dir, settings), settings.keys)
    )


def carry_forward_open_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each unmatched row's status after a five-day carry-forward, and persist the rows still open."""
    outcome, _, _ = _carry_forward_all_days(spark, data_dir, settings)
    return outcome.select(
        "side", "row_id", "business_date", "total", "status", "cleared_on"
    )


def roll_forward_open_items(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each side's daily open-item roll-forward: opening, arrived, cleared, expired and closing amounts."""
    return roll_forward.roll_forward_open_items(
        *_carry_forward_all_days(spark, data_dir, settings)
    )


def _carry_forward_all_days(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[DataFrame, date, date]:
    feeds = read_feeds(spark, data_dir)
    days = feeds.days() or [date.today()]
    store = OpenItemStore(spark, new_scratch_path(spark, "open-items"))
    return store.advance(feeds, days[0], days[-1], settings), days[0], days[-1]
