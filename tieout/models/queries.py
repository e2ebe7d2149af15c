"""Entry points that train and apply the models on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.clearing.tolerance import match_within_tolerance
from tieout.models import exception_patterns, forecast, late_posting, match_scorer
from tieout.operators.drawdown import report_drawdown
from tieout.operators.matcher import Matcher
from tieout.session import run_concurrently
from tieout.settings import DEFAULTS, Settings
from tieout.sources.tables import read_feeds, read_table
from tieout.workspace import new_scratch_path


def learn_match_scorer(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each reviewed pair with its latest label and predicted match probability."""
    reviews = read_table(spark, data_dir, "match_reviews")
    feeds = read_feeds(spark, data_dir)
    return match_scorer.learn_match_scorer(
        reviews, feeds, new_scratch_path(spark, "match-scorer"), settings
    )


def score_near_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each proposed near match with its match probability from a model trained on analyst labels."""
    reviews = read_table(spark, data_dir, "match_reviews")
    feeds = read_feeds(spark, data_dir)
    model_path = new_scratch_path(spark, "match-scorer")
    proposals, _ = run_concurrently(
        spark,
        lambda: match_within_tolerance(Matcher.of(feeds, settings).open_items()),
        lambda: match_scorer.fit_match_scorer(reviews, feeds, model_path, settings),
    )
    return match_scorer.score_pairs(proposals, feeds, model_path, settings)


def predict_late_posting(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each unmatched settlement with its probability of clearing without intervention within three days."""
    return late_posting.predict_late_posting(read_feeds(spark, data_dir), settings)


def forecast_drawdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return forecast and actual network totals per program for the last week, training on earlier weeks."""
    return forecast.forecast_drawdown(
        report_drawdown(read_feeds(spark, data_dir), settings)
    )


def cluster_exception_patterns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group exceptions by the acquirer, entry mode, hour, merchant or amount that best explains them."""
    return exception_patterns.cluster_exception_patterns(
        read_feeds(spark, data_dir), settings
    )
