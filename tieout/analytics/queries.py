"""Query entry points that run the analyses on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tieout.analytics import (
    audit,
    drawdown_trends,
    exceptions,
    formats,
    key_quality,
    month_end,
    quality,
    reversal_chains,
)
from tieout.operators.drawdown import report_drawdown
from tieout.operators.worklist import count_exceptions
from tieout.settings import DEFAULTS, Settings
from tieout.sources.tables import read_feeds, read_matcher, read_normalized, read_table


def validate_feed_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rows that matching would silently drop, misclassify or miss, with the rule each violates."""
    return quality.validate_feed_rows(read_feeds(spark, data_dir), settings)


def cross_day_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find settlements and postings duplicated on a later day, which a single-day run can't detect."""
    return quality.cross_day_duplicates(read_feeds(spark, data_dir))


def row_disposition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the reconciliation stage that dropped, cleared or reported each input row."""
    return audit.row_disposition(read_feeds(spark, data_dir), settings)


def explain_difference_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each day's difference check by cause, exact to the cent."""
    return audit.explain_difference_check(read_feeds(spark, data_dir), settings)


def match_rate_by_program(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rows cleared by each pass or left for manual review, per day, feed and program."""
    return audit.match_rate_by_program(read_matcher(spark, data_dir, settings))


def sample_for_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a deterministic monetary-unit sample of postings with their dispositions."""
    return audit.sample_for_audit(read_matcher(spark, data_dir, settings))


def drawdown_running_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each program's running balance to distinguish timing differences from persistent shortfalls."""
    return drawdown_trends.drawdown_running_balance(
        report_drawdown(read_feeds(spark, data_dir), settings)
    )


def flag_unusual_drawdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag days on which a program's net drawdown is an outlier."""
    return drawdown_trends.flag_unusual_drawdown(
        report_drawdown(read_feeds(spark, data_dir), settings)
    )


def month_end_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly purchases, refunds, fees and interchange by bank and program, with subtotals."""
    return month_end.month_end_summary(read_table(spark, data_dir, "ledger_feed"))


def fee_mismatch_causes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate fee mismatches by program, acquirer and cause."""
    return exceptions.fee_mismatch_causes(read_feeds(spark, data_dir), settings)


def top_exception_merchants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten merchants by gross exception value in each report."""
    classified = read_matcher(spark, data_dir, settings).verdicts()
    return exceptions.top_exception_merchants(
        count_exceptions(classified, settings.keys)
    )


def suggest_program_aliases(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest aliases for program names that differ between the two feeds."""
    return key_quality.suggest_program_aliases(
        read_normalized(spark, data_dir, settings)
    )


def compare_match_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how excluding each field from the exact key affects matching."""
    return key_quality.compare_match_keys(read_normalized(spark, data_dir, settings))


def trace_reversal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each reversal to its original posting across days, flagging orphans and cycles."""
    return reversal_chains.trace_reversal_chains(
        read_table(spark, data_dir, "ledger_feed")
    )


def detect_format_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each string column per day and measure how far its value patterns drift from prior days."""
    return formats.detect_format_drift(read_feeds(spark, data_dir))


def parse_ledger_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ledger's mixed-format date strings into dates and times."""
    return formats.parse_ledger_timestamps(read_table(spark, data_dir, "ledger_feed"))
