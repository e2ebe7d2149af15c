"""Run individual reconciliation steps on a data directory, to trace an unexpected value to the rule that produced it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.functions import money, text
from tieout.functions.keys import BASE_KEY, DAY_KEY
from tieout.operators import (
    controls,
    drawdown,
    filters,
    netting,
    pair_views,
    pairs,
    reports,
)
from tieout.operators.frames import union_by_name
from tieout.operators.matcher import Matcher
from tieout.operators.normalize import union_sides, with_settled_value
from tieout.operators.queries import net_relaxed_key, report_overposts
from tieout.schemas import SIDES, SOURCE_MONEY_SUM
from tieout.settings import DEFAULTS, Settings
from tieout.sources.tables import read_feeds, read_matcher, read_normalized, read_table


def filter_no_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settlements that were not declined."""
    return filters.filter_no_impact(_read_network(spark, data_dir))


def filter_nonzero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings with a nonzero total."""
    return filters.filter_nonzero(_read_ledger(spark, data_dir), "total")


def filter_unbatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings not yet assigned to a batch."""
    return filters.filter_unbatched(_read_ledger(spark, data_dir))


def filter_bank_scope(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows from both feeds that belong to the configured drawdown bank."""
    feeds = drawdown.filter_feeds_by_bank(read_feeds(spark, data_dir), settings)
    return union_sides(
        *(
            feed.select("row_id", *DAY_KEY, "program")
            for feed in (feeds.network, feeds.ledger)
        )
    )


def fill_null_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's batch number and total, with nulls replaced by 0."""
    columns = ("batchnumber", "total")
    return filters.fill_null_defaults(
        _read_ledger(spark, data_dir).select("row_id", *columns), columns
    )


def impact_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each settlement's sign, derived from its impact code."""
    return _read_network(spark, data_dir).select(
        "row_id", "impact", money.impact_sign(col("impact")).alias("sign")
    )


def signed_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each settlement's amount and fee into a signed, unrounded total."""
    return with_settled_value(_read_network(spark, data_dir)).selectExpr(
        "row_id",
        "impact",
        "amount",
        "fee",
        f"CAST(value AS {SOURCE_MONEY_SUM}) AS signed_total",
    )


def alias_substring(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize each settlement's program name using the matching aliases."""
    program = text.alias_substring(col("program"), settings.matching_aliases)
    return _read_network(spark, data_dir).select(
        "row_id", "program", program.alias("matching_program")
    )


def alias_exact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize each settlement's program name using the drawdown aliases."""
    program = text.alias_exact(col("program"), settings.drawdown_aliases)
    return _read_network(spark, data_dir).select(
        "row_id", "program", program.alias("drawdown_program")
    )


def suffix_normalize(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """The part of each posting's trace number and timestamp that matching compares."""
    return _read_ledger(spark, data_dir).select(
        "row_id",
        text.suffix_normalize("stan", settings.stan_length).alias("stan"),
        text.suffix_normalize("localtransactiondate", settings.clock_length).alias(
            "local_time"
        ),
    )


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's total before and after rounding to cents."""
    return _read_ledger(spark, data_dir).select(
        "row_id", "total", money.round_money("total").alias("rounded_total")
    )


def flip_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's total in both the ledger and network sign conventions."""
    return _read_ledger(spark, data_dir).select(
        "row_id", "total", money.flip_sign("total").alias("in_network_sign")
    )


def base_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's unsigned amount, excluding fees."""
    amount = money.base_amount(col("purchases"), col("refunds"))
    return _read_ledger(spark, data_dir).select(
        "row_id", "purchases", "refunds", amount.alias("base_amount")
    )


def sum_by_match_key(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return both feeds' row counts and sums for every exact key, balanced or not."""
    matchable_df = read_normalized(spark, data_dir, settings).filter(
        settings.keys.matchable
    )
    return netting.sum_by_match_key(matchable_df, (*DAY_KEY, *settings.keys.exact))


def residual_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the unbalanced exact keys and look up their source rows."""
    exact_key = (*DAY_KEY, *settings.keys.exact)
    matchable_df = read_normalized(spark, data_dir, settings).filter(
        settings.keys.matchable
    )
    unbalanced_keys_df = netting.net_exact_key(matchable_df, settings.keys)
    return netting.residual_rows(
        matchable_df.select("side", "row_id", *exact_key), unbalanced_keys_df, exact_key
    )


def filter_unbalanced_keys(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the card and trace numbers that remain unbalanced after both netting passes."""
    return filters.filter_unbalanced_keys(
        net_relaxed_key(spark, data_dir, settings)
    ).drop("outcome")


def classify_network_only(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the settlements with no matching posting in the base amount pass."""
    return pair_views.flatten_base_amount_pairs(
        pair_views.classify_network_only(_read_match_counts(spark, data_dir, settings))
    )


def classify_ledger_only(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the postings with no matching settlement in the base amount pass."""
    return pair_views.flatten_base_amount_pairs(
        pair_views.classify_ledger_only(_read_match_counts(spark, data_dir, settings))
    )


def classify_fee_mismatch(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the pairs from the base amount pass whose totals differ."""
    match_counts_df = _read_match_counts(spark, data_dir, settings)
    return pair_views.flatten_base_amount_pairs(
        pair_views.classify_fee_mismatch(
            match_counts_df, (*DAY_KEY, *settings.keys.base)
        )
    )


def classify_equal_total(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the pairs from the base amount pass whose totals are equal."""
    match_counts_df = _read_match_counts(spark, data_dir, settings)
    return pair_views.flatten_base_amount_pairs(
        pair_views.classify_equal_total(
            match_counts_df, (*DAY_KEY, *settings.keys.base)
        )
    )


def split_pair_sides(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each equal-total pair into its network and ledger rows, the input to the merchant pass."""
    equal_pairs_df = pair_views.classify_equal_total(
        _read_match_counts(spark, data_dir, settings), (*DAY_KEY, *settings.keys.base)
    )
    sides_df = union_by_name(
        *(pairs.split_pair_sides(equal_pairs_df, side) for side in SIDES)
    )
    return sides_df.select("side", "row_id", *DAY_KEY, *BASE_KEY, "total")


def report_columns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the overposts with only the columns needed to back out a posting."""
    columns = ("tranlog_id", "bank", "reason", "ledger_total")
    return reports.report_columns(report_overposts(spark, data_dir, settings), columns)


def drawdown_by_program(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the bank's row count and unrounded sum per day and program for each feed."""
    return drawdown.drawdown_by_program(
        drawdown.filter_feeds_by_bank(read_feeds(spark, data_dir), settings), settings
    )


def drawdown_variance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the drawdown's rounded totals and net, with the row count for each total."""
    return drawdown.drawdown_variance(drawdown_by_program(spark, data_dir, settings))


def total_difference(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum the exception amounts for each day."""
    feeds = read_feeds(spark, data_dir)
    exception_totals_df = controls.tally_exceptions(
        Matcher.of(feeds, settings).verdicts()
    )
    return controls.compute_control_totals(
        feeds.distinct(*DAY_KEY), exception_totals_df
    ).select(*DAY_KEY, "total_difference")


def _read_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "network_feed")


def _read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ledger_feed")


def _read_match_counts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return pair_views.checkpoint_match_counts(read_matcher(spark, data_dir, settings))
