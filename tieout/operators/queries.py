"""Queries that run the reports and their underlying matching passes against a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_format, datediff, when

from tieout.functions import dates, keys
from tieout.functions.keys import DAY_KEY, EXACT_KEY, REVERSAL_KEY
from tieout.functions.money import sum_money
from tieout.operators import (
    cascade,
    controls,
    dedup,
    drawdown,
    netting,
    normalize,
    pair_views,
    reports,
    worklist,
)
from tieout.operators.matcher import Matcher
from tieout.schemas import LEDGER, NETWORK, SIDES, SOURCE_MONEY_SUM
from tieout.settings import DEFAULTS, Settings
from tieout.sources.tables import (
    read_feeds,
    read_matcher,
    read_normalized,
    read_table,
    read_tables,
)
from tieout.workspace import checkpoint


def normalize_network(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return settlements that have a financial impact, with program alias, signed total and local time."""
    return normalize.normalize_network(
        read_table(spark, data_dir, "network_feed"), settings
    )


def normalize_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return unbatched, nonzero postings in the network's sign convention, with trace number and local time truncated."""
    return normalize.normalize_ledger(
        read_table(spark, data_dir, "ledger_feed"), settings
    )


def format_settlement_date(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each posting's parsed and report-formatted settlement date, and its offset in days from the business date."""
    parsed_date = dates.parse_settlement_date("settlementdate", settings.date_formats)
    return (
        read_table(spark, data_dir, "ledger_feed")
        .withColumn("settlement_date", parsed_date)
        .select(
            "row_id",
            "settlement_date",
            date_format("settlement_date", dates.REPORT_DATE_FORMAT).alias("rendered"),
            datediff("settlement_date", "business_date").alias("days_off"),
        )
    )


def composite_match_key(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each normalized row's five match keys as strings. Only postings have a reversal key."""
    return read_normalized(spark, data_dir, settings).select(
        "side",
        "row_id",
        keys.composite_match_key(*EXACT_KEY).alias("exact_key"),
        keys.composite_match_key(*keys.RELAXED_KEY).alias("relaxed_key"),
        when(col("side") == LEDGER, keys.composite_match_key(*REVERSAL_KEY)).alias(
            "reversal_key"
        ),
        keys.composite_match_key(*keys.BASE_KEY).alias("base_key"),
        keys.composite_match_key(*keys.MERCHANT_KEY).alias("merchant_key"),
    )


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each posting id per business date, with the total of the dropped versions."""
    postings_df = read_table(spark, data_dir, "ledger_feed").select(
        "row_id", *DAY_KEY, "tranlog_id", "total"
    )
    agg_exprs = count("*").alias("copies"), sum_money("total", SOURCE_MONEY_SUM).alias(
        "all_versions"
    )
    return dedup.dedup_keep_last(
        postings_df, (*DAY_KEY, "tranlog_id"), ["row_id"], *agg_exprs
    ).selectExpr(
        *postings_df.columns,
        "copies",
        f"CAST(all_versions - coalesce(total, 0) AS {SOURCE_MONEY_SUM}) AS dropped_total",
    )


def net_exact_key(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """First pass: return the exact keys whose settlements and postings don't balance."""
    return netting.net_exact_key(
        read_normalized(spark, data_dir, settings), settings.keys
    )


def flag_duplicates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows remaining after the first pass, flagging those that reuse a card's trace number."""
    flagged_df = cascade.flag_duplicates(
        read_normalized(spark, data_dir, settings), settings.keys
    )
    return flagged_df.select(
        "side", "row_id", *DAY_KEY, *EXACT_KEY, "first_row_id", "is_duplicate"
    )


def net_relaxed_key(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Second pass: net the first pass's unbalanced keys by card and trace number."""
    return netting.net_relaxed_key(
        net_exact_key(spark, data_dir, settings), settings.keys
    )


def eliminate_reversals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the postings remaining after both netting passes, flagging those that offset each other."""
    postings_df = cascade.eliminate_reversals(
        read_normalized(spark, data_dir, settings), settings.keys
    )
    return postings_df.select(
        "row_id", *DAY_KEY, *EXACT_KEY, "group_rows", "group_total", "eliminated"
    )


def match_cascade(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows still uncleared after both netting passes and reversal elimination."""
    return cascade.match_cascade(
        read_normalized(spark, data_dir, settings), settings.keys
    ).select(
        "side",
        "row_id",
        *DAY_KEY,
        *REVERSAL_KEY,
        "merchant",
        "base_amount",
        "total",
        "is_duplicate",
    )


def stage_control_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each feed's row count and total, and their net, at every stage of the cascade."""
    feeds = read_feeds(spark, data_dir)
    normalized_df = normalize.normalize_feeds(feeds, settings)
    return controls.stage_control_totals(
        normalized_df, feeds.distinct(*DAY_KEY), settings.keys
    )


def pair_by_base_amount(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Third pass: pair the uncleared rows by card, base amount and local time, and classify each pair."""
    counts_df = pair_views.checkpoint_match_counts(
        read_matcher(spark, data_dir, settings)
    )
    return pair_views.flatten_base_amount_pairs(
        pair_views.pair_by_base_amount(counts_df, (*DAY_KEY, *settings.keys.base))
    )


def pair_by_merchant(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fourth pass: return the exceptions left when equal-total pairs must also match on merchant."""
    return pair_views.pair_by_merchant(
        read_matcher(spark, data_dir, settings)
    ).selectExpr(
        "coalesce(network, ledger).business_date AS business_date",
        *(f"{side}.row_id AS {side}_row_id" for side in SIDES),
        "coalesce(network, ledger).merchant AS merchant",
        *(f"{side}.total AS {side}_total" for side in SIDES),
    )


def duplicate_postings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the duplicates from both sides, each paired with its equal-total matches on the other side."""
    return pair_views.pair_duplicates(read_matcher(spark, data_dir, settings))


def report_drawdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the bank's daily total per card program in each feed, and their net."""
    return drawdown.report_drawdown(read_feeds(spark, data_dir), settings)


def drawdown_all_banks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the daily drawdown of every issuing bank, grouping rows with no known bank under '(unknown)'."""
    return drawdown.drawdown_all_banks(
        read_feeds(spark, data_dir), settings
    ).selectExpr(
        "business_date",
        "issuer AS bank",
        "program",
        "network_total",
        "ledger_total",
        "net",
    )


def report_network_only(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report payments settled by the network but never posted to the ledger, with all network columns."""
    input_df = reports.build_report_input(
        read_feeds(spark, data_dir), settings, sides=[NETWORK]
    )
    return reports.report_network_only(Matcher(input_df, settings.keys).verdicts())


def report_overposts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report unmatched and duplicate postings, with all ledger columns."""
    input_df = reports.build_report_input(
        read_feeds(spark, data_dir), settings, sides=[LEDGER]
    )
    return reports.report_overposts(
        Matcher(input_df, settings.keys).verdicts(), settings
    )


def report_fees(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report settlement and posting pairs with the same base amount but different totals."""
    input_df = reports.build_report_input(read_feeds(spark, data_dir), settings)
    counts_df = Matcher(input_df, settings.keys).base_amount_pass()
    return reports.report_fees(
        checkpoint(counts_df.filter("partners > alike_partners")), settings
    )


def union_exceptions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union the three exception reports into one worklist with a common schema."""
    return worklist.union_exceptions(
        read_matcher(spark, data_dir, settings).verdicts(), settings.keys
    )


def reconcile_any_two_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the generic table reconciliation to find orders whose total price differs from the sum of their line items."""
    orders_df, line_items_df = read_tables(spark, data_dir, "orders", "lineitem")
    return netting.reconcile_tables(
        netting.Book(orders_df, ["o_orderkey"], "o_totalprice"),
        netting.Book(line_items_df, ["l_orderkey"], "l_extendedprice"),
        key_names=["match_key"],
    )
