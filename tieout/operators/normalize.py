"""Normalize both feeds to a common matching schema, with purchases positive on both sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from tieout.feeds import Feeds
from tieout.functions.money import (
    base_amount,
    flip_sign,
    impact_sign,
    round_money,
    signed_total,
)
from tieout.functions.text import alias_substring, suffix_normalize
from tieout.operators.filters import (
    fill_null_defaults,
    filter_no_impact,
    filter_nonzero,
    filter_unbatched,
)
from tieout.operators.frames import union_by_name
from tieout.schemas import LEDGER, NETWORK
from tieout.settings import DEFAULTS, Settings

PassthroughColumns = Sequence[Column | str]

# A normalized row's contribution to its group's net (network totals minus ledger totals).
NET_CONTRIBUTION = "if(side = 'network', total, -total)"


def with_settled_value(network_df: DataFrame) -> DataFrame:
    """Fill null fees and add ``value``, the signed, unrounded settlement amount."""
    settled_value = signed_total(col("amount"), col("fee"), impact_sign(col("impact")))
    return fill_null_defaults(network_df, ["fee"]).withColumn("value", settled_value)


def project_network_match_columns(
    network_df: DataFrame,
    settings: Settings = DEFAULTS,
    passthrough: PassthroughColumns = (),
) -> DataFrame:
    """Select each settlement's match columns, plus ``passthrough`` columns computed from the source row."""
    return with_settled_value(network_df).select(
        "row_id",
        "business_date",
        "bin",
        alias_substring(col("program"), settings.matching_aliases).alias("program"),
        expr("lastfour AS last_four"),
        "stan",
        suffix_normalize("locdatetime", settings.clock_length).alias("local_time"),
        expr("caname AS merchant"),
        expr("amount AS base_amount"),
        "fee",
        round_money("value").alias("total"),
        *passthrough,
    )


def project_ledger_match_columns(
    ledger_df: DataFrame,
    settings: Settings = DEFAULTS,
    passthrough: PassthroughColumns = (),
) -> DataFrame:
    """Select each posting's match columns, plus ``passthrough`` columns computed from the source row."""
    return ledger_df.select(
        "row_id",
        "business_date",
        "bank",
        "tranlog_id",
        "program",
        "last_four",
        suffix_normalize("stan", settings.stan_length).alias("stan"),
        suffix_normalize("localtransactiondate", settings.clock_length).alias(
            "local_time"
        ),
        "merchant",
        base_amount(col("purchases"), col("refunds")).alias("base_amount"),
        flip_sign(round_money("total")).alias("total"),
        *passthrough,
    )


def normalize_network(
    network_df: DataFrame,
    settings: Settings = DEFAULTS,
    passthrough: PassthroughColumns = (),
) -> DataFrame:
    """Normalize settlements, dropping no-impact and zero-value rows. Null values are kept with a null total."""
    projected_df = project_network_match_columns(
        filter_no_impact(network_df), settings, (*passthrough, "value")
    )
    return filter_nonzero(projected_df, "value").drop("value")


def filter_active_postings(ledger_df: DataFrame) -> DataFrame:
    """Keep unbatched postings with a nonzero total."""
    return filter_unbatched(ledger_df).filter("total <> 0")


def normalize_ledger(
    ledger_df: DataFrame,
    settings: Settings = DEFAULTS,
    passthrough: PassthroughColumns = (),
) -> DataFrame:
    """Normalize active postings to the matching schema."""
    return project_ledger_match_columns(
        filter_active_postings(ledger_df), settings, passthrough
    )


def union_sides(network_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Union both DataFrames, with a leading ``side`` column that identifies the source."""
    return union_by_name(
        network_df.selectExpr(f"'{NETWORK}' AS side", "*"),
        ledger_df.selectExpr(f"'{LEDGER}' AS side", "*"),
    )


def normalize_feeds(
    feeds: Feeds,
    settings: Settings = DEFAULTS,
    network_carry: PassthroughColumns = (),
    ledger_carry: PassthroughColumns = (),
) -> DataFrame:
    """Normalize and union both feeds to build the input for all matching passes."""
    network_df = normalize_network(feeds.network, settings, network_carry)
    return union_sides(
        network_df, normalize_ledger(feeds.ledger, settings, ledger_carry)
    )
