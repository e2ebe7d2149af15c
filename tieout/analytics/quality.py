"""Data quality checks for feed issues that reconciliation alone doesn't report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, isnull

from tieout.feeds import Feeds
from tieout.functions.dates import is_valid_time
from tieout.functions.money import impact_sign
from tieout.functions.text import get_matching_labels, is_full_match
from tieout.operators.drawdown import with_bin_owner
from tieout.operators.frames import null_safe_join
from tieout.operators.groups import detect_key_skew
from tieout.operators.normalize import (
    project_ledger_match_columns,
    project_network_match_columns,
    union_sides,
)
from tieout.schemas import NETWORK_SOURCE
from tieout.settings import DEFAULTS, Settings
from tieout.workspace import checkpoint


def validate_feed_rows(feeds: Feeds, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per feed row and ``problem`` that would leave it dropped, misclassified or unmatched."""
    common_rules = {
        "unkeyed": expr(f"NOT {settings.keys.keyed}"),
        "bad_last_four": isnull("last_four") | ~is_full_match("last_four", "[0-9]{4}"),
        "bad_time": ~is_valid_time("local_time"),
        "bad_stan": ~is_full_match("stan", f"[0-9]{{{settings.stan_length}}}"),
    }

    def find_violations(df: DataFrame, **feed_rules: Column) -> DataFrame:
        violations = get_matching_labels({**common_rules, **feed_rules})
        return df.select(
            "row_id", explode(violations).alias("problem"), "business_date"
        )

    settlements = with_bin_owner(
        project_network_match_columns(feeds.network, settings, ["impact"]),
        feeds.bank_bins,
    )
    known_banks = (
        feeds.bank_bins.selectExpr("bank", "true AS bank_is_known").dropna().distinct()
    )
    postings = null_safe_join(
        project_ledger_match_columns(feeds.ledger, settings),
        known_banks,
        ["bank"],
        "left",
    )
    return union_sides(
        find_violations(
            settlements,
            bad_impact=isnull(impact_sign(col("impact"))),
            null_amount=isnull("base_amount"),
            unknown_bin=isnull("bin_owner"),
        ),
        find_violations(
            postings,
            null_total=isnull("total"),
            null_base=isnull("base_amount"),
            null_tranlog_id=isnull("tranlog_id"),
            unknown_bank=isnull("bank_is_known"),
        ),
    )


def cross_day_duplicates(feeds: Feeds) -> DataFrame:
    """Return rows that duplicate a record from an earlier day, each with its first occurrence.

    Postings are compared by posting id, and settlements by all source columns. Those columns are
    hashed with SHA-256 so that only narrow rows are shuffled.
    """
    source_columns_sql = ", ".join(f"string({name})" for name in NETWORK_SOURCE)
    hash_sql = f"unhex(sha2(to_json(array({source_columns_sql})), 256))"
    postings = feeds.ledger.filter("tranlog_id IS NOT NULL")
    records = checkpoint(
        union_sides(
            feeds.network.selectExpr(
                "row_id", "business_date", "amount", f"{hash_sql} AS item"
            ),
            postings.selectExpr(
                "row_id",
                "business_date",
                "total AS amount",
                "binary(tranlog_id) AS item",
            ),
        )
    )
    return (
        detect_key_skew(records, ("side", "item"))
        .rescanning()
        .attach(records, original="min(struct(business_date, row_id))")
        .filter("business_date > original.business_date")
        .selectExpr(
            "side",
            "row_id",
            "business_date",
            "original.row_id AS first_row_id",
            "original.business_date AS first_date",
            "amount",
        )
    )
