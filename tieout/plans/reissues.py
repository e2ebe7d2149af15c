"""Handle reissued ledger extracts. Each issue is a full snapshot of one day and supersedes the previous version."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from tieout.feeds import Feeds
from tieout.functions.keys import DAY_KEY
from tieout.operators.frames import broadcast_if_small, create_small_df, union_by_name
from tieout.plans.publishing import ReportStore
from tieout.plans.reconciliation import Reconciliation, reconcile, reconcile_each_bank
from tieout.schemas import FEED, LEDGER, LEDGER_SOURCE, SOURCE_MONEY_SUM
from tieout.settings import DEFAULTS, Settings


@dataclass(frozen=True)
class LatestIssues:
    """The reissued ``days``, each day's latest ``issue_no`` (``numbers``) and those issues' rows (``ledger``)."""

    days: list[date]
    numbers: DataFrame
    ledger: DataFrame

    @classmethod
    def of(cls, reissues_df: DataFrame) -> LatestIssues:
        """Select the latest issue per business date from ledger rows with an ``issue_no`` column."""
        max_issue_rows = (
            reissues_df.groupBy("business_date").agg(F.max("issue_no")).collect()
        )
        issue_numbers_df = create_small_df(
            reissues_df.sparkSession, max_issue_rows, "business_date date, issue_no int"
        )
        latest_df = reissues_df.join(
            broadcast_if_small(issue_numbers_df, len(max_issue_rows)),
            issue_numbers_df.columns,
            "left_semi",
        )
        return cls(
            sorted(day for day, _ in max_issue_rows),
            issue_numbers_df,
            latest_df.selectExpr(*FEED[LEDGER]),
        )


def rerun_reissued_days(
    store: ReportStore,
    feeds: Feeds,
    latest_issues: LatestIssues,
    settings: Settings = DEFAULTS,
) -> Reconciliation:
    """Re-run the reissued days in the store's scope and overwrite their reports. No other day is read or written."""
    reconcile_fn = reconcile if store.scope == DAY_KEY else reconcile_each_bank
    result = reconcile_fn(
        feeds.replacing(ledger=latest_issues.ledger), settings, latest_issues.days
    )
    store.publish(result)
    return result


def diff_reissued_ledger(
    ledger_df: DataFrame, latest_issues: LatestIssues
) -> DataFrame:
    """Return the postings 'added', 'removed' or 'changed' in the latest issues, keyed by posting id and day.

    Each version is deduplicated to the last row per key. Rows with a null id can't be compared and are excluded.
    """
    posting_expr = f"struct({', '.join(LEDGER_SOURCE)}) AS posting"
    ledger_by_version = {
        "old": ledger_df.filter(col("business_date").isin(latest_issues.days)),
        "new": latest_issues.ledger,
    }
    versions_df = union_by_name(
        *(
            df.selectExpr(
                "business_date",
                "tranlog_id",
                f"row_id AS {version}_row_id",
                posting_expr,
            )
            for version, df in ledger_by_version.items()
        )
    )
    changed_columns_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')"
        for name in sorted(LEDGER_SOURCE)
    )
    return (
        versions_df.filter("tranlog_id IS NOT NULL")
        .groupBy("business_date", "tranlog_id")
        .agg(
            *(
                max_by("posting", f"{version}_row_id").alias(version)
                for version in ledger_by_version
            )
        )
        .filter("NOT old <=> new")
        .selectExpr(
            "business_date",
            "tranlog_id",
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change_type",
            f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_columns_sql})) AS changed_columns",
            f"CAST(coalesce(new.total, 0) - coalesce(old.total, 0) AS {SOURCE_MONEY_SUM}) AS total_change",
        )
    )
