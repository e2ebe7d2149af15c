"""End-to-end jobs that run on a data directory.

Each job publishes to a new scratch directory and reads its result back from there.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tieout.operators.controls import REPORT_AMOUNTS, summarize_reports
from tieout.operators.drawdown import compute_bank_drawdown
from tieout.operators.frames import union_by_name
from tieout.operators.matcher import Matcher
from tieout.operators.worklist import count_exceptions
from tieout.plans import publishing, reconciliation, reissues
from tieout.plans.journal import Journal
from tieout.plans.register import ExceptionRegister
from tieout.schemas import MONEY
from tieout.session import run_concurrently
from tieout.settings import DEFAULTS, Settings
from tieout.sources.partitioned import FILE_FORMATS
from tieout.sources.tables import read_feeds, read_table
from tieout.workspace import checkpoint, new_scratch_path

# The columns that identify a report line, and their source expressions in each report.
_LINE_COLUMNS = ("network_row_id", "ledger_row_id", "program", "last_four", "merchant")
_LINE_SOURCES = {
    "drawdown": ("NULL", "NULL", "program", "NULL", "NULL"),
    "network_only": ("row_id", "NULL", "program", "lastfour", "caname"),
    "overposts": ("NULL", "row_id", "program", "last_four", "merchant"),
    "fees": (
        "network_row_id",
        "ledger_row_id",
        "network_program",
        "lastfour",
        "caname",
    ),
}


def reconcile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile and publish every day; return each report's row count and total, and the daily difference check."""
    result = reconciliation.reconcile(read_feeds(spark, data_dir), settings)
    return summarize_reports(
        publishing.sink_report_bundle(result, new_scratch_path(spark, "reports")).read(
            "controls"
        )
    )


def reconcile_each_bank(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile and publish each bank independently; return each bank's daily control totals."""
    result = reconciliation.reconcile_each_bank(read_feeds(spark, data_dir), settings)
    store = publishing.sink_report_bundle(
        result, new_scratch_path(spark, "bank-reports")
    )
    return store.read("controls").selectExpr(
        "business_date",
        "issuer AS bank",
        "network_only_rows",
        "overpost_rows",
        "fee_rows",
        "total_difference",
        "drawdown_net",
        "difference_check",
    )


def difference_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each day's exception totals and the drawdown variance they leave unexplained."""
    controls_df = reconciliation.compute_daily_controls(
        read_feeds(spark, data_dir), settings
    )
    return controls_df.drop(
        "drawdown_rows", "network_only_rows", "overpost_rows", "fee_rows"
    )


def sink_drawdown_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the three daily drawdown CSV outputs and read them back."""
    feeds = read_feeds(spark, data_dir)
    program_totals, days = run_concurrently(
        spark, lambda: checkpoint(compute_bank_drawdown(feeds, settings)), feeds.days
    )
    return publishing.sink_drawdown_csv(
        program_totals, days, new_scratch_path(spark, "drawdown")
    ).read()


def sink_report_bundle(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the four reports as Parquet and CSV; read back each line's identifying columns and amount."""
    result = reconciliation.reconcile(read_feeds(spark, data_dir), settings)
    root = new_scratch_path(spark, "bundle")
    stores = run_concurrently(
        spark,
        *(
            partial(publishing.sink_report_bundle, result, f"{root}/{fmt}", fmt)
            for fmt in FILE_FORMATS
        ),
    )
    return union_by_name(
        *(
            store.read(report).selectExpr(
                f"'{file_format}' AS file_format",
                f"'{report}' AS report",
                "business_date",
                *(
                    f"{source} AS {name}"
                    for source, name in zip(sources, _LINE_COLUMNS, strict=True)
                ),
                f"CAST({REPORT_AMOUNTS[report]} AS {MONEY}) AS amount",
            )
            for file_format, store in zip(FILE_FORMATS, stores, strict=True)
            for report, sources in _LINE_SOURCES.items()
        )
    )


def rerun_reissued_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish all days, republish the reissued days, and return the resulting row counts and totals per report."""
    feeds = read_feeds(spark, data_dir)
    latest_issues = _read_latest_issues(spark, data_dir)
    store = publishing.sink_report_bundle(
        reconciliation.reconcile(feeds, settings), new_scratch_path(spark, "reports")
    )
    reissues.rerun_reissued_days(store, feeds, latest_issues, settings)
    return (
        summarize_reports(store.recount())
        .join(latest_issues.numbers, "business_date", "left")
        .select("business_date", "report", "issue_no", "row_count", "total")
    )


def diff_reissued_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings added, removed or changed by each day's latest reissue."""
    ledger_df = read_table(spark, data_dir, "ledger_feed")
    return reissues.diff_reissued_ledger(
        ledger_df, _read_latest_issues(spark, data_dir)
    )


def merge_exception_register(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load all exceptions, merge the reissued days twice to simulate a retry, and return the register."""
    feeds = read_feeds(spark, data_dir)
    latest_issues = _read_latest_issues(spark, data_dir)
    reissued_feeds = feeds.on_days(latest_issues.days).replacing(
        ledger=latest_issues.ledger
    )
    first_run_df, rerun_df, days = run_concurrently(
        spark,
        lambda: count_exceptions(Matcher.of(feeds, settings).verdicts(), settings.keys),
        lambda: count_exceptions(
            Matcher.of(reissued_feeds, settings).verdicts(), settings.keys
        ),
        feeds.days,
    )
    register = ExceptionRegister(spark, new_scratch_path(spark, "register"))
    register.load(first_run_df, days)
    for _ in range(2):
        register.merge(rerun_df, latest_issues.days)
    return register.read()


def propose_correcting_entries(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the proposed correcting journal entries and their links to feed rows; return the entries."""
    journal = Journal(spark, new_scratch_path(spark, "journal"))
    journal.propose(read_feeds(spark, data_dir), settings)
    return journal.entries.read()


def _read_latest_issues(spark: SparkSession, data_dir: str) -> reissues.LatestIssues:
    return reissues.LatestIssues.of(read_table(spark, data_dir, "ledger_reissues"))
