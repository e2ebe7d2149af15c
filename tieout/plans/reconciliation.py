"""End-to-end reconciliation, producing four reports and two control totals per business day."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from tieout.feeds import Feeds
from tieout.functions.keys import DAY_KEY
from tieout.operators.cascade import prefilter_uncleared_rows
from tieout.operators.controls import (
    compute_control_totals,
    tally_report,
    tally_exceptions,
)
from tieout.operators.drawdown import (
    DAY_AND_ISSUER,
    compute_bank_drawdown,
    drawdown_all_banks,
    with_issuers,
)
from tieout.operators.frames import distinct_values, create_small_df
from tieout.operators.matcher import Matcher
from tieout.operators.reports import (
    report_columns,
    report_fees,
    report_network_only,
    report_overposts,
    build_report_input,
)
from tieout.operators.worklist import count_exceptions
from tieout.schemas import DRAWDOWN_REPORT
from tieout.session import run_concurrently
from tieout.settings import DEFAULTS, Settings
from tieout.workspace import checkpoint


@dataclass(frozen=True)
class Reconciliation:
    """The result of a run. The feeds are already read and matched, so each report is cheap to derive.

    Attributes:
        scope: The columns that identify one reconciliation: the business date and, optionally, the issuer.
        units: The distinct ``scope`` values across both feeds. ``days`` lists their dates.
        program_totals: The drawdown, with the row count for each total.
        verdicts: The classified rows that appear in at least one exception report.
    """

    settings: Settings
    scope: Sequence[str]
    units: DataFrame
    days: list[date]
    program_totals: DataFrame
    verdicts: DataFrame

    @property
    def drawdown(self) -> DataFrame:
        """Each feed's total per card program, and their net."""
        return report_columns(self.program_totals, DRAWDOWN_REPORT, self.scope)

    @property
    def network_only(self) -> DataFrame:
        """Settlements with no matching ledger posting."""
        return report_network_only(self.verdicts, self.scope)

    @property
    def overposts(self) -> DataFrame:
        """Duplicate postings and postings with no matching settlement."""
        return report_overposts(self.verdicts, self.settings, self.scope)

    @property
    def fees(self) -> DataFrame:
        """Settlements and postings with the same base amount but different totals."""
        return report_fees(self.verdicts, self.settings, self.scope)

    @property
    def exceptions(self) -> DataFrame:
        """The union of the three exception reports with duplicates collapsed; the exception register's input."""
        return count_exceptions(self.verdicts, self.settings.keys, self.scope)

    @property
    def controls(self) -> DataFrame:
        """Each report's row count and total, the total difference and the difference check."""
        return _compute_controls(
            self.units, self.program_totals, self.verdicts, self.scope
        )


def reconcile(
    feeds: Feeds, settings: Settings = DEFAULTS, days: Sequence[date] | None = None
) -> Reconciliation:
    """Reconcile each business date independently in a single run.

    The drawdown covers the configured bank and the exceptions cover all banks. If ``days`` is given, exactly
    those dates are reconciled, whether or not the feeds have rows for them.
    """
    feeds.check_columns()
    if days is None:
        scope_keys_df = feeds.distinct(*DAY_KEY)
    else:
        feeds, scope_keys_df = feeds.on_days(days), create_small_df(
            feeds.spark, zip(days), "business_date date"
        )
    return _run(
        feeds, settings, DAY_KEY, scope_keys_df, compute_bank_drawdown(feeds, settings)
    )


def reconcile_each_bank(
    feeds: Feeds, settings: Settings = DEFAULTS, days: Sequence[date] | None = None
) -> Reconciliation:
    """Like ``reconcile``, but also per bank: netting, matching and duplicate detection never cross issuers."""
    feeds.check_columns()
    feeds = feeds if days is None else feeds.on_days(days)
    feeds_with_issuers = with_issuers(feeds)
    scope_keys_df = feeds_with_issuers.distinct(*DAY_AND_ISSUER)
    result = _run(
        feeds_with_issuers,
        settings,
        DAY_AND_ISSUER,
        scope_keys_df,
        drawdown_all_banks(feeds, settings),
    )
    return result if days is None else replace(result, days=sorted(days))


def compute_daily_controls(feeds: Feeds, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute the daily control totals, reading only the columns needed for matching and writing no reports."""
    scope_keys_df, drawdown_df, classified_df = run_concurrently(
        feeds.spark,
        lambda: checkpoint(feeds.distinct(*DAY_KEY)),
        lambda: checkpoint(compute_bank_drawdown(feeds, settings)),
        lambda: Matcher.of(feeds, settings).verdicts(),
    )
    return _compute_controls(scope_keys_df, drawdown_df, classified_df, DAY_KEY)


def _run(
    feeds: Feeds,
    settings: Settings,
    scope: Sequence[str],
    scope_keys_df: DataFrame,
    program_totals: DataFrame,
) -> Reconciliation:
    def match_feeds() -> DataFrame:
        # Rows are wide and most payments balance, so filter out balanced payments before shuffling any rows.
        uncleared_df = checkpoint(
            prefilter_uncleared_rows(
                build_report_input(feeds, settings, scope), settings.keys, scope
            )
        )
        return Matcher(uncleared_df, settings.keys, scope).reported()

    def materialize_scope_keys() -> tuple[DataFrame, list[date]]:
        checkpointed_df = checkpoint(scope_keys_df)
        return checkpointed_df, distinct_values(checkpointed_df, "business_date")

    classified_df, checkpointed_totals_df, (checkpointed_keys_df, days) = (
        run_concurrently(
            feeds.spark,
            match_feeds,
            lambda: checkpoint(program_totals),
            materialize_scope_keys,
        )
    )
    return Reconciliation(
        settings,
        scope,
        checkpointed_keys_df,
        days,
        checkpointed_totals_df,
        classified_df,
    )


def _compute_controls(
    scope_keys_df: DataFrame,
    drawdown_df: DataFrame,
    classified_df: DataFrame,
    scope: Sequence[str],
) -> DataFrame:
    return compute_control_totals(
        scope_keys_df,
        tally_report("drawdown", drawdown_df, scope),
        tally_exceptions(classified_df, scope),
    )
