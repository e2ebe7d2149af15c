"""Daily job that reconciles landed CSV files and publishes the reports."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tieout.feeds import FeedError, Feeds
from tieout.operators.frames import create_small_df
from tieout.plans.publishing import sink_drawdown_csv, sink_report_bundle
from tieout.plans.reconciliation import reconcile
from tieout.schemas import SIDES
from tieout.session import run_concurrently
from tieout.settings import DEFAULTS, Settings
from tieout.sources.csv_scan import scan_both_sides
from tieout.sources.landing import ERROR_STATUSES, Delivery, LandingFolder

log = logging.getLogger(__name__)

RECONCILED = "reconciled"


def reconcile_landed_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
    *,
    bank_bins: DataFrame | None = None,
    settings: Settings = DEFAULTS,
    file_format: str = "parquet",
    strict: bool = False,
) -> DataFrame:
    """Reconcile and publish each day in a date range, which defaults to the range of the landed files.

    Under ``output_dir`` this writes reports to ``reports/``, CSV outputs to ``drawdown_csv/`` and rejected lines
    to ``quarantine/``. A day with a missing file, duplicate files or an invalid header is logged and skipped
    without blocking other days. With ``strict``, a ``FeedError`` is raised instead, before anything is written.

    Returns each day's ``status`` and, if it was reconciled, its control totals.
    """
    landing = LandingFolder(spark, landing_dir, settings, first_day, last_day)
    deliveries_by_day = {
        day: [landing.delivery(side, day) for side in SIDES]
        for day in landing.calendar()
    }
    errors = [
        delivery.complaint
        for deliveries in deliveries_by_day.values()
        for delivery in deliveries
        if delivery.fault
    ]
    if strict and errors:
        raise FeedError(" ".join(errors))
    if bank_bins is None and settings.bins is None:
        raise FeedError(
            f"The drawdown needs the BINs of {settings.bank}, as a setting or in a table."
        )
    for error in errors:
        log.warning("Not reconciled. %s", error)

    status_by_day = {
        day: _get_delivery_status(deliveries)
        for day, deliveries in deliveries_by_day.items()
    }
    valid_days = [day for day, status in status_by_day.items() if status == RECONCILED]
    network_scan, ledger_scan = scan_both_sides(
        landing,
        [delivery.file for day in valid_days for delivery in deliveries_by_day[day]],
    )
    result, *_ = run_concurrently(
        spark,
        partial(
            reconcile,
            Feeds(network_scan.feed(), ledger_scan.feed(), bank_bins),
            settings,
            valid_days,
        ),
        *(
            partial(scan.quarantine, f"{output_dir}/quarantine")
            for scan in (network_scan, ledger_scan)
        ),
    )
    store, _ = run_concurrently(
        spark,
        partial(sink_report_bundle, result, f"{output_dir}/reports", file_format),
        partial(
            sink_drawdown_csv,
            result.program_totals,
            result.days,
            f"{output_dir}/drawdown_csv",
        ),
    )
    status_df = create_small_df(
        spark, status_by_day.items(), "business_date date, status string"
    )
    return status_df.join(store.read("controls", valid_days), "business_date", "left")


def _get_delivery_status(deliveries: list[Delivery]) -> str:
    statuses = {delivery.fault for delivery in deliveries}
    return next((status for status in ERROR_STATUSES if status in statuses), RECONCILED)
