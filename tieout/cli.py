"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tieout.clearing.carry_forward import OpenItemStore
from tieout.feeds import FeedError, Feeds
from tieout.plans.backfill import DEFAULT_DAYS_PER_CHUNK, Backfill
from tieout.plans.journal import Journal
from tieout.plans.landed import RECONCILED, reconcile_landed_files
from tieout.plans.publishing import ReportStore, sink_report_bundle
from tieout.plans.reconciliation import reconcile, reconcile_each_bank
from tieout.plans.register import ExceptionRegister
from tieout.plans.reissues import LatestIssues, rerun_reissued_days
from tieout.schemas import FEED, SIDES, to_ddl
from tieout.session import build_session
from tieout.settings import DEFAULTS, Settings
from tieout.sources.csv_scan import validate_landed_files
from tieout.sources.history import FeedHistory
from tieout.sources.landing import LandingFolder
from tieout.sources.partitioned import FILE_FORMATS
from tieout.sources.tables import read_feeds, read_table
from tieout.streaming.drawdown import LiveDrawdown
from tieout.streaming.duplicates import DuplicateAlerts
from tieout.streaming.open_keys import OpenKeys
from tieout.streaming.reports import LiveReports
from tieout.streaming.unposted import UnpostedAlerts

EXIT_OK = 0
EXIT_BAD_INPUT = 1
EXIT_DAYS_SKIPPED = 3

_QUERY_MODULES = (
    "operators.queries",
    "operators.step_queries",
    "plans.queries",
    "analytics.queries",
    "clearing.queries",
    "sketches.queries",
    "models.queries",
)
_STREAM_JOBS = {
    "reports": LiveReports,
    "drawdown": LiveDrawdown,
    "open-keys": OpenKeys,
    "unposted": UnpostedAlerts,
    "duplicates": DuplicateAlerts,
}
_MAX_DISPLAY_ROWS = 100

_OPTIONS = {
    "--landing": {"required": True, "help": "folder in which the CSV files land"},
    "--data": {
        "required": True,
        "help": "folder with network_feed.parquet, ledger_feed.parquet and so on",
    },
    "--network": {
        "required": True,
        "help": "folder in which settlements arrive as Parquet files",
    },
    "--ledger": {
        "required": True,
        "help": "folder in which postings arrive as Parquet files",
    },
    "--interval": {
        "help": "time between batches, such as '1 minute'; without it, take what has arrived and stop"
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--date": {"type": date.fromisoformat, "help": "one business date, as YYYY-MM-DD"},
    "--from": {
        "type": date.fromisoformat,
        "dest": "first_day",
        "help": "first business date",
    },
    "--to": {
        "type": date.fromisoformat,
        "dest": "last_day",
        "help": "last business date",
    },
    "--format": {
        "choices": FILE_FORMATS,
        "default": "parquet",
        "help": "file format of the reports",
    },
    "--bank-bins": {
        "help": "Parquet table of bin and bank, unless the bank's BINs are given"
    },
    "--strict": {
        "action": "store_true",
        "help": "publish nothing if any day's file is missing, doubled or bad",
    },
    "--each-bank": {
        "action": "store_true",
        "help": "give every bank a reconciliation of its own",
    },
    "--register": {"help": "folder of a lasting register to enter the exceptions in"},
    "--days-per-chunk": {
        "type": int,
        "default": DEFAULT_DAYS_PER_CHUNK,
        "help": "days to finish at a time",
    },
    "--settings": {"type": Path, "help": "TOML file of settings"},
    "--bank": {"help": "the drawdown's bank"},
    "--bins": {"type": int, "nargs": "+", "help": "that bank's BINs"},
}
_DATE_OPTIONS = ("--date", "--from", "--to")
_SETTINGS_OPTIONS = ("--settings", "--bank", "--bins")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        return args.command(SparkSession.getActiveSession() or build_session(), args)
    except FeedError as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tieout", description="Reconcile settlements with postings."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    add_command(
        "validate",
        _validate,
        "--landing",
        "--output",
        *_DATE_OPTIONS,
        *_SETTINGS_OPTIONS,
    )
    add_command(
        "files",
        _files,
        "--landing",
        "--output",
        *_DATE_OPTIONS,
        "--format",
        "--strict",
        "--bank-bins",
        *_SETTINGS_OPTIONS,
    )
    add_command(
        "load", _load, "--landing", "--output", *_DATE_OPTIONS, *_SETTINGS_OPTIONS
    )
    add_command(
        "tables",
        _tables,
        "--data",
        "--output",
        *_DATE_OPTIONS,
        "--format",
        "--each-bank",
        "--register",
        *_SETTINGS_OPTIONS,
    )
    add_command(
        "backfill",
        _backfill,
        "--data",
        "--output",
        *_DATE_OPTIONS,
        "--format",
        "--days-per-chunk",
        *_SETTINGS_OPTIONS,
    )
    add_command(
        "reissue",
        _reissue,
        "--data",
        "--output",
        "--format",
        "--register",
        *_SETTINGS_OPTIONS,
    )
    add_command("journal", _journal, "--data", "--output", *_SETTINGS_OPTIONS)
    add_command(
        "carry", _carry, "--data", "--output", *_DATE_OPTIONS, *_SETTINGS_OPTIONS
    )
    stream = add_command(
        "stream",
        _stream,
        "--network",
        "--ledger",
        "--output",
        "--interval",
        "--bank-bins",
        *_SETTINGS_OPTIONS,
    )
    stream.add_argument("job", choices=_STREAM_JOBS, help="what to keep current")
    query = add_command("query", _query, "--data", *_SETTINGS_OPTIONS)
    query.add_argument(
        "name",
        choices=sorted(library_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    return parser


def library_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that run on a data directory, keyed by name."""
    modules = (importlib.import_module(f"tieout.{name}") for name in _QUERY_MODULES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _settings(args: argparse.Namespace) -> Settings:
    try:
        settings = (
            Settings.from_toml(args.settings.read_text(encoding="utf-8"))
            if args.settings
            else DEFAULTS
        )
    except (OSError, TypeError, ValueError) as error:
        raise FeedError(
            f"The settings in {args.settings} can't be used: {error}"
        ) from error
    return replace(
        settings,
        bank=args.bank or settings.bank,
        bins=tuple(args.bins) if args.bins else settings.bins,
    )


def _parse_date_range(args: argparse.Namespace) -> tuple[date | None, date | None]:
    first_day = args.date or args.first_day
    last_day = args.date or args.last_day
    if first_day and last_day and first_day > last_day:
        raise FeedError(f"The first date, {first_day}, is after the last, {last_day}.")
    return first_day, last_day


def _read_bank_bins(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return spark.read.parquet(args.bank_bins) if args.bank_bins else None


def _validate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Check landed CSV files before a run, and quarantine their rejected lines."""
    landing = LandingFolder(
        spark, args.landing, _settings(args), *_parse_date_range(args)
    )
    validate_landed_files(landing, f"{args.output}/quarantine").orderBy(
        "file_path"
    ).show(_MAX_DISPLAY_ROWS, truncate=False)
    error_messages = [
        delivery.complaint for delivery in landing.deliveries() if delivery.fault
    ]
    for message in error_messages:
        print(message, file=sys.stderr)
    return EXIT_DAYS_SKIPPED if error_messages else EXIT_OK


def _files(spark: SparkSession, args: argparse.Namespace) -> int:
    """Reconcile landed CSV files and publish the reports."""
    outcome = reconcile_landed_files(
        spark,
        args.landing,
        args.output,
        *_parse_date_range(args),
        bank_bins=_read_bank_bins(spark, args),
        settings=_settings(args),
        file_format=args.format,
        strict=args.strict,
    )
    _show_controls(outcome, "business_date", "status")
    return (
        EXIT_OK
        if outcome.filter(outcome.status != RECONCILED).isEmpty()
        else EXIT_DAYS_SKIPPED
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge landed CSV files into the stored history of both feeds."""
    landing = LandingFolder(
        spark, args.landing, _settings(args), *_parse_date_range(args)
    )
    skipped = FeedHistory(spark, args.output).load(landing)
    return EXIT_DAYS_SKIPPED if skipped else EXIT_OK


def _tables(spark: SparkSession, args: argparse.Namespace) -> int:
    """Reconcile loaded feeds and publish the reports."""
    reconcile_fn = reconcile_each_bank if args.each_bank else reconcile
    feeds, (first_day, last_day) = read_feeds(spark, args.data), _parse_date_range(args)
    days = None
    if first_day or last_day:
        # Also republish requested dates that no longer have any rows, to clear their stale exceptions.
        existing_days = ReportStore(spark, args.output).days()
        published = (
            day
            for day in existing_days
            if (first_day or day) <= day <= (last_day or day)
        )
        days = (
            [args.date]
            if args.date
            else sorted({*published, *feeds.between(first_day, last_day).days()})
        )
    result = reconcile_fn(feeds, _settings(args), days)
    store = sink_report_bundle(result, args.output, args.format)
    if args.register:
        ExceptionRegister(spark, args.register).load(result.exceptions, result.days)
    _show_controls(store.read("controls", result.days), *result.scope)
    return EXIT_OK


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Reconcile a long history, resuming where an earlier attempt stopped."""
    backfill = Backfill(ReportStore(spark, args.output, args.format), _settings(args))
    completed_days = backfill.run(
        read_feeds(spark, args.data), *_parse_date_range(args), args.days_per_chunk
    )
    print(f"Finished {len(completed_days)} days.")
    return EXIT_OK


def _reissue(spark: SparkSession, args: argparse.Namespace) -> int:
    """Republish dates that have a new extract in ledger_reissues.parquet, keeping the existing report layout."""
    store = ReportStore.existing(spark, args.output) or ReportStore(
        spark, args.output, args.format
    )
    reissues = LatestIssues.of(read_table(spark, args.data, "ledger_reissues"))
    result = rerun_reissued_days(
        store, read_feeds(spark, args.data), reissues, _settings(args)
    )
    if args.register:
        ExceptionRegister(spark, args.register).merge(result.exceptions, result.days)
    _show_controls(store.read("controls", reissues.days), *store.scope)
    return EXIT_OK


def _journal(spark: SparkSession, args: argparse.Namespace) -> int:
    """Propose correcting journal entries for the ledger."""
    journal = Journal(spark, args.output)
    journal.propose(read_feeds(spark, args.data), _settings(args))
    journal.entries.read().groupBy("action").sum("amount").orderBy("action").show()
    return EXIT_OK


def _carry(spark: SparkSession, args: argparse.Namespace) -> int:
    """Carry uncleared rows forward, resuming from the previous run's open items."""
    feeds, (first_day, last_day) = read_feeds(spark, args.data), _parse_date_range(args)
    days = [
        day
        for day in (first_day, *feeds.between(first_day, last_day).days(), last_day)
        if day
    ]
    if not days:
        raise FeedError("The feeds have no rows, and no date was given.")
    outcome = OpenItemStore(spark, args.output).advance(
        feeds, days[0], days[-1], _settings(args)
    )
    outcome.groupBy("status", "side").count().orderBy("status", "side").show()
    return EXIT_OK


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Update reports or alerts as rows arrive, resuming where the previous run stopped."""
    network, ledger = (
        spark.readStream.schema(to_ddl(FEED[side])).parquet(getattr(args, side))
        for side in SIDES
    )
    job = _STREAM_JOBS[args.job](spark, args.output, _settings(args), args.interval)
    streams = (
        ledger
        if isinstance(job, DuplicateAlerts)
        else Feeds(network, ledger, _read_bank_bins(spark, args))
    )
    job.start(streams).awaitTermination()
    return EXIT_OK


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one report or analysis."""
    query = library_queries()[args.name]
    uses_settings = "settings" in inspect.signature(query).parameters
    result = (
        query(spark, args.data, _settings(args))
        if uses_settings
        else query(spark, args.data)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS)
    return EXIT_OK


def _show_controls(controls: DataFrame, *label_cols: str) -> None:
    controls.select(*label_cols, "total_difference", "difference_check").orderBy(
        *label_cols
    ).show(_MAX_DISPLAY_ROWS)
