"""Reconcile a card network's settlement files with a posting ledger, on Apache Spark."""

from tieout.feeds import FeedError, Feeds
from tieout.functions.keys import MatchKeys
from tieout.operators.netting import Book, reconcile_tables
from tieout.plans.landed import reconcile_landed_files
from tieout.plans.publishing import ReportStore
from tieout.plans.reconciliation import Reconciliation, reconcile, reconcile_each_bank
from tieout.session import build_session
from tieout.settings import Settings
from tieout.sources.tables import read_feeds

__all__ = [
    "Book",
    "FeedError",
    "Feeds",
    "MatchKeys",
    "Reconciliation",
    "ReportStore",
    "Settings",
    "build_session",
    "read_feeds",
    "reconcile",
    "reconcile_each_bank",
    "reconcile_landed_files",
    "reconcile_tables",
]
