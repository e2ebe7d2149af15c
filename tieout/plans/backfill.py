"""Backfill historical dates in chunks, so that a failed run can resume after the last completed chunk."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tieout.feeds import Feeds
from tieout.operators.frames import create_small_df
from tieout.plans.publishing import ReportStore
from tieout.plans.reconciliation import reconcile
from tieout.schemas import to_ddl
from tieout.settings import DEFAULTS, Settings
from tieout.sources.partitioned import PartitionedTable

_PROGRESS_SCHEMA = {"business_date": "date", "attempt": "int"}

DEFAULT_DAYS_PER_CHUNK = 31


class Backfill:
    """Backfills a report store, tracking completed dates in a progress table alongside the reports."""

    def __init__(self, store: ReportStore, settings: Settings = DEFAULTS):
        self._store = store
        self._settings = settings
        self._record = PartitionedTable(
            store.spark, f"{store.root}/finished", _PROGRESS_SCHEMA
        )

    def finished(self) -> DataFrame:
        """Return each completed date and the attempt that completed it."""
        return self._record.read()

    def run(
        self,
        feeds: Feeds,
        first_day: date | None = None,
        last_day: date | None = None,
        days_per_chunk: int = DEFAULT_DAYS_PER_CHUNK,
    ) -> list[date]:
        """Publish and return the dates in the range that are not yet marked complete, earliest first.

        A chunk is marked complete only after all its reports are written. Partial output that a failed
        attempt left for an incomplete date is overwritten. Nothing is written if no dates are pending.
        """
        attempt_by_day = dict(self.finished().collect())
        attempt = max(attempt_by_day.values(), default=0) + 1
        pending_days = [
            day
            for day in feeds.between(first_day, last_day).days()
            if day not in attempt_by_day
        ]
        for start in range(0, len(pending_days), days_per_chunk):
            chunk = pending_days[start : start + days_per_chunk]
            self._store.publish(reconcile(feeds, self._settings, chunk))
            self._record.write(
                create_small_df(
                    feeds.spark,
                    [(day, attempt) for day in chunk],
                    to_ddl(_PROGRESS_SCHEMA),
                )
            )
        return pending_days
