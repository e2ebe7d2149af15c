"""Alert on settlements with no ledger posting by their due date."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, date_add
from pyspark.sql.streaming import StreamingQuery

from tieout.feeds import Feeds
from tieout.functions.dates import date_range
from tieout.functions.keys import EXACT_KEY, MATCHABLE, REVERSAL_KEY
from tieout.operators.frames import distinct_values, create_small_df, union_by_name
from tieout.operators.groups import skew_aware_join
from tieout.operators.normalize import normalize_feeds
from tieout.schemas import LEDGER, MONEY, NETWORK, SIDES, to_ddl
from tieout.session import run_concurrently
from tieout.sources.partitioned import PartitionedTable
from tieout.streaming.job import StreamJob
from tieout.streaming.tables import AppendTable
from tieout.workspace import checkpoint

_ROW_SCHEMA = {
    "row_id": "bigint",
    "business_date": "date",
    **dict.fromkeys(REVERSAL_KEY, "string"),
    "total": MONEY,
}
_ALERT_SCHEMA = {
    "row_id": "bigint",
    "business_date": "date",
    "due_date": "date",
    "program": "string",
    "total": MONEY,
}
_WATERMARK_SCHEMA = {"batch_id": "bigint", "closed": "date"}


@dataclass
class UnpostedAlerts(StreamJob):
    """Appends one alert for each settlement with no posting from its business date through ``grace_days`` later.

    The ledger feed must arrive in date order; the network feed may lead or lag. The *watermark* is the latest
    ledger date that is marked complete or followed by a later one. Settlements are buffered in a date-partitioned
    table and evaluated exactly once, as soon as they have arrived and the watermark has reached their due date.
    """

    grace_days: int = 3

    @property
    def alerts(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/alerts", _ALERT_SCHEMA)

    def start(
        self, streams: Feeds, completed_days: DataFrame | None = None
    ) -> StreamingQuery:
        """Start the query. ``completed_days`` optionally streams each ``business_date`` whose ledger is complete."""
        events = [
            normalize_feeds(streams, self.settings)
            .filter(MATCHABLE)
            .select("side", *_ROW_SCHEMA),
            streams.ledger.selectExpr("date_sub(business_date, 1) AS closes"),
        ]
        if completed_days is not None:
            events.append(completed_days.selectExpr("business_date AS closes"))
        return self._each_batch(union_by_name(*events), self._advance)

    def _advance(self, batch_df: DataFrame, batch_id: int) -> None:
        events = checkpoint(batch_df)
        tables = {
            side: AppendTable(self.spark, f"{self.root}/{side}", _ROW_SCHEMA)
            for side in SIDES
        }
        (previous_watermark, watermark), batch_days, *_ = run_concurrently(
            self.spark,
            partial(self._close_days, events, batch_id),
            partial(
                distinct_values, events.filter("side = 'network'"), "business_date"
            ),
            *(
                partial(
                    tables[side].append, events.filter(f"side = '{side}'"), batch_id
                )
                for side in SIDES
            ),
        )
        grace_period = timedelta(self.grace_days)
        overdue_days = (
            day for day in tables[NETWORK].days() if day + grace_period <= watermark
        )
        days = [
            day
            for day in overdue_days
            if day + grace_period > previous_watermark or day in batch_days
        ]
        if not days:
            return
        settlements = (
            tables[NETWORK]
            .read(days)
            .withColumn("due_date", date_add("business_date", self.grace_days))
        )
        pending_settlements = settlements.filter(
            f"due_date > DATE '{previous_watermark}' OR batch_id = {batch_id}"
        )
        postings = tables[LEDGER].read(
            posting_day
            for day in days
            for posting_day in date_range(day, day + grace_period)
        )
        self.alerts.append(
            _find_unposted(pending_settlements, postings).select(*_ALERT_SCHEMA),
            batch_id,
        )

    def _close_days(self, events: DataFrame, batch_id: int) -> tuple[date, date]:
        """Return the watermark before and after this batch, persisting it if it advanced."""
        watermark_table = PartitionedTable(
            self.spark, f"{self.root}/closed_days", _WATERMARK_SCHEMA, ["batch_id"]
        )
        history_df = watermark_table.read().filter(f"batch_id < {batch_id}")
        stored_watermark, batch_watermark = (
            union_by_name(history_df, events)
            .select(F.max("closed"), F.max("closes"))
            .first()
        )
        previous_watermark = stored_watermark or date.min
        if batch_watermark is None or batch_watermark <= previous_watermark:
            return previous_watermark, previous_watermark
        watermark_table.write(
            create_small_df(
                self.spark, [(batch_id, batch_watermark)], to_ddl(_WATERMARK_SCHEMA)
            )
        )
        return previous_watermark, batch_watermark


def _find_unposted(settlements: DataFrame, postings: DataFrame) -> DataFrame:
    # Collect each key's few posting dates into one row, so duplicates on both sides can't cause join fan-out.
    posting_dates = postings.groupBy(*EXACT_KEY).agg(
        collect_set("business_date").alias("posted_on")
    )
    return skew_aware_join(settlements, posting_dates, EXACT_KEY, "left").filter(
        "NOT coalesce(exists(posted_on, day -> day BETWEEN business_date AND due_date), false)"
    )
