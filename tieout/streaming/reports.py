"""Incrementally update the published reports as rows arrive from both feeds."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from tieout.feeds import Feeds
from tieout.functions.keys import DAY_KEY
from tieout.operators.cascade import (
    net_by_payment,
    prefilter_uncleared_rows,
    trace_cascade,
)
from tieout.operators.drawdown import (
    filter_feeds_by_bank,
    drawdown_by_program,
    drawdown_variance,
)
from tieout.operators.frames import (
    BROADCAST_ROWS,
    fits_broadcast,
    null_safe_join,
    create_small_df,
    union_by_name,
)
from tieout.operators.groups import Grouping, detect_key_skew
from tieout.operators.matcher import Matcher
from tieout.operators.normalize import union_sides
from tieout.operators.reports import build_report_input
from tieout.plans.publishing import ReportStore
from tieout.plans.reconciliation import Reconciliation
from tieout.schemas import FEED, SIDES
from tieout.session import run_concurrently
from tieout.streaming.job import StreamJob
from tieout.streaming.tables import AppendTable, CopyOnWriteTable
from tieout.workspace import checkpoint


class LiveReports(StreamJob):
    """Refreshes a business date's reports whenever rows arrive for it, however late.

    The netting passes operate within one payment key (card and trace number), so each batch nets only its own
    keys and replaces their uncleared rows in the ``survivors`` table. Later passes group by other keys and run
    only on the date's uncleared rows. The drawdown is the sum of the per-batch drawdowns.

    If a batch has too many keys to broadcast, its dates are recomputed in full instead. The stored rows are
    wide, so rows with balanced payment keys are filtered out before the shuffle.
    """

    @property
    def reports(self) -> ReportStore:
        return ReportStore(self.spark, f"{self.root}/reports")

    def start(self, streams: Feeds) -> StreamingQuery:
        streams.check_columns()
        stream_df = union_sides(streams.network, streams.ledger)
        return self._each_batch(
            stream_df, partial(self._reopen_days, streams.bin_table)
        )

    def _reopen_days(
        self, bin_table: DataFrame | None, batch_df: DataFrame, batch_id: int
    ) -> None:
        df = checkpoint(batch_df)
        rows_per_day = dict(df.groupBy(*DAY_KEY).count().collect())
        if not (days := sorted(rows_per_day)):
            return
        batch_feeds = Feeds(
            *(df.filter(f"side = '{side}'").select(*FEED[side]) for side in SIDES),
            bin_table,
        )
        program_totals, match_results = run_concurrently(
            self.spark,
            partial(self._drawdown, batch_feeds, days, batch_id),
            partial(
                self._verdicts, batch_feeds, days, batch_id, sum(rows_per_day.values())
            ),
        )
        dates_df = create_small_df(self.spark, zip(days), "business_date date")
        self.reports.publish(
            Reconciliation(
                self.settings, DAY_KEY, dates_df, days, program_totals, match_results
            )
        )

    def _drawdown(
        self, batch_feeds: Feeds, days: list[date], batch_id: int
    ) -> DataFrame:
        batch_sums = drawdown_by_program(
            filter_feeds_by_bank(batch_feeds, self.settings), self.settings
        )
        agg_exprs = (
            F.sum(f"{side}_{name}").alias(f"{side}_{name}")
            for name in ("rows", "sum")
            for side in SIDES
        )
        stored_sums = self._append("program_sums", batch_sums, days, batch_id)
        return checkpoint(
            drawdown_variance(stored_sums.groupBy(*DAY_KEY, "program").agg(*agg_exprs))
        )

    def _verdicts(
        self, batch_feeds: Feeds, days: list[date], batch_id: int, row_count: int
    ) -> DataFrame:
        keys = self.settings.keys
        new_df = build_report_input(batch_feeds, self.settings).filter(keys.matchable)
        stored_df = self._append("rows", new_df, days, batch_id)
        payment_keys = new_df.select(*DAY_KEY, *keys.relaxed).distinct()
        if row_count <= BROADCAST_ROWS and fits_broadcast(
            affected_keys := checkpoint(payment_keys)
        ):
            trace_df = self._net_payments(stored_df, affected_keys, batch_id).read(days)
        else:
            trace_df = self._net_days(stored_df, days)
        return Matcher(trace_df, keys).reported(trace_df)

    def _net_payments(
        self, stored_df: DataFrame, affected_keys: DataFrame, batch_id: int
    ) -> CopyOnWriteTable:
        join_keys = affected_keys.columns
        uncleared_df, uncleared_table = self._net(
            checkpoint(
                null_safe_join(
                    stored_df, broadcast(affected_keys), join_keys, "left_semi"
                )
            )
        )
        uncleared_table.merge(
            affected_keys,
            batch_id,
            lambda old, new: union_by_name(
                null_safe_join(old, broadcast(new), join_keys, "left_anti"),
                uncleared_df,
            ),
        )
        return uncleared_table

    def _net_days(self, stored_df: DataFrame, days: list[date]) -> DataFrame:
        """Overwrite and return the uncleared rows for ``days``. Net amounts drive prefiltering and skew detection."""
        keys = self.settings.keys
        net_amounts = net_by_payment(stored_df, keys)
        payment_grouping = detect_key_skew(
            net_amounts, (*DAY_KEY, *keys.relaxed), weight="row_count"
        )
        uncleared_df, uncleared_table = self._net(
            prefilter_uncleared_rows(stored_df, keys, nets=net_amounts),
            payment_grouping,
        )
        trace_df = checkpoint(uncleared_df)
        uncleared_table.replace(trace_df, days)
        return trace_df

    def _net(
        self, df: DataFrame, payment_grouping: Grouping | None = None
    ) -> tuple[DataFrame, CopyOnWriteTable]:
        """Run the netting passes and return the uncleared rows with their target table."""
        uncleared_df = trace_cascade(df, self.settings.keys, payment_grouping).filter(
            "cleared_by IS NULL"
        )
        return uncleared_df, CopyOnWriteTable(
            self.spark, f"{self.root}/survivors", dict(uncleared_df.dtypes)
        )

    def _append(
        self, name: str, df: DataFrame, days: list[date], batch_id: int
    ) -> DataFrame:
        """Append a batch to the named table and return all stored rows for ``days``."""
        table = AppendTable(self.spark, f"{self.root}/{name}", dict(df.dtypes))
        table.append(df, batch_id)
        return table.read(days).drop("batch_id")
