"""Keep the bank's drawdown up to date as settlements and postings arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql.streaming import StreamingQuery

from tieout.feeds import Feeds
from tieout.operators.drawdown import compute_bank_drawdown
from tieout.schemas import DRAWDOWN_REPORT
from tieout.streaming.job import StreamJob
from tieout.streaming.tables import CopyOnWriteTable

_KEY_SCHEMA = {"business_date": "date", "program": "string"}
_DRAWDOWN_SCHEMA = {
    **_KEY_SCHEMA,
    "network_rows": "bigint",
    "ledger_rows": "bigint",
    **DRAWDOWN_REPORT,
}


class LiveDrawdown(StreamJob):
    """Runs the batch drawdown as a streaming aggregation and upserts the changed totals.

    The state is one pair of unrounded sums per date and program. That is small enough to retain indefinitely,
    so there is no watermark and late data is never dropped.
    """

    @property
    def table(self) -> CopyOnWriteTable:
        return CopyOnWriteTable(self.spark, f"{self.root}/drawdown", _DRAWDOWN_SCHEMA)

    def start(self, streams: Feeds) -> StreamingQuery:
        upsert = partial(self.table.upsert, keys=list(_KEY_SCHEMA))
        return self._each_batch(
            compute_bank_drawdown(streams, self.settings), upsert, "update"
        )

    def _stream_conf(self) -> dict[str, str]:
        # Only partial aggregates reach the state store, so a few partitions suffice at any input volume.
        return {"spark.sql.shuffle.partitions": "8"}
