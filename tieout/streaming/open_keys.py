"""Maintain a table of unbalanced keys (card and trace number) across business dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tieout.feeds import Feeds
from tieout.functions.keys import MATCHABLE, RELAXED_KEY
from tieout.functions.money import sum_money
from tieout.operators.filters import filter_unbalanced_keys
from tieout.operators.normalize import NET_CONTRIBUTION, normalize_feeds
from tieout.schemas import MONEY
from tieout.streaming.job import StreamJob
from tieout.streaming.tables import FoldedTable

_OPEN_KEYS_SCHEMA = {**dict.fromkeys(RELAXED_KEY, "string"), "net": MONEY}


class OpenKeys(StreamJob):
    """Adds each batch's net amounts to the table. A key is dropped once it balances, but may reopen later.

    The table is the only state; a streaming aggregation would also retain state for every balanced key.
    """

    @property
    def _table(self) -> FoldedTable:
        return FoldedTable(
            self.spark,
            f"{self.root}/open_keys",
            _OPEN_KEYS_SCHEMA,
            _aggregate_open_keys,
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def start(self, streams: Feeds) -> StreamingQuery:
        matchable_df = normalize_feeds(streams, self.settings).filter(MATCHABLE)
        return self._each_batch(
            matchable_df.selectExpr(*RELAXED_KEY, f"{NET_CONTRIBUTION} AS net"),
            self._table.add,
        )


def _aggregate_open_keys(rows: DataFrame) -> DataFrame:
    return filter_unbalanced_keys(
        rows.groupBy(*RELAXED_KEY).agg(sum_money("net").alias("net"))
    )
