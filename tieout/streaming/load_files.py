"""Load CSV lines into typed tables as they arrive."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tieout.functions.money import sum_money
from tieout.operators.frames import union_by_name
from tieout.operators.groups import join_lookup
from tieout.operators.normalize import union_sides
from tieout.schemas import LEDGER, NETWORK, SIDES, SOURCE, SOURCE_MONEY_SUM
from tieout.session import run_concurrently
from tieout.sources.csv_lines import ACCEPTED, REJECTED, parse_lines, get_valid_layouts
from tieout.streaming.job import StreamJob
from tieout.streaming.tables import AppendTable
from tieout.workspace import checkpoint

_LINEAGE_SCHEMA = {"file_path": "string", "line_id": "bigint", "business_date": "date"}
_QUARANTINE_SCHEMA = {
    **_LINEAGE_SCHEMA,
    "side": "string",
    "reason": "string",
    "line_text": "string",
}


class LineLoader(StreamJob):
    """Appends accepted lines to one typed table per feed and rejected lines to a quarantine table, exactly once."""

    def feed(self, side: str) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.root}/{side}", {**_LINEAGE_SCHEMA, **SOURCE[side]}
        )

    @property
    def quarantine(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.root}/quarantine", _QUARANTINE_SCHEMA)

    def start(
        self, lines: DataFrame, files: DataFrame | Callable[[], DataFrame]
    ) -> StreamingQuery:
        """Load a stream with columns ``file_id``, ``line_id`` and ``line_text``.

        ``files`` is the landing directory listing: each ``file_id`` with its ``file_path`` and ``header_line``.
        If new files arrive while the query runs, pass a function that reads the listing; it is called per batch.
        Lines are ignored unless they belong to a listed feed file with a valid header.
        """
        return self._each_batch(
            lines, partial(self._store, files if callable(files) else lambda: files)
        )

    def progress(self) -> DataFrame:
        """Return each file's cumulative accepted and rejected line counts, and the sum of its accepted amounts."""
        accepted_df = union_sides(
            self.feed(NETWORK).read().select(*_LINEAGE_SCHEMA, "amount"),
            self.feed(LEDGER).read().selectExpr(*_LINEAGE_SCHEMA, "total AS amount"),
        )
        return (
            union_by_name(accepted_df, self.quarantine.read())
            .groupBy("file_path", "side", "business_date")
            .agg(
                expr("count_if(reason IS NULL) AS accepted_lines"),
                expr("count(reason) AS rejected_lines"),
                sum_money("amount", SOURCE_MONEY_SUM).alias("amount_sum"),
            )
        )

    def _parsed(self, batch_df: DataFrame, files: DataFrame) -> DataFrame:
        batch_files = files.join(
            batch_df.select("file_id").distinct(), "file_id", "left_semi"
        )
        feed_lines = join_lookup(
            batch_df,
            checkpoint(get_valid_layouts(batch_files, self.settings)),
            ["file_id"],
        )
        return union_by_name(
            *(
                parse_lines(feed_lines.filter(f"side = '{side}'"), side)
                for side in SIDES
            )
        ).drop("positions")

    def _store(
        self, list_files: Callable[[], DataFrame], batch_df: DataFrame, batch_id: int
    ) -> None:
        lines = checkpoint(self._parsed(batch_df, list_files()))
        accepted_df = lines.filter(ACCEPTED)
        run_concurrently(
            self.spark,
            *(
                partial(
                    self.feed(side).append,
                    accepted_df.filter(f"side = '{side}'"),
                    batch_id,
                )
                for side in SIDES
            ),
            partial(
                self.quarantine.append,
                lines.filter(REJECTED).withColumnRenamed("verdict", "reason"),
                batch_id,
            ),
        )
