"""Alert on duplicate ledger postings as they arrive, without waiting for the network file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tieout.functions.keys import KEYED, REVERSAL_KEY
from tieout.operators.frames import distinct_values
from tieout.operators.groups import join_lookup
from tieout.operators.normalize import normalize_ledger
from tieout.schemas import MONEY
from tieout.streaming.job import StreamJob
from tieout.streaming.tables import AppendTable, CopyOnWriteTable
from tieout.workspace import checkpoint

_PAYMENT_KEY_SCHEMA = {
    "business_date": "date",
    **dict.fromkeys(REVERSAL_KEY, "string"),
    "total": MONEY,
}
_COUNTS_SCHEMA = {
    "first_row_id": "bigint",
    "last_row_id": "bigint",
    **_PAYMENT_KEY_SCHEMA,
    "copies": "bigint",
}


class DuplicateAlerts(StreamJob):
    """Maintains one alert for each payment posted to the ledger more than once on a business date.

    Duplicates are counted however late they arrive. Each batch appends its counts to a date-partitioned table,
    then looks up its payment keys in the affected partitions. Dates with no new rows only cost storage.
    """

    @property
    def table(self) -> CopyOnWriteTable:
        return CopyOnWriteTable(
            self.spark, f"{self.root}/alerts", {**_COUNTS_SCHEMA, "excess": MONEY}
        )

    def start(self, ledger_df: DataFrame) -> StreamingQuery:
        postings = normalize_ledger(ledger_df, self.settings).filter(KEYED)
        initial_counts = postings.selectExpr(
            *_PAYMENT_KEY_SCHEMA,
            "row_id AS first_row_id",
            "row_id AS last_row_id",
            "1 AS copies",
        )
        return self._each_batch(initial_counts, self._count)

    def _count(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = checkpoint(_merge_counts(batch_df))
        counts_table = AppendTable(self.spark, f"{self.root}/counts", _COUNTS_SCHEMA)
        counts_table.append(batch_counts, batch_id)
        stored_counts = counts_table.read(
            distinct_values(batch_counts, "business_date")
        )
        alerts = (
            _merge_counts(
                join_lookup(
                    stored_counts,
                    batch_counts.select(*_PAYMENT_KEY_SCHEMA),
                    list(_PAYMENT_KEY_SCHEMA),
                    "left_semi",
                )
            )
            .filter("copies > 1")
            .selectExpr("*", f"CAST(total * (copies - 1) AS {MONEY}) AS excess")
        )
        self.table.upsert(alerts, batch_id, list(_PAYMENT_KEY_SCHEMA))


def _merge_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_PAYMENT_KEY_SCHEMA).agg(
        F.min("first_row_id").alias("first_row_id"),
        F.max("last_row_id").alias("last_row_id"),
        F.sum("copies").alias("copies"),
    )
