"""A persistent register that tracks which exceptions are resolved, changed or new after a re-run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tieout.functions.keys import REVERSAL_KEY
from tieout.operators.frames import union_by_name
from tieout.schemas import MONEY
from tieout.sources.partitioned import PartitionedTable
from tieout.workspace import checkpoint

# Row ids change when an extract is reissued, so entries use the payment's business key instead.
_ENTRY_KEY_SCHEMA = {
    "business_date": "date",
    "report": "string",
    **dict.fromkeys(REVERSAL_KEY, "string"),
}
_REGISTER_SCHEMA = {
    **_ENTRY_KEY_SCHEMA,
    "status": "string",
    "first_amount": MONEY,
    "current_amount": MONEY,
}

_STATUS = """CASE WHEN current_amount IS NULL THEN 'resolved'
                  WHEN first_amount IS NULL THEN 'new'
                  WHEN first_amount <> current_amount THEN 'changed'
                  ELSE 'unchanged' END AS status"""


class ExceptionRegister:
    """A table of each exception's first-run and current amounts, partitioned by business date.

    Takes the output of ``count_exceptions`` as input.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, _REGISTER_SCHEMA)

    def load(self, exceptions_df: DataFrame, days: Sequence[date]) -> None:
        """Load the first run of ``days``. Days already in the register are treated as re-runs."""
        existing_partitions = set(self._table.partitions())
        self._enter(
            exceptions_df,
            days,
            first_runs=[day for day in days if str(day) not in existing_partitions],
        )

    def merge(self, exceptions_df: DataFrame, days: Sequence[date]) -> None:
        """Upsert the exceptions from a re-run of ``days``. The merge is idempotent and never deletes entries."""
        self._enter(exceptions_df, days, first_runs=[])

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the entries with their ``status``, optionally limited to ``days``."""
        return self._table.read(days)

    def _enter(
        self, exceptions_df: DataFrame, days: Sequence[date], first_runs: list[date]
    ) -> None:
        day = col("business_date")
        amount = col("amount") * col("copies")
        incoming_df = exceptions_df.filter(day.isin(list(days))).select(
            *_ENTRY_KEY_SCHEMA,
            when(day.isin(first_runs), amount).alias("first_amount"),
            amount.alias("current_amount"),
        )
        existing_df = self._table.read(days).select(*_ENTRY_KEY_SCHEMA, "first_amount")
        self._table.replace(
            checkpoint(_aggregate_entries(union_by_name(existing_df, incoming_df))),
            days,
        )


def _aggregate_entries(lines_df: DataFrame) -> DataFrame:
    amount_sums = (
        F.sum(name).cast(MONEY).alias(name)
        for name in ("first_amount", "current_amount")
    )
    return (
        lines_df.groupBy(*_ENTRY_KEY_SCHEMA).agg(*amount_sums).selectExpr("*", _STATUS)
    )
