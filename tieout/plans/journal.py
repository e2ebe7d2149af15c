"""Propose correcting journal entries for the ledger: post missing payments, back out overposts and adjust fees."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from tieout.clearing.explanations import explain_open_items
from tieout.feeds import Feeds
from tieout.functions.keys import DAY_KEY, RELAXED_KEY
from tieout.functions.money import sum_money
from tieout.operators.groups import skew_aware_join, join_lookup
from tieout.operators.matcher import Matcher
from tieout.operators.normalize import NET_CONTRIBUTION
from tieout.schemas import MONEY
from tieout.session import run_concurrently
from tieout.settings import DEFAULTS, Settings
from tieout.sources.partitioned import PartitionedTable
from tieout.workspace import checkpoint, scratch_table

_PAYMENT_KEY = (*DAY_KEY, *RELAXED_KEY)
_ROW_KEY = [*DAY_KEY, "side", "row_id"]
_ENTRY_ID_SCHEMA = {"business_date": "date", "entry_no": "bigint"}
_ENTRY_SCHEMA = {
    **_ENTRY_ID_SCHEMA,
    **dict.fromkeys((*RELAXED_KEY, "action"), "string"),
    "amount": MONEY,
    "source_rows": "bigint",
}
_LINK_SCHEMA = {
    **_ENTRY_ID_SCHEMA,
    "side": "string",
    "row_id": "bigint",
    "total": MONEY,
}
_NEEDS_NO_CORRECTION = "explanation IN ('late', 'batched', 'bundled')"
_ACTION = "CASE WHEN every(side = 'network') THEN 'post' WHEN every(side = 'ledger') THEN 'back_out' ELSE 'adjust' END"


class Journal:
    """Stores proposed ``entries`` and their ``links`` to source feed rows, partitioned by business date."""

    def __init__(self, spark: SparkSession, root: str):
        self.entries = PartitionedTable(spark, f"{root}/entries", _ENTRY_SCHEMA)
        self.links = PartitionedTable(spark, f"{root}/links", _LINK_SCHEMA)

    def propose(self, feeds: Feeds, settings: Settings = DEFAULTS) -> None:
        """Overwrite the feeds' dates with one entry per card and trace number whose reported rows don't balance.

        Amounts use the ledger's sign convention, so the entry for a missed purchase is negative. Rows explained
        as late, batched or bundled are excluded.
        """
        matcher = Matcher.of(feeds, settings)
        trace_df = checkpoint(matcher.trace())
        reported_df, explained_df, days = run_concurrently(
            feeds.spark,
            partial(matcher.reported, trace_df),
            partial(explain_open_items, feeds, settings, trace_df),
            feeds.days,
        )
        to_correct_df = reported_df.join(
            explained_df.filter(_NEEDS_NO_CORRECTION), _ROW_KEY, "left_anti"
        )
        source_df = checkpoint(to_correct_df.select(*_ROW_KEY, *RELAXED_KEY, "total"))
        totals_df = source_df.groupBy(*_PAYMENT_KEY).agg(
            expr(_ACTION).alias("action"),
            sum_money(f"-{NET_CONTRIBUTION}").alias("amount"),
            count("*").alias("source_rows"),
        )
        entries_df = _numbered(totals_df.filter("amount <> 0"))
        run_concurrently(
            feeds.spark,
            lambda: self.entries.replace(entries_df, days, grouped=True),
            lambda: self.links.replace(
                skew_aware_join(source_df, entries_df, _PAYMENT_KEY), days
            ),
        )


def _numbered(entries_df: DataFrame) -> DataFrame:
    """Number each date's entries in key order by indexing rows within sorted partitions, then adding offsets."""
    position_columns = {
        "part": spark_partition_id(),
        "id": monotonically_increasing_id(),
    }
    indexed_df = scratch_table(
        entries_df.orderBy(*_PAYMENT_KEY).withColumns(position_columns)
    )
    partition_stats_df = indexed_df.groupBy(*DAY_KEY, "part").agg(
        count("*").alias("size"), F.max("id").alias("last_id")
    )
    offset = F.sum("size").over(Window.partitionBy(*DAY_KEY).orderBy("part")) - col(
        "last_id"
    )
    offsets_df = checkpoint(
        partition_stats_df.select(*DAY_KEY, "part", offset.alias("shift"))
    )
    return join_lookup(indexed_df, offsets_df, (*DAY_KEY, "part")).withColumn(
        "entry_no", col("id") + col("shift")
    )
