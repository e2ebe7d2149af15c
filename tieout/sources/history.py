"""History tables for both feeds, loaded incrementally from landed files by business date."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from tieout.feeds import Feeds
from tieout.functions.money import sum_money
from tieout.operators.normalize import union_sides
from tieout.schemas import FEED, LEDGER, NETWORK, SIDES, SOURCE_MONEY_SUM
from tieout.session import run_concurrently
from tieout.sources.csv_scan import CsvScan
from tieout.sources.landing import Delivery, LandingFolder
from tieout.sources.layout import FeedFile
from tieout.sources.partitioned import PartitionedTable

log = logging.getLogger(__name__)

# Multi-day analyses identify rows by ID alone, so prefix the per-file row number with the date.
_DATED_ROW_ID = "bigint(date_format(business_date, 'yyyyMMdd')) * 100000000000 + row_id"


class FeedHistory:
    """Two feed tables partitioned by business date. ``root`` uses the data folder layout, so queries can read it."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        self._tables = {
            side: PartitionedTable(
                spark, f"{root}/{side}_feed.parquet", {**FEED[side], "origin": "string"}
            )
            for side in SIDES
        }

    def store(self, feeds: Feeds) -> None:
        """Write already loaded feeds to history, overwriting the date partitions they have rows for."""
        feeds.check_columns()
        run_concurrently(
            self._spark,
            *(
                partial(
                    self._tables[side].write,
                    feed_df.withColumn("origin", lit("history")),
                )
                for side, feed_df in ((NETWORK, feeds.network), (LEDGER, feeds.ledger))
            ),
        )

    def load(self, landing: LandingFolder) -> list[Delivery]:
        """Load landed files idempotently, overwriting the partition for each file's side and date.

        Returns the deliveries skipped because they are ambiguous or have an invalid header. If specific dates
        were requested, missing deliveries are also included.
        """
        deliveries = landing.deliveries()
        skipped = [
            delivery
            for delivery in deliveries
            if delivery.fault and (delivery.files or landing.names_days)
        ]
        for delivery in skipped:
            log.warning("Not loaded. %s", delivery.complaint)

        files = [delivery.file for delivery in deliveries if not delivery.fault]
        run_concurrently(
            self._spark,
            *(partial(self._load_side, landing, side, files) for side in SIDES),
        )
        return skipped

    def _load_side(
        self, landing: LandingFolder, side: str, files: list[FeedFile]
    ) -> None:
        scan = CsvScan(landing, side, files)
        feed_df = scan.feed().withColumns(
            {"row_id": expr(_DATED_ROW_ID), "origin": lit("landed")}
        )
        run_concurrently(
            self._spark,
            partial(self._tables[side].replace, feed_df, scan.days, grouped=True),
            partial(scan.quarantine, f"{self._root}/quarantine"),
        )

    def read(self) -> Feeds:
        return Feeds(self._tables[NETWORK].read(), self._tables[LEDGER].read())

    def inventory(self) -> DataFrame:
        """Return the row count and sum of stored amounts per side, business date and origin."""
        feeds = self.read()
        combined_df = union_sides(
            feeds.network.select("business_date", "origin", "amount"),
            feeds.ledger.selectExpr("business_date", "origin", "total AS amount"),
        )
        return combined_df.groupBy("side", "business_date", "origin").agg(
            count("*").alias("row_count"),
            sum_money("amount", SOURCE_MONEY_SUM).alias("amount_sum"),
        )
