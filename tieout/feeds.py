"""Input feeds for a reconciliation."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tieout.operators.frames import distinct_values
from tieout.schemas import FEED, LEDGER, NETWORK


class FeedError(ValueError):
    """Raised when an input is invalid and can't be reconciled."""


@dataclass(frozen=True)
class Feeds:
    """Network settlements, ledger postings and the BIN-to-bank lookup table.

    Both feeds follow ``schemas.FEED``. ``bin_table`` has ``bin`` and ``bank`` columns; it is optional
    when the settings list the bank's BINs or the job doesn't depend on the bank.
    """

    network: DataFrame
    ledger: DataFrame
    bin_table: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.network.sparkSession

    @property
    def bank_bins(self) -> DataFrame:
        """The BIN lookup table. Raises ``FeedError`` if it wasn't provided."""
        if self.bin_table is None:
            raise FeedError(
                "This job needs the table bank_bins, or for a single bank its BINs as a setting."
            )
        return self.bin_table

    def replacing(self, **overrides: DataFrame) -> Feeds:
        """Return a copy with ``network`` or ``ledger`` replaced."""
        return replace(self, **overrides)

    def check_columns(self) -> None:
        """Raise a ``FeedError`` listing any required columns missing from a feed."""
        for side, feed in ((NETWORK, self.network), (LEDGER, self.ledger)):
            present = {name.lower() for name in feed.columns}
            missing = [name for name in FEED[side] if name not in present]
            if missing:
                raise FeedError(
                    f"The {side} feed lacks these columns: {', '.join(missing)}."
                )

    def distinct(self, *columns: str) -> DataFrame:
        """Return the distinct combinations of ``columns`` across both feeds."""
        return (
            self.network.select(*columns).union(self.ledger.select(*columns)).distinct()
        )

    def days(self) -> list[date]:
        """Return the sorted business dates across both feeds. Triggers a Spark job."""
        return distinct_values(self.distinct("business_date"), "business_date")

    def latest_day(self) -> Column:
        """Return the latest business date across both feeds as a scalar subquery."""
        dates = self.network.select("business_date").union(
            self.ledger.select("business_date")
        )
        return dates.select(F.max("business_date")).scalar()

    def on_days(self, days: Iterable[date]) -> Feeds:
        """Filter both feeds to ``days``. Date-partitioned tables benefit from partition pruning."""
        return self._where(col("business_date").isin(list(days)))

    def between(self, first_day: date | None, last_day: date | None) -> Feeds:
        """Filter both feeds to an inclusive date range. ``None`` leaves that end unbounded."""
        return self._where(
            f"business_date BETWEEN DATE '{first_day or date.min}' AND DATE '{last_day or date.max}'"
        )

    def _where(self, condition: Column | str) -> Feeds:
        return self.replacing(
            network=self.network.filter(condition), ledger=self.ledger.filter(condition)
        )
