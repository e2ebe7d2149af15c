"""Base class for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tieout.settings import DEFAULTS, Settings


@dataclass
class StreamJob:
    """A streaming job that stores its tables and checkpoint under ``root``.

    Restarting with the same ``root`` resumes from the checkpoint. With a trigger ``interval`` such as
    '1 minute' the job keeps running; without one it processes the available data and stops.
    """

    spark: SparkSession
    root: str
    settings: Settings = DEFAULTS
    interval: str | None = None

    def _stream_conf(self) -> dict[str, str]:
        """Return Spark config overrides for this query. State store settings are fixed on its first run."""
        return {}

    def _each_batch(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start the query. Spark replays the last batch after a crash, so ``handler`` must be idempotent."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(handler)
        )
        with _override_conf(stream_df.sparkSession, self._stream_conf()):
            return writer.start(checkpointLocation=f"{self.root}/checkpoint")


@contextmanager
def _override_conf(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session config. A query copies it at startup, so it can be restored right after."""
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
