"""Read a data directory containing one Parquet file or dataset, ``NAME.parquet``, per table."""

from __future__ import annotations

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tieout.feeds import FeedError, Feeds
from tieout.operators.matcher import Matcher
from tieout.operators.normalize import normalize_feeds
from tieout.session import run_concurrently
from tieout.settings import DEFAULTS, Settings
from tieout.sources.filesystem import FileSystem


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir``. Raises ``FeedError`` if it is missing or has no data files."""
    try:
        return spark.read.parquet(f"{data_dir}/{name}.parquet")
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise FeedError(
                f"The data folder {data_dir} has no table {name}.parquet."
            ) from error
        raise


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, listing and opening their files concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )


def read_feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """Read the ``network_feed`` and ``ledger_feed`` tables, plus ``bank_bins`` if it exists."""
    names = ["network_feed", "ledger_feed"]
    if FileSystem(spark, data_dir).exists(f"{data_dir}/bank_bins.parquet"):
        names.append("bank_bins")
    return Feeds(*read_tables(spark, data_dir, *names))


def read_normalized(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read both feeds and normalize them for matching."""
    return normalize_feeds(read_feeds(spark, data_dir), settings)


def read_matcher(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> Matcher:
    """Read both feeds and build a ``Matcher`` for them."""
    return Matcher.of(read_feeds(spark, data_dir), settings)
