"""Shared storage for intermediate results, so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tieout.sources.filesystem import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()
_applied_checkpoint_settings: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory removed on exit.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _checkpoint_dir_lock:
        # Spark applies the setting automatically only if it is set before the session starts.
        if configured_dir and configured_dir != _applied_checkpoint_settings.get(
            context, context.getConf().get(CHECKPOINT_SETTING)
        ):
            context.setCheckpointDir(configured_dir)
            _applied_checkpoint_settings[context] = configured_dir
        elif context.getCheckpointDir() is None:
            context.setCheckpointDir(_create_local_temp_dir(spark))
    return context.getCheckpointDir()


def _create_local_temp_dir(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="tieout-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory and return a DataFrame with truncated lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` like ``checkpoint``, but as Parquet so that downstream reads can prune columns.

    Iterative algorithms must use this. A checkpoint inherits the optimizer's size estimate, which every self-join
    squares, so after a dozen iterations query planning would stall on an estimate with millions of digits.

    The table is written to a new directory, and only that directory is removed when the application exits.
    """
    spark = rows.sparkSession
    table_path = new_scratch_path(spark, "table")
    rows.write.parquet(table_path, mode="errorifexists")
    FileSystem(spark, table_path).remove_at_exit(table_path)
    return spark.read.schema(rows.schema).parquet(table_path)
