"""Spark session configuration for reconciliation, and job submission helpers."""

from __future__ import annotations

import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One reconciliation generates more classes than the default codegen cache holds, and streaming jobs rerun it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with ``RECOMMENDED_CONF``. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("tieout").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently so that short jobs don't leave the cluster idle.

    Returns results in submission order. Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def runs_in_tasks(function: Callable) -> Callable:
    """Have a function pickled by value so that executors don't need this package installed.

    Its dependencies within the package are serialized with it.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return function
