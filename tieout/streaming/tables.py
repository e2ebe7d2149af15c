"""Idempotent streaming sinks: append-only, copy-on-write and merge-on-read tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tieout.functions.keys import DAY_KEY
from tieout.operators.frames import (
    distinct_values,
    null_safe_join,
    create_small_df,
    union_by_name,
)
from tieout.schemas import Schema, to_ddl
from tieout.sources.filesystem import FileSystem, escape_glob
from tieout.sources.partitioned import PartitionedTable
from tieout.workspace import checkpoint


class AppendTable:
    """A table partitioned by business date and batch ID. A replayed batch overwrites its own partitions."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self._table = PartitionedTable(
            spark, path, {**schema, "batch_id": "bigint"}, (*DAY_KEY, "batch_id")
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` without repartitioning. Rows arrive clustered by date, so a shuffle would gain little."""
        self._table.write(df.selectExpr("*", f"{batch_id}L AS batch_id"), grouped=True)

    def days(self) -> list[date]:
        return [date.fromisoformat(name) for name in self._table.partitions()]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all rows, or only those for ``days``, including the ``batch_id`` column."""
        return self._table.read(days)


class CopyOnWriteTable:
    """A table in which each batch rewrites the business date partitions it changes.

    A merge fully stages its output before overwriting existing data. A batch replayed after a crash only
    republishes its staged rows, so changes are never applied twice.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self._spark = spark
        self._table = PartitionedTable(spark, path, schema)
        self._staging = f"{path}_staged"
        self._files = FileSystem(spark, path)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read all rows, or only those for ``days``."""
        return self._table.read(days)

    def merge(
        self,
        changes: DataFrame,
        batch_id: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected date partitions with ``merge_fn(existing rows, changes)``."""
        changes = checkpoint(changes)
        if affected_days := distinct_values(changes, "business_date"):
            self._table.replace(
                self._staged(
                    lambda: merge_fn(self._table.read(affected_days), changes), batch_id
                ),
                affected_days,
            )

    def replace(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions for ``days`` with ``df``. Intended for large inputs, so it skips the shuffle.

        ``df`` must not derive from this table. A replayed batch then writes the same rows, so no staging is needed.
        """
        self._table.replace(df, days, grouped=True)

    def upsert(self, df: DataFrame, batch_id: int, keys: Sequence[str]) -> None:
        """Insert the rows of ``df``, replacing existing rows that match on ``keys``."""
        self.merge(
            df,
            batch_id,
            lambda old, new: union_by_name(
                null_safe_join(old, new.select(*keys), keys, "left_anti"), new
            ),
        )

    def _staged(self, build_df: Callable[[], DataFrame], batch_id: int) -> DataFrame:
        marker_path = f"{self._staging}/_batch_{batch_id}"
        if not self._files.exists(marker_path):
            build_df().write.mode("overwrite").parquet(self._staging)
            self._files.touch(marker_path)
        return self._spark.read.schema(to_ddl(self._table.schema)).parquet(
            self._staging
        )


class _Run(NamedTuple):
    last_batch: int
    first_batch: int
    rows: int
    folder: str


class FoldedTable:
    """An aggregate table to which each batch adds deltas without rewriting the whole table.

    Deltas are stored in a few *runs*, each covering a range of batches, and ``agg_fn`` aggregates them on read.
    The latest runs are compacted into a new one while they are at most twice its size, so a row is rewritten
    only O(log n) times. A run is committed once its marker file exists. Compacted runs' directories are reused.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        agg_fn: Callable[[DataFrame], DataFrame],
    ):
        self._spark = spark
        self._path = path
        self._schema = to_ddl(schema)
        self._fold = agg_fn
        self._files = FileSystem(spark, path)

    def read(self) -> DataFrame:
        return self._fold(self._read([run.folder for run in self._live_runs()]))

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Add a batch's changes, unless the batch is already committed."""
        runs = self._live_runs()
        if runs and runs[-1].last_batch >= batch_id:
            return
        run_dir = min(
            {f"run-{index}" for index in range(len(runs) + 1)}
            - {run.folder for run in runs}
        )
        changes = checkpoint(self._fold(changes))
        dirs_to_compact = []
        row_count = changes.count()
        while runs and runs[-1].rows <= 2 * row_count:
            row_count += runs[-1].rows
            dirs_to_compact.append(runs.pop().folder)
        self._fold(union_by_name(changes, self._read(dirs_to_compact))).write.parquet(
            f"{self._path}/{run_dir}", mode="overwrite"
        )
        first_batch = runs[-1].last_batch + 1 if runs else 0
        self._files.touch(
            f"{self._path}/{run_dir}/_run-{batch_id}-{first_batch}-{self._read([run_dir]).count()}"
        )

    def _live_runs(self) -> list[_Run]:
        """Return the committed runs that haven't been compacted into a later run, oldest first."""
        committed_runs = (
            _Run(*map(int, marker.name.split("-")[1:]), run_dir.name)
            for run_dir in self._files.entries(self._path)
            for marker in self._files.entries(run_dir.path)
            if marker.name.startswith("_run-")
        )
        live_runs = []
        for run in sorted(committed_runs, reverse=True):
            if not live_runs or run.last_batch < live_runs[0].first_batch:
                live_runs.insert(0, run)
        return live_runs

    def _read(self, run_dirs: Sequence[str]) -> DataFrame:
        if not run_dirs:
            return create_small_df(self._spark, [], self._schema)
        paths = (escape_glob(f"{self._path}/{name}") for name in run_dirs)
        return self._spark.read.schema(self._schema).parquet(*paths)
