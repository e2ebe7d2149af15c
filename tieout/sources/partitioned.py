"""A dataset partitioned by business date or another key, with support for overwriting individual partitions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tieout.functions.keys import DAY_KEY
from tieout.operators.frames import create_small_df
from tieout.schemas import Schema, to_ddl
from tieout.session import run_concurrently
from tieout.sources.filesystem import FileSystem, escape_glob

_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_DIALECT}
# Nulls are written as empty fields and empty strings as "". The reader distinguishes them only if nullValue
# is set to some other string, so use a sentinel built from Unicode noncharacters.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_DIALECT, "multiLine": True, "nullValue": "﷐null﷑"},
}

FILE_FORMATS = tuple(_WRITE_OPTIONS)


class PartitionedTable:
    """A Parquet or CSV table with Hive-style partitions (``path/column=value/``), readable by any Spark job."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = DAY_KEY,
        file_format: str = "parquet",
    ):
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"The file format must be one of {FILE_FORMATS}, not {file_format!r}."
            )
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.file_format = file_format
        self._files = FileSystem(spark, path)

    def partitions(self) -> list[str]:
        """List the values of the first partition column that have a directory."""
        prefix = f"{self.partition_by[0]}="
        names = (entry.name for entry in self._files.entries(self.path))
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read all rows, or only the given top-level partitions. The result is empty before the first write."""
        partition_dirs = self._folders(partitions)
        if not partition_dirs:
            return create_small_df(self.spark, [], to_ddl(self.schema))
        paths = [self.path] if partitions is None else partition_dirs
        return (
            self.spark.read.schema(to_ddl(self.schema))
            .options(basePath=self.path, **_READ_OPTIONS[self.file_format])
            .load([escape_glob(path) for path in paths], self.file_format)
            .selectExpr(*self.schema)
        )

    def write(self, df: DataFrame, *, grouped: bool = False) -> None:
        """Overwrite the partitions present in ``df``. Large partitions are written by multiple tasks.

        Rows are rebalanced to control file sizes, unless ``grouped`` says they are already clustered by partition.
        """
        df = df.selectExpr(*self.schema)
        writer = self._overwriting(
            df if grouped else df.hint("rebalance", *self.partition_by)
        )
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            *self.partition_by
        ).save(self.path)

    def replace(
        self, df: DataFrame, partitions: Iterable, *, grouped: bool = False
    ) -> None:
        """Replace the entire contents of the given top-level partitions with ``df``.

        Unlike ``write``, this writes a zero-row file to each of their directories that has no rows in ``df``. That
        clears stale data and lets readers distinguish an empty partition from a missing one.
        """
        values = [str(value) for value in partitions]
        existing_files = [
            file
            for path in self._folders(values)
            for file in _sample_partition_files(self._files, path)
        ]
        self.write(df, grouped=grouped)
        dirs_to_clear = [
            file.rpartition("/")[0]
            for file in existing_files
            if self._files.exists(file)
        ]
        if len(self.partition_by) == 1:
            dirs_to_clear += map(self._folder, set(values) - set(self.partitions()))
        run_concurrently(
            self.spark, *(partial(self._write_no_rows, path) for path in dirs_to_clear)
        )

    def _overwriting(self, df: DataFrame) -> DataFrameWriter:
        return (
            df.write.format(self.file_format)
            .options(**_WRITE_OPTIONS[self.file_format])
            .mode("overwrite")
        )

    def _write_no_rows(self, path: str) -> None:
        self._overwriting(
            create_small_df(self.spark, [], to_ddl(self.schema)).drop(
                *self.partition_by
            )
        ).save(path)

    def _folders(self, partitions: Iterable | None) -> list[str]:
        existing = self.partitions()
        selected = (
            existing
            if partitions is None
            else sorted(set(existing) & set(map(str, partitions)))
        )
        return [self._folder(value) for value in selected]

    def _folder(self, value: str) -> str:
        return f"{self.path}/{self.partition_by[0]}={value}"


def detect_table_layout(
    spark: SparkSession, path: str
) -> tuple[tuple[str, ...], str] | None:
    """Return the partition columns and file format of the table at ``path``, or None if it doesn't exist yet."""
    if not (file := next(_sample_partition_files(FileSystem(spark, path), path), None)):
        return None
    *segments, name = file.split("/")
    columns = [
        segment.partition("=")[0]
        for segment in takewhile(lambda segment: "=" in segment, reversed(segments))
    ]
    return tuple(reversed(columns)), "parquet" if name.endswith(".parquet") else "csv"


def _sample_partition_files(file_system: FileSystem, directory: str) -> Iterator[str]:
    for entry in file_system.entries(directory):
        if entry.is_folder and "=" in entry.name:
            yield from _sample_partition_files(file_system, entry.path)
        elif entry.is_data_file:
            yield entry.path
            return
