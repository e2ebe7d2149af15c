"""Publish a reconciliation as datasets partitioned by business date.

Publishing a day overwrites its partition in every dataset, even if it now has no rows. Other days are unaffected.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, when

from tieout.feeds import FeedError
from tieout.functions.keys import DAY_KEY
from tieout.functions.text import is_full_match
from tieout.operators.controls import compute_control_totals, tally_report
from tieout.operators.frames import union_by_name
from tieout.plans.reconciliation import Reconciliation
from tieout.schemas import CONTROLS, DRAWDOWN_REPORT, REPORTS
from tieout.session import run_concurrently
from tieout.sources.partitioned import PartitionedTable, detect_table_layout

# The program filter and amount columns for each drawdown file.
_DRAWDOWN_FILES = {
    "network": ("network_rows > 0", ("network_total",)),
    "ledger": ("ledger_rows > 0", ("ledger_total",)),
    "merged": ("true", ("network_total", "ledger_total", "net")),
}


def _safe_partition_value(column: str) -> Column:
    return when(is_full_match(column, r"[\w()&' .-]{1,64}"), col(column)).otherwise(
        sha2(column, 256)
    )


class ReportStore:
    """The four reports and the control totals, as ``root/NAME/business_date=DATE/``.

    Each further ``scope`` column, such as ``issuer``, adds a level of folders, such as ``issuer_folder=BankA``.
    A value that wouldn't make a folder name is filed under its digest; the column itself is in the files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        scope: Sequence[str] = DAY_KEY,
    ):
        self.spark = spark
        self.root = root
        self.file_format = file_format
        self.scope = tuple(scope)
        self._folders = {
            f"{name}_folder": _safe_partition_value(name)
            for name in scope
            if name not in DAY_KEY
        }
        partition_columns = (*DAY_KEY, *self._folders)
        scope_schema = dict.fromkeys((*scope, *self._folders), "string")
        self._tables = {
            name: PartitionedTable(
                spark,
                f"{root}/{name}",
                {**scope_schema, **schema},
                partition_columns,
                file_format,
            )
            for name, schema in {**REPORTS, "controls": CONTROLS}.items()
        }

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> ReportStore | None:
        """Open the store at ``root``, inferring scope and format from its files. Return None if it has no files."""
        for name in ("controls", *REPORTS):
            if layout := detect_table_layout(spark, f"{root}/{name}"):
                partition_columns, file_format = layout
                return cls(
                    spark,
                    root,
                    file_format,
                    [column.removesuffix("_folder") for column in partition_columns],
                )
        return None

    def publish(self, result: Reconciliation) -> None:
        """Write all five datasets for the run's days. Raise ``FeedError`` if the stored scope or format differs."""
        existing_store = ReportStore.existing(self.spark, self.root) or self
        if result.days and (existing_store.scope, existing_store.file_format) != (
            self.scope,
            self.file_format,
        ):
            raise FeedError(
                f"The reports in {self.root} are {existing_store.file_format} by {' and '.join(existing_store.scope)}, "
                f"so {self.file_format} by {' and '.join(self.scope)} needs another folder."
            )
        if tuple(result.scope) != self.scope:
            raise ValueError(
                f"A run by {result.scope} doesn't fit a store that is split by {self.scope}."
            )
        run_concurrently(
            self.spark,
            *(partial(self.publish_dataset, result, name) for name in self._tables),
        )

    def publish_dataset(self, result: Reconciliation, name: str) -> None:
        self._tables[name].replace(
            getattr(result, name).withColumns(self._folders), result.days
        )

    def read(self, name: str, days: Sequence[date] | None = None) -> DataFrame:
        """Read a published report or 'controls', optionally limited to ``days``."""
        return self._tables[name].read(days).drop(*self._folders)

    def days(self) -> list[date]:
        """Return the published business dates."""
        return [
            date.fromisoformat(name) for name in self._tables["controls"].partitions()
        ]

    def recount(self) -> DataFrame:
        """Recompute the control totals for every published day from the report files."""
        report_totals = (
            tally_report(name, self.read(name), self.scope) for name in REPORTS
        )
        return compute_control_totals(
            self.read("controls").select(*self.scope), *report_totals
        )


class DrawdownFiles:
    """Stores three CSV outputs per day: network program totals, ledger program totals and the merged drawdown."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._tables = {
            name: PartitionedTable(
                spark,
                f"{root}/{name}",
                {
                    column: DRAWDOWN_REPORT[column]
                    for column in (*DAY_KEY, "program", *amount_columns)
                },
                file_format="csv",
            )
            for name, (_, amount_columns) in _DRAWDOWN_FILES.items()
        }

    def publish(self, program_totals: DataFrame, days: Sequence[date]) -> None:
        """Write ``days`` from a drawdown with row counts. The input is read three times, so checkpoint it first."""
        run_concurrently(
            self._spark,
            *(
                partial(
                    self._tables[name].replace, program_totals.filter(predicate), days
                )
                for name, (predicate, _) in _DRAWDOWN_FILES.items()
            ),
        )

    def read(self) -> DataFrame:
        """Union the three outputs, with a ``dataset`` column identifying each row's source."""
        return union_by_name(
            *(
                table.read().select(lit(name).alias("dataset"), "*")
                for name, table in self._tables.items()
            )
        )


def sink_report_bundle(
    result: Reconciliation, path: str, file_format: str = "parquet"
) -> ReportStore:
    """Publish a run's reports and control totals under ``path``."""
    store = ReportStore(result.units.sparkSession, path, file_format, result.scope)
    store.publish(result)
    return store


def sink_drawdown_csv(
    program_totals: DataFrame, days: Sequence[date], path: str
) -> DrawdownFiles:
    """Publish the three drawdown outputs for ``days`` under ``path``."""
    files = DrawdownFiles(program_totals.sparkSession, path)
    files.publish(program_totals, days)
    return files
