"""Read landed CSV files into typed rows numbered in file order.

Files are read in splits, so large files are processed in parallel, and lines are numbered without being shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from tieout.operators.frames import BROADCAST_ROWS, create_small_df, union_by_name
from tieout.operators.groups import detect_key_skew, join_lookup
from tieout.operators.normalize import union_sides
from tieout.schemas import LEDGER, NETWORK, SIDES, SOURCE, to_ddl
from tieout.session import run_concurrently
from tieout.sources.csv_lines import (
    ACCEPTED,
    LAYOUT_SCHEMA,
    LINE_STATUSES,
    REJECTED,
    get_layout_row,
    parse_lines,
)
from tieout.sources.csv_records import HAS_ODD_QUOTE_COUNT, assemble_multiline_records
from tieout.sources.filesystem import escape_glob
from tieout.sources.landing import PART_PREFIX, LandingFolder, natural_sort_column
from tieout.sources.layout import FeedFile
from tieout.sources.partitioned import PartitionedTable
from tieout.workspace import checkpoint, scratch_table

QUARANTINE_SCHEMA = {
    "business_date": "date",
    "file_path": "string",
    "line_no": "bigint",
    "reason": "string",
    "line_text": "string",
}

_SPLIT_KEY = ("file_path", "part", "split")


class CsvScan:
    """A scan of one side's files. The constructor parses every record once into a scratch table.

    Each record is one line unless ``multiline_records`` is enabled, in which case numbering requires a shuffle.
    """

    def __init__(self, landing: LandingFolder, side: str, files: Sequence[FeedFile]):
        self._spark = landing.spark
        self._side = side
        self._files = [file for file in files if file.side == side]
        self.days = sorted({file.business_date for file in self._files})
        lines_df = _read_lines(landing, self._files)
        parsed_cols = ("business_date", "verdict", "line_text", *SOURCE[side])
        if landing.settings.multiline_records:
            parsed_df = parse_lines(_read_records(lines_df), side)
            self._lines = scratch_table(
                parsed_df.select("file_path", "line_no", "line_count", *parsed_cols)
            )
            accepted_df = self._lines.filter(ACCEPTED)
            file_groups = detect_key_skew(accepted_df, ["file_path"]).rescanning()
            self._rows = scratch_table(
                file_groups.number(accepted_df, order=["line_no"], name="row_no")
            )
        else:
            parsed_df = parse_lines(lines_df, side).selectExpr(
                *_SPLIT_KEY, "1 AS line_count", *parsed_cols
            )
            self._lines = _numbered(parsed_df, line_no="true", row_no=ACCEPTED)
            self._rows = self._lines.filter(ACCEPTED)

    def rows(self) -> DataFrame:
        """Return accepted records with ``file_path``, 1-based ``row_no``, ``business_date`` and the source columns."""
        return self.records().drop("line_count")

    def records(self) -> DataFrame:
        """Return ``rows`` with an additional ``line_count`` column."""
        return self._rows.selectExpr(
            "file_path", "row_no", "business_date", "line_count", *SOURCE[self._side]
        )

    def feed(self) -> DataFrame:
        """Return ``rows`` in the feed schema. The scan must contain at most one file per day."""
        return self.rows().drop("file_path").withColumnRenamed("row_no", "row_id")

    def quarantine(self, quarantine_dir: str) -> None:
        """Write raw rejected lines to the side's table under ``quarantine_dir``, overwriting the scanned dates.

        Each row includes its ``reason`` and ``line_no``, where the header is line 1.
        """
        rejected_df = (
            self._below_headers()
            .filter(REJECTED)
            .withColumnRenamed("verdict", "reason")
        )
        PartitionedTable(
            self._spark, f"{quarantine_dir}/{self._side}", QUARANTINE_SCHEMA
        ).replace(rejected_df, self.days)

    def validation(self) -> DataFrame:
        """Return each file's header validation result and, if the header is valid, its line counts by status."""
        files_df = create_small_df(
            self._spark,
            [
                (
                    f.file_path,
                    f.side,
                    f.business_date,
                    f.header_ok,
                    ",".join(f.missing_columns),
                )
                for f in self._files
            ],
            "file_path string, side string, business_date date, header_ok boolean, missing_columns string",
        )
        status_aggs = (
            expr(f"sum(if(verdict = '{status}', line_count, 0)) AS {status}_lines")
            for status in LINE_STATUSES
        )
        counts_df = (
            self._below_headers()
            .groupBy("file_path")
            .agg(F.sum("line_count").alias("line_count"), *status_aggs)
        )
        return files_df.join(counts_df, "file_path", "left").selectExpr(
            *files_df.columns,
            "coalesce(line_count, 0) AS line_count",
            *(
                f"if(header_ok, coalesce({status}_lines, 0), NULL) AS {status}_lines"
                for status in LINE_STATUSES
            ),
        )

    def _below_headers(self) -> DataFrame:
        return self._lines.filter("line_no > 1")


def scan_both_sides(landing: LandingFolder, files: Sequence[FeedFile]) -> list[CsvScan]:
    """Scan the settlement files and ledger extracts in ``files`` concurrently, returning the scans in that order."""
    return run_concurrently(
        landing.spark, *(partial(CsvScan, landing, side, files) for side in SIDES)
    )


def _read_lines(landing: LandingFolder, files: Sequence[FeedFile]) -> DataFrame:
    """Read every ``line_text``, including headers, with its file layout, ``part`` name and ``split`` offset."""
    # Layouts must be broadcast because a shuffle would lose line order. Batching the files limits the broadcast size.
    file_groups = (
        [file for file in files if file.stored.is_folder == is_multipart]
        for is_multipart in (False, True)
    )
    batches = [
        group[start : start + BROADCAST_ROWS]
        for group in file_groups
        for start in range(0, len(group), BROADCAST_ROWS)
    ]
    if not batches:
        return create_small_df(
            landing.spark,
            [],
            f"line_text string, part string, split bigint, {to_ddl(LAYOUT_SCHEMA)}",
        )
    return union_by_name(*(_read_file_group(landing, batch) for batch in batches))


def _read_file_group(landing: LandingFolder, files: Sequence[FeedFile]) -> DataFrame:
    """Read either plain files or folders of part files. Each has one layout row, regardless of its part count."""
    spark, pattern, uri = landing.spark, "", "_metadata.file_path"
    if files[0].stored.is_folder:
        pattern, uri = (
            f"/{PART_PREFIX}*",
            f"left({uri}, length({uri}) - length(substring_index({uri}, '/', -1)) - 1)",
        )
    layouts = [
        (landing.file_system.uri(file.stored.path), *get_layout_row(file))
        for file in files
    ]
    return (
        spark.read.text(
            [escape_glob(file.stored.path) + pattern for file in files], lineSep="\n"
        )
        .selectExpr(
            "value AS line_text",
            f"{uri} AS uri",
            "_metadata.file_name AS part",
            "_metadata.file_block_start AS split",
        )
        .join(
            broadcast(
                create_small_df(spark, layouts, f"uri string, {to_ddl(LAYOUT_SCHEMA)}")
            ),
            "uri",
            "left",
        )
        .filter(
            "assert_true(file_path IS NOT NULL, 'Read a file that was not listed: ' || uri) IS NULL"
        )
        .drop("uri")
    )


def _read_records(lines_df: DataFrame) -> DataFrame:
    """Assemble lines into records, which may end in LF or CRLF regardless of the header's line ending."""
    flagged_df = lines_df.withColumns(
        {"is_odd": expr(HAS_ODD_QUOTE_COUNT), "crlf": lit(True)}
    )
    numbered_df = _numbered(
        flagged_df, line_no="true", odd_no="is_odd", even_no="NOT is_odd"
    )
    return assemble_multiline_records(
        numbered_df.selectExpr(
            "*", "if(is_odd, odd_no, line_no - even_no) AS odd_lines"
        )
    )


def _numbered(lines_df: DataFrame, **counters: str) -> DataFrame:
    """Materialize lines in read order, adding a 1-based, per-file counter for the lines matching each condition.

    Lines in a split are contiguous and ordered, and an ID increments only when evaluated, so IDs are consecutive
    within a split. A per-split offset then accounts for the lines in preceding splits.
    """
    id_exprs = (
        f"if({condition}, monotonically_increasing_id(), NULL) AS {name}"
        for name, condition in counters.items()
    )
    materialized_df = scratch_table(lines_df.selectExpr("*", *id_exprs))
    file_window = Window.partitionBy("file_path").orderBy(
        natural_sort_column("part"), "part", "split"
    )
    id_range_aggs = (
        expr(f"struct(count({c}) AS size, min({c}) AS low, max({c}) AS high) AS {c}")
        for c in counters
    )
    is_contiguous = " AND ".join(
        f"coalesce({c}.high - {c}.low + 1, 0) = {c}.size" for c in counters
    )
    offsets_df = checkpoint(
        materialized_df.groupBy(*_SPLIT_KEY)
        .agg(*id_range_aggs)
        .filter(
            f"assert_true({is_contiguous}, 'Lost the order of the lines in ' || file_path) IS NULL"
        )
        .withColumns(
            {
                f"{c}_shift": F.sum(f"{c}.size").over(file_window) - col(f"{c}.high")
                for c in counters
            }
        )
        .drop(*counters)
    )
    return join_lookup(materialized_df, offsets_df, _SPLIT_KEY).withColumns(
        {c: col(c) + col(f"{c}_shift") for c in counters}
    )


def scan_network_csv(landing: LandingFolder, quarantine_dir: str) -> DataFrame:
    """Read every settlement file with a valid header, writing rejected lines to ``quarantine_dir``."""
    return _scan_side(landing, NETWORK, quarantine_dir)


def scan_ledger_csv(landing: LandingFolder, quarantine_dir: str) -> DataFrame:
    """Read every ledger extract with a valid header, writing rejected lines to ``quarantine_dir``."""
    return _scan_side(landing, LEDGER, quarantine_dir)


def _scan_side(landing: LandingFolder, side: str, quarantine_dir: str) -> DataFrame:
    scan = CsvScan(landing, side, [file for file in landing.files if file.header_ok])
    scan.quarantine(quarantine_dir)
    return scan.rows()


def scan_payments(landing: LandingFolder, quarantine_dir: str) -> DataFrame:
    """Union both feeds' accepted records on a common set of columns, writing rejected ones to ``quarantine_dir``."""
    network, ledger = scan_both_sides(
        landing, [file for file in landing.files if file.header_ok]
    )
    run_concurrently(
        landing.spark,
        *(partial(scan.quarantine, quarantine_dir) for scan in (network, ledger)),
    )
    return union_sides(
        network.records().withColumnRenamed("caname", "merchant"),
        ledger.records().withColumnRenamed("total", "amount"),
    ).select(
        "file_path",
        "row_no",
        "side",
        "business_date",
        "line_count",
        "program",
        "stan",
        "merchant",
        "amount",
    )


def validate_landed_files(landing: LandingFolder, quarantine_dir: str) -> DataFrame:
    """Validate each feed file's header, count its lines by status and quarantine rejected lines."""
    scans = scan_both_sides(landing, landing.files)
    run_concurrently(
        landing.spark, *(partial(scan.quarantine, quarantine_dir) for scan in scans)
    )
    return union_by_name(*(scan.validation() for scan in scans))


def scan_business_date(landing: LandingFolder) -> DataFrame:
    """Return the file status ('ok', 'missing' or 'ambiguous') per side and calendar date, ignoring header validity."""
    deliveries = landing.deliveries()
    unambiguous_files = [
        delivery.files[0] for delivery in deliveries if len(delivery.files) == 1
    ]
    schema = "side string, business_date date, status string, file_count bigint"
    resolved_df = create_small_df(
        landing.spark,
        [
            (file.side, file.business_date, "ok", 1, file.file_path)
            for file in unambiguous_files
        ],
        f"{schema}, file_path string",
    )
    unresolved_df = create_small_df(
        landing.spark,
        [
            (d.side, d.business_date, d.fault, len(d.files))
            for d in deliveries
            if len(d.files) != 1
        ],
        schema,
    )
    line_counts_df = (
        _read_lines(landing, unambiguous_files)
        .groupBy("file_path")
        .agg(expr("count(*) - 1 AS line_count"))
    )
    return union_by_name(
        unresolved_df, resolved_df.join(line_counts_df, "file_path", "left").fillna(0)
    )
