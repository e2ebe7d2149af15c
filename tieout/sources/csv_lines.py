"""Validate CSV lines and cast their fields, in batch or streaming queries.

Spark's CSV reader maps columns by position, repairs stray quotes and converts invalid numbers to null.
Any of these would silently change a reconciliation. This parser maps fields using each file's header, and
either accepts a line exactly as written or rejects it with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    udf,
    when,
)

from tieout.functions.text import is_full_match
from tieout.schemas import SOURCE, SOURCE_MONEY, to_ddl
from tieout.session import runs_in_tasks
from tieout.settings import Settings
from tieout.sources.layout import FeedFile, parse_file_name

LAYOUT_SCHEMA = {
    "file_path": "string",
    "side": "string",
    "business_date": "date",
    "field_count": "int",
    "positions": "array<int>",
    "crlf": "boolean",
}
LINE_STATUSES = ("empty", "bad_shape", "bad_number", "accepted")
ACCEPTED = "verdict = 'accepted'"
REJECTED = "verdict IN ('bad_shape', 'bad_number')"

# Possessive quantifiers keep matching time linear and stack depth constant, regardless of field length.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_NUMBER_PATTERNS = {
    "bigint": r"-?[0-9]{1,13}(?:\.0+)?",
    SOURCE_MONEY: r"-?[0-9]{1,13}(?:\.[0-9]+)?",
}


def get_layout_row(file: FeedFile) -> tuple:
    """Return a file's values for the ``LAYOUT_SCHEMA`` columns."""
    return (
        file.file_path,
        file.side,
        file.business_date,
        len(file.columns),
        file.positions,
        file.crlf,
    )


def get_valid_layouts(files_df: DataFrame, settings: Settings) -> DataFrame:
    """Return ``file_id`` and the ``LAYOUT_SCHEMA`` columns for each listed feed file with a valid ``header_line``.

    Executors validate names and headers once per file using the batch reader's rules, so the listing can be any size.
    """

    @runs_in_tasks
    def parse_layout(file_path: str, header: str | None) -> tuple | None:
        side_and_date = parse_file_name(file_path, settings)
        return side_and_date and get_layout_row(
            FeedFile.with_header(file_path, *side_and_date, header or "", settings)
        )

    # Mark the UDF nondeterministic so the optimizer doesn't inline it into the filter and evaluate it twice.
    layout_col = udf(
        parse_layout, to_ddl(LAYOUT_SCHEMA), useArrow=False
    ).asNondeterministic()("file_path", "header_line")
    return (
        files_df.select("file_id", layout_col.alias("layout"))
        .select("file_id", "layout.*")
        .filter("positions IS NOT NULL")
    )


def strip_carriage_return_sql(condition: str = "true") -> str:
    """Build SQL that strips a trailing carriage return from ``line_text`` when ``condition`` is true."""
    return rf"if({condition} AND endswith(line_text, '\r'), left(line_text, length(line_text) - 1), line_text)"


def parse_lines(lines_df: DataFrame, side: str) -> DataFrame:
    """Add ``verdict`` and the source columns to one side's ``line_text`` and ``LAYOUT_SCHEMA`` columns.

    ``verdict`` is the first of ``LINE_STATUSES`` that applies, or null if the header is invalid. The source
    columns are valid only for accepted lines, and ``line_text`` is retained only for rejected lines.
    """
    status_sql = f"""CASE WHEN positions IS NULL THEN NULL
                       WHEN line_text = '' THEN 'empty'
                       WHEN NOT array_size(fields) <=> field_count THEN 'bad_shape'
                       WHEN {_valid_numbers_predicate(side)} THEN 'accepted'
                       ELSE 'bad_number' END"""
    fields_sql = ", ".join(
        f"{_typed_field_sql(side, name)} AS {name}" for name in SOURCE[side]
    )
    # Split and cast all fields in one generator. Separate columns would generate a method too large for the
    # JVM to compile, and the optimizer would repeat the split in every filter on a field.
    parse_sql = f"inline_outer(transform(array(_fields), fields -> struct({status_sql} AS verdict, {fields_sql})))"
    return (
        lines_df.withColumn("line_text", expr(strip_carriage_return_sql("crlf")))
        .withColumn("_fields", split_fields(col("line_text")))
        .selectExpr(*lines_df.columns, parse_sql)
        .withColumn("line_text", expr(f"if({REJECTED}, line_text, NULL)"))
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"))
    return when(~line.contains('"'), split(line, ",")).when(
        is_full_match(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
        transform(raw_fields, _unquote),
    )


def _unquote(field: Column) -> Column:
    inner_text = substring(field, 2, length(field) - 2)
    return when(
        field.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(field)


def _field_sql(side: str, name: str) -> str:
    return f"get(fields, get(positions, {list(SOURCE[side]).index(name)}))"


def _typed_field_sql(side: str, name: str) -> str:
    value_sql = f"nullif({_field_sql(side, name)}, '')"
    data_type = SOURCE[side][name]
    # Integers may be written as 7.0, so parse every number as a decimal first.
    return (
        value_sql
        if data_type == "string"
        else f"CAST(try_cast({value_sql} AS {SOURCE_MONEY}) AS {data_type})"
    )


def _valid_numbers_predicate(side: str) -> str:
    patterns = {
        name: _NUMBER_PATTERNS[data_type]
        for name, data_type in SOURCE[side].items()
        if data_type != "string"
    }
    numbers_sql = " || ';' || ".join(_field_sql(side, name) for name in patterns)
    combined_pattern = ";".join(f"(?:{pattern})?" for pattern in patterns.values())
    return rf"({numbers_sql}) RLIKE r'\A{combined_pattern}\z'"
