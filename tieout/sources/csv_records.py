"""Reassemble CSV records with line breaks in quoted fields, without reading a whole file in one task.

Only a line with an odd quote count can start a multiline record, and the next such line must end it. These
boundary lines divide a file into *runs* (candidate records), each validated by aggregating per-line statistics.
Adjacent runs share a boundary line, so only every other run in a sequence of valid runs becomes a record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, expr, when

from tieout.operators.frames import union_by_name
from tieout.operators.groups import GroupOperations, detect_key_skew, join_lookup
from tieout.sources.csv_lines import (
    LAYOUT_SCHEMA,
    split_fields,
    strip_carriage_return_sql,
)
from tieout.workspace import checkpoint

HAS_ODD_QUOTE_COUNT = (
    """(length(line_text) - length(replace(line_text, '"'))) % 2 = 1"""
)


def assemble_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge each multiline record into one row and pass the remaining lines through.

    ``lines_df`` must be materialized and include ``is_odd`` (odd quote count) and ``odd_lines`` (the running
    count of such lines per file). Returns the ``LAYOUT_SCHEMA`` columns, ``line_text``, the starting
    ``line_no`` and ``line_count``.
    """
    complete_runs_df = checkpoint(_filter_complete_runs(lines_df))
    record_runs_df = detect_key_skew(complete_runs_df, ["file_path"]).apply(
        complete_runs_df, _keep_alternate_runs
    )
    join_keys_sql = (
        "stack(3, run, true, run, false, run + 1, true) AS (odd_lines, is_odd)"
    )
    run_lookup_df = record_runs_df.selectExpr(
        "file_path", "run", join_keys_sql
    )  # Opening, inner and closing lines.
    lines_df = join_lookup(
        lines_df,
        checkpoint(run_lookup_df),
        ("file_path", "odd_lines", "is_odd"),
        "left",
    )
    multiline_df = (
        lines_df.filter("run IS NOT NULL")
        .groupBy(*LAYOUT_SCHEMA, "run")
        .agg(
            expr(
                r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n') AS line_text"
            ),
            F.min("line_no").alias("line_no"),
            expr("int(count(*)) AS line_count"),
        )
        .drop("run")
    )
    return union_by_name(
        multiline_df,
        lines_df.filter("run IS NULL").selectExpr(
            *LAYOUT_SCHEMA, "line_text", "line_no", "1 AS line_count"
        ),
    )


def _filter_complete_runs(lines_df: DataFrame) -> DataFrame:
    """Return the runs after the header that have valid quoting and the header's field count.

    A quote is added wherever a line starts or ends inside a field, so each line can be split independently.
    """
    terminated_line_sql = (
        f"""if(closes, {strip_carriage_return_sql()}, line_text || '"')"""
    )
    balanced_line = expr(
        f"""if(is_odd AND NOT closes, '', '"') || {terminated_line_sql}"""
    )
    num_fields = when(
        col("line_text").contains('"'), array_size(split_fields(balanced_line))
    ).otherwise(1)
    return (
        lines_df.filter("odd_lines > 0")
        .selectExpr(
            "*", "explode(if(is_odd, array(false, true), array(false))) AS closes"
        )
        .withColumn("commas", num_fields - 1)
        .groupBy("file_path", "field_count", expr("odd_lines - int(closes) AS run"))
        .agg(
            expr(
                "count_if(is_odd) = 2 AND min(line_no) > 1 AND count(commas) = count(*) AS is_whole"
            ),
            F.sum("commas").alias("commas"),
        )
        .filter("is_whole AND commas + 1 = field_count")
        .select("file_path", "run")
    )


def _keep_alternate_runs(runs: DataFrame, groups: GroupOperations) -> DataFrame:
    streaks_df = groups.number(runs, order=["run"], name="turn").selectExpr(
        "*", "run - turn AS streak"
    )
    return groups.attach(streaks_df, "streak", first_run="min(run)").filter(
        "(run - first_run) % 2 = 0"
    )
