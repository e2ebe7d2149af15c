"""Expected results from the plain SQL definitions, and comparisons with them."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tieout.definitions import definition_sql


def run_sql(sql: str, data_dir: str, **stand_ins: str) -> pa.Table:
    """Run SQL over a data folder. ``stand_ins`` replace tables by queries over the originals, ``stored_NAME``."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW stored_{file.stem} AS SELECT * FROM '{file}'"
            )
            connection.execute(
                f"CREATE VIEW {file.stem} AS SELECT * FROM stored_{file.stem}"
            )
        for name, query in stand_ins.items():
            connection.execute(f"CREATE OR REPLACE VIEW {name} AS {query}")
        return pa.table(connection.sql(sql))


def run_sql_definition(name: str, data_dir: str, **stand_ins: str) -> list[dict]:
    """The rows of a SQL definition."""
    return run_sql(definition_sql(name), data_dir, **stand_ins).to_pylist()


def collect_rows(frame: DataFrame) -> list[dict]:
    return frame.toArrow().to_pylist()


def count_rows(rows: DataFrame | list[dict], *columns: str) -> Counter:
    """How often each row occurs, as a tuple of the given columns or of all."""
    records = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(record[name] for name in columns or record) for record in records
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """The same columns, types and rows, repeats included."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert count_rows(actual.to_pylist()) == count_rows(expected.to_pylist())
