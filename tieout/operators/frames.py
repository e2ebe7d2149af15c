"""DataFrame utilities shared by the operators."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tieout.workspace import checkpoint

BROADCAST_ROWS = 500_000

_REPEATS_PER_CHUNK = 256
_SALT_BUCKETS = 4096
_BROADCAST_BYTES = 32 << 20
_HASH_ENTRY_BYTES = 64


def union_by_name(*parts: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join. The join keys appear once in the output.

    Both sides get a dedicated shuffle, even if one was just aggregated on the same keys. This plan shape
    lets adaptive query execution (AQE) split a hot key in ``left`` across multiple tasks.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-resistant ``null_safe_join`` of distinct ``rows`` with a checkpointed ``lookup``.

    A small lookup is broadcast. Otherwise each key is salted with a hash of the whole row, and each
    lookup row is replicated only for the salt values that occur for its key.
    """
    if fits_broadcast(lookup):
        return null_safe_join(rows, broadcast(lookup), keys, how)
    salted_df = rows.selectExpr(
        "*", f"pmod({_row_hash(rows)}, {_SALT_BUCKETS}) AS _salt"
    )
    salted_lookup = null_safe_join(
        salted_df.select(*keys, "_salt").distinct(), lookup, keys
    )
    return checkpoint(
        null_safe_join(salted_df, salted_lookup, (*keys, "_salt"), how).drop("_salt")
    )


def _row_hash(rows: DataFrame) -> str:
    """Build a SQL row hash. Spark cannot hash maps or variants, so rows that may contain them are cast to string."""
    return (
        "xxhash64(string(struct(*)))"
        if re.search("map<|variant", rows.schema.simpleString())
        else "xxhash64(*)"
    )


def fits_broadcast(lookup: DataFrame) -> bool:
    """Return whether a checkpointed lookup is small enough to broadcast, counting long strings. Runs a Spark job."""
    row_overhead = _HASH_ENTRY_BYTES + 8 * len(lookup.columns)
    (size_bytes,) = lookup.selectExpr(
        f"sum(octet_length(string(struct(*))) + {row_overhead})"
    ).first()
    return (size_bytes or 0) <= _BROADCAST_BYTES


def broadcast_if_small(lookup: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow lookup if ``row_count`` is within the threshold. Otherwise leave it to a shuffle join."""
    return broadcast(lookup) if row_count <= BROADCAST_ROWS else lookup


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, and drop that column.

    Large repeat counts are split into chunks and rebalanced across the cluster before being exploded.
    """
    chunks = expr(f"explode(sequence({count_col}, 1, -{_REPEATS_PER_CHUNK}))")
    copies = expr(f"explode(sequence(1, least(_still_due, {_REPEATS_PER_CHUNK})))")
    return (
        rows.where(f"{count_col} > 0")
        .withColumn("_still_due", chunks)
        .hint("rebalance")
        .withColumn("_copy", copies)
        .drop(count_col, "_still_due", "_copy")
    )


def choose_partition_count(rows: DataFrame) -> int:
    """Choose a partition count for work on checkpointed rows that is too expensive for size-based coalescing."""
    return max(
        rows.rdd.getNumPartitions(), rows.sparkSession.sparkContext.defaultParallelism
    )


def distinct_values(rows: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as business date. Runs a Spark job."""
    return sorted(value for (value,) in rows.select(column).distinct().collect())


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of known size from a short list, such as one entry per file or day."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
