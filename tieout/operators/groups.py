"""Skew-aware per-group aggregates and row numbers on detail rows.

A window is the cheapest way to add group aggregates to each row: one shuffle, regardless of the number of
aggregates. But it sends a whole group to one task, and a placeholder trace number or a record duplicated a
million times creates a group too large for that. So ``detect_skew`` first counts rows per hash bucket of the
key, which shuffles only the counts, and then counts rows per key within any skewed bucket. Non-skewed keys
use a window. Rows with hot keys stay distributed: they are pre-aggregated, and the aggregates are joined
back with a broadcast join if small, or a salted join otherwise. A transformation is written once against
``GroupOperations`` and returns the same rows with either strategy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    row_number,
    shiftright,
    xxhash64,
)

from tieout.operators.frames import fits_broadcast, null_safe_join, salted_join
from tieout.workspace import checkpoint, scratch_table

MAX_GROUP_ROWS_SETTING = "spark.tieout.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 100_000

_BUCKETS = 16_384
# A bucket with more hot keys than this is treated as entirely hot, which bounds the hot key list.
_HOT_KEYS_PER_BUCKET = 2
# Splitting a 64-bit id at these bit offsets bounds the size of every running sum window, even for sparse ids.
_ID_SHIFTS = (40, 16)


class GroupOperations(Protocol):
    """Operations over the groups of a key, optionally subdivided by ``subkeys``."""

    keys: tuple[str, ...]

    def attach(self, df: DataFrame, *subkeys: str, **aggregates: str) -> DataFrame:
        """Add one column per SQL aggregate, computed over each row's group."""

    def number(
        self, df: DataFrame, *subkeys: str, order: Sequence[str], name: str
    ) -> DataFrame:
        """Number each group's rows from 1. See ``running_sum`` for the constraints on ``order``."""


@dataclass(frozen=True)
class _WindowGroupOperations:
    keys: tuple[str, ...]

    def attach(self, df: DataFrame, *subkeys: str, **aggregates: str) -> DataFrame:
        partition_by = ", ".join((*self.keys, *subkeys))
        return df.selectExpr(
            "*",
            *(
                f"{expr} OVER (PARTITION BY {partition_by}) AS {name}"
                for name, expr in aggregates.items()
            ),
        )

    def number(
        self, df: DataFrame, *subkeys: str, order: Sequence[str], name: str
    ) -> DataFrame:
        window = Window.partitionBy(*self.keys, *subkeys).orderBy(*order)
        return df.withColumn(name, row_number().over(window).cast("bigint"))


@dataclass
class _SkewedGroupOperations:
    keys: tuple[str, ...]
    just_shuffled: bool = False

    def attach(self, df: DataFrame, *subkeys: str, **aggregates: str) -> DataFrame:
        df = self._rereadable(df)
        keys = (*self.keys, *subkeys)
        # A placeholder key is heavily skewed, but its subgroups usually are not.
        if subkeys and not (subgrouping := detect_key_skew(df, keys)).is_hot:
            self.just_shuffled = True
            return subgrouping.attach(df, **aggregates)
        agg_df = df.groupBy(*keys).agg(
            *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
        )
        return salted_join(df, checkpoint(agg_df), keys)

    def number(
        self, df: DataFrame, *subkeys: str, order: Sequence[str], name: str
    ) -> DataFrame:
        return scratch_table(
            running_sum(self._rereadable(df), (*self.keys, *subkeys), order, "1", name)
        )

    def _rereadable(self, df: DataFrame) -> DataFrame:
        """Checkpoint the previous result if it needed a shuffle. Deferring this lets the caller filter it first."""
        if self.just_shuffled:
            df, self.just_shuffled = checkpoint(df), False
        return df


@dataclass(frozen=True)
class Grouping:
    """A grouping key, with the SQL predicate ``is_hot`` selecting any groups that are too large for one task.

    It is valid for the rows that skew detection ran on and for any subset of them. With hot groups the input
    is read twice, so it is checkpointed, unless ``rescan`` indicates that rereading it is cheaper.
    """

    keys: tuple[str, ...]
    is_hot: str | None = None
    rescan: bool = False

    def rescanning(self) -> Grouping:
        """Return a copy with ``rescan`` enabled, for input read directly from a table."""
        return replace(self, rescan=True)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into non-skewed rows and hot-key rows. The latter is None if no group is hot."""
        if not self.is_hot:
            return df, None
        return df.filter(f"NOT ({self.is_hot})"), df.filter(self.is_hot)

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run ``null_safe_join`` on this key with a ``lookup`` of few rows per key, keeping hot keys distributed."""
        if not self.is_hot:
            return null_safe_join(df, lookup, self.keys, how)
        (cold_df, hot_df), (cold_lookup, hot_lookup) = self.split(df), self.split(
            checkpoint(lookup)
        )
        return null_safe_join(cold_df, cold_lookup, self.keys, how).unionByName(
            salted_join(hot_df, hot_lookup, self.keys, how)
        )

    def apply(
        self,
        df: DataFrame,
        transform: Callable[[DataFrame, GroupOperations], DataFrame],
    ) -> DataFrame:
        """Apply a transformation that processes each group independently."""
        cold_df, hot_df = self.split(
            checkpoint(df) if self.is_hot and not self.rescan else df
        )
        # With the hash first in the sort key, nearly all sort comparisons only need to compare one long.
        partitioned_df = cold_df.withColumn("_group", xxhash64(*self.keys)).repartition(
            "_group"
        )
        result = transform(
            partitioned_df, _WindowGroupOperations(("_group", *self.keys))
        ).drop("_group")
        if hot_df is None:
            return result
        return result.unionByName(
            transform(
                checkpoint(hot_df) if self.rescan else hot_df,
                _SkewedGroupOperations(self.keys),
            )
        )

    def attach(self, df: DataFrame, *subkeys: str, **aggregates: str) -> DataFrame:
        """Apply ``GroupOperations.attach`` as a standalone transformation."""
        return self.apply(
            df,
            lambda subset, group_ops: group_ops.attach(subset, *subkeys, **aggregates),
        )

    def number(
        self, df: DataFrame, *subkeys: str, order: Sequence[str], name: str
    ) -> DataFrame:
        """Apply ``GroupOperations.number`` as a standalone transformation."""
        return self.apply(
            df,
            lambda subset, group_ops: group_ops.number(
                subset, *subkeys, order=order, name=name
            ),
        )


def detect_skew(
    df: DataFrame, *key_lists: Sequence[str], weight: str = "1"
) -> list[Grouping]:
    """Find the hot groups for each grouping key. Scans ``df`` once, and again if any bucket is skewed.

    ``weight`` is a SQL expression for the number of rows each input row represents. The session setting
    ``spark.tieout.maxGroupRows`` is the row count above which a group is treated as hot.
    """
    max_rows = int(
        df.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS))
    )
    hashed_df = df.selectExpr(
        f"posexplode(array({', '.join(map(_hash_sql, key_lists))})) AS (key_no, hash)",
        f"{weight} AS weight",
    ).selectExpr("*", f"key_no * {_BUCKETS} + pmod(hash, {_BUCKETS}) AS bucket")
    size = F.sum("weight").alias("size")

    def collect_by_key(buckets_df: DataFrame) -> list[list[Row]]:
        rows = buckets_df.collect()
        return [
            [row for row in rows if row.bucket // _BUCKETS == key_index]
            for key_index in range(len(key_lists))
        ]

    large_buckets = collect_by_key(
        hashed_df.groupBy("bucket").agg(size).filter(f"size > {max_rows // 2}")
    )
    skewed_buckets = [
        bucket
        for sizes in large_buckets
        for bucket in _find_skewed_buckets(dict(sizes), max_rows // 2)
    ]
    if not skewed_buckets:
        return [Grouping(tuple(keys)) for keys in key_lists]
    # In a very large table many buckets exceed the threshold by chance, so confirm skew with per-key counts.
    hot_keys = (
        hashed_df.filter(_in_list_sql("bucket", skewed_buckets))
        .groupBy("bucket", "hash")
        .agg(size)
        .filter(f"size > {max_rows}")
    )
    hot_buckets = collect_by_key(
        hot_keys.groupBy("bucket").agg(
            F.slice(collect_list("hash"), 1, _HOT_KEYS_PER_BUCKET + 1)
        )
    )
    return [
        Grouping(tuple(keys), _hot_key_predicate(keys, dict(buckets)))
        for keys, buckets in zip(key_lists, hot_buckets, strict=True)
    ]


def detect_key_skew(df: DataFrame, keys: Sequence[str], weight: str = "1") -> Grouping:
    """Run ``detect_skew`` for a single grouping key."""
    return detect_skew(df, keys, weight=weight)[0]


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``null_safe_join`` on potentially skewed detail rows and a ``lookup`` with few rows per key.

    Adaptive query execution detects skew by compressed size and can miss a group of duplicates, so this counts
    rows instead. ``df`` is read more than once and should come from a table or a checkpoint.
    """
    return detect_key_skew(df, keys).join(df, lookup, how)


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a materialized ``lookup``, broadcasting it to avoid a shuffle if small, else using ``skew_aware_join``."""
    if fits_broadcast(lookup):
        return null_safe_join(df, broadcast(lookup), keys, how)
    return skew_aware_join(df, lookup, keys, how)


def _hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _in_list_sql(expression: str, values: Sequence[int]) -> str:
    return (
        f"{expression} IN ({', '.join(f'{value}L' for value in sorted(values))})"
        if values
        else "false"
    )


def _hot_key_predicate(
    keys: Sequence[str], hot_hashes: dict[int, list[int]]
) -> str | None:
    if not hot_hashes:
        return None
    key_hashes = [
        value
        for hashes in hot_hashes.values()
        if len(hashes) <= _HOT_KEYS_PER_BUCKET
        for value in hashes
    ]
    bucket_ids = [
        bucket % _BUCKETS
        for bucket, hashes in hot_hashes.items()
        if len(hashes) > _HOT_KEYS_PER_BUCKET
    ]
    return " OR ".join(
        (
            _in_list_sql(_hash_sql(keys), key_hashes),
            _in_list_sql(f"pmod({_hash_sql(keys)}, {_BUCKETS})", bucket_ids),
        )
    )


def _find_skewed_buckets(bucket_sizes: dict[int, int], margin: int) -> tuple[int, ...]:
    """Return buckets more than ``margin`` above the median size, which can itself be high in a large table."""
    sizes = sorted(bucket_sizes.values(), reverse=True)
    baseline = sizes[_BUCKETS // 2] if len(sizes) > _BUCKETS // 2 else margin
    return tuple(
        sorted(
            bucket for bucket, size in bucket_sizes.items() if size > baseline + margin
        )
    )


def running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_expr: str, name: str
) -> DataFrame:
    """Add each group's running sum of the SQL expression ``value_expr``, without sorting a group in one task.

    ``order`` must end with an integer id that breaks all ties. Any preceding columns must have low
    cardinality, such as dates. Rows are summed within blocks of adjacent ids, and each block is offset by the
    running sum of the preceding block totals. ``df`` is read twice.
    """
    *leading_cols, id_col = order
    block_cols = {
        f"_block_{bits}": shiftright(col(id_col).cast("bigint"), bits)
        for bits in _ID_SHIFTS
    }
    df = df.withColumns({**block_cols, "_value": F.expr(value_expr)})
    summed_df = _hierarchical_running_sum(
        df, keys, (*leading_cols, *block_cols, id_col)
    )
    return summed_df.withColumnRenamed("_running", name).drop(*block_cols, "_value")


def _hierarchical_running_sum(
    df: DataFrame, keys: Sequence[str], levels: Sequence[str]
) -> DataFrame:
    *parent_levels, order_col = levels
    block_keys = (*keys, *parent_levels)
    local_sum = _window_running_sum(block_keys, order_col)
    if not parent_levels:
        return df.withColumn("_running", local_sum)
    totals = checkpoint(df.groupBy(*block_keys).agg(F.sum("_value").alias("_value")))
    offsets = _hierarchical_running_sum(totals, keys, parent_levels).selectExpr(
        *block_keys, "_running - _value AS _start"
    )
    if fits_broadcast(totals):
        offsets = broadcast(offsets)
    return (
        null_safe_join(df, offsets, block_keys)
        .withColumn("_running", col("_start") + local_sum)
        .drop("_start")
    )


def _window_running_sum(partition_cols: Sequence[str], order: str) -> Column:
    return F.sum("_value").over(
        Window.partitionBy(*partition_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
