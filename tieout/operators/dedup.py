"""Deduplicate records, keeping the latest version of each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct


def dedup_keep_last(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the last row per key by ``order``, with any aliased ``aggregates`` over all of the key's rows.

    Null keys form one group. This uses an aggregation rather than a window, so partial aggregation reduces
    a heavily duplicated key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    last_record = max_by(struct(*value_cols), struct(*order)).alias("_last")
    return (
        df.groupBy(*keys)
        .agg(last_record, *aggregates)
        .select("*", "_last.*")
        .drop("_last")
    )
