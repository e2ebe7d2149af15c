"""Detect hot keys: placeholder and high-frequency values that reduce key selectivity and cause join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tieout.functions.keys import REVERSAL_KEY
from tieout.operators.frames import broadcast_if_small
from tieout.schemas import SIDES


def approx_hot_keys(normalized_df: DataFrame, one_in: int = 500) -> DataFrame:
    """Return the values found in at least ``1 / one_in`` of a side's normalized rows, with their row counts.

    The first pass counts rows per hash bucket. A frequent value's bucket must also meet the threshold, so the
    second pass counts only values in those hot buckets. Neither pass shuffles the long tail of rare values.
    """
    num_buckets = 16 * one_in
    stack_args = ", ".join(f"'{name}', {name}" for name in REVERSAL_KEY)
    values_df = normalized_df.selectExpr(
        "side", f"stack({len(REVERSAL_KEY)}, {stack_args}) AS (field, field_value)"
    ).selectExpr("*", f"pmod(xxhash64(field_value), {num_buckets}) AS bucket")
    hot_buckets_df = (
        values_df.groupBy("side", "field", "bucket")
        .count()
        .withColumn(
            "side_rows", F.sum("count").over(Window.partitionBy("side", "field"))
        )
        .filter(f"count * {one_in} >= side_rows")
    )
    max_hot_buckets = len(SIDES) * len(REVERSAL_KEY) * one_in
    return (
        values_df.filter("field_value IS NOT NULL")
        .join(
            broadcast_if_small(hot_buckets_df, max_hot_buckets),
            ["side", "field", "bucket"],
        )
        .groupBy("side", "field", "field_value", "side_rows")
        .agg(count("*").alias("row_estimate"))
        .filter(f"row_estimate * {one_in} >= side_rows")
        .drop("side_rows")
    )
