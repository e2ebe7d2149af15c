"""Quantiles of exception amounts, for setting review and write-off thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tieout.functions.money import cents
from tieout.operators.frames import null_safe_join
from tieout.operators.groups import running_sum
from tieout.workspace import checkpoint

_GROUP_KEY = ("report", "program")
_PERCENTILES = (50, 90, 99)


def approx_exception_quantiles(exceptions_df: DataFrame) -> DataFrame:
    """Compute percentiles and the maximum of absolute amounts per report and program from ``count_exceptions``.

    Uses a histogram with one counter per amount in cents. Unlike Spark's quantile sketch, it gives exact ranks
    and supports weights, so a row duplicated m * n times costs no more than a single row.
    """
    histogram_df = checkpoint(
        exceptions_df.groupBy(*_GROUP_KEY, F.abs("amount").alias("size"))
        .agg(F.sum("copies").alias("lines"))
        .withColumn("cents", cents("size"))
    )
    counts_df = histogram_df.groupBy(*_GROUP_KEY).agg(
        F.sum("lines").alias("exception_rows")
    )
    return (
        null_safe_join(
            running_sum(histogram_df, _GROUP_KEY, ["cents"], "lines", "rank"),
            counts_df,
            _GROUP_KEY,
        )
        .groupBy(*_GROUP_KEY, "exception_rows")
        .agg(
            *(
                expr(f"min(if(rank * 100 >= exception_rows * {p}, size, NULL)) AS p{p}")
                for p in _PERCENTILES
            ),
            F.max("size").alias("largest"),
        )
    )
