"""Profile the feeds' string columns to detect format drift before it breaks the match keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    expr,
    inline_outer,
    lit,
    regexp_replace,
)

from tieout.feeds import Feeds
from tieout.functions.timestamps import parse_timestamp
from tieout.operators.groups import join_lookup
from tieout.operators.normalize import union_sides
from tieout.workspace import checkpoint

_COLUMN_KEY = ("side", "column_name")
_COLUMN_DAY_KEY = ("side", "business_date", "column_name")
_LEDGER_DATE_FIELDS = ["settlementdate", "tranlogdate", "localtransactiondate"]


def parse_ledger_timestamps(ledger: DataFrame) -> DataFrame:
    """Unpivot each posting's three date strings to one row per ``field`` and parse them with ``parse_timestamp``."""
    unpivoted = ledger.unpivot("row_id", _LEDGER_DATE_FIELDS, "field", "text")
    return unpivoted.select(
        "row_id", "field", inline_outer(array(parse_timestamp("text")))
    )


def detect_format_drift(feeds: Feeds) -> DataFrame:
    """Profile each string column per day and compare it with all prior days.

    A value's pattern (``shape``) has 9 for each ASCII digit and A for each run of ASCII letters; null is its own
    pattern. ``new_shape_rows`` counts rows with previously unseen patterns. ``drift`` is the total variation distance
    (0 to 1) between the day's pattern distribution and the historical one. Both are null on the first day.
    """
    patterns = union_sides(
        _extract_value_patterns(feeds.network), _extract_value_patterns(feeds.ledger)
    )
    pattern_counts = checkpoint(
        patterns.groupBy(*_COLUMN_DAY_KEY, "shape").agg(count("*").alias("today"))
    )
    daily_counts = pattern_counts.groupBy(*_COLUMN_DAY_KEY).agg(
        F.sum("today").alias("row_count")
    )
    daily_counts = checkpoint(
        daily_counts.withColumn(
            "history_rows", F.sum("row_count").over(_prior_days_window())
        )
    )
    with_history = pattern_counts.withColumn(
        "before", coalesce(F.sum("today").over(_prior_days_window("shape")), lit(0))
    )
    # Both distributions sum to 1, so positive differences are half the L1 distance. Cross-multiplying keeps them exact.
    scaled_diff = "CAST(today AS decimal(18, 0)) * history_rows - CAST(before AS decimal(18, 0)) * row_count"
    return (
        join_lookup(with_history, daily_counts, _COLUMN_DAY_KEY)
        .groupBy(*_COLUMN_DAY_KEY, "row_count", "history_rows")
        .agg(
            expr("sum(if(shape IS NULL, today, 0)) AS null_rows"),
            expr("count(*) AS shapes"),
            expr("min(struct(-today, shape)).shape AS top_shape"),
            expr(
                "if(history_rows IS NULL, NULL, sum(if(before = 0, today, 0))) AS new_shape_rows"
            ),
            expr(
                f"double(sum(greatest({scaled_diff}, 0))) / row_count / history_rows AS drift"
            ),
        )
        .drop("history_rows")
    )


def _extract_value_patterns(feed: DataFrame) -> DataFrame:
    string_columns = [name for name, dtype in feed.dtypes if dtype == "string"]
    unpivoted = feed.unpivot("business_date", string_columns, "column_name", "text")
    pattern = regexp_replace(regexp_replace("text", "[A-Za-z]+", "A"), "[0-8]", "9")
    return unpivoted.select("business_date", "column_name", pattern.alias("shape"))


def _prior_days_window(*extra_keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*_COLUMN_KEY, *extra_keys)
        .orderBy("business_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
