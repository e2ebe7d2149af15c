"""Timing differences: a settlement on one day and its posting on another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, expr

from tieout.functions.keys import EXACT_KEY
from tieout.functions.money import sum_money
from tieout.operators.pairs import pair_in_order
from tieout.workspace import checkpoint

_OLDEST_FIRST = ("business_date", "row_id")
_AGE_BAND = "CASE WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7' WHEN age <= 14 THEN '8-14' ELSE '15+' END"


def pair_across_days(open_items: DataFrame, *columns: str) -> DataFrame:
    """Pair open items by exact key across all dates, oldest first. Each side's struct also includes ``columns``."""
    items = checkpoint(open_items.select("side", *_OLDEST_FIRST, *EXACT_KEY, *columns))
    return pair_in_order(
        items, EXACT_KEY, _OLDEST_FIRST, ("side", *_OLDEST_FIRST, *columns)
    )


def match_late_postings(open_items: DataFrame) -> DataFrame:
    """Match open items to their counterparts on other days. ``days_late`` is negative if the posting came first."""
    return (
        pair_across_days(open_items)
        .filter("network IS NOT NULL AND ledger IS NOT NULL")
        .selectExpr(
            "network.row_id AS network_row_id",
            "ledger.row_id AS ledger_row_id",
            "network.business_date AS network_date",
            "ledger.business_date AS ledger_date",
            "datediff(ledger.business_date, network.business_date) AS days_late",
            "program",
            "total",
        )
    )


def age_open_items(open_items: DataFrame, as_of: Column) -> DataFrame:
    """Aggregate the open items with no match on another day by side, program and age band at the date ``as_of``."""
    return (
        pair_across_days(open_items)
        .filter("network IS NULL OR ledger IS NULL")
        .selectExpr("program", "total", "coalesce(network, ledger) AS item")
        .withColumn("age", datediff(as_of, "item.business_date"))
        .groupBy("item.side", "program", expr(_AGE_BAND).alias("age_band"))
        .agg(
            count("*").alias("item_count"),
            sum_money("total").alias("total"),
            sum_money("abs(total)").alias("gross"),
            F.min("item.business_date").alias("oldest_date"),
        )
    )
