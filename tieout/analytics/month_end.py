"""Ledger totals for month-end accounting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, trunc, when

from tieout.functions.money import round_money, sum_money
from tieout.functions.text import is_full_match
from tieout.operators.drawdown import UNKNOWN
from tieout.operators.normalize import filter_active_postings
from tieout.schemas import SOURCE_MONEY, SOURCE_MONEY_SUM

_AMOUNT_COLUMNS = ("purchases", "refunds", "fees", "interchange", "total")


def month_end_summary(ledger: DataFrame) -> DataFrame:
    """Roll up active postings by month, bank and program, with subtotals, using the ledger's sign convention."""
    group_keys = ["month_start", "bank", "program"]
    # Pre-aggregate per card so the subtotals and distinct card count run on a small table.
    card_totals = (
        filter_active_postings(ledger)
        .fillna(UNKNOWN, subset=["bank", "program"])
        .withColumns(
            {
                "month_start": trunc("business_date", "month"),
                "fees": _parse_amount("pin_debi_assoc_fees"),
                "interchange": _parse_amount("interchange"),
            }
        )
        .groupBy(*group_keys, "last_four")
        .agg(
            count("*").alias("postings"),
            *(F.sum(name).alias(name) for name in _AMOUNT_COLUMNS),
        )
        .selectExpr("*", "program AS card_program")
    )
    return (
        card_totals.groupingSets(
            [group_keys, group_keys[:2], group_keys[:1]], *group_keys
        )
        .agg(
            F.sum("postings").alias("postings"),
            count_distinct("card_program", "last_four").alias("cards"),
            *(
                round_money(sum_money(name, SOURCE_MONEY_SUM)).alias(name)
                for name in _AMOUNT_COLUMNS
            ),
        )
        .selectExpr(
            "month_start",
            "CASE WHEN bank IS NULL THEN 'month' WHEN program IS NULL THEN 'bank' ELSE 'program' END AS grain",
            "* EXCEPT (month_start)",
        )
    )


def _parse_amount(column: str) -> Column:
    return when(
        is_full_match(column, r"-?[0-9]{1,13}(?:\.[0-9]{1,4})?"),
        col(column).try_cast(SOURCE_MONEY),
    )
