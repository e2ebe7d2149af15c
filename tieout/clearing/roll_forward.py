"""Daily roll-forward of open items, used to reconcile the suspense account."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from tieout.clearing.carry_forward import CARRY_DAYS
from tieout.functions.money import sum_money
from tieout.operators.frames import union_by_name
from tieout.schemas import MONEY

_MOVEMENTS = ("arrived", "cleared", "expired")


def roll_forward_open_items(
    outcome: DataFrame, first_day: date, last_day: date, carry_days: int = CARRY_DAYS
) -> DataFrame:
    """Compute balances per side and date, where opening + arrived - cleared - expired = closing.

    ``outcome`` is the result of a carry-forward run, and amounts are its normalized totals. A row expires at the
    end of the last day on which it could have cleared. ``open_rows`` counts the rows that make up ``closing``.
    """
    movements = outcome.selectExpr(
        "side",
        "total",
        f"""stack(2,
            'arrived', business_date, 1,
            status, coalesce(cleared_on, business_date + {carry_days}), -1
        ) AS (movement, business_date, row_change)""",
    ).filter("movement <> 'open'")
    all_dates = explode(sequence(lit(first_day), lit(last_day)))
    date_spine = (
        outcome.select("side").distinct().withColumn("business_date", all_dates)
    )
    daily_totals = (
        union_by_name(movements, date_spine)
        .groupBy("side", "business_date")
        .agg(
            expr("coalesce(sum(row_change), 0) AS row_change"),
            *(
                sum_money(f"if(movement = '{name}', total, NULL)").alias(name)
                for name in _MOVEMENTS
            ),
        )
        .withColumn("change", expr("arrived - cleared - expired"))
    )
    # Aggregation leaves one row per side and date, so the window partitions stay small.
    running_window = Window.partitionBy("side").orderBy("business_date")
    closing = F.sum("change").over(running_window)
    return daily_totals.select(
        "business_date",
        "side",
        (closing - col("change")).cast(MONEY).alias("opening"),
        *_MOVEMENTS,
        closing.cast(MONEY).alias("closing"),
        F.sum("row_change").over(running_window).alias("open_rows"),
    ).filter(col("business_date") >= first_day)
