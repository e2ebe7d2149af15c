"""Drawdown trends. Each program has at most one row per day, so per-program window partitions stay small."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from tieout.functions.money import sum_money
from tieout.operators.frames import union_by_name
from tieout.schemas import MONEY, SOURCE_MONEY_SUM
from tieout.workspace import checkpoint


def drawdown_running_balance(drawdown: DataFrame) -> DataFrame:
    """Compute each program's daily net and running balance for every calendar date since it first appeared.

    After a timing difference ``balance`` returns to 0, while after a shortfall ``days_unbalanced`` keeps growing.
    """
    daily_nets = checkpoint(drawdown.select("program", "business_date", "net"))
    date_spine = (
        daily_nets.groupBy("program")
        .agg(F.min("business_date").alias("first_day"))
        .withColumn("last_day", daily_nets.select(F.max("business_date")).scalar())
        .selectExpr(
            "program", "explode(sequence(first_day, last_day)) AS business_date"
        )
    )
    program_window = Window.partitionBy("program").orderBy("business_date")
    last_balanced_day = F.max(expr("if(balance = 0, day_no, 0)")).over(program_window)
    return (
        union_by_name(daily_nets, date_spine)
        .groupBy("program", "business_date")
        .agg(sum_money("net").alias("net"))
        .select(
            "*",
            F.sum("net").over(program_window).cast(MONEY).alias("balance"),
            F.sum("net")
            .over(program_window.rowsBetween(-6, 0))
            .cast(MONEY)
            .alias("net_7d"),
            row_number().over(program_window).alias("day_no"),
        )
        .withColumn("days_unbalanced", col("day_no") - last_balanced_day)
        .drop("day_no")
    )


def flag_unusual_drawdown(
    drawdown: DataFrame, mad_threshold: int = 5, min_days: int = 7
) -> DataFrame:
    """Flag daily nets more than ``mad_threshold`` median absolute deviations (MAD) from their program's median."""
    return (
        drawdown.groupBy("program")
        .agg(expr("collect_list(struct(business_date, net)) AS days"))
        .selectExpr("*", "sort_array(days.net) AS nets")
        .selectExpr("*", f"{_median_sql('nets')} AS median_net")
        .selectExpr(
            "*",
            "sort_array(transform(nets, net -> abs(net - median_net))) AS deviations",
        )
        .selectExpr(
            "*", f"{_median_sql('deviations')} AS spread", "size(days) AS day_count"
        )
        .selectExpr("program", "median_net", "spread", "day_count", "inline(days)")
        .selectExpr(
            "business_date",
            "program",
            "net",
            "median_net",
            "spread",
            f"day_count >= {min_days} AND abs(net - median_net) > {mad_threshold} * spread AS is_unusual",
        )
    )


def _median_sql(sorted_array: str) -> str:
    """Return SQL for the exact median of a sorted decimal array. Spark's built-in median uses floating point."""
    middle_sum = f"{sorted_array}[int((size({sorted_array}) - 1) div 2)] + {sorted_array}[int(size({sorted_array}) div 2)]"
    return f"CAST(({middle_sum}) * 0.5 AS {SOURCE_MONEY_SUM})"
