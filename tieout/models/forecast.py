"""Forecast a week of each program's network total, so that the bank can prefund the drawdown.

The forecast is the program's level multiplied by a weekday factor. Weekly seasonality is pooled across all
programs, since a single program has few observations per weekday. The level is a weighted median, which is
robust to outliers and minimizes absolute error. The full history is used, with weights that decay
exponentially by week.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    datediff,
    expr,
    get,
    lit,
    posexplode,
    try_divide,
)

from tieout.functions.money import sum_money
from tieout.operators.frames import union_by_name
from tieout.workspace import checkpoint

_DAYS_PER_WEEK = 7


def forecast_week(
    drawdown: DataFrame, first_day: date, half_life_weeks: float = 8
) -> DataFrame:
    """Return a daily ``forecast`` for the seven days from ``first_day``, for each program with earlier history."""
    history = checkpoint(
        _build_weighted_history(drawdown, first_day, 0.5 ** (1 / half_life_weeks))
    )
    factors = _compute_weekday_factors(history)
    program_window = Window.partitionBy("program")
    cumulative_share = F.sum("weight").over(program_window.orderBy("level")) / F.sum(
        "weight"
    ).over(program_window)
    levels = (
        history.withColumn("level", try_divide("amount", get(lit(factors), "weekday")))
        .filter("level IS NOT NULL")
        .withColumn("share_up_to", F.round(cumulative_share, 9))
        .filter("share_up_to >= 0.5")
    )
    return (
        union_by_name(levels, history)
        .groupBy("program")
        .agg(F.min("level").alias("level"))
        .select("program", "level", posexplode(lit(factors)).alias("weekday", "factor"))
        .select(
            date_add(lit(first_day), "weekday").alias("business_date"),
            "program",
            expr("coalesce(level, 0) * factor AS forecast"),
        )
    )


def _build_weighted_history(
    drawdown: DataFrame, first_day: date, decay: float
) -> DataFrame:
    """Sum the decayed ``weight`` of past dates by program, weekday and amount.

    Days without activity count as 0, starting from the program's first day. They aren't materialized: their
    weight is the geometric series over all days minus the weight of the days that have a row.
    """
    observations = (
        drawdown.select(
            "program",
            datediff(lit(first_day), "business_date").alias("days_ago"),
            "network_total",
        )
        .filter("days_ago > 0")
        .selectExpr(
            "*",
            f"pmod(-days_ago, {_DAYS_PER_WEEK}) AS weekday",
            f"pow({decay}D, (days_ago - 1) div {_DAYS_PER_WEEK}) AS own",
        )
    )
    total_weights = (
        observations.groupBy("program")
        .agg(F.max("days_ago").alias("days"))
        .selectExpr(
            "*",
            f"explode(sequence(0, {_DAYS_PER_WEEK - 1})) AS weekday",
            "0D AS amount",
        )
        .selectExpr(
            "*",
            f"(1 - pow({decay}D, (days + weekday) div {_DAYS_PER_WEEK})) / (1 - {decay}D) AS weight",
        )
    )
    return (
        union_by_name(
            total_weights,
            observations.selectExpr(
                "*",
                "stack(2, double(network_total), own, 0D, -own) AS (amount, weight)",
            ),
        )
        .groupBy("program", "weekday", "amount")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 0")
    )


def _compute_weekday_factors(history: DataFrame) -> list[float]:
    """Compute each weekday's seasonal factor relative to the programs' daily means, with outliers clipped."""
    daily_means = history.groupBy("program").agg(
        expr("sum(weight * abs(amount)) / sum(weight) AS usual")
    )
    factors_df = (
        history.join(daily_means, "program")
        .groupBy("weekday")
        .agg(
            expr(
                "coalesce(try_divide(sum(weight * least(abs(amount), 3 * usual)), sum(weight * usual)), 1)"
            )
        )
    )
    factors = dict(factors_df.collect())
    return [round(factors.get(weekday, 1.0), 6) for weekday in range(_DAYS_PER_WEEK)]


def forecast_drawdown(drawdown: DataFrame) -> DataFrame:
    """Backtest on the report's held-out final week, returning ``forecast``, ``actual`` and ``last_week`` totals."""
    totals = checkpoint(drawdown.select("business_date", "program", "network_total"))
    (last_day,) = totals.select(F.max("business_date")).first()
    combined_df = union_by_name(
        forecast_week(
            totals, (last_day or date.today()) - timedelta(days=_DAYS_PER_WEEK - 1)
        ),
        totals.withColumnRenamed("network_total", "actual"),
        totals.selectExpr(
            f"business_date + {_DAYS_PER_WEEK} AS business_date",
            "program",
            "network_total AS last_week",
        ),
    )
    return (
        combined_df.groupBy("business_date", "program")
        .agg(
            *(sum_money(name).alias(name) for name in ("actual", "last_week")),
            F.max("forecast").alias("forecast"),
        )
        .filter("forecast IS NOT NULL")
    )
