"""Control totals that verify matching preserves net amounts and the exceptions reconcile to the drawdown."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from tieout.functions.keys import DAY_KEY, STANDARD_KEYS, MatchKeys
from tieout.functions.money import sum_money
from tieout.operators.frames import union_by_name
from tieout.operators.netting import net_exact_key, sum_by_match_key
from tieout.operators.normalize import NET_CONTRIBUTION
from tieout.schemas import MONEY, SIDES

# Names of the row count and total control columns for each report.
REPORT_CONTROLS = {
    "drawdown": ("drawdown_rows", "drawdown_net"),
    "network_only": ("network_only_rows", "network_only_total"),
    "overposts": ("overpost_rows", "overpost_total"),
    "fees": ("fee_rows", "fee_total"),
}

# SQL expression for one row's contribution to each report's total.
REPORT_AMOUNTS = {
    "drawdown": "net",
    "network_only": "network_total",
    "overposts": "ledger_total",
    "fees": "network_total + ledger_total",
}

_STAGES = ["normalized", "unkeyed", "after_exact", "after_relaxed", "after_reversals"]
_SUM_COLUMNS = ("network_rows", "ledger_rows", "network_sum", "ledger_sum")


def tally_report(
    report: str, df: DataFrame, scope: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Project a report to the ``report``, ``lines`` and ``amount`` columns used by ``compute_control_totals``."""
    return df.selectExpr(
        *scope,
        f"'{report}' AS report",
        "1L AS lines",
        f"{REPORT_AMOUNTS[report]} AS amount",
    )


def tally_exceptions(
    classified_df: DataFrame, scope: Sequence[str] = DAY_KEY
) -> DataFrame:
    """Compute line counts and amounts for the three exception reports without materializing their lines.

    Both rows of a fee mismatch contribute to its amount, but only the settlement adds to the line count.
    """
    return classified_df.selectExpr(
        *scope,
        f"""stack(2,
            if(side = 'network', 'network_only', 'overposts'), times_listed, times_listed * {NET_CONTRIBUTION},
            'fees', if(side = 'network', times_fee_mismatch, 0), times_fee_mismatch * {NET_CONTRIBUTION}
        ) AS (report, lines, amount)""",
    )


def compute_control_totals(scope_df: DataFrame, *tallies: DataFrame) -> DataFrame:
    """Compute each report's line count and total, plus both controls, per row of ``scope_df`` (e.g. per day)."""
    grouped = union_by_name(scope_df, *tallies).groupBy(*scope_df.columns)
    totals = grouped.agg(
        *(
            expr(f"sum(if(report = '{r}', lines, 0)) AS {name}")
            for r, (name, _) in REPORT_CONTROLS.items()
        ),
        *(
            sum_money(f"if(report = '{r}', amount, 0)").alias(name)
            for r, (_, name) in REPORT_CONTROLS.items()
        ),
    )
    return difference_check(total_difference(totals))


def total_difference(totals: DataFrame) -> DataFrame:
    """Add ``total_difference``, the sum of all exception totals."""
    return totals.selectExpr(
        "*",
        f"CAST(network_only_total + overpost_total + fee_total AS {MONEY}) AS total_difference",
    )


def difference_check(totals: DataFrame) -> DataFrame:
    """Add the drawdown variance that the exceptions don't explain. It is reported but never enforced."""
    return totals.selectExpr(
        "*", f"CAST(drawdown_net - total_difference AS {MONEY}) AS difference_check"
    )


def summarize_reports(controls: DataFrame) -> DataFrame:
    """Unpivot control totals into four rows per day, one for each report."""
    stack_args = ", ".join(
        f"'{r}', {count_col}, {total_col}"
        for r, (count_col, total_col) in REPORT_CONTROLS.items()
    )
    return controls.selectExpr(
        "business_date",
        f"stack({len(REPORT_CONTROLS)}, {stack_args}) AS (report, row_count, total)",
        "difference_check",
    )


def stage_control_totals(
    df: DataFrame, days: DataFrame, keys: MatchKeys = STANDARD_KEYS
) -> DataFrame:
    """Compute each side's row count and total at every stage of the cascade, for each of ``days``.

    The passes only remove groups that net to 0, so a day's net is the same after each of them.
    """
    day_stages = days.withColumn("stage", explode(lit(_STAGES)))
    return (
        union_by_name(
            day_stages,
            _aggregate_before_matching(df, keys),
            _aggregate_after_each_pass(df, keys),
        )
        .groupBy(*DAY_KEY, "stage")
        .agg(
            *(expr(f"coalesce(sum({side}_rows), 0) AS {side}_rows") for side in SIDES),
            *(sum_money(f"{side}_sum").alias(f"{side}_total") for side in SIDES),
        )
        .selectExpr("*", f"CAST(network_total - ledger_total AS {MONEY}) AS net")
    )


def _aggregate_before_matching(df: DataFrame, keys: MatchKeys) -> DataFrame:
    sums = sum_by_match_key(
        df.withColumn("keyed", expr(keys.keyed)), (*DAY_KEY, "keyed")
    )
    stages_expr = "if(keyed, array('normalized'), array('normalized', 'unkeyed'))"
    return sums.selectExpr(*DAY_KEY, f"explode({stages_expr}) AS stage", *_SUM_COLUMNS)


def _aggregate_after_each_pass(df: DataFrame, keys: MatchKeys) -> DataFrame:
    """Roll up open exact keys into the counts and sums remaining per card and trace number after each pass.

    This shares no logic with the cascade's row-level matching, so it serves as an independent check.
    """
    sum_aggs = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
    stages_expr = """stack(3,
        'after_exact', true, 0L,
        'after_relaxed', network_sum <> ledger_sum, 0L,
        'after_reversals', network_sum <> ledger_sum, reversed_rows
    ) AS (stage, is_open, postings_removed)"""
    return (
        net_exact_key(df, keys)
        .groupBy(*DAY_KEY, *keys.relaxed, *keys.moment)
        .agg(*sum_aggs)
        .groupBy(*DAY_KEY, *keys.relaxed)
        .agg(
            *sum_aggs, expr("sum(if(ledger_sum = 0, ledger_rows, 0)) AS reversed_rows")
        )
        .selectExpr(*DAY_KEY, stages_expr, *_SUM_COLUMNS)
        .filter("is_open")
        .withColumn("ledger_rows", expr("ledger_rows - postings_removed"))
    )
