"""Net two sides by match key.

Unioning the sides and aggregating once is equivalent to a full outer join of their totals, but needs only
one shuffle. Partial aggregation makes it safe for skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tieout.functions.keys import DAY_KEY, STANDARD_KEYS, MatchKeys
from tieout.functions.money import sum_money, to_money
from tieout.operators.filters import filter_unbalanced_keys
from tieout.operators.frames import union_by_name
from tieout.operators.groups import skew_aware_join
from tieout.schemas import MONEY, SIDES


def count_by_match_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the unioned rows per key as ``network_rows`` and ``ledger_rows``."""
    return df.groupBy(*keys).agg(*_row_count_exprs(SIDES))


def _row_count_exprs(sides: Sequence[str]) -> list[Column]:
    return [expr(f"count_if(side = '{side}') AS {side}_rows") for side in sides]


def sum_by_match_key(
    df: DataFrame, keys: Sequence[str], sides: Sequence[str] = SIDES
) -> DataFrame:
    """Aggregate unioned rows per key into ``<side>_rows``, ``<side>_sum`` and ``net`` (first sum minus second)."""
    left_side, right_side = sides
    return (
        df.groupBy(*keys)
        .agg(
            *_row_count_exprs(sides),
            *(
                sum_money(f"if(side = '{side}', total, NULL)").alias(f"{side}_sum")
                for side in sides
            ),
        )
        .selectExpr("*", f"CAST({left_side}_sum - {right_side}_sum AS {MONEY}) AS net")
    )


def net_exact_key(df: DataFrame, keys: MatchKeys = STANDARD_KEYS) -> DataFrame:
    """Return the unbalanced exact keys per business date, with the same columns as ``sum_by_match_key``."""
    counts_df = count_by_match_key(df.filter(keys.matchable), (*DAY_KEY, *keys.exact))
    # The total is part of the key, so each sum is count * total, which avoids a decimal aggregation.
    totals_df = counts_df.selectExpr(
        "*",
        *(f"CAST({side}_rows * total AS {MONEY}) AS {side}_sum" for side in SIDES),
        f"CAST((network_rows - ledger_rows) * total AS {MONEY}) AS net",
    )
    return filter_unbalanced_keys(totals_df)


def net_relaxed_key(
    unbalanced_keys_df: DataFrame, keys: MatchKeys = STANDARD_KEYS
) -> DataFrame:
    """Aggregate the result of ``net_exact_key`` by card and trace number, and add each group's ``outcome``.

    This clears split postings and local time differences. A one-sided group can also net to zero.
    """
    return (
        unbalanced_keys_df.groupBy(*DAY_KEY, *keys.relaxed)
        .agg(
            *(F.sum(name).alias(name) for name in ("network_rows", "ledger_rows")),
            *(
                sum_money(name).alias(name)
                for name in ("network_sum", "ledger_sum", "net")
            ),
        )
        .selectExpr(
            "*",
            """CASE WHEN net <> 0 THEN 'open'
                    WHEN least(network_rows, ledger_rows) = 0 THEN 'self_cancelled'
                    ELSE 'cleared' END AS outcome""",
        )
    )


def residual_rows(
    df: DataFrame, unbalanced_keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the detail rows whose key appears in ``unbalanced_keys_df``."""
    return skew_aware_join(df, unbalanced_keys_df.select(*keys), keys, "left_semi")


@dataclass(frozen=True)
class Book:
    """A table to reconcile, with its key columns and amount column."""

    rows: DataFrame
    keys: Sequence[str]
    amount: str

    def as_side(self, side: str, key_names: Sequence[str]) -> DataFrame:
        """Select a ``side`` label, the keys aliased to ``key_names``, and the amount rounded to cents as ``total``."""
        return self.rows.select(
            lit(side).alias("side"),
            *(
                col(key).alias(name)
                for key, name in zip(self.keys, key_names, strict=True)
            ),
            to_money(col(self.amount)).alias("total"),
        )


def reconcile_tables(
    left: Book, right: Book, key_names: Sequence[str] | None = None
) -> DataFrame:
    """Return the keys that don't balance between two tables, with each side's row count and total.

    Key columns use the left table's names unless ``key_names`` is given. A row with an invalid amount is
    excluded from the total but included in the row count.
    """
    key_columns = key_names or left.keys
    unioned_df = union_by_name(
        left.as_side("left", key_columns), right.as_side("right", key_columns)
    )
    return filter_unbalanced_keys(
        sum_by_match_key(unioned_df, key_columns, ("left", "right"))
    ).selectExpr(
        *(f"`{name}`" for name in key_columns),
        """CASE WHEN right_rows = 0 THEN 'left_only'
                WHEN left_rows = 0 THEN 'right_only'
                ELSE 'amount_differs' END AS status""",
        "left_rows",
        "right_rows",
        "left_sum AS left_total",
        "right_sum AS right_total",
        "net",
    )
