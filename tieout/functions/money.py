"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, coalesce, expr, negative, when

from tieout.schemas import MONEY, SOURCE_MONEY

# Maps the network's impact codes to amount signs. 'None' marks a declined payment.
NO_IMPACT = "None"
IMPACT_SIGNS = {"Debit": 1, "Credit": -1, NO_IMPACT: 0}

_AMOUNT_LIMIT = 10**13


def impact_sign(impact: Column) -> Column:
    """Return +1 for a debit, -1 for a credit, 0 for a declined payment and null otherwise."""
    return coalesce(
        *(when(impact == code, sign) for code, sign in IMPACT_SIGNS.items())
    ).cast("tinyint")


def signed_total(amount: Column, fee: Column, sign: Column) -> Column:
    """Return the settlement total (amount plus fee) with ``sign`` applied."""
    return (amount + fee) * sign


def base_amount(purchases: Column, refunds: Column) -> Column:
    """Return a posting's absolute amount excluding fees, or null if either input is null."""
    return F.abs(purchases + refunds).cast(SOURCE_MONEY)


def flip_sign(amount: Column | str) -> Column:
    """Convert between the ledger's sign convention (purchases are negative) and the network's."""
    return negative(amount)


def round_money(amount: Column | str) -> Column:
    """Round to cents using banker's rounding (half to even)."""
    return bround(amount, 2).cast(MONEY)


def to_money(number: Column) -> Column:
    """Convert any numeric type to an amount rounded to cents, using its shortest decimal representation.

    Returns null for non-finite or out-of-range values.
    """
    decimal_value = number.cast("string").try_cast("decimal(38,24)")
    return when(F.abs(decimal_value) < _AMOUNT_LIMIT, round_money(decimal_value))


def cents(amount_expr: str) -> Column:
    """Convert a SQL expression for an already rounded amount to integer cents."""
    return expr(f"CAST(({amount_expr}) * 100 AS bigint)")


def sum_money(amount_expr: str, data_type: str = MONEY) -> Column:
    """Build an aggregate that sums a SQL expression, ignoring nulls and returning 0 for empty input."""
    return expr(f"CAST(coalesce(sum({amount_expr}), 0) AS {data_type})")
