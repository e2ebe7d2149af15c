"""Row filters and default values. Null handling is documented per function, since most filters keep nulls."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tieout.functions.money import NO_IMPACT

UNBATCHED = "(batchnumber IS NULL OR batchnumber = 0)"


def filter_no_impact(network: DataFrame) -> DataFrame:
    """Drop declined settlements. Rows with an unknown or null impact are kept."""
    return network.filter(f"NOT impact <=> '{NO_IMPACT}'")


def filter_nonzero(df: DataFrame, amount_col: str) -> DataFrame:
    """Drop rows whose amount is exactly 0. Rows with a null amount are kept."""
    return df.filter(f"NOT `{amount_col}` <=> 0")


def filter_unbatched(ledger: DataFrame) -> DataFrame:
    """Keep postings not yet assigned to a batch, i.e. with a null or 0 batch number."""
    return ledger.filter(UNBATCHED)


def filter_bank_scope(
    df: DataFrame, column: str, allowed_values: Iterable | DataFrame
) -> DataFrame:
    """Keep one bank's rows, given its names or BINs as an iterable or as a DataFrame containing ``column``.

    Duplicates in ``allowed_values`` do not duplicate output rows.
    """
    if isinstance(allowed_values, DataFrame):
        return df.join(allowed_values, column, "left_semi").select(*df.columns)
    return df.filter(col(column).isin(list(allowed_values)))


def filter_unbalanced_keys(nets: DataFrame) -> DataFrame:
    """Keep keys with a nonzero net. No tolerance is applied."""
    return nets.filter("net <> 0")


def fill_null_defaults(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls with 0 in the given numeric columns."""
    return df.withColumns({name: expr(f"coalesce(`{name}`, 0)") for name in columns})
