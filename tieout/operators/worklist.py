"""Union the three exception reports into one worklist with a common schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tieout.functions.keys import DAY_KEY, REVERSAL_KEY, STANDARD_KEYS, MatchKeys
from tieout.operators.frames import union_by_name
from tieout.operators.normalize import NET_CONTRIBUTION
from tieout.operators.pair_views import classify_fee_mismatch
from tieout.operators.pairs import join_different_kind_representatives
from tieout.operators.reports import expand_exception_lines, explode_exception_reasons
from tieout.schemas import MONEY, SIDES

_DETAIL_COLUMNS = (*REVERSAL_KEY, "merchant")


def union_exceptions(
    classified_df: DataFrame, keys: MatchKeys = STANDARD_KEYS
) -> DataFrame:
    """Return one row per exception report line. Each day's amounts sum to its total difference."""
    fee_lines_df = _select_fee_lines(
        classify_fee_mismatch(classified_df, (*DAY_KEY, *keys.base))
    )
    return union_by_name(
        _select_one_sided_lines(expand_exception_lines(classified_df)),
        fee_lines_df.drop("copies"),
    )


def count_exceptions(
    classified_df: DataFrame,
    keys: MatchKeys = STANDARD_KEYS,
    scope: Sequence[str] = DAY_KEY,
) -> DataFrame:
    """Like ``union_exceptions``, but collapse lines that differ at most by posting id, counting them in ``copies``.

    Summaries use this to avoid materializing the m * n rows of a many-to-many join.
    """
    fee_lines_df = _select_fee_lines(
        join_different_kind_representatives(
            classified_df, (*scope, *keys.base), "total"
        )
    )
    return union_by_name(
        _select_one_sided_lines(explode_exception_reasons(classified_df), "copies"),
        fee_lines_df,
    )


def _select_one_sided_lines(lines_df: DataFrame, *extra_columns: str) -> DataFrame:
    return lines_df.selectExpr(
        "business_date",
        "if(side = 'network', 'network_only', 'overposts') AS report",
        "reason",
        *(f"if(side = '{side}', row_id, NULL) AS {side}_row_id" for side in SIDES),
        *_DETAIL_COLUMNS,
        f"{NET_CONTRIBUTION} AS amount",
        *extra_columns,
    )


def _select_fee_lines(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.selectExpr(
        "network.business_date",
        "'fees' AS report",
        "'fee_mismatch' AS reason",
        *(f"{side}.row_id AS {side}_row_id" for side in SIDES),
        *(f"network.{name}" for name in _DETAIL_COLUMNS),
        f"CAST(network.total - ledger.total AS {MONEY}) AS amount",
        "ledger.alike_peers AS copies",
    )
